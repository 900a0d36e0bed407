"""Taxi trip domain logic: schemas, tables and derived columns."""
