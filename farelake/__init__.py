"""Ingest, partition, join and report on large fact tables with schema drift and skewed keys.

``functions``, ``operators``, ``sources``, ``plans`` and ``streaming`` work on any DataFrame.
``trips`` defines the taxi-trip tables, and ``jobs`` applies the generic packages to those tables.
"""

__version__ = "0.1.0"
