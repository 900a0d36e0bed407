"""Generic DataFrame transformations with no trip-specific logic."""
