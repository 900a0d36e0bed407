"""Statistics for choosing query plans, and metrics from executed plans."""
