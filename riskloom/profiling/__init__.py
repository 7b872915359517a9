"""Data profiling and data quality reports."""
