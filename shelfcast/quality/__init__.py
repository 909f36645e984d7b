"""Data profiling of the raw reports and data quality audits of the fact table."""
