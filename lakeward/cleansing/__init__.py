"""Cleansing for common data quality issues in uploaded string columns."""
