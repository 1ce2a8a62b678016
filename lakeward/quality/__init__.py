"""Data quality checks, row-level findings, saved reports and report analysis."""
