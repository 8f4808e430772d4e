"""Data quality checks, audits and profiling for the raw tables."""
