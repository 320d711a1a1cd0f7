"""Data quality checks, audits and profiling for the feed and the stored tables."""
