"""Data quality checks and audits for the sources and the mart."""
