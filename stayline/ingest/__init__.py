"""Ingestion of delivered CSV files into typed source tables, with strict validation."""
