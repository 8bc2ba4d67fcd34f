"""Ingestion and validation of raw record files."""
