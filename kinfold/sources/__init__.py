"""Readers and writers for archive tables, CSV files, folder listings and persisted tables."""
