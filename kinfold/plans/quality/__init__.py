"""Referential integrity and consistency checks across the record tables."""
