"""Flat, nested and sorted extracts of the record hierarchy."""
