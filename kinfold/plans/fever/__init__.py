"""Fever and treatment-seeking indicators, from child level to national level."""
