"""Kinfold: Spark jobs for archives of hierarchical household surveys."""

__version__ = "0.1.0"
