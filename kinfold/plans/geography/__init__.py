"""Cluster locations, region boundaries and georeferenced results for each survey."""
