"""Keys, variables and codebooks from the data dictionaries."""
