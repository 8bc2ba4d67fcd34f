"""Select eligible surveys for the fever study and resolve their countries and years."""
