"""Reports built from the archive's file listing."""
