"""Models fitted across all surveys."""
