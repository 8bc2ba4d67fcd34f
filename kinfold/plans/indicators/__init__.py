"""Annual country indicators and their joins to survey results."""
