"""Demographic metrics computed from birth histories and sample weights."""
