"""Antimalarial use among children with fever."""
