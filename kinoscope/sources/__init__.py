"""Readers for the rating service's tables and raw delivered lines."""
