"""Analytical queries over studies and their change history."""
