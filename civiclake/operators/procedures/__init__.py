"""Operators on administrative procedures."""
