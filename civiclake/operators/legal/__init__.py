"""Operators on legal acts and their provisions."""
