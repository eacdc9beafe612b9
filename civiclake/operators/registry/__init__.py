"""Operators for the registry of public authorities."""
