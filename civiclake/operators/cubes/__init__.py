"""Operators for statistical cubes and their time series."""
