"""Readers and writers for tables, raw file directories, workbooks, cubes and merged tables."""
