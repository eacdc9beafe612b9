"""Operators that prepare web pages and documents as training data for language models.

The rest of the library does not depend on this subpackage.
"""
