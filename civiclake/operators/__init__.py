"""DataFrame-to-DataFrame transformations, independent of input and output locations.

A table is broadcast only after a size check by Spark or `common.skew.adaptive_lookup`, and every
broadcast join can fall back to a shuffle join.
"""
