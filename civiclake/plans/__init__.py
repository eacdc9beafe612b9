"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also accept `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules provide DuckDB SQL reference implementations for tests.
"""
