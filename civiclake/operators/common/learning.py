"""Shared machine learning helpers for train/test splitting and feature extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName, first_true


def holdout_split(label_col: str, hex_digest: ColumnOrName) -> Column:
    """Assign 3/16 of labelled rows to the test set by hash, so duplicates get the same split."""
    is_test = F.substring(hex_digest, -1, 1).isin("0", "1", "2")
    return first_true(
        {"unlabelled": F.col(label_col).isNull(), "test": is_test}, "train"
    )


def words(text: ColumnOrName) -> Column:
    """Tokenise text into sequences of letters, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0)
