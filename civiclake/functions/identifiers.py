"""Deterministic, content-based identifiers that are stable across reruns and row ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName, reusable
from civiclake.functions.text import clean_text


@reusable
def stable_id(namespace: str, *values: ColumnOrName, digits: int = 20) -> Column:
    """Build `<namespace>_<hash>` from a truncated SHA-256 of the namespace and cleaned values."""
    return stable_id_from_cleaned(namespace, *map(clean_text, values), digits=digits)


def stable_id_from_cleaned(
    namespace: str, *values: ColumnOrName, digits: int = 20
) -> Column:
    """Build a `stable_id` from already cleaned values, treating nulls as empty strings."""
    parts = (F.coalesce(value, F.lit("")) for value in values)
    digest = F.sha2(F.concat_ws("|", F.lit(namespace), *parts), 256)
    return F.concat(F.lit(f"{namespace}_"), F.substring(digest, 1, digits))
