"""Duplicate detection for the registry: duplicate keys, entity clusters and fuzzy name matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import alias_columns
from civiclake.functions.text import clean_code
from civiclake.operators.common.graphs import connected_components
from civiclake.operators.common.similarity import find_similar_pairs
from civiclake.operators.common.skew import adaptive_lookup, mark_duplicates
from civiclake.storage import checkpoint


def flag_duplicate_authorities(authorities: DataFrame) -> DataFrame:
    """Add separate flags for duplicate authority IDs and duplicate authority codes."""
    keys_df = checkpoint(
        authorities.select("entry_id", "authority_id", "authority_code")
    )
    flagged_df = mark_duplicates(
        keys_df, ["authority_id"], ["entry_id"], "duplicate_id"
    )
    return mark_duplicates(
        flagged_df, ["authority_code"], ["entry_id"], "duplicate_code"
    )


def cluster_authorities(authorities: DataFrame) -> DataFrame:
    """Cluster rows that are transitively linked by a shared code, tax code or digital address.

    Rows that share a value are linked to their minimum `entry_id` rather than pairwise, so even a
    heavily skewed value produces only one edge per row.
    """
    match_keys = {
        "code": F.lower("authority_code"),
        "tax_code": F.regexp_replace(F.lower(clean_code("tax_code")), r"\A0+\z", ""),
        "address": F.lower("digital_address"),
    }
    keys_df = checkpoint(authorities.select("entry_id", *alias_columns(match_keys)))
    values_df = keys_df.unpivot("entry_id", list(match_keys), "kind", "value").where(
        F.col("value") != ""
    )
    shared_values_df = (
        values_df.groupBy("kind", "value")
        .agg(F.min("entry_id").alias("target"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    edges_df = adaptive_lookup(
        values_df,
        checkpoint(shared_values_df),
        ["kind", "value"],
        ["entry_id"],
        "inner",
    )
    non_roots_df = connected_components(
        edges_df.withColumnRenamed("entry_id", "source")
    )
    non_roots_df = non_roots_df.toDF("entry_id", "cluster_id")
    sizes_df = non_roots_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_df = keys_df.join(non_roots_df, "entry_id", "left").select(
        "entry_id", F.coalesce("cluster_id", "entry_id").alias("cluster_id")
    )
    return adaptive_lookup(clustered_df, sizes_df, ["cluster_id"], ["entry_id"]).select(
        "entry_id",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_similar_names(authorities: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all canonical name pairs in the same municipality within edit distance `max_edits`."""
    name_col = "authority_name_standardized"
    pairs_df = find_similar_pairs(
        authorities.where(F.col(name_col) != ""),
        "municipality_code",
        name_col,
        max_edits,
    )
    return pairs_df.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})
