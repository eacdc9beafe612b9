"""Data provenance: the source inventory and audits of downloads and landed files."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.functions.expressions import first_true, alias_columns
from civiclake.functions.json import is_json_value, decode_utf8
from civiclake.operators.common.columns import require_columns
from civiclake.operators.common.sequences import Sequences
from civiclake.operators.common.skew import latest_per_key


def official_url(catalogue_df: DataFrame, source_id: str) -> Column:
    """Return a source's URL as a scalar subquery, or null if it is not in the catalogue."""
    return (
        catalogue_df.where(F.col("source_id") == source_id)
        .select("official_url")
        .scalar()
    )


def with_source(df: DataFrame, catalogue_df: DataFrame, source_id: str) -> DataFrame:
    """Add the given source's ID and official URL to every row."""
    return df.withColumns(
        {
            "source_id": F.lit(source_id),
            "source_url": official_url(catalogue_df, source_id),
        }
    )


def count_invalid_statuses(
    catalogue_df: DataFrame, allowed_statuses: Sequence[str] = presets.SOURCE_STATUSES
) -> DataFrame:
    """Count sources per invalid status, ignoring null statuses."""
    rejected_df = get_rejected_sources(catalogue_df, allowed_statuses)
    return rejected_df.groupBy("status").agg(F.count("*").alias("source_count"))


def get_rejected_sources(
    catalogue_df: DataFrame, allowed_statuses: Sequence[str] = presets.SOURCE_STATUSES
) -> DataFrame:
    """Return the sources that cannot be published because their status is invalid."""
    return catalogue_df.where(~F.col("status").isin(*allowed_statuses)).select(
        "source_id", "status"
    )


def require_valid_statuses(catalogue_df: DataFrame, named: int = 100) -> None:
    """Raise ValueError on invalid statuses, listing up to `named` of them and counting the rest."""
    invalid_df = count_invalid_statuses(catalogue_df)
    if listed_statuses := [
        row.status for row in invalid_df.orderBy("status").take(named)
    ]:
        remaining_count = invalid_df.count() - len(listed_statuses)
        raise ValueError(
            f"Invalid source statuses: {listed_statuses}"
            + f" and {remaining_count} more" * (remaining_count > 0)
        )


def source_inventory(
    catalogue_df: DataFrame,
    manifests_df: DataFrame,
    allowed_statuses: Sequence[str] = presets.SOURCE_STATUSES,
) -> DataFrame:
    """Return publishable sources with the latest retrieval time from their parsed manifests."""
    require_columns(catalogue_df, schemas.CATALOGUE_FIELDS, "The source catalogue")
    last_updates_df = manifests_df.groupBy("source_id").agg(
        F.max("retrieved_at").alias("last_successful_update")
    )
    return (
        catalogue_df.where(
            F.col("status").isNull() | F.col("status").isin(*allowed_statuses)
        )
        .join(last_updates_df, "source_id", "left")
        .select(*schemas.INVENTORY_COLUMNS)
    )


def get_manual_sources(catalogue_df: DataFrame, category: str) -> DataFrame:
    """Return the IDs of sources in a category whose `automated_download` is false or null."""
    is_manual = ~F.col("automated_download").eqNullSafe(True)
    return catalogue_df.where(
        (F.col("source_category") == category) & is_manual
    ).select("source_id")


def get_latest_manifests(manifests_df: DataFrame, *columns: str) -> DataFrame:
    """Return the ID and requested columns of the most recently written manifest for each path."""
    selected_df = manifests_df.select("path", "written_at", "manifest_id", *columns)
    return latest_per_key(selected_df, ["path"], ["written_at", "manifest_id"]).drop(
        "written_at"
    )


def inspect_deliveries(files_df: DataFrame) -> DataFrame:
    """Add each file's checksum, size and validation result: empty, invalid_json or accepted."""
    is_invalid_json = F.lower("path").endswith(".json") & ~is_json_value(
        decode_utf8("content")
    )
    failure_conditions = {
        "empty": F.length("content") == 0,
        "invalid_json": is_invalid_json,
    }
    return files_df.withColumns(
        {
            "verdict": first_true(failure_conditions, "accepted"),
            "sha256": F.sha2("content", 256),
            "content_length": F.length("content").cast("bigint"),
        }
    )


def is_fresh(
    as_of: datetime, max_age_days: float = presets.MAX_FILE_AGE_DAYS
) -> Column:
    """Return whether a file has a positive `content_length` and recent `modified_at`. Never null."""
    is_recent = F.col("modified_at") >= F.lit(as_of - timedelta(days=max_age_days))
    return ((F.col("content_length") > 0) & is_recent).eqNullSafe(True)


def check_freshness(
    files_df: DataFrame,
    expected_df: DataFrame,
    as_of: datetime,
    force: bool = False,
    max_age_days: float = presets.MAX_FILE_AGE_DAYS,
) -> DataFrame:
    """Flag which listed or expected paths need a refresh, based on `size` and `modified_at`."""
    existing_df = files_df.select(
        "path", F.col("size").alias("content_length"), "modified_at"
    )
    fresh = is_fresh(as_of, max_age_days)
    return existing_df.join(
        expected_df.select("path").distinct(), "path", "full"
    ).select(
        "path",
        F.col("content_length").isNotNull().alias("file_exists"),
        "content_length",
        "modified_at",
        fresh.alias("is_fresh"),
        (F.lit(force) | ~fresh).alias("needs_refresh"),
    )


def verify_files(files_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Verify each file's `sha256` and `content_length` against its latest manifest."""
    actual_df = files_df.select(
        "path",
        F.col("sha256").alias("actual_sha256"),
        F.col("content_length").alias("actual_length"),
    )
    expected_df = get_latest_manifests(manifests_df, "sha256", "content_length").select(
        "path",
        "manifest_id",
        F.lower("sha256").alias("expected_sha256"),
        F.col("content_length").alias("expected_length"),
    )
    failure_conditions = {
        "file_missing": F.col("actual_length").isNull(),
        "no_manifest": F.col("manifest_id").isNull(),
        "manifest_unusable": F.col("expected_sha256").isNull()
        | F.col("expected_length").isNull(),
        "size_mismatch": F.col("expected_length") != F.col("actual_length"),
        "hash_mismatch": F.col("expected_sha256") != F.col("actual_sha256"),
    }
    joined_df = expected_df.join(actual_df, "path", "full")
    return joined_df.withColumn("verdict", first_true(failure_conditions, "verified"))


def build_download_history(manifests_df: DataFrame) -> DataFrame:
    """Number each path's actual downloads and flag content changes since the previous one."""
    downloads_df = (
        manifests_df.where("downloaded")
        .select("path", "retrieved_at", F.lower("sha256").alias("sha256"))
        .dropna()
        .distinct()
    )
    history = Sequences.of(
        downloads_df, ["path"], ["retrieved_at", "sha256"]
    ).with_columns(
        previous={"before": F.struct("retrieved_at", "sha256")},
        running_sum={"download_number": F.lit(1)},
    )
    return history.rows.select(
        "path",
        F.col("download_number").cast("int"),
        "retrieved_at",
        "sha256",
        F.col("before.retrieved_at").alias("previous_retrieved_at"),
        (F.col("sha256") != F.col("before.sha256")).alias("content_changed"),
    )


def build_folder_inventory(listing_df: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate file counts, sizes and modification times by top-level folder and extension."""
    aggregations = {
        "file_count": F.count("*"),
        "total_bytes": F.sum("content_length"),
        "largest_bytes": F.max("content_length"),
        "empty_count": F.count_if(F.col("content_length") == 0),
        "fresh_count": F.count_if(is_fresh(as_of)),
        "first_modified_at": F.min("modified_at"),
        "last_modified_at": F.max("modified_at"),
    }
    group_keys = {
        "folder": F.regexp_extract("path", r"\A([^/]*)/", 1),
        "extension": F.lower(F.regexp_extract("path", r"\.([^./]*)\z", 1)),
    }
    files_df = listing_df.withColumnRenamed("size", "content_length")
    return files_df.groupBy(*alias_columns(group_keys)).agg(
        *alias_columns(aggregations)
    )
