"""Streaming transformations and aggregations of the nightly registry updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.dates import leading_day
from civiclake.functions.expressions import alias_columns, named_struct
from civiclake.functions.numbers import safe_ratio
from civiclake.operators.common.skew import latest_per_key
from civiclake.operators.registry.changes import STATE_COLUMNS, has_code
from civiclake.operators.registry.cleaning import standardize_registry
from civiclake.streaming.arrivals import deduplicate_stream

MONITORED_FIELDS = ("website", "digital_address", "municipality_code")


def clean_updates(updates: DataFrame) -> DataFrame:
    """Standardize the updates and deduplicate them by `update_id`."""
    cleaned = standardize_registry(updates).select(
        "update_id", "authority_code", *STATE_COLUMNS
    )
    return deduplicate_stream(cleaned, ["update_id"])


def get_current_authorities(updates: DataFrame) -> DataFrame:
    """Return the latest update and the update count for each authority code.

    Late-arriving rows are counted but never overwrite newer state.
    """
    latest = latest_per_key(
        clean_updates(updates).where(has_code()),
        ["authority_code"],
        ["retrieved_at", "update_id"],
        update_count=F.count("*"),
    )
    return latest.select("authority_code", "update_id", "update_count", *STATE_COLUMNS)


def compute_weekly_activity(updates: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute update count, authority count and digital address share per week and known region.

    Streaming queries do not support distinct counts, so each row is exploded into two events, one
    for the update and one for its authority. The events are deduplicated and then counted.
    """
    group_keys = ["week_start", "region_code"]
    event_structs = F.array(
        named_struct(is_update=F.lit(True), subject=F.col("update_id").cast("string")),
        named_struct(is_update=F.lit(False), subject="authority_code"),
    )
    events = (
        standardize_registry(updates)
        .withColumn("week_start", F.trunc(leading_day("retrieved_at"), "week"))
        .select(
            *group_keys,
            F.col("digital_address").isNotNull().alias("has_address"),
            F.inline(event_structs),
        )
        .dropna()
    )
    update_count = F.count_if("is_update")
    with_address_count = F.count_if(F.col("is_update") & F.col("has_address"))
    metrics = {
        "update_count": update_count,
        "authority_count": F.count_if(~F.col("is_update")),
        "digital_address_share": safe_ratio(with_address_count, update_count),
    }
    return (
        deduplicate_stream(events, [*group_keys, "is_update", "subject"])
        .groupBy(*group_keys)
        .agg(*alias_columns(metrics))
        .join(regions, "region_code")
        .select(*group_keys, "region_name", *metrics)
    )


def compute_nightly_quality(
    updates: DataFrame,
    fields: Sequence[str] = MONITORED_FIELDS,
    max_missing_share: float = presets.MAX_MISSING_SHARE,
) -> DataFrame:
    """Count nulls per download day and field, over all delivered rows.

    A check has status `warn` if its null share exceeds `max_missing_share`.
    """
    checks = [
        named_struct(
            check_name=F.lit(f"missing_{name}"),
            affected_rows=F.count_if(F.col(name).isNull()),
        )
        for name in fields
    ]
    missing_share = safe_ratio("affected_rows", "total_rows")
    return (
        standardize_registry(updates)
        .groupBy(F.substring("retrieved_at", 1, 10).alias("download_day"))
        .agg(F.array(*checks).alias("checks"), F.count("*").alias("total_rows"))
        .select("download_day", F.inline("checks"), "total_rows")
        .withColumn("affected_share", missing_share)
        .withColumn(
            "check_status",
            F.when(missing_share > max_missing_share, "warn").otherwise("pass"),
        )
    )
