"""Change tracking jobs for the nightly registry updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.operators.registry import changes
from civiclake.operators.registry.territories import compute_regional_variation
from civiclake.sources.lake import Dataset, Lake
from civiclake.sources.merge_table import MergeTable
from civiclake.sources.tables import split_by_id_range, load_input
from civiclake.storage import checkpoint, release


class CurrentRegistry:
    """Current-state table of authorities, with a quarantine table for records without a code."""

    def __init__(self, lake: Lake):
        self.table = MergeTable(
            lake.spark,
            lake.folder("clean", "current_authorities"),
            changes.current_records,
        )
        self.quarantine = MergeTable(
            lake.spark,
            lake.folder("quarantine", "records_without_code"),
            DataFrame.distinct,
        )

    def merge(self, raw_df: DataFrame, origin: str) -> None:
        """Upsert a snapshot ("entry") or updates ("update"). Idempotent and order-independent."""
        records = checkpoint(changes.build_registry_records(raw_df, origin))
        self.quarantine.merge(records.where(~changes.has_code()))
        self.table.merge(changes.current_records(records))
        release(records)


def _load_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = changes.build_registry_records(
        load_input(spark, data_dir, "registry_entries"), "entry"
    )
    updates = changes.build_registry_records(
        load_input(spark, data_dir, "registry_updates"), "update"
    )
    return entries.unionByName(updates)


def upsert_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Store the full snapshot, upsert the updates in `runs` batches, and return the table."""
    registry = CurrentRegistry(Lake(spark, output_dir))
    registry.merge(load_input(spark, data_dir, "registry_entries"), "entry")
    updates = load_input(spark, data_dir, "registry_updates")
    for batch in split_by_id_range(updates, "update_id", runs):
        registry.merge(batch, "update")
    registry.table.compact()
    return registry.table.read()


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each authority's SCD Type 2 history, with validity intervals from download times."""
    history = changes.build_version_history(_load_all_records(spark, data_dir))
    return Lake(spark, output_dir).publish(
        Dataset("authority_history", "processed"), history
    )


def registry_as_of(
    spark: SparkSession, data_dir: str, day: date = presets.REGISTRY_AS_OF
) -> DataFrame:
    """Return the registry as of the end of `day`, to reproduce figures published at that time."""
    return changes.get_records_as_of(_load_all_records(spark, data_dir), day)


def registry_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the updates made to each authority."""
    return changes.detect_field_changes(_load_all_records(spark, data_dir))


def refresh_variation(
    spark: SparkSession, data_dir: str, max_change: float = presets.MAX_RELATIVE_CHANGE
) -> DataFrame:
    """Flag regional metrics whose relative change after the updates exceeds `max_change`."""
    input_cols = ("authority_code", "region_code", "website", "digital_address")
    records = _load_all_records(spark, data_dir).select(
        *input_cols, *changes.RECORD_ORDER
    )
    baseline = changes.current_records(records.where(F.col("origin") == "entry"))
    regions = load_input(spark, data_dir, "region_codes")
    return compute_regional_variation(
        baseline, changes.current_records(records), regions, max_change
    )
