"""Registry change tracking: snapshots, version history and field-level changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import first_true, named_struct
from civiclake.operators.common.sequences import Sequences
from civiclake.operators.common.skew import latest_per_key
from civiclake.operators.registry.cleaning import standardize_registry

# Columns retained from each authority record, in addition to its code.
STATE_COLUMNS = (
    "authority_id",
    "authority_name_standardized",
    "authority_type",
    "territorial_level",
    "municipality_code",
    "region_code",
    "website",
    "digital_address",
    "retrieved_at",
)

# A change in any of these fields creates a new version of the authority.
TRACKED_FIELDS = (
    "authority_name_standardized",
    "authority_type",
    "municipality_code",
    "website",
    "digital_address",
)

# "entry" sorts before "update", so every update comes after the full load.
RECORD_ORDER = ("origin", "retrieved_at", "record_id")


def has_code() -> Column:
    """Return whether a record has a non-empty authority code to identify it. Never null."""
    return F.coalesce(F.col("authority_code") != "", F.lit(False))


def build_registry_records(raw_df: DataFrame, origin: str) -> DataFrame:
    """Standardize rows from the full load (origin "entry") or nightly updates ("update")."""
    return standardize_registry(raw_df).select(
        "authority_code",
        F.lit(origin).alias("origin"),
        F.col(f"{origin}_id").alias("record_id"),
        *STATE_COLUMNS,
    )


def current_records(records: DataFrame) -> DataFrame:
    """Return the entire latest record per authority code, regardless of duplicates or input order."""
    return latest_per_key(records.where(has_code()), ["authority_code"], RECORD_ORDER)


def get_records_as_of(records: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest record per authority code as of the end of `as_of_date`.

    The result is empty before the first dated download. From then on, undated full-load rows are
    included, and undated updates are included if they were delivered before the first update
    dated after `as_of_date`.
    """
    is_after_cutoff = F.substring("retrieved_at", 1, 10) > as_of_date.isoformat()
    is_update = F.col("origin") == "update"
    record_id = F.col("record_id")
    has_history, next_update_id = records.agg(
        F.count_if(~is_after_cutoff) > 0,
        F.min(F.when(is_after_cutoff & is_update, record_id)),
    ).first()
    is_excluded = F.coalesce(
        is_after_cutoff, is_update & (record_id > next_update_id), F.lit(False)
    )
    return current_records(records.where(F.lit(has_history) & ~is_excluded))


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per authority, adding a version when a tracked field changes."""
    tracked_values = F.struct(*TRACKED_FIELDS)
    keyed_df = records.where(has_code()).select(
        "authority_code", *RECORD_ORDER, *TRACKED_FIELDS
    )
    versions = (
        Sequences.of(keyed_df, ["authority_code"], RECORD_ORDER)
        .with_columns(previous={"before": tracked_values})
        .where(~tracked_values.eqNullSafe(F.col("before")))
        .with_columns(
            running_sum={"version_number": F.lit(1)},
            following={"next": F.struct("retrieved_at")},
        )
    )
    return versions.rows.select(
        "authority_code",
        F.col("version_number").cast("int"),
        *TRACKED_FIELDS,
        F.col("retrieved_at").alias("valid_from"),
        F.col("next.retrieved_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def detect_field_changes(records: DataFrame) -> DataFrame:
    """Return a row per authority and tracked field whose latest value differs from the full load."""
    tracked_values = F.struct(*TRACKED_FIELDS)
    sort_key = F.struct(*RECORD_ORDER)
    states_df = (
        records.where(has_code())
        .groupBy("authority_code")
        .agg(
            F.max_by(
                tracked_values, F.when(F.col("origin") == "entry", sort_key)
            ).alias("before"),
            F.max_by(tracked_values, sort_key).alias("after"),
        )
    )
    field_comparisons = [
        named_struct(
            field=F.lit(name), old_value=f"before.{name}", new_value=f"after.{name}"
        )
        for name in TRACKED_FIELDS
    ]
    change_conditions = {
        "new_authority": F.col("before").isNull(),
        "filled": F.col("old_value").isNull(),
        "cleared": F.col("new_value").isNull(),
    }
    return (
        states_df.where(~F.col("before").eqNullSafe(F.col("after")))
        .select("authority_code", "before", F.inline(F.array(*field_comparisons)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumn("change_kind", first_true(change_conditions, "changed"))
        .drop("before")
    )
