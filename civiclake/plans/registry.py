"""Cleaning, profiling and duplicate detection jobs for the registry of public authorities."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.operators.common import summaries
from civiclake.operators.common.columns import present_columns
from civiclake.operators.common.ranking import sort_nulls_last
from civiclake.operators.provenance import with_source
from civiclake.operators.registry import duplicates, profiles, type_model
from civiclake.operators.registry.cleaning import standardize_registry
from civiclake.sources.lake import AUTHORITIES, Dataset, Lake
from civiclake.sources.tables import load_input, read_table, replace_table

log = logging.getLogger(__name__)


def load_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and standardise the registry without adding provenance or publishing it."""
    return standardize_registry(load_input(spark, data_dir, "registry_entries"))


def clean_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the registry as the authorities table, with one cleaned row per raw row.

    An empty registry indicates a failed download, so the job fails before overwriting any output.
    """
    if load_input(spark, data_dir, "registry_entries", spread=False).isEmpty():
        raise ValueError(f"The registry in {data_dir} has no rows")
    catalogue = load_input(spark, data_dir, "source_catalogue")
    df = with_source(
        load_authorities(spark, data_dir), catalogue, presets.REGISTRY_SOURCE_ID
    )
    authorities = df.select(
        *present_columns(df, ["entry_id"]), *schemas.AUTHORITY_COLUMNS
    )
    return Lake(spark, output_dir).publish(AUTHORITIES, authorities)


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's cleaned name and type, and the canonical name used for matching."""
    return load_authorities(spark, data_dir).select(
        "entry_id",
        "authority_name_original",
        "authority_name_standardized",
        "authority_type",
    )


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised authority and municipality codes, with derived region and province codes."""
    return load_authorities(spark, data_dir).select(
        "entry_id",
        "authority_code",
        "municipality_code",
        "region_code",
        "province_code",
    )


def classify_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each authority's territorial level from keywords in its type and name."""
    return load_authorities(spark, data_dir).select("entry_id", "territorial_level")


def pick_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one digital address per authority, preferring certified email."""
    return load_authorities(spark, data_dir).select("entry_id", "digital_address")


def stable_authority_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's ID with the code and canonical name hashed to produce it."""
    return load_authorities(spark, data_dir).select(
        "entry_id", "authority_id", "authority_code", "authority_name_standardized"
    )


def mark_duplicate_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry rows, flagging those with a duplicate ID or code."""
    return duplicates.flag_duplicate_authorities(load_authorities(spark, data_dir))


def authority_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registry rows linked transitively by shared codes, tax codes or addresses."""
    return duplicates.cluster_authorities(load_authorities(spark, data_dir))


def similar_authority_names(
    spark: SparkSession, data_dir: str, edits: int = 2
) -> DataFrame:
    """Find pairs of names in the same municipality within an edit distance of `edits`."""
    return duplicates.find_similar_names(load_authorities(spark, data_dir), edits)


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates for the website, digital address and municipality code."""
    columns = ["website", "digital_address", "municipality_code"]
    return summaries.null_rates(load_authorities(spark, data_dir), columns)


def top_authority_types(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the most frequent authority types as chart data."""
    return profiles.get_most_frequent_types(load_authorities(spark, data_dir), count)


def top_level_type_groups(
    spark: SparkSession, data_dir: str, count: int = 30
) -> DataFrame:
    """Return the largest groups of authorities by territorial level and type."""
    group_keys = ["territorial_level", "authority_type"]
    authorities = load_authorities(spark, data_dir)
    groups = summaries.largest_groups(authorities, group_keys, count, "authority_count")
    return groups.select("position", *group_keys, "authority_count")


def approx_registry_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authority, municipality and address counts, per region and overall."""
    columns_by_alias = {
        "authority_estimate": "authority_id",
        "municipality_estimate": "municipality_code",
        "address_estimate": "digital_address",
    }
    return profiles.estimate_distincts_by_region(
        load_authorities(spark, data_dir),
        load_input(spark, data_dir, "region_codes"),
        columns_by_alias,
    )


def predict_authority_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each authority's type from its name and report the accuracy on held-out rows.

    Predictions are stored in a separate column and table; the registry's types are not modified.
    """
    lake = Lake(spark, output_dir)
    predictions = lake.publish(
        Dataset("authority_type_predictions", "processed"),
        type_model.predict_types(load_authorities(spark, data_dir)),
    )
    accuracy = type_model.evaluate_type_predictions(predictions)
    report = lake.publish(Dataset("authority_type_accuracy", "quality"), accuracy)
    log.info("Type model: %s", report.first().asDict())
    return predictions


def export_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sort_by: tuple[str, ...] = (),
) -> DataFrame:
    """Export the raw registry as Parquet, CSV and JSON, and read back format-sensitive columns."""
    lake = Lake(spark, output_dir)
    registry = load_input(spark, data_dir, "registry_entries")
    output_cols = [
        "entry_id",
        "codice_ipa",
        "denominazione_ente",
        "codice_fiscale_ente",
    ]
    output_cols += ["codice_comune_istat", "indirizzo", "sito_istituzionale"]

    paths = {
        file_format: lake.folder("exports", f"registry_entries.{file_format}")
        for file_format in ("parquet", "csv", "json")
    }
    replace_table(sort_nulls_last(registry, sort_by), list(paths.values()))
    reloaded_dfs = (
        read_table(spark, path, registry.schema).select(
            F.lit(file_format).alias("file_format"), *output_cols
        )
        for file_format, path in paths.items()
    )
    return reduce(DataFrame.union, reloaded_dfs)
