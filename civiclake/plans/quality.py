"""Data quality jobs for raw inputs and published datasets. Checks never modify the data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.functions.text import clean_code
from civiclake.operators import quality
from civiclake.operators.common.summaries import row_counts
from civiclake.operators.indicators import (
    combine_indicators,
    compute_indicators_by_type,
)
from civiclake.operators.quality import (
    Exists,
    HasColumns,
    InRange,
    MaxNullShare,
    OneOf,
    Rule,
    UniqueKey,
)
from civiclake.plans.indicators import load_cube_indicators
from civiclake.plans.provenance import build_source_inventory
from civiclake.plans.registry import clean_registry
from civiclake.plans.territories import publish_comparisons
from civiclake.session import run_concurrently
from civiclake.sources.lake import (
    AUTHORITIES,
    INDICATORS,
    QUALITY_REPORT,
    SOURCE_INVENTORY,
    TERRITORIAL_COMPARISONS,
    Dataset,
    Lake,
)
from civiclake.sources.tables import input_path, load_input, load_optional_input
from civiclake.storage import checkpoint, exists, release

VALID_STATUS = OneOf("status", presets.SOURCE_STATUSES, "valid_source_status")

# Each published dataset is also checked for existence and for its required columns.
PUBLISHED_RULES: Mapping[Dataset, Sequence[Rule]] = {
    SOURCE_INVENTORY: (UniqueKey(["source_id"]), VALID_STATUS),
    AUTHORITIES: (
        UniqueKey(["authority_id"]),
        MaxNullShare("source_url"),
        MaxNullShare("municipality_code"),
        MaxNullShare("website"),
    ),
    INDICATORS: (
        UniqueKey(["indicator_id"]),
        MaxNullShare("value"),
        InRange("observation_count", minimum=0),
    ),
    TERRITORIAL_COMPARISONS: (
        UniqueKey(["indicator_name", "territorial_code", "reference_period"]),
        InRange("coverage_rate", minimum=0, maximum=1),
        InRange("observation_count", minimum=0),
    ),
}

RAW_INPUT_RULES: Mapping[str, Sequence[Rule]] = {
    "administrative_procedures": (
        HasColumns(
            ["procedure_id", "procedure_name_original", "procedure_name_standardized"]
        ),
        UniqueKey(["procedure_id"]),
        MaxNullShare("authority_code"),
        InRange("statutory_deadline_days", minimum=1, maximum=365),
        MaxNullShare("procedure_name_standardized"),
    ),
    "legal_provisions": (
        UniqueKey([*schemas.PROVISION_LOCATION_COLUMNS, "valid_from"]),
        MaxNullShare("provision_text"),
        MaxNullShare("valid_to"),
    ),
    "source_catalogue": (Exists(), UniqueKey(["source_id"]), VALID_STATUS),
}

# Foreign keys: (child table, child key, parent table, parent key, function applied to both keys).
TABLE_LINKS = (
    ("legal_provisions", "act_id", "legal_acts", "act_id", F.col),
    ("provision_reviews", "provision_id", "legal_provisions", "provision_id", F.col),
    (
        "administrative_procedures",
        "authority_code",
        "registry_entries",
        "codice_ipa",
        clean_code,
    ),
    ("download_manifests", "path", "landed_files", "path", F.col),
    ("landed_files", "source_id", "source_catalogue", "source_id", F.col),
)

_PROSE = ("description", "generated_at")


def publish_quality_report(
    lake: Lake, rules: Mapping[Dataset, Sequence[Rule]] = PUBLISHED_RULES
) -> DataFrame:
    """Validate the stored datasets and publish the report. Failed checks do not fail the job."""
    tables = {dataset.name: lake.find(dataset) for dataset in rules}
    suites = {
        dataset.name: (Exists(), HasColumns(dataset.required), *suite)
        for dataset, suite in rules.items()
    }
    return lake.publish(QUALITY_REPORT, quality.run_checks(lake.spark, tables, suites))


def _publish_checked_datasets(lake: Lake, data_dir: str) -> None:
    """Publish the datasets to validate, cleaning the registry once and reusing the stored table."""
    spark = lake.spark
    authorities, cube_indicators, _ = run_concurrently(
        spark,
        [
            partial(clean_registry, spark, data_dir, lake.root),
            lambda: checkpoint(load_cube_indicators(spark, data_dir)),
            partial(build_source_inventory, spark, data_dir, lake.root),
        ],
    )
    catalogue = load_input(spark, data_dir, "source_catalogue")
    indicators = combine_indicators(
        compute_indicators_by_type(authorities), cube_indicators, catalogue
    )
    publish_jobs = [
        partial(lake.publish, replace(INDICATORS, cheap=True), indicators),
        partial(publish_comparisons, lake, data_dir, authorities),
    ]
    run_concurrently(spark, publish_jobs)
    release(cube_indicators)


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the inventory, authorities, indicators and comparisons stored under `output_dir`.

    If `output_dir` is None, the datasets are first built from the inputs in a temporary directory,
    which previews the result of a refresh.
    """
    lake = Lake(spark, output_dir)
    if output_dir is None:
        _publish_checked_datasets(lake, data_dir)
    return publish_quality_report(lake)


def failing_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return warnings and failures from the stored quality report, generating it if missing."""
    report = Lake(spark, output_dir).find(QUALITY_REPORT, quality.REPORT_SCHEMA)
    if report is None:
        report = quality_report(spark, data_dir, output_dir)
    return quality.filter_warnings_and_failures(report).drop(*_PROSE)


def raw_input_checks(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Sequence[Rule]] = RAW_INPUT_RULES,
) -> DataFrame:
    """Validate the raw inputs against rule suites keyed by table name."""
    tables = {
        name: load_input(spark, data_dir, name, spread=False)
        for name in rules
        if exists(spark, input_path(data_dir, name))
    }
    return quality.run_checks(spark, tables, rules).drop(*_PROSE)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a missing act, provision, authority, file or source."""

    def load_keys(table: str, key: Column) -> DataFrame:
        return load_input(spark, data_dir, table, spread=False).select(key)

    orphan_counts = (
        quality.count_orphans(
            load_keys(child, key_fn(child_key)), load_keys(parent, key_fn(parent_key))
        ).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, child_key, parent, parent_key, key_fn in TABLE_LINKS
    )
    return reduce(DataFrame.union, orphan_counts)


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table, reporting zero for missing tables."""
    return row_counts(
        {
            name: load_optional_input(spark, data_dir, name, False)
            for name in schemas.INPUT_SCHEMAS
        }
    )
