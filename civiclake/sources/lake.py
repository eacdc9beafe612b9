"""Published dataset definitions and the layered data lake that stores them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civiclake import jvm, presets, schemas, storage
from civiclake.operators.common.columns import present_columns, require_columns
from civiclake.operators.common.ranking import (
    INPUT_ORDER,
    sort_nulls_last,
    with_input_order,
)
from civiclake.session import run_concurrently
from civiclake.sources.tables import list_previous_paths, read_table, replace_table


@dataclass(frozen=True)
class Dataset:
    """Storage location and settings for a table. Reads use the first of its `formats`.

    Rows are sorted by `order`, with `ties` as tiebreakers. If `ties` is None, tied rows keep their
    input order. A `cheap` dataset comes directly from a scan or shuffle and is not checkpointed.
    """

    name: str
    layer: str
    formats: tuple[str, ...] = ("parquet",)
    order: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    cheap: bool = False
    ties: tuple[str, ...] | None = None


PARQUET_AND_CSV = ("parquet", "csv")

AUTHORITIES = Dataset(
    "authorities",
    "clean",
    PARQUET_AND_CSV,
    order=(
        "territorial_level",
        "authority_type",
        "authority_name_standardized",
        "entry_id",
    ),
    required=schemas.REQUIRED_AUTHORITY_COLUMNS,
    ties=(),
)
WORKBOOK_AUTHORITIES = Dataset("workbook_authorities", "clean", PARQUET_AND_CSV)
LEGAL_ACTS = Dataset(
    "legal_acts", "clean", order=("publication_date", "act_id"), cheap=True
)
LEGAL_PROVISIONS = Dataset(
    "legal_provisions", "clean", order=schemas.PROVISION_LOCATION_COLUMNS
)
PROCEDURES = Dataset(
    "administrative_procedures", "clean", order=("procedure_id",), cheap=True, ties=()
)
CUBE_CATALOG = Dataset("cube_catalog", "clean")
CUBE_OBSERVATIONS = Dataset(
    "cube_observations",
    "clean",
    order=presets.CUBE_DIMENSIONS,
    ties=("document_id", "position"),
)
SOURCE_INVENTORY = Dataset(
    "source_inventory",
    "processed",
    ("csv",),
    order=("source_category", "source_id"),
    required=schemas.INVENTORY_COLUMNS,
    ties=(),
)
INDICATORS = Dataset(
    "indicators",
    "processed",
    PARQUET_AND_CSV,
    order=(
        "dimension",
        "indicator_code",
        "territorial_code",
        "reference_period",
        "breakdown_code",
    ),
    required=schemas.REQUIRED_INDICATOR_COLUMNS,
    ties=("indicator_id", "value"),
)
TERRITORIAL_COMPARISONS = Dataset(
    "territorial_comparisons",
    "processed",
    PARQUET_AND_CSV,
    order=("indicator_name", "territorial_code", "reference_period"),
    required=schemas.REQUIRED_COMPARISON_COLUMNS,
    ties=(),
)
QUALITY_REPORT = Dataset(
    "data_quality_report",
    "quality",
    ("csv",),
    order=("severity", "dataset_name", "check_name"),
)


def quarantine(name: str) -> Dataset:
    """Define a quarantine dataset for one type of rejected record, with rejection reasons."""
    return Dataset(name, "quarantine")


class Lake:
    """An output folder with one subfolder per layer.

    `root` defaults to a new folder under `spark.checkpoint.dir`, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else storage.new_scratch_path(spark, "lake")

    def folder(self, *segments: str) -> str:
        """Build a path under the lake root."""
        return storage.join_path(self.root, *segments)

    def path(self, dataset: Dataset, file_format: str | None = None) -> str:
        """Return a dataset's path for the given format, defaulting to its first format."""
        return self.folder(
            dataset.layer, f"{dataset.name}.{file_format or dataset.formats[0]}"
        )

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite a dataset in all its formats at once and return the stored table.

        Sorting samples its input, so the input is checkpointed to avoid computing it twice. That
        is the only temporary copy: all formats are written from the shuffle files of one sort.
        """
        require_columns(df, dataset.required, dataset.name)
        sort_cols = present_columns(df, dataset.order)
        tiebreakers = dataset.ties
        output_df = df
        checkpoints = []
        is_multi_format = len(dataset.formats) > 1
        if not dataset.cheap and (sort_cols or is_multi_format):
            if sort_cols and tiebreakers is None:
                output_df = with_input_order(df)
                tiebreakers = [INPUT_ORDER]
            checkpoints.append(output_df := storage.checkpoint(output_df))
            if jvm.partition_count(output_df) == 1:
                # An explicit single partition lets Spark sort without sampling or shuffling.
                output_df = output_df.coalesce(1)
        output_df = sort_nulls_last(output_df, sort_cols, tiebreakers)
        if sort_cols and is_multi_format:
            output_df = jvm.materialize_shuffle(output_df)
        replace_table(
            output_df,
            [self.path(dataset, file_format) for file_format in dataset.formats],
        )
        storage.release(*checkpoints)
        return read_table(self.spark, self.path(dataset), df.schema)

    def publish_all(
        self, outputs: Mapping[Dataset, DataFrame]
    ) -> dict[Dataset, DataFrame]:
        """Publish several datasets concurrently and return the stored tables."""
        writes = [partial(self.publish, dataset, df) for dataset, df in outputs.items()]
        return dict(zip(outputs, run_concurrently(self.spark, writes)))

    def find(self, dataset: Dataset, schema: str | None = None) -> DataFrame | None:
        """Read a dataset. Return None if it was never written or its last write is incomplete."""
        path = self.path(dataset)
        if storage.exists(self.spark, storage.join_path(path, "_temporary")):
            return None
        try:
            return read_table(self.spark, path, schema)
        except FileNotFoundError:
            return None

    def previous(self, dataset: Dataset, schema: str | None = None) -> DataFrame | None:
        """Read the previous version of a dataset, or return None if there is none."""
        previous_paths = list_previous_paths(self.spark, self.path(dataset))
        return (
            read_table(self.spark, previous_paths[0], schema)
            if previous_paths
            else None
        )

    def read(self, dataset: Dataset, schema: str | None = None) -> DataFrame:
        """Read a dataset published by an upstream step. Raise FileNotFoundError if missing."""
        df = self.find(dataset, schema)
        if df is None:
            raise FileNotFoundError(
                f"{dataset.name} has not been published under {self.root}"
            )
        return df
