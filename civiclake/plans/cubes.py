"""Statistical cube jobs: decoding, merging releases, and international comparisons."""

from pyspark.sql import DataFrame, SparkSession

from civiclake import presets
from civiclake.operators.cubes import decoding, releases, series
from civiclake.operators.indicators import build_observation_indicators
from civiclake.session import run_concurrently
from civiclake.sources.jsonstat import estimate_expansion_tasks, inspect_documents
from civiclake.sources.lake import CUBE_CATALOG, CUBE_OBSERVATIONS, Lake, quarantine
from civiclake.sources.merge_table import MergeTable
from civiclake.sources.tables import split_by_id_range, load_input, load_optional_input
from civiclake.storage import checkpoint, release


class MergedReleases:
    """Persistent table holding the latest value of each cell in each dataset."""

    def __init__(self, lake: Lake):
        self.table = MergeTable(
            lake.spark,
            lake.folder("clean", "merged_observations"),
            releases.combine_releases,
        )

    def merge(self, documents: DataFrame) -> None:
        """Upsert releases in any order, skipping documents that have already been merged."""
        if (processed_df := self.table.receipts()) is not None:
            documents = documents.join(processed_df, "document_id", "left_anti")
        self.table.merge(
            releases.merged_cells(documents), documents.select("document_id")
        )


def build_current_indicators(
    documents: DataFrame, peers_along: str | None = None
) -> DataFrame:
    """Build indicator rows from each dataset's latest valid release, without expanding older ones."""
    latest_df = releases.current_documents(documents)
    passthrough_cols = [
        "document_id",
        "position",
        *(["peer_group"] if peers_along else []),
    ]
    return build_observation_indicators(
        decoding.observations(latest_df, peers_along=peers_along), passthrough_cols
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "cube_documents")


def cube_catalog(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Catalog and validate all cube documents. If `strict`, fail on any invalid document."""
    catalog_df = decoding.build_catalog(_load_documents(spark, data_dir)).drop(
        "retrieved_at"
    )
    if strict:
        decoding.require_valid_documents(catalog_df)
    return catalog_df


def cube_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered codes and labels for each dimension of each valid cube."""
    return decoding.extract_code_lists(_load_documents(spark, data_dir))


def cube_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of valid cubes, including empty ones to distinguish missing from zero."""
    return decoding.full_grid(_load_documents(spark, data_dir))


def clean_cube_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the numeric cells of all valid cubes and quarantine invalid documents.

    The stored table also includes the names, codes and labels of all dimensions as array columns.
    """
    lake = Lake(spark, output_dir)
    raw_df = load_optional_input(spark, data_dir, "cube_documents")
    documents_df = checkpoint(inspect_documents(raw_df))

    def publish_catalog() -> None:
        catalog_df = lake.publish(CUBE_CATALOG, decoding.build_catalog(documents_df))
        invalid_df = catalog_df.select("document_id", "dataset_code", "error").dropna(
            subset="error"
        )
        lake.publish(quarantine("cube_documents"), invalid_df)

    def publish_observations() -> DataFrame:
        observations_df = decoding.observations(
            documents_df, tasks=estimate_expansion_tasks(documents_df)
        )
        return lake.publish(CUBE_OBSERVATIONS, observations_df)

    published_df, _ = run_concurrently(spark, [publish_observations, publish_catalog])
    release(documents_df)
    return published_df.drop(*decoding.ALL_DIMENSIONS)


def cube_long_table(
    spark: SparkSession, data_dir: str, max_dimensions: int = 1000
) -> DataFrame:
    """Return all observations, with code and label columns for every dimension in any cube.

    Dimensions with conflicting or non-Latin names are given a name prefixed with "dimension_".
    """
    return decoding.build_long_table(_load_documents(spark, data_dir), max_dimensions)


def slice_cube(
    spark: SparkSession,
    data_dir: str,
    geographies: tuple[str, ...] = presets.COMPARED_GEOGRAPHIES,
    first_year: int = presets.FIRST_ANALYSIS_YEAR,
    last_year: int = presets.LAST_ANALYSIS_YEAR,
) -> DataFrame:
    """Return the observations for the given geographies and year range.

    Filters are pushed down into each cube, so excluded cells are never shuffled or expanded.
    """
    filters = decoding.build_geo_time_filters(geographies, first_year, last_year)
    return decoding.observations(
        _load_documents(spark, data_dir), where=filters
    ).select(
        "document_id",
        "position",
        "dataset_code",
        *presets.CUBE_DIMENSIONS,
        "value",
        "status",
    )


def cube_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current release of each dataset as indicator rows with stable IDs."""
    return build_current_indicators(_load_documents(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best series for country comparison: headline indicator, total population, percent."""
    return series.select_comparable_series(cube_indicators(spark, data_dir))


def series_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the selected series for charting: one row per year, one column per compared territory."""
    return series.pivot_by_territory(select_series(spark, data_dir))


def gap_to_european_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's gap to the European value and its rank, with other dimensions fixed."""
    return series.compare_to_benchmark(
        build_current_indicators(_load_documents(spark, data_dir), "geo")
    )


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each annual series and project it one year ahead."""
    return series.fit_linear_trends(
        build_current_indicators(_load_documents(spark, data_dir), "time")
    )


def cube_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, revised and unchanged observations in each release."""
    return releases.revisions(_load_documents(spark, data_dir))


def cube_definition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each dataset's dimensions, codes and labels between releases."""
    return releases.definition_changes(_load_documents(spark, data_dir))


def upsert_cube_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert all releases in `runs` batches, applying revisions without deleting any cells."""
    merged_releases = MergedReleases(Lake(spark, output_dir))
    for batch_df in split_by_id_range(
        _load_documents(spark, data_dir), "document_id", runs
    ):
        merged_releases.merge(batch_df)
    merged_releases.table.compact()
    return merged_releases.table.read().drop("retrieved_at")
