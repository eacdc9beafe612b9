"""Jobs that publish indicators from the registry and the statistical cubes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.common.ranking import top_rows
from civiclake.operators.indicators import (
    combine_indicators,
    compute_indicators_by_type,
)
from civiclake.plans.cubes import build_current_indicators
from civiclake.plans.registry import load_authorities
from civiclake.sources.lake import INDICATORS, Lake
from civiclake.sources.tables import load_input, load_optional_input


def load_cube_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load indicators from the current cubes; return no rows if `cube_documents` is missing."""
    return build_current_indicators(
        load_optional_input(spark, data_dir, "cube_documents")
    )


def registry_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute authority count and digital coverage indicators, overall and by authority type."""
    return compute_indicators_by_type(load_authorities(spark, data_dir))


def build_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish registry indicators and any available cube indicators as one table."""
    indicators = combine_indicators(
        registry_indicators(spark, data_dir),
        load_cube_indicators(spark, data_dir),
        load_input(spark, data_dir, "source_catalogue"),
    )
    return Lake(spark, output_dir).publish(INDICATORS, indicators)


def indicator_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first `count` rows of the indicator table in its published sort order."""
    preview_columns = ["indicator_id", *INDICATORS.order, "value"]
    indicators = registry_indicators(spark, data_dir).unionByName(
        load_cube_indicators(spark, data_dir), allowMissingColumns=True
    )
    sort_order = [
        F.asc_nulls_last(name) for name in (*INDICATORS.order, *INDICATORS.ties)
    ]
    return top_rows(indicators.select(*preview_columns), sort_order, count).select(
        "position", *preview_columns
    )
