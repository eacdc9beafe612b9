"""Jobs that compare registry metrics across regions, provinces and municipalities."""

from pyspark.sql import DataFrame, SparkSession

from civiclake import presets, schemas
from civiclake.operators.provenance import with_source
from civiclake.operators.registry import territories
from civiclake.plans.registry import load_authorities
from civiclake.sources.lake import TERRITORIAL_COMPARISONS, Lake
from civiclake.sources.tables import load_input


def _build_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = load_input(spark, data_dir, "region_codes")
    return territories.compare_regions(load_authorities(spark, data_dir), regions)


def publish_comparisons(lake: Lake, data_dir: str, authorities: DataFrame) -> DataFrame:
    """Compare `authorities` by region and publish the result with provenance columns."""
    regions = load_input(lake.spark, data_dir, "region_codes")
    catalogue = load_input(lake.spark, data_dir, "source_catalogue")
    comparisons = with_source(
        territories.compare_regions(authorities, regions),
        catalogue,
        presets.REGISTRY_SOURCE_ID,
    )
    columns = (
        *schemas.REQUIRED_COMPARISON_COLUMNS,
        "source_id",
        "source_url",
        "methodology_note",
    )
    return lake.publish(TERRITORIAL_COMPARISONS, comparisons.select(*columns))


def regional_comparisons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the authority count and digital shares for each region, with quality flags."""
    return publish_comparisons(
        Lake(spark, output_dir), data_dir, load_authorities(spark, data_dir)
    )


def regional_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count and coverage rate for each region's comparison."""
    return territories.summarize_coverage_by_region(_build_comparisons(spark, data_dir))


def regional_address_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the percentage of authorities with a digital address, for charting."""
    indicator = presets.DIGITAL_ADDRESS_SHARE.regional_name
    return territories.rank_regions(_build_comparisons(spark, data_dir), indicator)


def comparisons_by_province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions using the province lookup table instead of the municipality code prefix."""
    return territories.compare_regions_by_province_lookup(
        load_authorities(spark, data_dir),
        load_input(spark, data_dir, "province_codes"),
        load_input(spark, data_dir, "region_codes"),
    )


def territorial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and digital shares at every level from municipality to country."""
    regions = load_input(spark, data_dir, "region_codes")
    return territories.roll_up_territories(load_authorities(spark, data_dir), regions)
