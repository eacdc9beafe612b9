"""Registry comparisons across territories, with data quality flags.

Rows are aggregated before joining. Unpartitioned windows run over one row per listed region (a
region in the lookup table), plus one row for all unlisted regions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.expressions import (
    ColumnOrName,
    as_column,
    first_true,
    alias_columns,
)
from civiclake.functions.numbers import safe_ratio
from civiclake.operators.common.columns import present_columns
from civiclake.operators.common.ranking import number_rows
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.operators.indicators import (
    reference_date_columns,
    resolve_reference_period,
    sum_count_columns,
    aggregate_registry_counts,
    unpivot_measures,
)

COMPARISON_METHOD = (
    "Ogni ente conta nella regione del comune in cui ha sede, anche se opera altrove."
)


def quality_flag(
    observation_count: ColumnOrName,
    coverage: ColumnOrName,
    min_observations: int = presets.MIN_OBSERVATIONS,
    min_coverage: float = presets.MIN_COVERAGE,
) -> Column:
    """Return a quality flag based on the minimum observation count and coverage thresholds."""
    failure_conditions = {
        "insufficient_observations": as_column(observation_count) < min_observations,
        "limited_coverage": F.coalesce(as_column(coverage) < min_coverage, F.lit(True)),
    }
    return first_true(failure_conditions, "sufficient")


def filter_listed_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter pre-aggregated rows to those whose `region_code` is in `regions`."""
    return df.join(regions, "region_code", "left_semi")


def with_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `region_name`, falling back to the region code for unlisted regions."""
    joined_df = df.join(
        regions.select("region_code", "region_name"), "region_code", "left"
    )
    return joined_df.withColumn("region_name", F.coalesce("region_name", "region_code"))


def _over_all_rows(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def _with_coverage(region_counts: DataFrame) -> DataFrame:
    """Add the coverage rate and quality flag. Null regions count as uncovered and are dropped."""
    has_region = F.col("region_code").isNotNull()
    covered_count = _over_all_rows(F.sum(F.when(has_region, F.col("row_count"))))
    return (
        region_counts.withColumn(
            "coverage_rate",
            safe_ratio(covered_count, _over_all_rows(F.sum("row_count"))),
        )
        .where(has_region)
        .withColumn("quality_flag", quality_flag("row_count", "coverage_rate"))
    )


def _share_columns() -> list[Column]:
    return alias_columns(
        {
            "website_share": safe_ratio("website_count", "row_count"),
            "digital_address_share": safe_ratio("address_count", "row_count"),
        }
    )


def compare_regions(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the registry measures for each listed region in a single pass."""
    listed_code = F.when(F.col("region_name").isNotNull(), F.col("region_code"))
    region_counts_df = (
        aggregate_registry_counts(authorities, "region_code", *reference_date_columns())
        .join(regions, "region_code", "left")
        .groupBy(listed_code.alias("region_code"), "region_name")
        .agg(
            *sum_count_columns(),
            F.max("retrieved_on").alias("retrieved_on"),
            F.max("edited_on").alias("edited_on"),
        )
        .withColumn(
            "period",
            resolve_reference_period(
                _over_all_rows(F.max("retrieved_on")),
                _over_all_rows(F.max("edited_on")),
            ),
        )
    )
    output_cols = {
        "indicator_name": "measure.regional_name",
        "territorial_level": F.lit("regionale"),
        "territorial_code": "region_code",
        "territorial_name": "region_name",
        "reference_period": "period",
        "value": "value",
        "unit": "measure.unit",
        "observation_count": "row_count",
        "coverage_rate": "coverage_rate",
        "source_count": F.lit(1).cast("bigint"),
        "quality_flag": "quality_flag",
        "methodology_note": F.lit(COMPARISON_METHOD),
    }
    return unpivot_measures(_with_coverage(region_counts_df)).select(
        *alias_columns(output_cols)
    )


def compare_regions_by_province_lookup(
    authorities: DataFrame, provinces: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compare regions using the province lookup and count the rows reassigned to another region."""
    is_reassigned = F.col("assumed_region") != F.col("region_code")
    region_counts_df = (
        aggregate_registry_counts(
            authorities, "province_code", F.col("region_code").alias("assumed_region")
        )
        .join(provinces.select("province_code", "region_code"), "province_code", "left")
        .groupBy("region_code")
        .agg(
            *sum_count_columns(),
            F.sum(F.when(is_reassigned, F.col("row_count")).otherwise(0)).alias(
                "reassigned_count"
            ),
        )
    )
    return with_region_name(_with_coverage(region_counts_df), regions).select(
        "region_code",
        "region_name",
        F.col("row_count").alias("authority_count"),
        *_share_columns(),
        "reassigned_count",
        "coverage_rate",
        "quality_flag",
    )


def coverage_rate(authorities: DataFrame, regions: DataFrame) -> Column:
    """Return the fraction of rows that belong to a listed region, as a scalar subquery."""
    counts_df = (
        authorities.groupBy("region_code").count().join(regions, "region_code", "left")
    )
    covered_count = F.when(F.col("region_name").isNotNull(), F.col("count")).otherwise(
        0
    )
    return counts_df.agg(safe_ratio(F.sum(covered_count), F.sum("count"))).scalar()


def roll_up_territories(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up counts and shares in listed regions by municipality, province, region and country."""
    hierarchy = ("region_code", "province_code", "municipality_code")
    level = first_true(
        {
            "comunale": F.col("municipality_code").isNotNull(),
            "provinciale": F.col("province_code").isNotNull(),
            "regionale": F.col("region_code").isNotNull(),
        },
        "nazionale",
    )
    id_cols = present_columns(authorities, ["entry_id", "authority_id"])
    rollup_df = (
        adaptive_lookup(authorities, regions, ["region_code"], id_cols, "left_semi")
        .rollup(*hierarchy)
        .agg(
            F.count("*").alias("row_count"),
            F.count("website").alias("website_count"),
            F.count("digital_address").alias("address_count"),
            F.count_distinct("authority_id").alias("distinct_authorities"),
        )
    )
    return rollup_df.select(
        level.alias("territorial_level"),
        F.coalesce(*reversed(hierarchy), F.lit(presets.COUNTRY_CODE)).alias(
            "territorial_code"
        ),
        F.col("row_count").alias("authority_count"),
        "distinct_authorities",
        *_share_columns(),
        quality_flag("row_count", coverage_rate(authorities, regions)).alias(
            "quality_flag"
        ),
    )


def rank_regions(comparisons: DataFrame, indicator_name: str) -> DataFrame:
    """Rank regions by a share indicator, as a percentage, descending. Quality flags are kept."""
    indicator_df = comparisons.where(F.col("indicator_name") == indicator_name)
    return number_rows(indicator_df, [F.desc("value"), "territorial_code"]).select(
        "territorial_code",
        "territorial_name",
        (F.col("value") * 100).alias("value_percent"),
        "observation_count",
        "quality_flag",
        "position",
    )


def summarize_coverage_by_region(comparisons: DataFrame) -> DataFrame:
    """Return each region's observation count, coverage and quality flag, lowest quality first."""
    output_cols = [
        "territorial_name",
        "observation_count",
        "coverage_rate",
        "quality_flag",
    ]
    sort_cols = ["quality_flag", "observation_count", "territorial_name"]
    return number_rows(comparisons.select(*output_cols).distinct(), sort_cols).select(
        "position", *output_cols
    )


def compute_regional_variation(
    previous_snapshot: DataFrame,
    current_snapshot: DataFrame,
    regions: DataFrame,
    max_change: float = presets.MAX_RELATIVE_CHANGE,
) -> DataFrame:
    """Compare regional measures between two registry snapshots and flag anomalous changes."""

    def compute_measures(authorities: DataFrame, value_col: str) -> DataFrame:
        return unpivot_measures(
            aggregate_registry_counts(authorities, "region_code")
        ).select(
            "region_code",
            F.col("measure.code").alias("measure"),
            F.col("value").alias(value_col),
        )

    previous = F.col("previous_value")
    current = F.col("current_value")
    relative_change = safe_ratio(current - previous, previous)
    both_zero = previous.eqNullSafe(0) & current.eqNullSafe(0)
    # Round to nine decimals so floating-point error cannot flag a change equal to the threshold.
    exceeds_threshold = F.abs(F.round(relative_change, 9)) > max_change
    joined_df = compute_measures(previous_snapshot, "previous_value").join(
        compute_measures(current_snapshot, "current_value"),
        ["region_code", "measure"],
        "full",
    )
    return filter_listed_regions(joined_df, regions).withColumns(
        {
            "relative_change": relative_change,
            "is_anomalous": F.coalesce(exceeds_threshold, ~both_zero),
        }
    )
