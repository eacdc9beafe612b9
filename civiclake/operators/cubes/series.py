"""International comparisons and trends, computed on the indicator rows of statistical cubes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.dates import whole_year
from civiclake.functions.expressions import named_struct
from civiclake.storage import checkpoint

SERIES_COLUMNS = (
    "document_id",
    "position",
    "indicator_code",
    "indicator_name",
    "breakdown_code",
    "unit_code",
    "unit",
    "territorial_code",
    "territorial_name",
    "reference_period",
    "value",
)


def select_comparable_series(
    indicators: DataFrame,
    headline_code: str = presets.HEADLINE_INDICATOR,
    total_codes: Sequence[str] = presets.TOTAL_BREAKDOWNS,
    unit_prefix: str = presets.PERCENT_UNIT_PREFIX,
) -> DataFrame:
    """Filter to the headline indicator (or the first by code), then to totals, then percentages.

    Each filter applies only if some remaining row matches it. This is equivalent to keeping the
    rows with the smallest composite priority key, which takes one aggregation instead of three.
    """
    is_headline = F.upper("indicator_code") == headline_code
    priority = named_struct(
        indicator=F.when(~is_headline, F.col("indicator_code")),
        breakdown=~F.upper("breakdown_code").isin(*total_codes),
        unit=~F.upper("unit_code").startswith(unit_prefix),
    )
    series = checkpoint(indicators.select(*SERIES_COLUMNS))
    return series.where(priority == series.agg(F.min(priority)).scalar())


def pivot_by_territory(
    series: DataFrame, territories: Sequence[str] = presets.COMPARED_GEOGRAPHIES
) -> DataFrame:
    """Pivot to one row per year and one column per territory, taking the first value, not a sum.

    The first row's title and unit are copied to all rows with an unpartitioned window, whose size
    is bounded by the number of four-digit years.
    """
    sort_key = F.struct(
        *("indicator_code", "territorial_code", "reference_period", "breakdown_code"),
        *("document_id", "position"),
    )
    territory = F.col("territorial_code")
    value_cols = [
        F.min_by("value", F.when(territory == code, sort_key)).alias(
            f"value_{code.lower()}"
        )
        for code in territories
    ]
    pivoted = (
        series.withColumn("period_year", whole_year("reference_period"))
        .where(territory.isin(*territories) & F.col("period_year").isNotNull())
        .groupBy("period_year")
        .agg(
            *value_cols,
            F.min(
                named_struct(order=sort_key, title="indicator_name", unit="unit")
            ).alias("head"),
        )
    )
    first_row = F.min("head").over(Window.partitionBy())
    return pivoted.withColumns({"title": first_row.title, "unit": first_row.unit}).drop(
        "head"
    )


def compare_to_benchmark(
    indicators: DataFrame, benchmark: str = presets.EUROPEAN_UNION
) -> DataFrame:
    """Compute each country's gap to the benchmark and its rank within its `peer_group`.

    Each window partition is bounded by the number of geographies in one document.
    """
    peer_window = Window.partitionBy("document_id", "peer_group")
    code = F.col("territorial_code")
    benchmark_value = F.min_by("value", F.when(code == benchmark, F.col("position")))
    return (
        indicators.withColumn("european_value", benchmark_value.over(peer_window))
        .where((F.col("territorial_level") == "country") & (code != ""))
        .select(
            *(
                "document_id",
                "position",
                "indicator_code",
                "territorial_code",
                "reference_period",
            ),
            *("value", "european_value"),
            (F.col("value") - F.col("european_value")).alias("gap"),
            F.count("*").over(peer_window).cast("int").alias("country_count"),
            F.rank().over(peer_window.orderBy(F.desc("value"))).alias("country_rank"),
        )
    )


def fit_linear_trends(indicators: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares trend to each `peer_group`'s yearly values and project one year ahead."""
    fits = (
        indicators.withColumn("year", whole_year("reference_period"))
        .where(F.col("year").isNotNull())
        .groupBy("document_id", "peer_group", "indicator_code", "territorial_code")
        .agg(
            F.min("position").alias("first_position"),
            F.count("*").alias("point_count"),
            F.count_distinct("year").alias("year_count"),
            F.max("year").alias("last_year"),
            F.regr_slope("value", "year").alias("slope"),
            F.avg("year").alias("mean_year"),
            F.avg("value").alias("mean_value"),
        )
    )
    years_from_mean = F.col("last_year") + 1 - F.col("mean_year")
    return fits.where(F.col("year_count") >= min_years).select(
        *("document_id", "first_position", "indicator_code", "territorial_code"),
        *("point_count", "last_year", "slope"),
        (F.col("mean_value") + F.col("slope") * years_from_mean).alias(
            "projected_value"
        ),
    )
