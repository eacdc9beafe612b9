"""Procedure analytics: authority matching, administrative burden and regional comparisons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.expressions import alias_columns
from civiclake.functions.numbers import null_if_negative, safe_ratio
from civiclake.operators.common.sequences import exact_medians
from civiclake.operators.common.skew import adaptive_lookup, salted_lookup
from civiclake.operators.procedures.cleaning import standardize_procedures
from civiclake.operators.registry.territories import quality_flag
from civiclake.storage import checkpoint

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def _calendar_deadline() -> Column:
    """Return the calendar-day deadline. Working-day deadlines are not comparable and become null."""
    in_calendar_days = F.col("deadline_day_type") == presets.CALENDAR_DAYS
    return F.when(in_calendar_days, null_if_negative("deadline_days"))


def link_to_authorities(raw_df: DataFrame, authorities_df: DataFrame) -> DataFrame:
    """Match procedures to authorities by code, then by name. Ambiguous matches stay unlinked."""

    def unpivot_match_keys(df: DataFrame, id_column: str) -> DataFrame:
        match_columns = {
            "code": "authority_code",
            "name": "authority_name_standardized",
        }
        return df.select(id_column, *alias_columns(match_columns)).unpivot(
            id_column, list(match_columns), "match_kind", "clue"
        )

    candidates_df = (
        unpivot_match_keys(authorities_df, "authority_id")
        .where(F.col("clue") != "")
        .distinct()
        .groupBy("match_kind", "clue")
        .agg(
            F.count("*").alias("candidate_count"),
            F.min("authority_id").alias("authority_id"),
        )
    )
    procedures_df = standardize_procedures(
        raw_df, "authority_code", "authority_name_standardized"
    )
    procedure_keys_df = unpivot_match_keys(checkpoint(procedures_df), "procedure_id")
    # "code" sorts before "name", so taking the minimum prefers a match by code.
    match = F.when(
        F.col("candidate_count") > 0,
        F.struct("match_kind", "candidate_count", "authority_id"),
    )
    best_match = F.col("best")
    return (
        salted_lookup(
            procedure_keys_df, candidates_df, ["match_kind", "clue"], ["procedure_id"]
        )
        .groupBy("procedure_id")
        .agg(F.min(match).alias("best"))
        .select(
            "procedure_id",
            F.coalesce(best_match.match_kind, F.lit("none")).alias("match_kind"),
            F.coalesce(best_match.candidate_count, F.lit(0)).alias("candidate_count"),
            F.when(best_match.candidate_count == 1, best_match.authority_id).alias(
                "authority_id"
            ),
        )
    )


def compute_digital_shares(raw_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute the share of fully online procedures per region and type, ignoring null flags."""
    return (
        standardize_procedures(raw_df, "region_code", "procedure_type", "is_end_to_end")
        .groupBy("region_code", "procedure_type")
        .agg(
            F.count("*").alias("procedure_count"),
            F.count("is_end_to_end").alias("observation_count"),
            F.count_if("is_end_to_end").alias("online_count"),
        )
        .join(regions_df, "region_code")
        .select(
            *("region_code", "procedure_type", "region_name"),
            *("procedure_count", "observation_count"),
            safe_ratio("online_count", "observation_count").alias("end_to_end_share"),
            safe_ratio("observation_count", "procedure_count").alias("coverage_rate"),
        )
        .withColumn("quality_flag", quality_flag("observation_count", "coverage_rate"))
    )


def compute_regional_medians(raw_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute exact regional and national median fees and deadlines per procedure name."""
    name_column = "procedure_name_standardized"
    procedures_df = standardize_procedures(
        raw_df,
        name_column,
        "region_code",
        "fee_amount",
        "deadline_days",
        "deadline_day_type",
    )
    measures = {"fee": null_if_negative("fee_amount"), "deadline": _calendar_deadline()}
    value_counts = procedures_df.where(F.col(name_column) != "").groupBy(
        name_column, "region_code", *alias_columns(measures)
    )
    matched_df = adaptive_lookup(
        value_counts.count(),
        regions_df,
        ["region_code"],
        [name_column, *measures],
        "left_semi",
    )
    value_counts = checkpoint(matched_df)

    # A null region_code marks the national rollup.
    weighted_values_df = (
        value_counts.unpivot(
            [name_column, "region_code", "count"], list(measures), "measure", "value"
        )
        .where(F.col("value").isNotNull())
        .withColumn("region_code", F.explode(F.array("region_code", F.lit(None))))
        .groupBy(name_column, "region_code", "measure", "value")
        .agg(F.sum("count").alias("weight"))
    )
    medians_df = exact_medians(
        weighted_values_df, [name_column, "region_code", "measure"], "value", "weight"
    )

    def get_median(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("median")))

    def get_national_median(median_column: str) -> Column:
        national_median = F.when(F.col("region_code").isNull(), F.col(median_column))
        return F.max(national_median).over(Window.partitionBy(name_column))

    fee_count = F.when(F.col("fee").isNotNull(), F.col("count")).otherwise(0)
    return (
        value_counts.unionByName(medians_df, allowMissingColumns=True)
        .groupBy(name_column, "region_code")
        .agg(
            F.sum("count").alias("procedure_count"),
            F.sum(fee_count).alias("fee_count"),
            get_median("fee").alias("median_fee"),
            get_median("deadline").alias("median_deadline_days"),
        )
        .select(
            *(name_column, "region_code", "procedure_count", "fee_count", "median_fee"),
            get_national_median("median_fee").alias("national_median_fee"),
            safe_ratio("median_fee", get_national_median("median_fee")).alias(
                "fee_ratio"
            ),
            "median_deadline_days",
            get_national_median("median_deadline_days").alias(
                "national_median_deadline_days"
            ),
        )
        .where(F.col("region_code").isNotNull())
    )


def compute_burden_by_life_event(raw_df: DataFrame) -> DataFrame:
    """Aggregate administrative burden metrics by territory, business life event and sector."""
    group_keys = ("territorial_code", "life_event", "economic_sector")
    cost_columns = (
        "fee_amount",
        "deadline_days",
        "deadline_day_type",
        "needs_presence",
    )
    fee = null_if_negative("fee_amount")
    return (
        standardize_procedures(raw_df, *group_keys, "authority_code", *cost_columns)
        .dropna(subset=["territorial_code", "life_event"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("procedure_count"),
            F.count_distinct("authority_code").alias("authority_count"),
            F.sum(fee).alias("total_fee"),
            F.count_if(fee.isNull()).alias("unknown_fee_count"),
            F.max(_calendar_deadline()).alias("longest_deadline_days"),
            F.count_if("needs_presence").alias("presence_count"),
        )
    )


def estimate_quantiles_by_type(
    raw_df: DataFrame, quantiles: Mapping[str, float] = QUANTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate fee and deadline quantiles per type, with relative rank error up to 1/`accuracy`.

    Quantile sketches are small and mergeable, so skew toward one type does not overload a task.
    """
    measures = ["fee_amount", "deadline_days"]
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        standardize_procedures(raw_df, "procedure_type", *measures)
        .unpivot("procedure_type", measures, "measure", "value")
        .where(F.col("value") >= 0)
        .groupBy("procedure_type", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
