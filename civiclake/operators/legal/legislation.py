"""Legislative history: act dates, yearly act counts, amendments and provision versions in force."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.dates import parse_date
from civiclake.functions.expressions import alias_columns, named_struct
from civiclake.functions.numbers import safe_ratio
from civiclake.functions.text import clean_lower, has_text
from civiclake.operators.common.sequences import Sequences
from civiclake.operators.common.skew import (
    latest_retrieved_per_key,
    latest_per_key,
    adaptive_lookup,
)
from civiclake.operators.common.word_diff import word_lcs_length
from civiclake.operators.legal.screening import (
    ANY_FLAG,
    FLAG_PREFIX,
    latest_flags,
    single_flags,
)
from civiclake.schemas import PROVISION_LOCATION_COLUMNS
from civiclake.session import get_shuffle_partitions
from civiclake.storage import checkpoint

ACT_DATE_COLUMNS = ("publication_date", "effective_date", "repeal_date")


def _parse_date_columns(*names: str) -> dict:
    return {name: parse_date(name) for name in names}


def act_dates(acts: DataFrame) -> DataFrame:
    """Parse the dates in each snapshot of an act and count non-blank values that fail to parse."""
    dates = _parse_date_columns(*ACT_DATE_COLUMNS)
    unparsed_count = sum(
        F.when(has_text(name) & parsed.isNull(), 1).otherwise(0)
        for name, parsed in dates.items()
    )
    return acts.select(
        "act_id",
        "retrieved_at",
        *alias_columns(dates),
        unparsed_count.alias("unparsed_count"),
    ).distinct()


def count_acts_by_year(
    acts: DataFrame,
    first_year: int = presets.FIRST_ANALYSIS_YEAR,
    last_year: int = presets.LAST_ANALYSIS_YEAR,
) -> DataFrame:
    """Count acts published, repealed and in force at year end, per act type and year."""
    latest = latest_retrieved_per_key(
        acts.select("act_id", "retrieved_at", "act_type", *ACT_DATE_COLUMNS), "act_id"
    )
    lifecycle_counts = (
        latest.withColumns(
            {
                "act_type": clean_lower("act_type"),
                **_parse_date_columns(*ACT_DATE_COLUMNS),
            }
        )
        .groupBy(
            "act_type",
            F.year("publication_date").alias("published"),
            F.year(F.coalesce("effective_date", "publication_date")).alias("started"),
            F.year("repeal_date").alias("repealed"),
        )
        .count()
    )
    year = F.col("analysis_year")
    repeal_year = F.col("repealed")
    conditions = {
        "published_count": F.col("published") == year,
        "repealed_count": repeal_year == year,
        "in_force_count": (F.col("started") <= year)
        & (repeal_year.isNull() | (repeal_year > year)),
    }
    counts = {
        name: F.sum(F.when(condition, F.col("count")).otherwise(0))
        for name, condition in conditions.items()
    }
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    return (
        lifecycle_counts.withColumn("analysis_year", years)
        .groupBy("act_type", "analysis_year")
        .agg(*alias_columns(counts))
    )


def _get_dated_versions(provisions: DataFrame) -> DataFrame:
    """Return each version's latest location and start date, dropping rows with no act or date."""
    versions = provisions.select(
        "provision_id", "retrieved_at", *PROVISION_LOCATION_COLUMNS, "valid_from"
    )
    return (
        latest_retrieved_per_key(versions, "provision_id")
        .withColumns(_parse_date_columns("valid_from"))
        .dropna(subset=["act_id", "valid_from"])
        .drop("retrieved_at")
    )


def summarize_amendments(provisions: DataFrame) -> DataFrame:
    """Compute the amendment count and mean days between amendments per provision location."""
    location_stats = (
        _get_dated_versions(provisions)
        .groupBy(*PROVISION_LOCATION_COLUMNS)
        .agg(
            (F.count_distinct("valid_from") - 1).alias("amendment_count"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
        )
    )
    span_days = F.datediff("last_valid_from", "first_valid_from")
    return location_stats.withColumn(
        "mean_days_between", safe_ratio(span_days, "amendment_count")
    )


def link_previous_versions(provisions: DataFrame) -> DataFrame:
    """Add `previous_provision_id` to each version, dropping the earliest version per location.

    Versions with the same location and start date are deduplicated by keeping the highest ID.
    The text column is not read.
    """
    by_start_date = _get_dated_versions(provisions).groupBy(
        *PROVISION_LOCATION_COLUMNS, "valid_from"
    )
    versions = by_start_date.agg(F.max("provision_id").alias("provision_id"))
    history = Sequences.of(versions, PROVISION_LOCATION_COLUMNS, ["valid_from"])
    linked = history.with_columns(
        previous={"previous_provision_id": F.col("provision_id")}
    )
    return linked.rows.dropna(subset="previous_provision_id")


def compute_amendment_effects(provisions: DataFrame) -> DataFrame:
    """Compute the minimum words added and removed, and the flags gained and lost, per amendment.

    Full texts are diffed after cleaning and lowercasing. If either is blank, the effects are null.
    Texts are shuffled only by provision ID, so frequently amended locations do not cause skew.
    """
    flagged = latest_flags(provisions, "provision_text")
    flag_columns = sorted(single_flags(flagged))
    flags = (
        F.when(F.col(name), name.removeprefix(FLAG_PREFIX)) for name in flag_columns
    )
    version_struct = named_struct(
        text="provision_text", flags=F.array_compact(F.array(*flags))
    )
    versions = flagged.select("provision_id", version_struct)
    # The diff is CPU-heavy for its input size, so keep the last join at full parallelism.
    previous_versions = versions.toDF("previous_provision_id", "old").hint("merge")
    pairs = (
        link_previous_versions(provisions)
        .join(versions.toDF("provision_id", "new").hint("merge"), "provision_id")
        .repartition(get_shuffle_partitions(provisions), "previous_provision_id")
        .join(previous_versions, "previous_provision_id")
        .withColumns(
            {f"{side}_text": clean_lower(f"{side}.text") for side in ("old", "new")}
        )
        .withColumn("kept", word_lcs_length("old_text", "new_text"))
    )

    def diff_versions(side: str, other: str) -> tuple[Column, Column]:
        flags = F.array_except(f"{side}.flags", f"{other}.flags")
        lcs_length = F.col("kept")
        return F.size(F.split(f"{side}_text", " ")) - lcs_length, F.when(
            lcs_length.isNotNull(), flags
        )

    (added, gained), (removed, lost) = diff_versions("new", "old"), diff_versions(
        "old", "new"
    )
    effects = dict(
        words_added=added, words_removed=removed, flags_gained=gained, flags_lost=lost
    )
    return pairs.select(
        "provision_id",
        "previous_provision_id",
        "act_id",
        "valid_from",
        *alias_columns(effects),
    )


def _aggregate_changes_by_scope(provisions: DataFrame) -> DataFrame:
    """Aggregate location counts, change counts and distinct change dates per act and per article.

    Only distinct dates are collected, so array sizes are bounded by the number of calendar days.
    """
    locations = (
        _get_dated_versions(provisions)
        .groupBy(*PROVISION_LOCATION_COLUMNS)
        .agg(F.sort_array(F.collect_set("valid_from")).alias("days"))
        .withColumn("article", clean_lower("article"))
    )
    is_change = F.col("pos") > 0
    return (
        locations.withColumn(
            "article", F.explode(F.array_compact(F.array(F.lit(""), "article")))
        )
        .select(F.struct("act_id", "article").alias("scope"), F.posexplode("days"))
        .groupBy("scope")
        .agg(
            F.count_if(~is_change).alias("places"),
            F.count_if(is_change).alias("changes"),
            F.collect_set(F.when(is_change, F.col("col"))).alias("days"),
        )
    )


def summarize_rule_changes(
    procedure_scopes: DataFrame, provisions: DataFrame
) -> DataFrame:
    """Count the provision locations governing each procedure and summarize their amendments.

    `procedure_scopes` holds the `scopes` of each procedure's legal basis. Metrics are computed once
    per distinct basis, and changes are pre-aggregated per scope before the join. Change metrics
    are null for procedures with no matching locations.
    """
    procedure_scopes = checkpoint(procedure_scopes)
    legal_bases = (
        procedure_scopes.select("scopes")
        .distinct()
        .withColumn("scope", F.explode("scopes"))
    )
    change_dates = F.array_distinct(F.flatten(F.collect_list("days")))
    basis_stats = (
        adaptive_lookup(
            legal_bases,
            checkpoint(_aggregate_changes_by_scope(provisions)),
            ["scope"],
            ["scopes"],
            "inner",
        )
        .groupBy("scopes")
        .agg(
            F.sum("places").alias("place_count"),
            F.sum("changes").alias("change_count"),
            F.size(change_dates).cast("bigint").alias("change_day_count"),
            F.array_max(change_dates).alias("last_change_date"),
        )
    )
    joined = adaptive_lookup(
        procedure_scopes, checkpoint(basis_stats), ["scopes"], ["procedure_id"]
    )
    return joined.drop("scopes").fillna({"place_count": 0})


def get_versions_in_force(
    provisions: DataFrame, as_of: date = presets.LAW_AS_OF
) -> DataFrame:
    """Return the latest version valid on `as_of` and the number of valid versions per location."""
    output_columns = [
        "provision_id",
        *PROVISION_LOCATION_COLUMNS,
        "valid_from",
        "valid_to",
    ]
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") >= as_of)
    valid_versions = (
        latest_flags(provisions, *PROVISION_LOCATION_COLUMNS, "valid_from", "valid_to")
        .withColumns(_parse_date_columns("valid_from", "valid_to"))
        .where(
            F.col("act_id").isNotNull() & (F.col("valid_from") <= as_of) & not_expired
        )
        .select(*output_columns, ANY_FLAG)
    )
    latest = latest_per_key(
        valid_versions,
        PROVISION_LOCATION_COLUMNS,
        ["valid_from", "provision_id"],
        applying_count=F.count("*"),
    )
    return latest.select(*output_columns, "applying_count", ANY_FLAG)
