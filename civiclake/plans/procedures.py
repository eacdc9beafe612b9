"""Jobs for administrative procedures: fees, deadlines, competent authorities and legal bases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake import presets
from civiclake.operators.legal.citations import (
    extract_cited_scopes,
    resolve_legal_bases,
)
from civiclake.operators.legal.legislation import summarize_rule_changes
from civiclake.operators.procedures import analysis, cleaning
from civiclake.operators.procedures.harmonization import (
    evaluate_name_grouping,
    harmonize_names,
)
from civiclake.plans.registry import load_authorities
from civiclake.sources.lake import PROCEDURES, Lake
from civiclake.sources.tables import load_input, load_optional_input


def _load_raw_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "administrative_procedures")


def parse_procedure_numbers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse fees and deadlines as numbers.

    With `strict`, an invalid fee raises an error that includes the offending value.
    """
    return cleaning.parse_fees_and_deadlines(
        _load_raw_procedures(spark, data_dir), strict
    )


def clean_procedures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish the latest record for each procedure.

    Raw columns are kept in the published table but omitted from the returned DataFrame.
    """
    raw = load_optional_input(spark, data_dir, "administrative_procedures")
    published = Lake(spark, output_dir).publish(
        PROCEDURES, cleaning.standardize_procedures(raw)
    )
    return published.select(*cleaning.CLEAN_COLUMNS)


def link_procedures_to_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each procedure to its registry authority by code, falling back to canonical name."""
    return analysis.link_to_authorities(
        _load_raw_procedures(spark, data_dir), load_authorities(spark, data_dir)
    )


def procedure_digital_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of procedures that can be completed fully online, by region and type."""
    regions = load_input(spark, data_dir, "region_codes")
    return analysis.compute_digital_shares(
        _load_raw_procedures(spark, data_dir), regions
    )


def procedure_territorial_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each procedure's median fee and deadline across regions."""
    regions = load_input(spark, data_dir, "region_codes")
    return analysis.compute_regional_medians(
        _load_raw_procedures(spark, data_dir), regions
    )


def life_event_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the administrative burden of each business life event, by territory and sector."""
    return analysis.compute_burden_by_life_event(_load_raw_procedures(spark, data_dir))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fee and deadline quantiles for each procedure type."""
    return analysis.estimate_quantiles_by_type(_load_raw_procedures(spark, data_dir))


def procedure_legal_basis(
    spark: SparkSession, data_dir: str, day: date = presets.LAW_AS_OF
) -> DataFrame:
    """Resolve each procedure's legal basis to acts, flagging unknown or repealed ones."""
    return resolve_legal_bases(
        _load_raw_procedures(spark, data_dir),
        load_input(spark, data_dir, "legal_acts"),
        day,
    )


def procedure_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amendments to the acts and articles cited as each procedure's legal basis."""
    cited_scopes = extract_cited_scopes(
        _load_raw_procedures(spark, data_dir), load_input(spark, data_dir, "legal_acts")
    )
    return summarize_rule_changes(
        cited_scopes, load_input(spark, data_dir, "legal_provisions")
    )


def harmonize_procedure_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the local name variants of each procedure to one harmonized name."""
    return harmonize_names(_load_raw_procedures(spark, data_dir))


def harmonization_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the completeness and purity of procedure name clusters against manual labels."""
    return evaluate_name_grouping(load_input(spark, data_dir, "procedure_wordings"))
