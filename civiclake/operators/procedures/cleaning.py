"""Standardize names, codes, numbers and booleans in raw procedure records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import first_true
from civiclake.functions.numbers import parse_italian_number, parse_number, parse_yes_no
from civiclake.functions.text import canonical_name, clean_code, clean_lower, has_text
from civiclake.operators.common.skew import latest_retrieved_per_key

CLEAN_COLUMNS = (
    "procedure_id",
    "procedure_name_original",
    "procedure_name_standardized",
    "procedure_type",
    "life_event",
    "economic_sector",
    "authority_name_standardized",
    "authority_code",
    "territorial_code",
    "region_code",
    "deadline_days",
    "deadline_day_type",
    "fee_amount",
    "is_digital_submission",
    "is_end_to_end",
    "needs_presence",
    "source_id",
    "retrieved_at",
)


def parse_fees_and_deadlines(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each record's fee and deadline, and flag the fee as ok, invalid or missing."""
    fee_state_conditions = {
        "ok": F.col("fee_amount").isNotNull(),
        "invalid": has_text("fee_eur"),
    }
    return (
        raw_df.withColumn("fee_amount", parse_italian_number("fee_eur", strict))
        .select(
            "procedure_id",
            "retrieved_at",
            "fee_amount",
            first_true(fee_state_conditions, "missing").alias("fee_state"),
            parse_number("statutory_deadline_days").alias("deadline_days"),
        )
        .distinct()
    )


def standardize_procedures(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Clean raw records and return the latest one for each procedure.

    Only `columns` are computed and shuffled. If none are given, return all cleaned columns,
    followed by the raw columns they do not replace.
    """
    categorical_columns = (
        "procedure_type",
        "life_event",
        "economic_sector",
        "deadline_day_type",
    )
    cleaned_df = raw_df.withColumns(
        {
            "procedure_name_standardized": canonical_name("procedure_name_original"),
            "authority_name_standardized": canonical_name("competent_authority"),
            "authority_code": clean_code("authority_code"),
            "territorial_code": clean_code("territorial_code"),
            **{name: clean_lower(name) for name in categorical_columns},
            "deadline_days": parse_number("statutory_deadline_days"),
            "fee_amount": parse_italian_number("fee_eur"),
            "is_digital_submission": parse_yes_no("digital_submission"),
            "is_end_to_end": parse_yes_no("end_to_end_digital"),
            "needs_presence": parse_yes_no("physical_presence_required"),
        }
    ).withColumn("region_code", F.substring("territorial_code", 1, 2))
    output_columns = [
        "procedure_id",
        *(columns or (*CLEAN_COLUMNS, *raw_df.columns)),
        "retrieved_at",
    ]
    return latest_retrieved_per_key(
        cleaned_df.select(*dict.fromkeys(output_columns)), "procedure_id"
    )
