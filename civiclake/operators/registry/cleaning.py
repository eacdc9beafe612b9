"""Standardisation of the public authority registry. No step shuffles, filters or merges rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.functions.expressions import (
    ColumnOrName,
    any_of,
    evaluate_once,
    first_true,
    reusable,
)
from civiclake.functions.identifiers import stable_id
from civiclake.functions.text import canonical_name, clean_code, clean_lower, clean_text
from civiclake.operators.common.columns import (
    normalize_column_names,
    require_columns,
    with_optional_columns,
)


@reusable
def territorial_level(
    authority_type: ColumnOrName,
    name: ColumnOrName,
    keywords: Mapping[str, Sequence[str]] = presets.LEVEL_KEYWORDS,
) -> Column:
    """Return the first territorial level with a keyword contained in the cleaned type and name."""

    def classify(text: Column) -> Column:
        matches = {
            level: any_of(map(text.contains, words))
            for level, words in keywords.items()
        }
        return first_true(
            {presets.UNCLASSIFIED_LEVEL: text == "", **matches}, presets.OTHER
        )

    return evaluate_once(F.lower(F.concat_ws(" ", authority_type, name)), classify)


def digital_address(
    column_pairs: Sequence[tuple[str, str]] = schemas.REGISTRY_MAIL_SLOTS,
) -> Column:
    """Return the first certified (PEC) email address, falling back to the first non-null one."""
    addresses = [clean_text(address) for address, _ in column_pairs]
    certified_addresses = [
        F.when(clean_lower(address_type).contains("pec"), address)
        for address, (_, address_type) in zip(addresses, column_pairs)
    ]
    return F.coalesce(*certified_addresses, *addresses)


@reusable
def _cleaned_fields() -> dict[str, Column]:
    return {
        "authority_code": clean_code("codice_ipa"),
        "authority_name_original": clean_text("denominazione_ente"),
        "authority_name_standardized": canonical_name("denominazione_ente"),
        "authority_type": clean_text("authority_type_original"),
        "municipality_code": clean_code("codice_comune_istat", width=6),
        "website": clean_text("sito_istituzionale"),
        "digital_address": digital_address(),
    }


def standardize_registry(raw_df: DataFrame) -> DataFrame:
    """Convert raw registry rows to authorities with standard names, codes, level, contact and ID.

    Column names are normalised and optional fields may be missing. Non-registry columns pass
    through. Spark prunes any derived columns that are not selected downstream.
    """
    registry_df = require_columns(
        normalize_column_names(raw_df), schemas.REQUIRED_REGISTRY_FIELDS, "The registry"
    )
    registry_df = with_optional_columns(
        registry_df, [*schemas.REGISTRY_FIELDS, "retrieved_at"]
    )
    cleaned_cols = _cleaned_fields()
    renames = {
        old: new
        for old, new in presets.REGISTRY_COLUMN_NAMES.items()
        if new not in cleaned_cols
    }
    derived_cols = {
        "authority_id": stable_id(
            "authority", "authority_code", "authority_name_standardized"
        ),
        "territorial_level": territorial_level(
            "authority_type", "authority_name_original"
        ),
        "region_code": F.substring("municipality_code", 1, 2),
        "province_code": F.substring("municipality_code", 1, 3),
    }
    standardized_df = (
        normalize_column_names(registry_df, renames)
        .withColumns(cleaned_cols)
        .withColumns(derived_cols)
    )
    return standardized_df.drop(*schemas.REGISTRY_FIELDS)
