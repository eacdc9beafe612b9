"""Indicator rows from the registry and from statistical cubes, in one common schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.functions.expressions import any_of, alias_columns, named_struct
from civiclake.functions.identifiers import stable_id, stable_id_from_cleaned
from civiclake.functions.numbers import safe_ratio
from civiclake.functions.text import clean_text
from civiclake.operators.provenance import official_url

CUBE_METHOD = (
    "Valore ripreso tale e quale dall'ultima versione valida del cubo statistico."
)

COUNT_COLUMNS = ("row_count", "website_count", "address_count")


def aggregate_registry_counts(authorities: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total rows, rows with a website and rows with a digital address per group."""
    input_columns = ("*", "website", "digital_address")
    return authorities.groupBy(*keys).agg(
        *(
            F.count(column).alias(name)
            for name, column in zip(COUNT_COLUMNS, input_columns)
        )
    )


def sum_count_columns() -> list[Column]:
    """Return sum expressions that roll up the count columns to a coarser grain."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def build_measure_columns() -> dict[str, Column]:
    """Map each registry measure code to an expression over the count columns."""
    return {
        presets.AUTHORITY_COUNT.code: F.col("row_count").cast("double"),
        presets.WEBSITE_SHARE.code: safe_ratio("website_count", "row_count"),
        presets.DIGITAL_ADDRESS_SHARE.code: safe_ratio("address_count", "row_count"),
    }


def unpivot_measures(counts: DataFrame) -> DataFrame:
    """Return one row per group and measure, with its `value` and a `measure` metadata struct."""
    values = build_measure_columns()
    measure_structs = [
        named_struct(
            measure=named_struct(
                **{field: F.lit(text) for field, text in measure._asdict().items()}
            ),
            value=values[measure.code],
        )
        for measure in presets.REGISTRY_MEASURES
    ]
    return counts.select("*", F.inline(F.array(*measure_structs)))


def reference_date_columns() -> list[Column]:
    """Return columns for the retrieval date and, where it is null, the source update date.

    Grouping by these low-cardinality columns keeps the first pass a hash aggregate, whereas `max`
    over a string column would not.
    """
    missing_retrieved_at = F.col("retrieved_at").isNull()
    return alias_columns(
        {
            "retrieved_on": F.substring("retrieved_at", 1, 10),
            "edited_on": F.when(
                missing_retrieved_at, F.substring("source_updated_at", 1, 10)
            ),
        }
    )


def resolve_reference_period(retrieved_on: Column, edited_on: Column) -> Column:
    """Use the latest retrieval date as the period, falling back to the latest update date."""
    return F.coalesce(retrieved_on, edited_on, F.lit(""))


def reference_period(authorities: DataFrame) -> Column:
    """Return the registry-wide reference period as a scalar subquery that reads two columns."""
    dates = authorities.select(*reference_date_columns())
    return dates.agg(
        resolve_reference_period(F.max("retrieved_on"), F.max("edited_on"))
    ).scalar()


def compute_indicators_by_type(
    authorities: DataFrame, source_id: str = presets.REGISTRY_SOURCE_ID
) -> DataFrame:
    """Compute national registry indicators, in total and per authority type."""
    type_label = F.coalesce("authority_type", F.lit(presets.UNKNOWN_TYPE_LABEL))
    label = F.when(F.grouping("authority_type") == 1, presets.TOTAL_LABEL).otherwise(
        type_label
    )
    counts = (
        aggregate_registry_counts(authorities, "authority_type")
        .rollup("authority_type")
        .agg(label.alias("label"), *sum_count_columns())
        .withColumn("period", reference_period(authorities))
    )
    columns = {
        "indicator_id": stable_id(
            "indicator", F.lit(source_id), "measure.code", "label", "period"
        ),
        "indicator_name": F.concat_ws(" - ", "measure.national_name", "label"),
        "dimension": F.lit("administrative_registry_coverage"),
        "territorial_level": F.lit("nazionale"),
        "territorial_code": F.lit(presets.COUNTRY_CODE),
        "territorial_name": F.lit(presets.COUNTRY_NAME),
        "reference_period": "period",
        "value": "value",
        "unit": "measure.unit",
        "observation_count": "row_count",
        "source_id": F.lit(source_id),
        "indicator_code": "measure.code",
        "breakdown_name": F.lit("authority_type"),
        "breakdown_value": "label",
    }
    return unpivot_measures(counts).select(*alias_columns(columns))


def build_observation_indicators(
    observations: DataFrame,
    passthrough_columns: Sequence[str] = ("document_id", "position"),
    source_id: str = presets.CUBE_SOURCE_ID,
) -> DataFrame:
    """Build one indicator row per cube observation, with `passthrough_columns` first."""

    def get_code(dimension: str, fallback: str = "") -> Column:
        return F.coalesce(clean_text(dimension), F.lit(fallback))

    def get_label(dimension: str, code_column: str) -> Column:
        return F.coalesce(clean_text(f"{dimension}_label"), code_column)

    codes = {
        "indicator_code": get_code("indic_is", "unknown_indicator"),
        "breakdown_code": get_code("ind_type"),
        "unit_code": get_code("unit"),
        "territorial_code": get_code("geo"),
        "reference_period": get_code("time"),
    }
    is_aggregate = any_of(
        map(F.col("territorial_code").startswith, presets.EUROPEAN_AGGREGATE_PREFIXES)
    )
    columns = {
        "indicator_id": stable_id_from_cleaned("indicator", F.lit(source_id), *codes),
        "indicator_name": get_label("indic_is", "indicator_code"),
        "dimension": F.lit("digital_public_services_context"),
        "territorial_level": F.when(is_aggregate, "european_aggregate").otherwise(
            "country"
        ),
        "territorial_code": "territorial_code",
        "territorial_name": get_label("geo", "territorial_code"),
        "reference_period": "reference_period",
        "value": "value",
        "unit": get_label("unit", "unit_code"),
        "observation_count": F.lit(1).cast("bigint"),
        "source_id": F.lit(source_id),
        "indicator_code": "indicator_code",
        "breakdown_name": F.lit("ind_type"),
        "breakdown_value": get_label("ind_type", "breakdown_code"),
        "breakdown_code": "breakdown_code",
        "unit_code": "unit_code",
        "status": "status",
    }
    return observations.withColumns(codes).select(
        *passthrough_columns, *alias_columns(columns)
    )


def combine_indicators(
    registry: DataFrame, cubes: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Union registry and cube indicators, adding the source URL and methodology to each row."""
    methodology_by_code = F.create_map(
        *(
            F.lit(text)
            for item in presets.REGISTRY_MEASURES
            for text in (item.code, item.method)
        )
    )
    registry = registry.withColumns(
        {
            "source_url": official_url(catalogue, presets.REGISTRY_SOURCE_ID),
            "methodology": methodology_by_code[F.col("indicator_code")],
        }
    )
    cubes = cubes.withColumns(
        {
            "source_url": official_url(catalogue, presets.CUBE_SOURCE_ID),
            "methodology": F.lit(CUBE_METHOD),
        }
    )
    return registry.unionByName(cubes, allowMissingColumns=True).select(
        *schemas.INDICATOR_COLUMNS
    )
