"""Schema inference and casting for DataFrames whose columns were all read as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from civiclake.functions.expressions import first_true

# Value pattern for each type, narrowest first. Numbers with a leading zero are treated as codes,
# and the double pattern also excludes those with more digits than a double can represent exactly.
_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": r"-?(?:0|[1-9]\d*)",
    "double": r"-?(?:0|[1-9]\d{0,14})(?:\.\d+)?(?:[eE][+-]?\d{1,2})?",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits each column's values. All-null columns stay strings."""

    def matches_type(col: Column, dtype: str) -> Column:
        matches_pattern = col.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
        return F.bool_and(
            F.when(col.isNotNull(), matches_pattern & col.try_cast(dtype).isNotNull())
        )

    def infer_type(name: str) -> Column:
        return first_true(
            {dtype: matches_type(_quoted_col(name), dtype) for dtype in _TYPE_PATTERNS},
            "string",
        )

    dtypes = df.agg(*map(infer_type, df.columns)).first() if df.columns else ()
    return StructType(list(map(StructField, df.columns, map(DataType.fromDDL, dtypes))))


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns by name and cast them, filling missing columns with null."""

    def cast_field(field: StructField) -> Column:
        raw = (
            _quoted_col(field.name)
            if field.name in df.columns
            else F.lit(None).cast("string")
        )
        error_prefix = F.lit(
            f"Column {field.name} is not of type {field.dataType.simpleString()}: "
        )
        value = raw.try_cast(field.dataType)
        error = F.raise_error(F.concat(error_prefix, raw))
        return (
            F.when(raw.isNotNull() & value.isNull(), error)
            .otherwise(value)
            .alias(field.name)
        )

    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(*map(cast_field, fields))
