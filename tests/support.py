"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.schemas import INPUT_SCHEMAS


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(folder: Path, **tables) -> str:
    """Write each input table as Parquet and return the data directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        parquet.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_input(data_dir: str, name: str) -> list[dict]:
    return parquet.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting DataFrame columns."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats with a tolerance of 1e-9."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = collect_sorted(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query result."""

    def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in table.schema]

    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, collect_sorted(expected))


def evaluate(spark: SparkSession, column_fn, values) -> list:
    """Apply a column function to a list of strings and return the results."""
    df = make_df(spark, "text string", [(value,) for value in values])
    return df.select(column_fn("text")).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, without truncating field lists."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def shuffled_bytes(df: DataFrame) -> int:
    """Return the total uncompressed shuffle size in bytes. `df` must already have been collected."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())
