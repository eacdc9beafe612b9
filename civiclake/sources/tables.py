"""Read and write Parquet, CSV and JSON tables, and read workbooks, based on the path extension."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake import jvm, storage
from civiclake.operators.common.ranking import sort_nulls_last
from civiclake.schemas import INPUT_SCHEMAS
from civiclake.session import run_concurrently
from civiclake.sources import large_text
from civiclake.sources.cell_types import infer_schema, cast_to_schema
from civiclake.sources.versions import VersionStore
from civiclake.sources.workbooks import read_sheets

log = logging.getLogger(__name__)

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "escape": '"', "multiLine": True},
    "json": {},
}
# Lowercased reader options that affect record or header boundaries.
_DIALECT_OPTIONS = set(
    "charset comment delimiter encoding escape header linesep multiline quote sep".split()
)
_REPLACED = "replaced"

# On-disk bytes per task. Below the minimum, task overhead dominates; above the maximum,
# repartitioning is not worth the shuffle.
_MIN_TASK_BYTES = 128 * 1024
_MAX_SPREAD_BYTES = 32 * 1024 * 1024


def _detect_format(path: str, supported_formats: Sequence[str]) -> str:
    extension = PurePosixPath(path).suffix.lower().removeprefix(".")
    if extension not in supported_formats:
        raise ValueError(
            f"Unsupported table format in {path}: use one of {', '.join(supported_formats)}"
        )
    return extension


def _get_table_versions(spark: SparkSession, path: str) -> tuple[VersionStore, str]:
    """Return the version store shared by all formats of a table, and this format's folder name."""
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    return (
        VersionStore(spark, f"{parent}{slash}_versions/{PurePosixPath(name).stem}"),
        name,
    )


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or the staged path if the table was committed but not yet moved into place."""
    versions, name = _get_table_versions(spark, path)
    staged_path = (current := versions.current()) and storage.join_path(current, name)
    return (
        staged_path if staged_path and storage.exists(spark, staged_path) else str(path)
    )


def list_previous_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of a table's previous versions, newest first."""
    versions, name = _get_table_versions(spark, path)
    candidates = (
        storage.join_path(folder, _REPLACED, name) for folder in versions.newest_first()
    )
    return [candidate for candidate in candidates if storage.exists(spark, candidate)]


def _should_infer_schema(options: Mapping) -> bool:
    return str(options.get("inferSchema")).lower() == "true"


def _load_unsplit(
    spark: SparkSession, path: str, file_format: str, schema, options: Mapping
) -> DataFrame:
    try:
        return spark.read.load(path, file_format, schema, **options)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise FileNotFoundError(
            f"No table at {path}: the folder has no data files"
        ) from error


def _load(
    spark: SparkSession, path: str, file_format: str, schema, given: Mapping
) -> DataFrame:
    options = _READ_OPTIONS[file_format] | dict(given)
    if file_format == "json" and "multiLine" not in options:
        # Split on commas so that even a huge single-line array is never fully loaded into memory.
        first_chunk = (
            spark.read.text(path, lineSep=",")
            .where(F.col("value").rlike(r"\S"))
            .first()
        )
        options["multiLine"] = bool(
            first_chunk and first_chunk.value.lstrip().startswith("[")
        )
    has_custom_dialect = _DIALECT_OPTIONS & {name.lower() for name in given}
    needs_split = (
        options.get("multiLine")
        and not has_custom_dialect
        and large_text.is_large(spark, path)
    )
    if (
        needs_split
        and file_format == "csv"
        and large_text.has_one_record_per_line(spark, path)
    ):
        options["multiLine"] = needs_split = False
    read_unsplit = partial(_load_unsplit, spark, path, file_format, schema, options)
    if not needs_split:
        return read_unsplit()
    infer_types = schema is None and (
        file_format == "json" or _should_infer_schema(options)
    )
    return large_text.read_in_splits(
        spark, path, file_format, options, read_unsplit, infer_types
    )


def _replace_null_tokens(rows: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    return rows.replace(list(null_tokens), None) if null_tokens else rows


def _load_sheets(
    spark: SparkSession, path: str, schema, null_tokens: Sequence[str], options: Mapping
) -> DataFrame:
    if unknown := sorted(set(options) - {"sheet", "inferSchema"}):
        raise ValueError(
            f"Workbooks take the options sheet and inferSchema, not {unknown[0]}"
        )
    raw_rows = _replace_null_tokens(
        read_sheets(spark, path, options.get("sheet", 0)), null_tokens
    )
    if schema is None and _should_infer_schema(options):
        schema = infer_schema(raw_rows)
    return raw_rows if schema is None else cast_to_schema(raw_rows, schema)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read a file, or a folder of files, whose name ends in .parquet, .csv, .json or .xlsx.

    CSV and workbook cells are read as strings unless a schema or `inferSchema=True` is given, so
    codes keep their leading zeros. JSON may be JSON Lines or one array of records per file. Values
    in `null_tokens` become null. Other options are passed to Spark's reader. Large CSV files and
    JSON arrays are split across tasks, unless the options change how records are delimited.

    Large workbooks are also split. `sheet` selects a sheet by name or zero-based index and defaults
    to the first. Schema fields are matched by header, and a cell that cannot be cast is an error.
    """
    file_format = _detect_format(path, [*_READ_OPTIONS, "xlsx"])
    path = resolve_table_path(spark, path)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    if file_format == "xlsx":
        return _load_sheets(spark, path, schema, null_tokens, options)
    return _replace_null_tokens(
        _load(spark, path, file_format, schema, options), null_tokens
    )


def save_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as is to a new folder of part files, in the format given by its extension."""
    file_format = _detect_format(path, list(_WRITE_OPTIONS))
    options = _WRITE_OPTIONS[file_format]
    rows.write.save(
        str(path), file_format, "error", list(partition_by) or None, **options
    )


def _require_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    _detect_format(path, list(_WRITE_OPTIONS))
    if not storage.exists(spark, storage.join_path(path, "_SUCCESS")):
        allowed_prefixes = (
            "part-",
            "_",
            ".",
            *(f"{column}=" for column in partition_by),
        )
        for name in storage.list_child_names(spark, path):
            if not name.startswith(allowed_prefixes):
                raise FileExistsError(
                    f"Refusing to replace {path}: {name} is not part of a table"
                )


def _promote_current_version(versions: VersionStore) -> None:
    """Move the current version's tables to their final paths, archiving the tables they replace."""
    spark, folder = versions.spark, versions.current()
    parent = versions.root.rpartition("_versions/")[0]
    for name in list(storage.list_child_names(spark, folder)) if folder else ():
        if PurePosixPath(name).suffix[1:].lower() in _WRITE_OPTIONS:
            if storage.exists(spark, parent + name):
                storage.move(
                    spark, parent + name, storage.join_path(folder, _REPLACED, name)
                )
            storage.move(spark, storage.join_path(folder, name), parent + name)


def replace_table(
    rows: DataFrame, paths: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Atomically replace a table in several formats. The paths must differ only in extension.

    All formats are first staged as a new version in the sibling `_versions` folder. A single commit
    marker then makes it visible to `read_table`, so a failure at any point leaves either the old
    table or the new one, complete in every format. Finally, the folders are moved to `paths` for
    other tools to read. Nothing is deleted: see `list_previous_paths`. Concurrent writers are not
    supported, and a path that contains anything other than a table is rejected.
    """
    spark = rows.sparkSession
    version_stores, names = zip(*(_get_table_versions(spark, path) for path in paths))
    if len({versions.root for versions in version_stores}) > 1:
        raise ValueError(
            f"These are not formats of one table: {', '.join(map(str, paths))}"
        )
    _promote_current_version(versions := version_stores[0])
    for path in paths:
        _require_replaceable(spark, path, partition_by)
    with versions.next() as folder:
        targets = (storage.join_path(folder, name) for name in names)
        run_concurrently(
            spark,
            [partial(save_table, rows, target, partition_by) for target in targets],
        )
    _promote_current_version(versions)


def write_table(
    rows: DataFrame,
    path: str,
    order: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the table at `path`, a folder of part files whose extension gives the format.

    Rows are sorted across part files by the `order` columns that exist, nulls last. Ties keep
    their input order. A failed write leaves the previous table unchanged.
    """
    sorted_rows = sort_nulls_last(rows, [*partition_by, *order] if order else [])
    replace_table(sorted_rows, [path], partition_by)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the query optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return storage.join_path(data_dir, f"{name}.parquet")


def estimate_cleaning_tasks(spark: SparkSession, size: int) -> int:
    """Estimate the task count for cleaning `size` bytes on disk, capped at default parallelism."""
    return max(1, min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES))


def load_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read an input table.

    Cleaning costs far more than reading, so `spread` repartitions a small table that has too few
    files to use the available cores. Large tables are never repartitioned.
    """
    rows = read_table(spark, input_path(data_dir, name))
    if not spread:
        return rows
    # Spark has already listed the files, so its size estimate needs no further listing.
    size = jvm.estimate_size_bytes(rows)
    num_tasks = estimate_cleaning_tasks(spark, size)
    should_repartition = (
        size <= num_tasks * _MAX_SPREAD_BYTES and len(rows.inputFiles()) < num_tasks
    )
    return rows.repartition(num_tasks) if should_repartition else rows


def load_optional_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it is missing."""
    try:
        return load_input(spark, data_dir, name, spread)
    except FileNotFoundError as error:
        log.warning("Going on without %s. %s", name, error)
        return empty_table(spark, INPUT_SCHEMAS[name])


def split_by_id_range(rows: DataFrame, id_column: str, parts: int) -> list[DataFrame]:
    """Split a DataFrame into contiguous ID ranges that together cover every row."""
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return [rows]
    bounds = sorted(
        {min_id + (max_id - min_id + 1) * part // parts for part in range(parts + 1)}
    )
    return [
        rows.where(F.col(id_column).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
