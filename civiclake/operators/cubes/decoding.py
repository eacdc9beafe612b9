"""Decode statistical cubes into catalogue, code list, full grid and observation tables."""

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.dates import whole_year
from civiclake.functions.expressions import alias_columns
from civiclake.functions.text import normalize_column_name
from civiclake.operators.common.columns import with_columns_evaluated_once
from civiclake.sources import jsonstat
from civiclake.storage import checkpoint

# Array columns that describe a cell across all of its dimensions, in document order.
ALL_DIMENSIONS = ("dimension_names", "codes", "labels")

_CELL_KEYS = ("document_id", "position", "dataset_code", "retrieved_at")


def build_catalog(documents: DataFrame) -> DataFrame:
    """Return each document's title, source, update time and size, or its validation error."""
    return jsonstat.inspect_documents(documents).drop("payload", "dimensions")


def require_valid_documents(catalog: DataFrame) -> None:
    """Raise ValueError if the catalogue contains invalid documents, listing the first few."""
    if (
        invalid := catalog.where(F.col("error").isNotNull())
        .orderBy("document_id")
        .take(5)
    ):
        examples = ", ".join(f"{row.document_id} ({row.error})" for row in invalid)
        raise ValueError(f"Invalid cube documents, starting with {examples}")


def extract_code_lists(documents: DataFrame) -> DataFrame:
    """Return one row per valid document, dimension and code, with the code's ordinal and label."""
    return (
        jsonstat.get_valid_cubes(documents)
        .select("document_id", F.inline(F.arrays_zip("axes", "code_lists")))
        .select(
            "document_id",
            "axes",
            F.posexplode("code_lists").alias("ordinal", "category"),
        )
        .select(
            "document_id",
            F.col("axes.number").alias("dimension_number"),
            "ordinal",
            F.col("axes.name").alias("dimension_name"),
            "category.*",
        )
    )


def _codes_and_labels() -> list[Column]:
    return alias_columns({"codes": "categories.code", "labels": "categories.label"})


def full_grid(documents: DataFrame) -> DataFrame:
    """Return one row per combination of codes, including empty cells."""
    cubes = jsonstat.with_stored_cells(
        jsonstat.get_valid_cubes(documents), keep_empty=True
    )
    blocks = jsonstat.split_grid_cells(cubes).withColumn(
        "dimension_names", F.col("axes.name")
    )
    return jsonstat.expand_cells(blocks).select(
        "document_id",
        "position",
        "dimension_names",
        *_codes_and_labels(),
        "value",
        "status",
    )


def _numeric_cells(
    cubes: DataFrame, tasks: int | None = None, **cube_cols: Column
) -> DataFrame:
    """Return the numeric cells, each with the `cube_cols` computed for its document."""
    cubes = with_columns_evaluated_once(cubes, **cube_cols)
    return jsonstat.expand_cells(
        jsonstat.split_stored_cells(jsonstat.with_stored_cells(cubes), tasks)
    )


def _plain_name(axis: Column) -> Column:
    return axis.plain_name


def _descriptive_name(axis: Column) -> Column:
    """Return `plain_name`, or the original name if `plain_name` is empty or lost non-Latin text."""
    use_plain_name = (axis.plain_name != "") & ~axis["name"].rlike(
        r"[\p{L}&&\P{IsLatin}]"
    )
    return F.coalesce(F.when(use_plain_name, axis.plain_name), axis["name"], F.lit(""))


def _column_names(dimensions: Sequence[str]) -> list[str]:
    """Generate a column name per dimension, avoiding collisions for it and its `_label` column.

    Empty or non-normalised names are replaced by a hash, and colliding names get a prefix.
    """
    used_names = {*_CELL_KEYS, *ALL_DIMENSIONS, "value", "status", "peer_group"}
    names = {}
    for dimension in sorted(dimensions):
        name = dimension
        if not name or name != normalize_column_name(name):
            name = f"dimension_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
        while used_names & {name, f"{name}_label"}:
            name = f"dimension_{name}"
        used_names |= {name, f"{name}_label"}
        names[dimension] = name
    return [names[dimension] for dimension in dimensions]


def observations(
    documents: DataFrame,
    dimensions: Sequence[str] = presets.CUBE_DIMENSIONS,
    peers_along: str | None = None,
    name_of: Callable[[Column], Column] = _plain_name,
    where: Mapping[str, jsonstat.CodePredicate] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per numeric cell, with a code and a label column for each of `dimensions`.

    Dimensions are matched by normalised name; if a document repeats a name, the last match is used.
    With `peers_along`, cells of a document that differ only in that dimension share a `peer_group`.
    `where` maps dimensions to predicates on their codes, applied before cells are expanded.
    `tasks` sets the parallelism of the expansion and defaults to the session's shuffle partitions.
    """

    def find_axis(name: Column) -> Column:
        return F.try_element_at(
            F.filter("axes", lambda axis: name_of(axis) == name), F.lit(-1)
        )

    cubes = jsonstat.get_valid_cubes(documents)
    if where:
        cubes = jsonstat.slice_cubes(
            cubes, [(find_axis(F.lit(name)), where[name]) for name in where]
        )
    cells = _numeric_cells(
        cubes,
        tasks,
        dimension_names=F.col("axes.name"),
        chosen=F.transform(
            F.lit(list(dimensions)).cast("array<string>"),
            lambda name: find_axis(name).number,
        ),
        along=find_axis(F.lit(peers_along)).dropFields("name", "plain_name"),
    )
    dimension_cols = []
    for index, name in enumerate(_column_names(dimensions)):
        category = F.get("categories", F.col("chosen")[index])
        dimension_cols += [
            category.code.alias(name),
            category.label.alias(f"{name}_label"),
        ]
    position = F.col("position")
    peer_axis = F.col("along")
    offset = jsonstat.ordinal(peer_axis, position) * F.coalesce(
        peer_axis.stride, F.lit(0)
    )
    return cells.select(
        *(
            *_CELL_KEYS,
            *dimension_cols,
            "value",
            "status",
            "dimension_names",
            *_codes_and_labels(),
        ),
        *([(position - offset).alias("peer_group")] if peers_along else []),
    )


def build_long_table(documents: DataFrame, max_dimensions: int) -> DataFrame:
    """Return the observations with code and label columns for every dimension in any cube.

    Raises ValueError rather than dropping dimensions if there are more than `max_dimensions`.
    """
    inspected = checkpoint(jsonstat.inspect_documents(documents))
    dimensions = (
        jsonstat.get_valid_cubes(inspected)
        .select(F.explode("axes").alias("axis"))
        .groupBy(_descriptive_name(F.col("axis")).alias("name"))
        .agg(F.avg("axis.number").alias("place"))
        .orderBy("place", "name")
        .take(max_dimensions + 1)
    )
    if len(dimensions) > max_dimensions:
        raise ValueError(
            f"More than {max_dimensions} dimensions: raise max_dimensions, or read the arrays of"
            " codes and labels in the stored observations"
        )
    table = observations(
        inspected, [row.name for row in dimensions], name_of=_descriptive_name
    )
    return table.drop(*ALL_DIMENSIONS)


def build_geo_time_filters(
    geographies: Sequence[str] = presets.COMPARED_GEOGRAPHIES,
    first_year: int = presets.FIRST_ANALYSIS_YEAR,
    last_year: int = presets.LAST_ANALYSIS_YEAR,
) -> dict[str, jsonstat.CodePredicate]:
    """Build predicates matching `geographies` and annual or sub-annual periods in a year range."""
    return {
        "geo": lambda code: code.isin(*geographies),
        "time": lambda code: whole_year(F.substring(code, 1, 4)).between(
            first_year, last_year
        ),
    }


def filter_observations(df: DataFrame, *args, **kwargs) -> DataFrame:
    """Filter already expanded observations with the predicates from `build_geo_time_filters`."""
    for dimension, predicate in build_geo_time_filters(*args, **kwargs).items():
        df = df.where(predicate(F.col(dimension)))
    return df


def extract_keyed_cells(documents: DataFrame) -> DataFrame:
    """Return the numeric cells, each with a `cell_key` that is independent of dimension order.

    The other columns of `documents` pass through. Keys are not necessarily unique in a document.
    """
    cells = _numeric_cells(
        jsonstat.get_valid_cubes(documents), plain_names=F.col("axes.plain_name")
    )
    key_parts = F.zip_with(
        "plain_names",
        "categories",
        lambda name, category: F.concat_ws("=", name, category.code),
    )
    keyed_cells = cells.withColumn(
        "cell_key", F.array_join(F.sort_array(key_parts), "|")
    )
    return keyed_cells.drop("plain_names", "categories", "cell_count")
