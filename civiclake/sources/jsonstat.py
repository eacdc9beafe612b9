"""Decode JSON-stat 2.0 documents with Spark's JSON and array functions.

A document lists its dimensions and stores its cells by flat position, in row-major order. Indexes,
values and statuses can each be an array or an object, so they are read as raw JSON text and then
parsed according to their type. Cells are split into blocks that hold only the codes they need, and
the blocks are repartitioned across the cluster. Compute and shuffle size therefore scale with the
number of cells, and no single task has to expand a large cube.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import (
    any_of,
    evaluate_once,
    first_true,
    named_struct,
    reusable,
)
from civiclake.functions.json import (
    is_json_object,
    json_integer,
    json_string,
    read_json,
)
from civiclake.functions.numbers import plain_number
from civiclake.functions.text import normalize_header
from civiclake.operators.common.columns import with_columns_evaluated_once
from civiclake.session import get_shuffle_partitions

# Number of cells expanded at a time, so that a large cube never becomes one huge row.
BLOCK_SIZE = 4096
# Target number of cells per task when `estimate_expansion_tasks` sets the task count.
TASK_CELLS = 250_000

_HEADER = "id variant, size variant, label variant, source variant, updated variant, dimension string"

# Columns added by `inspect_documents`.
FINDINGS = (
    "dimensions",
    "label",
    "source",
    "updated",
    "dimension_count",
    "cell_count",
    "error",
)

CodePredicate = Callable[[Column], Column]


@reusable
def _parse_variants(schema: str) -> Column:
    """Parse payload members as variants, which preserve their JSON type.

    In raw text, a string that starts with a bracket looks like an array or an object. Few payloads
    can contain such a string; all others skip parsing and return null.
    """
    is_ambiguous = any_of(map(F.col("payload").contains, ('"[', '"{', '"\\u00')))
    return F.when(is_ambiguous, read_json("payload", schema))


def _null_if_string(raw: Column, typed: Column, path: str = "$") -> Column:
    """Return a member's raw text, or null if the member is a JSON string."""
    return F.when(json_string(F.try_variant_get(typed, path, "variant")).isNull(), raw)


def _parse_object_members(text: Column) -> Column:
    """Parse a JSON object into key-value entries as written. Return null for other types."""
    return F.when(
        text.startswith("{"), F.map_entries(read_json(text, "map<string, string>"))
    )


def _get_member(members: Column, key: Column | str) -> Column:
    """Return the last member with the given key, or null."""
    return F.try_element_at(
        F.filter(members, lambda member: member.key == key), F.lit(-1)
    )


def _parse_array_items(text: Column) -> Column:
    """Parse a JSON array into its items. Return null for other types."""
    return F.when(text.startswith("["), read_json(text, "array<string>"))


def _product(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(1).cast("bigint"), F.try_multiply)


def _join_entries(
    left: Column, right: Column, combine: Callable[[Column, Column, Column], Column]
) -> Column:
    """Left join two entry arrays, returning the non-null `combine` results in key order.

    `combine(entry, match, is_duplicate)` receives each left entry's `key`, `value` and array index
    (`place`). `match` is the value of the last `right` entry with that key, or null if the key
    recurs later in `left`. Spark map lookups are linear, so a sort-merge avoids quadratic cost.
    """

    def tag_side(entries: Column, side: int) -> Column:
        return F.transform(
            entries,
            lambda entry, index: named_struct(
                key=entry.key,
                side=F.lit(side),
                place=-index if side else index,
                value=entry.value,
            ),
        )

    def combine_with_next(entry: Column, next_entry: Column) -> Column:
        next_side = F.when(next_entry.key == entry.key, next_entry.side)
        match = F.when(next_side == 1, next_entry.value)
        return F.when(entry.side == 0, combine(entry, match, next_side.eqNullSafe(0)))

    merged = F.sort_array(
        F.concat(tag_side(left, 0), F.coalesce(tag_side(right, 1), F.array()))
    )
    return evaluate_once(
        merged,
        lambda entries: F.array_compact(
            F.zip_with(entries, F.slice(entries, 2, F.size(entries)), combine_with_next)
        ),
    )


def _describe_dimension(name: Column, size: Column, definitions: Column) -> Column:
    """Build a struct of a dimension's name, size, code count, raw index and raw labels."""
    typed = F.try_element_at(F.col("typed").try_cast("map<string, variant>"), name)

    def describe(category: Column) -> Column:
        member = _get_member(category, "index")
        index = _null_if_string(member.value, typed, "$.category.index")
        code_count = F.coalesce(
            F.when(member.isNull(), 0),
            evaluate_once(index, lambda raw: F.array_size(_parse_array_items(raw))),
            evaluate_once(
                index,
                lambda raw: F.array_size(
                    F.array_distinct(_parse_object_members(raw).key)
                ),
            ),
        )
        return named_struct(
            name=name,
            size=json_integer(size),
            code_count=code_count,
            index=index,
            labels=_null_if_string(
                _get_member(category, "label").value, typed, "$.category.label"
            ),
        )

    raw = _null_if_string(_get_member(definitions, name).value, typed)
    return evaluate_once(
        F.map_entries(read_json(raw, "category map<string, string>").category), describe
    )


@reusable
def _parse_dimensions() -> Column:
    """Parse the header's dimensions. Return null if names and sizes are empty or differ in count."""
    names = F.col("header.id").try_cast("array<string>")
    sizes = F.col("header.size").try_cast("array<variant>")
    dimensions = evaluate_once(
        _parse_object_members(
            _null_if_string(F.col("header.dimension"), F.col("typed"))
        ),
        lambda definitions: F.zip_with(
            names,
            sizes,
            lambda name, size: _describe_dimension(name, size, definitions),
        ),
    )
    count = F.array_size(names)
    return F.when((count > 0) & (count == F.array_size(sizes)), dimensions)


@reusable
def _inspection_columns() -> dict[str, Column]:
    def get_dimension_error(dimension: Column) -> Column:
        error_conditions = {
            "bad_index": dimension.code_count.isNull(),
            "size_mismatch": ~dimension.code_count.eqNullSafe(dimension.size),
        }
        return first_true(error_conditions)

    error = (
        F.when(F.col("header").isNull(), "not_json_object")
        .when(F.col("dimensions").isNull(), "bad_dimensions")
        .otherwise(
            F.get(F.array_compact(F.transform("dimensions", get_dimension_error)), 0)
        )
    )
    return {
        **{
            name: json_string(F.col(f"header.{name}"))
            for name in ("label", "source", "updated")
        },
        "dimension_count": F.when(error.isNull(), F.size("dimensions")),
        "cell_count": F.when(error.isNull(), _product(F.col("dimensions.size"))),
        "error": error,
    }


def inspect_documents(documents: DataFrame) -> DataFrame:
    """Add each document's `label`, `source`, `updated`, size and structural `error`, if any.

    Already inspected documents are returned unchanged to avoid parsing them twice.
    """
    if set(FINDINGS) <= set(documents.columns):
        return documents
    header = F.when(is_json_object("payload"), read_json("payload", _HEADER))
    typed = _parse_variants("dimension variant").dimension
    headers_df = with_columns_evaluated_once(documents, header=header, typed=typed)
    parsed_df = with_columns_evaluated_once(headers_df, dimensions=_parse_dimensions())
    return parsed_df.withColumns(_inspection_columns()).drop("header", "typed")


def _categories(dimension: Column) -> Column:
    """Return a dimension's codes and labels in index order."""
    array_entries = F.transform(
        _parse_array_items(dimension.index),
        lambda code: named_struct(key=code, value=F.lit(None).cast("string")),
    )
    labels = _parse_object_members(dimension.labels)

    # An array index keeps duplicate codes; an object index keeps only the last entry per key.
    def build_ranked_category(
        entry: Column, label: Column, is_duplicate: Column
    ) -> Column:
        label = F.when(is_duplicate, _get_member(labels, entry.key).value).otherwise(
            label
        )
        category = named_struct(code=entry.key, label=F.coalesce(label, entry.key))
        return F.when(
            ~is_duplicate | dimension.index.startswith("["),
            named_struct(
                rank=entry.value.try_cast("double"),
                place=entry.place,
                category=category,
            ),
        )

    codes = F.coalesce(array_entries, _parse_object_members(dimension.index))
    return F.sort_array(_join_entries(codes, labels, build_ranked_category)).category


@reusable
def _layout_columns() -> dict[str, Column]:
    sizes = F.col("dimensions.size")

    def build_axis(dimension: Column, index: Column) -> Column:
        return named_struct(
            name=dimension["name"],
            plain_name=normalize_header(dimension["name"]),
            number=index,
            size=dimension.size,
            stride=_product(F.slice(sizes, index + 2, F.size(sizes))),
        )

    return {
        "axes": F.transform("dimensions", build_axis),
        "code_lists": F.transform("dimensions", _categories),
    }


def get_valid_cubes(documents: DataFrame) -> DataFrame:
    """Return the valid documents with their `axes` and `code_lists`, both in dimension order.

    Each axis has its original `name`, a normalized `plain_name`, a `number`, `size` and `stride`.
    """
    valid_df = inspect_documents(documents).where(F.col("error").isNull())
    cubes = valid_df.drop(
        *(name for name in FINDINGS if name not in ("cell_count", "dimensions"))
    )
    return with_columns_evaluated_once(cubes, **_layout_columns()).drop("dimensions")


def slice_cubes(
    cubes: DataFrame, axis_filters: Sequence[tuple[Column, CodePredicate]]
) -> DataFrame:
    """Restrict cubes to the cells whose codes satisfy every (axis, predicate) filter.

    Each predicate is evaluated once per code, producing a boolean mask by ordinal in `masks`.
    Cubes without the axis or a matching code are dropped before their values are read. For the
    rest, `with_stored_cells` filters cells by position alone, before parsing or shuffling them.
    """
    masks = (
        named_struct(
            stride=axis.stride,
            size=axis.size,
            wanted=F.transform(
                F.get("code_lists", axis.number).code, lambda code: predicate(code)
            ),
        )
        for axis, predicate in axis_filters
    )
    non_empty_df = cubes.where(F.forall("axes", lambda axis: axis.size > 0))
    masked_df = with_columns_evaluated_once(non_empty_df, masks=F.array(*masks))
    return masked_df.where(
        F.forall("masks", lambda mask: F.array_contains(mask.wanted, True))
    )


def _entries_by_position(text: Column, is_sliced: bool) -> Column:
    """Parse a `value` or `status` member into entries keyed by position.

    Null array items are dropped. Null object members are kept, as they can override earlier ones.
    """

    def build_entry(position: Column, value: Column, include: Column) -> Column:
        if is_sliced:
            in_slice = F.forall(
                "masks",
                lambda mask: F.get(mask.wanted, ordinal(mask, position).cast("int")),
            )
            include = in_slice & include
        return F.when(include, named_struct(key=position, value=value))

    def convert_array_item(item: Column, index: Column) -> Column:
        return build_entry(index.cast("bigint"), item, item.isNotNull())

    def convert_object_member(member: Column) -> Column:
        is_position = member.key.rlike(r"\A(?:0|[1-9][0-9]{0,17})\z")
        return build_entry(member.key.try_cast("bigint"), member.value, is_position)

    entries = F.transform(_parse_array_items(text), convert_array_item), F.transform(
        _parse_object_members(text), convert_object_member
    )
    return F.array_compact(F.coalesce(*entries, F.array()))


@reusable
def _cells(keep_empty: bool, is_sliced: bool) -> Column:
    values, statuses = (
        _entries_by_position(
            _null_if_string(F.col("stores")[name], F.col("typed")[name]), is_sliced
        )
        for name in ("value", "status")
    )
    if keep_empty:
        null_value = F.lit(None).cast("string")
        values = F.concat(
            F.transform(
                statuses, lambda entry: named_struct(key=entry.key, value=null_value)
            ),
            values,
        )
    grid_end = F.coalesce("cell_count", F.lit(2**63 - 1))

    def build_cell(entry: Column, status: Column, is_duplicate: Column) -> Column:
        cell = named_struct(
            position=entry.key, value=plain_number(entry.value), status=status
        )
        return F.when(~is_duplicate & (entry.key < grid_end), cell)

    cells = _join_entries(values, statuses, build_cell)
    return cells if keep_empty else F.filter(cells, lambda cell: cell.value.isNotNull())


def with_stored_cells(cubes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Replace each payload with `cells`, an array of (position, value, status) sorted by position.

    Only numeric cells are included by default. `keep_empty` includes every cell in the payload.
    """
    parsed_df = with_columns_evaluated_once(
        cubes,
        stores=read_json("payload", "value string, status string"),
        typed=_parse_variants("value variant, status variant"),
    )
    cells = _cells(keep_empty, "masks" in cubes.columns)
    return with_columns_evaluated_once(parsed_df, cells=cells).drop(
        "payload", "stores", "typed", "masks"
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def ordinal(axis: Column, position: Column) -> Column:
    """Convert a flat cell position to its index along an axis, or 0 if the axis is missing."""
    return F.coalesce(_div(position, axis.stride) % axis.size, F.lit(0))


def _build_block(first: Column, last: Column, cells: Column) -> Column:
    """Build a block of the `cells` between two positions, with at most `BLOCK_SIZE` codes per axis.

    Each item in `excerpts` is a code list slice that begins at ordinal `start` and wraps around.
    If the cells are too sparse for that, `start` is null and the item holds one category per cell.
    """

    def slice_codes(axis: Column, codes: Column) -> Column:
        start = ordinal(axis, first).cast("int")
        count = F.least(
            _div(last, axis.stride) - _div(first, axis.stride) + 1, axis.size
        )
        wrap_count = F.greatest(start + count - axis.size, F.lit(0)).cast("int")
        range_codes = F.concat(
            F.slice(codes, start + 1, count.cast("int")), F.slice(codes, 1, wrap_count)
        )
        cell_codes = F.transform(
            cells, lambda cell: codes[ordinal(axis, cell.position).cast("int")]
        )
        fits_block = count <= BLOCK_SIZE
        return named_struct(
            start=F.when(fits_block, start),
            codes=F.when(fits_block, range_codes).otherwise(cell_codes),
        )

    code_slices = F.zip_with("axes", "code_lists", slice_codes)
    return named_struct(first=first, last=last, cells=cells, excerpts=code_slices)


def estimate_expansion_tasks(documents: DataFrame) -> int:
    """Estimate the task count for expanding the valid documents' stored cells. Runs a Spark job.

    A cube's stored cell count is bounded by its grid size and by half its payload length, since
    each cell takes at least two characters.
    """
    valid_df = inspect_documents(documents).where(F.col("error").isNull())
    max_cells = valid_df.agg(
        F.sum(F.least("cell_count", _div(F.octet_length("payload"), 2)))
    ).first()[0]
    return max(get_shuffle_partitions(documents), 1 + (max_cells or 0) // TASK_CELLS)


def _repartition_blocks(
    cubes: DataFrame, blocks: Column, tasks: int | None = None
) -> DataFrame:
    """Explode blocks into rows and repartition, as expansion costs far more than size suggests."""
    passthrough_cols = cubes.drop("cells", "code_lists").columns
    blocks_df = cubes.select(*passthrough_cols, F.inline(blocks))
    return blocks_df.repartition(
        tasks or get_shuffle_partitions(cubes), "document_id", "first"
    )


@reusable
def _build_stored_blocks() -> Column:
    def to_block(cells: Column) -> Column:
        return _build_block(cells[0].position, F.element_at(cells, -1).position, cells)

    starts = F.sequence(F.lit(1), F.size("cells"), F.lit(BLOCK_SIZE))
    blocks = F.transform(
        starts,
        lambda start: evaluate_once(F.slice("cells", start, BLOCK_SIZE), to_block),
    )
    return F.when(F.size("cells") > 0, blocks)


def split_stored_cells(cubes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Split each cube's `cells` into blocks and repartition them into `tasks` partitions.

    `tasks` defaults to the session's shuffle partition count.
    """
    return _repartition_blocks(cubes, _build_stored_blocks(), tasks)


def _build_range_runs(width: Column | int, first: Column, end: Column) -> Column:
    """Group ranges of `width` positions, numbered from `first` to `end` (exclusive), into runs.

    Only the first range in a run has stored `cells`. Cells are sorted by position, so a new run
    starts at each cell that falls in a new range.
    """
    cells = F.col("cells")

    def find_boundary(cell: Column, index: Column) -> Column:
        range_id = _div(cell.position, width)
        previous_range_id = F.coalesce(
            _div(F.get(cells, index - 1).position, width), first
        )
        return F.when(
            range_id > previous_range_id, named_struct(stretch=range_id, index=index)
        )

    def build_run(start: Column, stop: Column) -> Column:
        run_cells = F.slice(cells, start.index + 1, stop.index - start.index)
        return named_struct(first=start.stretch, last=stop.stretch - 1, cells=run_cells)

    boundaries = F.array_compact(F.transform(cells, find_boundary))
    starts = F.array_prepend(boundaries, named_struct(stretch=first, index=F.lit(0)))
    stops = F.array_append(boundaries, named_struct(stretch=end, index=F.size(cells)))
    return F.zip_with(starts, stops, build_run)


def _get_range_cells(run: Column, stretch: Column) -> Column:
    return F.when(stretch == run.first, run.cells).otherwise(F.array())


def split_grid_cells(cubes: DataFrame) -> DataFrame:
    """Split each cube's full grid into blocks, repartition them and fill missing cells with nulls.

    A sparse cube's grid can be far larger than its document, so it is first split into spans. Each
    span has about as many positions as the cube has codes, which amortizes copying the code lists.
    """
    code_count = F.aggregate(
        "axes.size", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    blocks_per_span = F.col("blocks_per_span")
    span = F.col("span")
    run = F.col("run")
    block_count = _div(F.col("cell_count") - 1, BLOCK_SIZE) + 1
    span_count = _div(block_count - 1, blocks_per_span) + 1
    span_runs = _build_range_runs(
        blocks_per_span * BLOCK_SIZE, F.lit(0).cast("bigint"), span_count
    )
    spans_df = (
        cubes.where(F.col("cell_count") > 0)
        .withColumn("blocks_per_span", _div(code_count, BLOCK_SIZE) + 1)
        .withColumn("run", F.explode(span_runs))
        .withColumn("span", F.explode(F.sequence(run.first, run.last)))
        .withColumn("cells", _get_range_cells(run, span))
    )

    def build_run_blocks(run: Column) -> Column:
        def to_block(block_id: Column) -> Column:
            end = F.least((block_id + 1) * BLOCK_SIZE, "cell_count")
            return _build_block(
                block_id * BLOCK_SIZE, end - 1, _get_range_cells(run, block_id)
            )

        return F.transform(F.sequence(run.first, run.last), to_block)

    first_block = span * blocks_per_span
    runs = _build_range_runs(
        BLOCK_SIZE, first_block, F.least(first_block + blocks_per_span, block_count)
    )
    blocks_df = _repartition_blocks(
        spans_df.drop("run"), F.flatten(F.transform(runs, build_run_blocks))
    )
    empty_cells = F.transform(
        F.array_except(F.sequence("first", "last"), "cells.position"),
        lambda position: named_struct(
            position=position,
            value=F.lit(None).cast("double"),
            status=F.lit(None).cast("string"),
        ),
    )
    dense_df = blocks_df.withColumn("cells", F.concat("cells", empty_cells))
    return dense_df.drop("span", "blocks_per_span")


@reusable
def _expanded_cells() -> Column:
    def with_categories(cell: Column, index: Column) -> Column:
        def lookup_category(axis: Column, code_slice: Column) -> Column:
            offset = F.pmod(ordinal(axis, cell.position) - code_slice.start, axis.size)
            return code_slice.codes[F.coalesce(offset.cast("int"), index)]

        categories = F.zip_with("axes", "excerpts", lookup_category)
        return named_struct(
            position=cell.position,
            categories=categories,
            value=cell.value,
            status=cell.status,
        )

    return F.transform("cells", with_categories)


def expand_cells(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks to one row per cell, with its code and label per dimension in `categories`."""
    cells_df = blocks_df.select("*", F.inline(_expanded_cells()))
    return cells_df.drop("first", "last", "cells", "axes", "excerpts")
