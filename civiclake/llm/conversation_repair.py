"""Detect faults in chat transcripts and repair their structure with minimum-cost edits.

Fault detection and edits run in the JVM. Python receives only each row's role initial and fault,
and uses `turn_order` to solve each distinct pattern once per batch.

No task holds more than one segment of a conversation. Longer conversations are split into segments
by range partitioning and sorting. Each segment is reduced to its shortest paths between every pair
of states, one task combines these small summaries, and the segments are then repaired in parallel.
The result is the same as without splitting.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from civiclake.functions.expressions import first_true, alias_columns, named_struct
from civiclake.llm import turn_order
from civiclake.llm.corpus import WORD
from civiclake.llm.exchange import stage_and_release_shuffle
from civiclake.llm.turn_order import END, START, Costs, Edge
from civiclake.operators.common.skew import (
    null_safe_join,
    adaptive_lookup,
    num_salt_buckets,
)
from civiclake.storage import release, stage

SEGMENT_ROWS = 1024
FAULTS = ("blank", "duplicate", "truncated")

_SORT_KEYS = ("turn", "role", "text")
_SEGMENT_KEYS = ("conv_id", "segment")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_PLAN_SCHEMA = "array<struct<edit: string, role: string, cost: bigint, place: int>>"


def _role_initial(row: Column) -> Column:
    """Return the role's first letter if it is s, u or a; otherwise return x."""
    initial = F.substring(row.role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("x")


def _with_faults(segments: DataFrame, duplicate_flags: Column) -> DataFrame:
    """Add the first matching fault for each of `rows`, and the `pattern` of initials and faults."""

    def detect_fault(row: Column, is_duplicate: Column) -> Column:
        trimmed = F.rtrim(row.text, F.lit(" \t\n\v\f\r"))
        is_truncated = ~(
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        return first_true(
            dict(zip(FAULTS, (~row.text.rlike(WORD), is_duplicate, is_truncated)))
        )

    def encode_row(row: Column, fault: Column) -> Column:
        return F.concat(
            _role_initial(row), F.coalesce(F.substring(fault, 1, 1), F.lit("-"))
        )

    flagged = segments.withColumn(
        "faults", F.zip_with("rows", duplicate_flags, detect_fault)
    )
    return flagged.withColumn(
        "pattern", F.array_join(F.zip_with("rows", "faults", encode_row), "")
    )


def _make_pattern_parser(costs: Costs) -> Callable[[str], list[turn_order.Layer]]:
    """Return a function that parses a pattern into one graph layer per row."""
    faults_by_code = {fault[0]: fault for fault in FAULTS} | {"-": None}
    layers = {
        initial + code: turn_order.build_row_layer(initial, fault, costs)
        for initial in "suax"
        for code, fault in faults_by_code.items()
    }
    return lambda pattern: [
        layers[pattern[idx : idx + 2]] for idx in range(0, len(pattern), 2)
    ]


def _collect_turns(turns: DataFrame, keys: Sequence[str] = _SEGMENT_KEYS) -> DataFrame:
    rows = F.sort_array(F.collect_list(F.struct(*_SORT_KEYS))).alias("rows")
    return turns.repartition(*keys).groupBy(*keys).agg(rows)


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Build one segment per conversation, with its faults and boundary states."""
    messages = F.col("said")
    segments = _collect_turns(turns, ["conv_id"]).withColumn(
        "segment", F.lit(0).cast("bigint")
    )
    duplicate_flags = F.transform(
        messages, lambda msg, idx: F.array_position(messages, msg) <= idx
    )
    return _with_faults(
        segments.withColumn("said", F.arrays_zip("rows.role", "rows.text")),
        duplicate_flags,
    ).withColumns(
        {
            "entry": F.lit(START),
            "goal": F.lit(END),
            "before": F.get("rows", -1).dropFields("text"),
        }
    )


def _split_long_conversations(turns: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into materialised segments, flagging duplicates across segments."""
    sort_cols = ["conv_id", *_SORT_KEYS]
    segments = stage_and_release_shuffle(
        _collect_turns(
            turns.withColumn("copy", F.spark_partition_id())
            .repartitionByRange(num_salt_buckets(turns), *sort_cols, "copy")
            .sortWithinPartitions(*sort_cols)
            .withColumn(
                "segment", F.expr(f"monotonically_increasing_id() div {segment_rows}")
            )
        )
    )
    first_occurrences = (
        segments.select(*_SEGMENT_KEYS, F.posexplode("rows").alias("place", "row"))
        .groupBy("conv_id", "row.role", F.sha2("row.text", 256))
        .agg(F.min(F.struct("segment", "place")).alias("first"))
        .groupBy("conv_id", "first.segment")
        .agg(F.collect_list("first.place").alias("firsts"))
    )
    duplicate_flags = F.transform(
        "rows", lambda _, idx: ~F.array_contains("firsts", idx).eqNullSafe(True)
    )
    joined = null_safe_join(
        segments, first_occurrences.hint("merge"), _SEGMENT_KEYS, "left"
    )
    flagged = stage_and_release_shuffle(
        _with_faults(joined, duplicate_flags).drop("firsts")
    )
    release(segments)
    return flagged


def _with_boundary_states(segments: DataFrame, costs: Costs) -> DataFrame:
    """Add each segment's optimal `entry` and `goal` states, and its preceding row as `before`."""
    parse_pattern = _make_pattern_parser(costs)

    def summarise_segments(patterns: pa.Array) -> pa.Array:
        layers = (
            turn_order.compose_layers(parse_pattern(p)) for p in patterns.to_pylist()
        )
        edges = [[edge[:4] for edge in layer] for layer in layers]
        return pa.array(edges, pa.list_(pa.list_(pa.int64())))

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        layers = [
            [Edge(*edge) for edge in layer.as_py()] for layer in summaries["edges"]
        ]
        *path, _ = turn_order.shortest_path(
            [*layers, turn_order.build_final_layer(costs)]
        )
        states = pa.array([*(edge.source for edge in path), END], pa.int32())
        with_entry = summaries.drop_columns("edges").append_column("entry", states[:-1])
        return with_entry.append_column("goal", states[1:])

    summary_df = segments.select(
        *_SEGMENT_KEYS,
        F.element_at("rows", -1).dropFields("text").alias("last"),
        F.arrow_udf(summarise_segments, "array<array<bigint>>")("pattern").alias(
            "edges"
        ),
    )
    schema = (
        summary_df.drop("edges")
        .withColumns({"entry": F.lit(0), "goal": F.lit(0)})
        .schema
    )
    boundaries = (
        summary_df.groupBy("conv_id")
        .applyInArrow(resolve_boundaries, schema.toNullable())
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("conv_id").orderBy("segment")),
        )
    )
    return null_safe_join(
        segments, stage(boundaries.drop("last")), _SEGMENT_KEYS, "inner"
    )


def _repair_segments(segments: DataFrame, costs: Costs) -> DataFrame:
    """Compute each segment's `steps` from entry to goal, and count `gaps` and `illegal` pairs."""
    parse_pattern = _make_pattern_parser(costs)
    final_layer = turn_order.build_final_layer(costs)

    def build_plan(plan_key: str) -> list[tuple]:
        entry = int(plan_key[0])
        goal = int(plan_key[1])
        layers = parse_pattern(plan_key[2:])
        layers += [final_layer] * (goal == END)
        path = enumerate(turn_order.shortest_path(layers, entry, goal))
        return [
            (*op, None if op.letter == "I" else idx)
            for idx, edge in path
            for op in edge.edits
        ]

    plan_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    def plan_batch(plan_keys: pa.Array) -> pa.Array:
        encoded_keys = plan_keys.dictionary_encode()
        plans = pa.array(
            map(build_plan, encoded_keys.dictionary.to_pylist()), plan_type
        )
        return plans.take(encoded_keys.indices)

    def apply_step(step: Column) -> Column:
        row = F.get("rows", step.place)
        return named_struct(
            turn=row.turn,
            role=F.coalesce(step.role, row.role),
            text=F.coalesce(row.text, F.lit("")),
            edit=step.edit,
            fault=F.get("faults", step.place),
            cost=step.cost,
        )

    def get_previous_row(idx: Column) -> Column:
        return F.coalesce(F.get("rows", idx - 1).dropFields("text"), "before")

    def count_skipped_turns(row: Column, idx: Column) -> Column:
        turn_delta = F.try_subtract(row.turn.cast("bigint"), get_previous_row(idx).turn)
        return F.greatest(turn_delta - 1, F.lit(0))

    def is_illegal_transition(row: Column, idx: Column) -> Column:
        transition = F.concat(_role_initial(get_previous_row(idx)), _role_initial(row))
        return get_previous_row(idx).isNotNull() & ~transition.isin("su", "ua", "au")

    plan_key = F.concat_ws("", "entry", "goal", "pattern")
    return segments.withColumn(
        "plan", F.arrow_udf(plan_batch, _PLAN_SCHEMA)(plan_key)
    ).select(
        *_SEGMENT_KEYS,
        F.transform("plan", apply_step).alias("steps"),
        _array_sum(F.transform("rows", count_skipped_turns)).alias("gaps"),
        F.size(F.filter("rows", is_illegal_transition)).cast("bigint").alias("illegal"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), F.try_add)


def _build_segment_reports(segments: DataFrame) -> DataFrame:
    """Compute the counts, `audit` and repaired `transcript` for each segment."""
    steps = F.col("steps")

    def count_faults(fault: str) -> Column:
        return F.size(F.filter(steps.fault, lambda value: value == fault)).cast(
            "bigint"
        )

    def format_line(step: Column) -> Column:
        return F.when(step.edit != "D", F.concat_ws(":", step.role, step.text))

    return segments.select(
        *_SEGMENT_KEYS,
        "gaps",
        *alias_columns({fault: count_faults(fault) for fault in FAULTS}),
        "illegal",
        _array_sum(steps.cost).alias("cost"),
        F.array_join(steps.edit, "").alias("audit"),
        F.array_join(F.transform(steps, format_line), "\n").alias("transcript"),
    )


def _merge_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive segment reports per conversation, hashing text without retaining it."""
    rows = (batch[idx : idx + 1] for batch in batches for idx in range(len(batch)))
    for conv_id, segments in groupby(rows, lambda row: row["conv_id"][0].as_py()):
        totals, audits, digest, separator = (
            dict.fromkeys(_COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            (report,) = segment.to_pylist()
            totals = {
                name: total + (report[name] or 0) for name, total in totals.items()
            }
            audits.append(report["audit"])
            if report["transcript"]:
                digest.update(separator + report["transcript"].encode())
                separator = b"\n"
        merged = dict(
            totals,
            conv_id=conv_id,
            audit="".join(audits),
            transcript=digest.hexdigest(),
        )
        yield pa.RecordBatch.from_pylist([merged], segment.schema)


@dataclass(frozen=True)
class Repair:
    """A repair plan for a table of turns with columns `conv_id`, `turn`, `role` and `text`.

    Each row has at most one fault, the first that matches: `blank` if it contains only whitespace,
    `duplicate` if an earlier turn has the same role and text, `truncated` if it does not end in
    `.`, `!` or `?`. Blank and duplicate rows must be deleted. Roles are identified by their first
    letter. Ties between equal-cost repairs go to the lexicographically smallest audit string.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is replaced
    with a single space, and rows with a null `conv_id` form one conversation. Repeated rows count
    as duplicates. Texts and conversations of any length are processed in full. Empty input produces
    empty results, and other columns are ignored.
    """

    whole: DataFrame
    cut: DataFrame | None

    @classmethod
    def of(
        cls, turns: DataFrame, costs: Costs = Costs(), segment_rows: int = SEGMENT_ROWS
    ) -> "Repair":
        """Plan the repair. `segment_rows` bounds task memory and does not affect the result."""
        filled = {name: F.coalesce(name, F.lit(" ")) for name in ("role", "text")}
        turns = turns.select("conv_id", "turn", *alias_columns(filled))
        split_repairs = None
        join_key = F.struct("conv_id").alias("conversation")
        long_conversations = (
            turns.groupBy("conv_id").count().where(F.col("count") > segment_rows)
        )
        if long_conversations.count():
            sizes = stage(long_conversations.select(join_key, "count"))
            joined = adaptive_lookup(
                turns.select("*", join_key), sizes, ["conversation"], _SORT_KEYS
            )
            segments = _split_long_conversations(
                joined.where("count IS NOT NULL"), segment_rows
            )
            turns = joined.where("count IS NULL")
            split_repairs = _repair_segments(
                _with_boundary_states(segments, costs), costs
            )
        return cls(
            _repair_segments(_build_single_segments(turns), costs), split_repairs
        )

    def edits(self) -> DataFrame:
        """Return all rows and insertions with `edit`, `fault`, `cost` and a `position` sort key."""
        segments = self.whole if self.cut is None else self.whole.union(self.cut)
        steps = segments.select(
            *_SEGMENT_KEYS, F.posexplode("steps").alias("step", "row")
        )
        return steps.select(
            "conv_id", F.struct("segment", "step").alias("position"), "row.*"
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations. Inserted turns have empty text and a null `turn`."""
        return self.edits().where("edit != 'D'").drop("edit", "fault", "cost")

    def report(self) -> DataFrame:
        """Return one row per conversation with fault counts, `cost`, `audit` and `repaired_sha256`.

        `gaps` counts skipped turn numbers, and `illegal` counts invalid role transitions between
        adjacent turns. The digest is computed over the repaired `role:text` lines.
        """
        unsplit_reports = _build_segment_reports(self.whole).drop("segment")
        reports = unsplit_reports.withColumn("transcript", F.sha2("transcript", 256))
        if self.cut is not None:
            split_reports = _build_segment_reports(self.cut).repartition("conv_id")
            sorted_df = split_reports.sortWithinPartitions(*_SEGMENT_KEYS).drop(
                "segment"
            )
            reports = reports.union(
                sorted_df.mapInArrow(_merge_reports, sorted_df.schema)
            )
        return reports.withColumnRenamed("transcript", "repaired_sha256")
