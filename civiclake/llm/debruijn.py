"""Deduplicate passages by compacting the corpus's De Bruijn graph.

Each sequence of k words (a k-mer) is an edge from the node for its first k - 1 words to the node
for its last k - 1. A document is a walk in this graph, and a duplicate passage is a path shared by
several walks. The algorithm has four steps:

1. Shuffle every node visit to that node's bucket. A node is a junction unless all its visits share
   one incoming edge and one outgoing edge. Repeated edges out of a junction are the heads of
   nonbranching paths, and repeated edges into a junction are their tails.
2. Compact each path to one row: join heads to tails within the first document that contains the
   path, then join the path to every occurrence of its head. Interior edges are never materialized
   as rows, so the number of joins is independent of passage length (the junctions-first approach
   follows Minkin, Pham and Medvedev, "TwoPaCo", 2017).
3. Verify each occurrence against the source text. A span is a duplicate only if the same words
   appear at an earlier position.
4. Remove the words in the verified spans.

The graph stores hashes. A node collision only splits a path in two. Edges are identified by 64 bits
within a bucket of about a million, and step 3 prevents an edge collision from removing any words.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm import arrays
from civiclake.llm.arrays import Words
from civiclake.llm.corpus import deduplicate_by_doc_id
from civiclake.llm.exchange import (
    DocumentBatches,
    assign_buckets,
    group_by_relay,
    repartition_and_group,
    relay_fanout,
    stage_and_release_shuffle,
)
from civiclake.operators.common.skew import salted_lookup
from civiclake.storage import release

# Maximum occurrences of an edge that one batch may add to the graph; see `_find_excess_edges`.
MAX_EDGE_COPIES = 4

_NO_EDGE = 0
# Document IDs and positions are split into high and low bits, as the high bits compress very well.
_VISIT_DTYPES = {
    "nodes": np.uint32,
    "arriving": np.uint32,
    "leaving": np.uint32,
    "docs_high": np.int64,
    "docs_low": np.uint8,
    "positions_high": np.uint16,
    "positions_low": np.uint16,
}
_HEAD, _TAIL, _SURPLUS = range(3)
_ORIGIN_COLUMNS = ["origin_id", "origin_start"]
_IS_ORIGIN = "doc_id = origin_id AND start = origin_start"
_MARKER_SCHEMA = pa.schema(
    dict.fromkeys(["kind", "doc_id", "start", *_ORIGIN_COLUMNS, "edges"], pa.int64())
)
_MESSAGE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *((name, pa.binary()) for name in (*_VISIT_DTYPES, "onward")),
        *_MARKER_SCHEMA,
    ]
)


def _make_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    all_columns = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(all_columns, schema)


def _find_excess_edges(
    edges: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of edge occurrences beyond `max_copies`, and of each one's predecessor.

    Excess occurrences are excluded from the graph so that a passage found in every document does
    not cause bucket skew. No duplicates are missed: each is verified against the previous
    occurrence of the same edge.
    """
    order = np.argsort(edges, kind="stable")
    sorted_edges = edges[order]
    excess = max_copies + np.flatnonzero(
        sorted_edges[max_copies:] == sorted_edges[:-max_copies]
    )
    excess = excess[np.argsort(order[excess])]
    return order[excess], order[excess - 1]


def _pack_excess_runs(
    docs: np.ndarray,
    positions: np.ndarray,
    run_starts: np.ndarray,
    origins: np.ndarray,
    edge_counts: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Build one message per run of excess edges, distributed evenly across buckets."""
    return _make_record_batch(
        _MESSAGE_SCHEMA,
        bucket=assign_buckets(arrays.mix64(docs[run_starts] ^ run_starts), num_buckets),
        kind=np.full(len(run_starts), _SURPLUS),
        doc_id=docs[run_starts],
        start=positions[run_starts],
        origin_id=docs[origins],
        origin_start=positions[origins],
        edges=edge_counts,
    )


def _pack_visits(
    fields: Sequence[np.ndarray], visits: np.ndarray, bucket: np.ndarray, fanout: int
) -> pa.RecordBatch:
    """Pack the `_VISIT_DTYPES` fields of the given visits into one row per `fanout` buckets.

    For relayed messages, `onward` stores the offset of each visit's bucket from the row's bucket.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    visits, bucket = visits[order], bucket[order]
    offsets = arrays.run_offsets(bucket // fanout)
    packed = {
        name: arrays.to_blobs(values.astype(dtype)[visits], offsets)
        for (name, dtype), values in zip(_VISIT_DTYPES.items(), fields)
    }
    if fanout > 1:
        packed["onward"] = arrays.to_blobs((bucket % fanout).astype(np.uint16), offsets)
    return _make_record_batch(
        _MESSAGE_SCHEMA, bucket=bucket[offsets[:-1]] // fanout * fanout, **packed
    )


def _relay_visits(parcels: pa.Table, num_buckets: int, max_copies: int) -> pa.Table:
    """Reapply the per-batch edge limit to a relay's visits and repack them by bucket.

    The relays for an edge's two nodes receive messages from the same batches, so they agree on
    which occurrences are excess. Existing runs of excess edges pass through unchanged.
    """
    fields = [
        arrays.from_blobs(parcels[name], dtype)[0].copy()
        for name, dtype in _VISIT_DTYPES.items()
    ]
    nodes, in_edges, out_edges, docs_high, docs_low, positions_high, positions_low = (
        fields
    )
    doc_ids = docs_high << 8 | docs_low
    positions = positions_high.astype(np.int64) << 16 | positions_low
    bucket_deltas, offsets = arrays.from_blobs(parcels["onward"], np.uint16)
    bucket = np.repeat(parcels["bucket"].to_numpy(), np.diff(offsets)) + bucket_deltas
    corpus_order = np.lexsort([positions, doc_ids])

    def prune_excess(edges: np.ndarray) -> list[np.ndarray]:
        visits = corpus_order[edges[corpus_order] != _NO_EDGE]
        local_keys = nodes[visits].astype(np.uint64) << 32 | edges[visits]
        keys = arrays.combine_hashes(local_keys, bucket[visits].astype(np.uint64))
        excess, previous = (
            visits[indices] for indices in _find_excess_edges(keys, max_copies)
        )
        edges[excess] = _NO_EDGE
        return [excess, previous]

    prune_excess(in_edges)
    excess, previous = prune_excess(out_edges)
    new_runs = _pack_excess_runs(
        doc_ids,
        positions,
        excess,
        previous,
        np.ones(len(excess), np.int64),
        num_buckets,
    )
    existing_runs = (
        parcels.select(_MESSAGE_SCHEMA.names)
        .filter(pc.field("kind") == _SURPLUS)
        .to_batches()
    )
    remaining = np.flatnonzero((out_edges != _NO_EDGE) | (in_edges != _NO_EDGE))
    visits = _pack_visits(fields, remaining, bucket[remaining], 1)
    return pa.Table.from_batches([*existing_runs, new_runs, visits], _MESSAGE_SCHEMA)


def _emit_graph_messages(
    slab: pa.RecordBatch, k: int, num_buckets: int, fanout: int, max_copies: int
) -> Iterator[pa.RecordBatch]:
    """Yield a document batch's runs of excess edges, then its node visits packed by bucket."""
    slab = slab.sort_by("doc_id")
    words = Words.of(slab["text"])
    row_indices = arrays.offsets_to_segment_ids(words.offsets)
    doc_ids = slab["doc_id"].to_numpy()[row_indices]
    positions = np.arange(len(row_indices)) - words.offsets[row_indices]
    nodes = arrays.window_hashes(words.hashes(), k - 1)
    starts = words.window_starts(k)
    edges = arrays.combine_hashes(nodes[starts], nodes[starts + 1])

    excess, previous = (
        starts[indices] for indices in _find_excess_edges(edges, max_copies)
    )
    runs = arrays.run_offsets(excess - np.arange(len(excess)), excess - previous)
    run_starts = excess[runs[:-1]]
    origins = previous[runs[:-1]]
    yield _pack_excess_runs(
        doc_ids, positions, run_starts, origins, np.diff(runs), num_buckets
    )

    out_edges = np.full(len(row_indices), _NO_EDGE, np.uint32)
    out_edges[starts] = np.maximum(edges.astype(np.uint32), _NO_EDGE + 1)
    out_edges[excess] = _NO_EDGE
    in_edges = np.roll(out_edges, 1)
    visits = np.flatnonzero((out_edges != _NO_EDGE) | (in_edges != _NO_EDGE))
    fields = (
        nodes,
        in_edges,
        out_edges,
        doc_ids >> 8,
        doc_ids,
        positions >> 16,
        positions,
    )
    yield _pack_visits(
        fields, visits, assign_buckets(nodes[visits], num_buckets), fanout
    )


def _mark_path_endpoints(parcels: pa.Table) -> pa.Table:
    """Mark every occurrence of a path head and the first occurrence of each tail in one bucket."""

    def unpack_field(name: str) -> np.ndarray:
        return arrays.from_blobs(parcels[name], _VISIT_DTYPES[name])[0]

    nodes, in_edges, out_edges = map(unpack_field, ("nodes", "arriving", "leaving"))
    order = np.argsort(nodes)
    runs = arrays.run_offsets(nodes[order])

    def has_single_edge(edges: np.ndarray) -> np.ndarray:
        min_edge = np.minimum.reduceat(edges[order], runs[:-1])
        return (min_edge != _NO_EDGE) & (
            min_edge == np.maximum.reduceat(edges[order], runs[:-1])
        )

    is_junction = (np.diff(runs) > 1) & ~(
        has_single_edge(in_edges) & has_single_edge(out_edges)
    )
    junctions = order[np.repeat(is_junction, np.diff(runs))]
    nodes, in_edges, out_edges = (
        nodes[junctions],
        in_edges[junctions],
        out_edges[junctions],
    )
    doc_ids = (
        unpack_field("docs_high")[junctions] << 8 | unpack_field("docs_low")[junctions]
    )
    positions = (
        unpack_field("positions_high")[junctions].astype(np.int64) << 16
        | unpack_field("positions_low")[junctions]
    )

    markers = (
        parcels.select(_MARKER_SCHEMA.names)
        .filter(pc.field("kind") == _SURPLUS)
        .to_batches()
    )
    for kind, edges in ((_HEAD, out_edges), (_TAIL, in_edges)):
        visits = np.flatnonzero(edges != _NO_EDGE)
        visits = visits[
            np.lexsort([key[visits] for key in (positions, doc_ids, edges, nodes)])
        ]
        edge_offsets = arrays.run_offsets(nodes[visits], edges[visits])
        counts = np.diff(edge_offsets)
        origins = np.repeat(visits[edge_offsets[:-1]], counts)
        should_emit = np.repeat(counts > 1, counts) & (
            (kind == _HEAD) | (visits == origins)
        )
        visits, origins = visits[should_emit], origins[should_emit]
        markers.append(
            _make_record_batch(
                _MARKER_SCHEMA,
                kind=np.full(len(visits), kind),
                doc_id=doc_ids[visits],
                start=positions[visits],
                origin_id=doc_ids[origins],
                origin_start=positions[origins],
            )
        )
    return pa.Table.from_batches(markers, _MARKER_SCHEMA)


def _compact_paths(markers: DataFrame, k: int) -> DataFrame:
    """Return each occurrence of a repeated nonbranching path as a word span with its origin."""
    kind = F.col("kind")
    # Paths that first occur in the same document do not overlap, so heads and tails alternate.
    path_number = F.row_number().over(
        Window.partitionBy("origin_id").orderBy("origin_start")
    )
    heads = markers.where(kind == _HEAD).drop("kind", "edges")
    origin_heads = heads.where(_IS_ORIGIN)
    tails = markers.where(kind == _TAIL).select(
        "origin_id", "start", path_number.alias("turn")
    )
    paths = (
        origin_heads.select(*_ORIGIN_COLUMNS, path_number.alias("turn"))
        .join(tails, ["origin_id", "turn"])
        .select(
            *_ORIGIN_COLUMNS, (F.col("start") - F.col("origin_start")).alias("edges")
        )
        .where("edges > 0")
    )
    excess_runs = markers.where(kind == _SURPLUS).drop("kind")
    return (
        salted_lookup(heads, paths, _ORIGIN_COLUMNS, ["doc_id"], "inner")
        .unionByName(excess_runs)
        .unionByName(
            excess_runs.withColumns(
                dict(zip(["doc_id", "start"], map(F.col, _ORIGIN_COLUMNS)))
            )
        )
        .select(
            "doc_id",
            "start",
            F.expr(f"start + edges + {k - 1} AS stop"),
            *_ORIGIN_COLUMNS,
        )
    )


def _word_ranges(slab: pa.Table, words: Words, spans: pa.Table) -> list[np.ndarray]:
    """Convert span starts and stops from document-relative to batch-relative word indices."""
    row_indices = pc.index_in(
        spans["doc_id"], slab["doc_id"].cast(pa.int64())
    ).to_numpy()
    doc_starts = words.offsets[row_indices]
    doc_ends = words.offsets[row_indices + 1]
    return [
        np.minimum(doc_starts + spans[name].to_numpy(), doc_ends)
        for name in ("start", "stop")
    ]


def _add_span_digests(slab: pa.Table, spans: pa.Table) -> pa.Table:
    """Add a 128-bit digest of each span's words, read from the source text."""
    words = Words.of(slab["text"])
    normalized = memoryview(b" ".join(words.content.tobytes().split()) + b" ")
    byte_offsets = arrays.lengths_to_offsets(words.stops - words.starts + 1)
    starts, stops = (
        byte_offsets[bounds].tolist() for bounds in _word_ranges(slab, words, spans)
    )
    digests = [
        blake2b(normalized[start:stop], digest_size=16).digest()
        for start, stop in zip(starts, stops)
    ]
    return spans.drop_columns("slab").append_column(
        "digest", pa.array(digests, pa.binary())
    )


def _remove_spans(slab: pa.Table, spans: pa.Table) -> dict:
    """Remove every word covered by a span, along with its trailing whitespace."""
    words = Words.of(slab["text"])
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(words.starts) + 1)
        for bounds in _word_ranges(slab, words, spans)
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    text_ends = words.bounds[1:] - 1
    next_starts = np.append(words.starts, len(words.content))[1:]
    ends = np.minimum(
        next_starts, text_ends[arrays.offsets_to_segment_ids(words.offsets)]
    )

    deltas = np.zeros(words.bounds[-1], np.int8)
    deltas[words.starts[is_removed]] += 1
    deltas[ends[is_removed]] -= 1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[text_ends] = False
    removed_bytes = arrays.segment_sums(
        (ends - words.starts) * is_removed, words.offsets
    )
    offsets = arrays.lengths_to_offsets(text_ends - words.bounds[:-1] - removed_bytes)
    texts = arrays.to_blobs(words.content[: len(keep_mask)][keep_mask], offsets).view(
        pa.string()
    )
    return {
        "text": pc.if_else(slab["text"].is_valid().combine_chunks(), texts, None),
        "n_words": np.diff(words.offsets),
        "n_removed": arrays.segment_sums(is_removed, words.offsets),
    }


def _with_batch_id(spans: DataFrame, doc_batches: DocumentBatches) -> DataFrame:
    return spans.withColumn("slab", doc_batches.slab_of(F.col("doc_id")))


def _find_verified_repeats(
    doc_batches: DocumentBatches, k: int, edge_copies: int
) -> DataFrame:
    if k < 2 or edge_copies < 1:
        raise ValueError("k must be at least 2 and edge_copies at least 1")
    texts = doc_batches.docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL"
    )
    num_buckets = doc_batches.count
    fanout = relay_fanout(doc_batches.count)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield from _emit_graph_messages(batch, k, num_buckets, fanout, edge_copies)

    messages = texts.mapInArrow(emit_messages, from_arrow_schema(_MESSAGE_SCHEMA))
    if fanout > 1:
        messages = group_by_relay(messages, fanout).applyInArrow(
            lambda group: _relay_visits(group, num_buckets, edge_copies),
            messages.schema,
        )
    by_bucket = repartition_and_group(messages, "bucket", num_buckets)
    markers = stage_and_release_shuffle(
        by_bucket.applyInArrow(_mark_path_endpoints, from_arrow_schema(_MARKER_SCHEMA))
    )
    candidates = _compact_paths(markers, k)
    digest_schema = candidates.withColumn("digest", F.lit(None).cast("binary")).schema
    spans = stage_and_release_shuffle(
        doc_batches.meet(
            _with_batch_id(candidates, doc_batches), _add_span_digests, digest_schema
        )
    )
    release(markers)
    span_keys = ["doc_id", "start", "stop"]
    earliest = spans.groupBy("digest").agg(F.min(F.struct(*span_keys)).alias("place"))
    repeats = spans.where(f"NOT ({_IS_ORIGIN})").drop("digest")
    return repeats.join(earliest.select("place.*"), span_keys, "left_anti")


def find_repeated_spans(
    docs: DataFrame, k: int = 20, edge_copies: int = MAX_EDGE_COPIES
) -> DataFrame:
    """Find spans of at least `k` words that also occur earlier in the corpus.

    Each span covers the zero-based word range [`start`, `stop`) in `doc_id` and duplicates the
    words beginning at `origin_start` in `origin_id`. Spans may overlap. See
    `remove_repeated_spans` for the handling of nulls, duplicate IDs and other edge cases.
    """
    return _find_verified_repeats(
        DocumentBatches(deduplicate_by_doc_id(docs), by_id=True), k, edge_copies
    )


def remove_repeated_spans(
    docs: DataFrame, k: int = 20, edge_copies: int = MAX_EDGE_COPIES
) -> DataFrame:
    """Remove from `text` every word in a `k`-word sequence that has an earlier occurrence.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same document,
    based on the input text. Adds `n_words` (the count before removal) and `n_removed`. Remaining
    words keep their case and spacing. `edge_copies` affects performance but never the result.

    Null text stays null, and text with fewer than `k` words is unchanged. Long text is never
    truncated, and a row is kept even if all its words are removed. Rows are deduplicated by
    `doc_id`, keeping the maximum `text`. Rows with a null ID pass through unchanged and are
    excluded from matching. Empty input returns an empty DataFrame. Other columns are preserved.
    """
    doc_batches = DocumentBatches(deduplicate_by_doc_id(docs), by_id=True)
    repeats = _find_verified_repeats(doc_batches, k, edge_copies).drop(*_ORIGIN_COLUMNS)
    fields = "text string, n_words bigint, n_removed bigint"
    return doc_batches.extend(
        _with_batch_id(repeats, doc_batches), _remove_spans, fields
    )
