"""Shuffle utilities for workloads with one key per word of the corpus.

Shuffling one row per key would cost many times the size of the text. Instead, each document batch
(identified by the `slab` column) pre-aggregates its keys, which also reduces hot-key skew, and
packs each bucket's keys into one binary cell. The bucket count scales with the corpus, so each
bucket stays about as large as a batch.

With very many buckets, a batch would have only one or two keys per bucket. In that case it packs
one cell per bucket range and sends it to a relay, which aggregates cells from many batches and
splits them by bucket. Responses return along the same route. Batches and relays each have a
fan-out of about the square root of the bucket count, which keeps cells full and bounds how many
times a hot key is sent to its bucket.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    BATCH_BYTES,
    from_blobs,
    run_offsets,
    split_batches,
    to_blobs,
)
from civiclake.llm.corpus import (
    AddedFields,
    unused_column_name,
    flatten_last_struct,
    with_positional_names,
)
from civiclake.session import get_shuffle_partitions
from civiclake.storage import stage

COUNTED_KEYS = "bucket bigint, keys binary, counts binary"
QUESTIONS = f"{COUNTED_KEYS}, slab bigint"
ANSWERS = "slab bigint, bucket bigint, answers binary"

# Up to this many buckets, a batch of prose has at least ten keys per bucket and needs no relay.
DIRECT_BUCKETS = 1 << 16
# Upper bound on the average number of batches, buckets or relays processed per task.
GROUPS_PER_TASK = 8

_ROW_BYTES = 32
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def stage_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Stage `rows` and let Spark delete the upstream shuffle files immediately.

    Otherwise the files remain until the next garbage collection and accumulate across job phases.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_DROP_SHUFFLE_FILES)
    conf.set(_DROP_SHUFFLE_FILES, True)
    try:
        return stage(rows)
    finally:
        conf.set(_DROP_SHUFFLE_FILES, previous_value)


def slab_count(docs: DataFrame, keys_per_word: int = 1) -> int:
    """Return the number of batches or buckets to use, at least one per shuffle partition."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        get_shuffle_partitions(docs), 1 + total_bytes * keys_per_word // BATCH_BYTES
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes by their upper 32 bits, so sorted keys stay grouped by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int64
    )


def relay_fanout(num_buckets: int) -> int:
    """Return the number of consecutive buckets per relay, or 1 if no relay is needed."""
    return 1 if num_buckets <= DIRECT_BUCKETS else math.isqrt(num_buckets)


def repartition_by_key(rows: DataFrame, key: str, groups: int) -> DataFrame:
    """Repartition by a key that has `groups` distinct values.

    The partition count exceeds the session default when needed, so the input size per task stays
    roughly constant as the corpus grows.
    """
    num_partitions = math.ceil(groups / GROUPS_PER_TASK)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > get_shuffle_partitions(rows)
        else rows.repartition(key)
    )


def repartition_and_group(rows: DataFrame, key: str, groups: int) -> GroupedData:
    """Repartition with `repartition_by_key`, then group by the same key."""
    return repartition_by_key(rows, key, groups).groupBy(key)


def group_by_relay(cells: DataFrame, reach: int) -> GroupedData:
    """Group cells by `relay`, distributing senders across `reach` relays per bucket range.

    Cells without a `slab` column are routed by partition ID, so task retries use the same relays.
    """
    sender_id = F.col("slab") if "slab" in cells.columns else F.spark_partition_id()
    relay_id = F.col("bucket") - F.col("bucket") % reach + sender_id % reach
    return repartition_and_group(cells.withColumn("relay", relay_id), "relay", reach**2)


def _pack_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    num_buckets: int,
    key_type,
    reach: int,
    count_type=np.uint32,
) -> pa.RecordBatch:
    """Pack sorted distinct hashes and their counts into one `COUNTED_KEYS` row per `reach` buckets.

    A 32-bit `key_type` halves the shuffle size, but about one key in 5,000 then collides with
    another in its bucket and shares its count. Relays receive full 64-bit keys because they still
    have to assign them to buckets.
    """
    range_ids = assign_buckets(keys, num_buckets) // reach
    offsets = run_offsets(range_ids)
    return pa.record_batch(
        {
            "bucket": range_ids[offsets[:-1]] * reach,
            "keys": to_blobs(
                keys.astype(key_type if reach == 1 else np.uint64), offsets
            ),
            "counts": to_blobs(counts.astype(count_type), offsets),
        }
    )


def _to_requests(cells: pa.RecordBatch, sender_id: pa.Scalar) -> pa.Table:
    return pa.table(cells).append_column("slab", pa.repeat(sender_id, len(cells)))


def _unpack_counts(cells: pa.ChunkedArray, count: int) -> np.ndarray:
    """Unpack `count` unsigned integers, inferring their width from the total byte length."""
    raw_bytes = from_blobs(cells, np.uint8)[0]
    return raw_bytes.view(f"u{len(raw_bytes) // count}")


def _forward_requests(
    relay_groups: GroupedData, num_buckets: int, key_type
) -> GroupedData:
    """Merge each relay's requests and group them by bucket, with the relay as the new sender."""

    def merge_requests(cells: pa.Table) -> pa.Table:
        keys, totals, _ = sum_counts(cells, np.uint64)
        merged = _pack_counts(keys, totals, num_buckets, key_type, 1, np.uint64)
        return _to_requests(merged, cells["relay"][0])

    return repartition_and_group(
        relay_groups.applyInArrow(merge_requests, QUESTIONS), "bucket", num_buckets
    )


def _route_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    """Route a relay's responses back to the requesting batches."""
    keys, _, inverse = sum_counts(questions, np.uint64)
    values = _unpack_counts(answers.sort_by("bucket")["answers"], len(keys))
    return pack_responses(questions, values[inverse], np.uint64)


def counts_by_bucket(
    docs: DataFrame, count_keys: KeyCounter, num_buckets: int, key_type
) -> GroupedData:
    """Group `COUNTED_KEYS` rows by bucket without shuffling text, when no response is needed."""
    fanout = relay_fanout(num_buckets)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _pack_counts(
                *count_keys(pa.table(batch)), num_buckets, key_type, fanout
            )

    cells = docs.mapInArrow(pack_batches, COUNTED_KEYS)
    if fanout == 1:
        return repartition_and_group(cells, "bucket", num_buckets)
    return _forward_requests(group_by_relay(cells, fanout), num_buckets, key_type)


def sum_counts(cells: pa.Table, key_type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys, their total counts, and each input key's inverse index."""
    keys, inverse = np.unique(
        from_blobs(cells["keys"], key_type)[0], return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_counts(cells["counts"], len(inverse)))
    return keys, totals.astype(np.int64), inverse


def pack_responses(questions: pa.Table, answers: np.ndarray, key_type) -> pa.Table:
    """Pack one value per requested key into `ANSWERS` rows for the requesting batches."""
    offsets = from_blobs(questions["keys"], key_type)[1]
    return questions.select(["slab", "bucket"]).append_column(
        "answers", to_blobs(answers, offsets)
    )


def unpack_responses(answers: pa.Table, value_type) -> np.ndarray:
    """Unpack a batch's response values in the order of its sorted distinct keys."""
    return from_blobs(answers.sort_by("bucket")["answers"], value_type)[0]


class DocumentBatches:
    """Documents hash-partitioned into batches, so later tasks see the same batches.

    Tasks can access `doc_id`, `text` and `extra_columns` by name. With `by_id`, the ID alone
    determines the batch and must be unique.
    """

    def __init__(self, docs: DataFrame, *extra_columns: str, by_id: bool = False):
        self.docs = docs
        self.count = slab_count(docs)
        doc_hash = F.xxhash64("doc_id", "text")
        batch_id = self.slab_of(F.coalesce("doc_id", doc_hash) if by_id else doc_hash)
        renamed_df = with_positional_names(docs, "doc_id", "text", *extra_columns)
        self.rows = repartition_by_key(
            renamed_df.withColumn("slab", batch_id), "slab", self.count
        )

    def slab_of(self, key: Column) -> Column:
        """Return the batch ID for a document key."""
        return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(self.count))

    def ask(
        self,
        count_keys: KeyCounter,
        num_buckets: int,
        key_type,
        handle_requests: Callable[[GroupedData], DataFrame],
    ) -> DataFrame:
        """Send each batch's sorted distinct keys and counts to their buckets and return responses.

        `handle_requests` takes `QUESTIONS` rows grouped by bucket and returns `ANSWERS` rows.
        """
        fanout = relay_fanout(num_buckets)

        def build_requests(batch: pa.Table) -> pa.Table:
            cells = _pack_counts(*count_keys(batch), num_buckets, key_type, fanout)
            return _to_requests(cells, batch["slab"][0])

        requests = self.rows.groupBy("slab").applyInArrow(build_requests, QUESTIONS)
        if fanout == 1:
            return handle_requests(
                repartition_and_group(requests, "bucket", num_buckets)
            )
        relay_groups = group_by_relay(requests, fanout)
        responses = repartition_and_group(
            handle_requests(_forward_requests(relay_groups, num_buckets, key_type)),
            "slab",
            fanout**2,
        )
        return relay_groups.cogroup(responses).applyInArrow(_route_responses, ANSWERS)

    def corpus_counts(self, count_keys: KeyCounter, key_type) -> DataFrame:
        """Return `ANSWERS` rows with the corpus-wide int64 counts of each batch's keys."""

        def lookup_totals(questions: pa.Table) -> pa.Table:
            _, totals, inverse = sum_counts(questions, key_type)
            return pack_responses(questions, totals[inverse], key_type)

        return self.ask(
            count_keys,
            self.count,
            key_type,
            lambda requests: requests.applyInArrow(lookup_totals, ANSWERS),
        )

    def meet(
        self,
        other_df: DataFrame,
        combine: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup the batches with `other_df` on `slab` and apply `combine` to each pair."""
        cogrouped = self.rows.groupBy("slab").cogroup(
            repartition_and_group(other_df, "slab", self.count)
        )
        return cogrouped.applyInArrow(
            lambda batch, other_rows: combine(batch, other_rows), schema
        )

    def extend(
        self,
        other_df: DataFrame,
        compute: Callable[[pa.Table, pa.Table], Mapping],
        fields: str,
    ) -> DataFrame:
        """Append the `fields` that `compute` derives from each batch and its rows in `other_df`."""
        added_fields = AddedFields(fields)
        enriched_df = self.meet(
            other_df,
            lambda batch, other_rows: added_fields.attach(
                batch.drop_columns("slab"), compute(batch, other_rows)
            ),
            added_fields.schema_after(self.rows.drop("slab")),
        )
        return flatten_last_struct(
            enriched_df.toDF(*self.docs.columns, unused_column_name(self.docs))
        )
