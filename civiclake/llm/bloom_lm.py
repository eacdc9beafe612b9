"""An n-gram language model stored in a log-frequency Bloom filter.

Implements Talbot and Osborne, "Smoothed Bloom filter language models" (2007). A count c is
quantised to level 1 + floor(log2 c), and the n-gram is inserted once per level up to that one. A
lookup probes successive levels until the first miss, so it can overestimate a count but never
underestimate it. No n-grams are pruned, and the filter is sized to its number of entries.

The filter is built in shards, one per n-gram bucket. If it fits within the broadcast limit, scoring
needs no shuffle: each executor receives it as a single file, which its Python workers memory-map
instead of loading their own copies. Otherwise, lookup requests from each document batch are
shuffled to the shards. Both strategies produce the same result.
"""

import hashlib
import itertools
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from civiclake.llm import arrays, exchange
from civiclake.llm.arrays import Words
from civiclake.llm.corpus import extend
from civiclake.llm.exchange import DocumentBatches

MAX_BROADCAST_BYTES = 256 << 20

_END = np.uint64(0x5EED0F7E87)
_ONE = np.uint64(1)
_FINGERPRINT = np.uint32
_NO_CEILING = 64
# Midpoint of the count range for each level: 0, 1, 2.5, 5.5 and so on.
_EXPECTED_COUNTS = np.append(0, 1.5 * 2.0 ** np.arange(_NO_CEILING) - 0.5)
_MIN_SHARDS = 16
_ROW_BYTES = 32
_CACHE_BITS = 20
_LINE_WORDS = 8
# Three-bit masks with one bit in each third of a word, generated by hashing the integers from 0.
_THIRDS = np.array([[0], [21], [42]], np.uint64)
_PATTERN_BITS = _THIRDS + arrays.mix64(np.arange(3 << 13)).reshape(3, -1) % 21
_PATTERNS = np.bitwise_or.reduce(_ONE << _PATTERN_BITS)


class Tokens:
    """Lower-cased word tokens for a batch of texts, with an end marker on both sides of each text.

    The leading marker only provides context; the trailing marker is a regular token.
    """

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, lower=True)
        self.hashes = np.insert(words.hashes(), np.repeat(words.offsets, 2)[1:-1], _END)
        self.offsets = words.offsets + 2 * np.arange(len(words.offsets))
        self.owners = arrays.offsets_to_segment_ids(self.offsets)
        self.places = np.arange(len(self.hashes)) - self.offsets[self.owners]

    def ngrams(self, order: int, first_place: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the end indices and keys of the n-grams of `order`. Only unigram keys are odd."""
        ends = np.flatnonzero(self.places >= max(order - 1, first_place))
        hashes = arrays.window_hashes(self.hashes, order)[ends - (order - 1)]
        keys = arrays.mix64(hashes + np.uint64(order))
        return ends, keys | _ONE if order == 1 else keys & ~_ONE

    def counted(
        self, order: int, first_place: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and counts of all n-grams up to `order`."""
        keys = [self.ngrams(length, first_place)[1] for length in range(1, order + 1)]
        return np.unique(np.concatenate(keys), return_counts=True)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding the leading marker."""
        return np.add.reduceat(np.where(self.places > 0, values, 0), self.offsets[:-1])


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated Bloom filter shards; shard `s` starts at `offsets[s]` in the 64-bit `words`.

    Each entry sets three bits in each of two words in the same cache line. This is nearly as
    selective as six scattered bits but needs only one memory read (Putze, Sanders and Singler,
    "Cache-, hash- and space-efficient Bloom filters", 2007).
    """

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int):
        """Build a single shard from fingerprints and their counts."""
        levels = np.frexp(counts)[1]
        size = _LINE_WORDS * (
            1 + int(levels.sum()) * bits_per_entry // (64 * _LINE_WORDS)
        )
        bitmap = np.zeros(64 * size, bool)
        for level in range(1, levels.max() + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for word_idx, mask_idx in _probe_positions(keys, level, size):
                for bit_offsets in _PATTERN_BITS.view(np.int64):
                    bitmap[64 * word_idx + bit_offsets.take(mask_idx)] = True
        return cls(
            np.packbits(bitmap, bitorder="little").view("<u8"), np.array([0, size])
        )

    @classmethod
    def mapped(cls, name: str, offsets: np.ndarray):
        """Memory-map a filter from SparkFiles. Empty files cannot be mapped and are skipped."""
        if not offsets[-1]:
            return cls(np.zeros(0, "<u8"), offsets)
        return cls(np.asarray(np.memmap(SparkFiles.get(name), "<u8", "r")), offsets)

    def levels(
        self,
        keys: np.ndarray,
        shards: np.ndarray,
        max_levels: np.ndarray | int = _NO_CEILING,
    ) -> np.ndarray:
        """Look up the level of each fingerprint in its shard, probing up to `max_levels`."""
        starts = self.offsets.take(shards)
        sizes = np.diff(self.offsets).take(shards)
        max_levels = np.where(sizes > 0, max_levels, 0)
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(max_levels)
        for level in itertools.count(1):
            if not len(active):
                return levels
            start = starts.take(active)
            missing_bits = np.uint64(0)
            for word_idx, mask_idx in _probe_positions(
                keys.take(active), level, sizes.take(active)
            ):
                missing_bits |= _PATTERNS.take(mask_idx) & ~self.words.take(
                    start + word_idx
                )
            active = active.compress(missing_bits == 0)
            levels[active] = level
            active = active.compress(max_levels.take(active) > level)


def _probe_positions(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> list[tuple[np.ndarray, ...]]:
    """Return two (word index within the shard, bit mask index) pairs for each entry."""
    hashes = arrays.mix64(keys | np.uint64(level << 32))
    word_idx = (hashes >> 32).view(np.int64) * sizes >> 32
    hash_bits = hashes.view(np.int64)
    second_word_idx = word_idx ^ ((hash_bits >> 26 & (_LINE_WORDS - 1)) | 1)
    max_mask_idx = len(_PATTERNS) - 1
    return [
        (word_idx, hash_bits & max_mask_idx),
        (second_word_idx, hash_bits >> 13 & max_mask_idx),
    ]


class _CachedLevels:
    """Level lookups on the full filter. Caches frequent n-grams, which need the most probes."""

    def __init__(self, load: Callable[[], LogFrequencyFilter]):
        self._load = load

    @cached_property
    def _whole(self) -> LogFrequencyFilter:
        return self._load()

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(1 << _CACHE_BITS, np.uint64), np.zeros(
            1 << _CACHE_BITS, np.uint8
        )

    def __call__(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        bloom_filter, (cached_keys, cached_levels) = self._whole, self._slots
        slots = (keys >> (64 - _CACHE_BITS)).view(np.int64)
        levels = cached_levels.take(slots)
        misses = np.flatnonzero(cached_keys.take(slots) != keys)
        shards = exchange.assign_buckets(keys[misses], len(bloom_filter.offsets) - 1)
        probed = bloom_filter.levels(
            keys[misses].astype(_FINGERPRINT), shards, max_levels[misses]
        )
        updates = misses[probed > np.maximum(levels[misses], 1)]
        levels[misses] = probed
        cached_keys[slots[updates]], cached_levels[slots[updates]] = (
            keys[updates],
            levels[updates],
        )
        return levels


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing that interpolates each n-gram order with the next lower order.

    P(w | h) = (c(h w) + `prior_weight` * P(w | shorter h)) / (c(h) + `prior_weight`), with add-one
    smoothing for unigrams. `tokens` is the sum of the unigram counts as read back from the filter,
    so unigram probabilities sum to one. Conditional probabilities do so only approximately,
    depending on how well the history's quantised count matches the total of its continuations.
    """

    order: int
    prior_weight: float
    tokens: float
    distinct_tokens: int

    def log_probabilities(self, tokens: Tokens, lookup_levels) -> np.ndarray:
        """Return the log10 probability of each text.

        `lookup_levels` takes sorted distinct keys and their maximum levels. An n-gram cannot be
        more frequent than its prefix or suffix; this bound saves many probes and eliminates most
        false positives.
        """
        levels = probabilities = None
        for order in range(1, self.order + 1):
            ends, keys = tokens.ngrams(order)
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            max_levels = np.full(len(distinct_keys), _NO_CEILING, np.uint8)
            if order > 1:
                history_levels = np.roll(levels, 1) * (tokens.places >= order - 1)
                max_levels[inverse] = np.minimum(history_levels, levels).take(ends)
            levels = np.zeros(len(tokens.hashes), np.uint8)
            levels[ends] = lookup_levels(distinct_keys, max_levels).take(inverse)
            counts = _EXPECTED_COUNTS.take(levels)
            if order == 1:
                denominator = self.tokens + self.distinct_tokens + 1
                probabilities = (np.minimum(counts, self.tokens) + 1) / denominator
            else:
                denominator = _EXPECTED_COUNTS.take(history_levels) + self.prior_weight
                probabilities = (
                    counts + self.prior_weight * probabilities
                ) / denominator
        return tokens.totals(np.log10(probabilities))


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model: a materialised table of filter `shards` and the smoothing parameters.

    Tokens are words with A to Z lower-cased, plus one end marker, so a null or empty text consists
    of only that marker. Texts are never truncated. Duplicate rows are each counted and get the same
    score, and results do not depend on ids or partitioning. A model trained on an empty table
    scores every text as 0. Scoring an empty table returns an empty table, and other columns are
    preserved.
    """

    shards: DataFrame
    shard_count: int
    filter_bytes: int
    smoothing: Smoothing

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        bits_per_entry: int = 8,
        prior_weight: float = 1000.0,
    ) -> "BloomLanguageModel":
        """Train on all n-grams up to `order`. At 8 bits, 1 probe in 40 is a false positive."""
        if order < 1 or bits_per_entry < 2 or prior_weight <= 0:
            raise ValueError(
                "order and prior_weight must be positive, bits_per_entry at least 2"
            )
        # Sharding determines the false positives, so derive the shard count from the data alone.
        size = (
            docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        shard_count = max(
            _MIN_SHARDS, 1 + size * max(1, order - 1) // arrays.BATCH_BYTES
        )

        def count_ngrams(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return Tokens(batch["text"]).counted(order, first_place=1)

        def build_shard(partial_counts: pa.Table) -> pa.Table:
            keys, counts, _ = exchange.sum_counts(partial_counts, _FINGERPRINT)
            shard = LogFrequencyFilter.build(keys, counts, bits_per_entry)
            unigrams = keys[keys & 1 == 1]
            estimates = _EXPECTED_COUNTS.take(
                shard.levels(unigrams, np.zeros(len(unigrams), np.int64))
            )
            totals = {"tokens": [estimates.sum()], "distinct": [len(unigrams)]}
            bits = [shard.words.tobytes()]
            return pa.table(
                {"bucket": partial_counts["bucket"][:1], "bits": bits, **totals}
            )

        by_bucket = exchange.counts_by_bucket(
            docs.select("text"), count_ngrams, shard_count, _FINGERPRINT
        )
        schema = "bucket bigint, bits binary, tokens double, distinct bigint"
        shards = exchange.stage_and_release_shuffle(
            by_bucket.applyInArrow(build_shard, schema)
        )
        sums = (
            F.zeroifnull(F.sum(col))
            for col in (F.octet_length("bits"), "tokens", "distinct")
        )
        filter_bytes, *totals = shards.agg(*sums).first()
        smoothing = Smoothing(order, prior_weight, *totals)
        return cls(
            shards.select("bucket", "bits"), shard_count, filter_bytes, smoothing
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add the log10 probability of each `text` as `score`."""
        if self.filter_bytes <= max_broadcast_bytes:
            return self._score_by_broadcast(docs)
        return self._score_by_shuffle(docs)

    @cached_property
    def _sent_filter(self) -> Callable[[], LogFrequencyFilter]:
        """Distribute the full filter to the executors as a file and return a loader for tasks.

        Spark keeps the file until the session ends. It is named by its content hash, so it is
        distributed only once.
        """
        sizes = np.zeros(self.shard_count, np.int64)
        for bucket, size in self.shards.select(
            "bucket", F.octet_length("bits")
        ).collect():
            sizes[bucket] = size
        offsets = arrays.lengths_to_offsets(sizes)
        tmp_path = Path(SparkFiles.getRootDirectory(), f"filter-{uuid.uuid4().hex}")
        with tmp_path.open("x+b") as file:
            for bucket, content in self.shards.toLocalIterator():
                file.seek(offsets[bucket])
                file.write(content)
            file.seek(0)
            name = f"filter-{hashlib.file_digest(file, 'sha256').hexdigest()}"
        self.shards.sparkSession.sparkContext.addFile(
            str(tmp_path.replace(tmp_path.with_name(name)))
        )
        return partial(LogFrequencyFilter.mapped, name, offsets // 8)

    def _score_by_broadcast(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        lookup_levels = _CachedLevels(self._sent_filter)

        def score_batch(texts: pa.Array) -> dict:
            return {"score": smoothing.log_probabilities(Tokens(texts), lookup_levels)}

        return extend(docs, "text", score_batch, "score double")

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing

        def get_lookup_keys(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = Tokens(batch["text"]).counted(smoothing.order)
            return keys, np.zeros_like(counts)

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            keys = arrays.from_blobs(requests["keys"], _FINGERPRINT)[0]
            words = arrays.from_blobs(shard["bits"], np.uint64)[0]
            shard_filter = LogFrequencyFilter(words, np.array([0, len(words)]))
            levels = shard_filter.levels(keys, np.zeros(len(keys), np.int64))
            return exchange.pack_responses(requests, levels, _FINGERPRINT)

        def score_batch(batch: pa.Table, responses: pa.Table) -> dict:
            tokens = Tokens(batch["text"])
            levels = exchange.unpack_responses(responses, np.uint8)
            requested_keys = tokens.counted(smoothing.order)[0]

            def lookup_levels(keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
                return np.minimum(levels[requested_keys.searchsorted(keys)], max_levels)

            return {"score": smoothing.log_probabilities(tokens, lookup_levels)}

        def handle_requests(requests: GroupedData) -> DataFrame:
            cogrouped = requests.cogroup(self.shards.groupBy("bucket"))
            return cogrouped.applyInArrow(probe_shard, exchange.ANSWERS)

        batches = DocumentBatches(docs)
        responses = batches.ask(
            get_lookup_keys, self.shard_count, _FINGERPRINT, handle_requests
        )
        return batches.extend(responses, score_batch, "score double")


def with_unigram_baseline(docs: DataFrame, holdout_col: str) -> DataFrame:
    """Add an exact add-one-smoothed unigram score as a baseline for model evaluation.

    Tokens are counted in rows where the boolean column `holdout_col` is not true. Adds `n_tokens`,
    `n_known` (how many of them were seen in training), `train_tokens` (total training tokens) and
    the log10 `base_score`. The vocabulary stays distributed across the cluster. Edge cases are
    handled as in `BloomLanguageModel`.
    """

    def count_tokens(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = Tokens(batch["text"])
        is_train = ~batch[holdout_col].fill_null(False).to_numpy()[tokens.owners] & (
            tokens.places > 0
        )
        keys, inverse = np.unique(tokens.hashes, return_inverse=True)
        return keys, np.bincount(inverse, is_train)

    def summarise_bucket(partial_counts: pa.Table) -> pa.Table:
        totals = exchange.sum_counts(partial_counts, np.uint64)[1]
        return pa.table(
            {"tokens": [totals.sum()], "distinct": [np.count_nonzero(totals)]}
        )

    batches = DocumentBatches(docs, holdout_col)
    texts = docs.select("text", holdout_col)
    by_bucket = exchange.counts_by_bucket(texts, count_tokens, batches.count, np.uint64)
    sums = exchange.stage_and_release_shuffle(
        by_bucket.applyInArrow(summarise_bucket, "tokens bigint, distinct bigint")
    )
    train_tokens, vocab_size = sums.agg(
        *(F.zeroifnull(F.sum(col)) for col in sums.columns)
    ).first()

    def score_batch(batch: pa.Table, responses: pa.Table) -> dict:
        tokens = Tokens(batch["text"])
        inverse = np.unique(tokens.hashes, return_inverse=True)[1]
        counts = exchange.unpack_responses(responses, np.int64)[inverse]
        return {
            "n_tokens": np.diff(tokens.offsets) - 1,
            "n_known": tokens.totals(counts > 0),
            "train_tokens": np.full(len(batch), train_tokens),
            "base_score": tokens.totals(
                np.log10((counts + 1) / (train_tokens + vocab_size + 1))
            ),
        }

    fields = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"
    return batches.extend(
        batches.corpus_counts(count_tokens, np.uint64), score_batch, fields
    )
