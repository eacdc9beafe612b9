"""Detect benchmark passages in training documents using winnowing, entirely in the JVM.

Every k-gram is hashed, and each window of words keeps only its minimum hash (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). The selection depends only on the window, so a document and a
benchmark item that share a window also share its fingerprint, while only about a third of the
hashes enter the join. Each fingerprint match (a seed) is then expanded to its surrounding windows,
which are compared word for word, so hash collisions cannot cause false positives.

Items shorter than a window need narrower windows, and each width requires another pass over the
words. Items of similar length share a pass: they are looked up by a prefix whose length is that of
the shortest item in the group.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import evaluate_once, named_struct
from civiclake.llm.corpus import unused_column_name, flatten_last_struct, text_or_empty
from civiclake.llm.exchange import stage_and_release_shuffle
from civiclake.operators.common.skew import adaptive_lookup, salted_lookup
from civiclake.storage import release, stage

WINDOW_WORDS = 10
# About 200 MB as a hash table. Larger benchmarks use a salted shuffle join instead.
MAX_BROADCAST_FINGERPRINTS = 4_000_000

# Every non-alphanumeric ASCII character is a word separator. Listing them individually rather than
# as ranges lets Java's regex engine use a lookup table, which is five times as fast.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]++"
_WORD_WITH_SEPARATORS = f"[{_SEPARATORS}]*+{_WORD}[{_SEPARATORS}]*+"
# Long texts are processed in overlapping blocks, each with this many window start positions.
_BLOCK_WORDS = 1024
_POSITION_BITS = 16


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _kgram_size(width: Column) -> Column:
    """Return k for a window width. A larger k gives fewer matches, a smaller k fewer fingerprints."""
    return F.shiftright(width, 1) + 1


def _group_widths(widths: Iterable[int]) -> list[list[int]]:
    """Group widths into ascending lists that each span less than a factor of two.

    The largest width gets its own group because it accounts for nearly all windows and benefits
    most from long k-grams.
    """
    *smaller_widths, max_width = sorted(widths)
    passes = []
    for width in smaller_widths:
        if not passes or width >= 2 * passes[-1][0]:
            passes.append([])
        passes[-1].append(width)
    return [*passes, [max_width]]


def _marks(words: Column, width: Column) -> Column:
    """Hash each k-gram and pack its position into the low bits. Requires at least `width` words.

    All hashes are updated one word at a time, because slicing per k-gram would be slow in an
    interpreted lambda.
    """
    k = _kgram_size(width)
    num_kgrams = F.size(words) - k + 1

    def update_hashes(hashes: Column, step: Column) -> Column:
        return F.zip_with(
            hashes, F.slice(words, step, num_kgrams), lambda a, b: F.xxhash64(a, b)
        )

    hashes = F.aggregate(
        F.sequence(F.lit(1), k),
        F.array_repeat(F.xxhash64(width), num_kgrams),
        update_hashes,
    )
    return F.transform(
        hashes, lambda kgram_hash, i: F.shiftleft(kgram_hash, _POSITION_BITS) + i + 1
    )


def _window_minimizer(hashes: Column, start: Column, width: Column) -> Column:
    """Return the minimum packed hash in the window beginning at `start`. Ties go to the leftmost."""
    return F.array_min(F.slice(hashes, start, width - _kgram_size(width) + 1))


def _winnow(blocks: DataFrame) -> DataFrame:
    """Return one row per distinct minimizer (`mark`) over each block's windows of `width` words."""
    words, width, hashes, start = map(F.col, ("words", "width", "marks", "start"))
    previous = _window_minimizer(hashes, F.greatest(start - 1, F.lit(1)), width)
    return (
        blocks.where(F.size(words) >= width)
        .withColumn("marks", _marks(words, width))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size(words) - width + 1)))
        .withColumn("mark", _window_minimizer(hashes, start, width))
        .where((start == 1) | (F.col("mark") != previous))
    )


def _fingerprint(packed_hash: Column) -> Column:
    return F.shiftright(packed_hash, _POSITION_BITS).alias("fingerprint")


def _document_key() -> Column:
    """Build a join key that matches each text to its own hits, even with null or duplicate IDs."""
    return named_struct(doc_id="doc_id", digest=F.xxhash64("text")).alias("document")


def _consecutive_runs(positions: Column) -> Column:
    """Return the `first` and `last` value of each run of consecutive integers in a sorted array."""
    run_starts, run_ends = (
        F.array_except(positions, F.transform(positions, lambda pos: pos + step))
        for step in (1, -1)
    )
    return F.zip_with(
        run_starts, run_ends, lambda first, last: named_struct(first=first, last=last)
    )


def _candidate_windows(seeds: DataFrame) -> DataFrame:
    """Return each `window` around a seed with its `span`. Adjacent seeds may produce duplicates."""
    width, start = F.col("width"), F.col("start")
    eligible_seeds = seeds.withColumn("width", F.explode("widths")).where(
        F.size("context") >= width
    )
    return eligible_seeds.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("context") - width + 1))
    ).select(
        "document",
        F.concat_ws(" ", F.slice("context", start, width)).alias("window"),
        named_struct(first=F.col("offset") + start, width=width).alias("span"),
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A materialized index of benchmark `windows`, their item IDs and their fingerprints.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    `passes` groups the window widths that occur. Tokenization lowercases A to Z and ignores
    punctuation.

    Null texts and texts with no words never match. Long texts are never truncated. Items with the
    same ID are treated as one item. An item with a null ID still produces hits but is not listed.
    Each document row is evaluated on its own text, even if its ID is null or duplicated. An empty
    benchmark matches nothing, empty input returns an empty DataFrame, and other columns are
    preserved.
    """

    windows: DataFrame
    fingerprints: DataFrame
    passes: list[list[int]]

    @classmethod
    def build(
        cls, benchmark: DataFrame, window_words: int = WINDOW_WORDS
    ) -> "BenchmarkIndex":
        """Build an index from a DataFrame with `item_id` and `text` columns."""
        if not 1 <= window_words < (1 << _POSITION_BITS) - _BLOCK_WORDS:
            raise ValueError(f"A window cannot have {window_words} words")

        def extract_windows(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.concat_ws(" ", F.slice(words, start, window_words)),
            )

        window_col = F.explode(
            evaluate_once(_tokenize(F.col("text")), extract_windows)
        ).alias("window")
        windows = stage(
            benchmark.select(F.col("item_id").cast("string"), window_col)
            .where(F.col("window") != "")
            .groupBy("window")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        words = F.col("words")
        tokenized = windows.select(F.split("window", " ").alias("words"))
        passes = _group_widths(
            tokenized.agg(F.collect_set(F.size(words))).first()[0] or [window_words]
        )
        min_widths = F.lit([widths[0] for widths in passes])
        width = F.array_max(F.filter(min_widths, lambda width: width <= F.size(words)))
        prefix_minimizer = _window_minimizer(
            _marks(words, F.col("width")), F.lit(1), F.col("width")
        )
        fingerprints = tokenized.withColumn("width", width).select(
            _fingerprint(prefix_minimizer)
        )
        return cls(windows, stage(fingerprints.distinct()), passes)

    def mark(
        self,
        docs: DataFrame,
        max_broadcast_fingerprints: int = MAX_BROADCAST_FINGERPRINTS,
    ) -> DataFrame:
        """Add `n_words`, the `hit_spans` that match benchmark windows, and the matched `item_ids`.

        Each span holds the one-based `first` and `last` position of a maximal run of matched words.
        `n_hit` is the number of matched words, and `contaminated` is true if there are any.
        """
        seeds = stage_and_release_shuffle(self._seeds(docs, max_broadcast_fingerprints))
        hits = stage_and_release_shuffle(self._extended(seeds))
        release(seeds)
        n_words = F.regexp_count(text_or_empty("text"), F.lit(_WORD)).cast("bigint")
        keyed_docs = docs.select(
            F.struct("*").alias("row"), _document_key(), n_words.alias("n_words")
        )
        added_fields = named_struct(
            n_words="n_words",
            n_hit=F.zeroifnull("n_hit"),
            hit_spans=F.coalesce("hit_spans", F.array()),
            item_ids=F.coalesce("item_ids", F.array()),
            contaminated=F.col("n_hit").isNotNull(),
        )
        marked = adaptive_lookup(keyed_docs, hits, ["document"], ["document"])
        return flatten_last_struct(
            marked.select("row.*", added_fields.alias(unused_column_name(docs)))
        )

    def drop_contaminated(
        self, docs: DataFrame, max_hit_ratio: float = 0.0
    ) -> DataFrame:
        """Drop documents whose matched word ratio exceeds `max_hit_ratio`. Adds no columns."""
        marked = self.mark(
            docs.select("doc_id", "text", F.struct("*").alias("original"))
        )
        return marked.where(F.col("n_hit") <= max_hit_ratio * F.col("n_words")).select(
            "original.*"
        )

    def clean_passages(
        self, docs: DataFrame, margin_words: int = 0, min_words: int = 1
    ) -> DataFrame:
        """Remove matched words and `margin_words` on either side, instead of dropping documents.

        Each remaining passage of at least `min_words` words becomes a row with its original `text`
        and a one-based `passage` number. Passages are not concatenated, because that could create
        a new match across the boundary. A document with no hits is returned unchanged as passage 1,
        regardless of its length.
        """
        if margin_words < 0 or min_words < 1:
            raise ValueError(
                "margin_words must be at least 0, and min_words at least 1"
            )
        spans, text = F.col("hit_spans"), F.col("text")
        clean_starts = F.transform(spans, lambda span: span.last + margin_words + 1)
        clean_ends = F.transform(spans, lambda span: span.first - margin_words - 1)
        clean_spans = F.zip_with(
            F.array_prepend(clean_starts, 1),
            F.array_append(clean_ends, F.col("n_words").cast("int")),
            lambda first, last: named_struct(first=first, words=last - first + 1),
        )

        def extract_passages(words: Column) -> Column:
            valid_spans = F.filter(clean_spans, lambda span: span.words >= min_words)
            return F.transform(
                valid_spans,
                lambda span: F.concat_ws("", F.slice(words, span.first, span.words)),
            )

        raw_tokens = F.regexp_extract_all(text, F.lit(_WORD_WITH_SEPARATORS), 0)
        passages = F.when(
            F.col("contaminated"), evaluate_once(raw_tokens, extract_passages)
        ).otherwise(F.array(text))
        marked = self.mark(
            docs.select("doc_id", "text", F.struct("*").alias("original"))
        )
        exploded = marked.select(
            "original", F.posexplode(passages).alias("place", "text")
        )
        added_fields = named_struct(text="text", passage=F.col("place") + 1)
        return flatten_last_struct(
            exploded.select("original.*", added_fields.alias(unused_column_name(docs)))
        )

    def leaked_items(
        self,
        docs: DataFrame,
        max_broadcast_fingerprints: int = MAX_BROADCAST_FINGERPRINTS,
    ) -> DataFrame:
        """Measure leakage per benchmark item to identify unreliable evaluation scores.

        `n_windows` is the item's distinct window count, `n_leaked` is how many of those occur in
        any document, and `n_documents` is the highest document frequency among them. Duplicate rows
        count once, and items with no words are omitted. Documents are aggregated per window, which
        avoids joining them directly to items.
        """
        seeds = stage_and_release_shuffle(self._seeds(docs, max_broadcast_fingerprints))
        benchmark_windows = self.windows.select("window")
        doc_counts = stage_and_release_shuffle(
            adaptive_lookup(
                _candidate_windows(seeds),
                benchmark_windows,
                ["window"],
                ["document"],
                "inner",
            )
            .groupBy("window")
            .agg(F.count_distinct("document").alias("documents"))
        )
        release(seeds)
        return (
            self.windows.join(doc_counts, "window", "left")
            .select(F.explode("item_ids").alias("item_id"), "documents")
            .groupBy("item_id")
            .agg(
                F.count("*").alias("n_windows"),
                F.count("documents").alias("n_leaked"),
                F.zeroifnull(F.max("documents")).alias("n_documents"),
            )
        )

    def _seeds(self, docs: DataFrame, max_broadcast_fingerprints: int) -> DataFrame:
        """Find document fingerprints that also occur in the benchmark.

        Each match includes a `context` covering every window that could have produced it, the
        `widths` of those windows, and the context's word `offset` in the document.
        """
        block_length = _BLOCK_WORDS + self.passes[-1][-1] - 1

        def split_into_blocks(words: Column) -> Column:
            offsets = F.sequence(F.lit(0), F.size(words), F.lit(_BLOCK_WORDS))
            return F.transform(
                offsets,
                lambda offset: named_struct(
                    at=offset, words=F.slice(words, offset + 1, block_length)
                ),
            )

        words = F.col("words")
        width = F.col("width")
        minimizer = F.col("mark")
        position = minimizer.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        context_start = F.greatest(position + _kgram_size(width) - width, F.lit(1))
        blocks = (
            docs.select(_document_key(), "text")
            .select(
                "document",
                F.inline(evaluate_once(_tokenize(F.col("text")), split_into_blocks)),
            )
            .withColumn("widths", F.explode(F.lit(self.passes)))
            .withColumn("width", F.array_min("widths"))
        )
        winnowed = _winnow(blocks).select(
            "document",
            "widths",
            _fingerprint(minimizer),
            (F.col("at") + context_start - 1).alias("offset"),
            F.slice(
                words, context_start, position + F.array_max("widths") - context_start
            ).alias("context"),
        )
        if self.fingerprints.count() <= max_broadcast_fingerprints:
            return winnowed.join(
                F.broadcast(self.fingerprints), "fingerprint", "left_semi"
            )
        salt_columns = ["document", "offset"]
        return salted_lookup(
            winnowed, self.fingerprints, ["fingerprint"], salt_columns, "inner"
        )

    def _extended(self, seeds: DataFrame) -> DataFrame:
        """Match the windows around each seed to the benchmark and aggregate hits per document."""
        item_id_arrays = F.collect_set("item_ids")
        position_arrays = F.transform(
            F.collect_set("span"),
            lambda span: F.sequence(span.first, span.first + span.width - 1),
        )

        def sorted_union(arrays: Column) -> Column:
            return F.sort_array(F.array_distinct(F.flatten(arrays)))

        return (
            adaptive_lookup(
                _candidate_windows(seeds),
                self.windows,
                ["window"],
                ["document"],
                "inner",
            )
            .groupBy("document")
            .agg(
                sorted_union(position_arrays).alias("places"),
                sorted_union(item_id_arrays).alias("item_ids"),
            )
            .select(
                "document",
                F.size("places").cast("bigint").alias("n_hit"),
                _consecutive_runs(F.col("places")).alias("hit_spans"),
                "item_ids",
            )
        )
