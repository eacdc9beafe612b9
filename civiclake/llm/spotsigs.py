"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a common anchor word plus a chain of the content words that follow it. Anchors are
frequent in prose but rare in menus, adverts and footers, so signatures capture a page's main
content and ignore boilerplate. Words with no nearby anchor also start a chain, so lists, code and
other languages are fingerprinted in full rather than by an occasional English line.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName
from civiclake.llm import arrays
from civiclake.llm.arrays import Words
from civiclake.llm.corpus import deduplicate_by_doc_id, batched_udf
from civiclake.llm.set_join import (
    BLOCK_SETS,
    InvertedIndex,
    Tile,
    cluster_by_similarity,
)
from civiclake.storage import release, stage

# Articles and forms of "to be" in English, German, French, Spanish and Italian.
ANCHORS = (
    *"the a an is are was were be".split(),
    *"der die das den dem ein eine ist sind".split(),
    *"le la les un une est sont".split(),
    *"el los las una es son".split(),
    *"il lo gli uno sono".split(),
)
# Other stop words in those languages, skipped when building a chain.
FUNCTION_WORDS = (
    *"of and to in that it for on with as by this at from or not".split(),
    *"und von zu mit sich auf des für im nicht als".split(),
    *"de et en du que qui pour par avec dans sur pas au".split(),
    *"y se del por con no su para al".split(),
    *"di e che per non da della".split(),
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _is_in_word_list(hashes: np.ndarray, words: Sequence[str]) -> np.ndarray:
    vocab_hashes = np.sort(Words.of(pa.array(words, pa.string()), lower=True).hashes())
    return vocab_hashes[vocab_hashes.searchsorted(hashes) % len(vocab_hashes)] == hashes


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures of `chain_length` content words, taken with a stride of `distance`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. Chains are
    truncated at the end of the text. A word with no anchor within `reach` words on either side is
    treated as an anchor, so only null or wordless texts have no signatures. Texts are not truncated.
    """

    anchors: Sequence[str] = ANCHORS
    function_words: Sequence[str] = FUNCTION_WORDS
    chain_length: int = 3
    distance: int = 1
    reach: int = 8

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct signature hashes as a flat array, plus offsets."""
        words = Words.of(texts, lower=True, separators=_SEPARATORS)
        hashes = words.hashes()
        row_ids = arrays.offsets_to_segment_ids(words.offsets)
        is_anchor = _is_in_word_list(hashes, self.anchors)
        anchor_cumsum = arrays.lengths_to_offsets(is_anchor)
        positions = np.arange(len(hashes))
        window_starts = np.maximum(positions - self.reach, words.offsets[row_ids])
        window_ends = np.minimum(positions + self.reach + 1, words.offsets[row_ids + 1])
        spots = np.flatnonzero(
            is_anchor | (anchor_cumsum[window_starts] == anchor_cumsum[window_ends])
        )
        is_content = ~_is_in_word_list(hashes, [*self.anchors, *self.function_words])

        content_hashes = hashes[is_content]
        content_cumsum = arrays.lengths_to_offsets(is_content)
        chain_starts = content_cumsum[spots + 1]
        text_ends = content_cumsum[words.offsets[row_ids[spots] + 1]]
        signatures = hashes[spots]
        for step in range(1, self.chain_length + 1):
            content_idx = chain_starts + step * self.distance - 1
            in_bounds = content_idx < text_ends
            signatures[in_bounds] = arrays.combine_hashes(
                signatures[in_bounds], content_hashes[content_idx[in_bounds]]
            )
        return arrays.distinct_per_segment(signatures, row_ids[spots], len(texts))

    def signatures(self, text: ColumnOrName) -> Column:
        """Return a text's signature set as an array of 64-bit hashes in deterministic order."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            hashes, offsets = self.sets(texts)
            return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))

        return batched_udf(compute_signatures, "array<bigint>")(text)

    def near_duplicates(
        self,
        docs: DataFrame,
        percent: int = 75,
        block_sets: int = BLOCK_SETS,
        count_links: bool = True,
    ) -> DataFrame:
        """Cluster documents whose signature sets have a Jaccard similarity at or above `percent`.

        Returns `doc_id`, `n_signatures`, `class_id` (the minimum id in the connected component) and
        `n_links`. If `count_links` is false, `n_links` is omitted and the cost of a large group of
        near-duplicates is linear in its size instead of quadratic.

        Texts without signatures and rows with a null id never match. Rows are deduplicated by
        `doc_id`, keeping the maximum text. Empty input gives empty output, and other columns are
        ignored.
        """
        # Signatures are much smaller than the text, so replace the text with them before the join.
        packed = batched_udf(
            lambda texts: arrays.to_blobs(*self.sets(texts)), "binary"
        )("text")
        doc_signatures = stage(
            deduplicate_by_doc_id(docs.select("doc_id", "text")).withColumn(
                "text", packed
            )
        )
        unpack = partial(arrays.from_blobs, dtype=np.uint64)
        clusters = cluster_by_similarity(
            doc_signatures, unpack, pruned_matches, percent, block_sets, count_links
        )
        release(doc_signatures)
        return clusters.withColumnsRenamed(
            {"size": "n_signatures", "component_id": "class_id"}
        )


def pruned_matches(
    tile: Tile, probes: np.ndarray, indexed: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set with the smaller sets that it matches in this size partition.

    Prefix filtering scans the posting lists of a set's rarest signatures, stopping once it has read
    more signatures than a match can be missing. Each posting list is sorted by set size, so only
    the range that can still reach the threshold is read.
    """
    inverted_index = InvertedIndex(tile, indexed)
    for set_idx in probes[probes > indexed[0]]:
        prefix, min_size, max_sizes = tile.probing_prefix(set_idx)
        stop = np.minimum(set_idx, tile.sizes.searchsorted(max_sizes, "right"))
        posting_ranges = inverted_index.stretches(
            prefix, tile.sizes.searchsorted(min_size), stop
        )
        candidates = np.flatnonzero(inverted_index.tally(*posting_ranges))
        yield set_idx, tile.linked(
            set_idx, candidates, tile.overlaps(set_idx, candidates)
        )


def fingerprint(signatures: ColumnOrName) -> Column:
    """Encode a signature set as a string with 16 hex digits per signature."""
    hex_strings = F.transform(
        signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.array_join(hex_strings, "")


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(left) + F.size(right) - intersection_size
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
