"""An exact Jaccard self-join on word shingles, with set-relation skipping.

Implements Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity
join" (2017), which skips work at two levels:

- Index level. Each inverted list is split into blocks of equal set size, sorted by the element's
  position in the set. Once an entry fails the position filter, the rest of the block is skipped.
- Answer level. A set similar to the previous probe set reuses that set's overlap counts and
  updates them incrementally for the few elements added and removed.

`set_join` distributes the sets across the cluster so that each task joins a bounded-size tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import arrays
from civiclake.llm.arrays import Words, concat_ranges
from civiclake.llm.corpus import deduplicate_by_doc_id
from civiclake.llm.set_join import (
    BLOCK_SETS,
    InvertedIndex,
    Tile,
    cluster_by_similarity,
)

_UNKNOWN = -1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than `width` words produces a single shingle of all its words.
    """
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    starts = words.window_starts(width)
    short_text_ids = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_text_hashes = arrays.mix64(word_counts[short_text_ids])
    for position in range(width - 1):
        word_indices = words.offsets[short_text_ids] + np.minimum(
            position, word_counts[short_text_ids] - 1
        )
        short_text_hashes = arrays.combine_hashes(
            short_text_hashes, hashes[word_indices]
        )
    shingles = np.concatenate(
        [arrays.window_hashes(hashes, width)[starts], short_text_hashes]
    )
    text_ids = np.concatenate(
        [arrays.offsets_to_segment_ids(words.offsets)[starts], short_text_ids]
    )
    return arrays.distinct_per_segment(shingles, text_ids, len(texts))


class BlockIndex:
    """An inverted index over set prefixes, with one block per (element, set size) pair."""

    def __init__(self, tile: Tile, members: np.ndarray):
        self.tile = tile
        self.span = tile.sizes.max() + 1
        sizes = tile.sizes[members]
        starts = tile.offsets[members]
        ends = tile.offsets[members + 1]
        prefix_ends = np.maximum(starts, ends - tile.needed_overlap(sizes, sizes) + 1)
        entries = concat_ranges(starts, prefix_ends)
        set_ids = np.repeat(members, prefix_ends - starts)
        positions = tile.sizes[set_ids] - (tile.offsets[set_ids + 1] - entries)
        blocks = tile.elements[entries] * self.span + tile.sizes[set_ids]

        order = np.lexsort((positions, blocks))
        self.owners = set_ids[order]
        self.block_offsets = arrays.run_offsets(blocks[order])
        self.block_keys = blocks[order][self.block_offsets[:-1]]
        self.entry_keys = (
            arrays.offsets_to_segment_ids(self.block_offsets) * self.span
            + positions[order]
        )

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return the smaller sets that pass the probe set's length, prefix and position filters."""
        elements, min_size, max_size = self.tile.probing_prefix(probe_id)
        blocks = concat_ranges(
            self.block_keys.searchsorted(elements * self.span + min_size),
            self.block_keys.searchsorted(elements * self.span + max_size, "right"),
        )
        sizes = self.block_keys[blocks] % self.span
        last_position = sizes - self.tile.needed_overlap(
            self.tile.sizes[probe_id], sizes
        )
        skip_from = self.entry_keys.searchsorted(
            blocks * self.span + last_position, "right"
        )
        candidate_ids = self.owners[
            concat_ranges(self.block_offsets[blocks], skip_from)
        ]
        return np.flatnonzero(np.bincount(candidate_ids)[:probe_id])


def _derive_overlaps(
    inverted_index: InvertedIndex,
    probe_id: int,
    previous_id: int,
    previous_overlaps: np.ndarray,
    recompute_cost: int,
) -> np.ndarray:
    """Derive a set's overlaps from the previous probe's, if that is cheaper than recomputing."""
    tile = inverted_index.tile
    if recompute_cost:
        added = inverted_index.stretches(
            tile[probe_id][~tile.holds(previous_id, tile[probe_id])]
        )
        removed = inverted_index.stretches(
            tile[previous_id][~tile.holds(probe_id, tile[previous_id])]
        )
        if (
            sum((ends - starts).sum() for starts, ends in (added, removed))
            < recompute_cost
        ):
            overlaps = (
                previous_overlaps
                + inverted_index.tally(*added)
                - inverted_index.tally(*removed)
            )
            return np.where(previous_overlaps == _UNKNOWN, _UNKNOWN, overlaps)
    return np.full(len(tile), _UNKNOWN)


def skipping_join(
    tile: Tile, probes: np.ndarray, indexed: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set with the smaller indexed sets that meet the similarity threshold."""
    block_index = BlockIndex(tile, indexed)
    inverted_index = InvertedIndex(tile, indexed)
    previous_id = None
    overlaps = np.full(len(tile), _UNKNOWN)
    for probe_id in probes[probes > indexed[0]]:
        candidates = block_index.candidates(probe_id)
        if len(candidates):
            recompute_cost = tile.lengths[
                candidates[overlaps[candidates] != _UNKNOWN]
            ].sum()
            overlaps = _derive_overlaps(
                inverted_index, probe_id, previous_id, overlaps, recompute_cost
            )
            uncached_ids = candidates[overlaps[candidates] == _UNKNOWN]
            overlaps[uncached_ids] = tile.overlaps(probe_id, uncached_ids)
            previous_id = probe_id
            yield probe_id, tile.linked(probe_id, candidates, overlaps[candidates])


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their `width`-word shingle sets.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum ID in the connected component) and
    `n_links` (the number of directly linked documents). ASCII letters are lowercased, and shingles
    are compared by 64-bit hash. `block_sets` bounds the task size and never changes the result.
    Disabling `count_links` omits `n_links` and makes large near-duplicate clusters much cheaper.

    Documents are linked when their similarity is at least `percent`. Null or blank text has no
    shingles or links, and long text is never truncated. Rows are deduplicated by `doc_id`, keeping
    the maximum text. A row with a null ID has no links and a null component. Empty input produces
    empty output, and other columns are ignored.
    """
    make_sets = partial(shingle_sets, width=width)
    clusters = cluster_by_similarity(
        docs, make_sets, skipping_join, percent, block_sets, count_links
    )
    return clusters.withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the lowest-ID document in each `jaccard_components` cluster, with all its columns.

    Rows with a null ID are kept, and rows that share an ID are deduplicated.
    """
    clusters = jaccard_components(docs, width, percent, count_links=False)
    duplicate_ids = clusters.where("doc_id != component_id").select(
        F.col("doc_id").alias("later_id")
    )
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["later_id"], "left_anti"
    )
