"""Distributed exact Jaccard similarity self-join, with a pluggable matcher that runs in each task.

1. Count element frequencies across the corpus and sort each set by ascending frequency. Elements
   that occur once only count towards the set size, since they cannot be in any intersection.
2. Deduplicate sets with the same size and shared elements, so only one representative is joined.
3. Apply prefix filtering: similar sets must share a prefix element. Sets that do are grouped into
   families, which are partitioned by set size and split into blocks of bounded size.
4. Group blocks into tiles. A tile is a single block, or a block plus a bounded batch of smaller
   blocks that have compatible set sizes and share a prefix element with it. Each pair of sets is
   compared in at most one tile, and each tile is one call of the matcher.
5. Each tile returns a link count and a local root per set, never the matching pairs. The roots are
   then merged into connected components.

Counting the links in a group of n distinct near-duplicates takes O(n^2) work. Tiling distributes
that work across the cluster in tasks of bounded size. Exact duplicates add no comparisons.

The quadratic cost is avoided when only the components are needed. Each block of a large family is
first compared with one other block, and the resulting large components become cores. Pairs within
a core are skipped, since they are already connected. All other pairs are compared as usual.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.expressions import named_struct
from civiclake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from civiclake.llm.corpus import deduplicate_by_doc_id
from civiclake.llm.exchange import (
    DocumentBatches,
    stage_and_release_shuffle,
    unpack_responses,
)
from civiclake.operators.common.graphs import connected_components
from civiclake.operators.common.skew import salted_lookup, with_group_aggregates
from civiclake.session import get_shuffle_partitions
from civiclake.storage import release

BLOCK_SETS = 1000

# Each set adds one unit to its block's load, plus another unit per this many elements.
_ELEMENTS_PER_SET = 1000
_MIN_BLOCK_SETS = 50
# For families of up to this many blocks, finding cores costs as many tiles as it can save.
_CROWD_BLOCKS = 3
_ALONE = -1


class Tile:
    """The sets compared in one task, indexed in ascending order of size.

    `elements` holds each set's shared elements by ascending frequency, re-encoded as ids from 0.
    Elements unique to a set are not stored and implicitly sort first.
    """

    def __init__(
        self, sizes: np.ndarray, elements: np.ndarray, lengths: np.ndarray, percent: int
    ):
        self.sizes = sizes
        self.lengths = lengths
        self.percent = percent
        self.offsets = lengths_to_offsets(lengths)
        distinct, self.elements = np.unique(elements, return_inverse=True)
        self.element_count = len(distinct)
        self._marks = np.zeros(len(distinct), bool)

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, set_idx: int) -> np.ndarray:
        return self.elements[self.offsets[set_idx] : self.offsets[set_idx + 1]]

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to reach the similarity threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def probing_prefix(self, set_idx: int) -> tuple[np.ndarray, int, np.ndarray]:
        """Return the prefix elements used to probe for candidates no larger than the given set.

        Also returns the minimum candidate size and the maximum candidate size for each element.
        """
        size = self.sizes[set_idx]
        min_size = -(-self.percent * size // 100)
        remaining = np.arange(self.lengths[set_idx], min_size - 1, -1)
        max_sizes = np.minimum(
            size, remaining * (100 + self.percent) // self.percent - size
        )
        return self[set_idx][: len(remaining)], min_size, max_sizes

    def holds(self, set_idx: int, elements: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the `elements` that the given set contains."""
        self._marks[self[set_idx]] = True
        mask = self._marks[elements]
        self._marks[self[set_idx]] = False
        return mask

    def overlaps(self, set_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the size of the given set's intersection with each candidate."""
        elements = self.elements[
            concat_ranges(self.offsets[candidates], self.offsets[candidates + 1])
        ]
        return segment_sums(
            self.holds(set_idx, elements), lengths_to_offsets(self.lengths[candidates])
        )

    def linked(
        self, set_idx: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` whose overlap with the given set reaches the threshold."""
        return candidates[
            overlaps >= self.needed_overlap(self.sizes[set_idx], self.sizes[candidates])
        ]


class InvertedIndex:
    """Maps each element to a posting list of the `members` that contain it, sorted by set size."""

    def __init__(self, tile: Tile, members: np.ndarray):
        self.tile, self.members = tile, members

    @cached_property
    def _entries(self) -> np.ndarray:
        tile, members = self.tile, self.members
        elements = tile.elements[
            concat_ranges(tile.offsets[members], tile.offsets[members + 1])
        ]
        return np.sort(elements * len(tile) + np.repeat(members, tile.lengths[members]))

    def stretches(
        self, elements: np.ndarray, first=0, stop=None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each element's postings for sets in [first, stop)."""
        base_keys = elements * len(self.tile)
        stop = len(self.tile) if stop is None else stop
        return self._entries.searchsorted(
            base_keys + first
        ), self._entries.searchsorted(base_keys + stop)

    def tally(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of the tile's sets in the given posting ranges."""
        set_indices = self._entries[concat_ranges(starts, ends)] % len(self.tile)
        return np.bincount(set_indices, minlength=len(self.tile))


# Returns the sorted distinct 64-bit elements of each text as a flat array, plus per-text offsets.
SetBuilder = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]
# Takes a tile, its probe sets and its indexed sets; yields each probe with its smaller matches.
Matcher = Callable[[Tile, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _build_ordered_sets(
    docs: DataFrame, make_sets: SetBuilder, percent: int
) -> DataFrame:
    """Compute each document's set `size` and `shared` elements (null if too few to match)."""

    def count_elements(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(make_sets(batch["text"])[0], return_counts=True)

    def sort_by_frequency(batch: pa.Table, responses: pa.Table) -> pa.Table:
        elements, offsets = make_sets(batch["text"])
        counts = unpack_responses(responses, np.int64)[
            np.unique(elements, return_inverse=True)[1]
        ]
        sizes = np.diff(offsets)
        lengths = segment_sums(counts > 1, offsets)
        row_ids = offsets_to_segment_ids(offsets)
        has_id = batch["doc_id"].is_valid().to_numpy()
        can_link = has_id & (lengths > 0) & (100 * lengths >= percent * sizes)
        shared_indices = np.flatnonzero((counts > 1) & can_link[row_ids])
        shared_indices = shared_indices[
            np.lexsort((counts[shared_indices], row_ids[shared_indices]))
        ]
        shared = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths * can_link),
            elements[shared_indices].view(np.int64),
            mask=pa.array(~can_link),
        )
        return pa.table({"doc_id": batch["doc_id"], "size": sizes, "shared": shared})

    batches = DocumentBatches(docs)
    counts = batches.corpus_counts(count_elements, np.uint32)
    sets = batches.meet(
        counts, sort_by_frequency, "doc_id bigint, size bigint, shared array<bigint>"
    )
    digest = named_struct(
        one=F.xxhash64("size", "shared"), other=F.xxhash64("shared", "size")
    )
    return sets.withColumn("profile", F.when(F.col("shared").isNotNull(), digest))


def _explode_prefixes(sets: DataFrame, percent: int, *keep_cols: str) -> DataFrame:
    """Return one row per prefix `element`; `indexed` marks those that larger sets can probe."""

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        return (F.size("shared") - min_overlap + 1).cast("int")

    prefix = F.posexplode(F.slice("shared", 1, prefix_length(percent, 100))).alias(
        "at", "element"
    )
    return (
        sets.withColumn("indexed", prefix_length(2 * percent, 100 + percent))
        .select(*keep_cols, "indexed", prefix)
        .select(
            *keep_cols, "element", (F.col("at") < F.col("indexed")).alias("indexed")
        )
    )


def _assign_families(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set a `family`: the minimum id hash among sets sharing a prefix element with it."""
    postings = _explode_prefixes(sets, percent, "id").drop("indexed")
    agg_exprs = {"family": F.xxhash64("id")}
    return (
        with_group_aggregates(postings, ["element"], ["id"], F.min, agg_exprs)
        .groupBy("id")
        .agg(F.min("family").alias("family"))
    )


def _with_blocks(
    sets: DataFrame, families: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Add a `block` column identifying each set's family, size partition and chunk within it.

    Blocks sort by load. Since the work in a family is quadratic in its load, the block size is
    reduced below `block_sets` when needed to give every task about two tiles.
    """
    # Size ranges are slightly wider than the threshold ratio, so matches are at most one partition apart.
    partition = F.floor(F.log("size") / math.log(100.01 / percent)).alias("partition")
    set_load = (F.size("shared") + _ELEMENTS_PER_SET).alias("own_load")
    members = stage_and_release_shuffle(
        sets.select("id", partition, set_load).join(families, "id")
    )
    partition_loads = members.groupBy("family", "partition").agg(
        F.sum("own_load").alias("load")
    )
    total_cost = partition_loads.agg(F.sum(F.pow("load", 2))).first()[0] or 0
    balanced_size = (
        math.sqrt(total_cost / (4 * get_shuffle_partitions(sets))) / _ELEMENTS_PER_SET
    )
    capacity = (
        min(block_sets, max(_MIN_BLOCK_SETS, round(balanced_size))) * _ELEMENTS_PER_SET
    )
    n_chunks = F.ceil(F.col("load") / capacity)
    block = named_struct(
        load=F.ceil(F.col("load") / n_chunks),
        family="family",
        partition="partition",
        chunk=F.pmod(F.xxhash64("id"), n_chunks),
    )
    members_with_load = salted_lookup(
        members, partition_loads, ["family", "partition"], ["id"], "inner"
    )
    return sets.join(members_with_load.select("id", block.alias("block")), "id")


def _build_block_postings(sets: DataFrame, percent: int, *keep_cols: str) -> DataFrame:
    """Return one row per prefix `element` and `block`, with the set count as `sets`."""
    return (
        _explode_prefixes(sets, percent, "block", *keep_cols)
        .groupBy("element", "block", *keep_cols)
        .agg(F.count("*").alias("sets"), F.bool_or("indexed").alias("indexed"))
    )


def _candidate_block_pairs(
    left_postings: DataFrame, right_postings: DataFrame
) -> DataFrame:
    """Return the block pairs that may contain a match; the `guest` load is at most the `host` load."""
    join_condition = F.expr(
        "a.element = b.element AND (a.indexed OR b.indexed)"
        " AND (a.block < b.block OR a.block = b.block AND a.sets + b.sets > 2)"
        " AND abs(a.block.partition - b.block.partition) <= 1"
    )
    pairs = left_postings.alias("a").join(
        right_postings.alias("b").hint("merge"), join_condition
    )
    return pairs.selectExpr("b.block AS host", "a.block AS guest").distinct()


def _cross_core_block_pairs(postings: DataFrame) -> DataFrame:
    """Return the `_candidate_block_pairs` whose blocks are not in the same `core`.

    The core is part of the join key, so pairs within a core are never generated.
    """
    element_cores = postings.select("element", F.col("core").alias("rival")).distinct()
    probe_postings = postings.join(element_cores, "element").where(
        "core IS NULL OR NOT core <=> rival"
    )
    return _candidate_block_pairs(
        probe_postings.withColumn(
            "element", named_struct(element="element", core="rival")
        ),
        postings.withColumn("element", named_struct(element="element", core="core")),
    )


def _adjacent_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair each `host` with one `guest`: the previous block sharing its most frequent element."""
    element_window = Window.partitionBy("element").orderBy("block.partition", "block")
    return (
        postings.withColumn("guest", F.lag("block").over(element_window))
        .where("guest IS NOT NULL")
        .groupBy(F.col("block").alias("host"))
        .agg(F.max(F.struct("sets", "guest")).guest.alias("guest"))
    )


def _seats(neighbours: DataFrame) -> DataFrame:
    """Assign blocks to tiles, returning one row per `block` and tile key (`host`, `party`).

    Guest blocks are grouped into batches (`party`) of about the host's load, so a large block with
    many small neighbours is not shuffled once per neighbour.
    """
    is_guest = F.col("guest") != F.col("host")
    agg_exprs = {"guest_load": F.when(is_guest, F.col("guest.load"))}
    n_batches = F.ceil(F.col("guest_load") / F.col("host.load"))
    # Chunks of one family are the largest guests, so assign them round-robin instead of by hash.
    slot = F.hash("guest.family", "guest.partition") + F.col("guest.chunk")
    batch_id = F.when(is_guest, F.pmod(slot, n_batches)).otherwise(_ALONE)
    return (
        with_group_aggregates(neighbours, ["host"], ["guest"], F.sum, agg_exprs)
        .select(
            "host",
            batch_id.alias("party"),
            F.explode(F.array("host", "guest")).alias("block"),
        )
        .distinct()
    )


def _match_tile(rows: pa.Table, match: Matcher, percent: int) -> pa.Table:
    """Return the linked document count and local root of each set that has matches in a tile."""
    rows = rows.sort_by([("size", "ascending"), ("id", "ascending")])
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    elements = pc.list_flatten(rows["shared"]).to_numpy()
    lengths = pc.list_value_length(rows["shared"]).to_numpy().astype(np.int64)
    tile = Tile(rows["size"].to_numpy(), elements, lengths, percent)
    is_host = rows["is_host"].to_numpy()
    host_idx = np.flatnonzero(is_host)
    guest_idx = np.flatnonzero(~is_host)

    link_counts = np.zeros(len(tile), np.int64)
    roots = ids.copy()
    for probes, indexed in (
        [(host_idx, guest_idx), (guest_idx, host_idx)]
        if len(guest_idx)
        else [(host_idx, host_idx)]
    ):
        for set_idx, matches in match(tile, probes, indexed):
            link_counts[set_idx] += copies[matches].sum()
            link_counts[matches] += copies[set_idx]
            if (roots[matches] != roots[set_idx]).any():
                roots_to_merge = np.append(roots[matches], roots[set_idx])
                roots[np.isin(roots, np.unique(roots_to_merge))] = roots_to_merge.min()
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _match_block_pairs(
    blocked_sets: DataFrame, neighbours: DataFrame, match: Matcher, percent: int
) -> DataFrame:
    """Run the matcher on the block pairs and stage each set's `links` and local `root` per tile."""
    return stage_and_release_shuffle(
        blocked_sets.join(_seats(neighbours).hint("merge"), "block")
        .selectExpr(
            "host", "party", "block = host AS is_host", "id", "size", "copies", "shared"
        )
        .groupBy("host", "party")
        .applyInArrow(
            lambda rows: _match_tile(rows, match, percent),
            "id bigint, links bigint, root bigint",
        )
    )


def _find_all_matches(
    blocked_sets: DataFrame, match: Matcher, percent: int
) -> DataFrame:
    postings = _build_block_postings(blocked_sets, percent)
    return _match_block_pairs(
        blocked_sets, _candidate_block_pairs(postings, postings), match, percent
    )


def _find_components(matches: DataFrame) -> DataFrame:
    components = connected_components(
        matches.selectExpr("id AS source", "root AS target")
    )
    return components.withColumnRenamed("node", "id")


def _filter_large_groups(sets: DataFrame, key: str, size: int) -> DataFrame:
    large_groups = sets.groupBy(key).count().where(F.col("count") > size).drop("count")
    return salted_lookup(sets, large_groups, [key], ["id"], "inner")


def _find_spanning_matches(
    blocked_sets: DataFrame, match: Matcher, percent: int, block_sets: int
) -> DataFrame:
    """Find matches that give the same components as `_find_all_matches`, with partial link counts."""
    sets = blocked_sets.withColumn("family", F.col("block.family"))
    skewed = _filter_large_groups(sets, "family", _CROWD_BLOCKS * block_sets)
    if skewed.isEmpty():
        return _find_all_matches(blocked_sets, match, percent)
    seed_matches = _match_block_pairs(
        skewed,
        _adjacent_block_pairs(_build_block_postings(skewed, percent)),
        match,
        percent,
    )
    cores = _filter_large_groups(
        _find_components(seed_matches), "component", block_sets
    )
    cores = stage_and_release_shuffle(cores.selectExpr("id", "component AS core"))

    sets = sets.drop("block").join(cores, "id", "left")
    families = sets.select("id", F.coalesce("core", "family").alias("family"))
    reblocked_sets = stage_and_release_shuffle(
        _with_blocks(sets, families, percent, block_sets)
    )
    block_pairs = _cross_core_block_pairs(
        _build_block_postings(reblocked_sets, percent, "core")
    )
    matches = _match_block_pairs(reblocked_sets, block_pairs, match, percent)
    release(seed_matches, reblocked_sets)
    return matches.unionByName(cores.selectExpr("id", "1L AS links", "core AS root"))


def cluster_by_similarity(
    docs: DataFrame,
    make_sets: SetBuilder,
    match: Matcher,
    percent: int,
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose sets have a Jaccard similarity of at least `percent`.

    Returns `doc_id`, the set `size` and `component_id` (the minimum id in the connected component).
    If `count_links` is true, also returns the number of directly linked documents as `n_links`.
    Empty sets and rows with a null id never match.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    sets = stage_and_release_shuffle(_build_ordered_sets(texts, make_sets, percent))
    can_link = F.col("profile").isNotNull()
    distinct_sets = stage_and_release_shuffle(
        sets.where(can_link)
        .groupBy("profile", "size")
        .agg(F.min("doc_id"), F.count("*"), F.first("shared"))
        .toDF("profile", "size", "id", "copies", "shared")
    )
    blocked_sets = stage_and_release_shuffle(
        _with_blocks(
            distinct_sets, _assign_families(distinct_sets, percent), percent, block_sets
        )
    )
    release(distinct_sets)

    if count_links:
        matches = _find_all_matches(blocked_sets, match, percent)
    else:
        matches = _find_spanning_matches(blocked_sets, match, percent, block_sets)

    # The intersection of two documents with the same profile is exactly their shared elements.
    overlap = F.size("shared").cast("bigint")
    copies_match = 100 * overlap >= percent * (2 * F.col("size") - overlap)
    total_links = F.zeroifnull("links") + F.zeroifnull("own_links")
    profile_clusters = (
        blocked_sets.select(
            "profile",
            "id",
            F.when(copies_match, F.col("copies") - 1).alias("own_links"),
        )
        .join(matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(_find_components(matches), "id", "left")
        .select(
            "profile",
            F.coalesce("component", "id").alias("root"),
            total_links.alias("links"),
        )
        .where("links > 0")
    )
    doc_profiles = sets.drop("shared")
    return (
        salted_lookup(
            doc_profiles.where(can_link), profile_clusters, ["profile"], ["doc_id"]
        )
        .unionByName(doc_profiles.where(~can_link), allowMissingColumns=True)
        .select(
            "doc_id",
            "size",
            F.coalesce("root", "doc_id").alias("component_id"),
            *([F.zeroifnull("links").alias("n_links")] if count_links else []),
        )
    )
