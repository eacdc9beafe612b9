import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm import set_join
from civiclake.llm.jaccard_join import (
    BlockIndex,
    drop_near_duplicates,
    jaccard_components,
    skipping_join,
)
from civiclake.llm.set_join import Tile
from civiclake.llm.spotsigs import pruned_matches
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, words
from tests.support import assert_same_rows

SMALL_SETS = st.sets(st.integers(0, 9), min_size=1)


def shingles(text: str | None, width: int) -> set:
    tokens = words(text, lower=True)
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def make_tile(sets: list[set], percent: int) -> Tile:
    """Build a tile from sets sorted by size. Negative values represent elements unique to one set."""
    shared = [
        sorted(element for element in elements if element >= 0) for elements in sets
    ]
    sizes, lengths = (
        np.array(list(map(len, collection))) for collection in (sets, shared)
    )
    return Tile(sizes, np.array(sum(shared, [])), lengths, percent)


@pytest.mark.parametrize("match", [skipping_join, pruned_matches])
@given(
    drawn=st.lists(st.tuples(SMALL_SETS, st.integers(0, 2)), min_size=1),
    percent=st.sampled_from([30, 50, 75, 100]),
)
def test_matcher_returns_exactly_the_pairs_meeting_threshold(match, drawn, percent):
    unique_elements = iter(range(-1, -9999, -1))
    sets = sorted(
        (
            shared | {next(unique_elements) for _ in range(num_unique)}
            for shared, num_unique in drawn
        ),
        key=len,
    )
    indices = np.arange(len(sets))
    matches = match(make_tile(sets, percent), indices, indices)
    assert [(i, j) for i, matched_indices in matches for j in matched_indices] == [
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets[:i])
        if 100 * len(left & right) >= percent * len(left | right)
    ]


def test_positional_filter_skips_rest_of_block():
    early_overlap = set(range(20))
    late_overlap = {-1, -2, *range(18)}
    tile = make_tile([early_overlap, late_overlap, set(range(24))], 75)
    assert BlockIndex(tile, np.array([0, 1])).candidates(2).tolist() == [0]


def test_near_duplicate_overlaps_are_derived_without_recounting():
    sets = [set(range(400)) - {200 + gap} for gap in range(100)]
    tile, counted = make_tile(sets, 75), []
    original_overlaps = tile.overlaps
    tile.overlaps = lambda probe, candidates: counted.extend(
        candidates
    ) or original_overlaps(probe, candidates)
    num_pairs = sum(
        len(matches)
        for _, matches in skipping_join(tile, np.arange(100), np.arange(100))
    )
    assert (num_pairs, len(counted)) == (4950, 99)


@pytest.mark.parametrize(
    "width, percent, block_sets", [(5, 75, 1000), (5, 75, 6), (2, 50, 15)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, block_sets
):
    rows = list(
        enumerate(corpora.generate_near_duplicates(width + block_sets, 200), -50)
    )
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    result = jaccard_components(documents(spark, rows), width, percent, block_sets)
    assert_same_rows(result, corpora.brute_force_clusters(sets, percent))


@pytest.mark.parametrize("width, percent, block_sets", [(5, 75, 4), (2, 80, 2)])
def test_components_match_brute_force_without_link_counts(
    spark, width, percent, block_sets
):
    rows = list(enumerate(corpora.generate_near_duplicates(width, 300), -50))
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    docs = documents(spark, rows)
    result = jaccard_components(docs, width, percent, block_sets, count_links=False)
    assert_same_rows(
        result, [row[:3] for row in corpora.brute_force_clusters(sets, percent)]
    )


def test_large_near_duplicate_cluster_needs_few_tiles_per_block(spark, monkeypatch):
    base = generate_text(1, 400).split()
    num_copies = 390
    block_sets = 10
    rows = [(gap, " ".join(base[:gap] + base[gap + 1 :])) for gap in range(num_copies)]
    rows.append((num_copies, " ".join(base[:280])))
    tile_counts, original_fn = [], set_join._seats
    monkeypatch.setattr(
        set_join,
        "_seats",
        lambda block_pairs: tile_counts.append(block_pairs.count())
        or original_fn(block_pairs),
    )
    result = jaccard_components(
        documents(spark, rows), block_sets=block_sets, count_links=False
    )
    expected = [*((gap, 0) for gap in range(num_copies)), (num_copies, num_copies)]
    assert_same_rows(result.drop("n_shingles"), expected)
    assert sum(tile_counts) < 3 * num_copies / block_sets


def test_edge_case_rows(spark):
    base = generate_text(1, 8).split()
    long_text = generate_text(2, 200_000)
    prefix = generate_text(3, 7)
    rows = [
        (1, " ".join(base[:7])),
        (2, " ".join(base).upper()),
        *[(3, None), (4, None), (5, " \n"), (6, " \n")],
        *[(7, "one two"), (8, "ONE\ttwo"), (9, "one two two"), (10, "É"), (11, "é")],
        *[
            (12, long_text),
            (13, corpora.apply_random_edits(long_text, random.Random(0), 50)),
        ],
        *[(14, "lesser"), (14, "most"), (14, "most"), (None, "most")],
        # Documents 15 and 16 share only three of five shingles, but both match document 17.
        *[(15, f"{prefix} left"), (16, f"{prefix} right"), (17, prefix)],
    ]
    docs = corpora.with_colliding_columns(documents(spark, rows))
    expected = [
        *[(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0)],
        *[
            (7, 7, 1),
            (8, 7, 1),
            (9, 9, 0),
            (10, 10, 0),
            (11, 11, 0),
            (12, 12, 1),
            (13, 12, 1),
        ],
        *[(14, 14, 0), (None, None, 0), (15, 15, 1), (16, 15, 1), (17, 15, 2)],
    ]
    assert_same_rows(jaccard_components(docs).drop("n_shingles"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated.select("doc_id"), [row[:1] for row in expected if row[0] == row[1]]
    )
    corpora.assert_other_columns_preserved(deduplicated)


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, None)], [(1, 0, 1, 0)])])
def test_input_without_words(spark, rows, expected):
    assert_same_rows(jaccard_components(documents(spark, rows)), expected)
