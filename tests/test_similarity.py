"""Validate the edit-distance join against a brute-force pairwise comparison."""

import itertools
import random
import string

import pytest
from pyspark.sql import functions as F

from civiclake.operators.common import similarity
from civiclake.operators.common.similarity import find_similar_pairs
from tests.support import make_df, sort_rows, collect_sorted


def add_typos(text: str, count: int, rng: random.Random) -> str:
    for _ in range(count):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "A", "È", "😀", " "])
        text = text[:position] + replacement + text[position + rng.randrange(2) :]
    return text


def brute_force_similar_pairs(df, max_edits: int):
    names_df = df.dropna().distinct()
    pairs_df = (
        names_df.toDF("town", "a")
        .join(names_df.toDF("town", "b"), "town")
        .where("a < b")
    )
    return pairs_df.withColumn("distance", F.levenshtein("a", "b")).where(
        F.col("distance") <= max_edits
    )


@pytest.fixture(scope="module")
def names(spark):
    # Synthetic names with injected typos, covering very short, shared-prefix and very long names.
    rng = random.Random(4)
    base_names = ["A", "AB", "ABC", "ABCD", "".join(rng.choices("ABCDE ", k=900))]
    base_names += [
        f"COMUNE DI SAN {''.join(rng.choices('ABC', k=5))}" for _ in range(40)
    ]
    rows = [
        (rng.choice(["x", "x", "x", "y"]), add_typos(name, rng.randrange(4), rng))
        for name in base_names
        for _ in range(16)
    ]
    return make_df(spark, "town string, name string", [*rows, (None, "A"), ("x", None)])


@pytest.mark.parametrize(
    "edits, block_limit", [(2, 256), (2, 30), (1, 30), (3, 10_000)]
)
def test_finds_each_similar_pair_exactly_once(names, edits, block_limit):
    expected = collect_sorted(brute_force_similar_pairs(names, edits))
    assert len(expected) > 300
    assert (
        collect_sorted(find_similar_pairs(names, "town", "name", edits, block_limit))
        == expected
    )


def test_scales_to_long_common_prefix_and_suffix(spark):
    rng = random.Random(9)
    base_names = (
        "".join(rng.choices("ABCDEFG", k=rng.randint(4, 6))) for _ in range(200)
    )
    base_df = make_df(
        spark, "town string, name string", [("x", name) for name in base_names]
    )
    padding = "E SERVIZI " * 200
    padded_df = base_df.withColumn(
        "name", F.concat(F.lit(padding), "name", F.lit(padding))
    )
    expected = [
        (town, padding + left + padding, padding + right + padding, distance)
        for town, left, right, distance in collect_sorted(
            brute_force_similar_pairs(base_df, 2)
        )
    ]
    actual = collect_sorted(
        find_similar_pairs(padded_df, "town", "name", block_limit=30)
    )
    assert actual == sort_rows(
        (town, *sorted(pair), edits) for town, *pair, edits in expected
    )


def test_oversized_block_of_short_names_is_split_into_tiles(spark, monkeypatch):
    tile_fn, dfs = similarity._tiled, []
    monkeypatch.setattr(
        similarity, "_tiled", lambda *args: dfs.append(tile_fn(*args)) or dfs[-1]
    )
    bigrams = itertools.product(string.ascii_uppercase[:20], repeat=2)
    df = make_df(
        spark, "town string, name string", [("x", "".join(pair)) for pair in bigrams]
    )
    assert (
        find_similar_pairs(df, "town", "name", block_limit=50).count() == 400 * 399 // 2
    )
    for tiled_df in dfs:
        tile_sizes_df = tiled_df.groupBy(
            "block", "length", "part", "anchor_part"
        ).count()
        assert tile_sizes_df.agg(F.max("count")).first()[0] < 100


def test_empty_input_returns_no_pairs(names):
    assert find_similar_pairs(names.limit(0), "town", "name").count() == 0
