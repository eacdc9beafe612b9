import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civiclake.llm.fair_mixing import (
    Mix,
    weights_by_name,
    cyclic_weights,
    with_running_totals,
)
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_sorted

WEIGHTS = cyclic_weights([5, 2, 1])


@pytest.fixture
def many_ranges(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_continue_across_range_partitions(spark, many_ranges):
    result = with_running_totals(spark.range(500), [F.desc("id")], total=F.col("id"))
    descending = range(499, -1, -1)
    assert_same_rows(result, zip(descending, itertools.accumulate(descending)))


def test_mix_matches_reference_weighted_fair_queue(spark, many_ranges):
    rng = random.Random(0)
    weights = {"a": 5.03, "b": 3.01, "c": 2.2}
    rows = [
        (i, "w " * rng.randint(1, 40), rng.choice("aaaaabbbcc")) for i in range(200)
    ]
    docs = documents(spark, rows)
    row_key = F.struct("doc_id", "source", F.xxhash64("text"))
    queues = {source: [] for source in weights}
    for epoch in (1, 2):
        for row in docs.orderBy(F.xxhash64(F.lit(0), F.lit(epoch), row_key)).collect():
            queues[row.source].append((len(row.text.split()), row.doc_id))
    remaining_budget = 1.5 * sum(len(row[1].split()) for row in rows)
    words_by_source = Counter()
    expected = []
    while True:
        source = min(
            weights,
            key=lambda name: (words_by_source[name] + queues[name][0][0])
            / weights[name],
        )
        size, doc_id = queues[source].pop(0)
        if (remaining_budget := remaining_budget - size) < 0:
            break
        words_by_source[source] += size
        expected.append(doc_id)
    mixed = Mix.plan(docs, weights_by_name(weights)).apply(docs)
    assert [row.doc_id for row in mixed.collect()] == expected


def test_targets_are_redistributed_and_every_prefix_is_proportional(spark, many_ranges):
    # In code point order the weights are Z 5, a 2, é 1 and null 5. Of 15,000 words, Z is capped
    # at 1,000, and then null at 6,000. The remaining 8,000 are split 2:1 between a and é.
    sizes = {"Z": 500, "a": 3500, "é": 3000, None: 3000}
    targets = {"Z": 1000, "a": 16_000 / 3, "é": 8000 / 3, None: 6000}
    ids = itertools.count()
    rows = [
        (next(ids), "w " * length, source)
        for source, size in sizes.items()
        for length in [3, 7, 15] * (size // 25)
    ]
    docs = documents(spark, rows)
    mix = Mix.plan(docs, WEIGHTS)
    report = mix.report().collect()
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert all(row.source_size == sizes[row.source] for row in report)
    assert {row.taken / row.size for row in report if row.source == "a"} == {1, 2}
    assert {row.taken / row.size for row in report if row.source == "é"} == {0, 1}

    words_by_source = Counter()
    words_by_doc = Counter()
    for row in mix.apply(docs).collect():
        words_by_source[row.source] += len(row.text) // 2
        words_by_doc[row.doc_id] += len(row.text) // 2
        progress = words_by_source.total() / 15_000
        assert all(
            abs(words_by_source[source] - progress * targets[source]) <= 30
            for source in targets
        )
    assert 15_000 - 15 < words_by_source.total() <= 15_000
    assert words_by_doc == Counter({row.doc_id: row.taken for row in report})

    shuffled = documents(spark, random.Random(0).sample(rows, len(rows))).repartition(5)
    assert set(Mix.plan(shuffled, WEIGHTS).report().collect()) == set(report)
    assert set(Mix.plan(docs, WEIGHTS, seed=1).report().collect()) != set(report)


def test_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, " ", "empty"), (None, "w w", "a"), *[(3, "w", "a")] * 2]
    rows += [(3, "w " * 300_000, None), (4, "w", "unwanted")]
    docs = corpora.with_colliding_columns(documents(spark, rows))
    mix = Mix.plan(docs, weights_by_name({"a": 1, None: 1, "empty": 9}), budget_share=3)
    expected = [
        (1, 0, 4, 8.0, 0, "a"),
        (2, 0, 0, 0.0, 0, "empty"),
        (None, 2, 4, 8.0, 4, "a"),
        *[(3, 1, 4, 8.0, 2, "a")] * 2,
        (3, 300_000, 300_000, 600_000.0, 600_000, None),
        (4, 1, 1, 0.0, 0, "unwanted"),
    ]
    assert_same_rows(mix.report(), expected)
    mixed = mix.apply(docs)
    assert Counter(collect_sorted(mixed, "doc_id", "source")) == {
        (None, "a"): 2,
        (3, "a"): 4,
        (3, None): 2,
    }
    corpora.assert_other_columns_preserved(mixed)


def test_finish_time_ties_are_broken_by_source_order(spark):
    docs = documents(spark, [(1, "w", "b"), (2, "w", "a")])
    mixed = Mix.plan(docs, cyclic_weights([1])).apply(docs)
    assert [row.source for row in mixed.collect()] == ["a", "b", "a"]


def test_empty_input(spark):
    docs = documents(spark, [])
    mix = Mix.plan(docs, WEIGHTS)
    assert mix.report().isEmpty() and mix.apply(docs).isEmpty()
