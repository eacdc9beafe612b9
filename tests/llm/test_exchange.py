import re

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm import arrays, exchange
from civiclake.llm.bloom_lm import BloomLanguageModel, with_unigram_baseline
from civiclake.llm.debruijn import remove_repeated_spans
from civiclake.llm.jaccard_join import jaccard_components
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import get_physical_plan, collect_sorted


def scores_from_shards(docs):
    return BloomLanguageModel.train(docs.where("doc_id < 40")).score(
        docs, max_broadcast_bytes=-1
    )


def unigram_scores(docs):
    return with_unigram_baseline(
        docs.selectExpr("*", "doc_id >= 40 AS held_out"), "held_out"
    )


@pytest.mark.parametrize(
    "operator",
    [scores_from_shards, unigram_scores, remove_repeated_spans, jaccard_components],
)
def test_relayed_shuffle_matches_direct_shuffle(spark, monkeypatch, operator):
    docs = documents(
        spark,
        enumerate([*corpora.generate_near_duplicates(3, 80), None, "", "la " * 90]),
    )
    direct_rows = collect_sorted(operator(docs))
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", 1)
    assert exchange.relay_fanout(exchange.slab_count(docs)) > 1
    assert collect_sorted(operator(docs)) == direct_rows


@pytest.mark.parametrize("operator", [scores_from_shards, remove_repeated_spans])
def test_partition_count_scales_with_slab_count_without_changing_results(
    spark, monkeypatch, operator
):
    docs = documents(
        spark, enumerate([*corpora.generate_near_duplicates(3, 80), None, ""])
    )
    expected = collect_sorted(operator(docs))
    monkeypatch.setattr(exchange, "slab_count", lambda _: 11 * exchange.GROUPS_PER_TASK)
    result = operator(docs)
    assert set(
        re.findall(r"hashpartitioning\(slab#\w+, (\d+)", get_physical_plan(result))
    ) == {"11"}
    assert collect_sorted(result) == expected


def test_relays_preaggregate_hot_keys_without_32_bit_overflow(spark, monkeypatch):
    num_partitions = 12
    num_buckets = 10
    count_per_key = 2**31
    keys = np.sort(arrays.mix64(np.arange(500)))
    texts = spark.range(num_partitions, numPartitions=num_partitions).selectExpr(
        "'word' AS text"
    )

    def summarise(partial_counts: pa.Table) -> pa.Table:
        totals = exchange.sum_counts(partial_counts, np.uint32)[1]
        return pa.table(
            {"total": totals, "cells": np.full(len(totals), len(partial_counts))}
        )

    def collect_totals() -> list[tuple]:
        by_bucket = exchange.counts_by_bucket(
            texts,
            lambda batch: (keys, np.full(len(keys), count_per_key)),
            num_buckets,
            np.uint32,
        )
        return collect_sorted(
            by_bucket.applyInArrow(summarise, "total bigint, cells bigint")
        )

    assert collect_totals() == [(num_partitions * count_per_key, num_partitions)] * len(
        keys
    )
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", num_buckets - 1)
    assert collect_totals() == [(num_partitions * count_per_key, 3)] * len(keys)
