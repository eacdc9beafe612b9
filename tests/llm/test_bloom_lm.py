import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake.llm import bloom_lm
from civiclake.llm.bloom_lm import (
    BloomLanguageModel,
    LogFrequencyFilter,
    with_unigram_baseline,
)
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, words
from tests.support import assert_same_rows, get_physical_plan, collect_sorted

END = None


def reference_scores(
    train_texts: list, texts: list, order: int, prior: float
) -> list[float]:
    """Score texts with the same model, storing quantised counts in a dict, not a Bloom filter."""

    def extract_ngrams(text):
        tokens = [END, *words(text, lower=True), END]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )

    def quantised_count(ngram) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return (3 * lower_bound - 1) / 2 if lower_bound else 0

    unigram_total = (
        sum(quantised_count(ngram) + 1 for ngram in counts if len(ngram) == 1) + 1
    )

    def probability(ngram) -> float:
        if len(ngram) == 1:
            return (quantised_count(ngram) + 1) / unigram_total
        return (quantised_count(ngram) + prior * probability(ngram[1:])) / (
            quantised_count(ngram[:-1]) + prior
        )

    return [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


def test_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(100_000, dtype=np.uint32)
    counts = np.resize([1, 1, 2, 3, 4, 7, 8, 1000], 50_000)
    shard = LogFrequencyFilter.build(keys[:50_000], counts, bits_per_entry=8)
    levels = shard.levels(keys, np.zeros(100_000, int))
    true_levels = np.append(
        np.resize([1, 1, 2, 2, 3, 3, 4, 10], 50_000), np.zeros(50_000)
    )
    assert (levels >= true_levels).all()
    assert 0.01 < (levels > true_levels).mean() < 0.03


@pytest.mark.parametrize("order", [1, 3, 4])
def test_broadcast_and_cogroup_scoring_match_reference_with_edge_cases(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("aAbcdéÉ", k=length)) for length in range(40)]
    train_texts = [*texts[::2], None, texts[8], " ".join(rng.choices("abc", k=30_000))]
    texts += [None, "never seen", train_texts[-1], texts[5]]
    model = BloomLanguageModel.train(
        documents(spark, enumerate(train_texts)), order, 40, 5.0
    )
    docs = corpora.with_colliding_columns(
        documents(spark, [(None, text) for text in texts])
    )
    expected = list(zip(texts, reference_scores(train_texts, texts, order, 5.0)))
    for broadcast_limit, expect_cogroup in (
        (model.filter_bytes, False),
        (model.filter_bytes - 1, True),
    ):
        scored = model.score(docs, max_broadcast_bytes=broadcast_limit)
        assert ("CoGroups" in get_physical_plan(scored)) == expect_cogroup
        assert_same_rows(scored.cache().select("text", "score"), expected)
        corpora.assert_other_columns_preserved(scored, "score")


def test_scoring_does_not_copy_filter(spark, monkeypatch):
    shard_count, shard_bytes = 256, 1 << 18
    bits = F.repeat(F.lit("\0"), shard_bytes).cast("binary").alias("bits")
    shards = spark.range(shard_count, numPartitions=32).select(
        F.col("id").alias("bucket"), bits
    )
    smoothing = bloom_lm.Smoothing(
        order=1, prior_weight=1.0, tokens=8.0, distinct_tokens=1
    )
    model = BloomLanguageModel(
        shards, shard_count, shard_count * shard_bytes, smoothing
    )
    # Run the task function in this process so that tracemalloc can trace its allocations.
    monkeypatch.setattr(
        bloom_lm, "extend", lambda _, __, compute, ___: compute(pa.array(["a b"]))
    )
    docs = documents(spark, [])
    tracemalloc.start()
    try:
        scored = model.score(docs)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored["score"] == pytest.approx([-3])
    assert peak_bytes < model.filter_bytes / 2


def zipf_texts(count: int) -> list[str]:
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 2001)]
    return [
        " ".join(map(str, rng.choices(range(2000), weights, k=200)))
        for _ in range(count)
    ]


def test_default_scores_approximate_reference_regardless_of_partition_count(
    spark, settings
):
    texts, runs = zipf_texts(300), []
    for partitions in (4, 5, 211):
        settings({"spark.sql.shuffle.partitions": str(partitions)})
        docs = documents(spark, enumerate(texts)).repartition(partitions % 7)
        model = BloomLanguageModel.train(docs.where("doc_id < 250"))
        runs.append([row.score for row in sorted(model.score(docs).collect())])
    assert runs[0] == runs[1] == runs[2]
    assert runs[0] == pytest.approx(
        reference_scores(texts[:250], texts, 3, 1000.0), rel=0.03
    )


@pytest.mark.parametrize(
    "texts", [["a b c"] * 1024, zipf_texts(50)], ids=["copies", "zipf"]
)
def test_unigram_probabilities_sum_to_one(spark, texts):
    model = BloomLanguageModel.train(documents(spark, enumerate(texts)), order=1)
    vocabulary = ["", "unseen", *{word for text in texts for word in text.split()}]
    scored = sorted(model.score(documents(spark, enumerate(vocabulary))).collect())
    end_prob, *joint_probs = (10**row.score for row in scored)
    assert end_prob + sum(joint_probs) / end_prob == pytest.approx(1, abs=0.001)


def test_shuffling_words_lowers_held_out_score(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(301)]
    model = BloomLanguageModel.train(documents(spark, enumerate(texts[1:])))
    shuffled = " ".join(rng.sample(texts[0].split(), 120))
    scored = model.score(documents(spark, enumerate([texts[0], shuffled])))
    (_, original_score), (_, shuffled_score) = collect_sorted(scored, "doc_id", "score")
    assert shuffled_score + 100 < original_score < 0


def test_unigram_baseline_uses_exact_counts(spark):
    rows = [(1, "a A b"), (2, None), (3, "a z"), (None, "b")]
    docs = corpora.with_colliding_columns(documents(spark, rows))
    scored = with_unigram_baseline(
        docs.withColumn("held_out", F.col("doc_id") == 3), "held_out"
    )
    # The training set has "a" twice, "b" twice and three end tokens: 7 tokens, 3 distinct.
    seen_logprob, end_logprob, unseen_logprob = (
        math.log10(count / 11) for count in (3, 4, 1)
    )
    expected = [
        (1, 4, 4, 7, 3 * seen_logprob + end_logprob),
        (2, 1, 1, 7, end_logprob),
        (3, 3, 2, 7, seen_logprob + unseen_logprob + end_logprob),
        (None, 2, 2, 7, seen_logprob + end_logprob),
    ]
    actual = scored.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(actual, expected)


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "a b")])
    model = BloomLanguageModel.train(empty_docs)
    for broadcast_limit in (0, -1):
        assert collect_sorted(model.score(docs, broadcast_limit), "score") == [(0.0,)]
    assert model.score(empty_docs).collect() == []
    assert BloomLanguageModel.train(docs).score(empty_docs, 0).collect() == []
    assert (
        with_unigram_baseline(
            empty_docs.withColumn("out", F.lit(False)), "out"
        ).collect()
        == []
    )
