"""Tests for model quality on held-out rows and model behaviour on degenerate input."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators.legal import scoring
from civiclake.operators.registry import type_model, type_scores
from civiclake.plans import legal, registry
from civiclake.sources.tables import read_table
from tests.support import make_df, read_input, collect_sorted

AUTHORITY_SCHEMA = "entry_id long, authority_id string, authority_name_standardized string, authority_type string"


def test_type_model_halves_baseline_error_rate(spark, sample_dir, tmp_path):
    rows = registry.predict_authority_type(spark, sample_dir, tmp_path).collect()
    train_counts = Counter(row.authority_type for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    errors = sum(row.predicted_type != row.authority_type for row in test_rows)
    baseline_errors = sum(
        row.authority_type != train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert errors <= baseline_errors / 2
    assert {row.predicted_type for row in rows} <= set(train_counts)
    (report,) = collect_sorted(
        read_table(spark, tmp_path / "quality/authority_type_accuracy.parquet")
    )
    accuracies = (1 - errors / len(test_rows), 1 - baseline_errors / len(test_rows))
    assert report == pytest.approx((len(test_rows), *accuracies))


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        ("f", "LICEO ALFA", "school"),
        ("e", "COMUNE DI BETA", "town"),
        ("d", "", "town"),
    ]
    rows += [
        ("0", "LICEO GAMMA", "secret"),
        ("1", "LICEO GAMMA", None),
        ("c", "COMUNE 12", None),
    ]
    authorities_df = make_df(
        spark, AUTHORITY_SCHEMA, [(i, *row) for i, row in enumerate(rows)]
    )
    assert collect_sorted(
        type_model.predict_types(authorities_df), "entry_id", "split", "predicted_type"
    ) == [
        (0, "train", "school"),
        (1, "train", "town"),
        (3, "test", "school"),
        (4, "unlabelled", "school"),
        (5, "unlabelled", "town"),
    ]


def test_type_model_learns_high_cardinality_labels(spark):
    labels = ["".join(letters) for letters in itertools.product("ABCDEFGHI", repeat=3)][
        :600
    ]
    rows = [
        (0, last_digit, f"ENTE {label}", label)
        for label in labels
        for last_digit in "f0"
    ]
    predictions_df = type_model.predict_types(make_df(spark, AUTHORITY_SCHEMA, rows))
    assert collect_sorted(type_model.evaluate_type_predictions(predictions_df)) == [
        (600, 1.0, 1 / 600)
    ]


def test_common_words_do_not_cross_join_names_and_types(spark, monkeypatch):
    candidate_counts = []
    original_candidates = type_model._Model.candidates

    def spy_candidates(*args):
        candidate_counts.append((candidates_df := original_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(type_model._Model, "candidates", spy_candidates)
    labels = ["".join(letters) for letters in itertools.product("ABCDEFG", repeat=3)]
    rows = [(0, "f", f"ENTE DI {label}", label) for label in labels]
    predictions_df = type_model.predict_types(make_df(spark, AUTHORITY_SCHEMA, rows))
    assert predictions_df.where("predicted_type != authority_type").isEmpty()
    assert candidate_counts == [len(labels)]


def test_candidate_pruning_does_not_change_predictions(spark, tiny_dir):
    authorities_df = registry.load_authorities(spark, tiny_dir)
    pruned, unpruned = (
        collect_sorted(type_model.predict_types(authorities_df, limit))
        for limit in (4, 10**6)
    )
    assert pruned == unpruned


def random_authorities(count: int, kinds: int, length: int) -> list[tuple]:
    """Generate training rows with synthetic names whose words occur across many types."""
    rng = random.Random(0)
    vocabulary = [
        "".join(letters) for letters in itertools.product("ABCDEFG", repeat=3)
    ]
    names = (" ".join(rng.sample(vocabulary, length)) for _ in range(count))
    return [
        (i, "f", name, f"kind {rng.randrange(kinds)}") for i, name in enumerate(names)
    ]


def test_scratch_space_scales_with_names_not_candidate_types(spark, monkeypatch):
    scratch_sizes = []
    original_owning = storage._owning

    def record_disk_usage(saved_df, folder):
        scratch_sizes.append(storage.get_disk_usage(spark, folder)[1])
        return original_owning(saved_df, folder)

    monkeypatch.setattr(storage, "_owning", record_disk_usage)
    rows = random_authorities(600, kinds=40, length=60)
    assert type_model.predict_types(
        make_df(spark, AUTHORITY_SCHEMA, rows)
    ).count() == len(rows)
    assert sum(scratch_sizes) < 6 * sum(len(name) for _, _, name, _ in rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 20])
def test_predictions_match_reference_naive_bayes_for_any_broadcast_limit(
    spark, monkeypatch, broadcast_bytes
):
    rows = random_authorities(400, kinds=12, length=4)
    class_sizes = Counter(label for *_, label in rows)
    counts = Counter((word, label) for *_, name, label in rows for word in name.split())
    doc_freq = Counter(word for *_, name, _ in rows for word in name.split())

    def get_rank_key(name: str, label: str) -> tuple:
        score = math.log(class_sizes[label])
        for word in name.split():
            expected = doc_freq[word] * class_sizes[label] / len(rows)
            score += math.log(
                (counts[word, label] + expected / (1 + expected)) / class_sizes[label]
            )
        return (
            any(counts[word, label] for word in name.split()),
            round(score, 9),
            class_sizes[label],
            label,
        )

    monkeypatch.setattr(type_model, "MAX_BROADCAST_BYTES", broadcast_bytes)
    predictions_df = type_model.predict_types(
        make_df(spark, AUTHORITY_SCHEMA, rows), narrow_types=2
    )
    expected = {
        i: max(get_rank_key(name, label) for label in class_sizes)[-1]
        for i, _, name, _ in rows
    }
    assert (
        dict(collect_sorted(predictions_df, "entry_id", "predicted_type")) == expected
    )


def test_scoring_prunes_types_and_bounds_block_size(monkeypatch):
    block_sizes = []
    original_scores = type_scores.WordCounts.scores
    num_types = 10_000

    def spy_scores(self, words, starts, types):
        block_sizes.append(len(words) * types.shape[1])
        return original_scores(self, words, starts, types)

    monkeypatch.setattr(type_scores.WordCounts, "scores", spy_scores)
    entries = [
        {"position": i + 1, "type_rows": 1, "count": 1} for i in range(num_types)
    ]
    arrow_type = pa.list_(pa.struct([(field, pa.int64()) for field in entries[0]]))
    counts = type_scores.WordCounts(
        pa.array([entries, *([entry] for entry in entries)], arrow_type), num_types, 1
    )
    unique_words = np.arange(1, num_types + 1)
    words = np.column_stack([np.zeros_like(unique_words), unique_words]).ravel()
    assert (
        counts.likeliest(np.arange(num_types).repeat(2), words, 32) == unique_words
    ).all()
    assert (
        max(block_sizes) <= type_scores.MAX_CELLS
        and sum(block_sizes) < len(words) * num_types / 10
    )


def test_predicts_minority_class_in_large_registry(spark):
    is_rare = F.col("id") < 30
    place = F.translate(
        (F.col("id") % 20_000).cast("string"), "0123456789", "ABCDEFGHIJ"
    )
    authorities_df = spark.range(100_000).select(
        F.col("id").alias("entry_id"),
        F.hex("id").alias("authority_id"),
        F.concat(
            F.when(is_rare, "MINISTERO DI S").otherwise("COMUNE DI S"), place
        ).alias("authority_name_standardized"),
        F.when(is_rare, "ministry").otherwise("town").alias("authority_type"),
    )
    assert (
        type_model.predict_types(authorities_df)
        .where("predicted_type != authority_type")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows, answers",
    [
        ([(1, "0", "LICEO", "school")], {None}),
        ([(1, "f", "LICEO", "school"), (2, "e", "ALTRO", None)], {"school"}),
        ([(1, "f", "1", "a"), (2, "e", "2", "b"), (3, "d", "3", "b")], {"b"}),
    ],
)
def test_type_model_handles_insufficient_training_data(spark, rows, answers):
    predictions_df = type_model.predict_types(make_df(spark, AUTHORITY_SCHEMA, rows))
    assert {row.predicted_type for row in predictions_df.collect()} == answers


def test_scores_rank_held_out_provisions_better_than_review_flags(
    spark, sample_dir, tmp_path
):
    rows = legal.score_provisions_for_review(spark, sample_dir, tmp_path).collect()
    provisions = sorted(
        read_input(sample_dir, "legal_provisions"), key=lambda r: r["retrieved_at"]
    )
    texts = {row["provision_id"]: row["provision_text"] for row in provisions}
    assert sorted(row.provision_id for row in rows) == sorted(texts)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(texts[row.provision_id], row.score) for row in rows}) == len(
        set(texts.values())
    )

    positives, negatives = (
        [row.score for row in rows if row.split == "test" and row.label == label]
        for label in (True, False)
    )
    auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    report_df = read_table(spark, tmp_path / "quality/provision_score_quality.parquet")
    reported_auc = dict(collect_sorted(report_df, "ranking", "roc_area"))
    assert reported_auc["score"] == pytest.approx(auc)
    assert auc > 0.8 and auc > reported_auc["candidate_for_review"]


def test_scoring_uses_latest_verdict_and_handles_single_class(spark):
    provisions = [{"provision_id": name, "retrieved_at": "1"} for name in ("a", "b")]
    verdicts = [(1, 2, False), (2, 2, True), (3, 1, False), (4, 3, None)]
    reviews = [
        (i, "a", datetime(2026, 1, day), verdict) for i, day, verdict in verdicts
    ]
    scored_df = scoring.score_provisions(
        make_df(spark, "legal_provisions", provisions),
        make_df(spark, "provision_reviews", reviews),
    )
    assert collect_sorted(scored_df, "provision_id", "split", "label", "score") == [
        ("a", "train", True, 1.0),
        ("b", "unlabelled", None, 1.0),
    ]
