"""Validate the jobs on sample tables against reference SQL, labels and held-out text."""

import re
import shutil
from itertools import groupby
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from civiclake.llm import jobs, jobs_sql
from civiclake.sources.tables import load_input
from tests.support import assert_matches_sql, collect_sorted


def test_quality_verdicts_match_sql_and_labels(spark, sample_dir):
    verdicts = jobs.quality_verdicts(spark, sample_dir).cache()
    assert_matches_sql(verdicts.drop("kept"), sample_dir, jobs_sql.TEXT_MEASURES)
    assert verdicts.where("base_failed AND kept").isEmpty()
    labels = load_input(spark, sample_dir, "labels")
    labelled = verdicts.where("NOT base_failed").join(labels, "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_repeated_passages_match_sql(spark, tiny_dir):
    query = jobs_sql.WORDS_OUTSIDE_REPEATED_PASSAGES
    assert_matches_sql(jobs.repeated_passages(spark, tiny_dir), tiny_dir, query)


def test_near_duplicate_groups_match_sql(spark, sample_dir):
    groups = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_quality_scores_are_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    labels = load_input(spark, sample_dir, "labels")
    flipped = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copy(Path(sample_dir, "documents.parquet"), tmp_path)
    scores = (
        jobs.quality_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recall = dict(scores.groupBy("quality").agg(F.avg(is_correct)).collect())
    assert recall[1] > 0.98 and recall[0] > 0.9


def test_language_model_beats_baseline_on_held_out_text(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).where("held_out")
    model_score, baseline_score = scores.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert baseline_score < model_score < 0


def test_source_totals_are_within_max_document_size_of_targets(spark, sample_dir):
    report = jobs.source_mix(spark, sample_dir).cache()
    max_doc_size = report.agg(F.max("size")).first()[0]
    source_totals = collect_sorted(report.groupBy("source", "target").sum("taken"))
    assert all(
        abs(total - target) <= max_doc_size for _, target, total in source_totals
    )


def test_tokenization_round_trips_every_text(spark, tiny_dir):
    docs = load_input(spark, tiny_dir, "documents").select(
        "doc_id", F.sha2("text", 256)
    )
    assert collect_sorted(
        jobs.token_digests(spark, tiny_dir), "doc_id", "decoded_sha256"
    ) == collect_sorted(docs)


def test_url_verdicts_have_one_row_per_page(spark, sample_dir):
    verdicts = jobs.url_verdicts(spark, sample_dir).cache()
    assert collect_sorted(verdicts, "page_id") == collect_sorted(
        load_input(spark, sample_dir, "pages"), "page_id"
    )
    assert dict(collect_sorted(verdicts.dropna(), "rule", "verdict")) == jobs.URL_RULES


def test_benchmark_overlap_matches_sql(spark, sample_dir):
    overlap = jobs.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap, sample_dir, jobs_sql.BENCHMARK_OVERLAP)
    assert not overlap.where("contaminated").isEmpty()


def test_exact_duplicates_share_one_fingerprint_class(spark, tiny_dir):
    classes = jobs.fingerprint_classes(spark, tiny_dir).where("n_signatures > 0")
    by_text = classes.join(load_input(spark, tiny_dir, "documents"), "doc_id").groupBy(
        "text"
    )
    groups = by_text.agg(
        F.count("*").alias("copies"), F.count_distinct("class_id").alias("kinds")
    )
    assert set(collect_sorted(groups.where("copies > 1"), "kinds")) == {(1,)}


def test_distinct_whitened_embeddings_have_identity_covariance(spark, tiny_dir):
    whitened = jobs.whitened_embeddings(spark, tiny_dir, components=5).dropna()
    rows = whitened.join(load_input(spark, tiny_dir, "embeddings"), "vec_id").collect()
    distinct = np.array(
        list({tuple(row.embedding): row.whitened for row in rows}.values())
    )
    np.testing.assert_allclose(np.cov(distinct.T, bias=True), np.eye(5), atol=1e-9)


def test_roles_alternate_in_repaired_conversations(spark, tiny_dir):
    turns = (
        jobs.repaired_conversations(spark, tiny_dir)
        .orderBy("conv_id", "position")
        .collect()
    )
    role_sequences = {
        "".join(turn.role[0] for turn in group)
        for _, group in groupby(turns, lambda turn: turn[0])
    }
    assert role_sequences and all(
        re.fullmatch("s?(ua)+", sequence) for sequence in role_sequences
    )
