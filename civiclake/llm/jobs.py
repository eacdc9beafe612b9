"""Jobs that each apply one operator to a table in a data directory and return per-row results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import bpe
from civiclake.llm.bloom_lm import BloomLanguageModel, with_unigram_baseline
from civiclake.llm.cascade import Cascade
from civiclake.llm.conversation_repair import Repair
from civiclake.llm.corpus import split_words
from civiclake.llm.debruijn import remove_repeated_spans
from civiclake.llm.decontamination import BenchmarkIndex
from civiclake.llm.exchange import stage_and_release_shuffle
from civiclake.llm.fair_mixing import Mix, cyclic_weights
from civiclake.llm.html_text import visible_text_column
from civiclake.llm.jaccard_join import jaccard_components
from civiclake.llm.quality_rules import FORM_RULES, fails_base_rules, text_measures
from civiclake.llm.spotsigs import SpotSigs
from civiclake.llm.subword_classifier import SubwordClassifier
from civiclake.llm.url_templates import TemplateFilter
from civiclake.llm.whitening import Whitening, deduplicate_vectors
from civiclake.sources.tables import load_input

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the standard vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_input(spark, data_dir, "documents").select("doc_id", "text")


def _load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_input(spark, data_dir, "labels", spread=False)
    return labels.select("doc_id", F.col("quality").alias("label"))


def _in_fold(num_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Test fold membership by CRC32, which other tools can reproduce. Null IDs are in no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rule cascade."""
    docs = _texts(spark, data_dir)
    cascade = Cascade.calibrate(docs, FORM_RULES)
    return (
        docs.select("*", F.inline(F.array(text_measures("text"))))
        .withColumn(
            "base_failed", fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
        )
        .withColumn("kept", ~F.col("base_failed") & cascade.rejected_by().isNull())
        .drop("text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and cleaned-text hash."""
    text_digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias(
        "kept_sha256"
    )
    cleaned_docs = remove_repeated_spans(_texts(spark, data_dir))
    return cleaned_docs.select("doc_id", "n_words", "n_removed", text_digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size."""
    docs = load_input(spark, data_dir, "documents")
    return Mix.plan(docs, cyclic_weights(SOURCE_WEIGHTS)).report()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded_docs = bpe.encode(
        _texts(spark, data_dir), load_vocabulary(tokenizer_dir), round_trip=True
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded_docs.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, then score each document."""
    docs = _texts(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = SubwordClassifier.train(
        docs, _load_quality_labels(spark, data_dir).where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a language model trained on 6/7 of the corpus and a unigram baseline."""
    docs = _texts(spark, data_dir).withColumn("held_out", _in_fold(7, 2))
    model = BloomLanguageModel.train(docs.where("NOT held_out"))
    # Join on a struct of ID and text hash so that null and duplicate IDs get the correct score.
    join_key = F.struct("doc_id", F.xxhash64("text")).alias("document")
    # Stage the baseline first to free its shuffle files before the Bloom filter goes to executors.
    baseline = stage_and_release_shuffle(
        with_unigram_baseline(docs, "held_out").select("*", join_key).drop("text")
    )
    scores = model.score(docs).groupBy(join_key).agg(F.max("score").alias("score"))
    return baseline.join(stage_and_release_shuffle(scores), "document").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return jaccard_components(_texts(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the page quality of its URL template.

    `is_bad` is predicted from a page's visible text by a quality classifier trained on the
    labelled documents. Labels for a fifth of the pages are `held_out` when fitting the tree.
    """
    model = SubwordClassifier.train(
        _texts(spark, data_dir), _load_quality_labels(spark, data_dir)
    )
    pages = load_input(spark, data_dir, "pages").withColumn(
        "text", visible_text_column("html")
    )
    is_bad = F.when(F.col("html").isNotNull(), F.col("score") < 0.5).alias("is_bad")
    held_out = _in_fold(5, 0, "page_id").alias("held_out")
    labelled_pages = stage_and_release_shuffle(
        model.score(pages).select("page_id", "url", is_bad, held_out)
    )
    classified_pages = TemplateFilter().decide(
        labelled_pages, F.expr("if(held_out, NULL, is_bad)"), URL_RULES
    )
    return classified_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "purity",
        "is_bad",
        "held_out",
    )


def url_filter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the template filter's precision and recall on held-out pages that match no rule."""
    test_pages = url_verdicts(spark, data_dir).where(
        "held_out AND rule IS NULL AND is_bad IS NOT NULL"
    )
    is_blocked = F.col("verdict") == "block"
    is_bad = F.col("is_bad")
    return test_pages.agg(
        F.count("*").alias("pages"),
        F.count_if(is_bad).alias("bad_pages"),
        F.count_if(is_blocked).alias("blocked_pages"),
        F.try_divide(F.count_if(is_blocked & is_bad), F.count_if(is_blocked)).alias(
            "precision"
        ),
        F.try_divide(F.count_if(is_blocked & is_bad), F.count_if(is_bad)).alias(
            "recall"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    index = BenchmarkIndex.build(load_input(spark, data_dir, "benchmark"))
    return index.mark(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each benchmark item's n-grams found in the corpus and the documents containing them."""
    index = BenchmarkIndex.build(load_input(spark, data_dir, "benchmark"))
    return index.leaked_items(_texts(spark, data_dir))


def decontaminated_passages(
    spark: SparkSession, data_dir: str, margin_words: int = 0, min_words: int = 20
) -> DataFrame:
    """Remove all benchmark text from the documents and return one row per remaining passage."""
    index = BenchmarkIndex.build(load_input(spark, data_dir, "benchmark"))
    return index.clean_passages(
        load_input(spark, data_dir, "documents"), margin_words, min_words
    )


def fingerprint_classes(
    spark: SparkSession, data_dir: str, percent: int = 75
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using spot signatures."""
    return SpotSigs().near_duplicates(_texts(spark, data_dir), percent)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Fit whitening on deduplicated vectors and return each embedding's leading components."""
    embeddings = load_input(spark, data_dir, "embeddings")
    model = Whitening.fit(
        stage_and_release_shuffle(deduplicate_vectors(embeddings)),
        max_components=components,
    )
    return model.apply(embeddings).select("vec_id", "whitened")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make roles alternate."""
    return Repair.of(load_input(spark, data_dir, "conversations", spread=False)).turns()
