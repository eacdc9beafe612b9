"""From raw documents to a tokenised training mix, in five stages.

    python corpus_pipeline.py DATA OUT.parquet

Each stage reads the full output of the previous one. All but the last preserve the documents
schema, including any extra columns. Every stage returns an empty table for empty input and
processes whole texts of any length. Extra columns are preserved even if their names collide with
an operator's internal columns; only `text` and `n_chars` are ever overwritten.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import bpe
from civiclake.llm.cascade import Cascade
from civiclake.llm.corpus import with_positional_names
from civiclake.llm.debruijn import remove_repeated_spans
from civiclake.llm.exchange import stage_and_release_shuffle
from civiclake.llm.fair_mixing import Mix, cyclic_weights
from civiclake.llm.jaccard_join import drop_near_duplicates
from civiclake.llm.jobs import SOURCE_WEIGHTS, load_vocabulary
from civiclake.session import build_session
from civiclake.sources.tables import load_input, write_table
from civiclake.storage import release, run_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts fail the minimum word count."""
    return Cascade.calibrate(docs).keep(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null-id rows are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word span and recompute `n_chars`.

    A document is kept even if all its words are removed. Rows with a null text or id pass through
    unchanged, and rows that share an id are collapsed into one.
    """
    renamed = with_positional_names(docs, "doc_id", "text")
    deduplicated = (
        remove_repeated_spans(renamed).select(renamed.columns).toDF(*docs.columns)
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight, sampling each document zero, one or two times.

    A null source is treated as a separate source. Texts without words are never sampled.
    """
    return Mix.plan(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and check that they decode back to the original.

    Null texts are treated as empty, and duplicate rows are preserved.
    """
    texts = docs.select("doc_id", "source", "text")
    return bpe.encode(texts, load_vocabulary(), round_trip=True).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip_ok"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder.

    Intermediate results are written as Parquet to the shared checkpoint folder and read back, so
    losing an executor recomputes at most the current stage. Only the last intermediate table is
    left in that folder.
    """
    docs = load_input(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in cleaning_stages:
        stage_input = docs
        docs = run_with_cleanup(
            lambda: stage_and_release_shuffle(stage_fn(spark, stage_input, sf_dir))
        )
        release(stage_input)
    return final_stage_fn(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a .parquet path for the tokenised mix")
    options = parser.parse_args()
    write_table(run(build_session(), options.data_dir), options.output)
