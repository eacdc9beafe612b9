"""Streaming jobs that process all available input in micro-batches and return the output table.

Rerunning a job with the same `output_dir` resumes from its checkpoint. To run continuously, pass
`arrivals.read_file_stream` output to the same transformation and call `follow` on the sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources.lake import Lake
from civiclake.sources.tables import load_input
from civiclake.streaming import registry
from civiclake.streaming.arrivals import replay_input
from civiclake.streaming.cubes import PublishedCubes
from civiclake.streaming.downloads import summarize_source_updates
from civiclake.streaming.reviews import compute_review_states
from civiclake.streaming.sinks import AppendSink, UpsertSink

BATCHES = 3


def stream_clean_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Clean registry updates as they arrive, and append each exactly once."""
    folder = Lake(spark, output_dir).folder("clean", "registry_updates")
    updates = replay_input(spark, data_dir, "registry_updates", folder, batches)
    return AppendSink(spark, folder).catch_up(registry.clean_updates(updates))


def stream_current_authorities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the latest state of each updated authority, handling out-of-order updates."""
    folder = Lake(spark, output_dir).folder("clean", "updated_authorities")
    updates = replay_input(spark, data_dir, "registry_updates", folder, batches)
    sink = UpsertSink(spark, folder, ["authority_code"])
    return sink.catch_up(registry.get_current_authorities(updates))


def stream_regional_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track updated authority counts and their contact coverage by week and region."""
    folder = Lake(spark, output_dir).folder("processed", "regional_activity")
    updates = replay_input(spark, data_dir, "registry_updates", folder, batches)
    activity = registry.compute_weekly_activity(
        updates, load_input(spark, data_dir, "region_codes")
    )
    return UpsertSink(spark, folder, ["week_start", "region_code"]).catch_up(activity)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Flag nightly downloads with too many missing values in a key field as updates arrive."""
    folder = Lake(spark, output_dir).folder("quality", "nightly_checks")
    updates = replay_input(spark, data_dir, "registry_updates", folder, batches)
    sink = UpsertSink(spark, folder, ["download_day", "check_name"])
    return sink.catch_up(registry.compute_nightly_quality(updates))


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the queue of flagged provisions awaiting review as provisions and reviews arrive."""
    folder = Lake(spark, output_dir).folder("processed", "review_queue")
    provisions = replay_input(spark, data_dir, "legal_provisions", folder, batches)
    reviews = replay_input(spark, data_dir, "provision_reviews", folder, batches)
    sink = UpsertSink(spark, folder, ["provision_id"], keep=F.col("waiting"))
    return sink.catch_up(compute_review_states(provisions, reviews)).drop("waiting")


def stream_source_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each source's last successful update as manifests arrive."""
    folder = Lake(spark, output_dir).folder("processed", "source_updates")
    manifests = replay_input(spark, data_dir, "download_manifests", folder, batches)
    updates = summarize_source_updates(
        manifests, load_input(spark, data_dir, "source_catalogue")
    )
    return UpsertSink(spark, folder, ["source_id"]).catch_up(updates)


def stream_cube_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Publish each dataset's latest valid cube as responses arrive, and return a summary."""
    folder = Lake(spark, output_dir).folder("clean", "current_cubes")
    sink = PublishedCubes(spark, folder)
    sink.catch_up(replay_input(spark, data_dir, "cube_documents", folder, batches))
    return sink.summary()
