"""Publish each dataset's latest valid cube as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from civiclake.operators.cubes import decoding, releases
from civiclake.sources import jsonstat
from civiclake.sources.merge_table import MergeTable
from civiclake.storage import join_path, release, stage
from civiclake.streaming.sinks import Sink


def _aggregate_by_dataset(tallies: DataFrame) -> DataFrame:
    """Return each dataset's total counts, `current` release and latest batch ID."""
    return tallies.groupBy("dataset_code").agg(
        *(F.sum(name).alias(name) for name in ("document_count", "invalid_count")),
        *(F.max(name).alias(name) for name in ("current", "batch_id")),
    )


class PublishedCubes(Sink):
    """Sink that stores each dataset's current observations and quarantines invalid responses.

    Each batch commits its observations with one summary row per dataset, and these rows determine
    which release readers see. A batch therefore processes only its own datasets and never rereads
    earlier documents. Invalid or stale responses are counted but not decoded into observations.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def filter_current_releases(rows: DataFrame) -> DataFrame:
            current_ids = self.table.receipts().select("current.document_id")
            return rows.join(current_ids, "document_id", "left_semi")

        path = join_path(self.folder, "table")
        self.table = MergeTable(
            spark, path, filter_current_releases, combine_receipts=_aggregate_by_dataset
        )
        self.quarantine = MergeTable(
            spark,
            join_path(self.folder, "quarantine"),
            lambda rows: rows.dropDuplicates(["document_id"]),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge)

    def merge(self, documents: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch of documents. Batch IDs must increase monotonically."""
        inspected = stage(jsonstat.inspect_documents(documents), self.spark)
        is_valid = F.col("error").isNull()
        self.quarantine.merge(
            inspected.where(~is_valid).select(*documents.columns, "error")
        )

        batch_stats = new_releases = _aggregate_by_dataset(
            inspected.select(
                "dataset_code",
                F.lit(1).alias("document_count"),
                (~is_valid).cast("int").alias("invalid_count"),
                F.when(is_valid, F.struct(*releases.RELEASE_ORDER)).alias("current"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        if (committed_stats := self.table.receipts()) is not None:
            matched_stats = committed_stats.join(
                batch_stats, "dataset_code", "left_semi"
            )
            previous_stats = matched_stats.select(
                "dataset_code", F.struct("*").alias("before")
            )
            pending_stats = batch_stats.join(
                previous_stats, "dataset_code", "left"
            ).where("before IS NULL OR before.batch_id < batch_id")
            batch_stats = pending_stats.drop("before")
            new_releases = pending_stats.where(
                "before.current IS NULL OR before.current < current"
            )
        latest_documents = inspected.join(
            new_releases.select("current.document_id"), "document_id", "left_semi"
        )
        self.table.merge(decoding.observations(latest_documents), batch_stats)
        release(inspected)

    def read(self) -> DataFrame:
        return self.table.read()

    def summary(self) -> DataFrame:
        """Return each dataset's document counts, current document ID and observation totals."""
        document_stats = self.table.receipts().select(
            *("dataset_code", "document_count", "invalid_count"),
            F.col("current.document_id").alias("current_document_id"),
        )
        observation_stats = (
            self.read()
            .groupBy("dataset_code")
            .agg(
                F.count("*").alias("observation_count"),
                F.sum("value").alias("value_sum"),
            )
        )
        return document_stats.join(observation_stats, "dataset_code", "left").fillna(
            {"observation_count": 0}
        )
