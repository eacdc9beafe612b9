"""Streaming table sinks. Each stores its data and its checkpoint under one folder."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civiclake.operators.common.skew import latest_per_key
from civiclake.session import is_local
from civiclake.sources.merge_table import MergeTable
from civiclake.storage import join_path


@contextmanager
def _limit_local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions at the core count in local mode.

    A streaming query takes its state store partition count from this setting when it starts, and
    every micro-batch then writes files for each partition.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = int(spark.conf.get(conf_key))
    if is_local(spark):
        spark.conf.set(
            conf_key, min(original_partitions, spark.sparkContext.defaultParallelism)
        )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_partitions)


class Sink(ABC):
    """Base class for sinks that write a stream to a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Micro-batch writes must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def follow(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, with an optional trigger like `processingTime="5 minutes"`."""
        writer = (
            self._writer(stream).trigger(**trigger) if trigger else self._writer(stream)
        )
        with _limit_local_state_partitions(self.spark):
            return writer.start(checkpointLocation=join_path(self.folder, "checkpoint"))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the table."""
        self.follow(stream, availableNow=True).awaitTermination()
        return self.read()


class AppendSink(Sink):
    """Sink that appends each row of the stream to a Parquet table exactly once."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", join_path(self.folder, "table")
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, "table"))


class UpsertSink(Sink):
    """Sink that upserts a streaming aggregate into a table with one row per key.

    Each micro-batch writes only changed keys. Keys whose latest row fails the `keep` predicate are
    deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        keep: Column | None = None,
    ):
        super().__init__(spark, folder)

        def get_latest_records(df: DataFrame) -> DataFrame:
            latest = latest_per_key(df, keys, ["batch_id"])
            return latest if keep is None else latest.where(keep)

        self.table = MergeTable(
            spark, join_path(self.folder, "table"), get_latest_records
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(
                batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )

        return stream.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")
