"""Read input tables as Parquet file streams."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civiclake import storage
from civiclake.schemas import INPUT_SCHEMAS
from civiclake.sources.tables import input_path, read_table, estimate_cleaning_tasks

MAX_FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


def _append_replay_files(
    spark: SparkSession, file: str, folder: str, num_files: int
) -> None:
    """Append the rows of `file` that are not yet in `folder`, split across `num_files` files.

    A marker named after the file's size and mtime skips the comparison if the file is unchanged.
    """
    marker = storage.join_path(
        folder, "_copied-{}-{}".format(*storage.get_size_and_mtime(spark, file))
    )
    if storage.exists(spark, marker):
        return
    rows = read_table(spark, file)
    if any(
        name.startswith("part-") for name in storage.list_child_names(spark, folder)
    ):
        existing_rows = read_table(spark, folder, rows.schema)
        if existing_rows.exceptAll(rows).count():
            raise ValueError(
                f"Rows of {file} were changed or removed after they had been streamed;"
                " start again with a new output folder"
            )
        rows = rows.exceptAll(existing_rows)
    rows.repartition(num_files).write.mode("append").parquet(folder)
    storage.touch(spark, marker)


def replay_input(
    spark: SparkSession, data_dir: str, table: str, work_dir: str, num_batches: int
) -> DataFrame:
    """Replay a stored input table as micro-batches to backfill a streaming job.

    A folder is streamed in place, so files added later are picked up by the next run. A single-file
    table is first split into several files under `work_dir`. Rows added to it later are picked up
    by the next run; removed rows raise an error, because a stream cannot retract them.
    """
    folder = input_path(data_dir, table)
    num_files, size = storage.get_disk_usage(spark, folder)
    if storage.is_file(spark, folder):
        source_file = folder
        folder = input_path(storage.join_path(work_dir, "arrivals"), table)
        num_files = num_batches * estimate_cleaning_tasks(spark, size // num_batches)
        _append_replay_files(spark, source_file, folder, num_files)
    return read_file_stream(
        spark, folder, table, min(MAX_FILES_PER_BATCH, max(1, num_files // num_batches))
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how late or how often duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to its key's partition, so each task
    first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [pa.arange(0, len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
