"""Tests for table reads, writes and merges."""

import itertools

import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.sources.lake import PARQUET_AND_CSV, Dataset, Lake
from civiclake.sources.merge_table import MergeTable
from civiclake.sources.tables import split_by_id_range, read_table, write_table
from tests.support import make_df, sort_rows, collect_sorted


@pytest.mark.parametrize("extension", ["parquet", "CSV", "Json"])
def test_special_characters_round_trip_in_all_formats(spark, tmp_path, extension):
    tokens = [
        "",
        " ",
        "\t",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "#",
        "007",
        "e\u0300😀",
        "NULL",
        "\ufeff",
    ]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    df = make_df(spark, "first string, id long, last string", rows)
    path = tmp_path / f"table.{extension}"
    write_table(df.limit(5), path)
    write_table(df, path)
    if extension == "CSV":
        rows = [(text or None, row_id, text or None) for text, row_id, _ in rows]
    assert collect_sorted(read_table(spark, path, df.schema)) == sort_rows(rows)


def test_rows_are_sorted_across_part_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).select(
        F.nullif(F.col("id") * 37 % 500, F.lit(0)).alias("key")
    )
    write_table(df, tmp_path / "t.parquet", order=["absent", "key"])
    part_files = sorted((tmp_path / "t.parquet").glob("part-*"))
    assert len(part_files) > 1
    assert parquet.read_table(part_files)["key"].to_pylist() == [*range(1, 500), None]


def test_formats_share_row_order_and_single_checkpoint(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    calls, real_checkpoint = [], storage.checkpoint
    monkeypatch.setattr(
        storage, "checkpoint", lambda df: calls.append(1) or real_checkpoint(df)
    )
    input_df = spark.range(500).withColumn("key", F.col("id") * 37 % 100)
    Lake(spark, tmp_path).publish(
        Dataset("t", "clean", PARQUET_AND_CSV, ("key",)), input_df
    )
    parquet_table = parquet.read_table(sorted(tmp_path.glob("clean/t.parquet/part-*")))
    csv_contents = [
        file.read_text() for file in sorted(tmp_path.glob("clean/t.csv/part-*"))
    ]
    assert parquet_table["key"].to_pylist() == sorted([*range(100)] * 5)
    csv_lines = [line for content in csv_contents for line in content.split()[1:]]
    assert csv_lines == [
        "{id},{key}".format(**row) for row in parquet_table.to_pylist()
    ]
    assert len(calls) == 1 < len(csv_contents)


def test_json_is_written_with_nulls_and_read_as_lines_or_arrays(spark, tmp_path):
    write_table(
        make_df(spark, "a string, b long", [(None, 1)]).coalesce(1), tmp_path / "t.json"
    )
    assert (
        next((tmp_path / "t.json").glob("part-*")).read_text() == '{"a":null,"b":1}\n'
    )
    (tmp_path / "array.json").write_text('\n [\n {"b": 1},\n {"b": 2}\n]')
    assert collect_sorted(read_table(spark, tmp_path / "array.json")) == [(1,), (2,)]


def test_csv_columns_are_strings_unless_schema_is_inferred(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("code,note\n007,NA\n")
    assert collect_sorted(read_table(spark, path)) == [("007", "NA")]
    assert collect_sorted(
        read_table(spark, path, null_tokens=["NA"], inferSchema=True)
    ) == [(7, None)]


def test_rejects_unsupported_formats_missing_inputs_and_non_table_directories(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="Unsupported table format"):
        write_table(spark.range(1), tmp_path / "t.txt")
    with pytest.raises(FileNotFoundError, match="No table at"):
        read_table(spark, tmp_path / "t.csv")
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), tmp_path / "t.csv")
    assert (tmp_path / "t.csv/notes.txt").exists()


def test_staging_writes_to_configured_checkpoint_directory(spark):
    (file,) = storage.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_deletes_only_temporary_data(spark, tmp_path):
    def list_temp_dirs() -> set[str]:
        return set(
            storage.list_child_names(spark, storage.get_checkpoint_folder(spark))
        )

    write_table(spark.range(3), tmp_path / "t.parquet")
    source_df = read_table(spark, tmp_path / "t.parquet")
    initial_dirs = list_temp_dirs()
    temp_dfs = storage.stage(source_df), storage.checkpoint(source_df)
    assert len(list_temp_dirs() - initial_dirs) == 2
    storage.release(source_df, *temp_dfs)
    assert not list_temp_dirs() - initial_dirs and source_df.count() == 3
    result_df = storage.run_with_cleanup(
        lambda: storage.stage(storage.checkpoint(source_df))
    )
    assert len(list_temp_dirs() - initial_dirs) == 1 and result_df.count() == 3


@pytest.mark.parametrize("ids", [[], [5], [-3, 0, 0, 1, 2**63 - 1]])
def test_id_range_splits_contain_each_row_exactly_once(spark, ids):
    splits = split_by_id_range(make_df(spark, "id long", zip(ids)), "id", 3)
    assert [row.id for split_df in splits for row in split_df.collect()] == ids


@pytest.fixture
def totals(spark, tmp_path) -> MergeTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return MergeTable(spark, tmp_path, sum_by_key, compact_after=2)


def test_merges_preserve_totals_and_receipts_across_compactions(spark, totals):
    assert not totals.exists() and totals.receipts() is None
    for i in range(4):
        changes_df = make_df(
            spark, "key string, amount long", [("all", 1), (str(i % 2), 10)]
        )
        totals.merge(changes_df, spark.range(i, i + 1))
    assert collect_sorted(totals.read()) == [("0", 20), ("1", 20), ("all", 4)]
    assert collect_sorted(totals.receipts()) == [(0,), (1,), (2,), (3,)]
    assert len(totals.superseded()) == 3
    active_files = totals.read().inputFiles()
    assert not any(
        folder in file for folder in totals.superseded() for file in active_files
    )


def test_small_deltas_are_compacted_without_rewriting_large_snapshot(spark, totals):
    totals.merge(spark.range(20_000).selectExpr("string(id) AS key", "id AS amount"))
    totals.compact()
    snapshot_files = set(totals.read().inputFiles())
    for i in range(4):
        totals.merge(
            make_df(spark, "key string, amount long", [("0", 1)]), spark.range(i)
        )
    assert snapshot_files < set(totals.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in totals.read().inputFiles()}) == 2
    assert (
        collect_sorted(totals.read().where("key = '0'")) == [("0", 4)]
        and totals.receipts().count() == 6
    )
    totals.compact()
    assert all("snapshot" in file for file in totals.read().inputFiles())


def test_failed_merge_preserves_existing_table_and_can_be_retried(spark, totals):
    changes_df = make_df(spark, "key string, amount long", [("a", 1)])
    totals.merge(changes_df)
    with pytest.raises(Exception, match="stopped"):
        totals.merge(
            changes_df, spark.range(1).select(F.raise_error("stopped").cast("long"))
        )
    assert collect_sorted(totals.read()) == [("a", 1)]
    totals.merge(changes_df)
    assert collect_sorted(totals.read()) == [("a", 2)]
