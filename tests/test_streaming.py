"""Tests that streaming jobs resume after a restart without data loss or duplicates."""

import json
import random
from pathlib import Path

import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from civiclake.jobs import JOBS
from civiclake.streaming.arrivals import read_file_stream
from civiclake.streaming.cubes import PublishedCubes
from civiclake.streaming.reviews import compute_review_states
from civiclake.streaming.sinks import UpsertSink
from tests.statements import STATEMENTS
from tests.support import (
    arrow_table,
    assert_matches_sql,
    make_df,
    read_input,
    collect_sorted,
    write_inputs,
)

STREAMED_TABLES = {
    "stream_clean_registry": ["registry_updates"],
    "stream_current_authorities": ["registry_updates"],
    "stream_regional_activity": ["registry_updates"],
    "stream_quality_monitor": ["registry_updates"],
    "stream_review_queue": ["legal_provisions", "provision_reviews"],
    "stream_source_updates": ["download_manifests"],
    "stream_cube_ingest": ["cube_documents"],
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing that batch."""
    (commits_dir,) = output_dir.glob("*/*/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_running_review_queue_removes_provision_once_decided(spark, tmp_path):
    def write_batch(table: str, file_name: str, rows: list[dict]) -> None:
        (tmp_path / table).mkdir(exist_ok=True)
        parquet.write_table(arrow_table(table, rows), tmp_path / file_name)
        (tmp_path / file_name).rename(tmp_path / table / file_name)

    flagged_row = {"provision_text": "rinnovo", "retrieved_at": "1"}
    write_batch(
        "legal_provisions", "0", [flagged_row | {"provision_id": key} for key in "ab"]
    )
    write_batch("provision_reviews", "0", [{"provision_id": "a"}])
    queue = UpsertSink(
        spark, tmp_path / "queue", ["provision_id"], keep=F.col("waiting")
    )
    tables = STREAMED_TABLES["stream_review_queue"]
    streams = [read_file_stream(spark, tmp_path / table, table) for table in tables]
    query = queue.follow(compute_review_states(*streams))
    try:
        query.processAllAvailable()
        assert collect_sorted(queue.read(), "provision_id", "undecided_reviews") == [
            ("a", 1),
            ("b", 0),
        ]
        write_batch(
            "provision_reviews",
            "1",
            [{"provision_id": "a", "imposes_obligation": False}],
        )
        query.processAllAvailable()
        assert collect_sorted(queue.read(), "provision_id") == [("b",)]
    finally:
        query.stop()


def test_late_and_malformed_cubes_do_not_overwrite_published_data(spark, tmp_path):
    def make_cube(document_id: int, retrieved_at: str, values: list) -> tuple:
        dimensions = {"geo": {"category": {"index": ["IT", "FR"]}}}
        payload = {"id": ["geo"], "size": [2], "dimension": dimensions, "value": values}
        return (document_id, "set", retrieved_at, json.dumps(payload))

    cubes = PublishedCubes(spark, tmp_path)
    cubes.merge(make_df(spark, "cube_documents", [make_cube(1, "b", [1, 2])]), 0)
    cubes.merge(
        make_df(
            spark, "cube_documents", [make_cube(2, "a", [3]), (3, "set", "z", "{")]
        ),
        1,
    )
    assert collect_sorted(cubes.read(), "value") == [(1.0,), (2.0,)]
    assert collect_sorted(cubes.quarantine.read(), "payload", "error") == [
        ("{", "not_json_object")
    ]

    cubes.table.compact()
    cubes.merge(make_df(spark, "cube_documents", [make_cube(4, "c", [])]), 2)
    assert collect_sorted(cubes.summary()) == [("set", 4, 1, 4, 0, None)]
    assert spark.read.parquet(*cubes.table.receipts().inputFiles()).count() == 2


def test_single_file_source_allows_appends_but_rejects_deletes(spark, tmp_path):
    updates = [{"update_id": update_id} for update_id in range(12)]

    def run_job(rows: list[dict]) -> int:
        data_dir = write_inputs(tmp_path / "in", registry_updates=rows)
        return JOBS["stream_clean_registry"](
            spark, data_dir, tmp_path / "out", 1
        ).count()

    assert (run_job(updates[:6]), run_job(updates)) == (6, 12)
    with pytest.raises(ValueError, match="changed or removed"):
        run_job(updates[1:])


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_resumes_from_checkpoint_with_out_of_order_input(
    spark, tiny_dir, tmp_path, job
):
    lookups = {
        name: read_input(tiny_dir, name)
        for name in ("region_codes", "source_catalogue")
    }
    data_dir = write_inputs(tmp_path / "in", **lookups)
    output_dir = tmp_path / "out"

    def write_batch(index: int) -> None:
        for table in STREAMED_TABLES[job]:
            rows = read_input(tiny_dir, table)
            if table == "registry_updates":
                rows += rows[:20]
            random.Random(8).shuffle(rows)
            table_dir = Path(data_dir, f"{table}.parquet")
            table_dir.mkdir(exist_ok=True)
            parquet.write_table(
                arrow_table(table, rows[index::2]), table_dir / f"{index}.parquet"
            )

    write_batch(0)
    assert_matches_sql(
        JOBS[job](spark, data_dir, output_dir), data_dir, STATEMENTS[job]
    )
    delete_last_commit(output_dir)
    write_batch(1)
    assert_matches_sql(
        JOBS[job](spark, data_dir, output_dir), data_dir, STATEMENTS[job]
    )
