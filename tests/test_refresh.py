"""End-to-end tests for the full refresh and the CLI."""

import pyarrow.parquet as parquet
import pytest

from civiclake import cli, schemas
from civiclake.jobs import JOBS
from civiclake.plans import (
    cubes_sql,
    indicators_sql,
    quality,
    quality_sql,
    registry_sql,
    territories_sql,
)
from civiclake.plans.refresh import full_refresh
from civiclake.sources.lake import AUTHORITIES, INDICATORS, LEGAL_ACTS, Lake
from civiclake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    read_input,
    run_sql,
    collect_sorted,
    write_inputs,
)


def test_refresh_writes_all_layers_and_recovers_from_interruption(
    spark, tiny_dir, tmp_path
):
    counts = collect_sorted(full_refresh(spark, tiny_dir, tmp_path))
    lake = Lake(spark, tmp_path)
    assert_matches_sql(lake.read(INDICATORS), tiny_dir, indicators_sql.ALL_INDICATORS)
    assert_matches_sql(
        quality.failing_checks(spark, "not read", tmp_path),
        tiny_dir,
        quality_sql.FAILING_CHECKS,
    )
    for chart, query in (
        ("top_authority_types", registry_sql.MOST_FREQUENT_TYPES),
        ("regional_address_ranking", territories_sql.ADDRESS_RANKING),
        ("series_pivot", cubes_sql.YEARS_BY_TERRITORY),
    ):
        schema = spark.createDataFrame(run_sql(tiny_dir, query)).schema
        chart_df = read_table(spark, tmp_path / f"charts/{chart}.csv", schema)
        assert_matches_sql(chart_df, tiny_dir, query)

    table = parquet.read_table(lake.path(AUTHORITIES), columns=list(AUTHORITIES.order))
    assert table == table.sort_by(
        [(column, "ascending") for column in AUTHORITIES.order]
    )
    assert read_table(spark, lake.path(AUTHORITIES, "csv")).count() == table.num_rows

    # Simulate an interrupted write, which leaves its _temporary directory behind.
    (tmp_path / "processed/indicators.parquet/_temporary").mkdir()
    report_df = quality.publish_quality_report(lake).where(
        "dataset_name = 'indicators'"
    )
    assert collect_sorted(report_df, "check_name", "check_status") == [
        ("file_exists", "fail")
    ]
    assert (
        collect_sorted(
            full_refresh(spark, tiny_dir, tmp_path, ("indicators", "quality"))
        )
        == counts
    )


def test_refresh_succeeds_with_only_registry_inputs(spark, tiny_dir, tmp_path):
    required_tables = ("registry_entries", "source_catalogue", "region_codes")
    tables = {name: read_input(tiny_dir, name) for name in required_tables}
    data_dir = write_inputs(tmp_path / "in", legal_provisions=[], **tables)
    counts = collect_sorted(full_refresh(spark, data_dir, tmp_path / "out"))
    assert [name for name, _, row_count in counts if row_count == 0] == [
        "administrative_procedures",
        "cube_observations",
        "legal_acts",
        "legal_provisions",
    ]
    lake = Lake(spark, tmp_path / "out")
    assert (
        len(counts) == 9 and tuple(lake.read(LEGAL_ACTS).columns) == schemas.ACT_FIELDS
    )
    assert collect_sorted(lake.read(INDICATORS).select("source_id").distinct()) == [
        ("ipa_entities",)
    ]


def test_refresh_without_registry_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="registry_entries"):
        full_refresh(spark, tmp_path, tmp_path / "out")
    with pytest.raises(ValueError, match="choose steps from"):
        full_refresh(spark, tmp_path, tmp_path / "out", ("everything",))
    assert not (tmp_path / "out").exists()


def test_quality_report_covers_all_four_datasets(spark, tiny_dir):
    report_df = quality.quality_report(spark, tiny_dir).drop(
        "description", "generated_at"
    )
    assert report_df.count() == 20
    assert_matches_sql(report_df, tiny_dir, quality_sql.PUBLISHED_CHECKS)


def test_cli_forwards_options_and_saves_result(spark, tiny_dir, tmp_path, capsys):
    output_path = str(tmp_path / "types.csv")
    cli.main(
        ["top_authority_types", tiny_dir, "--count", "3", "--save", output_path], spark
    )
    assert read_table(spark, output_path).count() == 3
    cli.main(["provisions_in_force", tiny_dir, "--day", "2000-01-01"], spark)
    assert "applying_count" in capsys.readouterr().out
    assert all(name in cli.build_parser().format_help() for name in JOBS)
