"""Test that jobs return the same columns and rows as their reference SQL statements."""

import random

import pytest

from civiclake.jobs import JOBS
from civiclake.schemas import INPUT_SCHEMAS
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, read_input, write_inputs

# Per table: (non-nullable columns, columns skewed to one value in about a third of the rows).
DISTORTIONS = {
    "registry_entries": (
        ["entry_id"],
        ["codice_ipa", "codice_comune_istat", "tipologia"],
    ),
    "registry_updates": (["update_id"], ["codice_ipa", "retrieved_at"]),
    "cube_documents": (["document_id", "dataset_code", "payload"], ["dataset_code"]),
    "download_manifests": (
        ["manifest_id", "source_id", "path", "written_at", "body"],
        ["path"],
    ),
    "legal_acts": (["act_id", "retrieved_at"], ["act_type", "act_number", "act_year"]),
    "legal_provisions": (
        ["provision_id", "retrieved_at"],
        ["act_id", "article", "paragraph"],
    ),
    "provision_reviews": (
        ["review_id", "provision_id", "reviewed_at"],
        ["provision_id"],
    ),
    "administrative_procedures": (
        ["procedure_id", "retrieved_at"],
        [
            "procedure_name_original",
            "authority_code",
            "legal_basis",
            "territorial_code",
        ],
    ),
    "source_catalogue": (["source_id"], ["source_category"]),
}
TABLES_WITH_DUPLICATES = (
    "registry_updates",
    "legal_acts",
    "legal_provisions",
    "administrative_procedures",
)


@pytest.fixture(scope="module")
def awkward_dir(sample_dir, tmp_path_factory, spark) -> str:
    """Write the sample tables with injected nulls, hot keys and one heavily duplicated row."""
    tables = {name: read_input(sample_dir, name) for name in INPUT_SCHEMAS}
    for name, (non_null_cols, skewed_cols) in DISTORTIONS.items():
        rows = tables[name]
        hot_values = {column: rows[0][column] for column in skewed_cols}
        for row in rows:
            rng = random.Random(str(row[non_null_cols[0]]))
            if rng.random() < 1 / 3:
                row.update(hot_values)
            row.update(
                {
                    key: None
                    for key in row
                    if key not in non_null_cols and rng.random() < 0.03
                }
            )
        if name in TABLES_WITH_DUPLICATES:
            rows += [rows[7]] * (len(rows) // 2)
        random.Random(0).shuffle(rows)
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql(spark, awkward_dir, job):
    assert_matches_sql(JOBS[job](spark, awkward_dir), awkward_dir, STATEMENTS[job])


@pytest.mark.parametrize(
    "job",
    [
        "authority_clusters",
        "territorial_rollup",
        "act_citations",
        "procedure_legal_basis",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, awkward_dir, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(JOBS[job](spark, awkward_dir), awkward_dir, STATEMENTS[job])
