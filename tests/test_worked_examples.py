"""Job tests on small synthetic inputs with hand-computed results: ties, nulls and date boundaries."""

import hashlib
import json
from datetime import date, datetime

import pytest

from civiclake.jobs import JOBS
from civiclake.operators.cubes.series import pivot_by_territory
from civiclake.schemas import INPUT_SCHEMAS, text_schema
from tests.support import assert_same_rows, make_df, write_inputs

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)
REGIONS = [("01", "Uno"), ("02", "Due"), ("03", "Tre")]
FEW = "insufficient_observations"
LIMITED = "limited_coverage"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables; all other inputs except region_codes default to empty."""

    def run_job(job_name: str, *args, **tables):
        inputs = dict.fromkeys(INPUT_SCHEMAS, []) | {"region_codes": REGIONS} | tables
        return JOBS[job_name](spark, write_inputs(tmp_path / job_name, **inputs), *args)

    return run_job


def rows(columns: str, *values: tuple, numbered: str | None = None) -> list[dict]:
    """Build records with the given columns, defaulting to sequential IDs and the same retrieved_at."""
    return [
        {
            "retrieved_at": "1",
            "procedure_id": str(i),
            "provision_id": str(i),
            numbered: i,
        }
        | dict(zip(columns.split(), row))
        for i, row in enumerate(values)
    ]


ACTS = rows(
    "act_id act_type act_number act_year repeal_date",
    ("b", "legge", "1", "2000", None),
    ("a", " LEGGE", "1", "2000", "31/12/2025"),
    ("c", "regolamento", "2", "2001", "2026-01-01"),
)
PROVISION_VERSIONS = rows(
    "act_id article paragraph valid_from",
    ("a", "1", None, "2020-01-01"),
    ("a", "1", None, "01/01/2020"),
    ("a", "1", None, "2020-01-04"),
    ("a", "1", None, "2020-01-06"),
    ("a", "2-BIS", "1", "2020-01-02"),
    ("a", "2-BIS", "1", "2020-01-04"),
    ("a", "2-bis", "1", "2020-01-09"),
    ("a", "3", None, "junk"),
    ("c", None, None, "2021-01-01"),
    (None, "1", None, "2020-01-01"),
)
REGISTRY_ENTRIES = rows(
    "codice_ipa codice_comune_istat sito_istituzionale mail1",
    *[("a", "011001", "w", "m")] * 15,
    *[("b", "012001", " ", None)] * 15,
    ("c", "21001", "junk", "m"),
    ("d", "21001", None, ""),
    *[("e", None, None, None)] * 8,
    numbered="entry_id",
)


def test_act_repealed_on_december_31_is_not_in_force_at_year_end(run):
    acts = rows(
        "act_id act_type publication_date effective_date repeal_date retrieved_at",
        ("a", "Legge", "2022-12-31", "2023-01-01", "2024-12-31", "2"),
        ("a", "outdated", "2022-01-01", None, None, "1"),
        ("b", "legge", "1990-01-01", "junk", "2026-01-01"),
        ("c", None, None, None, "2022-01-01"),
    )
    law_counts = [(1, 0, 1), (0, 0, 2), (0, 1, 1), (0, 0, 1), (0, 1, 0)]
    expected = [
        ("legge", year, *counts) for year, counts in enumerate(law_counts, 2022)
    ]
    expected += [(None, year, 0, int(year == 2022), 0) for year in range(2022, 2027)]
    assert_same_rows(run("legal_stock_by_year", legal_acts=acts), expected)


def test_versions_with_same_start_date_count_as_one_amendment(run):
    result_df = run("amendment_frequency", legal_provisions=PROVISION_VERSIONS)
    expected = [("1", 2, 2.5), ("2-BIS", 1, 2.0), ("2-bis", 0, None), (None, 0, None)]
    assert_same_rows(
        result_df.select("article", "amendment_count", "mean_days_between"), expected
    )


def test_overlapping_citations_do_not_double_count_rule_changes(run):
    legal_bases = [
        "art. 1, legge n. 1/2000; legge n. 1/2000; Legge n.1/2000",
        "ART. 2-bis, legge n. 1/2000 e regolamento n. 2/2001",
        "art. 1, comma 2, regolamento n. 2/2001",
        "art. 3, legge n. 1/2000; legge n. 9/2000",
        None,
    ]
    tables = {"legal_acts": ACTS, "legal_provisions": PROVISION_VERSIONS}
    procedures = rows("legal_basis", *zip(legal_bases))
    expected = [
        ("0", 3, 3, 2, date(2020, 1, 6)),
        ("1", 3, 1, 1, date(2020, 1, 4)),
        ("2", 1, 0, 0, None),
        ("3", 0, None, None, None),
        ("4", 0, None, None, None),
    ]
    result_df = run(
        "procedure_rule_changes", administrative_procedures=procedures, **tables
    )
    assert_same_rows(result_df, expected)


def test_validity_bounds_are_inclusive_and_highest_id_breaks_ties(run):
    provisions = rows(
        "act_id article valid_from valid_to provision_text",
        ("a", "1", "2025-12-31", None, None),
        ("a", "1", "31/12/2025", "2025-12-31", "rinnovo"),
        ("a", "1", "2000-01-01", "junk", None),
        ("a", "2", "2026-01-01", None, None),
        ("a", "3", "2000-01-01", "2025-12-30", None),
        (None, "4", "2000-01-01", None, None),
    )
    result_df = run("provisions_in_force", legal_provisions=provisions)
    actual_df = result_df.select(
        "provision_id", "applying_count", "candidate_for_review"
    )
    assert_same_rows(actual_df, [("1", 3, True)])


def test_flags_are_counted_per_snapshot_per_act_and_against_reviews(run):
    provisions = rows(
        "provision_id act_id provision_text retrieved_at",
        ("p", "a", "rinnovo", "1"),
        ("p", "a", "sanzione entro 3 giorni", "2"),
        ("q", "a", None),
        ("r", "unknown", "sanzione"),
    )
    totals_df = run("flag_totals", legal_provisions=provisions).where("position <= 5")
    counts = {
        "for_review": 3,
        "sanction": 2,
        "deadline": 1,
        "renewal": 1,
        "attachment": 0,
    }
    expected_totals = [
        (f"candidate_{flag}", counts[flag], rank) for rank, flag in enumerate(counts, 1)
    ]
    assert_same_rows(totals_df, expected_totals)

    profile_df = run(
        "act_screening_profile", legal_provisions=provisions, legal_acts=ACTS[:2]
    )
    assert_same_rows(
        profile_df.drop("title"),
        [("a", 2, 1, 0, 1, 1, 0.5), ("b", 0, 0, 0, 0, 0, None)],
    )

    reviews = [(1, "p", EARLY, False), (2, "p", EARLY, True), (3, "p", LATE, None)]
    reviews += [(4, "q", EARLY, True), (5, "r", EARLY, False)]
    precision_df = run(
        "flag_precision", legal_provisions=provisions, provision_reviews=reviews
    )
    expected = [
        ("candidate_sanction", 2, 1, 0.5, 0.5),
        ("candidate_renewal", 0, 0, None, 0.0),
    ]
    assert_same_rows(precision_df.where("flag RLIKE 'sanction|renewal'"), expected)


def test_citations_resolve_to_lowest_id_and_preserve_leading_zeros(run):
    text = "legge n. 1/2000, Legge n.1/2000, legge n. 01/2000, regolamento n. 2/2001"
    provisions = rows("act_id provision_text", ("a", text), (None, text))
    citations_df = run("act_citations", legal_provisions=provisions, legal_acts=ACTS)
    actual_df = citations_df.select("cited_number", "cited_act_id", "mention_count")
    assert_same_rows(actual_df, [("1", "a", 2), ("01", None, 1), ("2", "c", 1)])

    procedures = rows("legal_basis", (text,), ("prassi",))
    legal_bases_df = run(
        "procedure_legal_basis", administrative_procedures=procedures, legal_acts=ACTS
    )
    expected = [("a", "repealed"), ("c", "not_repealed")]
    expected += [(None, "unresolved"), (None, "no_citation")]
    assert_same_rows(legal_bases_df.select("act_id", "basis_state"), expected)


def test_unknown_values_reduce_coverage_but_not_digital_share(run):
    procedures = rows(
        "territorial_code procedure_type end_to_end_digital",
        *[("01", "a", "TRUE")] * 8
        + [("011", "A", "false")] * 24
        + [("01", "a", "?")] * 8,
        *[("01", "b", "true")] * 30 + [("01", "b", None)] * 8,
        *[("02", None, None), ("IT", "a", "true")],
    )
    expected = [
        ("01", "a", "Uno", 40, 32, 0.25, 0.8, "sufficient"),
        ("01", "b", "Uno", 38, 30, 1.0, 30 / 38, LIMITED),
        ("02", None, "Due", 1, 0, None, 0.0, FEW),
    ]
    assert_same_rows(
        run("procedure_digital_share", administrative_procedures=procedures), expected
    )


def test_medians_and_totals_exclude_negative_fees_and_working_day_deadlines(run):
    procedures = rows(
        "procedure_name_original life_event territorial_code authority_code fee_eur"
        " statutory_deadline_days deadline_day_type physical_presence_required",
        ("x", "e", "01", "a", "0", "10", "calendario", "true"),
        ("X.", "e", "01", "a.0", "€ 5,00", "90", "lavorativi", "forse"),
        ("x", "e", "01", None, "-1", "-5", "calendario", None),
        ("x", None, "02", "b", "20", "15", "Calendario", None),
        ("x", "e", "03", "c", None, None, None, None),
    )
    variation_df = run(
        "procedure_territorial_variation", administrative_procedures=procedures
    )
    expected = [
        ("X", "01", 3, 2, 2.5, 5.0, 0.5, 10.0, 12.5),
        ("X", "02", 1, 1, 20.0, 5.0, 4.0, 15.0, 12.5),
        ("X", "03", 1, 0, None, 5.0, None, None, 12.5),
    ]
    assert_same_rows(variation_df, expected)
    expected = [
        ("01", "e", None, 3, 1, 5.0, 1, 10.0, 1),
        ("03", "e", None, 1, 1, None, 1, None, 0),
    ]
    assert_same_rows(
        run("life_event_burden", administrative_procedures=procedures), expected
    )


def test_verification_reports_first_failed_check_against_latest_manifest(run):
    digest = hashlib.sha256(b"x").hexdigest()
    payloads = {
        "file_missing": {},
        "manifest_unusable": {"content_length": 9},
        "size_mismatch": {"content_length": 9, "sha256": "0"},
        "hash_mismatch": {"content_length": 1, "sha256": "0"},
        "verified": {"content_length": 1, "sha256": digest.upper()},
    }
    manifests = [
        (i, "s", path, LATE, json.dumps(payloads[path]))
        for i, path in enumerate(payloads)
    ]
    manifests += [(9, "s", "verified", EARLY, "{}"), (-1, "s", "verified", LATE, "{}")]
    files = [(path, "s", EARLY, b"x") for path in [*payloads, "no_manifest"][1:]]
    result_df = run(
        "verify_landed_files", landed_files=files, download_manifests=manifests
    )
    expected = [(path, path) for path in [*payloads, "no_manifest"]]
    assert_same_rows(result_df.select("path", "verdict"), expected)


def test_download_history_excludes_duplicate_and_check_only_manifests(run):
    events = [("3", "b", True), ("1", "A", True), ("1", "a", True), ("2", "a", True)]
    events += [("3", "a", True), ("4", "c", False), (None, "d", True)]
    payloads = (
        dict(zip(("retrieved_at", "sha256", "downloaded"), event)) for event in events
    )
    manifests = [
        (i, "s", "f", EARLY, json.dumps(payload)) for i, payload in enumerate(payloads)
    ]
    expected = [
        ("f", 1, "1", "a", None, None),
        ("f", 2, "2", "a", "1", False),
        ("f", 3, "3", "a", "2", False),
        ("f", 4, "3", "b", "3", True),
    ]
    assert_same_rows(
        run("download_change_history", download_manifests=manifests), expected
    )


def test_orphan_counts_ignore_null_keys_and_duplicate_parents(run):
    result_df = run(
        "orphan_references",
        legal_acts=ACTS * 2,
        legal_provisions=rows("act_id", *zip(["a", "A", "A", "z", None])),
        administrative_procedures=rows("authority_code", ("a .0",), (" ",)),
        registry_entries=REGISTRY_ENTRIES,
    )
    expected = [(5, 1, 3, 2), (2, 1, 0, 0), *[(0, 0, 0, 0)] * 3]
    assert_same_rows(result_df.drop("child_table", "parent_table"), expected)


def test_authority_count_and_coverage_thresholds_are_inclusive(run):
    expected = [(1, "Due", 2, 0.8, FEW), (2, "Uno", 30, 0.8, "sufficient")]
    assert_same_rows(
        run("regional_coverage", registry_entries=REGISTRY_ENTRIES), expected
    )
    expected = [
        ("01", "Uno", 50.0, 30, "sufficient", 1),
        ("02", "Due", 50.0, 2, FEW, 2),
    ]
    assert_same_rows(
        run("regional_address_ranking", registry_entries=REGISTRY_ENTRIES), expected
    )

    rollup_df = run("territorial_rollup", registry_entries=REGISTRY_ENTRIES).drop(
        "territorial_level"
    )
    expected = [
        ("IT", 32, 4, 0.5, 0.5, "sufficient"),
        ("01", 30, 2, 0.5, 0.5, "sufficient"),
        *[(code, 15, 1, 1.0, 1.0, FEW) for code in ("011", "011001")],
        *[(code, 15, 1, 0.0, 0.0, FEW) for code in ("012", "012001")],
        *[(code, 2, 2, 0.5, 0.5, FEW) for code in ("02", "021", "021001")],
    ]
    assert_same_rows(rollup_df, expected)


def test_province_lookup_reassigns_regions_and_drops_unmatched_authorities(run):
    provinces = [("011", "A", "09"), ("012", "B", "09")]
    result_df = run(
        "comparisons_by_province_map",
        registry_entries=REGISTRY_ENTRIES,
        province_codes=provinces,
    )
    assert_same_rows(result_df, [("09", "09", 30, 0.5, 0.5, 30, 0.75, LIMITED)])


def test_missingness_counts_blanks_but_not_malformed_values(run):
    expected = [
        ("website", 24 / 40),
        ("digital_address", 24 / 40),
        ("municipality_code", 8 / 40),
    ]
    assert_same_rows(
        run("missingness_profile", registry_entries=REGISTRY_ENTRIES), expected
    )


@pytest.mark.parametrize(
    "day, websites",
    [
        (date(2026, 1, 4), []),
        (date(2026, 1, 5), ["first", "undated entry"]),
        (date(2026, 2, 28), ["february", "undated, early"]),
        (date(2026, 3, 1), ["march", "undated, late"]),
    ],
)
def test_undated_updates_are_applied_in_arrival_order(run, day, websites):
    columns = "codice_ipa sito_istituzionale retrieved_at"
    entries = [("a", "first", "2026-01-05T02"), ("b", "undated entry", None)]
    updates = [("a", "february", "2026-02-28T23"), ("b", "undated, early", None)]
    updates += [("a", "march", "2026-03-01T00"), ("b", "undated, late", None)]
    result_df = run(
        "registry_as_of",
        day,
        registry_entries=rows(columns, *entries, numbered="entry_id"),
        registry_updates=rows(columns, *updates, numbered="update_id"),
    )
    assert_same_rows(result_df.select("website"), zip(websites))


def test_pivot_takes_first_value_for_annual_periods_and_comparison_territories(spark):
    columns = (
        "territorial_code reference_period breakdown_code position value indicator_name"
    )
    schema = text_schema(
        *columns.split(),
        "unit",
        "indicator_code",
        "document_id",
        position="long",
        value="double",
    )
    series = [
        ("IT", "2022", "B", 1, 9.0, "other"),
        ("IT", "2022", "A", 10, 8.0, "other"),
        ("IT", "2022", "A", 9, 7.0, "other"),
        ("FR", "2023", "A", 5, 6.0, "title"),
        ("DE", "2023-Q1", "A", 6, 5.0, "other"),
        ("AT", "2024", "A", 7, 4.0, "other"),
    ]
    expected = [
        (2022, 7.0, None, None, None, None, "title", None),
        (2023, None, None, None, 6.0, None, "title", None),
    ]
    assert_same_rows(pivot_by_territory(make_df(spark, schema, series)), expected)
