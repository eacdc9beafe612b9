"""Tests for registry cleaning, indicators, comparisons and updates on small synthetic datasets."""

import pytest

from civiclake import schemas
from civiclake.operators.indicators import compute_indicators_by_type
from civiclake.operators.registry import changes, profiles, territories
from civiclake.operators.registry.cleaning import standardize_registry
from civiclake.operators.registry.duplicates import cluster_authorities
from civiclake.plans import registry_sql
from civiclake.plans import registry as jobs
from civiclake.plans.registry_changes import CurrentRegistry
from civiclake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    collect_sorted,
    write_inputs,
)


def entries(spark, *rows: dict):
    rows_with_ids = [{"entry_id": entry_id} | row for entry_id, row in enumerate(rows)]
    return make_df(spark, "registry_entries", rows_with_ids)


def collect_derived_column(spark, column: str, *rows: dict) -> list:
    authorities_df = standardize_registry(entries(spark, *rows)).orderBy("entry_id")
    return [row[column] for row in authorities_df.collect()]


@pytest.fixture(scope="module")
def regions(spark):
    return make_df(spark, "region_codes", [("01", "Uno"), ("02", "Due"), ("03", "Tre")])


def test_first_matching_keyword_determines_territorial_level(spark):
    cases = {
        ("CITTÀ", "Metropolitana del Comune"): "citta_metropolitana",
        (None, "Comune della Provincia"): "comunale",
        (None, "Azienda Provinciale"): "provinciale",
        ("Ministero", "Ufficio Regionale"): "regionale",
        (None, "Agenzia\xa0 nazionale"): "nazionale",
        (None, "Unione dei Comuni"): "altro",
        (" ", None): "non_classificato",
    }
    rows = [
        {"tipologia": type_name, "denominazione_ente": name}
        for type_name, name in cases
    ]
    assert collect_derived_column(spark, "territorial_level", *rows) == list(
        cases.values()
    )


def test_digital_address_prefers_certified_email(spark):
    assert collect_derived_column(
        spark,
        "digital_address",
        {"mail1": "a", "tipo_mail1": "Altro", "mail5": " B ", "tipo_mail5": "speciale"},
        {"mail1": " ", "tipo_mail1": "Pec", "mail3": "c", "mail4": "d"},
        {"tipo_mail1": "Pec"},
    ) == ["B", "c", None]


def test_requires_only_five_columns_after_header_normalization(spark):
    headers = [
        name.upper().replace("_", " ") for name in schemas.REQUIRED_REGISTRY_FIELDS
    ]
    raw_df = spark.createDataFrame([("c", "n", "t", "1", "w")], headers)
    clean_df = standardize_registry(raw_df)
    assert collect_sorted(clean_df, "authority_code", "digital_address", "acronym") == [
        ("c", None, None)
    ]
    with pytest.raises(ValueError, match="codice_ipa, tipologia"):
        standardize_registry(raw_df.drop("CODICE IPA", "TIPOLOGIA"))
    with pytest.raises(ValueError, match="would be named: codice_ipa"):
        standardize_registry(raw_df.withColumn("codice-ipa", raw_df["TIPOLOGIA"]))


def test_empty_registry_is_not_published(spark, tmp_path):
    data_dir = write_inputs(tmp_path, registry_entries=[], source_catalogue=[])
    with pytest.raises(ValueError, match="has no rows"):
        jobs.clean_registry(spark, data_dir)


def test_quality_flag_thresholds(spark):
    cases_df = make_df(
        spark, "n long, rate double", [(29, 1.0), (30, 0.79), (30, None), (30, 0.8)]
    )
    flags = [
        row[0]
        for row in cases_df.select(territories.quality_flag("n", "rate")).collect()
    ]
    assert flags == [
        "insufficient_observations",
        *["limited_coverage"] * 2,
        "sufficient",
    ]


def test_coverage_and_reference_period_include_unmatched_regions(spark, regions):
    raw_df = entries(
        spark,
        {
            "codice_comune_istat": "10001",
            "sito_istituzionale": "w",
            "retrieved_at": "2024-01-02T0",
        },
        {"codice_comune_istat": "010002", "data_aggiornamento": "2030-01-01"},
        {"codice_comune_istat": "990001", "retrieved_at": "2024-03-01T0"},
        {},
    )
    regional_df = territories.compare_regions(standardize_registry(raw_df), regions)
    actual_df = regional_df.select(
        "territorial_name", "reference_period", "coverage_rate", "value"
    )
    assert_same_rows(
        actual_df, [("Uno", "2024-03-01", 0.5, value) for value in (2.0, 0.5, 0.0)]
    )


@pytest.mark.parametrize(
    "edited, period", [("2021-09-27 10:00", "2021-09-27"), (None, "")]
)
def test_type_named_totale_does_not_collide_with_grand_total(spark, edited, period):
    raw_df = entries(
        spark, {"tipologia": "Totale", "data_aggiornamento": edited}, {}, {}
    )
    counts_df = compute_indicators_by_type(standardize_registry(raw_df)).where(
        "unit = 'enti'"
    )
    expected = [("Totale", 3.0), ("Totale", 1.0), ("Tipologia non disponibile", 2.0)]
    assert_same_rows(counts_df.select("breakdown_value", "value"), expected)
    assert collect_sorted(counts_df, "reference_period") == [(period,)] * 3


def test_clusters_link_transitively_on_identifiers_of_same_type(spark):
    raw_df = entries(
        spark,
        {"codice_ipa": "a", "codice_fiscale_ente": "000"},
        {"codice_ipa": ".0", "codice_fiscale_ente": "000", "mail1": "a"},
        {"codice_ipa": ".0", "mail1": "X@ente.example"},
        {"codice_fiscale_ente": "12.0", "mail2": "x@ente.example"},
        {"codice_ipa": "A", "codice_fiscale_ente": "1 2"},
    )
    clusters = collect_sorted(cluster_authorities(standardize_registry(raw_df)))
    assert clusters == [(0, 0, 4), (1, 1, 1), (2, 0, 4), (3, 0, 4), (4, 0, 4)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, regions
):
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, '99', '01') AS region_code",
        "string(id) AS name",
        "string(NULL) AS mail",
    )
    columns = {"names": "name", "mails": "mail"}
    baseline, with_duplicates = (
        collect_sorted(
            profiles.estimate_distincts_by_region(input_df, regions, columns)
        )
        for input_df in (df, df.union(df.where("id < 50000")).repartition(5))
    )
    assert baseline == [
        ("01", 80_000, pytest.approx(80_000, rel=0.03), 0),
        ("IT", 120_000, pytest.approx(120_000, rel=0.03), 0),
    ]
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]


def test_approx_distinct_counts_are_exact_for_small_registry(spark, sample_dir):
    exact_counts_sql = f"""
        SELECT territory, count(*), count(DISTINCT authority_id),
            count(DISTINCT municipality_code), count(DISTINCT digital_address)
        FROM (SELECT *, unnest(['IT', region_code]) AS territory FROM ({registry_sql.AUTHORITIES}))
        WHERE territory = 'IT' OR territory IN (SELECT region_code FROM region_codes) GROUP BY ALL
    """
    estimates_df = jobs.approx_registry_distincts(spark, sample_dir)
    assert collect_sorted(estimates_df) == collect_sorted(
        run_sql(sample_dir, exact_counts_sql)
    )


@pytest.fixture(scope="module")
def download(spark):
    return entries(
        spark,
        {"codice_ipa": "a", "sito_istituzionale": "w1", "retrieved_at": "9"},
        {"cap": "1"},
    )


@pytest.fixture(scope="module")
def updates(spark):
    """Return website updates for authority a (w2, w2, w1, null by time) and new authority b."""
    rows = [
        (1, "a", None, "4"),
        (2, "a", "w2", None),
        (3, "a", "w2", "2"),
        (4, "a", "w1", "3"),
    ]
    rows += [(4, "a", "w1", "3"), (5, "b", "w", "1"), (6, ".0", "w", "1")]
    columns = ("update_id", "codice_ipa", "sito_istituzionale", "retrieved_at")
    return make_df(spark, "registry_updates", [dict(zip(columns, row)) for row in rows])


def test_upserts_are_order_independent_and_idempotent(
    spark, download, updates, tmp_path
):
    for raw_df, origin in (
        (updates.limit(2), "update"),
        (download, "entry"),
        (updates, "update"),
    ):
        registry = CurrentRegistry(Lake(spark, tmp_path))
        registry.merge(raw_df, origin)
    current_rows = collect_sorted(
        registry.table.read(), "authority_code", "record_id", "website"
    )
    assert current_rows == [("a", 1, None), ("b", 5, "w")]
    assert collect_sorted(registry.quarantine.read(), "origin", "record_id") == [
        ("entry", 1),
        ("update", 6),
    ]


def test_version_history_and_field_changes(download, updates):
    records_df = changes.build_registry_records(download, "entry").union(
        changes.build_registry_records(updates, "update")
    )
    history_df = changes.build_version_history(records_df).where("authority_code = 'a'")
    assert collect_sorted(
        history_df, "version_number", "website", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "w1", "9", None, False),
        (2, "w2", None, "3", False),
        (3, "w1", "3", "4", False),
        (4, None, "4", None, True),
    ]
    assert collect_sorted(changes.detect_field_changes(records_df)) == [
        ("a", "website", "w1", None, "cleared"),
        ("b", "website", None, "w", "new_authority"),
    ]


def test_regional_variation_flags_large_changes_and_new_regions(spark, regions):
    def make_registry(**counts):
        rows = [
            (code[1:], "w", None)
            for code, count in counts.items()
            for _ in range(count)
        ]
        return make_df(
            spark, "region_code string, website string, digital_address string", rows
        )

    old_df = make_registry(r01=50, r02=50)
    new_df = make_registry(r01=51, r02=48, r03=1, r99=1)
    anomalies_df = territories.compute_regional_variation(
        old_df, new_df, regions
    ).where("is_anomalous")
    assert collect_sorted(anomalies_df.groupBy("region_code").count()) == [
        ("02", 1),
        ("03", 3),
    ]
