"""Tests for procedure jobs that have no SQL equivalent, and for the authority linking rules."""

import random
from collections import defaultdict

from civiclake.functions.text import canonical_name
from civiclake.operators.procedures import analysis
from civiclake.operators.procedures.harmonization import harmonize_names
from civiclake.plans import procedures as jobs
from civiclake.schemas import PROCEDURE_FIELDS
from civiclake.sources.lake import PROCEDURES, Lake
from tests.support import evaluate, make_df, collect_sorted


def make_raw_procedures_df(spark, columns, rows):
    records = [
        {"procedure_id": f"p{i:05}", "retrieved_at": "1"} | dict(zip(columns, row))
        for i, row in enumerate(rows)
    ]
    return make_df(spark, "administrative_procedures", records)


def test_stored_table_preserves_raw_columns(spark, tiny_dir, tmp_path):
    jobs.clean_procedures(spark, tiny_dir, tmp_path)
    assert set(PROCEDURE_FIELDS) < set(Lake(spark, tmp_path).read(PROCEDURES).columns)


def test_linking_prefers_code_and_leaves_ambiguous_matches_unresolved(spark):
    authorities = [
        ("i1", "a", "UNO"),
        ("i1", "a", "UNO"),
        ("i2", "b", "DUE"),
        ("i3", "b", "TRE"),
    ]
    authorities_df = make_df(
        spark,
        "authority_id string, authority_code string, authority_name_standardized string",
        [*authorities, ("i4", "", "")],
    )
    join_keys = [
        ("a.0", "due"),
        ("b", "due"),
        ("A", "tre."),
        (".0", "..."),
        (None, None),
    ]
    raw_df = make_raw_procedures_df(
        spark, ["authority_code", "competent_authority"], join_keys
    )
    assert [
        row[1:]
        for row in collect_sorted(analysis.link_to_authorities(raw_df, authorities_df))
    ] == [
        ("code", 1, "i1"),
        ("code", 2, None),
        ("name", 1, "i3"),
        ("none", 0, None),
        ("none", 0, None),
    ]


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(7)
    fees = sorted(rng.sample(range(10**6), 20_000))
    rows = [(None, str(fee), "-1") for fee in rng.sample(fees, len(fees))]
    columns = ["procedure_type", "fee_eur", "statutory_deadline_days"]
    raw_df = make_raw_procedures_df(spark, columns, [*rows, ("SCIA", "gratuito", "0")])
    deadline_stats, fee_stats = collect_sorted(
        analysis.estimate_quantiles_by_type(raw_df)
    )
    assert deadline_stats == ("scia", "deadline_days", 1, 0.0, 0.0, 0.0, 0.0)
    assert fee_stats[:3] == (None, "fee_amount", len(fees))
    for quantile, estimate in zip(analysis.QUANTILES.values(), fee_stats[3:]):
        assert abs(fees.index(estimate) + 1 - quantile * len(fees)) <= 0.002 * len(fees)


def test_name_variants_are_grouped_by_subject_and_classification(spark):
    closing = ("comunicazione", "cessazione")
    hiring = ("comunicazione", "assunzione")
    rows = [
        *[
            ("Cessazione dell'attività - serre urbane", *closing, town)
            for town in "abc"
        ],
        ("CESSAZIONE DELL'ATTIVITÀ: serre urbane (zona Nord)", "scia", None, "d"),
        ("cessazione attivita delle serre urbane", None, None, "d"),
        ("Chiusura, serre urbane", *closing, "e"),
        ("Chiusura - cave", *closing, "a"),
        ("Avviso addetti - serre urbane", *hiring, "a"),
        ("Ignota - serre urbane", None, None, None),
        ("...", *closing, "a"),
        (None, *closing, "a"),
    ]
    columns = [
        "procedure_name_original",
        "procedure_type",
        "life_event",
        "territorial_code",
    ]
    names_df = harmonize_names(make_raw_procedures_df(spark, columns, rows))
    groups = names_df.groupBy(
        "harmonized_name", "harmonized_procedure_count", "harmonized_territory_count"
    )
    assert set(collect_sorted(groups.count())) == {
        ("CESSAZIONE DELL'ATTIVITÀ SERRE URBANE", 6, 5, 4),
        ("CHIUSURA CAVE", 1, 1, 1),
        ("AVVISO ADDETTI SERRE URBANE", 1, 1, 1),
        ("IGNOTA SERRE URBANE", 1, 0, 1),
    }


def test_harmonization_merges_typos_but_not_similar_distinct_procedures(spark):
    # Each list holds synthetic name variants of one procedure; some contain deliberate typos.
    procedures = [
        ["Ampliamento - superficie di vendita"] * 3
        + ["Ampliamento - superficie di vendta"],
        ["Riduzione - superficie di vendita", "superficie di vendita - Riduzione"],
        [
            "Riduzione - orari",
            "Pratica: Riduzoine in materia di orari - Comune di Alfa",
        ],
        *([f"Patente categoria {letter}"] for letter in "ADE"),
        ["Collaudo - vasche (classe 1)"],
        ["Collaudo - vasche (classe 2)"],
    ]
    names = [name for variants in procedures for name in variants]
    rows = [(name, "scia", "modifica", f"body{i}") for i, name in enumerate(names)]
    cooccurring_names = ["Acquisto - posteggi", "Affitto - posteggi"]
    rows += [
        (name, "scia", "modifica", code) for name in cooccurring_names for code in "ab"
    ]
    columns = [
        "procedure_name_original",
        "procedure_type",
        "life_event",
        "authority_code",
    ]
    groups = defaultdict(set)
    for name, harmonized, *_ in collect_sorted(
        harmonize_names(make_raw_procedures_df(spark, columns, rows))
    ):
        groups[harmonized].add(name)
    expected = (
        evaluate(spark, canonical_name, group)
        for group in [*procedures, *zip(cooccurring_names)]
    )
    assert set(map(frozenset, groups.values())) == set(map(frozenset, expected))


def test_harmonized_groups_agree_with_manual_labels(spark, data_root):
    scores = jobs.harmonization_accuracy(spark, str(data_root / "sf0.1")).collect()
    total_listings = sum(row.listing_count for row in scores)
    for metric in ("precision", "recall"):
        assert (
            sum(row[metric] * row.listing_count for row in scores)
            > 0.93 * total_listings
        )


def test_sample_names_harmonize_to_about_100_procedures(spark, sample_dir):
    name_map = dict(
        row[:2]
        for row in collect_sorted(jobs.harmonize_procedure_names(spark, sample_dir))
    )
    assert 90 <= len(set(name_map.values())) <= 115 < len(name_map)
    assert all(name_map[harmonized] == harmonized for harmonized in name_map.values())
