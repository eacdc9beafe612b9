"""Tests for URL template filtering. All URLs and pages are synthetic."""

import random
from collections import defaultdict
from itertools import groupby
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from civiclake.llm.jobs import URL_RULES, url_filter_accuracy
from civiclake.llm.url_templates import TemplateFilter
from tests.llm import corpora
from tests.support import assert_same_rows, make_df, collect_sorted


def apply_template_filter(spark, rows, rules=URL_RULES):
    pages_df = corpora.with_colliding_columns(
        make_df(spark, "url string, bad boolean", rows)
    )
    return TemplateFilter().decide(pages_df, F.col("bad"), rules)


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    deep_path = "/x" * 20_000
    expected = [
        (
            "http://A.Example.NET/en/1?x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x/y://É.org/fr/a\nb#://c", "É.org", "/fr/a\nb", "org/fr/", "allow"),
        *[("://net/", "net", "/", "net/", "block")] * 2,
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/")],
        *[
            (f"a://h{deep_path}/{suffix}", "h", f"{deep_path}/{suffix}", None, "allow")
            for suffix in "ab"
        ],
    ]
    result_df = apply_template_filter(spark, [(row[0], None) for row in expected])
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    corpora.assert_other_columns_preserved(result_df, "verdict")


def test_templates_are_generalised_merged_and_blocked_by_smoothed_purity(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names = "ann bob cyd dan eve fay gus hal".split()
    rows = [
        *[(f"s://h/user/{name}/ads", True) for name in names],
        *[(f"s://h/user/{name}/blog", False) for name in names],
        ("s://h/user/new/ads", None),
        *[
            (f"s://h/{segment}/{n}.htm", True)
            for segment in ("tag", "topic")
            for n in range(5)
        ],
        *[(f"s://h/draft/{n:016x}f", None) for n in range(5)],
        *[(f"s://few/tag/{n}.htm", True) for n in range(5)],
        *[(f"s://org/fr/{n}", True) for n in range(6)],
    ]
    expected = [
        ("h", "/user/*/ads", 10 / 12, "block", 9),
        ("h", "/user/*/blog", 2 / 12, "allow", 8),
        ("h", "/tag+/{n}.htm", 12 / 14, "block", 10),
        ("h", "/draft/{id}", 0.5, "allow", 5),
        ("few", "/tag/{n}.htm", 7 / 9, "allow", 5),
        ("org", "/fr/{n}", 0.8, "allow", 6),
    ]
    result_df = (
        apply_template_filter(spark, rows)
        .groupBy("host", "template", "purity", "verdict")
        .count()
    )
    assert_same_rows(result_df, expected)


def test_significantly_different_branches_are_not_merged(spark):
    rows = [(f"s://h/all/{n}", True) for n in range(200)]
    rows += [(f"s://h/most/{n}", n < 120) for n in range(200)]
    result_df = (
        apply_template_filter(spark, rows, {}).select("template", "verdict").distinct()
    )
    assert_same_rows(result_df, [("/all/{n}", "block"), ("/most/{n}", "allow")])


def test_similar_siblings_merge_near_50_percent_and_despite_an_outlier(spark):
    bad_counts = {"h/a": 100, "h/b": 101, "g/a": 200, "g/b": 200, "g/c": 120}
    rows = [
        (f"s://{branch}/{n}", n < num_bad)
        for branch, num_bad in bad_counts.items()
        for n in range(200)
    ]
    result_df = (
        apply_template_filter(spark, rows, {}).select("host", "template").distinct()
    )
    assert_same_rows(result_df, [("h", "/a+/{n}"), ("g", "/a+/{n}"), ("g", "/c/{n}")])


def reference_templates(pages: list[tuple], prefix: list[str]) -> dict[str, str]:
    """Recursively map each URL to its template, given (url, remaining segments, label) tuples."""
    templates, branches = {}, defaultdict(list)
    for url, segments, label in pages:
        if segments:
            branches[segments[0]].append((url, segments[1:], label))
        else:
            templates[url] = "/".join(prefix)

    def get_labels(names: list[str]) -> list[bool]:
        return [
            label for name in names for *_, label in branches[name] if label is not None
        ]

    def get_bad_percent(name: str) -> int:
        return 100 * sum(get_labels([name])) // len(get_labels([name]))

    def are_similar(left: list[bool], right: list[bool]) -> bool:
        variance = pvariance(left + right) * (1 / len(left) + 1 / len(right))
        return abs(fmean(left) - fmean(right)) <= 2 * variance**0.5

    rare = [name for name in branches if len(branches[name]) < 5]
    labelled = [name for name in branches if name not in rare and get_labels([name])]
    groups = []
    for _, (*names,) in groupby(sorted(labelled, key=get_bad_percent), get_bad_percent):
        if groups and are_similar(get_labels(groups[-1]), get_labels(names)):
            names += groups.pop()
        groups.append(names)
    unlabelled = ([name] for name in branches.keys() - {*rare, *labelled})
    for group in filter(None, [rare, *groups, *unlabelled]):
        name = (
            group[0] if len(group) == 1 else "*" if group is rare else f"{min(group)}+"
        )
        templates |= reference_templates(
            [page for key in group for page in branches[key]], [*prefix, name]
        )
    return templates


@pytest.mark.parametrize("task_leaves", [40, 50_000])
def test_templates_match_recursive_trie_reference(spark, task_leaves):
    rng, pages = random.Random(0), []
    for _ in range(1500):
        segments = rng.choices(
            "abcdefgh", [30, 20, 10, 5, 3, 1, 1, 1], k=rng.randint(0, 4)
        )
        bad_rate = random.Random(str(segments[:2])).choice([0.05, 0.5, 0.95])
        label = rng.choice([None, rng.random() < bad_rate])
        pages.append(
            ("/".join(["s://h/all", *segments]), ["", "all", *segments], label)
        )
    pages_df = make_df(
        spark, "url string, bad boolean", [(url, label) for url, _, label in pages]
    )
    result_df = TemplateFilter(task_leaves=task_leaves).decide(
        pages_df, F.col("bad"), {}
    )
    assert dict(collect_sorted(result_df, "url", "template")) == reference_templates(
        pages, []
    )


def test_host_branching_at_every_depth_needs_no_full_table_pass(spark, monkeypatch):
    monkeypatch.delattr(TemplateFilter, "_generalise")
    rows = [
        (f"s://trap{'/x' * depth}/end", True) for depth in range(300) for _ in range(6)
    ]
    assert apply_template_filter(spark, rows, {}).where(
        "verdict = 'block'"
    ).count() == len(rows)


def test_low_quality_template_blocks_held_out_pages(spark, tmp_path):
    def make_text(seed: int) -> str:
        return corpora.generate_text(seed, 30).replace(" ", "$$$ " if seed % 2 else " ")

    def make_page(seed: int) -> tuple:
        script_tag = f"<script>{make_text(seed + 1) * 9}</script>"
        return (
            seed,
            f"s://h/{['news', 'tag'][seed % 2]}/{seed}",
            f"{script_tag}<p>{make_text(seed)}",
        )

    tables = {
        "documents": corpora.documents(
            spark, [(seed, make_text(seed)) for seed in range(100)]
        ),
        "labels": spark.range(100).selectExpr(
            "id AS doc_id", "int(1 - id % 2) AS quality"
        ),
        "pages": make_df(
            spark,
            "page_id long, url string, html string",
            map(make_page, range(200, 400)),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    report = url_filter_accuracy(spark, str(tmp_path)).first()
    assert (
        10 < report.bad_pages < report.pages and report.precision == report.recall == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_template_filter(spark, []).isEmpty()
