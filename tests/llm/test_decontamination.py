"""Test winnowing against a brute-force comparison of all windows. All texts are synthetic."""

import random
import re
from itertools import groupby

import pytest

from civiclake.llm.decontamination import BenchmarkIndex
from tests.llm.corpora import (
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, sort_rows, get_physical_plan, collect_sorted

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def build_index(spark, items, **options) -> BenchmarkIndex:
    benchmark = with_colliding_columns(
        make_df(spark, "item_id long, text string", items)
    )
    return BenchmarkIndex.build(benchmark, **options)


def reference_tokenize(text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(docs, items, width: int = 10) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + width], set()).add(
                item_id
            )
    rows = []
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for stop in range(start + 1, min(start + width, len(words)) + 1):
                if words[start:stop] in item_ids_by_ngram:
                    hit_positions.update(range(start, stop))
                    matched_ids |= item_ids_by_ngram[words[start:stop]]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize(
    "width, broadcast", [(10, True), (10, False), (3, True), (1, True)]
)
def test_finds_all_shared_ngrams_despite_tied_hashes(spark, settings, width, broadcast):
    rng = random.Random(width)

    def random_text(length: int) -> str:
        return " ".join(
            rng.choices(["a"] * 9 + ["B", "b,"] * 4 + ["é", "É", "c_d"], k=length)
        )

    items = [(i, random_text(rng.randint(6, 25))) for i in range(25)]
    docs = [
        (i, random_text(rng.choice([0, 3, 9, 10, 11, 60, 300]))) for i in range(150)
    ]
    if not broadcast:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index = build_index(spark, items, window_words=width)
    marked = index.mark(documents(spark, docs), 10**6 if broadcast else 0)
    assert collect_sorted(marked, *RESULT_COLUMNS) == brute_force_contamination(
        docs, items, width
    )


def test_finds_full_window_at_any_offset_and_ignores_shorter_matches(spark):
    passage = generate_text(1, 30).split()
    filler = [f"w{i}" for i in range(2100)]
    starts = [0, *range(1010, 1030), 2047, 2100]
    docs = [
        (start, " ".join(filler[:start] + passage[5:15] + filler[start:]))
        for start in starts
    ]
    docs.append((-1, " ".join(filler + passage[:9] + ["x"] + passage[9:18])))
    docs.append(
        (-2, " ".join(passage + ["x"] + passage[:12]).upper().replace(" ", ".\n"))
    )
    marked = build_index(spark, [(1, " ".join(passage))]).mark(documents(spark, docs))
    spans = {row.doc_id: list(map(tuple, row.hit_spans)) for row in marked.collect()}
    assert spans == {-1: [], -2: [(1, 30), (32, 43)]} | {
        start: [(start + 1, start + 10)] for start in starts
    }


def test_finds_items_of_every_length_in_five_passes(spark):
    rng = random.Random(0)
    filler = [f"w{i}" for i in range(1030)]

    def random_text(length: int) -> str:
        return " ".join(rng.choices("abcd", k=length))

    items = [(i, random_text(3 + i % 9)) for i in range(27)] + [
        (27, "solo"),
        (28, "a solo"),
    ]
    docs = [(i, random_text(i)) for i in range(60)]
    for i, text in items:
        docs.append((100 + i, " ".join([*filler[: 1015 + i % 11], text])))
        docs.append((200 + i, f"{text[:-1]} x {text} {text[:-1]}"))
    index = build_index(spark, items)
    assert index.passes == [[1], [2, 3], [4, 5, 6, 7], [8, 9], [10]]
    assert collect_sorted(
        index.mark(documents(spark, docs)), *RESULT_COLUMNS
    ) == brute_force_contamination(docs, items)


def test_edge_case_rows(spark):
    first = generate_text(1, 12)
    second = generate_text(2, 12)
    items = [(10, first), (10, first), (9, first), (None, second)]
    items += [(3, None), (4, "?!"), (5, "Solo")]
    docs = [(1, first), (1, first), (1, "clean"), (None, second)]
    docs += [(None, None), (2, ""), (3, "solo?")]
    index = build_index(spark, items)
    docs_df = with_colliding_columns(documents(spark, docs))
    marked = index.mark(docs_df)
    assert collect_sorted(marked, *RESULT_COLUMNS) == brute_force_contamination(
        docs, items
    )
    assert_other_columns_preserved(marked, "n_words")
    clean_df = index.drop_contaminated(docs_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, ""),
        (None, None),
    ]


def test_empty_inputs(spark):
    assert build_index(spark, [(1, "a")]).mark(documents(spark, [])).isEmpty()
    marked = build_index(spark, []).mark(documents(spark, [(1, "a b")]))
    assert collect_sorted(marked, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]


def test_clean_passages_and_leaked_items_handle_empty_input(spark):
    index = build_index(spark, [(1, "a")])
    empty_df = documents(spark, [])
    assert index.clean_passages(empty_df).isEmpty()
    assert collect_sorted(index.leaked_items(empty_df)) == [("1", 1, 0, 0)]


def extract_ngrams(text: str | None, width: int) -> list[tuple]:
    words = reference_tokenize(text)
    return [words[start : start + width] for start in range(len(words) - width + 1)]


@pytest.fixture(scope="module")
def babbled() -> tuple[list, list]:
    """Return random items of at least four words and documents sharing many n-grams with them."""
    rng = random.Random(4)

    def random_text(length: int) -> str:
        return "".join(rng.choices(["a ", "B, ", "é\n\n", "c_"], k=length))

    items = [(i, random_text(4 + i)) for i in range(8)] + [
        (None, random_text(4)),
        (7, random_text(5)),
        (8, ""),
    ]
    docs = [(i, f"({random_text(i)}") for i in range(40)] + [
        (40, random_text(3000)),
        (41, items[0][1]),
    ]
    return items, [*docs, docs[39], (None, random_text(50)), (42, None), (43, "")]


@pytest.mark.parametrize("margin, least", [(0, 1), (2, 3)])
def test_clean_passages_returns_verbatim_text_between_hits(
    spark, babbled, margin, least
):
    items, docs = babbled
    benchmark_ngrams, expected = {
        ngram for _, text in items for ngram in extract_ngrams(text, 4)
    }, []
    for doc_id, text in docs:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text, 4))
            if ngram in benchmark_ngrams
        ]
        removed = {
            start + offset for start in starts for offset in range(-margin, 4 + margin)
        }
        words = enumerate(re.findall(r"\(?[aBéc][ ,_\n]*", text or ""))
        runs = [
            list(run)
            for is_removed, run in groupby(words, lambda pair: pair[0] in removed)
            if not is_removed
        ]
        clean_texts = [
            "".join(word for _, word in run) for run in runs if len(run) >= least
        ]
        expected += [
            (doc_id, *numbered)
            for numbered in enumerate(clean_texts if removed else [text], 1)
        ]
    docs_df = with_colliding_columns(documents(spark, docs))
    passages = build_index(spark, items, window_words=4).clean_passages(
        docs_df, margin, least
    )
    assert collect_sorted(passages, "doc_id", "passage", "text") == sort_rows(expected)
    assert not any(
        benchmark_ngrams.intersection(extract_ngrams(text, 4)) for *_, text in expected
    )
    assert_other_columns_preserved(passages, "passage")


def test_leaked_items_match_brute_force(spark, babbled):
    items, docs = babbled
    docs = [doc for doc in docs if len(doc[1] or "") < 60]
    doc_ngram_sets = [set(extract_ngrams(text, 4)) for _, text in set(docs)]
    expected = []
    for item_id in range(8):
        item_ngrams = {
            ngram
            for row_id, text in items
            if row_id == item_id
            for ngram in extract_ngrams(text, 4)
        }
        counts = [
            sum(window in windows for windows in doc_ngram_sets)
            for window in item_ngrams
        ]
        expected.append(
            (str(item_id), len(item_ngrams), sum(map(bool, counts)), max(counts))
        )
    leaks = build_index(spark, items, window_words=4).leaked_items(
        documents(spark, docs * 2)
    )
    assert collect_sorted(leaks) == sort_rows(expected)
    assert any(0 < leaked < windows for _, windows, leaked, _ in expected)


def test_joins_subset_of_hashes_without_python_udfs(spark):
    text = generate_text(1, 3000)
    index = build_index(spark, [(1, text)])
    assert index.fingerprints.count() < 0.4 * index.windows.count()
    marked = index.mark(documents(spark, [(1, text)]))
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(marked))
