import random
from collections import Counter

from pyspark.sql import functions as F

from civiclake.llm.cascade import Cascade, RuleProfile
from civiclake.llm.quality_rules import ALL_RULES, text_measures
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, words
from tests.support import evaluate, get_physical_plan, collect_sorted


def plain_measures(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_starts = [i for i, window in enumerate(windows) if counts[window] > 1]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeated_starts for offset in range(8)}
        ),
    }


def test_text_measures_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a ", "b\n", "\n", "\N{GRINNING FACE}<\xa0\r\n"]
    texts = ["".join(rng.choices(parts, k=length)) for length in range(150)]
    texts += [
        None,
        "",
        "x " * 8,
        "x " * 9,
        f"{generate_text(1, 9)} {generate_text(2, 100_000)} {generate_text(1, 9)}",
    ]
    assert evaluate(spark, text_measures, texts) == list(map(plain_measures, texts))


def test_each_rule_rejects_only_its_target_defect(spark):
    clean_text = generate_text(1, 100)
    # The low-quality samples are synthetic.
    texts = {
        None: clean_text,
        "too_few_words": generate_text(1, 19),
        "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
        "many_symbols": clean_text.replace(" ", " | "),
        "many_exclamations": clean_text.replace(" ", "!! "),
        "many_capitals": clean_text.upper(),
        "broken_encoding": clean_text.replace("e", "\N{REPLACEMENT CHARACTER}"),
        "repeated_lines": "".join(
            f"{'click' * 4} here\n{word}\n" for word in clean_text.split()
        ),
        "odd_word_length": " ".join(clean_text),
    }

    def get_failed_rules(text: str):
        names = (F.when(rule(F.col(text)), name) for name, rule in ALL_RULES.items())
        return F.array_compact(F.array(*names))

    assert evaluate(spark, get_failed_rules, texts.values()) == [
        [name] if name else [] for name in texts
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_rule(text):
        return (F.sha2(F.repeat(text, 200_000), 512) != "") & (text != "keep")

    rules = {
        "never": lambda text: text == "other",
        "dear": expensive_rule,
        "cheap": lambda text: text == "junk",
    }
    docs = documents(spark, enumerate(["junk", "junk", "poor", "keep"] * 100))
    steps = Cascade.calibrate(docs, rules).steps
    assert [(step.name, step.selectivity) for step in steps] == [
        ("cheap", 0.5),
        ("dear", 0.75),
        ("never", 0.0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = RuleProfile(
        "trap", lambda text: F.raise_error(text).isNull(), 0.1, 5.0
    )
    cascade = Cascade(
        [raising_rule, RuleProfile("first", lambda text: text != "", 0.1, 1.0)]
    )
    assert evaluate(spark, cascade.rejected_by, ["a", "b"]) == ["first", "first"]


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    boundary_text = (
        f"{generate_text(2, 15)} one {generate_text(3, 68)} two {generate_text(2, 15)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 20)),
        (3, generate_text(1, 20)),
        (None, boundary_text),
    ]
    rows += [
        (4, generate_text(4, 100_000)),
        (5, f"{generate_text(4, 50_000)} {'spam ' * 50_000}"),
    ]
    docs = corpora.with_colliding_columns(documents(spark, rows))
    filtered = Cascade.calibrate(docs).keep(docs)
    assert collect_sorted(filtered, "doc_id") == [(3,), (3,), (4,), (None,)]
    assert filtered.columns == docs.columns
    assert not any(
        marker in get_physical_plan(filtered)
        for marker in ("Python", "InArrow", "InPandas")
    )


def test_empty_table_preserves_rule_order(spark):
    docs = documents(spark, [])
    cascade = Cascade.calibrate(docs)
    assert [step.name for step in cascade.steps] == list(ALL_RULES)
    assert cascade.keep(docs).isEmpty()
