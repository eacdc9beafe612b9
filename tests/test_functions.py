"""Test column functions against explicit cases and pure Python reference implementations."""

import json
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.functions.dates import leading_day, parse_date, whole_year
from civiclake.functions.identifiers import stable_id
from civiclake.functions.json import is_json_object, is_json_value
from civiclake.functions.numbers import (
    parse_italian_number,
    parse_yes_no,
    plain_number,
    safe_ratio,
)
from civiclake.functions.text import (
    canonical_name,
    clean_code,
    clean_text,
    normalize_column_name,
    normalize_header,
)
from tests.support import evaluate, make_df, collect_sorted


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def cleaned(text: str) -> str | None:
    return " ".join(unicodedata.normalize("NFKC", text).split()) or None


def test_clean_text(spark):
    cases = {
        " a\t\xa0b ": "a b",
        "ﬁne": "fine",
        "e\u0300": "è",
        "Ｃ\x1fx\n": "C x",
        "a  b": "a b",
    }
    assert_cases(
        spark, clean_text, cases | dict.fromkeys([None, "", " ", "\u2003\x85"])
    )


def test_clean_text_matches_python_on_all_assigned_code_points(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [f"{c}a{c}b" for c in assigned]
    assert evaluate(spark, clean_text, texts) == list(map(cleaned, texts))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aE .\t\n\x1c\xa0\u2028\u0300\u0327ÀﬁＣ½´ß", max_size=8), min_size=100
    )
)
def test_normalization_matches_python_on_mixed_text(spark, texts):
    assert evaluate(spark, clean_text, texts) == list(map(cleaned, texts))
    assert evaluate(spark, normalize_header, texts) == list(
        map(normalize_column_name, texts)
    )


def test_clean_text_fully_normalizes_long_input(spark):
    words = "parola " * 200_000
    assert (
        evaluate(spark, clean_text, [words + "fine", words + "\tﬁne"])
        == [words + "fine"] * 2
    )


def test_canonical_name(spark):
    cases = {
        "A.S.L. Nord-1": "A S L NORD 1",
        "citta\u0300  d'Alba": "CITTÀ D'ALBA",
        'a_b/c\\d;e:f , "g"': 'A B C D E F "G"',
        "Straße – uno": "STRASSE – UNO",
        "...": "",
        None: None,
    }
    assert_cases(spark, canonical_name, cases)


def test_clean_code(spark):
    assert_cases(
        spark,
        clean_code,
        {" c_H 501 ": "c_H501", ".0": "", "1.0.0": "1.0", "1. 0": "1.0"},
    )
    padding_cases = {
        "58091.0": "058091",
        "1 272": "001272",
        "-12": "-00012",
        "+": "+00000",
        " ": None,
    }
    assert_cases(
        spark,
        lambda code: clean_code(code, 6),
        padding_cases | {".0": "000000", "1234567": "1234567"},
    )


def test_normalize_header(spark):
    cases = {
        " Città (sede) ": "citta_sede",
        "TipoMail1": "tipomail1",
        "#": "",
        None: None,
    }
    assert_cases(spark, normalize_header, cases)


def test_plain_number(spark):
    valid_cases = {"12": 12.0, " -1.5e2 ": -150.0, ".5": 0.5, "+5.": 5.0, "0": 0.0}
    invalid_inputs = [
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1_0",
        ":",
        ".",
        "",
        "1\n",
        None,
    ]
    assert_cases(spark, plain_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_italian_number(spark):
    valid_cases = {
        "€ 1.234,56": 1234.56,
        "12,5%": 12.5,
        "1.234": 1.234,
        "-1\xa0000,0": -1000.0,
    }
    assert_cases(
        spark,
        parse_italian_number,
        valid_cases | dict.fromkeys(["1.234.567", "€", "1,2,3", " "]),
    )


def test_strict_number_parsing_includes_invalid_value_in_error(spark):
    def parse_strict(column):
        return parse_italian_number(column, strict=True)

    assert evaluate(spark, parse_strict, ["1,5", " ", None]) == [1.5, None, None]
    with pytest.raises(Exception, match="Not a valid amount: 'gratuito'"):
        evaluate(spark, parse_strict, ["1,5", "gratuito"])


def test_parse_yes_no(spark):
    assert_cases(
        spark,
        parse_yes_no,
        {"TRUE ": True, "false": False, "1": None, "": None, None: None},
    )


def test_safe_ratio(spark):
    pairs = [(1.0, 4.0), (0.0, 4.0), (1.0, 0.0), (1.0, None), (1.0, float("nan"))]
    ratios_df = make_df(spark, "a double, b double", pairs).select(safe_ratio("a", "b"))
    assert [row[0] for row in ratios_df.collect()] == [0.25, 0.0, None, None, None]


def test_parse_date(spark):
    valid_cases = {
        "03/04/2024": date(2024, 4, 3),
        "12/25/2024": date(2024, 12, 25),
        "2024-03-04": date(2024, 3, 4),
        " 2024-03-04T99:99 ": date(2024, 3, 4),
        "1.2.0001": date(1, 2, 1),
        "29-2-2024": date(2024, 2, 29),
    }
    invalid_inputs = [
        "31/02/2024",
        "2024-13-01",
        "0000-01-01",
        "1/1/0000",
        "1/2-2024",
        "2024-3-4",
    ]
    assert_cases(
        spark,
        parse_date,
        valid_cases
        | dict.fromkeys([*invalid_inputs, "2024-03-04x", "1/2/2024 9:00", None]),
    )


def test_parses_dates_and_years_from_periods(spark):
    assert_cases(
        spark,
        leading_day,
        {"2026-01-05T02:00": date(2026, 1, 5), "2026-02-30": None, "x": None},
    )
    assert_cases(
        spark, whole_year, {"2024": 2024, "2024-Q1": None, "２０２４": None, "": None}
    )


def test_stable_id(spark):
    df = make_df(
        spark, "code string, name string", [(" c_h501", "COMUNE DI  ROMA"), (None, "")]
    )
    assert collect_sorted(df.select(stable_id("authority", "code", "name"))) == [
        ("authority_a64f93f81ba060cdfbe6",),
        ("authority_c485fa76daa7c123bbaf",),
    ]


def test_json_validation_matches_python(spark):
    # Synthetic documents, most of them deliberately malformed.
    valid_json = '{"a": [1, 2.5e3, {"b": null}], "c": "x\\u00e8\\"]"}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json + suffix
        for suffix in (" ", "x", "]", ",1", ",{}", ',{"__seal":1}]', valid_json)
    ]
    texts += [
        "null",
        "1 2",
        "[]",
        "[{}]",
        '{"a":NaN,"a":2}',
        "{'a':1}",
        '{"a":oops,"b":1}',
        "[1,]",
    ]
    texts += ['{"a":"\x01"}', '{"a":"\\x"}', "\ufeff{}", '{"a":01}', '"{}"', "/**/{}"]
    infinities = ("INF", "+INF", "-INF", "Infinity", "+Infinity", "-Infinity", '"+INF"')
    texts += [f'{{"a":{token}}}' for token in infinities]

    def get_json_type(text: str) -> type | None:
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    json_types = list(map(get_json_type, texts))
    assert evaluate(spark, is_json_value, texts) == [
        json_type is not None for json_type in json_types
    ]
    assert evaluate(spark, is_json_object, texts) == [
        json_type is dict for json_type in json_types
    ]
