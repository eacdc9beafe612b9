"""Test amendment word diffs against a dynamic programming LCS reference. All texts are synthetic."""

import unicodedata

from hypothesis import given
from hypothesis import strategies as st

from civiclake.operators.common.word_diff import lcs_length
from civiclake.operators.legal.legislation import compute_amendment_effects
from civiclake.plans import legal, legal_sql
from tests.support import assert_matches_sql, make_df, read_input, collect_sorted

WORDS = st.lists(st.sampled_from("abcd"), max_size=30)


def reference_dp_score(old: list, new: list) -> int:
    row = [0] * (len(new) + 1)
    for old_word in old:
        prev_row, row = row, [0]
        for i, new_word in enumerate(new):
            row.append(
                prev_row[i] + 1
                if old_word == new_word
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


@given(WORDS, WORDS, st.integers(1, 40))
def test_bit_parallel_lcs_matches_dp_reference(old, new, block_size):
    assert lcs_length(old, new, block_size) == reference_dp_score(old, new)


def test_amendment_effects_match_worked_example(spark):
    words = [f"w{i}" for i in range(30_000)]
    versions = [
        ("a", "1", "2020-01-01", "1", "superseded harvest"),
        ("a", "1", "2020-01-01", "2", "Il  RINNOVO avviene subito."),
        ("b", "1", "2021-03-04", "1", "same day, smaller id"),
        ("c", "1", "04/03/2021", "1", "il pagamento avviene entro 30 giorni"),
        ("d", "1", "2022-01-01", "1", " "),
        ("e", "1", "never", "1", "undated"),
        ("x", None, "2020-01-01", "1", " ".join(words)),
        ("y", None, "2021-01-01", "1", " ".join(words[10_000:] + words[:10_000])),
    ]
    columns = (
        "provision_id",
        "article",
        "valid_from",
        "retrieved_at",
        "provision_text",
    )
    df = make_df(
        spark,
        "legal_provisions",
        [dict(zip(columns, row), act_id="A") for row in versions],
    )
    assert collect_sorted(
        compute_amendment_effects(df).drop("act_id", "valid_from")
    ) == [
        ("c", "a", 4, 2, ["deadline"], ["renewal"]),
        ("d", "c", None, None, None, None),
        ("y", "x", 10_000, 10_000, [], []),
    ]


def test_sample_data_matches_sql_and_dp_reference(spark, sample_dir):
    effects_df = legal.amendment_effects(spark, sample_dir).cache()
    net_changes_df = effects_df.withColumn(
        "words_added", effects_df.words_added - effects_df.words_removed
    )
    net_changes_df = net_changes_df.withColumnRenamed(
        "words_added", "words_gained"
    ).drop("words_removed")
    assert_matches_sql(net_changes_df, sample_dir, legal_sql.AMENDMENT_NET_CHANGES)

    provisions = sorted(
        read_input(sample_dir, "legal_provisions"), key=lambda row: row["retrieved_at"]
    )
    texts = {row["provision_id"]: row["provision_text"] or "" for row in provisions}
    words = {
        key: unicodedata.normalize("NFKC", texts[key]).lower().split() for key in texts
    }
    for row in effects_df.dropna().collect():
        old = words[row.previous_provision_id]
        new = words[row.provision_id]
        if len(old) * len(new) < 10**6:
            assert row.words_added == len(new) - reference_dp_score(old, new)
