import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm.spotsigs import SpotSigs, fingerprint, jaccard_similarity
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, make_df


def reference_signatures(text: str | None, config: SpotSigs = SpotSigs()) -> set[tuple]:
    tokens = re.findall("[a-z0-9]+", (text or "").lower())
    stop_words = {*config.anchors, *config.function_words}
    anchors = [i for i, word in enumerate(tokens) if word in config.anchors]
    covered_positions = {
        i + offset for i in anchors for offset in range(-config.reach, config.reach + 1)
    }
    starts = [*anchors, *set(range(len(tokens))) - covered_positions]
    chains = (
        [word for word in tokens[i + 1 :] if word not in stop_words] for i in starts
    )
    return {
        (
            tokens[i],
            *chain[config.distance - 1 :: config.distance][: config.chain_length],
        )
        for i, chain in zip(starts, chains)
    }


def test_signatures_are_anchors_followed_by_content_words():
    signatures = reference_signatures(
        "At the gate of a city, the", SpotSigs(chain_length=2)
    )
    assert signatures == {("the", "gate", "city"), ("a", "city"), ("the",)}


@given(
    st.lists(
        st.lists(st.sampled_from("The a of x y, z".split())).map(" ".join), max_size=4
    ),
    st.builds(
        SpotSigs,
        chain_length=st.integers(1, 3),
        distance=st.integers(1, 2),
        reach=st.integers(0, 9),
    ),
)
def test_hashed_signature_overlaps_match_reference(texts, config):
    hashes, offsets = config.sets(pa.array(texts, pa.string()))
    hashed = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    reference = [reference_signatures(text, config) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


def test_similarity_ignores_boilerplate_and_detects_change_at_end_of_long_text(spark):
    article = generate_text(1, 200)
    long_text = generate_text(2, 900_000)
    pairs = [
        (1, article, f"Home | News | Login\n{article.upper()}"),
        (2, "the red fox ran. the old dog sat", "the red fox ran. the big cat sat"),
        (3, "red fox", "old dog"),
        (4, None, ""),
        (5, None, "word"),
        (6, long_text, f"{long_text} the very last words"),
    ]
    signatures_df = make_df(
        spark, "id int, one string, other string", pairs
    ).withColumns({name: SpotSigs().signatures(name) for name in ("one", "other")})
    same_fingerprint = fingerprint("one") == fingerprint("other")
    *short_rows, long_row = sorted(
        signatures_df.select(
            "id", jaccard_similarity("one", "other"), same_fingerprint
        ).collect()
    )
    expected = [
        (1, 1.0, True),
        (2, 1 / 3, False),
        (3, 0.0, False),
        (4, 1.0, True),
        (5, 0.0, False),
    ]
    assert short_rows == expected
    assert 0.9999 < long_row[1] < 1 and not long_row[2]


def test_near_duplicates_match_brute_force_with_edge_case_rows(spark):
    rows = list(
        enumerate([*corpora.generate_near_duplicates(3, 150), None, "", "...", "..."])
    )
    sets = {doc_id: reference_signatures(text) for doc_id, text in rows}
    docs = corpora.with_colliding_columns(
        documents(spark, [*rows, rows[0], (None, "the end")])
    )
    expected = [*corpora.brute_force_clusters(sets, 75), (None, 1, None, 0)]
    assert_same_rows(SpotSigs().near_duplicates(docs, block_sets=10), expected)


def test_classes_match_brute_force_without_link_counts(spark):
    base = generate_text(1, 400).split()
    variants = [" ".join(base[:gap] + base[gap + 1 :]) for gap in range(0, 400, 4)]
    rows = list(
        enumerate([*corpora.generate_near_duplicates(3, 150), *variants, None, ""])
    )
    sets = {doc_id: reference_signatures(text) for doc_id, text in rows}
    result = SpotSigs().near_duplicates(
        documents(spark, rows), block_sets=4, count_links=False
    )
    assert_same_rows(
        result, [row[:3] for row in corpora.brute_force_clusters(sets, 75)]
    )


def test_shared_footer_does_not_cluster_texts_without_anchors(spark):
    def make_text_with_footer(stem: str) -> str:
        return (
            " ".join(f"{stem}{i}" for i in range(60)) + " Follow the site for more news"
        )

    rows = [
        (1, make_text_with_footer("слово")),
        (2, make_text_with_footer("текст")),
        (3, f"Новое {make_text_with_footer('слово')}"),
    ]
    classes = (
        SpotSigs().near_duplicates(documents(spark, rows)).select("doc_id", "class_id")
    )
    assert_same_rows(classes, [(1, 1), (2, 2), (3, 1)])


def test_empty_input(spark):
    docs = documents(spark, [])
    assert SpotSigs().near_duplicates(docs).isEmpty()
    assert docs.select(SpotSigs().signatures("text")).collect() == []
