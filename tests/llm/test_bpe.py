import itertools
import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from civiclake.llm import bpe
from civiclake.llm.jobs import TOKENIZER_FILE, load_vocabulary
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text

PARTS = [
    *" \n\t\xa0\x1c'lresa1.é日\N{GRINNING FACE}",
    "<|endoftext|>",
    "<|end",
    "'ll",
    "the",
]
RUNS = st.tuples(st.sampled_from(PARTS), st.sampled_from([1, 1, 1, 2, 3, 70]))
TEXTS = st.lists(RUNS).map(
    lambda runs: "".join(part * repeats for part, repeats in runs)
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def feed_in_chunks(codec, data, chunk_size: int) -> list:
    outputs = [
        codec.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    return list(itertools.chain(*outputs, codec.feed(data[:0], final=True)))


@settings(max_examples=400)
@given(TEXTS, st.sampled_from([1, 2, 5, 33, 10_000]))
def test_encoder_matches_reference_tokenizer_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    assert (
        feed_in_chunks(encoder, text, chunk_size)
        == library.encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)), st.integers(1, 4))
def test_decoder_matches_reference_tokenizer(vocabulary, library, ids, chunk_size):
    decoded = "".join(feed_in_chunks(bpe.Decoder(vocabulary), ids, chunk_size))
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_pre_tokenization_matches_reference_for_all_code_points(library):
    code_points = itertools.chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    text = "".join(map(chr, code_points))
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    pieces = bpe._ALL_PIECES.finditer(text)
    assert [piece.span() for piece in pieces] == expected


@pytest.mark.parametrize("alphabet", ["a", "etaoin", "-=.", "01", " \n", "日本é"])
def test_long_word_is_encoded_incrementally_in_bounded_memory(
    vocabulary, library, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder, ids = bpe.Encoder(vocabulary), []
    for start in range(0, len(text), 100):
        ids += encoder.feed(text[start : start + 100])
        assert (
            len(encoder.held_text) < 100
            and len(encoder.held_bytes) <= 3 * vocabulary.lookahead
        )
    assert ids + list(encoder.feed("", final=True)) == library.encode(text).ids


def test_lookahead_covers_right_to_left_merge_chain():
    merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert bpe.compute_lookahead_bytes(merges) == 4
    assert bpe.compute_lookahead_bytes(merges[::-1]) == 1
    with pytest.raises(ValueError, match="before any merge"):
        bpe.compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])


@given(st.randoms(use_true_random=True))
def test_lookahead_is_sufficient_for_any_merge_list(rng):
    tokens, merges = [b"a", b"b", b"c"], []
    for _ in range(rng.randrange(1, 14)):
        left, right = rng.choices(tokens, [4 ** -len(token) for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    ids = {bytes([byte]): byte for byte in range(256)} | dict(
        zip(tokens[3:], itertools.count(256))
    )
    small_vocabulary = bpe.Vocabulary.of(ids, merges, {})
    text = b"".join(rng.choices(tokens, k=200))
    assert feed_in_chunks(
        bpe.Encoder(small_vocabulary), text.decode(), 7
    ) == small_vocabulary.merge(text)


def test_pickled_encoder_works_without_package_installed(encoder, library, tmp_path):
    script = (
        "import pickle, sys; print(*pickle.load(sys.stdin.buffer).feed('a test', True))"
    )
    command = [sys.executable, "-E", "-c", script]
    stdout = subprocess.check_output(
        command, input=cloudpickle.dumps(encoder), cwd=tmp_path
    )
    assert list(map(int, stdout.split())) == library.encode("a test").ids


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [(1, None), (2, ""), (None, "a<|endoftext|>\x00"), (3, "é"), (3, "é")]
    rows.append((4, generate_text(1, 60_000)))
    docs = corpora.with_colliding_columns(documents(spark, rows))
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).cache()
    corpora.assert_other_columns_preserved(result, "token_ids")
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.token_ids == library.encode(row.text or "").ids
        assert row.decoded == (row.text or "")
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
