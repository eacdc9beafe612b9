import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm import arrays
from civiclake.llm.arrays import Words
from tests.llm.corpora import words

TEXTS = st.lists(st.none() | st.text("aAé \t\n\v\x00\xa0", max_size=40), max_size=6)


@given(TEXTS, st.booleans())
def test_words_and_hashes_match_reference_split(texts, lower):
    parsed = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [words(text, lower) for text in texts]
    decoded = [
        bytes(parsed.content[start:end]).decode()
        for start, end in zip(parsed.starts, parsed.stops)
    ]
    assert decoded == sum(expected, [])
    assert np.diff(parsed.offsets).tolist() == list(map(len, expected))
    hashes = parsed.hashes().tolist()
    assert len(set(zip(decoded, hashes))) == len(set(decoded)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    block_a, block_b = "a" * 8, "b" * 8
    long_words = [
        "x" * 99_999 + "1",
        "x" * 99_999 + "2",
        block_a + block_a + block_b,
        block_a + block_b + block_a,
    ]
    assert len(set(Words.of(pa.array(long_words)).hashes())) == 4


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 21))
def test_window_hashes_are_equal_iff_windows_are_equal(values, width):
    hashes = arrays.window_hashes(
        arrays.mix64(np.array(values, np.int64)), width
    ).tolist()
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_split_batches_keeps_all_texts_intact():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 25, "cc", "", "d" * 9, "e"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.split_batches([batch, batch[:0]], 10)
    ]
    assert chunks == [["aaaa", None, "b" * 25], ["cc"], ["", "d" * 9], ["e"]]
