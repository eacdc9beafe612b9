"""Streaming byte-level BPE encoder and decoder with constant memory.

Unread text can change earlier tokens only through a chain of merges, each with a later rank than
the previous one and one token further left. The longest such chain in the merge list is a
sufficient lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The
encoder merges within a fixed window and emits the tokens that end at least that far from the end
of the window, so its state does not grow with the length of a text or even of a single word.
"""

import codecs
import itertools
import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civiclake.llm.arrays import lengths_to_offsets
from civiclake.llm.corpus import extend

CHUNK_SIZE = 1 << 16

_NO_MERGE = sys.maxsize
_SHORT_PIECE_LENGTH = 64
_MAX_CACHED_PIECES = 400_000
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")

# Letters and numbers added in Unicode 15.1 and 16. Tokenizer files are interpreted with Unicode 16.
_NEWER_UNICODE_RANGES = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4"
    " 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D"
    " 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
# The characters with Unicode's White_Space property.
_WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pretokenizer_pattern(code_point_limit: int) -> re.Pattern:
    """Build the pre-tokenizer regex for text with code points below `code_point_limit`.

    The regex splits text into pieces; tokens never cross a piece boundary.
    """
    categories = [
        unicodedata.category(chr(code))[0] for code in range(code_point_limit)
    ]
    for category, spans in _NEWER_UNICODE_RANGES.items():
        for first, _, last in (span.partition("-") for span in spans.split()):
            for code in range(
                int(first, 16), min(int(last or first, 16) + 1, code_point_limit)
            ):
                categories[code] = category
    letter, number = (
        "".join(f"{chr(run.start())}-{chr(run.end() - 1)}" for run in runs)
        for runs in (
            re.finditer(f"{category}+", "".join(categories)) for category in "LN"
        )
    )
    return re.compile(
        f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{_WHITESPACE}{letter}{number}]+"
        f"|[{_WHITESPACE}]+(?![^{_WHITESPACE}])|[{_WHITESPACE}]+"
    )


# Character classes that exclude the astral planes match several times faster.
_BASIC_PIECES = _pretokenizer_pattern(0x10000)
_ALL_PIECES = _pretokenizer_pattern(sys.maxunicode + 1)


def _unicode_to_bytes() -> dict[int, int]:
    """Map the code points used in tokenizer files to the bytes they represent.

    Visible bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return dict(zip(visible, visible)) | dict(enumerate(remapped, 256))


def compute_lookahead_bytes(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change with further input.

    Instability starts at the end of the text. A merge propagates it to its left token if its right
    token starts with a token that an earlier merge has made unstable.
    """
    lookahead = {}
    known_tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if (
            left + right in known_tokens
            or left not in known_tokens
            or right not in known_tokens
        ):
            raise ValueError(
                "Each token must be made by one merge, before any merge that uses it"
            )
        known_tokens.add(left + right)
        tail_bytes = max(
            lookahead.get(right[:length], 0) for length in range(1, len(right) + 1)
        )
        lookahead[left] = max(lookahead.get(left, 0), len(left) + tail_bytes)
    return max(lookahead.values(), default=0)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. It is as large as its file and is serialised with the tasks."""

    spellings: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    lookahead: int

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a JSON file in the `tokenizers` format. Truncation and padding are ignored."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pretokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pretokenizer["add_prefix_space"]
            or not pretokenizer.get("use_regex", True)
            or any(map(model.get, options))
            or any(
                token[flag]
                for token in added
                for flag in ("lstrip", "rstrip", "single_word")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _unicode_to_bytes()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_ids = {token["content"]: token["id"] for token in added}
        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_ids
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls.of(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_ids,
        )

    @classmethod
    def of(
        cls,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_ids: dict[str, int],
    ) -> "Vocabulary":
        """Build a vocabulary from token ids and a list of merges in rank order."""
        special_tokens = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            spellings={token_id: token for token, token_id in ids.items()}
            | special_tokens,
            byte_ids=[ids[bytes([byte])] for byte in range(256)],
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[ids[left + right] for left, right in merges],
            special_ids=special_ids,
            lookahead=compute_lookahead_bytes(merges),
        )

    def merge(self, window: bytes) -> list[int]:
        """Apply BPE merges to `window` and return its token ids, assuming no input follows."""
        get_rank = self.ranks.get
        ids = [self.byte_ids[byte] for byte in window]
        ranks = [get_rank(pair, _NO_MERGE) for pair in itertools.pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            idx = ranks.index(min_rank)
            del ranks[idx], ids[idx]
            ids[idx] = merged_id = self.merged_ids[min_rank]
            if idx > 0:
                ranks[idx - 1] = get_rank((ids[idx - 1], merged_id), _NO_MERGE)
            if idx < len(ranks):
                ranks[idx] = get_rank((merged_id, ids[idx + 1]), _NO_MERGE)
        return ids


class _MergeCache(dict):
    """Maps a piece to its packed token ids, caching a bounded number of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.window = 2 * vocabulary.lookahead + max(
            map(len, vocabulary.spellings.values())
        )

    def stable_tokens(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the ids that further input cannot change and at most one window of leftover bytes."""
        ids, offset = [], 0
        while len(data) - offset > self.window:
            stable_until = offset + self.window - self.vocabulary.lookahead
            for token_id in self.vocabulary.merge(data[offset : offset + self.window]):
                if (
                    end := offset + len(self.vocabulary.spellings[token_id])
                ) > stable_until:
                    break
                ids.append(token_id)
                offset = end
        return ids, data[offset:]

    def all_tokens(self, data: bytes) -> bytes:
        """Return the packed token ids for bytes that end at a piece boundary."""
        ids, remainder = self.stable_tokens(data)
        return array("i", ids + self.vocabulary.merge(remainder)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        packed = self.all_tokens(piece.encode())
        if len(piece) <= _SHORT_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class Encoder:
    """Incrementally encodes text chunks of any size, emitting each token id once it is stable.

    Between chunks it buffers the few characters not yet assigned to a piece, plus at most one
    window of bytes from a long, incomplete piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merger = _MergeCache(vocabulary)
        self._special_ids = vocabulary.special_ids
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_reach = len(special_tokens[0]) - 1 if special_tokens else 0
        self.held_text, self.held_bytes = "", b""

    def feed(self, chunk: str, final: bool = False) -> array:
        """Encode a chunk and return the newly stable ids. `final` flushes state for a new text."""
        text = self.held_text + chunk
        ids = array("i")
        offset = 0
        safe_end = len(text) if final else len(text) - self._special_reach
        for special_match in self._specials.finditer(text):
            if special_match.start() < safe_end:
                self._emit(ids, text[offset : special_match.start()], ends=True)
                ids.append(self._special_ids[special_match[0]])
                offset = special_match.end()
        safe_end = max(offset, safe_end)
        self.held_text = (
            self._emit(ids, text[offset:safe_end], ends=final) + text[safe_end:]
        )
        return ids

    def _emit(self, ids: array, text: str, ends: bool) -> str:
        """Append the stable ids of text without special tokens; return the characters to buffer."""
        pieces = (_ALL_PIECES if _ASTRAL.search(text) else _BASIC_PIECES).findall(text)
        pending = []
        # The pre-tokenizer looks ahead at most two characters past a piece.
        while pieces and not ends and sum(map(len, pending)) < 2:
            pending.insert(0, pieces.pop())
        if pieces and self.held_bytes:
            ids.frombytes(
                self._merger.all_tokens(self.held_bytes + pieces.pop(0).encode())
            )
            self.held_bytes = b""
        ids.frombytes(b"".join(map(self._merger.__getitem__, pieces)))
        if pending and len(pending[0]) > _SHORT_PIECE_LENGTH:
            # Three characters are enough for the pre-tokenizer to resume the same type of piece.
            data, pending[0] = (
                self.held_bytes + pending[0][:-3].encode(),
                pending[0][-3:],
            )
            stable_ids, self.held_bytes = self._merger.stable_tokens(data)
            ids.extend(stable_ids)
        return "".join(pending)


class Decoder:
    """Incrementally decodes chunks of token ids, buffering at most one partial UTF-8 character.

    Invalid byte sequences are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self.held_bytes = b""

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Decode ids and return the completed characters. `final` flushes state for a new text."""
        data = self.held_bytes + b"".join(
            map(self._spellings.get, ids, itertools.repeat(b""))
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.held_bytes = data[consumed:]
        return text


def _stream(codec: Encoder | Decoder, data: Sequence) -> list:
    """Feed `data` to an encoder or decoder in chunks and return the output of each chunk."""
    starts = range(0, max(len(data), 1), CHUNK_SIZE)
    return [
        codec.feed(data[idx : idx + CHUNK_SIZE], final=idx == starts[-1])
        for idx in starts
    ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` for each `text`. With `round_trip`, also decode them into `decoded`.

    No special tokens are added, but any that appear literally in a text map to their ids. Null or
    empty texts have no tokens, and texts are never truncated. Merges of equal rank are applied left
    to right. Rows are encoded independently, so duplicates and null ids need no special handling.
    Empty input produces empty output, and other columns are preserved.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_batch(texts: pa.Array) -> dict:
        packed = [b"".join(_stream(encoder, text or "")) for text in texts.to_pylist()]
        rows = [memoryview(ids).cast("i") for ids in packed]
        token_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, rows))),
            np.frombuffer(b"".join(packed), np.int32),
        )
        decoded = (
            ["".join(_stream(decoder, ids)) for ids in rows] if round_trip else None
        )
        return {"token_ids": token_ids, "decoded": decoded}

    fields = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return extend(docs, "text", encode_batch, fields)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded`, including special tokens. Null becomes an empty string."""
    decoder = Decoder(vocabulary)

    def decode_batch(token_ids: pa.Array) -> dict:
        return {
            "decoded": [
                "".join(_stream(decoder, ids.as_py() or [])) for ids in token_ids
            ]
        }

    return extend(df, "token_ids", decode_batch, "decoded string")
