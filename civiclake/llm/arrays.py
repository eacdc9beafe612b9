"""Vectorized helpers for tokenization, hashing and segmented array operations within a task.

Each task processes one batch at a time: a few megabytes of complete texts in flat NumPy arrays.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _HASH_MULTIPLIER + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert segment offsets to a segment ID for each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into a single array."""
    lengths = np.maximum(stops - starts, 0)
    ends = np.cumsum(lengths)
    return np.repeat(starts + lengths - ends, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into an Arrow binary array with one element per segment."""
    offsets_buf = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    data_buf = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    blobs = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buf, data_buf]
    )
    return blobs.cast(pa.binary())


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. Nulls become empty."""
    blobs = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(blobs).to_numpy())
    if offsets[-1] == 0:
        return np.zeros(0, dtype), offsets
    _, offsets_buf, data_buf = blobs.buffers()
    start = np.frombuffer(offsets_buf, np.int64)[blobs.offset]
    values = np.frombuffer(data_buf, np.uint8)[start : start + offsets[-1]].view(dtype)
    return values, offsets // values.itemsize


def iter_batch_slices(
    values: pa.Array, target_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of roughly `target_size` bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = run_offsets(starts // target_size).tolist()
    return map(slice, boundaries, boundaries[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = BATCH_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds roughly `target_size` bytes or list items in column `by`."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch[by], target_size):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where word `i` is `content[starts[i]:stops[i]]`.

    Text `t` starts at byte offset `bounds[t]` and word index `offsets[t]`.
    """

    content: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE
    ) -> "Words":
        """Tokenize texts on ASCII `separators`. `lower` lowercases A-Z. Nulls yield no words."""
        content, bounds = from_blobs(texts, np.uint8)
        # Delimit texts with a space, and pad the end so the last word can be read as 8 bytes.
        raw = np.insert(content, bounds[1:], ord(" ")).tobytes() + b" " * 8
        bounds = bounds + np.arange(len(bounds))
        in_word = bytes(byte not in separators for byte in range(256))
        edges = np.flatnonzero(
            np.diff(np.frombuffer(raw.translate(in_word), bool), prepend=False)
        )
        starts = edges[0::2].copy()
        stops = edges[1::2].copy()
        content = np.frombuffer(raw.lower() if lower else raw, np.uint8)
        return cls(content, bounds, starts, stops, np.searchsorted(starts, bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(stops - starts, 8)]
            )

        lengths = self.stops - self.starts
        hashes = hash_chunks(self.starts, self.stops)
        long_word_idx = np.flatnonzero(lengths > 8)
        offsets = lengths_to_offsets((lengths[long_word_idx] - 1) // 8)
        segment_ids = offsets_to_segment_ids(offsets)
        byte_offsets = 8 * (np.arange(len(segment_ids)) - offsets[segment_ids] + 1)
        tail_hashes = hash_chunks(
            self.starts[long_word_idx][segment_ids] + byte_offsets,
            self.stops[long_word_idx][segment_ids],
        )
        hashes[long_word_idx] += np.add.reduceat(
            combine_hashes(tail_hashes, byte_offsets.astype(np.uint64)), offsets[:-1]
        )
        return combine_hashes(hashes, lengths.astype(np.uint64))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of `width` words within a single text."""
        return concat_ranges(self.offsets[:-1], self.offsets[1:] - width + 1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def distinct_per_segment(
    values: np.ndarray, segment_ids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate values within each segment, returning the values and segment offsets."""
    order = np.argsort(segment_ids, kind="stable")
    values = values[order]
    segment_ids = segment_ids[order]
    bounds = run_offsets(segment_ids).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    unique_idx = run_offsets(segment_ids, values)[:-1]
    return values[unique_idx], np.searchsorted(
        segment_ids[unique_idx], np.arange(num_segments + 1)
    )
