"""Word-level longest common subsequence (LCS) length, the basis of a minimal diff."""

from collections.abc import Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName

BLOCK_WORDS = 8192


def lcs_length(old: Sequence, new: Sequence, block_size: int = BLOCK_WORDS) -> int:
    """Compute the exact LCS length with the bit-vector algorithm of Crochemore et al. (2001).

    Each row of the dynamic programming table is one integer, so a word takes a few additions rather
    than a loop. Columns are processed in blocks, with carries propagated between them, to keep
    memory usage linear.
    """
    prefix_length = len(commonprefix([old, new]))
    old = old[prefix_length:][::-1]
    new = new[prefix_length:][::-1]
    suffix_length = len(commonprefix([old, new]))
    old = old[suffix_length:]
    new = new[suffix_length:]
    length = prefix_length + suffix_length
    carries = bytearray(len(new))
    for block_start in range(0, len(old), block_size):
        block = old[block_start : block_start + block_size]
        match_masks = {}
        for bit, word in enumerate(block):
            match_masks[word] = match_masks.get(word, 0) | 1 << bit
        row = block_mask = (1 << len(block)) - 1
        for i, word in enumerate(new):
            matches = row & match_masks.get(word, 0)
            total = row + matches + carries[i]
            row, carries[i] = (total | row - matches) & block_mask, total >> len(block)
        length += len(block) - row.bit_count()
    return length


def word_lcs_length(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the LCS length of two texts split on spaces, or null if either is null."""

    def compute_lcs_lengths(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        lengths = (
            None if None in pair else lcs_length(*(text.split(" ") for text in pair))
            for pair in zip(old_texts.to_pylist(), new_texts.to_pylist())
        )
        return pa.array(lengths, pa.int64())

    return F.arrow_udf(compute_lcs_lengths, "bigint")(old, new)
