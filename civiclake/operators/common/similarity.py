"""An exact edit-distance similarity self-join that uses blocking to avoid comparing all pairs.

If a string is split into k + 1 segments, every string within k edits contains at least one of them
at nearly the same position (Li et al., "Pass-Join", 2011). Strings that share a segment form a
block. Small blocks are compared pairwise. In a large block, such as names with a common prefix, the
shared segment is removed, which preserves distances, and the remainder is split recursively.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import evaluate_once, alias_columns, named_struct
from civiclake.operators.common.columns import with_columns_evaluated_once
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.session import get_shuffle_partitions
from civiclake.storage import checkpoint, stage

_BLOCK = ["block", "length"]
_LONG_TEXT = 200


def _parity_signature(text: str) -> Column:
    """Build a bitmask with one bit per character bucket, set if the bucket's count is odd.

    An edit flips at most two bits, so most pairs can be pruned without comparing their strings.
    """
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("bigint"),
        lambda acc, char: acc.bitwiseXOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )


def _split_blocks(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each block member to one sub-block per segment and valid shift.

    A block's anchors all have `length` characters remaining and are segmented at fixed positions.
    The other members, of equal or greater length, probe for the anchors' segments.
    """
    rest, length, segment, shift = map(F.col, ("rest", "length", "piece", "shift"))
    segment_shifts = [
        named_struct(piece=F.lit(index), shift=F.lit(offset))
        for index in range(max_edits + 1)
        for offset in range(-index, index + 1)
    ]
    start, end = (
        (i * length / (max_edits + 1)).cast("int") + shift
        for i in (segment, segment + 1)
    )
    columns = {
        "block": F.xxhash64(
            "block", segment, F.substring(rest, start + 1, end - start)
        ),
        "length": length - (end - start),
        "rest": F.concat(F.left(rest, start), F.substr(rest, end + 1)),
        "anchor": F.col("anchor") & (shift == 0),
    }
    return (
        members.select("*", F.inline(F.array(*segment_shifts)))
        .where(
            (F.abs(F.length(rest) - length - shift) <= max_edits - segment)
            & (start >= 0)
        )
        .select("group", "text", "parities", *alias_columns(columns))
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    matches = F.zip_with(
        F.split(one, ""), F.split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(matches, False), False).cast("int") - 1


def _bounded_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds `max_edits`.

    Spark's implementation is quadratic in string length even with a threshold, so the common prefix
    and suffix are trimmed from long strings first.
    """

    def compute_trimmed_distance(affixes: Column) -> Column:
        trim_length = F.least(
            affixes.head + affixes.tail, F.length(one), F.length(other)
        )
        trimmed = (
            F.substring(s, affixes.head + 1, F.length(s) - trim_length)
            for s in (one, other)
        )
        return F.levenshtein(*trimmed, max_edits)

    affix_lengths = named_struct(
        head=_common_prefix_length(one, other),
        tail=_common_prefix_length(F.reverse(one), F.reverse(other)),
    )
    distance = F.levenshtein(one, other, max_edits)
    return F.when(F.length(one) < _LONG_TEXT, distance).otherwise(
        evaluate_once(affix_lengths, compute_trimmed_distance)
    )


def _trim_common_affixes(members: DataFrame) -> DataFrame:
    """Trim the prefix and suffix common to a whole block, as they do not affect edit distances."""
    rest, length, prefix_length, suffix_length = map(
        F.col, ("rest", "length", "head", "tail")
    )
    affix_lengths = members.groupBy(*_BLOCK).agg(
        _common_prefix_length(F.min(rest), F.max(rest)).alias("head"),
        _common_prefix_length(F.min(F.reverse(rest)), F.max(F.reverse(rest))).alias(
            "tail"
        ),
    )
    trim_length = F.least(prefix_length + suffix_length, length)
    return adaptive_lookup(members, stage(affix_lengths), _BLOCK, ["text"]).withColumns(
        {
            "rest": F.substring(rest, prefix_length + 1, F.length(rest) - trim_length),
            "length": length - trim_length,
        }
    )


def _iter_leaf_blocks(
    members: DataFrame, max_edits: int, block_limit: int
) -> Iterator[DataFrame]:
    """Split blocks repeatedly, yielding the members of the leaf blocks at each depth.

    A small block has a single part. An oversized block with at most `max_edits` characters left
    cannot be split further, so it is hash-partitioned into `parts` of about `block_limit` rows.
    """
    can_split = F.col("length") > max_edits
    for depth in itertools.count():
        sub_blocks = _split_blocks(members, max_edits)
        sizes = sub_blocks.groupBy(*_BLOCK).agg(
            F.count("*").alias("count"), F.max("anchor").alias("has_anchor")
        )
        oversized = checkpoint(sizes.where(F.col("count") > block_limit))
        yield adaptive_lookup(
            sub_blocks, oversized, _BLOCK, ["text"], "left_anti"
        ).withColumn("parts", F.lit(1))
        anchored = oversized.where("has_anchor")
        num_splittable, num_unsplittable = anchored.agg(
            F.count_if(can_split), F.count_if(~can_split)
        ).first()
        if num_unsplittable:
            num_parts = F.ceil(F.col("count") / block_limit).alias("parts")
            unsplittable = anchored.where(~can_split).select(*_BLOCK, num_parts)
            yield adaptive_lookup(sub_blocks, unsplittable, _BLOCK, ["text"], "inner")
        if not num_splittable:
            return
        splittable = anchored.where(can_split)
        members = checkpoint(
            adaptive_lookup(sub_blocks, splittable, _BLOCK, ["text"], "left_semi")
        )
        # A block still oversized after two splits holds templated text, so trim its common affixes.
        if depth > 0:
            members = _trim_common_affixes(members)


def _tiled(members: DataFrame, own: str, other: str) -> DataFrame:
    """Hash each member to a part in column `own` and replicate it for every part in `other`."""
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    own_part = F.pmod(F.xxhash64("text"), "parts")
    return members.withColumn(own, own_part).withColumn(other, all_parts)


def find_similar_pairs(
    rows: DataFrame, group: str, text: str, max_edits: int = 2, block_limit: int = 512
) -> DataFrame:
    """Find all pairs of distinct strings in each group that are at most `max_edits` edits apart.

    Returns the group column, `text_a`, `text_b` and `distance`. `block_limit` only controls when a
    block is split further; it does not affect the result.
    """
    texts = rows.select(group, text).toDF("group", "text").dropna().distinct()
    # Each string explodes into about a dozen rows, so don't size partitions by input bytes.
    repartitioned = texts.repartition(get_shuffle_partitions(rows), "group", "text")
    texts = checkpoint(repartitioned.withColumn("parities", _parity_signature("text")))
    length_diff = F.explode(
        F.sequence(F.lit(0), F.least(F.lit(max_edits), F.length("text")))
    )
    length = F.length("text") - F.col("shorter_by")
    members = texts.withColumn("shorter_by", length_diff).withColumns(
        {
            "block": F.xxhash64("group", length),
            "length": length,
            "rest": F.col("text"),
            "anchor": F.col("shorter_by") == 0,
        }
    )

    blocks = reduce(
        DataFrame.unionByName, _iter_leaf_blocks(members, max_edits, block_limit)
    )
    anchor_cols = {f"anchor_{name}": name for name in ("text", "rest", "parities")}
    join_keys = [*_BLOCK, "group", "part", "anchor_part"]
    anchors = _tiled(blocks.where("anchor"), "anchor_part", "part").select(
        *join_keys, *alias_columns(anchor_cols)
    )
    parity_filter = (
        F.bit_count(F.col("parities").bitwiseXOR(F.col("anchor_parities")))
        <= 2 * max_edits
    )
    is_canonical_pair = ~F.col("anchor") | (F.col("text") < F.col("anchor_text"))
    is_candidate = (
        parity_filter & is_canonical_pair & (F.col("text") != F.col("anchor_text"))
    )
    candidates = (
        _tiled(blocks, "part", "anchor_part")
        .join(anchors.hint("merge"), join_keys)
        .where(
            F.when(is_candidate, F.levenshtein("rest", "anchor_rest", max_edits)) >= 0
        )
        .select(
            F.col("group").alias(group),
            F.least("text", "anchor_text").alias("text_a"),
            F.greatest("text", "anchor_text").alias("text_b"),
        )
        .distinct()
    )
    distance = _bounded_edit_distance(F.col("text_a"), F.col("text_b"), max_edits)
    return with_columns_evaluated_once(candidates, distance=distance).where(
        F.col("distance") > 0
    )
