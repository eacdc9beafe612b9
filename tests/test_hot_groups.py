"""Test that skew-aware operators match plain windows and joins and distribute hot keys."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civiclake.operators.common.ranking import (
    sort_nulls_last,
    top_rows,
    top_rows_per_group,
)
from civiclake.operators.common.skew import (
    latest_per_key,
    adaptive_lookup,
    mark_duplicates,
    with_group_aggregates,
)
from civiclake.storage import checkpoint
from tests.support import make_df, get_physical_plan, collect_sorted


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share a key; some keys and values are null."""
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 4 + [f"k{i}" for i in range(36)]
    rows = [(i, rng.choice(keys), rng.choice([None, *range(30)])) for i in range(3000)]
    return make_df(
        spark, "id long, key string, value long", [*rows, (3000, "alone", 1)]
    )


@pytest.fixture
def shuffle_joins(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_group_aggregates_match_window_and_distribute_hot_key(skewed, shuffle_joins):
    result = with_group_aggregates(skewed, ["key"], ["id"], F.sum, {"total": "value"})
    expected = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert collect_sorted(result) == collect_sorted(expected)
    assert largest_task_share(result) < 0.25


@pytest.mark.parametrize(
    "limit, join", [("1MB", "BroadcastHashJoin"), ("20b", "SortMergeJoin")]
)
def test_lookup_distributes_hot_key_below_and_above_broadcast_threshold(
    spark, skewed, shuffle_joins, settings, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_df = make_df(
        spark, "key string, name string", [("hot", "H"), ("k1", "K"), (None, "N")]
    )
    result = adaptive_lookup(skewed, lookup_df, ["key"], ["id"])
    assert join in get_physical_plan(result)
    assert collect_sorted(result) == collect_sorted(
        skewed.join(lookup_df, "key", "left")
    )
    assert largest_task_share(result) < 0.25


@pytest.mark.parametrize("limit", ["1MB", "-1"])
def test_mark_duplicates_is_null_safe_and_ignores_missing_columns(
    spark, settings, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = make_df(
        spark, "id long, key string", enumerate(["a", "a", "b", None, None, "A"])
    )
    marked_df = mark_duplicates(df, ["key", "absent"], ["id"])
    assert [row[2] for row in collect_sorted(marked_df)] == [
        True,
        True,
        False,
        True,
        True,
        False,
    ]
    assert mark_duplicates(df, ["absent"], ["id"]).where("is_duplicate").count() == 0


def test_latest_per_key_keeps_entire_row_and_orders_nulls_first(spark):
    rows = [
        ("a", None, 9, "old"),
        ("a", "t1", 1, None),
        ("b", None, 1, "x"),
        ("b", None, 2, "y"),
    ]
    df = make_df(spark, "key string, at string, id long, note string", rows)
    latest_df = latest_per_key(df, ["key"], ["at", "id"], size=F.count("*"))
    assert collect_sorted(latest_df) == [
        ("a", "t1", 1, None, 2),
        ("b", None, 2, "y", 2),
    ]


def test_top_rows(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected = skewed.withColumn("place", row_number).where("place <= 3")
    result = top_rows_per_group(skewed, ["key"], ["value", "id"], 3, "place")
    assert collect_sorted(result) == collect_sorted(expected)
    assert collect_sorted(top_rows(skewed, [F.desc("id")], 2), "id", "position") == [
        (2999, 2),
        (3000, 1),
    ]


def test_sorting_puts_nulls_last_and_ignores_missing_columns(spark):
    df = make_df(spark, "key string", [("b",), (None,), ("B",)])
    assert [row.key for row in sort_nulls_last(df, ["no", "key"]).collect()] == [
        "B",
        "b",
        None,
    ]
