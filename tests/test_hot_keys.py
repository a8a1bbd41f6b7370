"""Tests that skew-aware operators match their naive equivalents and spread hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, spark_partition_id, struct

from tests.comparing import assert_same_rows
from tests.conftest import settings
from tests.made_up import at, table
from tillbook.operators import joins
from tillbook.operators.joins import try_broadcast, lookup_join, prune_by_id_ranges
from tillbook.operators.ordered import Timeline, running_max, running_sum
from tillbook.schemas import ID, TEXT, make_schema


@pytest.fixture(scope="module")
def events(spark):
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot"] * 9 + [None, *"abcdefgh"]),
            choice([None, *range(-20, 60)]),
            tiebreaker,
            choice([None, None, -5, 1, 30]),
        )
        for tiebreaker in range(600)
    ]
    return table(
        spark, make_schema(key=TEXT, time=ID, tie=ID, value=ID), *rows
    ).withColumn("chunk", expr("floor(time / 7)"))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and a quarter have a null key."""
    ids_df = spark.range(40_000, numPartitions=64)
    return ids_df.selectExpr(
        "id", "CASE WHEN id < 20000 THEN 0 WHEN id < 30000 THEN id END AS key"
    )


@pytest.mark.parametrize("order", [["time"], ["time", "tie"]])
def test_running_aggregates_match_unchunked_window(events, order):
    value = col("value")
    key_window = Window.partitionBy("key").orderBy(*order)
    timeline = Timeline(["key"], order, "chunk", ties=["tie"])
    chunked_df = timeline.accumulate(events, a=running_sum(value), b=running_max(value))
    assert_same_rows(
        chunked_df,
        events.select(
            "*", *[agg_func(value).over(key_window) for agg_func in (F.sum, F.max)]
        ),
    )


def test_with_previous_matches_lag_over_unchunked_window(events):
    previous = lag(struct("tie", "value")).over(
        Window.partitionBy("key").orderBy("time", "tie")
    )
    chunked_df = Timeline(["key"], ["time", "tie"], "chunk").with_previous(
        events, "tie", "value"
    )
    assert_same_rows(chunked_df, events.select("*", previous))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, skewed, how):
    lookup_df = spark.range(0, 25_000, 5).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["distinct rows", "exact copies"]
)
def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_huge, skewed, spread_by
):
    lookup_df = spark.range(25_000).selectExpr("id AS key", "-id AS found")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, lookup_df, ["key"], [spread_by], "left")
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("found"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 40_000 / 4


@pytest.mark.parametrize("boxes", [1, 512])
def test_id_range_pruning_keeps_matches_and_drops_out_of_range_rows(
    spark, as_if_huge, monkeypatch, boxes
):
    monkeypatch.setattr(joins, "SCAN_BOXES", boxes)
    history_df = spark.range(3000).selectExpr("id div 1000 AS shop_id", "id")
    keys_df = table(
        spark, make_schema(shop_id=ID, id=ID), (0, 990), (0, 992), (1, 1500), (2, None)
    )
    [pruned_df] = prune_by_id_ranges([history_df], keys_df, ["shop_id"], "id")
    assert_same_rows(pruned_df, [(0, 990), (0, 991), (0, 992), (1, 1500)])


def test_try_broadcast_returns_none_above_max_rows(spark):
    assert try_broadcast(spark.range(11), max_rows=10) is None
    assert try_broadcast(spark.range(10), max_rows=10).count() == 10
