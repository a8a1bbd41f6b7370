"""Time-ordered operators on each card's purchases: running totals, visit sequences and burst detection.

To limit skew, purchases are pre-aggregated per timestamp or half-hour bucket and then processed by day,
so task size stays bounded even for a hot card that appears on a third of all sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lag,
    least,
    lit,
    min_by,
    struct,
)

from tillbook.functions.clock import MINUTE, day_of, period_number, seconds_between
from tillbook.functions.money import total
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import Timeline, running_sum
from tillbook.operators.purchases import filter_dated
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.session import materialize

MAX_HOP_SECONDS = 15 * MINUTE
BURST_GAP_SECONDS = 30 * MINUTE
MIN_BURST_PURCHASES = 3


def card_visits(purchases: DataFrame) -> DataFrame:
    """Aggregate per card, timestamp and shop: purchase and return counts, totals, and the first purchase's credit."""
    visits = purchases.groupBy("event_time", "card_number", "shop_id").agg(
        count("*").alias("purchases"),
        count_if(col("amount") < 0).alias("returns"),
        total("credited").alias("credited"),
        total("amount").alias("amount"),
        min_by("credited", struct("till_id", "doc_id")).alias("first_credited"),
    )
    return visits.withColumn("day", day_of(col("event_time")))


def running_totals(entries: DataFrame, time_column: str) -> DataFrame:
    """Return one row per card and timestamp, with the summed ``amount`` and the card's ``running_total``."""
    totals_df = entries.groupBy("card_number", time_column).agg(
        total("amount").alias("amount")
    )
    with_day_df = totals_df.withColumn("day", day_of(col(time_column)))
    timeline = Timeline(["card_number"], [time_column], chunk="day")
    return timeline.accumulate(with_day_df, running_total=running_sum(col("amount")))


def add_threshold_crossing(
    visits: DataFrame, rule: TierRule = STANDARD_TIER
) -> DataFrame:
    """Add ``crossed_at``: the first time, if any, that the card's cumulative credits exceeded the threshold.

    Visits with the same timestamp are summed together, and null timestamps sort first. The time is computed
    once per card, and only for cards whose positive credits are enough to pass the threshold.
    """
    visits = materialize(visits, "card-visits")
    salt_columns = ["event_time", "shop_id"]
    positive_totals = (
        visits.filter("credited > 0")
        .groupBy("card_number")
        .agg(total("credited").alias("gains"))
    )
    candidate_cards = materialize(
        positive_totals.filter(rule.passed_by(col("gains"))).select("card_number"),
        "hopeful-cards",
    )
    candidate_visits = lookup_join(
        visits, candidate_cards, ["card_number"], salt_columns, "left_semi"
    )
    crossings = materialize(first_crossings(candidate_visits, rule), "card-crossings")
    return lookup_join(visits, crossings, ["card_number"], salt_columns, "left")


def first_crossings(visits: DataFrame, rule: TierRule = STANDARD_TIER) -> DataFrame:
    """Return ``(card_number, crossed_at)`` for each card whose cumulative credits ever exceeded the threshold."""
    totals_df = running_totals(
        visits.withColumn("amount", col("credited")), "event_time"
    )
    above_threshold_df = totals_df.filter(rule.passed_by(col("running_total")))
    return above_threshold_df.groupBy("card_number").agg(
        F.min("event_time").alias("crossed_at")
    )


def add_previous_visit(visits: DataFrame) -> DataFrame:
    """Add ``previous``, the shop and time of the card's previous visit. Ties are broken by ``shop_id``."""
    timeline = Timeline(["card_number"], ["event_time", "shop_id"], chunk="day")
    return timeline.with_previous(visits, "shop_id", "event_time")


def is_shop_change() -> Column:
    return col("previous.shop_id") != col("shop_id")


def seconds_since_previous() -> Column:
    return seconds_between(col("previous.event_time"), col("event_time"))


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("purchases").alias("purchases"),
        total("credited").alias("credited"),
    ]


def _merge_time_buckets(spans: DataFrame, gap_seconds: int) -> DataFrame:
    bucket = period_number(col("started_at"), gap_seconds).alias("cell")
    return (
        spans.groupBy("shop_id", "card_number", bucket)
        .agg(*_span_aggregates())
        .drop("cell")
    )


def bucket_purchases(
    purchases: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Aggregate purchases per shop, card and fixed time bucket of ``gap_seconds``.

    No gap within a bucket is long enough to end a burst, so bucketing does not affect burst detection.
    """
    spans = filter_dated(purchases).withColumns(
        {
            "started_at": col("event_time"),
            "ended_at": col("event_time"),
            "purchases": lit(1),
        }
    )
    return _merge_time_buckets(spans, gap_seconds)


def drop_isolated_buckets(
    buckets: Column,
    gap_seconds: int = BURST_GAP_SECONDS,
    min_purchases: int = MIN_BURST_PURCHASES,
) -> Column:
    """Filter an array of buckets to those that could be part of a burst.

    The array must hold one card's buckets in one shop, sorted by ``started_at``. A bucket spans less than
    ``gap_seconds``, so two buckets that start more than ``2 * gap_seconds`` apart cannot merge directly.
    """

    def is_burst_candidate(bucket: Column, index: Column) -> Column:
        gaps = [
            F.abs(
                seconds_between(
                    bucket.started_at, get(buckets, index + offset).started_at
                )
            )
            for offset in (-1, 1)
        ]
        return (bucket.purchases >= min_purchases) | (least(*gaps) <= 2 * gap_seconds)

    return F.filter(buckets, is_burst_candidate)


def find_bursts(
    buckets: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    min_purchases: int = MIN_BURST_PURCHASES,
) -> DataFrame:
    """Sessionize purchases per shop and card, and return the sessions with at least ``min_purchases``.

    A gap longer than ``gap_seconds`` starts a new session. ``buckets`` may have several rows per time
    bucket. These are merged first, so the size of each window partition is bounded by the time range.
    """
    window_spec = Window.partitionBy("shop_id", "card_number").orderBy("started_at")
    idle_seconds = seconds_between(lag("ended_at").over(window_spec), col("started_at"))
    return (
        _merge_time_buckets(buckets, gap_seconds)
        .withColumn("follows_break", idle_seconds > gap_seconds)
        .withColumn("burst", count_if("follows_break").over(window_spec))
        .groupBy("shop_id", "card_number", "burst")
        .agg(*_span_aggregates())
        .filter(col("purchases") >= min_purchases)
        .drop("burst")
    )
