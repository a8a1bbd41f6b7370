"""Card spend by time of day, by shop and month, by cohort and by card."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    grouping_id,
    min_by,
    struct,
    when,
    year,
)

from tillbook.functions.clock import day_of, in_daily_range, month_of, wall_clock
from tillbook.functions.money import total, sum_or_zero
from tillbook.functions.text import decode, true_condition_names
from tillbook.operators.purchases import filter_dated
from tillbook.rules import DEFAULT_AS_OF
from tillbook.sources.tables import ChainTables

DAILY_RANGES = {
    "day": (time(9), time(17)),
    "night": (time(22), time(6)),
    "all": (time(8), time(8)),
}


def aggregate_spend_by_time_range(
    purchases: DataFrame, ranges: Mapping[str, tuple[time, time]]
) -> DataFrame:
    """Aggregate purchases and spend per shop and named daily range. A purchase counts in every matching range."""
    conditions = {
        name: in_daily_range(col("event_time"), start, end)
        for name, (start, end) in ranges.items()
    }
    return (
        filter_dated(purchases)
        .withColumn("range_name", explode(true_condition_names(conditions)))
        .groupBy("shop_id", "range_name")
        .agg(count("*").alias("purchases"), total("amount").alias("amount"))
    )


def aggregate_all_grains(df: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate per shop and month, per shop, per month and chain-wide, labelling each level in ``grain``."""
    grain = decode(grouping_id(), {0: "shop_month", 1: "shop", 2: "month", 3: "chain"})
    cube = df.cube("shop_id", "sale_month").agg(
        grain.alias("grain"), *[metric.alias(name) for name, metric in metrics.items()]
    )
    return cube.select("grain", "shop_id", "sale_month", *metrics)


def rollup_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase counts, distinct cards, sales and refunds at every grain.

    Purchases are pre-aggregated per card, so the cube expands only those rows across its four grouping sets.
    """
    amount = col("amount")
    per_card = (
        filter_dated(purchases)
        .groupBy(
            "shop_id", month_of(col("event_time")).alias("sale_month"), "card_number"
        )
        .agg(
            count("*").alias("purchases"),
            total(when(amount > 0, amount)).alias("gross"),
            total(when(amount < 0, amount)).alias("refunds"),
        )
    )
    cube = aggregate_all_grains(
        per_card,
        purchases=F.sum("purchases"),
        card_count=count_distinct("card_number"),
        gross=sum_or_zero("gross"),
        refunds=sum_or_zero("refunds"),
    )
    return cube.withColumn("net", col("gross") + col("refunds"))


def compute_retention(purchases: DataFrame) -> DataFrame:
    """Compute active cards and spend by cohort (month of first purchase) and months elapsed since then."""
    month = col("sale_month")
    cohort = col("cohort_month")
    months_since = (year(month) - year(cohort)) * 12 + F.month(month) - F.month(cohort)
    return (
        filter_dated(purchases)
        .groupBy("card_number", month_of(col("event_time")).alias("sale_month"))
        .agg(total("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("card_number"))
        )
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(count("*").alias("active_cards"), sum_or_zero("amount").alias("spend"))
        .withColumn(
            "cohort_cards", F.max("active_cards").over(Window.partitionBy(cohort))
        )
        .withColumn("active_share", col("active_cards") / col("cohort_cards"))
        .select(
            cohort,
            "months_since",
            "cohort_cards",
            "active_cards",
            "active_share",
            "spend",
        )
    )


def card_activity(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each card's recency, frequency, spend and most visited shop from its purchases before ``as_of``."""
    per_shop = (
        purchases.filter(col("event_time") < wall_clock(as_of))
        .groupBy("card_number", "shop_id")
        .agg(
            count("*").alias("visits"),
            total("amount").alias("amount"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    return per_shop.groupBy("card_number").agg(
        F.sum("visits").alias("purchases"),
        count("*").alias("shop_count"),
        sum_or_zero("amount").alias("spend"),
        F.min("earliest").alias("first_at"),
        F.max("latest").alias("last_at"),
        datediff(day_of(wall_clock(as_of)), day_of(F.max("latest"))).alias("idle_days"),
        min_by("shop_id", struct(-col("visits"), "shop_id")).alias("home_shop_id"),
    )


def spend_by_time_of_day(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, tuple[time, time]] = DAILY_RANGES,
) -> DataFrame:
    """Report card spend per shop within daily time ranges, which may span midnight."""
    return aggregate_spend_by_time_range(ChainTables(spark, data_dir).purchases, ranges)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card spend, returns and active cards by shop and month, with subtotals and a chain total."""
    return rollup_purchases(ChainTables(spark, data_dir).purchases)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for cohorts of cards grouped by month of first purchase."""
    return compute_retention(ChainTables(spark, data_dir).purchases)


def card_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each card's recency, frequency, spend, home shop and current discount."""
    tables = ChainTables(spark, data_dir)
    discounts = tables.tiers.select("card_number", "discount_percent")
    return card_activity(tables.purchases, as_of).join(discounts, "card_number", "left")
