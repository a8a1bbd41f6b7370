"""Discount tier reports: near-threshold cards, threshold crossings, discount cost and threshold scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.clock import month_of
from tillbook.functions.money import as_money, percent_of, total, sum_or_zero
from tillbook.operators.ledger import (
    filter_valid_postings,
    aggregate_lifetime_totals,
    aggregate_shop_card_totals,
)
from tillbook.operators.purchases import filter_dated
from tillbook.operators.timelines import (
    card_visits,
    running_totals,
    add_threshold_crossing,
)
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.sources.tables import ChainTables

SCENARIO_THRESHOLDS = (2_499_999, 4_999_999, 9_999_999, 19_999_999, 49_999_999)
NEAR_THRESHOLD_MIN_SPEND = 8_000_000


def compare_thresholds(
    ledger: DataFrame,
    tiers: DataFrame,
    thresholds: Sequence[int],
    percent: int = STANDARD_TIER.percent,
) -> DataFrame:
    """Return the card count and total spend above each threshold.

    Also counts the cards whose discount would be raised or lowered to ``percent``. All thresholds
    are evaluated in a single pass over the card totals.
    """
    current_percent = col("discount_percent")
    card_total = col("total")
    scenarios = []
    for threshold in sorted(set(thresholds)):
        is_above = card_total > threshold
        scenarios.append(
            struct(
                lit(threshold).cast("bigint").alias("threshold"),
                count_if(is_above).alias("card_count"),
                sum_or_zero(when(is_above, card_total)).alias("spend"),
                count_if(
                    is_above & (current_percent.isNull() | (current_percent < percent))
                ).alias("raised"),
                count_if(is_above & (current_percent > percent)).alias("lowered"),
            )
        )
    candidates = aggregate_lifetime_totals(filter_valid_postings(ledger)).filter(
        card_total > min(thresholds)
    )
    return (
        candidates.join(tiers, "card_number", "left")
        .agg(array(*scenarios).alias("all"))
        .select(inline("all"))
    )


def find_cards_near_threshold(
    ledger: DataFrame,
    tiers: DataFrame,
    min_spend: int = NEAR_THRESHOLD_MIN_SPEND,
    rule: TierRule = STANDARD_TIER,
) -> DataFrame:
    """Return cards that lack the tier discount and have a total between ``min_spend`` and the threshold.

    Each row includes the shop where the card has spent the most.
    """
    main_shop = min_by("shop_id", struct(-col("amount"), "shop_id"))
    current_percent = col("discount_percent")
    card_total = col("total")
    return (
        aggregate_shop_card_totals(filter_valid_postings(ledger))
        .groupBy("card_number")
        .agg(total("amount").alias("total"), main_shop.alias("main_shop_id"))
        .filter(card_total.between(min_spend, rule.threshold))
        .join(tiers, "card_number", "left")
        .filter(current_percent.isNull() | (current_percent < rule.percent))
        .select(
            "card_number",
            "total",
            as_money(rule.threshold - card_total).alias("remaining"),
            current_percent,
            "main_shop_id",
        )
    )


def crossings(purchases: DataFrame, rule: TierRule = STANDARD_TIER) -> DataFrame:
    """Return when each card's running total first exceeded the threshold and when it first dropped back."""
    event_time = col("event_time")
    running_total = col("running_total")
    is_above = rule.passed_by(running_total)
    was_above = rule.passed_by(running_total - col("amount"))
    credits = (
        filter_dated(purchases)
        .filter("credited IS NOT NULL")
        .withColumn("amount", col("credited"))
    )
    return (
        running_totals(credits, "event_time")
        .groupBy("card_number")
        .agg(
            F.min(when(is_above, event_time)).alias("crossed_at"),
            min_by(running_total, when(is_above, event_time)).alias(
                "total_at_crossing"
            ),
            F.min(when(was_above & ~is_above, event_time)).alias("fell_at"),
            F.max(running_total).alias("peak_total"),
            total("amount").alias("final_total"),
        )
        .filter("crossed_at IS NOT NULL")
    )


def discount_cost(purchases: DataFrame, rule: TierRule = STANDARD_TIER) -> DataFrame:
    """Aggregate total spend, spend by cards already in the tier, and discount cost per shop and month."""
    is_discounted = col("event_time") > col("crossed_at")
    return (
        add_threshold_crossing(card_visits(filter_dated(purchases)), rule)
        .filter("amount IS NOT NULL")
        .groupBy("shop_id", month_of(col("event_time")).alias("sale_month"))
        .agg(
            total("amount").alias("spend"),
            sum_or_zero(when(is_discounted, col("amount"))).alias("discounted_spend"),
            count_distinct(when(is_discounted, col("card_number"))).alias(
                "discounted_cards"
            ),
        )
        .withColumn("discount_cost", percent_of(col("discounted_spend"), rule.percent))
    )


def tier_threshold_scenarios(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = SCENARIO_THRESHOLDS
) -> DataFrame:
    """Compare candidate thresholds by the number of qualifying cards and their spend."""
    tables = ChainTables(spark, data_dir)
    return compare_thresholds(tables.ledger, tables.tiers, thresholds)


def near_threshold_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cards close to the discount threshold, with the remaining spend and the shop that should notify them."""
    tables = ChainTables(spark, data_dir)
    return find_cards_near_threshold(tables.ledger, tables.tiers)


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each card qualified for the discount and whether returns later dropped it below the threshold."""
    return crossings(ChainTables(spark, data_dir).purchases)


def monthly_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discount cost per shop and month, counting only spend after a card qualified."""
    return discount_cost(ChainTables(spark, data_dir).purchases)
