"""Detect cards that may be shared, cloned, or used by cashiers on customers' purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from tillbook.functions.money import total
from tillbook.operators.purchases import PURCHASE_KEY, SALE_KEY, filter_dated
from tillbook.operators.timelines import (
    MAX_HOP_SECONDS,
    card_visits,
    is_shop_change,
    seconds_since_previous,
    add_previous_visit,
)
from tillbook.sources.tables import ChainTables


def find_dominant_cards(purchases: DataFrame) -> DataFrame:
    """Return each till's card sale count, distinct card count, and most frequently used card.

    Grouping sets aggregate by card and by sale in a single pass, since distinct counts of both are needed.
    """
    till_key = ["shop_id", "till_id"]
    grouped = purchases.groupingSets(
        [[*till_key, "card_number"], SALE_KEY], *PURCHASE_KEY
    ).agg(count("*").alias("sales"), total("credited").alias("credited"))
    card_stats = struct(
        (-col("sales")).alias("rank"), "card_number", "sales", "credited"
    )
    till_stats = grouped.groupBy(*till_key).agg(
        count("doc_id").alias("card_sales"),
        count("card_number").alias("card_count"),
        F.min(when(isnotnull("card_number"), card_stats)).alias("top"),
    )
    return till_stats.select(
        *till_key,
        "card_sales",
        "card_count",
        col("top.card_number").alias("top_card"),
        col("top.sales").alias("top_sales"),
        col("top.credited").alias("top_credited"),
        (col("top.sales") / col("card_sales")).alias("top_share"),
    )


def shop_hops(purchases: DataFrame, within_seconds: int = MAX_HOP_SECONDS) -> DataFrame:
    """Return cards used in a different shop within ``within_seconds`` of their previous purchase, with hop counts.

    When a card has several purchases with the same timestamp in one shop, only the first can count as a hop.
    """
    is_hop = is_shop_change() & (seconds_since_previous() <= within_seconds)
    hop_time = when(is_hop, col("event_time"))
    return (
        add_previous_visit(card_visits(filter_dated(purchases)))
        .groupBy("card_number")
        .agg(
            F.sum("purchases").alias("purchases"),
            count_if(is_hop).alias("hops"),
            F.min(hop_time).alias("first_hop_at"),
            F.max(hop_time).alias("last_hop_at"),
            total(when(is_hop, col("first_credited"))).alias("hop_credited"),
        )
        .filter("hops > 0")
    )


def till_card_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each till's most used card, which can reveal cashiers using their own card on customers' purchases."""
    return find_dominant_cards(ChainTables(spark, data_dir).purchases)


def card_shop_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards used in two shops within 15 minutes, a sign of a cloned or shared card."""
    return shop_hops(ChainTables(spark, data_dir).purchases)
