"""Card-level ledger reports: balances, lifetime totals, statements and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from tillbook.functions.clock import day_of
from tillbook.functions.money import as_money, total, sum_or_zero
from tillbook.operators.ledger import (
    filter_valid_postings,
    is_delta,
    aggregate_shop_card_totals,
)
from tillbook.operators.ordered import Timeline, running_sum
from tillbook.operators.registry import attach_cursors
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.sources.tables import ChainTables


def split_balances(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Split each card's balance per shop into base and delta amounts. Rows without a cursor count as base."""
    is_delta_row = is_delta().eqNullSafe(True)
    amount = col("amount")
    return (
        attach_cursors(ledger, shops, "left")
        .groupBy("shop_id", "card_number")
        .agg(
            total(when(~is_delta_row, amount)).alias("base_amount"),
            total(when(is_delta_row, amount)).alias("delta_amount"),
            count_if(is_delta_row).alias("delta_rows"),
            total(amount).alias("total"),
        )
    )


def summarize_card_lifetimes(ledger: DataFrame) -> DataFrame:
    """Return each card's total, shop count and latest posting time. Null card numbers form one group."""
    return (
        aggregate_shop_card_totals(ledger)
        .groupBy("card_number")
        .agg(
            total("amount").alias("total"),
            count("*").alias("shop_count"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )


def statements(ledger: DataFrame, rule: TierRule = STANDARD_TIER) -> DataFrame:
    """Return one numbered line per card and load, with the running balance and the spend left to the threshold."""
    lines = (
        ledger.filter("card_number IS NOT NULL")
        .groupBy("card_number", "posted_at", "shop_id")
        .agg(sum_or_zero("amount").alias("amount"))
        .withColumn("day", day_of(col("posted_at")))
    )
    timeline = Timeline(["card_number"], ["posted_at", "shop_id"], chunk="day")
    balance = col("balance")
    return timeline.accumulate(
        lines, line_no=running_sum(lit(1)), balance=running_sum(col("amount"))
    ).select(
        "card_number",
        "posted_at",
        "shop_id",
        "line_no",
        "amount",
        "balance",
        greatest(as_money(rule.threshold - balance), as_money(lit(0))).alias(
            "remaining"
        ),
        rule.passed_by(balance).alias("qualifies"),
    )


def rank_top_cards(ledger: DataFrame, places: int = 10) -> DataFrame:
    """Return each shop's top N cards by spend. Each task keeps only its local top N, so large shops shuffle little."""
    chain_total = F.sum("amount").over(Window.partitionBy("card_number"))
    rank = row_number().over(
        Window.partitionBy("shop_id").orderBy(desc("amount"), "card_number")
    )
    return (
        aggregate_shop_card_totals(filter_valid_postings(ledger))
        .withColumn("chain_total", chain_total)
        .select("shop_id", rank.alias("place"), "card_number", "amount", "chain_total")
        .filter(col("place") <= places)
    )


def shop_card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each card's balance per shop, split into the compacted base and the deltas posted since."""
    tables = ChainTables(spark, data_dir)
    return split_balances(tables.ledger, tables.shops)


def card_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each card's lifetime spend across the chain, including inactive and unregistered shops."""
    return summarize_card_lifetimes(ChainTables(spark, data_dir).ledger)


def card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement of postings for each card, showing its progress toward the discount threshold."""
    return statements(ChainTables(spark, data_dir).ledger)


def top_cards_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's top ten cards by spend, with their shop and chain-wide totals."""
    return rank_top_cards(ChainTables(spark, data_dir).ledger)
