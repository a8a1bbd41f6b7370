"""Audits of the central tables: ledger-to-sales reconciliation, ledger data quality and tier consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    isnotnull,
    isnull,
    lit,
    some,
    when,
)

from tillbook.functions.money import total, sum_or_zero
from tillbook.functions.text import plain_card_number
from tillbook.operators.joins import join_shops
from tillbook.operators.ledger import (
    filter_valid_postings,
    is_confirmed,
    is_delta,
    aggregate_lifetime_totals,
)
from tillbook.operators.registry import CURSOR_COLUMNS, attach_cursors, polled_shops
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.sources.tables import ChainTables


def reconcile(purchases: DataFrame, ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the (shop, card) pairs whose ledger total differs from their credited spend up to the sync cursor."""
    shops = polled_shops(shops).filter("last_sync IS NOT NULL")
    synced_purchases = attach_cursors(purchases, shops).filter(
        "event_time <= last_sync"
    )
    postings = join_shops(
        ledger.filter("card_number IS NOT NULL"), shops.select("shop_id"), "left_semi"
    )
    entries = synced_purchases.selectExpr(
        "shop_id", "card_number", "credited AS amount", "false AS is_posted"
    ).unionByName(
        postings.selectExpr("shop_id", "card_number", "amount", "true AS is_posted")
    )
    is_posted = col("is_posted")
    amount = col("amount")
    source_amount = sum_or_zero(when(~is_posted, amount))
    ledger_amount = sum_or_zero(when(is_posted, amount))
    finding = (
        when(~some(is_posted), "not_in_ledger")
        .when(every(is_posted), "not_in_source")
        .otherwise("differs")
    )
    return (
        entries.groupBy("shop_id", "card_number")
        .agg(
            source_amount.alias("source_amount"),
            ledger_amount.alias("ledger_amount"),
            (ledger_amount - source_amount).alias("difference"),
            finding.alias("finding"),
        )
        .filter("difference <> 0")
    )


def profile_loads(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Classify each load (shop and posting time) and count its duplicate rows and null values."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = {
        "row_count": F.sum("count"),
        "card_count": count_distinct("card_number"),
        "surplus_rows": F.sum(col("count") - 1),
        "null_cards": count_rows_where(isnull("card_number")),
        "null_amounts": count_rows_where(isnull("amount")),
        "amount": total(col("amount") * col("count")),
    }
    distinct_rows = ledger.groupBy(
        "shop_id", "posted_at", "card_number", "amount"
    ).count()
    loads = distinct_rows.groupBy("shop_id", "posted_at").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    confirmed = isnotnull("last_total_sync") & is_confirmed()
    load_type = (
        when(isnull("registered"), "unregistered")
        .when(confirmed & is_delta(), "delta")
        .when(confirmed, "base")
        .otherwise("unconfirmed")
    )
    registry = shops.select("shop_id", *CURSOR_COLUMNS, lit(True).alias("registered"))
    return join_shops(loads, registry, "left").select(
        "shop_id", "posted_at", load_type.alias("kind"), *metrics
    )


def find_card_variants(ledger: DataFrame, rule: TierRule = STANDARD_TIER) -> DataFrame:
    """Find card numbers stored in multiple formats, flagging those that reach the tier only when combined."""
    variant_totals = ledger.groupBy("card_number").agg(
        sum_or_zero("amount").alias("amount")
    )
    return (
        variant_totals.groupBy(
            plain_card_number(col("card_number")).alias("plain_number")
        )
        .agg(
            count("*").alias("spellings"),
            total("amount").alias("total"),
            F.max("amount").alias("best_total"),
        )
        .filter("plain_number <> '' AND spellings > 1")
        .withColumn(
            "misses_tier",
            rule.passed_by(col("total")) & ~rule.passed_by(col("best_total")),
        )
    )


def find_tier_mismatches(
    ledger: DataFrame, tiers: DataFrame, rule: TierRule = STANDARD_TIER
) -> DataFrame:
    """Find cards whose tier doesn't match their total, labelled ``missing``, ``raise``, ``lower`` or ``unearned``."""
    qualifies = rule.passed_by(col("total")).eqNullSafe(True)
    current_percent = col("discount_percent")
    finding = (
        when(qualifies & isnull("listed"), "missing")
        .when(
            qualifies & (current_percent.isNull() | (current_percent < rule.percent)),
            "raise",
        )
        .when(qualifies & (current_percent > rule.percent), "lower")
        .when(~qualifies & (current_percent == rule.percent), "unearned")
    )
    return (
        aggregate_lifetime_totals(filter_valid_postings(ledger))
        .join(tiers.withColumn("listed", lit(True)), "card_number", "full")
        .select("card_number", finding.alias("finding"), "total", current_percent)
        .filter("finding IS NOT NULL")
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger against source sales and list the mismatches by shop and card."""
    chain = ChainTables(spark, data_dir)
    return reconcile(chain.purchases, chain.ledger, chain.shops)


def ledger_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every ledger load to detect partial loads, duplicate rows and unregistered shops."""
    chain = ChainTables(spark, data_dir)
    return profile_loads(chain.ledger, chain.shops)


def card_number_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cards whose spend is split across number formats, flagging those that miss the discount as a result."""
    return find_card_variants(ChainTables(spark, data_dir).ledger)


def tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a tier refresh: the discounts it would add, raise or lower, and the unearned ones it would keep."""
    chain = ChainTables(spark, data_dir)
    return find_tier_mismatches(chain.ledger, chain.tiers)
