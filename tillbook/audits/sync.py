"""Audits of spend the default sync double-counts or drops: late data, window boundaries, duplicate links, truncation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tillbook.functions.clock import day_of, filter_since, add_seconds
from tillbook.functions.money import total, sum_or_zero, whole_units
from tillbook.operators.cheques import ChequeSource, aggregate_spend_by_percent
from tillbook.operators.extracts import Source, extract_ledger_rows, plan_windows
from tillbook.operators.joins import materialize_join_side, union_all
from tillbook.operators.ledger import is_confirmed, is_delta, filter_ledger_rows
from tillbook.operators.purchases import (
    PURCHASE_KEY,
    SALE_KEY,
    build_chain_purchases,
    find_late_purchases,
)
from tillbook.operators.registry import (
    filter_active_shops,
    attach_cursors,
    min_cursor_literal,
    polled_shops,
    synced_shops,
)
from tillbook.rules import (
    COMPACTION_OFFSET_SECONDS,
    NO_CORRECTIONS,
    DEFAULT_AS_OF,
    ALL_CORRECTIONS,
    Corrections,
)
from tillbook.sources.tables import ChainTables


def find_boundary_purchases(
    sources: Sequence[Source], shops: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find purchases double-counted on a window boundary or skipped when compaction advances the cursor.

    Sales are filtered first, so only the few on a boundary are joined to their lines and cards.
    """
    shops = synced_shops(filter_active_shops(shops))
    boundaries = materialize_join_side(window_ends(shops, ledger), "window-ends")
    boundary_sources = [
        source.with_sales(find_boundary_sales(source.sales, shops, boundaries))
        for source in sources
    ]
    finding = when(col("event_time") < col("last_total_sync"), "skipped").otherwise(
        "double"
    )
    purchases = attach_cursors(build_chain_purchases(boundary_sources, shops), shops)
    return purchases.select(
        *PURCHASE_KEY, "event_time", "credited", finding.alias("finding")
    )


def window_ends(shops: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each shop's window end times since its last compaction: its cursor and its confirmed delta load times."""
    loads = filter_ledger_rows(ledger, shops, is_delta() & is_confirmed()).select(
        "shop_id", "posted_at"
    )
    cursors = shops.filter("last_sync > last_total_sync").select("shop_id", "last_sync")
    return (
        loads.union(cursors)
        .distinct()
        .selectExpr("shop_id", "posted_at AS event_time", "true AS on_end")
    )


def find_boundary_sales(
    sales: DataFrame, shops: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return sales that fall exactly on one of the ``window_ends`` or just before the last compaction."""
    event_time = col("event_time")
    compacted_at = col("last_total_sync")
    lower_bound = add_seconds(
        min_cursor_literal(shops, "last_total_sync"), -COMPACTION_OFFSET_SECONDS
    )
    return (
        attach_cursors(filter_since(sales, "event_time", lower_bound), shops)
        .filter(event_time > add_seconds(compacted_at, -COMPACTION_OFFSET_SECONDS))
        .join(boundaries, ["shop_id", "event_time"], "left")
        .filter(col("on_end") | (event_time < compacted_at))
        .select(*sales.columns)
    )


def compute_link_overcount(purchases: DataFrame) -> DataFrame:
    """Compare credited and actual spend per shop, and count the affected purchases, cards and sales.

    Grouping sets aggregate by card and by sale in a single pass, since distinct counts of both are needed.
    """
    is_card_group = col("card_number").isNotNull()
    groups = purchases.groupingSets(
        [["shop_id", "card_number"], SALE_KEY], *PURCHASE_KEY
    ).agg(
        count("*").alias("rows"),
        total("credited").alias("credited"),
        total("amount").alias("amount"),
        count_if(col("credited") != col("amount")).alias("inflated"),
    )
    credited, amount = (
        sum_or_zero(when(is_card_group, col(name))) for name in ("credited", "amount")
    )
    return groups.groupBy("shop_id").agg(
        F.sum(when(is_card_group, col("rows"))).alias("purchases"),
        credited.alias("credited"),
        amount.alias("amount"),
        (credited - amount).alias("overcount"),
        F.sum(when(is_card_group, col("inflated"))).alias("inflated_purchases"),
        count_if(is_card_group & (col("inflated") > 0)).alias("inflated_cards"),
        count_if(~is_card_group & (col("rows") > 1)).alias("shared_sales"),
    )


def compute_daily_truncation(source: ChequeSource) -> DataFrame:
    """Compute each shop's loss from truncating daily per-card totals to whole units."""
    daily_totals = aggregate_spend_by_percent(
        source.filter_sales(isnotnull("event_time")),
        sale_date=day_of(col("event_time")),
    )
    exact = col("amount")
    truncated = whole_units(exact)
    return (
        daily_totals.filter(exact.isNotNull())
        .groupBy("shop_id")
        .agg(
            count("*").alias("sum_count"),
            count_if(exact != truncated).alias("cut_count"),
            total(exact).alias("exact_amount"),
            total(truncated).alias("cut_amount"),
            total(exact - truncated).alias("loss"),
        )
    )


def compare_extracts(
    sources: Sequence[Source],
    shops: DataFrame,
    as_of: datetime,
    corrections: Corrections = ALL_CORRECTIONS,
) -> DataFrame:
    """Return the (shop, card) pairs whose amount in the next extract would change with ``corrections`` enabled."""
    windows = plan_windows(polled_shops(shops))
    variants = {"customary_amount": NO_CORRECTIONS, "corrected_amount": corrections}
    extracts = [
        extract_ledger_rows(sources, windows, as_of, variant).withColumnRenamed(
            "amount", name
        )
        for name, variant in variants.items()
    ]
    return (
        union_all(extracts)
        .groupBy("shop_id", "card_number")
        .agg(*[sum_or_zero(name).alias(name) for name in variants])
        .withColumn("difference", col("corrected_amount") - col("customary_amount"))
        .filter("difference <> 0")
    )


def sync_correction_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview how enabling the corrections would change each card's amount in the next sync."""
    chain = ChainTables(spark, data_dir)
    return compare_extracts(chain.sources, chain.shops, as_of)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List card sales that arrived after their shop's last sync but have an event time before it."""
    chain = ChainTables(spark, data_dir)
    return find_late_purchases(chain.sources, chain.shops)


def cursor_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List card sales that are double-counted on a window boundary or fall in the interval compaction skips."""
    chain = ChainTables(spark, data_dir)
    return find_boundary_purchases(chain.sources, chain.shops, chain.ledger)


def repeated_link_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's over-credited spend from sales with duplicate card links or multiple cards."""
    return compute_link_overcount(ChainTables(spark, data_dir).purchases)


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the truncation loss of daily incremental loads versus an exact full extract, per active cheque shop."""
    chain = ChainTables(spark, data_dir)
    return compute_daily_truncation(
        chain.cheques.of_shops(filter_active_shops(chain.shops))
    )
