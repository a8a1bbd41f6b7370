"""Shop status reports: extract routing, data freshness and sale arrival delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct, floor, when

from tillbook.functions.clock import HOUR, wall_clock, whole_seconds_between
from tillbook.functions.money import total
from tillbook.functions.text import (
    cursor_time,
    classify_cursor,
    decode,
    true_condition_names,
    status_label,
)
from tillbook.operators.joins import join_shops, union_all
from tillbook.operators.ordered import Timeline, running_sum
from tillbook.operators.registry import (
    CURSOR_COLUMNS,
    filter_active_shops,
    add_due_flags,
    polled_shops,
    filter_by_source_type,
)
from tillbook.rules import CHEQUE, DEFAULT_AS_OF, LAYOUT_NAMES, RECEIPT
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables

REQUIRED_SETTINGS = (
    "host",
    "port",
    "db_name",
    "compact_every_days",
    "sync_every_hours",
    "source_type",
)


def resolve_shop_routes(shops: DataFrame) -> DataFrame:
    """Return each active shop with its extract route and any missing required settings."""
    missing_settings = true_condition_names(
        {name: col(name).isNull() for name in REQUIRED_SETTINGS}
    )
    return filter_active_shops(shops).select(
        "shop_id",
        "host",
        "port",
        "db_name",
        "status",
        *CURSOR_COLUMNS,
        decode(col("source_type"), LAYOUT_NAMES, "unsupported").alias("route"),
        array_join(missing_settings, ",").alias("missing_settings"),
    )


def compute_freshness(shops: DataFrame, as_of: datetime) -> DataFrame:
    """Return the sync steps due for each polled shop and its cursor lag in seconds."""
    lag = whole_seconds_between(col("last_sync"), wall_clock(as_of))
    return add_due_flags(polled_shops(shops), as_of).select(
        "shop_id",
        "needs_bootstrap",
        "increment_due",
        "compaction_due",
        lag.alias("lag_seconds"),
    )


def build_status_overview(shops: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each registered shop's status label with its ledger row count, card count and total spend."""
    ledger_stats = ledger.groupBy("shop_id").agg(
        count("*").alias("ledger_rows"),
        count_distinct("card_number").alias("card_count"),
        total("amount").alias("ledger_amount"),
        F.max("posted_at").alias("last_posted_at"),
    )
    statuses = shops.select(
        "shop_id", status_label(col("status")).alias("status_label")
    )
    return statuses.join(ledger_stats, "shop_id", "left").fillna(
        {"ledger_rows": 0, "card_count": 0}
    )


def parse_report_cursors(reports: DataFrame) -> DataFrame:
    """Return one row per report and non-null cursor string, with its classification and parsed timestamp."""
    raw_cursors = reports.select(
        "report_id", *[col(f"new_{name}").alias(name) for name in CURSOR_COLUMNS]
    )
    text = col("text")
    return (
        raw_cursors.unpivot("report_id", list(CURSOR_COLUMNS), "cursor_name", "text")
        .filter(text.isNotNull())
        .select(
            "report_id",
            "cursor_name",
            classify_cursor(text).alias("verdict"),
            cursor_time(text).alias("cursor_time"),
        )
        .distinct()
    )


def compute_delay_percentiles(
    footers: DataFrame, cheque_headers: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compute exact percentiles of the sale-to-arrival delay in seconds for each active shop.

    Percentiles come from cumulative sale counts per distinct delay, so no task has to hold all of a shop's
    sales. Sales timestamped after their arrival get a null delay and only contribute to ``ahead_count``.
    """
    active_shops = filter_active_shops(shops)
    sales = union_all(
        [
            filter_by_source_type(footers, active_shops, RECEIPT),
            filter_by_source_type(cheque_headers, active_shops, CHEQUE),
        ]
    )
    sold_at = col("event_time")
    arrived_at = col("arrived_at")
    delay = col("delay")
    histogram = (
        sales.filter(sold_at.isNotNull() & arrived_at.isNotNull())
        .groupBy(
            "shop_id",
            when(
                sold_at <= arrived_at, whole_seconds_between(sold_at, arrived_at)
            ).alias("delay"),
        )
        .agg(count("*").alias("sales"))
    )
    histogram = materialize(histogram, "delay-counts").withColumn(
        "hours", floor(delay / HOUR)
    )

    def sales_where(condition: Column) -> Column:
        return when(condition, col("sales")).otherwise(0)

    def percentile(percent: int) -> Column:
        return F.min(when(col("place") * 100 >= col("sale_count") * percent, delay))

    totals = histogram.groupBy("shop_id").agg(
        F.sum(sales_where(delay.isNotNull())).alias("sale_count")
    )
    by_delay = Timeline(["shop_id"], ["delay"], chunk="hours")
    cumulative = by_delay.accumulate(
        histogram, place=running_sum(sales_where(delay.isNotNull()))
    )
    sync_interval_seconds = col("sync_every_hours").cast("bigint") * HOUR
    return (
        join_shops(
            cumulative,
            active_shops.select("shop_id", "sync_every_hours").join(totals, "shop_id"),
            bounded_by=shops,
        )
        .groupBy("shop_id")
        .agg(
            F.sum(sales_where(delay.isNull())).alias("ahead_count"),
            F.max("sale_count").alias("sale_count"),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
            F.sum(sales_where(delay > sync_interval_seconds)).alias("over_interval"),
        )
    )


def registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the registry against its schema and route each active shop to the extract for its source type."""
    return resolve_shop_routes(ChainTables(spark, data_dir).shops)


def shops_due(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each polled shop's data freshness and the steps the next sync would run for it."""
    return compute_freshness(ChainTables(spark, data_dir).shops, as_of)


def shop_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's status and ledger totals, to assess the impact of a failing shop."""
    tables = ChainTables(spark, data_dir)
    return build_status_overview(tables.shops, tables.ledger)


def cursor_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cursor strings in registry messages as valid timestamps, never-synced sentinels or malformed text."""
    return parse_report_cursors(ChainTables(spark, data_dir).reports)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how long sales take to reach each shop's server, to check whether its sync interval is safe."""
    tables = ChainTables(spark, data_dir)
    return compute_delay_percentiles(
        tables.read("receipt_footers"), tables.read("cheque_headers"), tables.shops
    )
