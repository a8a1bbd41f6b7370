"""Full and incremental extracts: read each shop's sync window and aggregate its sales into ledger rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions.clock import filter_since, wall_clock
from tillbook.functions.money import total, whole_units
from tillbook.operators.cheques import ChequeSource
from tillbook.operators.joins import join_shops, union_all
from tillbook.operators.receipts import ReceiptSource
from tillbook.operators.registry import (
    attach_cursors,
    min_cursor_literal,
    filter_by_source_type,
)
from tillbook.rules import CHEQUE, NO_CORRECTIONS, FULL, INCREMENT, Corrections

Source = ReceiptSource | ChequeSource


@dataclass(frozen=True, eq=False)
class PreAggregatedSource:
    """Spend already aggregated by the shops of one source type: ``(shop_id, phase, card_number, amount)``."""

    source_type: int
    sums: DataFrame


def plan_windows(shops: DataFrame, phase: str | None = None) -> DataFrame:
    """Add each shop's extract ``phase``. Defaults to full until the shop is bootstrapped, then incremental."""
    default_phase = when(col("last_total_sync").isNull(), FULL).otherwise(INCREMENT)
    return shops.withColumn("phase", lit(phase) if phase else default_phase)


def filter_since_cursor(
    sales: DataFrame, shops: DataFrame, as_of: datetime, half_open: bool = False
) -> DataFrame:
    """Return sales with an event time between their shop's ``last_sync`` and ``as_of``, inclusive.

    ``half_open`` makes the lower bound exclusive. Shops without a cursor return no rows.
    """
    event_time = col("event_time")
    last_sync = col("last_sync")
    recent_sales = filter_since(sales, "event_time", min_cursor_literal(shops)).filter(
        event_time <= wall_clock(as_of)
    )
    after_cursor = event_time > last_sync if half_open else event_time >= last_sync
    return (
        attach_cursors(recent_sales, shops).filter(after_cursor).select(*sales.columns)
    )


def filter_sales_in_windows(
    sales: DataFrame, windows: DataFrame, as_of: datetime, half_open: bool = False
) -> DataFrame:
    """Return the sales within each shop's planned window.

    A full extract has no lower bound. Unless ``half_open`` is set, it also has no upper bound and
    includes sales with a null event time.
    """
    event_time = col("event_time")
    last_sync = col("last_sync")
    is_full = col("phase") == FULL
    after_start = _has_no_lower_bound() | (
        event_time > last_sync if half_open else event_time >= last_sync
    )
    before_end = (is_full & lit(not half_open)) | (event_time <= wall_clock(as_of))
    joined = join_shops(sales, windows.select("shop_id", "phase", "last_sync"))
    return joined.filter(after_start & before_end).select(*sales.columns)


def _has_no_lower_bound() -> Column:
    return (col("phase") == FULL) | col("last_sync").isNull()


def _filter_source_to_windows(
    source: Source, windows: DataFrame, as_of: datetime, half_open: bool
) -> Source:
    """Restrict the source to the planned windows.

    Windows with a lower bound read only their own sales. Unbounded windows, if any, need their shops' full
    history and use separate scans. A table that is not pruned by a lower bound is scanned once for both.
    """
    unbounded_windows = windows.filter(_has_no_lower_bound())
    bounded_windows = windows.filter(~_has_no_lower_bound())
    bounded_shops_source = source.of_shops(bounded_windows)
    incremental_source = bounded_shops_source.with_sales(
        filter_since_cursor(source.sales, bounded_windows, as_of, half_open)
    )
    if unbounded_windows.isEmpty():
        return incremental_source

    def add_full_history(name: str) -> DataFrame:
        full_df = getattr(source, name)
        incremental_df = getattr(incremental_source, name)
        if full_df is source.sales:
            return incremental_df.unionByName(
                filter_sales_in_windows(full_df, unbounded_windows, as_of, half_open)
            )
        if incremental_df is getattr(bounded_shops_source, name):
            return filter_by_source_type(full_df, windows, source.source_type)
        return incremental_df.unionByName(
            filter_by_source_type(full_df, unbounded_windows, source.source_type)
        )

    return replace(source, **{name: add_full_history(name) for name in source.tables})


def aggregate_window_spend(
    source: Source | PreAggregatedSource,
    windows: DataFrame,
    as_of: datetime,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Aggregate spend per shop and card over the planned windows of one source type.

    Incremental cheque spend is truncated to whole units after aggregation, unless
    ``corrections.exact_cheques`` is set.
    """
    windows = windows.filter(col("source_type") == source.source_type)
    if isinstance(source, PreAggregatedSource):
        joined = join_shops(
            source.sums, windows.selectExpr("shop_id", "phase AS planned")
        )
        spend = joined.filter("phase = planned").drop("phase", "planned")
    else:
        spend = _filter_source_to_windows(
            source, windows, as_of, corrections.half_open
        ).spend(corrections.dedupe_links)
    if source.source_type != CHEQUE or corrections.exact_cheques:
        return spend
    amount = col("amount")
    posted_amount = when(col("phase") == INCREMENT, whole_units(amount)).otherwise(
        amount
    )
    return (
        join_shops(spend, windows.select("shop_id", "phase"))
        .withColumn("amount", posted_amount)
        .drop("phase")
    )


def union_source_spend(*spend_dfs: DataFrame) -> DataFrame:
    """Union the spend of multiple sources, keeping duplicate rows."""
    return union_all(df.select("shop_id", "card_number", "amount") for df in spend_dfs)


def to_ledger_rows(spend: DataFrame, as_of: datetime) -> DataFrame:
    """Convert spend to ledger rows. ``posted_at`` is the load time, not the event time of any sale."""
    return spend.select(
        "card_number", "amount", "shop_id", wall_clock(as_of).alias("posted_at")
    )


def extract_ledger_rows(
    sources: Sequence[Source | PreAggregatedSource],
    windows: DataFrame,
    as_of: datetime,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Extract ledger rows from all sources for the planned windows."""
    spend_dfs = [
        aggregate_window_spend(source, windows, as_of, corrections)
        for source in sources
    ]
    return to_ledger_rows(union_source_spend(*spend_dfs), as_of)


def find_early_read_sales(
    source: Source, windows: DataFrame, as_of: datetime, half_open: bool = False
) -> DataFrame:
    """Return the key and arrival time of in-window sales that arrived at their shop after ``as_of``.

    The load still includes them, but once the cursor advances to ``as_of`` they are indistinguishable
    from late-arriving sales that it missed.
    """
    future_arrivals = filter_since(
        source.sales, "arrived_at", wall_clock(as_of)
    ).filter(col("arrived_at") > wall_clock(as_of))
    source_windows = windows.filter(col("source_type") == source.source_type)
    return filter_sales_in_windows(
        future_arrivals, source_windows, as_of, half_open
    ).select(*source.sale_key(), "arrived_at")


def summarize_load(ledger_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each planned shop's ``phase``, with the ``row_count`` and total ``amount`` of its extracted rows."""
    shop_totals = ledger_rows.groupBy("shop_id").agg(
        count("*").alias("row_count"), total("amount").alias("amount")
    )
    return (
        windows.select("shop_id", "phase")
        .join(shop_totals, "shop_id", "left")
        .fillna({"row_count": 0})
    )
