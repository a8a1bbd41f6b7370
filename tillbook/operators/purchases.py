"""Unified purchases table across both till layouts, with one row per sale and card.

``credited`` is the amount the sync credits to the card, counting every link. ``amount`` is the
actual spend, counting the receipt or each linked line once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillbook.functions.clock import in_daily_range, filter_since, whole_seconds_between
from tillbook.operators.extracts import Source
from tillbook.operators.joins import union_all
from tillbook.operators.registry import (
    filter_active_shops,
    attach_cursors,
    min_cursor_literal,
)
from tillbook.schemas import ID, MONEY, TEXT, TIMESTAMP_NTZ, make_schema

SALE_KEY = ["shop_id", "till_id", "doc_id"]
PURCHASE_KEY = [*SALE_KEY, "card_number"]
PURCHASES_SCHEMA = make_schema(
    shop_id=ID,
    till_id=ID,
    doc_id=ID,
    card_number=TEXT,
    event_time=TIMESTAMP_NTZ,
    arrived_at=TIMESTAMP_NTZ,
    credited=MONEY,
    amount=MONEY,
)


def build_chain_purchases(sources: Sequence[Source], shops: DataFrame) -> DataFrame:
    """Union the purchases of all active shops, reading each shop from the source that matches its layout."""
    active_shops = filter_active_shops(shops)
    return union_all(source.of_shops(active_shops).purchases() for source in sources)


def filter_dated(purchases: DataFrame) -> DataFrame:
    return purchases.filter("event_time IS NOT NULL")


def filter_by_time_of_day(
    df: DataFrame, time_column: str, start: time, end: time
) -> DataFrame:
    """Return the rows whose time of day falls within a daily range, which may wrap past midnight."""
    return df.filter(in_daily_range(col(time_column), start, end))


def is_late() -> Column:
    """Check whether a sale occurred before ``last_sync`` but arrived after it, so no sync window covers it."""
    return (col("event_time") < col("last_sync")) & (
        col("arrived_at") > col("last_sync")
    )


def filter_late_rows(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the rows that arrived late relative to their shop's cursor."""
    recent_arrivals = filter_since(df, "arrived_at", min_cursor_literal(shops))
    return attach_cursors(recent_arrivals, shops).filter(is_late()).select(*df.columns)


def find_late_purchases(sources: Sequence[Source], shops: DataFrame) -> DataFrame:
    """Return late purchases that no incremental sync will read, with the shop's cursor and their lag behind it.

    The late-arrival filter is applied first, so only those sales are joined to their lines and cards.
    """
    late_sources = [
        source.with_sales(filter_late_rows(source.sales, filter_active_shops(shops)))
        for source in sources
    ]
    return attach_cursors(build_chain_purchases(late_sources, shops), shops).select(
        *PURCHASE_KEY,
        "event_time",
        "arrived_at",
        "credited",
        "last_sync",
        whole_seconds_between(col("event_time"), col("last_sync")).alias(
            "behind_seconds"
        ),
    )
