"""Shop registry operators: shop filters, sync scheduling, and status and cursor updates.

Each shop has two cursors. ``last_total_sync`` is the time of its last full extract or compaction, and
``last_sync`` is the end of the last window read. Null means never synced.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillbook.functions.clock import DAY, HOUR, add_seconds, seconds_between, wall_clock
from tillbook.functions.text import cursor_time, decode
from tillbook.operators.joins import join_shops
from tillbook.rules import (
    COMPACT,
    COMPACTION_OFFSET_SECONDS,
    FULL,
    INACTIVE,
    INCREMENT,
    LAYOUT_NAMES,
    STATUS_BY_OUTCOME,
)

CURSOR_COLUMNS = ("last_sync", "last_total_sync")


def filter_active_shops(shops: DataFrame) -> DataFrame:
    """Filter to shops with a positive status, including those that are updating or have failed."""
    return shops.filter(col("status") > INACTIVE)


def filter_supported_shops(shops: DataFrame) -> DataFrame:
    """Filter to shops that use one of the two supported till layouts."""
    return shops.filter(col("source_type").isin(*LAYOUT_NAMES))


def polled_shops(shops: DataFrame) -> DataFrame:
    """Return the active, supported shops that a chain-wide sync polls."""
    return filter_supported_shops(filter_active_shops(shops))


def synced_shops(shops: DataFrame) -> DataFrame:
    """Return the shops that have both cursors set."""
    return shops.filter(
        col("last_sync").isNotNull() & col("last_total_sync").isNotNull()
    )


def filter_by_shop_ids(df: DataFrame, *shop_ids: int) -> DataFrame:
    """Filter any DataFrame with a ``shop_id`` column to the given shops."""
    return df.filter(col("shop_id").isin(*shop_ids))


def filter_by_source_type(
    df: DataFrame, shops: DataFrame, source_type: int
) -> DataFrame:
    """Filter to the rows of those ``shops`` that use the given till layout."""
    return join_shops(
        df,
        shops.filter(col("source_type") == source_type).select("shop_id"),
        "left_semi",
    )


def attach_cursors(df: DataFrame, shops: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to its shop's two cursor columns."""
    return join_shops(df, shops.select("shop_id", *CURSOR_COLUMNS), how)


def min_cursor_literal(shops: DataFrame, cursor_column: str = "last_sync") -> Column:
    """Return the minimum cursor value as a literal, or ``datetime.max`` if there is none.

    Unlike a bound that comes from a join, a literal can be pushed down to the scan to skip older data.
    """
    return wall_clock(shops.agg(F.min(cursor_column)).first()[0] or datetime.max)


def normalize_cursors(
    df: DataFrame, cursor_columns: Sequence[str] = CURSOR_COLUMNS
) -> DataFrame:
    """Parse cursor strings into timestamps. Never-synced sentinels and invalid strings become null."""
    return df.withColumns({name: cursor_time(col(name)) for name in cursor_columns})


def add_due_flags(shops: DataFrame, as_of: datetime) -> DataFrame:
    """Add the non-null flags ``needs_bootstrap``, ``increment_due`` and ``compaction_due``.

    Intervals are measured in elapsed time, not calendar days, and a step with a null interval is never
    due. No other step is due until the shop has been bootstrapped.
    """
    last_sync = col("last_sync")
    last_total_sync = col("last_total_sync")
    sync_interval = col("sync_every_hours").cast("bigint") * HOUR
    compact_interval = col("compact_every_days").cast("bigint") * DAY

    def is_due(cursor: Column, interval: Column) -> Column:
        return interval.isNotNull() & (
            cursor.isNull() | (seconds_between(cursor, wall_clock(as_of)) >= interval)
        )

    return shops.withColumns(
        {
            "needs_bootstrap": last_total_sync.isNull(),
            "increment_due": last_total_sync.isNotNull()
            & is_due(last_sync, sync_interval),
            "compaction_due": last_total_sync.isNotNull()
            & last_sync.isNotNull()
            & is_due(last_total_sync, compact_interval),
        }
    )


def _apply_updates(
    shops: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite columns from ``updates``, which has at most one row per shop. Nulls and unknown shops are ignored."""
    update_columns = [name for name in columns if name in updates.columns]
    joined_df = shops.join(
        updates.select("shop_id", struct(*update_columns).alias("_new")),
        "shop_id",
        "left",
    )
    return joined_df.withColumns(
        {name: coalesce(f"_new.{name}", name) for name in update_columns}
    ).select(*shops.columns)


def set_shop_status(shops: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``status`` from ``updates``."""
    return _apply_updates(shops, updates, ["status"])


def advance_sync_cursor(shops: DataFrame, updates: DataFrame) -> DataFrame:
    """Set ``last_sync`` from ``updates``, along with ``status`` if present."""
    return _apply_updates(shops, updates, ["status", "last_sync"])


def advance_both_cursors(shops: DataFrame, updates: DataFrame) -> DataFrame:
    """Set both cursors from ``updates``, along with ``status`` if present."""
    return _apply_updates(shops, updates, ["status", *CURSOR_COLUMNS])


def clear_cursors(shops: DataFrame, *shop_ids: int) -> DataFrame:
    """Reset the given shops' cursors to null, so that their next load is a full extract."""
    return shops.withColumns(
        {
            name: when(~col("shop_id").isin(*shop_ids), col(name))
            for name in CURSOR_COLUMNS
        }
    )


def apply_sync_outcomes(
    shops: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    compaction_offset_seconds: int = COMPACTION_OFFSET_SECONDS,
) -> DataFrame:
    """Update the registry after one sync step, given at most one ``(shop_id, phase, outcome)`` per shop.

    Every outcome sets the status, but only ``ok`` advances cursors: a full extract sets both to
    ``as_of``, an incremental load sets ``last_sync`` to ``as_of``, and a compaction sets both to
    ``last_sync`` plus ``compaction_offset_seconds``.
    """
    completed_phase = when(col("outcome") == "ok", col("phase"))
    compaction_cursor = when(
        (completed_phase == COMPACT) & col("last_total_sync").isNotNull(),
        add_seconds(col("last_sync"), compaction_offset_seconds),
    )
    sync_time = wall_clock(as_of)
    update_exprs = {
        "status": coalesce(decode(col("outcome"), STATUS_BY_OUTCOME), "status"),
        "last_sync": coalesce(
            when(completed_phase.isin(FULL, INCREMENT), sync_time),
            compaction_cursor,
            "last_sync",
        ),
        "last_total_sync": coalesce(
            when(completed_phase == FULL, sync_time),
            compaction_cursor,
            "last_total_sync",
        ),
    }
    joined_df = shops.join(
        outcomes.select("shop_id", "phase", "outcome"), "shop_id", "left"
    )
    return joined_df.withColumns(update_exprs).select(*shops.columns)
