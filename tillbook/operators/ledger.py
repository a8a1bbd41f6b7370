"""Operations on the central ledger: ``(card_number, amount, shop_id, posted_at)`` rows, duplicates allowed.

A shop has base rows up to its ``last_total_sync`` and delta rows after it. Merging and compaction replace
a time range of a shop's rows with one row per card, preserving the total for every shop and card.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillbook.functions.clock import add_seconds, wall_clock
from tillbook.functions.money import total
from tillbook.operators.registry import attach_cursors, min_cursor_literal
from tillbook.rules import COMPACTION_OFFSET_SECONDS, MERGE_OFFSET_SECONDS
from tillbook.schemas import LEDGER_SCHEMA


def is_delta() -> Column:
    return col("posted_at") > col("last_total_sync")


def is_confirmed() -> Column:
    """Check whether a row was posted at or before its shop's cursor. An interrupted load leaves rows after it."""
    return col("posted_at") <= col("last_sync")


def filter_ledger_rows(
    ledger: DataFrame, shops: DataFrame, condition: Column
) -> DataFrame:
    """Return the ledger rows for ``shops`` that match a ``condition`` on ``posted_at`` and the shop's cursors."""
    return attach_cursors(ledger, shops).filter(condition).select(*LEDGER_SCHEMA.names)


def drop_ledger_rows(
    ledger: DataFrame, shops: DataFrame, condition: Column
) -> DataFrame:
    """Return the ledger rows for ``shops`` where ``condition`` is false or null."""
    return filter_ledger_rows(ledger, shops, ~condition.eqNullSafe(True))


def get_ledger_deltas(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the rows that ``shops`` posted after their last full extract or compaction."""
    return filter_ledger_rows(ledger, shops, is_delta())


def get_unconfirmed_rows(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the rows that ``shops`` posted after their ``last_sync`` cursor."""
    return filter_ledger_rows(
        ledger.filter(col("posted_at") > min_cursor_literal(shops)),
        shops,
        ~is_confirmed(),
    )


def aggregate_shop_card_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate to one ledger row per shop and card, keeping the latest ``posted_at``."""
    grouped = ledger.groupBy("shop_id", "card_number")
    return grouped.agg(
        total("amount").alias("amount"), F.max("posted_at").alias("posted_at")
    ).select(*LEDGER_SCHEMA.names)


def aggregate_lifetime_totals(ledger: DataFrame) -> DataFrame:
    """Return each card's ``total`` across all shops, including inactive ones. Null card numbers form one group."""
    return ledger.groupBy("card_number").agg(total("amount").alias("total"))


def filter_valid_postings(ledger: DataFrame) -> DataFrame:
    """Return the rows with a non-null card number and amount."""
    return ledger.filter("card_number IS NOT NULL AND amount IS NOT NULL")


def _compact_confirmed_rows(
    ledger: DataFrame, shops: DataFrame, offset_seconds: int
) -> DataFrame:
    """Aggregate each shop's confirmed rows to one row per card, posted ``offset_seconds`` after its cursor."""
    confirmed_rows = attach_cursors(ledger, shops).filter(is_confirmed())
    return aggregate_shop_card_totals(
        confirmed_rows.withColumn(
            "posted_at", add_seconds(col("last_sync"), offset_seconds)
        )
    )


def aggregate_deltas(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate the confirmed deltas of ``shops`` to one row per shop and card."""
    return _compact_confirmed_rows(
        get_ledger_deltas(ledger, shops), shops, MERGE_OFFSET_SECONDS
    )


def merge_deltas(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Return replacement rows for ``shops``, with confirmed deltas aggregated and all other rows unchanged."""
    return drop_ledger_rows(ledger, shops, is_delta() & is_confirmed()).unionByName(
        aggregate_deltas(ledger, shops)
    )


def compact_ledger(
    ledger: DataFrame, shops: DataFrame, shift: int = COMPACTION_OFFSET_SECONDS
) -> DataFrame:
    """Return replacement rows for ``shops``, with confirmed rows aggregated and later or undated rows unchanged.

    A shop without a cursor has no confirmed rows, so all of its rows are kept unchanged.
    """
    posted_at = col("posted_at")
    min_timestamp = wall_clock(datetime.min)
    min_cursor = min_cursor_literal(
        shops.select(coalesce("last_sync", min_timestamp).alias("last_sync"))
    )
    unconfirmed_candidates = ledger.filter(
        (posted_at > min_cursor) | posted_at.isNull() | (posted_at <= min_timestamp)
    )
    return _compact_confirmed_rows(ledger, shops, shift).unionByName(
        drop_ledger_rows(unconfirmed_candidates, shops, is_confirmed())
    )
