"""Card spend reports computed directly from the till source tables, without any stored state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.extracts import (
    Source,
    union_source_spend,
    extract_ledger_rows,
    summarize_load,
    plan_windows,
    aggregate_window_spend,
)
from tillbook.operators.registry import filter_active_shops, polled_shops
from tillbook.operators.tiers import qualifying_cards
from tillbook.rules import DEFAULT_AS_OF, INCREMENT, STANDARD_TIER, TierRule
from tillbook.sources.tables import ChainTables


def full_spend(sources: Sequence[Source], shops: DataFrame) -> DataFrame:
    """Aggregate spend per shop and card over the full history of the active shops."""
    return union_source_spend(
        *[source.of_shops(filter_active_shops(shops)).spend() for source in sources]
    )


def compute_incremental_spend(
    source: Source, shops: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate spend per shop and card from each active shop's cursor to ``as_of``, whether or not a sync is due.

    Shops that have never been synced are excluded because their next load is a full extract.
    """
    return aggregate_window_spend(
        source,
        plan_windows(filter_active_shops(shops)).filter(col("phase") == INCREMENT),
        as_of,
    )


def preview_pending_loads(
    sources: Sequence[Source], shops: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize what each polled shop's next extract would load. An empty extract would not advance the cursor."""
    windows = plan_windows(polled_shops(shops))
    return summarize_load(
        extract_ledger_rows(sources, windows, as_of), windows
    ).withColumn("cursor_held", col("row_count") == 0)


def receipt_spend_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report full-history spend per receipt shop and card, net of returns."""
    tables = ChainTables(spark, data_dir)
    return full_spend([tables.receipts], tables.shops)


def cheque_spend_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report full-history spend per cheque shop and card, with one row per discount percent listed for the card."""
    tables = ChainTables(spark, data_dir)
    return full_spend([tables.cheques], tables.shops)


def receipt_spend_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report net spend per card in the next incremental load of each bootstrapped receipt shop."""
    tables = ChainTables(spark, data_dir)
    return compute_incremental_spend(tables.receipts, tables.shops, as_of)


def cheque_spend_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report spend per card in the next incremental load of each bootstrapped cheque shop, truncated to whole units."""
    tables = ChainTables(spark, data_dir)
    return compute_incremental_spend(tables.cheques, tables.shops, as_of)


def chain_qualifying_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rule: TierRule = STANDARD_TIER,
) -> DataFrame:
    """Return the cards whose spend across all active shops of both source types qualifies for the discount."""
    tables = ChainTables(spark, data_dir)
    return qualifying_cards(full_spend(tables.sources, tables.shops), as_of, rule)


def pending_load_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Dry-run the next sync, reporting row count and spend per shop and flagging cursors that would not advance."""
    tables = ChainTables(spark, data_dir)
    return preview_pending_loads(tables.sources, tables.shops, as_of)
