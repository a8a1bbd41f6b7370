"""Named queries that run complete sync cycles and return the resulting store state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tillbook.functions.money import total
from tillbook.operators.ledger import aggregate_lifetime_totals
from tillbook.operators.messages import first_attempt_failures
from tillbook.plans.store import SHOP_STATE_COLUMNS, ChainStore
from tillbook.plans.sync import (
    BATCH_APPENDED,
    COMPACTION_WRITTEN,
    Sync,
    run_polling_cycles,
)
from tillbook.plans.tiers import promote
from tillbook.rules import (
    NO_CORRECTIONS,
    DEFAULT_AS_OF,
    ALL_CORRECTIONS,
    STANDARD_TIER,
    Corrections,
    TierRule,
)
from tillbook.sources.tables import ChainTables

# The largest shop of each till layout.
FLAGSHIP_SHOPS = (42, 12)
DEFAULT_POLL_TIMES = tuple(DEFAULT_AS_OF + timedelta(days=days) for days in (0, 3, 6))


class SimulatedInterruption(Exception):
    """Raised to simulate a failure between two writes of a sync."""


def interrupt_at(target_message: str) -> Callable[[str], None]:
    """Return a progress callback that interrupts the sync when it reports ``target_message``."""

    def on_progress(message: str) -> None:
        if message == target_message:
            raise SimulatedInterruption(target_message)

    return on_progress


def _create_sync_on_copy(
    chain: ChainTables, as_of: datetime, tiers: DataFrame | None = None, **options
) -> Sync:
    """Create a sync job on a fresh copy of the chain's central tables, validating all input before the first write."""
    sources = chain.sources
    store = ChainStore.scratch(
        chain.spark, ledger=chain.ledger, shops=chain.shops, tiers=tiers
    )
    return Sync(store, sources, as_of, **options)


def _ledger_row_count() -> Column:
    return count("*").alias("ledger_rows")


def sync_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Sync the whole chain once. Returns the updated ledger joined with each shop's status and cursors."""
    job = _create_sync_on_copy(
        ChainTables(spark, data_dir), as_of, corrections=corrections
    )
    job.run()
    return job.store.ledger_with_state()


def sync_cycle_lossless(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sync the whole chain with all four corrections enabled, so that no window double-counts or drops spend."""
    return sync_cycle(spark, data_dir, as_of, ALL_CORRECTIONS)


def sync_step_log(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sync the whole chain once. Returns the sync log: the outcome and rows written for each shop and step."""
    job = _create_sync_on_copy(ChainTables(spark, data_dir), as_of)
    job.run()
    return job.store.sync_log.read()


def named_shop_sync(
    spark: SparkSession,
    data_dir: str,
    shop_ids: Sequence[int] = FLAGSHIP_SHOPS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync only the given shops, regardless of status. Returns their ledger rows and state.

    ``python -m tillbook sync --shops`` runs the same job on a persistent store.
    """
    job = _create_sync_on_copy(ChainTables(spark, data_dir), as_of, shop_ids=shop_ids)
    job.run()
    return job.store.ledger_with_state(shop_ids)


def sync_and_promote(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rule: TierRule = STANDARD_TIER,
) -> DataFrame:
    """Sync the chain, then refresh the tiers from the updated ledger. Returns the tiers with each card's total.

    ``python -m tillbook sync`` runs the same two jobs on a persistent store.
    """
    chain = ChainTables(spark, data_dir)
    job = _create_sync_on_copy(chain, as_of, chain.tiers)
    job.run()
    promote(job.store, as_of, rule)
    return job.store.tiers.read().join(
        aggregate_lifetime_totals(job.store.ledger.read()), "card_number", "left"
    )


def sync_cycle_with_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sync the chain, treating shops whose first reported attempt failed as unavailable.

    Returns every registered shop's state, with its ledger row count and total amount after the sync.
    """
    chain = ChainTables(spark, data_dir)
    failures = first_attempt_failures(chain.reports)
    job = _create_sync_on_copy(chain, as_of)
    job.run(failures)
    shop_totals = (
        job.store.ledger.read()
        .groupBy("shop_id")
        .agg(_ledger_row_count(), total("amount").alias("ledger_amount"))
    )
    return (
        job.store.registry.read()
        .select(*SHOP_STATE_COLUMNS)
        .join(shop_totals, "shop_id", "left")
        .fillna({"ledger_rows": 0})
    )


def sync_cycle_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Exercise crash recovery: interrupt a sync at both points between its writes, complete it, then rerun it.

    Each run reopens the store. Returns the ledger balances per shop and card with the shop's state,
    which must match the result of an uninterrupted sync.
    """
    job = _create_sync_on_copy(ChainTables(spark, data_dir), as_of)
    for callback in (
        interrupt_at(BATCH_APPENDED),
        interrupt_at(COMPACTION_WRITTEN),
        job.progress,
        job.progress,
    ):
        with suppress(SimulatedInterruption):
            replace(
                job, store=ChainStore(spark, job.store.root), progress=callback
            ).run()
    return job.store.balances_with_state()


def polling_cycles(
    spark: SparkSession,
    data_dir: str,
    poll_times: Sequence[datetime] = DEFAULT_POLL_TIMES,
) -> DataFrame:
    """Sync and promote at each poll time. Returns every card's final ledger total and tier."""
    chain = ChainTables(spark, data_dir)
    sources = chain.sources
    store = ChainStore.scratch(
        spark, ledger=chain.ledger, shops=chain.shops, tiers=chain.tiers
    )
    run_polling_cycles(store, sources, poll_times)
    grouped_by_card = (
        store.ledger.read().filter("card_number IS NOT NULL").groupBy("card_number")
    )
    card_totals = grouped_by_card.agg(
        _ledger_row_count(), total("amount").alias("total")
    )
    return card_totals.join(store.tiers.read(), "card_number", "full").fillna(
        {"ledger_rows": 0}
    )
