"""Named queries that run one load for one till layout and return the ledger rows it appended."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.extracts import Source
from tillbook.plans.store import ChainStore
from tillbook.plans.sync import Sync
from tillbook.rules import DEFAULT_AS_OF
from tillbook.sources.tables import ChainTables


def _run_load_and_get_new_rows(
    load_fn: Callable[[Sync], None], chain: ChainTables, source: Source, as_of: datetime
) -> DataFrame:
    store = ChainStore.scratch(chain.spark, ledger=chain.ledger, shops=chain.shops)
    initial_version = store.ledger.version()
    load_fn(Sync(store, [source], as_of))
    return (
        store.ledger.read(partitions=[])
        if store.ledger.version() == initial_version
        else store.ledger.last_written()
    )


def receipt_bootstrap_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the full history of never-synced receipt shops and initialize their cursors."""
    chain = ChainTables(spark, data_dir)
    return _run_load_and_get_new_rows(Sync.bootstrap, chain, chain.receipts, as_of)


def cheque_bootstrap_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the full history of never-synced cheque shops and initialize their cursors."""
    chain = ChainTables(spark, data_dir)
    return _run_load_and_get_new_rows(Sync.bootstrap, chain, chain.cheques, as_of)


def receipt_increment_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load each due receipt shop's spend since its last sync and advance its cursor."""
    chain = ChainTables(spark, data_dir)
    return _run_load_and_get_new_rows(Sync.increment, chain, chain.receipts, as_of)


def cheque_increment_load(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load each due cheque shop's spend since its last sync, in whole currency units, and advance its cursor."""
    chain = ChainTables(spark, data_dir)
    return _run_load_and_get_new_rows(Sync.increment, chain, chain.cheques, as_of)
