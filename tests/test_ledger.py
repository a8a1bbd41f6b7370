"""Tests for ledger compaction and card promotion against hand-computed results."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, registry, shop, table, coerce_rows
from tillbook.operators.ledger import (
    compact_ledger,
    aggregate_deltas,
    get_ledger_deltas,
    merge_deltas,
    aggregate_shop_card_totals,
)
from tillbook.plans.store import ChainStore
from tillbook.plans.sync import Sync
from tillbook.schemas import LEDGER_SCHEMA

BASE = [("A", 100, 42, "01-01"), ("B", 40, 42, "01-01")]
DELTAS = [("A", 20, 42, "01-02"), ("A", -5, 42, "01-03"), ("C", 0, 42, "01-03")]
UNTOUCHED = [("A", 10, 42, "01-04"), ("A", 7, 12, "01-02"), ("A", 7, 12, "01-02")]
MERGED = [("A", 15, 42, "01-03 00:00:01"), ("C", 0, 42, "01-03 00:00:01")]


@pytest.fixture
def ledger(spark):
    return table(spark, LEDGER_SCHEMA, *BASE, *DELTAS, *UNTOUCHED)


@pytest.fixture
def shops(spark):
    return registry(spark, shop(42, "01-01", "01-03"))


def test_deltas_start_after_last_compaction(ledger, shops):
    assert_same_rows(
        get_ledger_deltas(ledger, shops),
        coerce_rows(LEDGER_SCHEMA, [*DELTAS, UNTOUCHED[0]]),
    )
    assert_same_rows(
        aggregate_deltas(ledger, shops), coerce_rows(LEDGER_SCHEMA, MERGED)
    )


def test_compaction_job_merges_confirmed_rows_and_advances_both_cursors(
    spark, ledger, shops
):
    store = ChainStore.scratch(spark, ledger=ledger, shops=shops)
    compacted_at = "01-03 00:00:02"
    Sync(store, [], at("03-01")).compact()
    compacted_rows = [
        (card, amount, 42, compacted_at)
        for card, amount in [("A", 115), ("B", 40), ("C", 0)]
    ]
    assert_same_rows(
        store.ledger.read(), coerce_rows(LEDGER_SCHEMA, [*compacted_rows, *UNTOUCHED])
    )
    assert_same_rows(
        store.registry.read(), registry(spark, shop(42, compacted_at, compacted_at))
    )


@pytest.mark.parametrize("fold", [merge_deltas, compact_ledger])
def test_delta_merge_and_compaction_preserve_totals(chain, store, fold):
    store.ledger.replace_partitions(fold(store.ledger.read(), chain.shops))
    before_df, after_df = (
        aggregate_shop_card_totals(df).drop("posted_at")
        for df in (chain.ledger, store.ledger.read())
    )
    assert_same_rows(after_df, before_df)


def test_compaction_skips_only_shops_without_cursor(spark, ledger):
    shops = registry(spark, shop(42, "01-01"), shop(12, "01-01", "01-03"))
    expected = [*BASE, *DELTAS, UNTOUCHED[0], ("A", 14, 12, "01-03 00:00:02")]
    assert_same_rows(
        compact_ledger(ledger, shops), coerce_rows(LEDGER_SCHEMA, expected)
    )
