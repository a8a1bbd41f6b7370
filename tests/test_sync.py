"""A sync can be interrupted at any write and restarted without losing or double-counting spend."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, to_multiset
from tests.made_up import registry, shop, table
from tillbook.operators.extracts import extract_ledger_rows, plan_windows
from tillbook.operators.ledger import aggregate_shop_card_totals
from tillbook.operators.receipts import ReceiptSource
from tillbook.operators.registry import polled_shops
from tillbook.plans.cycles import SimulatedInterruption, interrupt_at
from tillbook.plans.repairs import (
    backfill_late_spend,
    rebuild_failed_shops,
    recover_loads,
    reload_reset_shops,
    repair_chain,
)
from tillbook.plans.store import ChainStore
from tillbook.plans.sync import (
    BATCH_APPENDED,
    COMPACTION_WRITTEN,
    Sync,
    run_polling_cycles,
)
from tillbook.rules import DEFAULT_AS_OF, ALL_CORRECTIONS
from tillbook.schemas import LEDGER_SCHEMA, RECEIPT_TABLE_SCHEMAS, SYNC_REPORTS_SCHEMA
from tillbook.sources.paths import Folder
from tillbook.sources.versioned import VersionedTable

NOW = DEFAULT_AS_OF
LATER = DEFAULT_AS_OF + timedelta(days=3)


def state(store: ChainStore) -> list:
    return [to_multiset(store_table.read()) for store_table in store.tables]


def versions(store: ChainStore) -> list:
    return [store_table.version() for store_table in store.tables]


def balances(ledger):
    return to_multiset(aggregate_shop_card_totals(ledger).drop("posted_at"))


def get_cursors(store: ChainStore) -> dict:
    return {
        row.shop_id: (row.status, row.last_sync, row.last_total_sync)
        for row in store.registry.read().collect()
    }


@pytest.fixture
def twin(spark, chain) -> ChainStore:
    """Create a baseline store for running the same operations without interruption."""
    return ChainStore.scratch(
        spark, ledger=chain.ledger, shops=chain.shops, tiers=chain.tiers
    )


def stop(*arguments) -> None:
    raise SimulatedInterruption


def run_with_crash_after_each_write(job, monkeypatch) -> int:
    commit, crash_count = Folder.create_text, 0
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder, "create_text", lambda *arguments: stop(commit(*arguments))
        )
        while crash_count < 20:
            try:
                job()
                return crash_count
            except SimulatedInterruption:
                crash_count += 1
    raise AssertionError("the job makes no progress")


def test_totals_are_unchanged_during_and_after_compaction(store):
    before = balances(store.ledger.read())
    with pytest.raises(SimulatedInterruption):
        Sync(store, [], NOW, progress=interrupt_at(COMPACTION_WRITTEN)).compact()
    assert balances(store.ledger.read()) == before
    Sync(store, [], NOW).compact()
    compacted_versions = versions(store)
    Sync(store, [], NOW).compact()
    assert (
        balances(store.ledger.read()) == before
        and versions(store) == compacted_versions
    )


def test_loads_advance_cursors_only_for_shops_with_rows(chain, store):
    before = get_cursors(store)
    Sync(store, [chain.receipts], NOW).increment()
    Sync(store, [chain.receipts], NOW).bootstrap()
    after = get_cursors(store)
    assert after[42] == (1, NOW, before[42][2])
    assert after[103] == (1, NOW, NOW)
    assert after[200] == (2, None, None)
    assert after[201] == (2, *before[201][1:])
    assert after[12] == before[12]


def test_syncs_only_requested_shops_even_if_inactive(chain, store):
    other_shop_ids = [shop_id for shop_id in get_cursors(store) if shop_id != 111]
    files = store.ledger.read(other_shop_ids).inputFiles()
    before = get_cursors(store)
    Sync(store, chain.sources, NOW, shop_ids=[111, 999]).run()
    assert store.ledger.read(other_shop_ids).inputFiles() == files
    assert {
        shop_id
        for shop_id, cursors in get_cursors(store).items()
        if cursors != before[shop_id]
    } == {111}


def test_polling_resumes_from_first_incomplete_cycle(chain, store, twin):
    sources = [chain.receipts]
    run_polling_cycles(twin, sources, [NOW, LATER])
    run_polling_cycles(store, sources, [NOW])
    with pytest.raises(SimulatedInterruption):
        run_polling_cycles(
            store, sources, [NOW, LATER], progress=interrupt_at(BATCH_APPENDED)
        )
    run_polling_cycles(store, sources, [NOW, LATER])
    assert state(store) == state(twin)
    with pytest.raises(ValueError, match="rise"):
        run_polling_cycles(store, sources, [LATER, NOW])


def test_incremental_syncs_with_all_corrections_match_full_extract(spark, chain):
    overrides = {
        "last_total_sync": lit(None).cast("timestamp_ntz"),
        "sync_every_hours": lit(1),
        "compact_every_days": lit(1),
    }
    shops = polled_shops(chain.shops).withColumns(overrides)
    store = ChainStore.scratch(spark, shops=shops)
    for as_of in (NOW - timedelta(days=20), NOW, LATER):
        Sync(store, chain.sources, as_of, ALL_CORRECTIONS).run()
    assert balances(store.ledger.read()) == balances(
        extract_ledger_rows(chain.sources, plan_windows(shops), LATER, ALL_CORRECTIONS)
    )


def test_recovery_quarantines_removed_rows_and_is_idempotent(chain, store):
    repair_counts = (
        recover_loads(store, chain.sources, NOW)
        .agg(F.sum("removed_rows"), F.sum("loaded_rows"))
        .first()
    )
    removed = to_multiset(store.quarantine.read())
    ledger = to_multiset(store.ledger.read())
    assert removed.total() == repair_counts[0] > 0
    assert (
        (ledger - (to_multiset(chain.ledger) - removed)).total() == repair_counts[1] > 0
    )
    before = state(store)
    assert recover_loads(store, chain.sources, LATER).count() == 0
    assert state(store) == before


def test_rebuild_resets_cursors_only_for_shops_with_sales(chain, store):
    before = get_cursors(store)
    rebuild_failed_shops(store, chain.sources, NOW)
    after = get_cursors(store)
    assert (after[-7], after[201], after[42]) == (
        (1, NOW, NOW),
        (2, *before[201][1:]),
        before[42],
    )


def test_backfill_journal_compaction_does_not_duplicate_postings(
    chain, store, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "max_writes", 1)
    for _ in range(2):
        backfill_late_spend(store, [chain.receipts])
    posted = to_multiset(store.ledger.read())
    merge_writes = VersionedTable._merge_newest_writes
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(
            VersionedTable,
            "_merge_newest_writes",
            lambda *arguments: stop(merge_writes(*arguments)),
        )
        backfill_late_spend(store, [chain.receipts])
    backfill_late_spend(store, [chain.receipts])
    assert to_multiset(store.ledger.read()) == posted


def test_backfill_posts_each_sale_exactly_once_after_interruption(
    chain, store, twin, monkeypatch
):
    assert backfill_late_spend(twin, [chain.receipts]).count() > 0
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(store.ledger, "append", stop)
        backfill_late_spend(store, [chain.receipts])
    backfill_late_spend(store, [chain.receipts])
    assert backfill_late_spend(store, [chain.receipts]).count() == 0
    assert state(store) == state(twin)


def create_one_receipt_per_shop(spark, *shop_ids: int) -> ReceiptSource:
    """Create one receipt of 10 for card A per shop, with event time just before NOW and arrival time just after."""
    values_by_table = [(0,), (10,), (0, "12-31 23:59", "2025-01-01 00:10"), ("A", 0)]
    rows_by_table = [
        [(shop_id, 1, 1, *values) for shop_id in shop_ids] for values in values_by_table
    ]
    return ReceiptSource(
        *[
            table(spark, schema, *rows)
            for schema, rows in zip(RECEIPT_TABLE_SCHEMAS.values(), rows_by_table)
        ]
    )


def test_backfill_skips_sales_loaded_by_increment_bootstrap_rebuild_or_recovery(spark):
    synced = {"total": "12-30", "last": "12-31"}
    shops = registry(
        spark,
        shop(1, **synced),
        shop(2),
        shop(3, **synced, status=3),
        shop(4, **synced),
    )
    store = ChainStore.scratch(
        spark,
        shops=shops,
        ledger=table(spark, LEDGER_SCHEMA, ("A", 99, 4, "12-31 12:00")),
    )
    for _ in range(2):
        repair_chain(store, [create_one_receipt_per_shop(spark, 1, 2, 3, 4)], NOW)
        assert_same_rows(
            store.ledger.read(), [("A", 10, shop_id, NOW) for shop_id in (1, 2, 3, 4)]
        )


def test_compaction_and_recovery_keep_rows_with_null_posted_at(spark):
    ledger = table(
        spark,
        LEDGER_SCHEMA,
        ("A", 7, 1, None),
        ("A", 1, 1, "01-01"),
        ("A", 50, 1, "12-31 12:00"),
    )
    store = ChainStore.scratch(
        spark, shops=registry(spark, shop(1, "01-01", "12-31")), ledger=ledger
    )
    recover_loads(store, [create_one_receipt_per_shop(spark, 1)], NOW)
    assert balances(store.ledger.read()) == to_multiset([("A", 18, 1)])
    Sync(store, [], NOW).compact()
    assert_same_rows(
        store.ledger.read(),
        [("A", 7, 1, None), ("A", 11, 1, NOW + timedelta(seconds=2))],
    )


def test_shop_with_reset_cursor_is_reloaded_once_and_keeps_existing_rows(spark):
    shops = registry(
        spark, shop(1, "12-30", "12-31"), shop(2, "12-30", "12-31"), shop(3)
    )
    store = ChainStore.scratch(
        spark, shops=shops, ledger=table(spark, LEDGER_SCHEMA, ("A", 4, 1, "12-30"))
    )
    edits = table(
        spark,
        SYNC_REPORTS_SCHEMA,
        (1, 1, "12-31", "edit", None, None, None, "0000-00-00 00:00:00", None),
    )
    for _ in range(2):
        reloaded = reload_reset_shops(
            store, [create_one_receipt_per_shop(spark, 1, 2, 3)], edits, NOW
        )
        expected = [
            (1, True, 1, 4, 1, 10),
            (2, False, 0, None, 0, None),
            (3, False, 0, None, 0, None),
        ]
        assert_same_rows(
            reloaded.drop("status", "last_sync", "last_total_sync"), expected
        )
        assert store.ledger.read().count() == 2 and get_cursors(store)[1] == (
            1,
            NOW,
            NOW,
        )
