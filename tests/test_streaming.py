"""Streaming jobs produce the same result regardless of micro-batch boundaries and replays."""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.made_up import at, shop, coerce_rows, write_parquet_file, write_tables
from tillbook.operators.receipts import ReceiptSource
from tillbook.plans.store import ChainStore
from tillbook.rules import TierRule
from tillbook.schemas import (
    LEDGER_SCHEMA,
    RECEIPT_TABLE_SCHEMAS,
    TABLE_SCHEMAS,
    TIERS_SCHEMA,
)
from tillbook.sources.paths import Folder
from tillbook.sources.tables import ChainTables
from tillbook.streaming.assembly import ReceiptAssembler
from tillbook.streaming.ingest import ChainStream, LedgerIngest, stream_chain_sync
from tillbook.streaming.monitors import (
    OUTAGES,
    BurstAlerts,
    HourlyTurnover,
    OutageTracker,
)
from tillbook.streaming.promotion import TierPromotion
from tillbook.streaming.routing import SaleRouter
from tillbook.streaming.runner import read_stream
from tillbook.streaming.sales import union_closed_sales


class FileStreamHarness:
    """Manages the file source directories and checkpoint location for a streaming job under test."""

    def __init__(self, spark, folder: Path, monkeypatch) -> None:
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.root = str(folder / "output")
        self.numbers = itertools.count()

    def stream(self, table_name: str):
        (self.folder / table_name).mkdir(exist_ok=True)
        return read_stream(self.spark, table_name, str(self.folder / table_name))

    def sales(self):
        return union_closed_sales(
            self.stream("receipt_footers"), self.stream("cheque_headers")
        )

    def drop(self, table_name: str, *rows: tuple) -> None:
        """Write an input file atomically so that a running stream never reads a partial file."""
        temp_path = self.folder / table_name / ".draft"
        write_parquet_file(temp_path, TABLE_SCHEMAS[table_name], rows)
        temp_path.rename(temp_path.with_name(f"{next(self.numbers)}.parquet"))

    def close_receipts(self, event_times: dict[int, str | None]) -> None:
        self.drop(
            "receipt_footers",
            *[
                (1, 1, receipt, 0, time, "06-01")
                for receipt, time in event_times.items()
            ],
        )

    def run(self, job, stream) -> None:
        job.start(stream, str(self.folder / "checkpoint")).awaitTermination()

    def run_with_a_replay(self, job, stream) -> None:
        """Fail just after the batch's first commit, then restart the job so that Spark replays the batch."""
        commit = Folder.create_text

        def commit_and_fail(*args) -> None:
            commit(*args)
            raise OSError("lost after the write")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after the write"
        ):
            patch.setattr(Folder, "create_text", commit_and_fail)
            self.run(job, stream)
        self.run(job, stream)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path, monkeypatch)


@pytest.fixture(scope="module")
def tills(spark, tmp_path_factory) -> ChainTables:
    """Create one shop where card A has eight sales of 10 and one return of 10 (receipt 9)."""
    keys = [(1, 1, receipt) for receipt in range(1, 10)]
    tables = {
        "shops": [shop(1, "01-01", "01-02")],
        "receipt_headers": [(*key, int(key[2] == 9)) for key in keys],
        "receipt_subtotals": [(*key, 10) for key in keys],
        "receipt_discounts": [(*key, "A", 0) for key in keys],
    }
    return ChainTables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("tills"), dict.fromkeys(TABLE_SCHEMAS, ()) | tables
        ),
    )


def test_replayed_batch_is_posted_exactly_once(spark, feed, tills):
    job = LedgerIngest(
        ChainStore(spark, feed.root).ledger,
        lambda: tills.receipts,
        clock=lambda: at("06-01"),
    )
    for batch in ({1: "01-01", 2: None}, {3: "2000-01-01"}):
        feed.close_receipts(batch)
        feed.run_with_a_replay(job, feed.stream("receipt_footers"))
    assert_same_rows(
        job.ledger.read(),
        coerce_rows(LEDGER_SCHEMA, [("A", 20, 1, "06-01"), ("A", 10, 1, "06-01")]),
    )


def test_chain_stream_compacts_ledger_and_keeps_promotion_after_return(
    spark, feed, tills
):
    store = ChainStore(spark, feed.root)
    job = ChainStream(
        store, lambda: tills, TierRule(15), compact_every=2, clock=lambda: at("06-01")
    )
    for batch in ({1: "01-01", 2: "01-01"}, {9: "01-02"}):
        feed.close_receipts(batch)
        feed.run_with_a_replay(job, feed.sales())
    assert_same_rows(
        store.ledger.read(), coerce_rows(LEDGER_SCHEMA, [("A", 10, 1, "06-01")])
    )
    assert_same_rows(store.tiers.read(), coerce_rows(TIERS_SCHEMA, [("A", 5, "06-01")]))


def test_running_stream_picks_up_new_rows_in_lookup_tables(spark, feed):
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            feed.folder / f"{table_name}.parquet" / "0.parquet",
            TABLE_SCHEMAS[table_name],
            [shop(1)] if table_name == "shops" else [],
        )
    store = ChainStore(spark, feed.root)
    job = ChainStream(store, lambda: ChainTables(spark, str(feed.folder)))
    query = job.start(
        feed.sales(), f"{feed.folder}/checkpoint", every="200 milliseconds"
    )
    try:
        for receipt in (1, 2):
            parts = {
                "receipt_headers": (0,),
                "receipt_subtotals": (receipt,),
                "receipt_discounts": ("A", 0),
            }
            for table_name, values in parts.items():
                path = feed.folder / f"{table_name}.parquet" / f"{receipt}.parquet"
                write_parquet_file(
                    path, TABLE_SCHEMAS[table_name], [(1, 1, receipt, *values)]
                )
            feed.close_receipts({receipt: "01-01"})
            # Wait twice: the first call may return after a file listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.ledger.read().select("amount"), [(1,), (2,)])


def test_footer_arriving_before_its_links_is_retried_and_posted_once(
    spark, feed, tills
):
    linked_ids, store = [], ChainStore(spark, feed.root)

    def load_tables() -> SimpleNamespace:
        links = tills.receipts.discounts.filter(col("receipt_id").isin(*linked_ids))
        return SimpleNamespace(
            shops=tills.shops, sources=[replace(tills.receipts, discounts=links)]
        )

    job = ChainStream(store, load_tables, retries=1)
    feed.close_receipts({1: "01-01", 2: "01-01"})
    feed.run(job, feed.sales())
    linked_ids += [1, 3]
    feed.close_receipts({3: "01-01"})
    feed.run_with_a_replay(job, feed.sales())
    assert_same_rows(store.ledger.read().select("amount"), [(20,)])
    assert_same_rows(job.matcher.unmatched.read().select("receipt_id"), [(2,)])


def test_chain_stream_totals_match_batch_purchases(spark, chain, odd_dir):
    credits = defaultdict(list)
    shops = defaultdict(set)
    for purchase in chain.purchases.collect():
        shops[purchase.card_number].add(purchase.shop_id)
        credits[purchase.card_number] += (
            [] if purchase.credited is None else [purchase.credited]
        )
    cards = stream_chain_sync(spark, odd_dir).collect()
    expected = [
        (card, sum(credits[card]) if credits[card] else None, len(shops[card]))
        for card in shops
    ]
    assert_same_rows([row[:3] for row in cards], expected)
    for card, total, _, promoted in cards:
        assert (
            ((total or 0) > 9_999_999)
            <= promoted
            <= (sum(max(credit, 0) for credit in credits[card]) > 9_999_999)
        )


def test_running_totals_are_checked_at_each_posting_time_and_survive_restarts(
    spark, feed
):
    job = TierPromotion(ChainStore(spark, feed.root), TierRule(100))
    feed.drop(
        "card_ledger",
        ("peak", 101, 1, "01-01"),
        ("peak", -50, 1, "01-02"),
        ("slow", 60, 1, "01-02"),
    )
    feed.run_with_a_replay(job, feed.stream("card_ledger"))
    feed.drop(
        "card_ledger",
        ("slow", 41, 2, "01-03"),
        ("tie", 200, 1, "01-03"),
        ("tie", -100, 2, "01-03"),
    )
    feed.run_with_a_replay(job, feed.stream("card_ledger"))
    assert_same_rows(
        job.tiers.read(),
        coerce_rows(TIERS_SCHEMA, [("peak", 5, "01-01"), ("slow", 5, "01-03")]),
    )
    assert_same_rows(
        job.totals.read().drop("qualified_at"),
        [("peak", 51), ("slow", 101), ("tie", 100)],
    )
    state = spark.read.format("statestore").load(f"{feed.folder}/checkpoint")
    assert_same_rows(state.select("key.card_number"), [("peak",), ("slow",), ("tie",)])


def test_incomplete_receipts_are_buffered_across_restarts(spark, feed):
    job = ReceiptAssembler(spark, feed.root)
    key = (1, 1, 1)
    batches = [
        {
            "receipt_discounts": ("A", 0),
            "receipt_footers": (0, None, None),
            "receipt_headers": (4,),
        },
        {"receipt_subtotals": (10,)},
        {"receipt_discounts": ("A", 0), "receipt_headers": (4,)},
    ]
    for expected_count, batch in enumerate(batches):
        for table_name, values in batch.items():
            feed.drop(table_name, (*key, *values))
        feed.run_with_a_replay(
            job, ReceiptSource(*map(feed.stream, RECEIPT_TABLE_SCHEMAS))
        )
        assert_same_rows(job.postings.read(), [(*key, "A", None, -10)] * expected_count)


def test_sales_are_routed_exactly_once(spark, feed, tills):
    router = SaleRouter(spark, feed.root, lambda: tills.shops)
    feed.close_receipts({1: "01-01", 2: None, 3: "01-02"})
    feed.drop("cheque_headers", (1, 1, "01-01", None))
    feed.run_with_a_replay(router, feed.sales())
    assert_same_rows(
        router.quarantine.read().select("receipt_id", "route"),
        [(1, "late"), (2, "undated")],
    )
    assert_same_rows(router.pending.read().select("receipt_id"), [(3,)])
    routes = ["late", "undated", "pending", "not_polled"]
    assert_same_rows(
        router.tallies().select("route", "sale_count"), [(route, 1) for route in routes]
    )


def test_late_sale_updates_only_its_hourly_window(spark, feed, tills):
    job = HourlyTurnover(spark, feed.root, lambda: tills)
    feed.close_receipts({1: "01-01 10:00", 2: "2026-01-01 11:00"})
    feed.run(job, feed.sales())
    feed.close_receipts({3: "01-01 10:59:59"})
    feed.run_with_a_replay(job, feed.sales())
    assert_same_rows(job.hours.last_written(), [(1, at("01-01 10:00"), 2, 20)])
    assert job.hours.read().count() == 2


def test_late_sale_merges_two_bursts(spark, feed, tills):
    job = BurstAlerts(spark, feed.root, lambda: tills)
    times = ["10:00", "10:00", "10:30", "11:30", "11:40", "12:10", "12:40:01"]
    feed.close_receipts(
        {receipt: f"01-01 {time}" for receipt, time in enumerate(times, start=1)}
    )
    feed.run(job, feed.sales())
    assert job.alerts.read().count() == 2
    feed.close_receipts({8: "01-01 11:00"})
    feed.run_with_a_replay(job, feed.sales())
    assert_same_rows(
        job.alerts.read(), [(1, "A", at("01-01 10:00"), at("01-01 12:10"), 7, 70)]
    )


def test_late_reports_split_and_extend_outages(spark, feed):
    job = OutageTracker(spark, feed.root)
    first_batch = {1: "error", 2: "ok", 4: "error", 6: "unreachable", 8: "error"}
    for batch in (
        first_batch,
        {3: "unreachable", 5: "empty", 7: "aborted", 8: "error"},
    ):
        reports = [
            (day, 1, f"01-0{day}", "increment", outcome, None, None, None, None)
            for day, outcome in batch.items()
        ]
        feed.drop("sync_reports", *reports)
        feed.run_with_a_replay(job, feed.stream("sync_reports"))
    expected = [
        (1, 1, "01-01", 1, 0, "01-02"),
        (1, 3, "01-03", 2, 1, "01-05"),
        (1, 6, "01-06", 2, 1, None),
    ]
    assert_same_rows(job.outages(), coerce_rows(OUTAGES, expected))
