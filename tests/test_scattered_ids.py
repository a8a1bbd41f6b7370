"""Jobs shuffle and write only rows for the sales they process, even when those IDs are spread over a long history."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.conftest import settings
from tests.made_up import registry, shop, table, write_tables
from tillbook.audits.sync import (
    cursor_edge_audit,
    late_arrivals,
    sync_correction_impact,
)
from tillbook.functions.clock import wall_clock
from tillbook.operators import joins
from tillbook.operators.cheques import ChequeSource
from tillbook.plans.cycles import polling_cycles
from tillbook.plans.repairs import (
    flag_newly_qualifying_cards,
    late_spend_backfill,
    repair_chain,
)
from tillbook.plans.store import ChainStore
from tillbook.reports.extracts import pending_load_counts
from tillbook.rules import CHEQUE, DEFAULT_AS_OF, INACTIVE, RECEIPT
from tillbook.schemas import (
    CHEQUE_TABLE_SCHEMAS,
    ID,
    LEDGER_SCHEMA,
    RECEIPT_TABLE_SCHEMAS,
    make_schema,
)
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker
from tillbook.streaming.ingest import LedgerIngest
from tillbook.streaming.monitors import BurstAlerts
from tillbook.streaming.sales import SaleMatcher, union_closed_sales, extract_purchases

pytestmark = pytest.mark.usefixtures("as_if_huge")

NUM_SALES = 20_000
TABLES_BY_SOURCE_TYPE = {RECEIPT: RECEIPT_TABLE_SCHEMAS, CHEQUE: CHEQUE_TABLE_SCHEMAS}

# Ages in minutes of each shop's unread sales, previous loads, and late-arriving sales.
UNREAD = range(50)
LOADS = range(60, 70)
LATE = range(100, 120)


def ago(minutes: int) -> datetime:
    return DEFAULT_AS_OF - timedelta(minutes=minutes)


@contextmanager
def moving_fewer_rows_than(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the stages run inside the block shuffle and write fewer than ``limit`` rows in total."""
    context = spark.sparkContext._jsc.sc()

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return context.statusStore().stageList(None, False, False, no_quantiles, None)

    spark.range(1).collect()
    baseline_stage_id = list_stages().head().stageId()
    records_written = 0
    yield
    newest_first = list_stages().iterator()
    while (stage := newest_first.next()).stageId() > baseline_stage_id:
        records_written += stage.shuffleWriteRecords() + stage.outputRecords()
    assert records_written < limit


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory) -> str:
    """Write one shop per source type, with a sale of 1 to the same card every minute and IDs not ordered by time."""
    tables = {
        "shops": [
            shop(
                source_type,
                ago(1000),
                ago(UNREAD[-1]),
                hours=0,
                source_type=source_type,
            )
            for source_type in TABLES_BY_SOURCE_TYPE
        ],
        "card_ledger": [
            ("a", 1, source_type, ago(age))
            for source_type in TABLES_BY_SOURCE_TYPE
            for age in LOADS
        ],
        "card_tiers": [],
    }
    for source_type, schemas in TABLES_BY_SOURCE_TYPE.items():
        constants = {
            "shop_id": source_type,
            "card_number": "a",
            "amount": 1,
            "price": 1,
            "quantity": 1,
        }
        sales = [
            constants
            | dict.fromkeys(
                ["receipt_id", "cheque_id", "line_id"], age * 7919 % NUM_SALES
            )
            | {"event_time": ago(age), "arrived_at": ago(0 if age in LATE else age)}
            for age in range(NUM_SALES)
        ]
        for name, schema in schemas.items():
            tables[name] = sorted(
                {
                    tuple(sale.get(column, 0) for column in schema.names)
                    for sale in sales
                }
            )
    return write_tables(tmp_path_factory.mktemp("scattered"), tables)


@pytest.mark.parametrize(
    "first, step", [(-3000, 1), (-(2**62), 2**50 + 1)], ids=["dense ids", "sparse ids"]
)
def test_skip_gaps_keeps_only_matching_rows_per_shop(spark, first, step):
    ids = spark.range(12_000).selectExpr(
        "id AS place", "id % 2 AS shop_id", f"{first} + id div 2 * {step} AS id"
    )
    history = ids.union(ids).union(spark.sql("SELECT 0L, 0L, bigint(NULL)"))
    targets = history.filter("place % 37 = 0")
    [pruned] = joins.prune_by_id_ranges(
        [history], targets, ["shop_id"], "id", skip_gaps=True
    )
    assert sorted(pruned.collect()) == sorted(targets.dropna().collect())


def test_oversized_bitmap_is_coarsened_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 4)
    history = spark.range(-1024, 1024).selectExpr("1L AS shop_id", "id")
    [pruned] = joins.prune_by_id_ranges(
        [history], history.filter("id % 200 = 0"), ["shop_id"], "id", skip_gaps=True
    )
    expected_ids = [number for number in range(-1000, 1001) if number % 200 < 8]
    assert sorted(row.id for row in pruned.collect()) == expected_ids


@pytest.mark.parametrize("words, run", [(8, 1), (4, 2)], ids=["exact", "coarser"])
def test_history_is_pruned_despite_large_id_gap(spark, monkeypatch, words, run):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    history = spark.range(4096).selectExpr(
        "1L AS shop_id", "id div 2 AS place", f"id div 2 + id % 2 * {2**40} AS id"
    )
    targets = history.filter("place < 256 AND place % 4 = 0")
    [pruned] = joins.prune_by_id_ranges(
        [history], targets, ["shop_id"], "id", skip_gaps=True
    )
    expected = history.filter(
        f"place < 256 AND place % 4 < {run} AND id <= {2**40 + 252}"
    )
    assert sorted(pruned.collect()) == sorted(expected.collect())


def test_sync_correction_impact_does_not_shuffle_history(spark, scattered_dir):
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        impact = sync_correction_impact(spark, scattered_dir).collect()
    assert [(row.customary_amount, row.difference) for row in impact] == [
        (len(UNREAD), -1)
    ] * 2


def filter_unread_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(col("event_time") >= wall_clock(ago(UNREAD[-1])))


def test_burst_alerts_shuffle_only_candidate_cells(spark, tmp_path):
    # Each cell's start and end (minutes ago) and purchase count. The first two are just close enough to merge.
    spans = [
        (120, 91, 2),
        (61, 61, 1),
        (300, 299, 3),
        *[(age, age, 2) for age in range(1000, 200_000, 100)],
    ]
    cells = [
        (ago(start).isoformat(), ago(end).isoformat(), count, count)
        for start, end, count in spans
    ]
    cell_ddl = "started_at: {0}, ended_at: {0}, purchases: bigint, credited: {1}"
    schema = f"shop_id bigint, card_number string, all bigint, cells array<struct<{cell_ddl.format('string', 'int')}>>"
    cards = spark.createDataFrame(
        [(1, "a", sum(count for *_, count in spans), cells)], schema
    ).withColumn(
        "cells",
        col("cells").cast(
            f"array<struct<{cell_ddl.format('timestamp_ntz', 'decimal(38,5)')}>>"
        ),
    )
    job = BurstAlerts(spark, str(tmp_path), SimpleNamespace)
    with moving_fewer_rows_than(spark, 20):
        job._alert(cards, ProgressMarker("test", 0))
    bursts = sorted(
        job.alerts.read().select("started_at", "ended_at", "purchases").collect()
    )
    assert bursts == [(ago(300), ago(299), 3), (ago(120), ago(61), 3)]


def test_polling_does_not_shuffle_history(spark, scattered_dir):
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        [card] = polling_cycles(spark, scattered_dir, [DEFAULT_AS_OF]).collect()
    assert card.total == 2 * (len(LOADS) + len(UNREAD))


def test_batch_matching_does_not_shuffle_history(spark, scattered_dir, tmp_path):
    chain = ChainTables(spark, scattered_dir)
    batch = filter_unread_sales(
        union_closed_sales(chain.receipts.sales, chain.cheques.sales)
    )
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        matched = SaleMatcher(spark, str(tmp_path), retries=1).purchases(
            batch, chain, ProgressMarker("test", 0)
        )
    assert matched.count() == 2 * len(UNREAD)


@pytest.mark.parametrize("step", [1, 2**50 + 1], ids=["dense ids", "sparse ids"])
def test_anti_join_ids_matches_left_anti_join_without_shuffling_input(spark, step):
    id_expr = f"(nullif(id div 3, 7) - 2000) * {step} AS doc_id"
    df = spark.range(12_000).selectExpr("id", "nullif(id % 3, 2) AS shop_id", id_expr)
    existing = df.filter("id % 7 = 0")
    with moving_fewer_rows_than(spark, 4_000):
        unmatched = (
            joins.anti_join_ids(df, existing, ["shop_id"], "doc_id")
            .select("id")
            .collect()
        )
    assert sorted(unmatched) == sorted(
        df.join(existing, ["shop_id", "doc_id"], "left_anti").select("id").collect()
    )


def test_streamed_sales_from_inactive_shops_are_not_looked_up(spark, scattered_dir):
    chain = ChainTables(spark, scattered_dir)
    shops = registry(
        spark, shop(RECEIPT), shop(CHEQUE, source_type=CHEQUE, status=INACTIVE)
    )
    batch = union_closed_sales(
        filter_unread_sales(chain.receipts.sales), chain.cheques.sales
    )
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        purchases = extract_purchases(
            batch, SimpleNamespace(shops=shops, sources=chain.sources)
        ).collect()
    assert [row.shop_id for row in purchases] == [RECEIPT] * len(UNREAD)


def test_repair_does_not_shuffle_history(spark, scattered_dir, tmp_path):
    chain = ChainTables(spark, scattered_dir)
    store = ChainStore(spark, str(tmp_path)).seed(
        ledger=chain.ledger, shops=chain.shops
    )
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        repair_chain(store, chain.sources, DEFAULT_AS_OF)
    assert [row.amount for row in store.balances_with_state().collect()] == [
        len(LOADS) + len(UNREAD) + len(LATE)
    ] * 2


def test_cards_not_referenced_by_selected_cheques_are_not_shuffled(
    spark, scattered_dir
):
    cheques = ChainTables(spark, scattered_dir).cheques
    unused = spark.range(1, NUM_SALES).selectExpr(
        f"{CHEQUE}L AS shop_id", "id AS card_key", "string(id) AS card_number"
    )
    cheques = replace(cheques, cards=joins.union_all([cheques.cards, unused]))
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        selected = cheques.with_sales(filter_unread_sales(cheques.sales))
        spend = selected.spend().collect()
        purchases = selected.purchases().collect()
    assert spend == [(CHEQUE, "a", len(UNREAD))] and len(purchases) == len(UNREAD)


def test_backfill_does_not_shuffle_history(spark, scattered_dir):
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        corrections = late_spend_backfill(spark, scattered_dir).collect()
    assert [row.amount for row in corrections] == [len(LATE)] * 2


def test_flagging_newly_qualifying_cards_aggregates_only_corrected_cards(spark):
    ledger = spark.range(NUM_SALES).selectExpr(
        "string(id) AS card_number", "decimal(9999990 + id) AS amount"
    )
    corrections = table(
        spark,
        LEDGER_SCHEMA,
        *[(card, 5, RECEIPT, ago(0)) for card in ("4", "5", "10", "new")],
    )
    with moving_fewer_rows_than(spark, 50):
        flagged = (
            flag_newly_qualifying_cards(corrections, ledger)
            .select("card_number", "tips_card")
            .collect()
        )
    assert sorted(flagged) == [("10", False), ("4", False), ("5", True), ("new", False)]


def test_late_arrivals_audit_does_not_shuffle_history(spark, scattered_dir):
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        late_sales = late_arrivals(spark, scattered_dir).collect()
    assert sorted(row.event_time for row in late_sales) == sorted([*map(ago, LATE)] * 2)


def test_cursor_edge_audit_does_not_shuffle_history(spark, scattered_dir):
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        boundary_sales = cursor_edge_audit(spark, scattered_dir).collect()
    assert sorted(row.event_time for row in boundary_sales) == sorted(
        [*map(ago, [*LOADS, UNREAD[-1]])] * 2
    )


def test_cheque_batch_ingest_does_not_shuffle_history(spark, scattered_dir, tmp_path):
    cheques = ChainTables(spark, scattered_dir).cheques
    ledger = ChainStore(spark, str(tmp_path)).ledger
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        LedgerIngest(ledger, lambda: cheques).process(
            filter_unread_sales(cheques.sales), ProgressMarker("test", 0)
        )
    assert [row.amount for row in ledger.read().collect()] == [len(UNREAD)]


def create_eight_line_cheques(spark: SparkSession) -> ChequeSource:
    """Create cheques for one shop, each with a distinct card and eight lines of amount 1."""
    id_exprs = (
        "1L AS shop_id",
        "id AS line_id",
        "id >> 3 AS cheque_id",
        "id >> 3 AS card_key",
    )
    value_exprs = (
        "string(id >> 3) AS card_number",
        "5 AS card_percent",
        "decimal(1) AS price",
        "decimal(1) AS quantity",
    )

    def make_df(step: int, *columns: str) -> DataFrame:
        df = spark.range(-NUM_SALES // 2, NUM_SALES // 2, step).selectExpr(
            *id_exprs, *value_exprs
        )
        return materialize(df.select("shop_id", *columns), "cheques")

    lines = make_df(1, "line_id", "cheque_id", "price", "quantity")
    links = make_df(1, "line_id", "card_key")
    return ChequeSource(
        make_df(8, "cheque_id"),
        lines,
        links,
        make_df(8, "card_key", "card_number", "card_percent"),
    )


def test_cheque_lines_and_links_are_shuffled_only_once(spark):
    cheques = create_eight_line_cheques(spark)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with moving_fewer_rows_than(spark, 2 * NUM_SALES + NUM_SALES // 2):
            spend = cheques.spend().collect()
    assert [row.amount for row in spend] == [8] * (NUM_SALES // 8)


@pytest.mark.parametrize(
    "copies, words",
    [(1, 100), (1, 1), (2, 100)],
    ids=["packed", "too many", "repeated"],
)
def test_cheque_line_is_counted_once_per_matching_header(
    spark, monkeypatch, copies, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    keys = [(1, -65), (1, 63), (1, None), (2, 5), *[(1, 0)] * copies]
    headers = table(spark, make_schema(shop_id=ID, cheque_id=ID), *keys)
    spend = replace(create_eight_line_cheques(spark), headers=headers).spend().collect()
    assert sorted(spend) == [(1, "-65", 8), (1, "0", 8 * copies), (1, "63", 8)]


def test_dry_run_does_not_shuffle_history(spark, scattered_dir):
    with moving_fewer_rows_than(spark, NUM_SALES // 4):
        pending = pending_load_counts(spark, scattered_dir).collect()
    assert [row.amount for row in pending] == [len(UNREAD)] * 2
