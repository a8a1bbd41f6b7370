"""Tests that incremental loads and micro-batches scale with window or batch size, not with history size."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tests.conftest import settings
from tests.made_up import registry, shop, table
from tillbook.functions.clock import add_seconds, wall_clock
from tillbook.operators.extracts import extract_ledger_rows, plan_windows
from tillbook.plans.landing import LandingZone
from tillbook.plans.store import ChainStore
from tillbook.rules import CHEQUE, DEFAULT_AS_OF, RECEIPT
from tillbook.schemas import (
    CHEQUE_TABLE_SCHEMAS,
    RECEIPT_FOOTERS_SCHEMA,
    RECEIPT_TABLE_SCHEMAS,
)
from tillbook.sources.versioned import ProgressMarker
from tillbook.streaming.ingest import ChainStream, LedgerIngest
from tillbook.streaming.runner import read_stream
from tillbook.streaming.sales import union_closed_sales

WINDOW_SALES = 50
SALES_PER_DAY = 24 * 60
PAGE_ROWS = 500


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the total input rows across its stages, as recorded by Spark's listener."""
    spark_context = spark.sparkContext._jsc.sc()

    def list_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )

    baseline_stage_id = list_stages().head().stageId()
    total = 0
    job()
    stages_newest_first = list_stages().iterator()
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        total += stage.inputRecords()
    return total


def create_landed_history(
    spark: SparkSession, root: str, num_sales: int
) -> SimpleNamespace:
    """Land one sale per minute for a receipt shop and a cheque shop. The latest sale in each has ID 0."""
    cursor = DEFAULT_AS_OF - timedelta(minutes=WINDOW_SALES - 1)
    shops = registry(
        spark,
        *[
            shop(source_type, cursor, cursor, source_type=source_type)
            for source_type in (RECEIPT, CHEQUE)
        ],
    )
    event_time = add_seconds(wall_clock(DEFAULT_AS_OF), 60 * col("id"))
    common_exprs = dict.fromkeys(["receipt_id", "cheque_id", "line_id"], col("id"))
    common_exprs |= {"event_time": event_time, "arrived_at": event_time}
    tables = {}
    for source_type, schemas in {
        RECEIPT: RECEIPT_TABLE_SCHEMAS,
        CHEQUE: CHEQUE_TABLE_SCHEMAS,
    }.items():
        for name, schema in schemas.items():
            exprs = (
                common_exprs
                | {"shop_id": lit(source_type)}
                | dict.fromkeys(["amount", "price", "quantity"], lit(1))
            )
            columns = [
                exprs.get(field.name, lit(0)).cast(field.dataType).alias(field.name)
                for field in schema
            ]
            tables[name] = spark.range(1 - num_sales, 1).select(*columns).distinct()
    landing_zone = LandingZone(spark, root)
    single_file_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"}
    with settings(
        spark, {"parquet.page.row.count.limit": str(PAGE_ROWS), **single_file_conf}
    ):
        landing_zone.land(tables, shops)
    return SimpleNamespace(shops=shops, sources=landing_zone.sources)


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory) -> SimpleNamespace:
    return create_landed_history(
        spark, str(tmp_path_factory.mktemp("history")), 100_000
    )


def test_incremental_load_input_rows_are_independent_of_history_size(
    spark, as_if_huge, long_history, tmp_path
):
    def run_incremental_load(history: SimpleNamespace) -> None:
        ledger_rows = extract_ledger_rows(
            history.sources, plan_windows(history.shops), DEFAULT_AS_OF
        ).collect()
        assert [row.amount for row in ledger_rows] == [WINDOW_SALES] * 2

    short_history = create_landed_history(spark, str(tmp_path), 5_000)
    short_count, long_count = (
        count_input_rows(spark, lambda: run_incremental_load(history))
        for history in (short_history, long_history)
    )
    # The two timestamped tables are pruned by day; the other five rely on Parquet page skipping.
    assert long_count == short_count < 2 * SALES_PER_DAY + 7 * PAGE_ROWS


def test_micro_batches_keep_input_rows_and_folder_count_bounded(
    spark, as_if_huge, long_history, tmp_path
):
    ledger = ChainStore(spark, str(tmp_path)).ledger
    receipts = long_history.sources[0]
    ledger.max_writes, job = 6, LedgerIngest(ledger, lambda: receipts)
    batches = [
        table(spark, RECEIPT_FOOTERS_SCHEMA, (1, 0, -4000 * batch_id, 0, None, None))
        for batch_id in range(20)
    ]
    input_counts = [
        count_input_rows(
            spark, lambda: job.process(batch_df, ProgressMarker("test", batch_id))
        )
        for batch_id, batch_df in enumerate(batches)
    ]
    # In each of the three tables, a sale touches one Parquet page, or two at a page boundary.
    assert max(input_counts) < 3 * 2 * PAGE_ROWS and max(input_counts[10:]) <= max(
        input_counts[:10]
    ) + len(batches)
    assert (
        ledger.read().count() == len(batches)
        and len(ledger.version().folders) <= ledger.max_writes + 1
    )


def test_chain_stream_batch_does_not_scan_ledger(
    spark, as_if_huge, long_history, tmp_path
):
    postings_df = spark.range(50_000).selectExpr(
        "string(id) card_number", "decimal(1) amount", "1L shop_id"
    )
    store = ChainStore(spark, f"{tmp_path}/store")
    store.ledger.append(postings_df.to(store.ledger.schema))
    table_names = ("receipt_footers", "cheque_headers")
    for name, source in zip(table_names, long_history.sources):
        source.sales.filter(
            col("event_time") == wall_clock(DEFAULT_AS_OF)
        ).write.parquet(f"{tmp_path}/{name}")
    sales_stream = union_closed_sales(
        *[read_stream(spark, name, f"{tmp_path}/{name}") for name in table_names]
    )
    job = ChainStream(store, lambda: long_history)
    assert (
        count_input_rows(
            spark,
            lambda: job.start(
                sales_stream, f"{tmp_path}/checkpoint"
            ).awaitTermination(),
        )
        < 10 * PAGE_ROWS
    )
    assert store.ledger.last_written().count() == 2
