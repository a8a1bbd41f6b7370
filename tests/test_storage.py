"""Tests for input validation, shared scratch storage, and versioned table guarantees."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.conftest import settings
from tests.made_up import at, table
from tillbook.plans.landing import LandingZone
from tillbook.plans.purchases import PurchaseTable
from tillbook.schemas import ID, RECEIPT_TABLE_SCHEMAS, TEXT, SchemaError, make_schema
from tillbook.session import preferring, new_scratch_path
from tillbook.sources.tables import PURCHASES_SETTING, ChainTables
from tillbook.sources.versioned import (
    UpsertTable,
    ProgressMarker,
    ShopPartitionedTable,
    VersionedTable,
)
from tillbook.streaming.runner import read_stream, start_batch_query

NOTES_SCHEMA = make_schema(shop_id=ID, note=TEXT)


def test_validation_reports_all_missing_and_mistyped_columns(spark, chain, tmp_path):
    chain.shops.drop("host").withColumn(
        "port", col("port").cast("string")
    ).write.parquet(f"{tmp_path}/shops.parquet")
    with pytest.raises(
        SchemaError, match="host .* is missing; column port is string, not int"
    ):
        ChainTables(spark, str(tmp_path)).read("shops")
    with pytest.raises(FileNotFoundError, match="card_ledger"):
        ChainTables(spark, str(tmp_path)).read("card_ledger")


def test_reads_batch_input_partitioned_by_shop(spark, chain, tmp_path):
    df = chain.ledger.filter("shop_id IN (12, 42)")
    df.write.partitionBy("shop_id").parquet(f"{tmp_path}/card_ledger.parquet")
    assert_same_rows(ChainTables(spark, str(tmp_path)).ledger, df)


def test_reads_streaming_input_partitioned_by_shop(spark, chain, tmp_path):
    df = chain.ledger.filter("shop_id IN (12, 42)")
    collected = []
    df.write.partitionBy("shop_id").parquet(f"{tmp_path}/card_ledger.parquet")
    stream = read_stream(
        spark,
        "card_ledger",
        ChainTables(spark, str(tmp_path)).stream_path("card_ledger"),
    )
    start_batch_query(
        stream,
        lambda batch, marker: collected.extend(batch.collect()),
        f"{tmp_path}/c",
        None,
    ).awaitTermination()
    assert_same_rows(collected, df)


def test_scratch_path_requires_shared_storage_on_a_cluster():
    def mock_session(master: str, conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"}), "x"
    ).startswith("hdfs:///work/till")
    assert new_scratch_path(mock_session("local[2]", {}), "x")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session("local-cluster[2,1,1024]", {}), "x")


def test_preferred_settings_do_not_override_session_config_and_are_reverted(spark):
    with preferring(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "3"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "3"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_overwrite_is_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    notes = VersionedTable(spark, f"{tmp_path}/a, b", NOTES_SCHEMA)
    assert_same_rows(notes.read(), [])
    notes.overwrite(table(spark, NOTES_SCHEMA, (1, "old")))
    snapshot = notes.read()
    with pytest.raises(Exception, match="half-way"):
        notes.overwrite(
            spark.range(8).selectExpr(
                "id AS shop_id", "if(id < 7, 'new', raise_error('half-way')) AS note"
            )
        )
    assert_same_rows(notes.read(), [(1, "old")])
    notes.overwrite(table(spark, NOTES_SCHEMA, (2, "new")))
    assert_same_rows(snapshot, [(1, "old")])
    assert_same_rows(notes.read(), [(2, "new")])


def test_append_with_progress_marker_is_idempotent_until_rolled_back(spark, tmp_path):
    notes = VersionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    df = table(spark, NOTES_SCHEMA, (1, "a"), (1, "a"))
    for position in (2, 2, 1):
        notes.append(df, ProgressMarker("job", position))
    assert notes.read().count() == 2
    notes.undo()
    assert notes.read().count() == 0
    notes.append(df, ProgressMarker("job", 2))
    assert notes.read().count() == 2


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    writer_a, writer_b = (
        ShopPartitionedTable(spark, str(tmp_path), NOTES_SCHEMA) for _ in range(2)
    )
    with pytest.raises(FileExistsError):
        writer_a.replace_partitions(
            table(spark, NOTES_SCHEMA, (1, "a")),
            before_publish=lambda: writer_b.append(
                table(spark, NOTES_SCHEMA, (2, "b"))
            ),
        )
    assert_same_rows(writer_a.read(), [(2, "b")])


def test_shop_partitions_are_read_and_replaced_independently(spark, tmp_path):
    notes = ShopPartitionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    notes.overwrite(table(spark, NOTES_SCHEMA, (-1, "a"), (2**40, "b"), (3, "c")))
    untouched_files = notes.read([2**40]).inputFiles()
    notes.replace_partitions(table(spark, NOTES_SCHEMA, (-1, "new")), partitions=[3])
    assert_same_rows(notes.read(), [(-1, "new"), (2**40, "b")])
    assert (
        notes.read([2**40]).inputFiles() == untouched_files
        and len(untouched_files) == 1
    )


def test_upsert_replaces_all_rows_for_a_key_across_compactions(spark, tmp_path):
    notes = UpsertTable(spark, str(tmp_path), NOTES_SCHEMA, key=["shop_id"])
    notes.max_writes = 2
    for rows in (
        [(1, "a"), (1, "b"), (2, "a")],
        [(1, "c")],
        [(3, "a"), (3, "b")],
        [(2, "c")],
        [(4, "a")],
    ):
        notes.upsert(table(spark, NOTES_SCHEMA, *rows))
    assert_same_rows(notes.read(), [(1, "c"), (2, "c"), (3, "a"), (3, "b"), (4, "a")])
    unused = notes.unused_paths()
    assert len([path for path in unused if "/data/" in path]) == 3
    assert not any(
        path in file for path in unused for file in notes.read().inputFiles()
    )


def test_appends_bound_folder_count_and_rarely_rewrite_old_data(spark, tmp_path):
    notes = ShopPartitionedTable(spark, str(tmp_path), NOTES_SCHEMA)
    oldest_folders = set()
    notes.max_writes = 4
    for batch_id in range(20):
        notes.append(
            table(spark, NOTES_SCHEMA, (1, str(batch_id)), (2, "same")),
            ProgressMarker("job", batch_id),
        )
        assert len(notes.version().folders) <= 2 * (notes.max_writes + 1)
        oldest_folders.add(notes.version().folders[0])
    assert len(oldest_folders) <= 3
    assert_same_rows(
        notes.read(),
        [row for batch_id in range(20) for row in ((1, str(batch_id)), (2, "same"))],
    )


def test_landing_stores_each_row_once_and_can_replace_one_shop(spark, chain, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    links = chain.receipts.discounts
    for _ in range(2):
        zone.land({"receipt_discounts": links}, chain.shops)
    landed = zone.landed("receipt_discounts")
    quarantine = zone.quarantine("receipt_discounts")
    assert_same_rows(landed.unionByName(quarantine.drop("verdict")), links)
    assert {row.verdict for row in quarantine.collect()} == {
        "unknown_shop",
        "not_polled",
        "no_key",
    }

    zone.land(
        {"receipt_discounts": links.filter("deleted = 0")}, chain.shops, shop_ids=[42]
    )
    assert_same_rows(
        zone.landed("receipt_discounts"), landed.filter("shop_id <> 42 OR deleted = 0")
    )


def test_landing_validates_all_schemas_before_writing(spark, chain, tmp_path):
    tables = {name: chain.read(name).drop("deleted") for name in RECEIPT_TABLE_SCHEMAS}
    with pytest.raises(SchemaError, match="deleted"):
        LandingZone(spark, str(tmp_path)).land(tables, chain.shops)
    assert not list(tmp_path.iterdir())


def test_purchase_table_filters_by_shop_and_time_range(spark, chain, tmp_path):
    purchase_table = PurchaseTable(spark, str(tmp_path))
    since = at("11-03 01:30")
    until = at("2025-01-01")
    purchase_table.write(chain.purchases)
    expected = [
        p
        for p in chain.purchases.collect()
        if p.shop_id == 42 and since <= (p.event_time or until) < until
    ]
    assert expected
    assert_same_rows(purchase_table.read([42], since, until), expected)
    with settings(spark, {PURCHASES_SETTING: str(tmp_path)}):
        assert_same_rows(
            ChainTables(spark, f"{tmp_path}/no till tables").purchases, chain.purchases
        )
