"""End-to-end CLI tests, from argument parsing to the stored tables."""

from __future__ import annotations

import shutil

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, write_parquet_file
from tests.test_databases import CENTRAL_SERVER_SQL
from tillbook.cli import main
from tillbook.operators.ledger import aggregate_lifetime_totals
from tillbook.plans.landing import LandingZone
from tillbook.plans.store import ChainStore
from tillbook.schemas import ID, make_schema
from tillbook.sources.database import embedded_database
from tillbook.sources.tables import ChainTables


@pytest.fixture
def root(spark, tmp_path) -> str:
    return str(tmp_path / "store")


def test_sync_applies_promotion_rule_and_reports_each_step(
    spark, odd_dir, root, capsys
):
    rule_args = ["--threshold", "100.5", "--percent", "9"]
    assert (
        main(
            [
                "sync",
                "--input",
                odd_dir,
                "--store",
                root,
                "--as-of",
                "2025-01-01",
                "--shops",
                "42",
                *rule_args,
            ]
        )
        == 0
    )
    steps = [line.split("\t")[1:4] for line in capsys.readouterr().out.splitlines()]
    assert steps == [
        ["shop_id", "phase", "outcome"],
        ["42", "increment", "ok"],
        ["42", "compact", "ok"],
    ]
    store = ChainStore(spark, root)
    eligible_df = (
        aggregate_lifetime_totals(store.ledger.read()).filter("total > 100.5").dropna()
    )
    assert_same_rows(
        store.tiers.read().filter("discount_percent = 9").select("card_number"),
        eligible_df.select("card_number"),
    )


@pytest.mark.parametrize(
    "fault",
    [["--percent", "101"], ["--threshold", "much"], ["--as-of", "2025-01-01T00:00Z"]],
)
def test_invalid_arguments_fail_before_any_write(odd_dir, root, tmp_path, fault):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "sync",
                "--input",
                odd_dir,
                "--store",
                root,
                "--as-of",
                "2025-01-01",
                *fault,
            ]
        )
    assert exc_info.value.code == 2 and not list(tmp_path.iterdir())


def test_invalid_input_schema_fails_before_any_write(odd_dir, root, tmp_path):
    input_dir = shutil.copytree(odd_dir, tmp_path / "input")
    write_parquet_file(
        input_dir / "card_tiers.parquet", make_schema(card_number=ID), []
    )
    assert (
        main(
            [
                "sync",
                "--input",
                str(input_dir),
                "--store",
                root,
                "--as-of",
                "2025-01-01",
            ]
        )
        == 1
    )
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("command", ["sync", "repair", "recover", "rebuild"])
def test_missing_landing_zone_fails_before_any_write(store, tmp_path, command):
    versions_before = [table.version() for table in store.tables]
    assert (
        main(
            [
                command,
                "--zone",
                f"{tmp_path}/mistyped",
                "--store",
                store.root,
                "--as-of",
                "2025-01-01",
            ]
        )
        == 1
    )
    assert [table.version() for table in store.tables] == versions_before


def test_failed_write_returns_nonzero_exit_code(odd_dir, root, tmp_path):
    (tmp_path / "store").write_text("a file where the folder should go")
    assert (
        main(["sync", "--input", odd_dir, "--store", root, "--as-of", "2025-01-01"])
        == 1
    )


def test_shop_without_host_is_marked_unreachable(spark, chain, root):
    store = ChainStore(spark, root).seed(
        shops=chain.shops.replace("pos42.example", None)
    )
    assert (
        main(
            [
                "sync",
                "--from-shops",
                "--store",
                root,
                "--as-of",
                "2025-01-01",
                "--shops",
                "42",
            ]
        )
        == 0
    )
    assert store.registry.read().filter("shop_id = 42").first().status == 4


def test_stream_ingests_each_file_once_and_its_store_rejects_sync(
    spark, chain, odd_dir, root
):
    for _ in range(2):
        assert main(["stream", "--input", odd_dir, "--store", root]) == 0
    assert (
        main(["sync", "--input", odd_dir, "--store", root, "--as-of", "2025-01-01"])
        == 1
    )
    credits_df = chain.purchases.selectExpr("card_number", "credited AS amount")
    assert_same_rows(
        aggregate_lifetime_totals(ChainStore(spark, root).ledger.read()),
        aggregate_lifetime_totals(credits_df),
    )


def test_maintenance_commands_run_on_existing_store(
    spark, store, odd_dir, tmp_path, capsys
):
    assert main(["edit-shops", "--store", store.root, "--status", "0", "42", "12"]) == 0
    assert main(["merge-deltas", "--store", store.root, "--as-of", "2025-01-01"]) == 0
    assert (
        main(
            ["compact", "--store", store.root, "--as-of", "2025-01-01", "--keep-cursor"]
        )
        == 0
    )
    assert (
        main(
            [
                "land",
                "--store",
                store.root,
                "--input",
                odd_dir,
                "--zone",
                f"{tmp_path}/zone",
            ]
        )
        == 0
    )
    assert main(["unused", "--store", store.root]) == 0
    assert f"{store.root}/registry/data/write=0000000001" in capsys.readouterr().out
    landed_shop_ids = {
        row.shop_id
        for row in LandingZone(spark, f"{tmp_path}/zone")
        .landed("receipt_footers")
        .collect()
    }
    assert -7 in landed_shop_ids and 42 not in landed_shop_ids

    assert (
        main(
            [
                "sync",
                "--store",
                store.root,
                "--zone",
                f"{tmp_path}/zone",
                "--as-of",
                "2025-01-02",
            ]
        )
        == 0
    )
    assert "\t-7\tincrement\tok" in capsys.readouterr().out
    assert main(["snapshot", "--store", store.root, f"{tmp_path}/snapshot"]) == 0
    assert_same_rows(
        ChainTables(spark, f"{tmp_path}/snapshot").ledger, store.ledger.read()
    )


def test_edit_shops_updates_only_the_requested_cursors(store):
    before = store.registry.read().filter("shop_id = 42").first().asDict()
    assert (
        main(
            [
                "edit-shops",
                "--store",
                store.root,
                "--last-sync",
                "2024-03-10 02:30",
                "42",
                "42",
            ]
        )
        == 0
    )
    [after] = store.registry.read().filter("shop_id = 42").collect()
    assert after.asDict() == before | {"last_sync": at("03-10 02:30")}
    assert main(["edit-shops", "--store", store.root, "--never-synced", "42"]) == 0
    never_synced_df = store.registry.read().filter(
        "shop_id IN (12, 42) AND last_sync IS NULL AND last_total_sync IS NULL"
    )
    assert_same_rows(never_synced_df.select("shop_id"), [(42,)])


def test_stream_rejects_polled_store(store, odd_dir):
    assert main(["stream", "--input", odd_dir, "--store", store.root]) == 1


def test_maintenance_requires_existing_store(root):
    assert main(["compact", "--store", root, "--as-of", "2025-01-01"]) == 1


def test_central_database_import_export_and_sync(spark, odd_dir, root):
    with embedded_database(spark) as database:
        database.execute(spark, *CENTRAL_SERVER_SQL)
        for command in ("import-central", "export"):
            assert main([command, "--store", root, "--url", database.url]) == 0
        for table in ("card_balances", "card_tiers"):
            assert database.fetch_numbers(spark, f"SELECT COUNT(*) FROM {table}") == [2]
        sync_args = [
            "--input",
            odd_dir,
            "--as-of",
            "2025-01-01",
            "--threshold",
            "1",
            "--percent",
            "9",
        ]
        assert (
            main(
                [
                    "sync-central",
                    "--store",
                    f"{root}-central",
                    "--url",
                    database.url,
                    *sync_args,
                ]
            )
            == 0
        )
        assert database.fetch_numbers(
            spark, "SELECT MAX(percent_card) FROM card_percent"
        ) == [9]
        assert database.fetch_numbers(
            spark, "SELECT status FROM mag_status WHERE id = 1"
        ) == [2]


def test_query_writes_output_and_refuses_to_overwrite(spark, odd_dir, root):
    command = [
        "query",
        "tier_threshold_scenarios",
        "--input",
        odd_dir,
        "--output",
        root,
    ]
    assert [main(command), main(command)] == [0, 1]
    assert spark.read.parquet(root).count() == 5
