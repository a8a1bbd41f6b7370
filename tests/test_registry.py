"""Tests for sync scheduling and for applying sync outcomes and edits to the shop registry."""

from __future__ import annotations

import itertools
from datetime import timedelta

from tests.comparing import assert_same_rows
from tests.made_up import at, registry, shop, table
from tillbook.operators.registry import (
    advance_both_cursors,
    advance_sync_cursor,
    apply_sync_outcomes,
    add_due_flags,
    set_shop_status,
)
from tillbook.plans.registry import get_rejected_edits_table
from tillbook.plans.store import ChainStore
from tillbook.schemas import (
    CODE,
    ID,
    SYNC_REPORTS_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    make_schema,
)
from tillbook.sources.versioned import ProgressMarker


def report(
    report_id,
    shop_id,
    timestamp,
    phase,
    outcome=None,
    status=None,
    last_sync=None,
    last_total_sync=None,
) -> tuple:
    return (
        report_id,
        shop_id,
        timestamp,
        phase,
        outcome,
        status,
        last_sync,
        last_total_sync,
        None,
    )


def test_due_flags_depend_on_elapsed_time(spark):
    shops_df = registry(
        spark,
        shop(1, "01-01 23:00", "01-01 19:00:01", days=1),
        shop(2, "01-01 01:00", "01-01 19:00:00", days=1),
        shop(3, None, "01-01", days=1),
        shop(4, "01-01", None, days=1),
        shop(5, "01-01", None, days=None, hours=None),
        shop(6, "01-02", "01-02 01:00:00.5", hours=0),
    )
    flags_df = add_due_flags(shops_df, at("01-02 01:00")).select(
        "needs_bootstrap", "increment_due", "compaction_due"
    )
    assert flags_df.collect() == [
        (0, 0, 0),
        (0, 1, 1),
        (1, 0, 0),
        (0, 1, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_updates_change_only_target_columns_of_registered_shops(spark):
    shops_df = registry(spark, shop(1, "01-01", "01-02"), shop(2, "01-01", "01-02"))
    schema = make_schema(
        shop_id=ID, status=CODE, last_sync=TIMESTAMP_NTZ, last_total_sync=TIMESTAMP_NTZ
    )
    updates_df = table(
        spark, schema, (1, 3, "02-02", "02-01"), (9, 3, "02-02", "02-01")
    )
    for updated_df, expected_shop in [
        (set_shop_status(shops_df, updates_df), shop(1, "01-01", "01-02", status=3)),
        (
            advance_sync_cursor(shops_df, updates_df.drop("status")),
            shop(1, "01-01", "02-02"),
        ),
        (
            advance_both_cursors(shops_df, updates_df),
            shop(1, "02-01", "02-02", status=3),
        ),
    ]:
        assert_same_rows(
            updated_df, registry(spark, expected_shop, shop(2, "01-01", "01-02"))
        )


def test_cursors_advance_only_on_success(spark):
    phase_outcomes = [
        ("full", "ok"),
        ("increment", "ok"),
        ("compact", "ok"),
        ("full", "empty"),
        ("compact", "error"),
    ]
    phase_outcomes += [("increment", "unreachable"), ("increment", "aborted")]
    shops_df = registry(
        spark,
        *[
            shop(shop_id, "01-01", "01-02", status=9)
            for shop_id in range(len(phase_outcomes))
        ],
    )
    outcomes_df = table(
        spark,
        make_schema(shop_id=ID, phase=TEXT, outcome=TEXT),
        *[(shop_id, *pair) for shop_id, pair in enumerate(phase_outcomes)],
    )
    expected_df = registry(
        spark,
        shop(0, "01-05", "01-05"),
        shop(1, "01-01", "01-05"),
        shop(2, "01-02 00:00:02", "01-02 00:00:02"),
        *[
            shop(shop_id, "01-01", "01-02", status=status)
            for shop_id, status in enumerate([2, 3, 4, 9], start=3)
        ],
    )
    assert_same_rows(
        apply_sync_outcomes(shops_df, outcomes_df, at("01-05")), expected_df
    )
