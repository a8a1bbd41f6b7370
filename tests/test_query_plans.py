"""Tests that Spark's physical query plans scale to very large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.made_up import at
from tillbook.audits.cards import shop_hops
from tillbook.audits.sync import find_boundary_sales, window_ends
from tillbook.operators import joins
from tillbook.operators.extracts import filter_since_cursor
from tillbook.operators.ledger import compact_ledger
from tillbook.operators.purchases import filter_late_rows
from tillbook.operators.registry import (
    filter_active_shops,
    filter_by_source_type,
    filter_by_shop_ids,
)
from tillbook.operators.timelines import first_crossings
from tillbook.plans.landing import LandingZone
from tillbook.reports.balances import statements, rank_top_cards
from tillbook.reports.extracts import full_spend
from tillbook.reports.tiers import crossings, discount_cost
from tillbook.rules import RECEIPT


def get_query_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return re.sub(r"#\d+L?", "", output.getvalue())


def get_shuffle_keys(df) -> list[set[str]]:
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", get_query_plan(df)
    )
    return [set(keys.split(", ")) for keys in matches]


def test_full_spend_pushes_down_filters_and_prunes_columns(chain, as_if_huge):
    plan = get_query_plan(full_spend(chain.sources, chain.shops))
    for predicate in (
        "EqualTo(deleted,0)",
        "EqualTo(result,0)",
        "In(receipt_type,",
        "GreaterThan(status,0)",
    ):
        assert predicate in plan
    assert not re.search("event_time|Cartesian|NestedLoop|Python", plan)


def test_purchases_are_never_shuffled_by_shop_id_alone(chain, as_if_huge):
    assert {"shop_id"} not in get_shuffle_keys(chain.purchases)


def test_receipt_joins_shuffle_each_table_once_by_receipt_key(chain, as_if_huge):
    assert (
        get_shuffle_keys(chain.receipts.spend()).count(
            {"shop_id", "till_id", "receipt_id"}
        )
        == 4
    )


def test_time_window_and_shop_filters_are_pushed_down(chain, as_if_huge):
    plan = get_query_plan(
        filter_since_cursor(
            chain.receipts.footers,
            filter_by_shop_ids(chain.shops, 42),
            at("2025-01-01"),
        )
    )
    [pushed_filters] = [
        line
        for line in plan.splitlines()
        if line.startswith("PushedFilters") and "event_time" in line
    ]
    for predicate in (
        "GreaterThanOrEqual(event_time,2024-12-20T17:00)",
        "LessThanOrEqual(",
        "EqualTo(shop_id,42)",
    ):
        assert predicate in pushed_filters


def test_id_bounds_are_pushed_down_without_propagating_across_joins(chain, as_if_huge):
    plan = get_query_plan(chain.receipts.with_sales(chain.receipts.footers).spend())
    line_labels = [
        line.partition(":")[0].strip()
        for line in plan.splitlines()
        if re.search(r"receipt_id [<>]= -?\d", line)
    ]
    assert line_labels == ["Condition"] * 3
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(receipt_id,", plan)) == 3
    )


@pytest.mark.parametrize(
    "bytes_per_box", [1, joins.BYTES_PER_BOX], ids=["a box each", "merged boxes"]
)
def test_id_range_pruning_is_exact_with_many_tills(
    spark, as_if_huge, monkeypatch, bytes_per_box
):
    monkeypatch.setattr(joins, "BYTES_PER_BOX", bytes_per_box)
    sales_df = spark.range(70 * 100).selectExpr(
        "id % 70 div 7 AS shop_id", "id % 7 AS till_id", "id div 70 AS receipt_id"
    )
    bounds_df = sales_df.filter("receipt_id - 9 * shop_id - till_id IN (0, 4)")
    [pruned_df] = joins.prune_by_id_ranges(
        [sales_df], bounds_df, ["shop_id", "till_id"], "receipt_id"
    )
    expected_df = sales_df.filter("receipt_id - 9 * shop_id - till_id BETWEEN 0 AND 4")
    assert sorted(pruned_df.collect()) == sorted(expected_df.collect())


def test_landing_scan_prunes_other_shop_and_quarantine_partitions(
    spark, chain, as_if_huge, tmp_path
):
    landing_zone = LandingZone(spark, str(tmp_path))
    landing_zone.land({"receipt_footers": chain.receipts.footers}, chain.shops)
    plan = get_query_plan(
        filter_by_source_type(
            landing_zone.landed("receipt_footers"),
            filter_active_shops(chain.shops),
            RECEIPT,
        )
    )
    assert re.search(
        r"PartitionFilters: .*\(verdict = landed\).*dynamicpruningexpression\(shop_id",
        plan,
    )


def test_compaction_reads_only_selected_shop_partitions(chain, store, as_if_huge):
    plan = get_query_plan(
        compact_ledger(store.ledger.read(), filter_active_shops(chain.shops))
    )
    assert (
        len(re.findall(r"PartitionFilters: .*dynamicpruningexpression\(shop_id", plan))
        == 2
    )
    assert "GreaterThan(posted_at," in plan
    synced_shops_df = filter_active_shops(chain.shops).filter("last_sync IS NOT NULL")
    assert "GreaterThan(posted_at,2024-11-03T01:30)" in get_query_plan(
        compact_ledger(store.ledger.read(), synced_shops_df)
    )


def test_selective_audits_push_down_time_bound(chain, as_if_huge):
    footers_df = chain.receipts.footers
    window_ends_df = window_ends(chain.shops, chain.ledger)
    assert "GreaterThanOrEqual(arrived_at,2024-11-03T01:30)" in get_query_plan(
        filter_late_rows(footers_df, chain.shops)
    )
    assert "GreaterThanOrEqual(event_time,2024-11-03T01:29:58)" in get_query_plan(
        find_boundary_sales(footers_df, chain.shops, window_ends_df)
    )


@pytest.mark.parametrize("report", [crossings, first_crossings, shop_hops, statements])
def test_windows_are_never_partitioned_by_card_number_alone(chain, report):
    plan = get_query_plan(
        report(chain.ledger if report is statements else chain.purchases)
    )
    partition_keys = set(re.findall(r"windowspecdefinition\((\w+, \w+)", plan))
    assert partition_keys == {"card_number, day", "card_number, _edge"}


def test_discount_cost_uses_three_window_operators_in_total(chain):
    plans = get_query_plan(first_crossings(chain.purchases)) + get_query_plan(
        discount_cost(chain.purchases)
    )
    assert len(re.findall(r"\) Window\n", plans)) == 3


def test_top_cards_applies_partial_limit_before_shuffle_by_shop(chain):
    assert re.search(
        r"hashpartitioning\(shop_id, \d+\).*\n.*WindowGroupLimit .*Partial",
        get_query_plan(rank_top_cards(chain.ledger), "simple"),
    )
