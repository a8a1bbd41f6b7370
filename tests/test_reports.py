"""Tests for reports and audits on small purchase and ledger datasets with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, purchases, registry, shop, table
from tillbook.audits.cards import find_dominant_cards, shop_hops
from tillbook.audits.ledger import (
    profile_loads,
    reconcile,
    find_card_variants,
    find_tier_mismatches,
)
from tillbook.reports.balances import (
    summarize_card_lifetimes,
    split_balances,
    statements,
    rank_top_cards,
)
from tillbook.reports.shops import compute_delay_percentiles, build_status_overview
from tillbook.reports.spend import (
    DAILY_RANGES,
    card_activity,
    compute_retention,
    rollup_purchases,
    aggregate_spend_by_time_range,
)
from tillbook.reports.tiers import (
    find_cards_near_threshold,
    compare_thresholds,
    crossings,
    discount_cost,
)
from tillbook.rules import TierRule
from tillbook.schemas import (
    CHEQUE_HEADERS_SCHEMA,
    LEDGER_SCHEMA,
    RECEIPT_FOOTERS_SCHEMA,
    TIERS_SCHEMA,
)

RULE = TierRule(100)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def sales(spark):
    """Card A exceeds 100 on its second purchase, ten minutes later in another shop, then has most of it refunded."""
    return purchases(
        spark,
        (1, 1, "A", "01-05 10:00", 100),
        (2, 1, "A", "01-05 10:10", 1),
        (2, 2, "A", "01-20 23:00", 30.1),
        (1, 2, "A", "03-01 12:00", -90),
        (1, 2, "B", "03-01 12:00", -90),
        (1, 3, "B", None, 500),
    )


@pytest.fixture(scope="module")
def shops(spark):
    return registry(
        spark, shop(1, "01-10", "02-01"), shop(2, "01-10", "01-10", status=4)
    )


@pytest.fixture(scope="module")
def ledger(spark):
    """Card A totals 130, card B totals 90, and card C totals 110 across its variants "0c" and "C "."""
    rows = [
        ("A", 100, 1, "01-10"),
        ("A", 15, 1, "02-01"),
        ("A", 15, 1, "02-01"),
        (None, None, 1, "02-01"),
    ]
    return table(
        spark,
        LEDGER_SCHEMA,
        *rows,
        ("B", 90, 2, "03-01"),
        ("0c", 60, 9, "01-10"),
        ("C ", 50, 9, "01-10"),
    )


@pytest.fixture(scope="module")
def tiers(spark):
    return table(spark, TIERS_SCHEMA, ("A", 7, None), ("B", 3, None), ("D", 5, None))


def test_balances_are_split_at_last_compaction_per_shop(ledger, shops):
    balances_df = split_balances(
        ledger.filter("card_number IN ('A', 'B', '0c')"), shops
    )
    assert_same_rows(
        balances_df,
        [
            (1, "A", 100, 30, 2, 130),
            (2, "B", None, 90, 1, 90),
            (9, "0c", 60, None, 0, 60),
        ],
    )


def test_lifetime_totals_treat_null_card_number_as_one_group(ledger):
    totals_df = summarize_card_lifetimes(ledger.filter("shop_id = 1"))
    assert_same_rows(
        totals_df, [("A", 130, 1, at("02-01")), (None, None, 1, at("02-01"))]
    )


def test_statement_qualifies_only_above_threshold(ledger):
    statements_df = statements(ledger.filter("shop_id < 9"), RULE).drop(
        "posted_at", "shop_id"
    )
    assert_same_rows(
        statements_df,
        [
            ("A", 1, 100, 100, 0, False),
            ("A", 2, 30, 130, 0, True),
            ("B", 1, 90, 90, 10, False),
        ],
    )


def test_top_card_per_shop_includes_chain_total(ledger):
    assert_same_rows(
        rank_top_cards(ledger, places=1),
        [(1, 1, "A", 130, 130), (2, 1, "B", 90, 90), (9, 1, "0c", 60, 60)],
    )


def test_status_overview_summarizes_ledger_per_shop(ledger, shops):
    expected = [
        (1, "1 [unlocked]", 4, 1, 130, at("02-01")),
        (2, "4 [connection error]", 1, 1, 90, at("03-01")),
    ]
    assert_same_rows(build_status_overview(shops, ledger), expected)


def test_threshold_comparison_counts_upgrades_and_downgrades(ledger, tiers):
    expected = [(59, 3, 280, 2, 1), (90, 1, 130, 0, 1), (130, 0, 0, 0, 0)]
    assert_same_rows(compare_thresholds(ledger, tiers, [59, 90, 130]), expected)


def test_cards_near_threshold_include_shortfall(ledger, tiers):
    assert_same_rows(
        find_cards_near_threshold(ledger, tiers, 90, RULE), [("B", 90, 10, 3, 2)]
    )


def test_tier_audit_reports_every_mismatch_type(ledger, tiers):
    expected = [
        ("A", "lower", 130, 7),
        ("B", "raise", 90, 3),
        ("0c", "missing", 60, None),
        ("D", "unearned", None, 5),
    ]
    assert_same_rows(find_tier_mismatches(ledger, tiers, TierRule(50)), expected)


def test_flags_card_variants_that_qualify_only_when_combined(ledger):
    assert_same_rows(find_card_variants(ledger, RULE), [("C", 2, 110, 60, True)])


def test_loads_are_classified_by_shop_cursors(ledger, shops):
    expected = [
        (1, "base", 1, 1, 0, 0, 0, 100),
        (1, "delta", 3, 1, 1, 1, 1, 30),
        (2, "unconfirmed", 1, 1, 0, 0, 0, 90),
        (9, "unregistered", 2, 2, 0, 0, 0, 110),
    ]
    assert_same_rows(profile_loads(ledger, shops).drop("posted_at"), expected)


def test_reconciles_ledger_with_sales_up_to_each_cursor(sales, ledger, shops):
    expected = [(1, "A", 100, 130, 30, "differs"), (2, "A", 1, 0, -1, "not_in_ledger")]
    assert_same_rows(
        reconcile(sales, ledger, shops),
        [*expected, (2, "B", 0, 90, 90, "not_in_source")],
    )


def test_crossings_report_when_total_exceeds_and_drops_below_threshold(sales):
    expected = (
        "A",
        at("01-05 10:10"),
        101,
        at("03-01 12:00"),
        Decimal("131.1"),
        Decimal("41.1"),
    )
    assert_same_rows(crossings(sales, RULE), [expected])


def test_discount_cost_starts_after_threshold_crossing_and_rounds_half_up(sales):
    second_shop_row = (2, JANUARY, Decimal("31.1"), Decimal("30.1"), 1, Decimal("1.51"))
    expected = [
        (1, JANUARY, 100, 0, 0, 0),
        second_shop_row,
        (1, MARCH, -180, -90, 1, Decimal("-4.5")),
    ]
    assert_same_rows(discount_cost(sales, RULE), expected)


def test_shop_hop_requires_different_shop_within_minutes(sales):
    assert_same_rows(
        shop_hops(sales), [("A", 4, 1, at("01-05 10:10"), at("01-05 10:10"), 1)]
    )


def test_dominant_card_per_till_has_most_sales_with_card_number_tiebreak(sales):
    assert_same_rows(
        find_dominant_cards(sales),
        [(1, 1, 3, 2, "A", 2, 10, 2 / 3), (2, 1, 2, 1, "A", 2, Decimal("31.1"), 1)],
    )


def test_rollup_counts_distinct_cards_at_every_grain(sales):
    rollup_df = rollup_purchases(sales).filter("grain = 'chain' OR shop_id = 1")
    expected = [
        ("shop_month", 1, JANUARY, 1, 1, 100, 0, 100),
        ("shop_month", 1, MARCH, 2, 2, 0, -180, -180),
        ("shop", 1, None, 3, 2, 100, -180, -80),
        ("chain", None, None, 5, 2, Decimal("131.1"), -180, Decimal("-48.9")),
    ]
    assert_same_rows(rollup_df, expected)


def test_retention_tracks_cohorts_by_months_since_first_purchase(sales):
    expected = [
        (JANUARY, 0, 1, 1, 1, Decimal("131.1")),
        (JANUARY, 2, 1, 1, 1, -90),
        (MARCH, 0, 1, 1, 1, -90),
    ]
    assert_same_rows(compute_retention(sales), expected)


def test_purchase_counts_in_every_matching_time_range(sales):
    expected = [
        (2, "day", 1, 1),
        (2, "night", 1, Decimal("30.1")),
        (2, "all", 2, Decimal("31.1")),
    ]
    assert_same_rows(
        aggregate_spend_by_time_range(sales, DAILY_RANGES).filter("shop_id = 2"),
        expected,
    )


def test_card_activity_includes_only_purchases_before_as_of_time(sales):
    expected = (
        "A",
        3,
        2,
        Decimal("131.1"),
        at("01-05 10:00"),
        at("01-20 23:00"),
        41,
        2,
    )
    assert_same_rows(card_activity(sales, at("03-01 12:00")), [expected])


def test_delay_percentiles_exclude_negative_delays(spark, shops):
    arrival_times = [
        "01-01 09:59",
        None,
        "01-01 10:00:01",
        "01-01 10:00:02.9",
        "01-01 16:00",
        "01-01 16:00:01",
    ]
    footers_df = table(
        spark,
        RECEIPT_FOOTERS_SCHEMA,
        *[
            (1, 1, receipt_id, 0, "01-01 10:00", arrived_at)
            for receipt_id, arrived_at in enumerate(arrival_times)
        ],
    )
    assert_same_rows(
        compute_delay_percentiles(
            footers_df, table(spark, CHEQUE_HEADERS_SCHEMA), shops
        ),
        [(1, 1, 4, 2, 21601, 21601, 1)],
    )
