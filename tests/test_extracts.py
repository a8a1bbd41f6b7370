"""Test card spend extraction from the receipt and cheque source schemas against hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import at, registry, shop, table
from tillbook import schemas
from tillbook.audits.sync import (
    compare_extracts,
    compute_daily_truncation,
    find_boundary_purchases,
    compute_link_overcount,
)
from tillbook.audits.tills import (
    CHEQUE_VIOLATIONS_SCHEMA,
    INCOMPLETE_RECEIPTS_SCHEMA,
    audit_cheques,
    audit_receipts,
)
from tillbook.operators.cheques import ChequeSource
from tillbook.operators.extracts import (
    extract_ledger_rows,
    summarize_load,
    plan_windows,
    aggregate_window_spend,
)
from tillbook.operators.receipts import ReceiptSource
from tillbook.reports.extracts import compute_incremental_spend, preview_pending_loads
from tillbook.rules import NO_CORRECTIONS, Corrections
from tillbook.sources.versioned import VersionedTable

# Fields: till ID, receipt ID, type, amount, result, event time, discount links as (card number, deleted).
RECEIPTS = [
    (1, 1, 0, 100, 0, "01-01 10:00", [("A", 0)]),
    (1, 2, 1, 30, 0, "01-02 00:00", [("A", 0)]),
    (1, 3, 5, 50, 0, "01-02 12:00", [("A", 0), ("A", 0)]),
    (1, 4, 0, 70, 1, "01-02 12:00", [("A", 0)]),
    (1, 5, 2, 80, 0, "01-02 12:00", [("A", 0)]),
    (1, 6, 0, 90, 0, "01-02 12:00", [("A", 1)]),
    (1, 7, 0, 60, 0, "01-02 12:00", [(None, 0)]),
    (1, 8, 8, 20, 0, "01-03 00:00", [("B", 0), ("C", 0)]),
    (2, 1, 9, 25, 0, "01-02 18:00", [("B", 0)]),
]

# Fields: line ID, price, quantity, linked card keys. All lines belong to one cheque.
LINES = [
    (1, 10.5, 1.5, [1]),
    (2, 3.3, 3, [1]),
    (3, 4.25, 1, [2, 2]),
    (4, 10.9, -1, [3]),
    (5, 7, 1, [4]),
    (6, 99, 1, []),
]
RECORDS = [(1, "X", 2), (2, "X", 3), (3, "Y", 2), (4, None, 2)]


@pytest.fixture(scope="module")
def receipts(spark) -> ReceiptSource:
    return ReceiptSource(
        table(
            spark, schemas.RECEIPT_HEADERS_SCHEMA, *[(42, *row[:3]) for row in RECEIPTS]
        ),
        table(
            spark,
            schemas.RECEIPT_SUBTOTALS_SCHEMA,
            *[(42, *row[:2], row[3]) for row in RECEIPTS],
        ),
        table(
            spark,
            schemas.RECEIPT_FOOTERS_SCHEMA,
            *[(42, *row[:2], *row[4:6], None) for row in RECEIPTS],
        ),
        table(
            spark,
            schemas.RECEIPT_DISCOUNTS_SCHEMA,
            *[(42, *row[:2], *link) for row in RECEIPTS for link in row[6]],
        ),
    )


@pytest.fixture(scope="module")
def cheques(spark) -> ChequeSource:
    return ChequeSource(
        table(spark, schemas.CHEQUE_HEADERS_SCHEMA, (12, 1, "01-02 12:00", None)),
        table(
            spark,
            schemas.CHEQUE_LINES_SCHEMA,
            *[
                (12, line_id, 1, price, quantity)
                for line_id, price, quantity, _ in LINES
            ],
        ),
        table(
            spark,
            schemas.CHEQUE_DISCOUNTS_SCHEMA,
            *[(12, line[0], card_key) for line in LINES for card_key in line[3]],
        ),
        table(
            spark, schemas.CHEQUE_CARDS_SCHEMA, *[(12, *record) for record in RECORDS]
        ),
    )


def select_card_amounts(spend_df):
    return spend_df.select("card_number", "amount")


def window(
    spark, source, start: str, end: str, corrections: Corrections = NO_CORRECTIONS
):
    shops = registry(
        spark, shop(42, start, start), shop(12, start, start, source_type=2)
    )
    return select_card_amounts(
        aggregate_window_spend(source, plan_windows(shops), at(end), corrections)
    )


def test_each_active_link_is_credited_the_full_receipt_amount(receipts):
    assert_same_rows(
        select_card_amounts(receipts.spend()), [("A", 170), ("B", -5), ("C", 20)]
    )


def test_dedupe_links_counts_duplicate_receipt_links_once(receipts):
    assert_same_rows(
        select_card_amounts(receipts.spend(dedupe_links=True)),
        [("A", 120), ("B", -5), ("C", 20)],
    )


def test_receipt_types_are_configurable(receipts):
    assert_same_rows(
        select_card_amounts(
            replace(receipts, sale_types=[2], return_types=[0]).spend()
        ),
        [("A", -20)],
    )


def test_boundary_sale_is_counted_in_both_windows(spark, receipts):
    assert_same_rows(window(spark, receipts, "01-01", "01-02"), [("A", 70)])
    assert_same_rows(
        window(spark, receipts, "01-02", "01-03"), [("A", 70), ("B", -5), ("C", 20)]
    )


def test_half_open_window_excludes_lower_bound(spark, receipts):
    spend_df = window(spark, receipts, "01-02", "01-03", Corrections(half_open=True))
    assert_same_rows(spend_df, [("A", 100), ("B", -5), ("C", 20)])


def test_cheque_spend_is_grouped_by_card_and_discount_percent(cheques):
    expected = [
        ("X", Decimal("25.65")),
        ("X", Decimal("8.5")),
        ("Y", Decimal("-10.9")),
        (None, 7),
    ]
    assert_same_rows(select_card_amounts(cheques.spend()), expected)


def test_line_is_deduplicated_across_records_of_the_same_card(spark, cheques):
    with_duplicates = replace(
        cheques,
        discounts=table(
            spark, schemas.CHEQUE_DISCOUNTS_SCHEMA, (12, 5, 1), (12, 5, 2), (12, 5, 2)
        ),
    )
    assert_same_rows(
        select_card_amounts(with_duplicates.spend(dedupe_links=True)), [("X", 7)]
    )
    assert_same_rows(
        with_duplicates.purchases().select("credited", "amount"), [(21, 7)]
    )


def test_cheque_increments_are_truncated_after_aggregation(spark, cheques):
    assert_same_rows(
        window(spark, cheques, "01-02", "01-03"),
        [("X", 25), ("X", 8), ("Y", -10), (None, 7)],
    )
    exact_df = window(spark, cheques, "01-02", "01-03", Corrections(exact_cheques=True))
    assert_same_rows(exact_df, select_card_amounts(cheques.spend()))


def test_shop_is_extracted_only_from_its_source_type(spark, receipts, cheques):
    windows = plan_windows(registry(spark, shop(42), shop(12)))
    ledger_df = extract_ledger_rows([receipts, cheques], windows, at("01-01"))
    assert_same_rows(
        ledger_df.select("shop_id", "posted_at").distinct(), [(42, at("01-01"))]
    )
    assert_same_rows(
        summarize_load(ledger_df, windows),
        [(42, "full", 3, 185), (12, "full", 0, None)],
    )


def test_incremental_spend_matches_dry_run_and_excludes_never_synced_shops(
    spark, receipts, cheques
):
    shops = registry(
        spark, shop(42, "01-02", "01-02"), shop(12, last="01-02", source_type=2)
    )
    now = at("01-03")
    assert_same_rows(
        compute_incremental_spend(receipts, shops, now),
        [(42, "A", 70), (42, "B", -5), (42, "C", 20)],
    )
    assert_same_rows(compute_incremental_spend(cheques, shops, now), [])
    expected_loads = [
        (42, "increment", 3, 70 - 5 + 20, False),
        (12, "full", 4, Decimal("30.25"), False),
    ]
    assert_same_rows(
        preview_pending_loads([receipts, cheques], shops, now), expected_loads
    )


def test_receipt_audit_classifies_each_receipt_once_and_stores_incomplete_ones(
    spark, receipts, tmp_path
):
    corrupted_source = replace(
        receipts, subtotals=receipts.subtotals.filter("receipt_id <> 2")
    )
    audit_df = audit_receipts(
        corrupted_source.filter_sales(receipts.footers.till_id == 1), str(tmp_path)
    ).drop("shop_id")
    expected_dropped = [
        ("no_subtotal", 1, None),
        ("no_footer", 1, 25),
        ("not_completed", 1, 70),
        ("other_type", 1, 80),
    ]
    assert_same_rows(
        audit_df, [("counted", 3, 170), ("no_live_card", 2, 150), *expected_dropped]
    )
    stored_df = VersionedTable(spark, str(tmp_path), INCOMPLETE_RECEIPTS_SCHEMA).read()
    assert_same_rows(stored_df, [(42, 1, 2, "no_subtotal"), (42, 2, 1, "no_footer")])


def test_cheque_audit_counts_violations_and_stores_their_ids(spark, cheques, tmp_path):
    corrupted_source = replace(
        cheques,
        lines=cheques.lines.filter("line_id <> 1"),
        cards=cheques.cards.filter("card_key <> 3"),
    )
    violations = [
        (12, "link_without_line", None, 1, 1, 1),
        (12, "link_repeated", None, 3, 2, 1),
        (12, "link_without_card", None, 4, 3, 1),
        (12, "number_repeated", None, None, 2, 1),
        (12, "card_without_number", None, None, 4, 1),
    ]
    assert_same_rows(
        audit_cheques(corrupted_source, str(tmp_path)),
        [(12, violation[1], 1) for violation in violations],
    )
    assert_same_rows(
        VersionedTable(spark, str(tmp_path), CHEQUE_VIOLATIONS_SCHEMA).read(),
        violations,
    )


def test_link_overcount_reports_duplicate_links_and_multi_card_receipts(receipts):
    assert_same_rows(
        compute_link_overcount(receipts.purchases()), [(42, 6, 185, 135, 50, 1, 1, 1)]
    )


def test_daily_truncation_reports_lost_fractional_amounts(cheques):
    assert_same_rows(
        compute_daily_truncation(cheques),
        [(12, 4, 3, Decimal("30.25"), 30, Decimal("0.25"))],
    )


def test_finds_purchases_at_window_end_or_just_before_compaction(spark, receipts):
    shops = registry(spark, shop(42, "01-01 10:00:01", "01-02 18:00"))
    ledger = table(
        spark,
        schemas.LEDGER_SCHEMA,
        *[("A", 1, 42, time) for time in ("01-02", "01-02", "01-03")],
    )
    result_df = find_boundary_purchases([receipts], shops, ledger).select(
        "till_id", "doc_id", "credited", "finding"
    )
    assert_same_rows(
        result_df,
        [(1, 1, 100, "skipped"), (1, 2, -30, "double"), (2, 1, -25, "double")],
    )


def test_corrections_exclude_boundary_return_and_duplicate_link(spark, receipts):
    impact_df = compare_extracts(
        [receipts], registry(spark, shop(42, "01-02", "01-02")), at("01-03")
    )
    assert_same_rows(impact_df, [(42, "A", 70, 50, -20)])
