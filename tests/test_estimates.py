"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.conftest import get_test_data_dir
from tests.made_up import table
from tillbook.reports.sketches import (
    approx_active_cards,
    approx_heavy_cards,
    find_heavy_hitter_cards,
    estimate_spend_quantiles,
)
from tillbook.reports.spend import spend_rollup
from tillbook.schemas import LEDGER_SCHEMA
from tillbook.sources.tables import ChainTables


@pytest.fixture(params=["odd rows", "sf0.01"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd rows" else get_test_data_dir(request.param)


def test_active_card_estimates_are_within_five_percent_at_every_grain(spark, data_dir):
    exact = {row[:4]: row.card_count for row in spend_rollup(spark, data_dir).collect()}
    estimated = {
        row[:4]: row.card_estimate
        for row in approx_active_cards(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def assert_quantile_estimates(ledger) -> None:
    card_totals = defaultdict(Counter)
    for card, amount, shop_id, _ in ledger.dropna().collect():
        card_totals["shop", shop_id][card] += amount
        card_totals["chain", None][card] += amount
    estimates = estimate_spend_quantiles(ledger).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(card_totals, 6)
    for grain, shop_id, percentile, count, estimate in estimates:
        values = sorted(card_totals[grain, shop_id].values())
        ranks = range(
            bisect.bisect_left(values, estimate) + 1,
            bisect.bisect_right(values, estimate) + 1,
        )
        assert count == len(values)
        assert any(
            abs(rank - count * percentile / 100) <= count / 1000 + 1 for rank in ranks
        )


def test_quantiles_are_observed_values_within_rank_error(spark, chain):
    assert_quantile_estimates(chain.ledger)
    assert_quantile_estimates(ChainTables(spark, get_test_data_dir("sf0.1")).ledger)


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [Decimal(10**15 + i * 1000) + Decimal("0.12345") for i in range(20)]
    assert_quantile_estimates(
        table(
            spark,
            LEDGER_SCHEMA,
            *[(str(amount), amount, 1, "01-01") for amount in amounts],
        )
    )


def assert_heavy_hitter_estimates(result_rows, purchases) -> None:
    counts = Counter(dict(purchases.groupBy("card_number").count().collect()))
    total_count = counts.total()
    estimates = {row.card_number: row.purchase_estimate for row in result_rows}
    assert {row.all_purchases for row in result_rows} == {total_count} and len(
        estimates
    ) == len(result_rows)
    assert {
        card for card, count in counts.items() if count >= total_count / 1000
    } <= estimates.keys()
    for card, estimate in estimates.items():
        assert counts[card] >= total_count / 2000 >= abs(estimate - counts[card])


def test_finds_all_heavy_hitters(spark, data_dir):
    assert_heavy_hitter_estimates(
        approx_heavy_cards(spark, data_dir).collect(),
        ChainTables(spark, data_dir).purchases,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    card_expr = "CASE WHEN id < 100000 THEN 0 WHEN id < 160000 THEN id div 400 WHEN id < 200000 THEN id div 199 ELSE id END"
    purchases = (
        spark.range(400_000)
        .selectExpr(f"CAST({card_expr} AS STRING) AS card_number")
        .repartition(4)
    )
    assert_heavy_hitter_estimates(
        find_heavy_hitter_cards(purchases).collect(), purchases
    )
