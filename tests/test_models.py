"""Tests that models hold up against simple baselines on the holdout period, without data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.conftest import settings, get_test_data_dir
from tests.made_up import at, purchases
from tillbook.models.forecast import (
    FORECAST_START_DATE,
    HALF_LIFE_DAYS,
    daily_spend,
    forecast_spend,
    shop_spend_forecast,
)
from tillbook.models.misuse import card_misuse_scores, count_signals, score_cards
from tillbook.models.predictions import (
    CUTOFF,
    card_days,
    card_lapse_prediction,
    predict_lapses,
    predict_promotions,
    promotion_prediction,
)
from tillbook.models.segments import card_segments
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables


@pytest.fixture(scope="module")
def shared_purchases(spark):
    return materialize(
        ChainTables(spark, get_test_data_dir("sf0.01")).purchases, "test-purchases"
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("query", "predict"),
    [
        (card_lapse_prediction, predict_lapses),
        (promotion_prediction, predict_promotions),
    ],
)
def test_predictions_meet_baselines_without_leakage(
    spark, shared_purchases, tmp_path, query, predict
):
    cards_pdf = query(spark, get_test_data_dir("sf0.01")).toPandas()
    card_numbers, baseline, labels, probabilities = (
        cards_pdf[name] for name in cards_pdf.columns
    )
    assert probabilities.between(0, 1).all()
    assert (
        roc_auc(probabilities, labels) >= roc_auc(baseline.astype(float), labels) - 0.03
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)

    pre_cutoff_df = materialize(
        card_days(shared_purchases).where(col("day") < CUTOFF), "test-days"
    )
    rerun_df = predict(pre_cutoff_df, str(tmp_path)).select(
        "card_number", cards_pdf.columns[-1]
    )
    assert dict(rerun_df.collect()) == dict(zip(card_numbers, probabilities))


def test_prediction_features_and_labels_on_edge_case_data(spark, chain, odd_dir):
    rows = [
        row
        for row in chain.purchases.collect()
        if row.event_time and row.event_time < at("2025-01-01")
    ]
    expected_lapses, expected_promotions = [], []
    for card in {row.card_number for row in rows if row.event_time.date() < CUTOFF}:
        card_credits = [
            (row.event_time.date(), row.credited or 0)
            for row in rows
            if row.card_number == card
        ]
        pre_cutoff = [(day, credit) for day, credit in card_credits if day < CUTOFF]
        expected_lapses.append(
            (
                card,
                (CUTOFF - max(pre_cutoff)[0]).days,
                len(pre_cutoff) == len(card_credits),
            )
        )
        if (total := sum(credit for _, credit in pre_cutoff)) <= 9_999_999:
            expected_promotions.append(
                (card, total, sum(credit for _, credit in card_credits) > 9_999_999)
            )
    for query, expected in [
        (card_lapse_prediction, expected_lapses),
        (promotion_prediction, expected_promotions),
    ]:
        predictions = query(spark, odd_dir).collect()
        assert_same_rows([row[:3] for row in predictions], expected)
        assert all(0 <= row[3] <= 1 for row in predictions)


def test_segments_are_compact_and_deterministic(spark):
    cards_pdf = card_segments(spark, get_test_data_dir("sf0.01")).toPandas()
    log_features = np.log1p(
        cards_pdf[["idle_days", "purchases", "spend"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(cards_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == cards_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[cards_pdf.index, cards_pdf.segment].sum()
        <= (scaled_features.to_numpy() ** 2).sum() / 2
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = card_segments(spark, get_test_data_dir("sf0.01")).select(
            "card_number", "segment"
        )
        assert dict(rerun_df.collect()) == dict(
            zip(cards_pdf.card_number, cards_pdf.segment)
        )


def test_segments_cover_every_card_in_edge_case_data(spark, chain, odd_dir):
    rows = [
        row
        for row in chain.purchases.collect()
        if row.event_time and row.event_time < at("2025-01-01")
    ]
    expected = []
    for card in {row.card_number for row in rows}:
        card_rows = [row for row in rows if row.card_number == card]
        idle_time = (
            at("2025-01-01").date() - max(row.event_time for row in card_rows).date()
        )
        expected.append(
            (
                card,
                idle_time.days,
                len(card_rows),
                sum(row.amount or 0 for row in card_rows),
            )
        )
    cards = card_segments(spark, odd_dir).collect()
    assert_same_rows([row[:4] for row in cards], expected)
    assert {row.segment for row in cards} <= set(range(5))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, shared_purchases
):
    forecasts = shop_spend_forecast(spark, get_test_data_dir("sf0.01")).collect()
    daily_df = materialize(daily_spend(shared_purchases), "test-days")
    spend_by_shop_day = {
        (shop_id, day): float(actual) for shop_id, day, actual in daily_df.collect()
    }
    model_error = baseline_error = 0
    for shop_id, day, actual, forecast in forecasts:
        baseline_date = FORECAST_START_DATE + timedelta(
            days=(day - FORECAST_START_DATE).days % 7 - 7
        )
        assert float(actual) == spend_by_shop_day.get((shop_id, day), 0)
        model_error += (forecast - float(actual)) ** 2
        baseline_error += (
            spend_by_shop_day.get((shop_id, baseline_date), 0) - float(actual)
        ) ** 2
    assert model_error < baseline_error
    assert sum(row.forecast for row in forecasts) == pytest.approx(
        float(sum(row.actual for row in forecasts)), rel=0.25
    )
    rerun_df = forecast_spend(
        daily_df.where(col("sale_date") < FORECAST_START_DATE), FORECAST_START_DATE
    )
    assert_same_rows(
        rerun_df, [(row.shop_id, row.sale_date, row.forecast) for row in forecasts]
    )


def test_every_shop_with_history_gets_finite_forecast(spark):
    sales = [
        (1, 1, "A", "2000-01-01", 5),
        (2, 1, "A", "11-03", None),
        (3, 1, "A", "11-03", -5),
        (4, 1, "A", "11-04", 5),
    ]
    forecast_df = forecast_spend(
        daily_spend(purchases(spark, *sales)), FORECAST_START_DATE
    )
    assert_same_rows(
        forecast_df.select("shop_id", "forecast"), [(1, 0.0), (2, 0.0), (3, 0.0)] * 28
    )


def test_forecast_includes_sales_older_than_one_year_with_decayed_weight(spark):
    sold_at = at("11-04") - timedelta(days=400)
    forecast_df = forecast_spend(
        daily_spend(purchases(spark, (1, 1, "A", sold_at, 1e6))),
        FORECAST_START_DATE,
        day_count=7,
    )
    weekday_weight_sum = sum(0.5 ** (age / HALF_LIFE_DAYS) for age in range(400, 0, -7))
    expected = 1e6 * 0.5 ** (400 / HALF_LIFE_DAYS) / weekday_weight_sum
    assert sorted(row.forecast for row in forecast_df.collect()) == pytest.approx(
        [0] * 6 + [expected], rel=1e-5
    )


def test_each_misuse_signal_scores_above_normal_cards(spark):
    start = at("01-01 12:00")
    visits = [
        (1, f"plain{card}", start + timedelta(days=day), 100)
        for card in range(60)
        for day in range(10)
    ]
    visits += [(1, "busy", start + timedelta(days=day), 100) for day in range(300)]
    visits += [
        (1 + step % 2, "hops", start + timedelta(minutes=5 * step), 100)
        for step in range(8)
    ]
    visits += [
        (1, "quick_repeats", start + timedelta(minutes=5 * step), 100)
        for step in range(8)
    ]
    visits += [
        (1, "night_sales", start + timedelta(days=day, hours=12), 100)
        for day in range(8)
    ]
    visits += [(1, "returns", None, -100) for _ in range(8)]
    visits += [
        (
            1,
            "returns_after_promotion",
            start + timedelta(days=day),
            -1e6 if day else 2e7,
        )
        for day in range(4)
    ]
    sales = [(shop_id, doc_id, *rest) for doc_id, (shop_id, *rest) in enumerate(visits)]
    scores = score_cards(count_signals(purchases(spark, *sales))).collect()
    flagged_cards = [row for row in scores if row.score > 0]
    assert len(flagged_cards) == 5 and all(
        row.main_signal == row.card_number for row in flagged_cards
    )


def test_misuse_review_rank_orders_cards_by_descending_score(spark, chain, odd_dir):
    scores = card_misuse_scores(spark, odd_dir).collect()
    assert_same_rows(
        [row[:2] for row in scores], chain.purchases.groupBy("card_number").count()
    )
    for row in scores:
        assert 0 <= row.score <= 100
        assert row.review_rank == 1 + sum(other.score > row.score for other in scores)
