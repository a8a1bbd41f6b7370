"""Predict whether a card will lapse (churn) or earn the discount in the next quarter.

Both models are trained on a snapshot of the cards taken one quarter before the cutoff, labeled with the
outcomes up to the cutoff. They then score a snapshot taken at the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tillbook.functions.clock import day_of
from tillbook.functions.money import total, sum_or_zero
from tillbook.models.fitting import LogisticModel
from tillbook.operators.purchases import filter_dated
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.tables import ChainTables

CUTOFF = date(2024, 10, 1)
HORIZON = timedelta(days=92)
LOOKBACK_DAYS = {"month": 30, "quarter": 91, "half_year": 182}


def card_days(purchases: DataFrame) -> DataFrame:
    """Aggregate the purchase count and credited amount per card and day."""
    by_card_day = filter_dated(purchases).groupBy(
        "card_number", day_of(col("event_time")).alias("day")
    )
    return by_card_day.agg(
        count("*").alias("purchases"), total("credited").alias("credited")
    )


def build_card_snapshot(days: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of ``cutoff`` for each card used before it, with outcomes at the horizon in ``later_*``."""
    age_days = datediff(lit(cutoff), "day")
    is_before_cutoff = age_days > 0
    purchases = col("purchases")
    credited = col("credited")
    aggregations = {
        "idle_days": F.min(when(is_before_cutoff, age_days)),
        "known_days": F.max(age_days),
        "active_days": count_if(is_before_cutoff),
        "total": sum_or_zero(when(is_before_cutoff, credited)),
        "later_purchases": F.sum(when(~is_before_cutoff, purchases).otherwise(0)),
        "later_total": sum_or_zero(credited),
        "quarter_spend": sum_or_zero(
            when(age_days.between(1, LOOKBACK_DAYS["quarter"]), credited)
        ),
    }
    for period, num_days in LOOKBACK_DAYS.items():
        aggregations[f"{period}_days"] = count_if(age_days.between(1, num_days))
    by_card = days.filter(col("day") < cutoff + HORIZON).groupBy("card_number")
    return by_card.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    ).filter("idle_days IS NOT NULL")


def _build_training_snapshot(days: DataFrame, cutoff: date) -> DataFrame:
    """Build training examples, first dropping days on or after the cutoff to prevent data leakage."""
    return build_card_snapshot(days.filter(col("day") < cutoff), cutoff - HORIZON)


def _activity_features() -> dict[str, Column]:
    """Build recency and frequency features.

    ``visits_missed`` is based on the visits expected during the idle period at the card's historical visit rate.
    """
    idle_days = col("idle_days")
    visit_rate = col("active_days") / (
        col("known_days") - idle_days + LOOKBACK_DAYS["month"]
    )
    return {
        "idle_days": log1p(idle_days),
        "visits_missed": log1p(idle_days * visit_rate),
        **{f"{period}_days": log1p(f"{period}_days") for period in LOOKBACK_DAYS},
    }


def predict_lapses(days: DataFrame, root: str, cutoff: date = CUTOFF) -> DataFrame:
    """Fit a model, store it under ``root``, and predict each card's probability of going unused over the horizon."""
    lapsed = col("later_purchases") == 0
    model = LogisticModel(days.sparkSession, root, _activity_features())
    model.fit(_build_training_snapshot(days, cutoff), lapsed)
    return build_card_snapshot(days, cutoff).select(
        "card_number",
        "idle_days",
        lapsed.alias("lapsed"),
        model.chance().alias("lapse_chance"),
    )


def predict_promotions(
    days: DataFrame, root: str, cutoff: date = CUTOFF, rule: TierRule = STANDARD_TIER
) -> DataFrame:
    """Fit a model, store it under ``root``, and predict the promotion probability of each card below the tier."""

    def log_threshold_ratio(amount: Column) -> Column:
        return log(
            0.02 + greatest(amount.cast("double"), lit(0.0)) / float(rule.threshold + 1)
        )

    features = {
        "spend_lacking": log_threshold_ratio(rule.threshold - col("total")),
        "spend_so_far": log_threshold_ratio(col("total")),
        "quarter_spend": log_threshold_ratio(col("quarter_spend")),
        "quarter_days": log1p("quarter_days"),
        "visits_missed": _activity_features()["visits_missed"],
    }
    is_candidate = ~rule.passed_by(col("total"))
    promoted = rule.passed_by(col("later_total"))
    model = LogisticModel(days.sparkSession, root, features)
    model.fit(_build_training_snapshot(days, cutoff).filter(is_candidate), promoted)
    candidates = build_card_snapshot(days, cutoff).filter(is_candidate)
    return candidates.select(
        "card_number",
        "total",
        promoted.alias("promoted"),
        model.chance().alias("promotion_chance"),
    )


def card_lapse_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each card's probability of lapsing in the quarter after the cutoff, with the actual outcome."""
    days = materialize(card_days(ChainTables(spark, data_dir).purchases), "card-days")
    return predict_lapses(days, new_scratch_path(spark, "lapse-model"), cutoff)


def promotion_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each card's probability of earning the discount in the quarter after the cutoff, with the actual outcome."""
    days = materialize(card_days(ChainTables(spark, data_dir).purchases), "card-days")
    return predict_promotions(days, new_scratch_path(spark, "promotion-model"), cutoff)
