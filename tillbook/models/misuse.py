"""Anomaly scores for card usage, so that staff can review the most suspicious cards first.

Each signal counts the purchases on a card that match a pattern. It contributes to the score according to how
unlikely that count is, given the card's purchase count and the average rate across cards. A single night sale
is therefore weak evidence, and high purchase volume alone does not make a card suspicious.
"""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
)

from tillbook.functions.clock import DAY, in_daily_range, seconds_between
from tillbook.models.fitting import settled
from tillbook.operators.ordered import Timeline, running_sum
from tillbook.operators.timelines import (
    BURST_GAP_SECONDS,
    MAX_HOP_SECONDS,
    card_visits,
    is_shop_change,
    seconds_since_previous,
    add_threshold_crossing,
    add_previous_visit,
)
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables

SIGNALS = ("hops", "quick_repeats", "night_sales", "returns", "returns_after_promotion")
NIGHT = (time(22), time(6))
POST_PROMOTION_WINDOW_SECONDS = 14 * DAY

# The log-likelihood ratio that scores 50 out of 100, and the minimum baseline rate for rare signals.
_HALF_SCORE_LLR = 10.0
_MIN_RATE = 1e-4


def count_signals(purchases: DataFrame, rule: TierRule = STANDARD_TIER) -> DataFrame:
    """Count each card's purchases, in total and per signal. Undated purchases can only trigger ``returns``."""
    event_time = col("event_time")
    purchase_count = col("purchases")
    gap_seconds = seconds_since_previous()
    seconds_since_promotion = seconds_between(col("crossed_at"), event_time)
    is_quick_repeat = (
        ~is_shop_change() & (gap_seconds <= BURST_GAP_SECONDS)
    ).eqNullSafe(True)
    signal_exprs = {
        "hops": (is_shop_change() & (gap_seconds <= MAX_HOP_SECONDS)).cast("bigint"),
        "quick_repeats": when(
            event_time.isNotNull(), purchase_count - 1 + is_quick_repeat.cast("bigint")
        ),
        "night_sales": when(in_daily_range(event_time, *NIGHT), purchase_count),
        "returns": col("returns"),
        "returns_after_promotion": when(
            (seconds_since_promotion > 0)
            & (seconds_since_promotion <= POST_PROMOTION_WINDOW_SECONDS),
            col("returns"),
        ),
    }
    signal_sums = [
        coalesce(F.sum(signal_exprs[signal]), lit(0)).alias(signal)
        for signal in SIGNALS
    ]
    visits = add_previous_visit(add_threshold_crossing(card_visits(purchases), rule))
    return visits.groupBy("card_number").agg(
        F.sum(purchase_count).alias("purchases"), *signal_sums
    )


def _log_likelihood_ratio(hits: Column, trials: Column, base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of a card's rate against ``base_rate``, or zero if it is not higher."""
    base_rate = min(max(base_rate, _MIN_RATE), 1 - _MIN_RATE)
    misses = trials - hits
    miss_term = when(
        misses > 0, misses * log(misses / (trials * (1 - base_rate)))
    ).otherwise(0.0)
    return when(
        hits > trials * base_rate, hits * log(hits / (trials * base_rate)) + miss_term
    ).otherwise(0.0)


def score_cards(signals: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 100), ``main_signal`` (its top contributor) and ``review_rank`` (ties share a rank)."""
    purchases = col("purchases")
    score = col("score")
    base_rates = signals.agg(
        *[avg(col(signal) / purchases) for signal in SIGNALS]
    ).first()
    llr_by_signal = {
        signal: _log_likelihood_ratio(col(signal), purchases, settled(rate or 0))
        for signal, rate in zip(SIGNALS, base_rates)
    }
    contributions = [
        struct(llr.alias("weight"), lit(signal).alias("signal"))
        for signal, llr in llr_by_signal.items()
    ]
    scored = signals.withColumn(
        "score",
        F.round(
            100
            - 100 * _HALF_SCORE_LLR / (sum(llr_by_signal.values()) + _HALF_SCORE_LLR),
            2,
        ),
    ).withColumn("main_signal", when(score > 0, greatest(*contributions)["signal"]))

    # Scores have two decimal places, so there are at most 10,001 distinct values to rank and broadcast.
    score_counts = (
        scored.groupBy(score)
        .count()
        .withColumns({"descending": -score, "band": floor(-score)})
    )
    by_score_desc = Timeline([], ["descending"], chunk="band")
    ranks = by_score_desc.accumulate(
        score_counts, cards_so_far=running_sum(col("count"))
    )
    ranks = ranks.select(
        score, (col("cards_so_far") - col("count") + 1).alias("review_rank")
    )
    return scored.join(broadcast(ranks), "score").select(*scored.columns, "review_rank")


def card_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every card for shop hopping, quick repeats, night sales and returns around promotion."""
    return score_cards(
        materialize(
            count_signals(ChainTables(spark, data_dir).purchases), "misuse-signals"
        )
    )
