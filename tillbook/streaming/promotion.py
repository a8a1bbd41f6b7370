"""Promote cards when streamed ledger postings take their totals above the tier threshold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.clock import seconds_between, wall_clock
from tillbook.functions.money import total
from tillbook.operators.joins import union_all
from tillbook.operators.ledger import filter_valid_postings
from tillbook.operators.timelines import running_totals
from tillbook.plans.store import ChainStore
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.schemas import MONEY, TEXT, TIMESTAMP_NTZ, make_schema
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import UpsertTable, ProgressMarker
from tillbook.streaming.replay import StreamReplay, order_by_time
from tillbook.streaming.runner import start_aggregation_query

RUNNING_TOTALS = make_schema(card_number=TEXT, total=MONEY, qualified_at=TIMESTAMP_NTZ)


def accumulate(postings: DataFrame) -> DataFrame:
    """Build a streaming aggregation of each card's total (null ``posted_at``) and its subtotal per posting time.

    The watermark evicts subtotals once it passes their time. Totals have no event time, so they are never evicted.
    """
    exploded = postings.withColumn(
        "posted_at", explode(array_distinct(array("posted_at", lit(None))))
    )
    # A watermark needs a timezone-aware timestamp after 1970. Any value that increases with wall-clock time works.
    expiry = timestamp_seconds(
        seconds_between(wall_clock(datetime.min), col("posted_at"))
    )
    watermarked = exploded.withColumn("expiry", expiry).withWatermark(
        "expiry", "0 seconds"
    )
    return (
        watermarked.groupBy("card_number", "posted_at", "expiry")
        .agg(total("amount").alias("amount"))
        .drop("expiry")
    )


def compute_running_totals(updates: DataFrame, rule: TierRule) -> DataFrame:
    """Return each updated card's total and the latest posting time in the batch at which it exceeded the threshold.

    The opening balance is the new total minus the batch's subtotals. Its ``posted_at`` is null, so it sorts first.
    """
    negated_subtotals = updates.filter("posted_at IS NOT NULL").select(
        "card_number", (-col("amount")).alias("amount")
    )
    qualified_at = F.max(when(rule.passed_by(col("running_total")), col("posted_at")))
    totals_by_card = running_totals(
        union_all([updates, negated_subtotals]), "posted_at"
    ).groupBy("card_number")
    return totals_by_card.agg(
        total("amount").alias("total"), qualified_at.alias("qualified_at")
    )


class TierPromotion:
    """Tracks each card's total in Spark's state store and upserts cards above the threshold into the tiers table.

    Totals are checked at every posting time, not just at the end of a micro-batch, so results don't depend on
    batch size. Postings must arrive in time order and must not include compacted rows.
    """

    def __init__(self, store: ChainStore, rule: TierRule = STANDARD_TIER) -> None:
        self.tiers = store.tiers
        self.totals = UpsertTable(
            store.spark,
            f"{store.root}/running_totals",
            RUNNING_TOTALS,
            key=["card_number"],
        )
        self._rule = rule

    def start(
        self, ledger_rows: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return start_aggregation_query(
            accumulate(filter_valid_postings(ledger_rows)),
            self.process,
            checkpoint,
            every,
        )

    def process(self, updates: DataFrame, marker: ProgressMarker) -> None:
        self.totals.upsert(compute_running_totals(updates, self._rule), marker)
        qualified = self.totals.last_written().filter("qualified_at IS NOT NULL")
        tier_cols = {
            "discount_percent": lit(self._rule.percent),
            "updated_at": col("qualified_at"),
        }
        self.tiers.upsert(qualified.withColumns(tier_cols), marker)


def stream_tier_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger in posting order against a copy of the tiers table, and return it with each card's total."""
    chain = ChainTables(spark, data_dir)
    replay = StreamReplay(chain, card_ledger=order_by_time("posted_at"))
    job = TierPromotion(ChainStore(spark, replay.root).seed(tiers=chain.tiers))
    replay.run(lambda checkpoint: job.start(replay.stream("card_ledger"), checkpoint))
    return job.tiers.read().join(
        job.totals.read().select("card_number", "total"), "card_number", "left"
    )
