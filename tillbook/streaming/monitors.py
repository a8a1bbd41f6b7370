"""Streaming views that late data can update at any time: hourly turnover, card bursts and shop outages.

No watermark is used, because evicting state would mean dropping late rows. Each micro-batch recomputes only
the keys or days it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.clock import day_of, hour_start
from tillbook.functions.money import total
from tillbook.operators.joins import materialize_join_side
from tillbook.operators.messages import (
    REPORT_ORDER,
    find_outages,
    known_attempts,
    position,
)
from tillbook.operators.purchases import filter_dated
from tillbook.operators.timelines import (
    MIN_BURST_PURCHASES,
    bucket_purchases,
    find_bursts,
    drop_isolated_buckets,
)
from tillbook.schemas import (
    CODE,
    COUNT,
    ID,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    make_schema,
    extend,
)
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import UpsertTable, ProgressMarker, PartitionedTable
from tillbook.streaming.replay import StreamReplay, in_any_order
from tillbook.streaming.runner import TwoStageAggregation, QueryPair, start_batch_query
from tillbook.streaming.sales import TillLookupFactory, extract_purchases, replay_sales

HOURLY_TURNOVER = make_schema(
    shop_id=ID, hour_start=TIMESTAMP_NTZ, purchases=COUNT, amount=MONEY
)
ACTIVITY_SPANS = make_schema(
    shop_id=ID,
    card_number=TEXT,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    purchases=COUNT,
    credited=MONEY,
)
SYNC_ATTEMPTS = make_schema(
    shop_id=ID, reported_at=TIMESTAMP_NTZ, report_id=ID, outcome=TEXT
)
OUTAGES = make_schema(
    shop_id=ID,
    first_report_id=ID,
    started_at=TIMESTAMP_NTZ,
    failures=COUNT,
    unreachable_count=COUNT,
    recovered_at=TIMESTAMP_NTZ,
)

# The ``day`` partition value for outages that are still ongoing.
_MAX_DAY_SENTINEL = 2**31 - 1


class HourlyTurnover:
    """Maintains ``hours``: card purchase count and amount per shop and sale hour, aggregated in Spark's state store."""

    def __init__(
        self, spark: SparkSession, root: str, till_lookup_factory: TillLookupFactory
    ) -> None:
        self.hours = UpsertTable(
            spark, f"{root}/hours", HOURLY_TURNOVER, key=["shop_id", "hour_start"]
        )
        self._open_tills = till_lookup_factory

    def start(
        self, sales: DataFrame, checkpoint: str, every: str | None = None
    ) -> QueryPair:
        """Start the queries on a stream produced by ``union_closed_sales``."""
        job = TwoStageAggregation(
            HOURLY_TURNOVER, self._hours_of, self._add_up, self.hours.upsert
        )
        return job.start(sales, checkpoint, every)

    def _hours_of(self, sales: DataFrame, marker: ProgressMarker) -> DataFrame:
        per_purchase_cols = {
            "hour_start": hour_start(col("event_time")),
            "purchases": lit(1),
        }
        return self._add_up(
            filter_dated(extract_purchases(sales, self._open_tills())).withColumns(
                per_purchase_cols
            )
        )

    def _add_up(self, turnover: DataFrame) -> DataFrame:
        aggs = F.sum("purchases").alias("purchases"), total("amount").alias("amount")
        return turnover.groupBy(*self.hours.key).agg(*aggs)


class BurstAlerts:
    """Maintains ``alerts``: one up-to-date row for each burst of purchases by a card in a shop.

    Spark's state store holds every ``bucket_purchases`` bucket per shop and card, since a late sale may extend
    any of them. Regardless of a card's purchase volume, a micro-batch adds at most one bucket per half hour.
    """

    def __init__(
        self, spark: SparkSession, root: str, till_lookup_factory: TillLookupFactory
    ) -> None:
        self.alerts = UpsertTable(
            spark, f"{root}/alerts", ACTIVITY_SPANS, key=["shop_id", "card_number"]
        )
        self._open_tills = till_lookup_factory

    def start(
        self, sales: DataFrame, checkpoint: str, every: str | None = None
    ) -> QueryPair:
        """Start the queries on a stream produced by ``union_closed_sales``."""
        return TwoStageAggregation(
            ACTIVITY_SPANS, self._cells_of, self._gather, self._alert
        ).start(sales, checkpoint, every)

    def _cells_of(self, sales: DataFrame, marker: ProgressMarker) -> DataFrame:
        return bucket_purchases(extract_purchases(sales, self._open_tills()))

    def _gather(self, buckets: DataFrame) -> DataFrame:
        bucket_struct = struct(*buckets.drop(*self.alerts.key).columns)
        return buckets.groupBy(*self.alerts.key).agg(
            collect_list(bucket_struct).alias("cells"), F.sum("purchases").alias("all")
        )

    def _alert(self, card_activity: DataFrame, marker: ProgressMarker) -> None:
        candidates = card_activity.filter(col("all") >= MIN_BURST_PURCHASES).withColumn(
            "cells", sort_array("cells")
        )
        buckets = candidates.select(
            *self.alerts.key, inline(drop_isolated_buckets(col("cells")))
        )
        self.alerts.upsert(find_bursts(buckets), marker)


def _to_epoch_day(time_column: str) -> Column:
    return coalesce(unix_date(day_of(col(time_column))), lit(_MAX_DAY_SENTINEL))


def _list_day_partitions_since(table: PartitionedTable, first_day: int) -> list[int]:
    return [day for day in table.partitions() if day >= first_day]


class OutageTracker:
    """Maintains one row for each run of consecutive failed sync attempts by a shop.

    One failing shop can produce most of the reports, so they are not collected per shop, to avoid skew. Attempts are
    partitioned by report day and outages by recovery day, and a micro-batch reads only the partitions it can affect.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._outages = PartitionedTable(
            spark, f"{root}/outages", extend(OUTAGES, day=CODE), ["day"]
        )
        self._attempts = PartitionedTable(
            spark, f"{root}/attempts", extend(SYNC_ATTEMPTS, day=CODE), ["day"]
        )

    def start(
        self, reports: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of sync reports, which may be duplicated or out of order."""
        return start_batch_query(
            known_attempts(reports).select(*SYNC_ATTEMPTS.names),
            self.process,
            checkpoint,
            every,
        )

    def outages(self) -> DataFrame:
        return self._outages.read().drop("day")

    def process(self, attempts: DataFrame, marker: ProgressMarker) -> None:
        """Retain the outages that ended before each shop's earliest new report, and recompute the rest."""
        self._attempts.append(
            attempts.withColumn("day", _to_epoch_day("reported_at")), marker
        )
        affected_days = _list_day_partitions_since(
            self._outages,
            min(self._attempts.last_written_partitions(), default=_MAX_DAY_SENTINEL),
        )
        outage_start = struct(
            col("started_at").alias(REPORT_ORDER[0]),
            col("first_report_id").alias(REPORT_ORDER[1]),
        )
        earliest_reports = materialize_join_side(
            attempts.groupBy("shop_id").agg(F.min(position()).alias("since")),
            "earliest-reports",
        )
        existing_outages = (
            self._outages.read(affected_days)
            .drop("day")
            .join(earliest_reports, "shop_id", "left")
        )
        is_unaffected = (
            isnull("since") | (col("recovered_at") < col("since.reported_at"))
        ).eqNullSafe(True)

        candidate_starts = earliest_reports.union(
            existing_outages.filter(~is_unaffected).select("shop_id", outage_start)
        )
        restart_points = materialize_join_side(
            candidate_starts.groupBy("shop_id").agg(F.min("since").alias("since")),
            "restart-points",
        )
        [first_day] = (
            restart_points.agg(F.min("since.reported_at").alias("first"))
            .select(_to_epoch_day("first"))
            .first()
        )
        recent_attempts = self._attempts.read(
            _list_day_partitions_since(self._attempts, first_day)
        )
        affected_attempts = recent_attempts.join(restart_points, "shop_id").filter(
            position() >= col("since")
        )
        outages = (
            existing_outages.filter(is_unaffected)
            .drop("since")
            .unionByName(find_outages(affected_attempts))
        )
        self._outages.replace_partitions(
            outages.withColumn("day", _to_epoch_day("recovered_at")),
            marker,
            affected_days,
        )


def stream_hourly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales and return the stored hourly turnover. Late sales update past hours."""
    chain = ChainTables(spark, data_dir)
    replay, sales = replay_sales(chain)
    job = HourlyTurnover(spark, replay.root, lambda: chain)
    replay.run(lambda checkpoint: job.start(sales, checkpoint))
    return job.hours.read()


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales through burst detection and return the stored alerts."""
    chain = ChainTables(spark, data_dir)
    replay, sales = replay_sales(chain)
    job = BurstAlerts(spark, replay.root, lambda: chain)
    replay.run(lambda checkpoint: job.start(sales, checkpoint))
    return job.alerts.read()


def stream_shop_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sync reports out of order and return the resulting outage table."""
    replay = StreamReplay(ChainTables(spark, data_dir), sync_reports=in_any_order)
    job = OutageTracker(spark, replay.root)
    replay.run(lambda checkpoint: job.start(replay.stream("sync_reports"), checkpoint))
    return job.outages()
