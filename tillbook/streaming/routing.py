"""Route incoming sales against their shop's sync cursor, to quarantine those that polling would miss."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import join_shops
from tillbook.operators.purchases import is_late
from tillbook.operators.registry import filter_active_shops
from tillbook.schemas import CODE, COUNT, ID, TEXT, TIMESTAMP_NTZ, make_schema, extend
from tillbook.session import run_concurrently
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker, VersionedTable
from tillbook.streaming.runner import start_batch_query
from tillbook.streaming.sales import CLOSED_SALES, replay_sales

ROUTED_SALES = extend(CLOSED_SALES, route=TEXT)
ROUTE_STATS = make_schema(
    source_type=CODE,
    shop_id=ID,
    route=TEXT,
    sale_count=COUNT,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
)


def route_sales(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Add each sale's ``route``: ``not_polled``, ``undated``, ``pending``, ``late`` or ``covered``.

    A watermark can't do this, because it is global rather than per shop.
    """
    cursors = filter_active_shops(shops).selectExpr(
        "shop_id", "source_type AS polled_as", "last_sync"
    )
    route = (
        when(~col("polled_as").eqNullSafe(col("source_type")), "not_polled")
        .when(isnull("event_time"), "undated")
        .when(isnull("last_sync") | (col("event_time") >= col("last_sync")), "pending")
        .when(is_late(), "late")
        .otherwise("covered")
    )
    return join_shops(sales, cursors, "left").select(
        *sales.columns, route.alias("route")
    )


def _add_up(route_stats: DataFrame) -> DataFrame:
    return route_stats.groupBy("source_type", "shop_id", "route").agg(
        F.sum("sale_count").alias("sale_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


class SaleRouter:
    """Writes late and undated sales to ``quarantine`` and those awaiting a poll to ``pending``, and counts all routes.

    ``load_shops`` is called for every micro-batch, so sales are compared with the current cursors.
    """

    def __init__(
        self, spark: SparkSession, root: str, load_shops: Callable[[], DataFrame]
    ) -> None:
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", ROUTED_SALES)
        self.pending = VersionedTable(spark, f"{root}/pending", ROUTED_SALES)
        self._tallies = VersionedTable(spark, f"{root}/tallies", ROUTE_STATS)
        self._open_shops = load_shops

    def start(
        self, sales: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream produced by ``union_closed_sales``."""
        return start_batch_query(sales, self.process, checkpoint, every)

    def process(self, sales: DataFrame, marker: ProgressMarker) -> None:
        routed = route_sales(sales, self._open_shops())
        per_sale_cols = {
            "sale_count": lit(1),
            "first_at": col("event_time"),
            "last_at": col("event_time"),
        }
        route_stats = self.tallies().unionByName(
            routed.withColumns(per_sale_cols).select(*ROUTE_STATS.names)
        )
        writes = [
            lambda: self.quarantine.append(
                routed.filter("route IN ('late', 'undated')"), marker
            ),
            lambda: self.pending.append(routed.filter("route = 'pending'"), marker),
            lambda: self._tallies.overwrite(_add_up(route_stats), marker),
        ]
        run_concurrently(sales.sparkSession, lambda write: write(), writes)

    def tallies(self) -> DataFrame:
        """Return cumulative sale counts per source type, shop and route, with the earliest and latest event times."""
        return self._tallies.read()


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales against their shops' cursors and return the sale counts for each route."""
    chain = ChainTables(spark, data_dir)
    replay, sales = replay_sales(chain)
    router = SaleRouter(spark, replay.root, lambda: chain.shops)
    replay.run(lambda checkpoint: router.start(sales, checkpoint))
    return router.tallies()
