"""Ingest card spend into the ledger as sales close, as an alternative to cursor-based polling."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import total
from tillbook.operators.extracts import Source, to_ledger_rows
from tillbook.operators.ledger import aggregate_shop_card_totals
from tillbook.operators.registry import filter_active_shops
from tillbook.operators.tiers import qualifying_cards
from tillbook.plans.store import ChainStore
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.schemas import MONEY, TEXT, make_schema
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker, ShopPartitionedTable
from tillbook.streaming.replay import StreamReplay, order_by_time
from tillbook.streaming.runner import TwoStageAggregation, QueryPair, start_batch_query
from tillbook.streaming.sales import TillLookupFactory, SaleMatcher, replay_sales

CARD_SUMS = make_schema(card_number=TEXT, amount=MONEY)


def local_time() -> datetime:
    return datetime.now().replace(microsecond=0)


def _sum_by_card(rows: DataFrame) -> DataFrame:
    return rows.groupBy("card_number").agg(total("amount").alias("amount"))


@dataclass(frozen=True)
class LedgerIngest:
    """Appends exact card spend from one source layout to a ledger, with a single posting time per micro-batch.

    Attributes:
        open_source: Returns the layout's tables, filtered to the eligible shops. Called for every micro-batch.
        clock: Returns the posting time for a micro-batch.
    """

    ledger: ShopPartitionedTable
    open_source: Callable[[], Source]
    clock: Callable[[], datetime] = local_time

    def start(
        self, sales: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of receipt footers or cheque headers."""
        return start_batch_query(sales, self.process, checkpoint, every)

    def process(self, sales: DataFrame, marker: ProgressMarker) -> None:
        self.ledger.append(
            to_ledger_rows(self.open_source().with_sales(sales).spend(), self.clock()),
            marker,
        )


@dataclass(frozen=True)
class ChainStream:
    """The end-to-end streaming pipeline: ingests both source layouts, compacts the ledger and updates tiers.

    Each card's total is kept in Spark's state store, so the ledger is only read during compaction.

    Attributes:
        compact_every: Number of micro-batches between ledger compactions.
        retries: Number of additional micro-batches a sale waits for its matching rows.
        clock: Returns the posting time for a micro-batch.
    """

    store: ChainStore
    open_tills: TillLookupFactory
    rule: TierRule = STANDARD_TIER
    compact_every: int = 144
    retries: int = 6
    clock: Callable[[], datetime] = local_time

    def start(
        self, sales: DataFrame, checkpoint: str, every: str | None = None
    ) -> QueryPair:
        """Start the queries on a stream produced by ``union_closed_sales``."""
        return TwoStageAggregation(
            CARD_SUMS, self._post, _sum_by_card, self._promote
        ).start(sales, checkpoint, every)

    @property
    def matcher(self) -> SaleMatcher:
        return SaleMatcher(self.store.spark, self.store.root, self.retries)

    def _post(self, sales: DataFrame, marker: ProgressMarker) -> DataFrame:
        """Append a micro-batch to the ledger and return the amount it credits to each card."""
        credits = self.matcher.purchases(sales, self.open_tills(), marker).withColumn(
            "amount", col("credited")
        )
        self.store.ledger.append(
            aggregate_shop_card_totals(to_ledger_rows(credits, self.clock())), marker
        )
        if (marker.position + 1) % self.compact_every == 0:
            self.compact()
        return _sum_by_card(credits)

    def _promote(self, totals: DataFrame, marker: ProgressMarker) -> None:
        self.store.tiers.upsert(
            qualifying_cards(totals, self.clock(), self.rule), marker
        )

    def compact(self) -> None:
        """Atomically overwrite the ledger with one aggregated row per shop and card."""
        self.store.ledger.overwrite(
            aggregate_shop_card_totals(self.store.ledger.read())
        )


def _replay_layout_ingest(
    chain: ChainTables, source: Source, table_name: str
) -> DataFrame:
    replay = StreamReplay(chain, **{table_name: order_by_time("arrived_at")})
    ledger = ChainStore(chain.spark, replay.root).ledger
    active_source = source.of_shops(filter_active_shops(chain.shops))
    job = LedgerIngest(ledger, lambda: active_source)
    replay.run(lambda checkpoint: job.start(replay.stream(table_name), checkpoint))
    return aggregate_shop_card_totals(ledger.read()).select(
        "shop_id", "card_number", "amount"
    )


def stream_receipt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all receipt footers into an empty ledger and return the totals per shop and card."""
    chain = ChainTables(spark, data_dir)
    return _replay_layout_ingest(chain, chain.receipts, "receipt_footers")


def stream_cheque_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all cheque headers into an empty ledger and return the totals per shop and card."""
    chain = ChainTables(spark, data_dir)
    return _replay_layout_ingest(chain, chain.cheques, "cheque_headers")


def stream_chain_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales through the full pipeline and return each card's total, ledger row count and promotion flag.

    ``python -m tillbook stream`` runs the same job against a persistent store.
    """
    chain = ChainTables(spark, data_dir)
    replay, sales = replay_sales(chain)
    job = ChainStream(ChainStore(spark, replay.root), lambda: chain, compact_every=2)
    replay.run(lambda checkpoint: job.start(sales, checkpoint))
    job.compact()
    ledger_by_card = job.store.ledger.read().groupBy("card_number")
    return (
        ledger_by_card.agg(
            total("amount").alias("total"), count("*").alias("ledger_rows")
        )
        .join(
            job.store.tiers.read().select("card_number", lit(True).alias("promoted")),
            "card_number",
            "left",
        )
        .fillna({"promoted": False})
    )
