"""Union closed sales from both till layouts into one stream and extract purchases from each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillbook.operators.cheques import CHEQUE_TILL_ID
from tillbook.operators.extracts import Source
from tillbook.operators.joins import union_all, anti_join_ids
from tillbook.operators.purchases import PURCHASES_SCHEMA, build_chain_purchases
from tillbook.operators.registry import filter_active_shops, filter_by_source_type
from tillbook.rules import CHEQUE, RECEIPT
from tillbook.schemas import CODE, ID, RECEIPT_FOOTERS_SCHEMA, extend
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker, VersionedTable
from tillbook.streaming.replay import StreamReplay, order_by_time

CLOSED_SALES = extend(RECEIPT_FOOTERS_SCHEMA, cheque_id=ID, source_type=CODE)


class TillLookupTables(Protocol):
    """The shop registry and till tables that streamed sales are joined against."""

    shops: DataFrame
    sources: Sequence[Source]


# Called for every micro-batch, because a static DataFrame does not pick up files added after it was created.
TillLookupFactory = Callable[[], TillLookupTables]


def union_closed_sales(
    receipt_footers_df: DataFrame, cheque_headers_df: DataFrame
) -> DataFrame:
    """Union receipt footers and cheque headers, tagging each row with its ``source_type``."""
    sales_by_type = {RECEIPT: receipt_footers_df, CHEQUE: cheque_headers_df}
    return union_all(
        df.withColumn("source_type", lit(source_type))
        for source_type, df in sales_by_type.items()
    )


def extract_purchases(
    batch_df: DataFrame, lookup_tables: TillLookupTables
) -> DataFrame:
    """Return the purchases for a batch of closed sales. Only sales from active shops are looked up."""

    def restrict_to_batch(source: Source) -> Source:
        columns = [name for name in source.sales.columns if name in batch_df.columns]
        sales_df = batch_df.filter(col("source_type") == source.source_type).select(
            *columns
        )
        return source.with_sales(
            filter_by_source_type(
                sales_df, filter_active_shops(lookup_tables.shops), source.source_type
            )
        )

    return build_chain_purchases(
        [restrict_to_batch(source) for source in lookup_tables.sources],
        lookup_tables.shops,
    )


class SaleMatcher:
    """Matches each batch of sales to purchases, retrying sales whose related rows have not arrived yet.

    A sale without a card is indistinguishable from one with late-arriving rows, so a sale still unmatched after
    ``retries`` further batches is moved to ``unmatched``. A sale that has produced a purchase is never retried.
    """

    def __init__(self, spark: SparkSession, root: str, retries: int) -> None:
        self.unmatched = VersionedTable(spark, f"{root}/unmatched_sales", CLOSED_SALES)
        self._waiting = VersionedTable(
            spark, f"{root}/waiting_sales", extend(CLOSED_SALES, retries_left=CODE)
        )
        self._matched = VersionedTable(
            spark, f"{root}/batch_purchases", PURCHASES_SCHEMA
        )
        self._retries = retries

    def purchases(
        self,
        batch_df: DataFrame,
        lookup_tables: TillLookupTables,
        marker: ProgressMarker,
    ) -> DataFrame:
        """Return the purchases for the batch and for sales pending retry. Idempotent when a batch is replayed."""
        candidates_df = self._waiting.read().unionByName(
            batch_df.withColumn("retries_left", lit(self._retries))
        )
        self._matched.overwrite(extract_purchases(candidates_df, lookup_tables), marker)

        join_keys = {
            "till_id": coalesce("till_id", lit(CHEQUE_TILL_ID)),
            "doc_id": coalesce("receipt_id", "cheque_id"),
        }
        completed_df = candidates_df.filter(
            (col("source_type") == CHEQUE) | (col("result") == 0)
        ).withColumns(join_keys)
        unmatched_df = anti_join_ids(
            completed_df, self._matched.read(), ["shop_id", "till_id"], "doc_id"
        )
        retries_left = col("retries_left")
        self.unmatched.append(unmatched_df.filter(retries_left == 0), marker)
        self._waiting.overwrite(
            unmatched_df.filter(retries_left > 0).withColumn(
                "retries_left", retries_left - 1
            ),
            marker,
        )
        return self._matched.read()


def replay_sales(chain: ChainTables) -> tuple[StreamReplay, DataFrame]:
    """Return a replay of all sales in arrival order and the streaming DataFrame that reads it."""
    arrival_order = order_by_time("arrived_at")
    replay = StreamReplay(
        chain, receipt_footers=arrival_order, cheque_headers=arrival_order
    )
    return replay, union_closed_sales(
        replay.stream("receipt_footers"), replay.stream("cheque_headers")
    )
