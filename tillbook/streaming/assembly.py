"""Assemble receipts from four streams whose fragments arrive in any order.

Fragments have no timestamp to expire them by, and another card link may arrive at any time, so all of them
must be retained. Stream-stream joins would keep that state on executor disks and process it row by row,
with all links of a receipt in one task. Instead, fragments are staged in a table sorted by ID, and each
micro-batch reads only the ID ranges it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import (
    lookup_join,
    materialize_if_large,
    union_all,
    prune_by_id_ranges,
)
from tillbook.operators.receipts import (
    RECEIPT_KEY,
    ReceiptSource,
    filter_countable_receipts,
    filter_valid_card_links,
    negate_return_amounts,
)
from tillbook.schemas import (
    CODE,
    COUNT,
    ID,
    PRICE,
    RECEIPT_TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP_NTZ,
    make_schema,
    extend,
)
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker, VersionedTable
from tillbook.streaming.replay import StreamReplay, in_any_order
from tillbook.streaming.runner import start_batch_query

RECEIPT_POSTINGS = make_schema(
    shop_id=ID,
    till_id=ID,
    receipt_id=ID,
    card_number=TEXT,
    event_time=TIMESTAMP_NTZ,
    amount=PRICE,
)
RECEIPT_FRAGMENTS = extend(
    RECEIPT_POSTINGS, receipt_type=CODE, result=CODE, kind=TEXT, batch=COUNT
)

_REQUIRED_FRAGMENT_KINDS = ("header", "subtotal", "footer")


def get_completed_postings(fragments: DataFrame, batch_id: int) -> DataFrame:
    """Return one posting per card link whose last missing fragment, possibly the link itself, arrived in this batch."""
    first_batch_aggs = [
        F.min(when(col("kind") == kind, col("batch"))).alias(kind)
        for kind in _REQUIRED_FRAGMENT_KINDS
    ]
    value_aggs = [
        F.max(name).alias(name)
        for name in ("receipt_type", "amount", "result", "event_time")
    ]
    receipts = (
        fragments.filter("kind <> 'link'")
        .groupBy(*RECEIPT_KEY)
        .agg(*first_batch_aggs, *value_aggs)
        .dropna(subset=_REQUIRED_FRAGMENT_KINDS)
    )
    links = fragments.filter("kind = 'link'").select(
        *RECEIPT_KEY, "card_number", "batch"
    )
    countable_receipts = negate_return_amounts(filter_countable_receipts(receipts))
    matched = lookup_join(
        links, countable_receipts, RECEIPT_KEY, spread_by=["card_number"]
    )
    return matched.filter(greatest("batch", *_REQUIRED_FRAGMENT_KINDS) == batch_id)


class ReceiptAssembler:
    """Appends each card link of a countable receipt to ``postings`` exactly once, when the receipt is complete."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.postings = VersionedTable(spark, f"{root}/postings", RECEIPT_POSTINGS)
        self._pieces = VersionedTable(
            spark,
            f"{root}/pieces",
            RECEIPT_FRAGMENTS,
            sort_by=["shop_id", "till_id", "receipt_id"],
        )

    def start(
        self, streams: ReceiptSource, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on the four receipt tables, each given as a streaming DataFrame."""
        dfs = [
            streams.headers,
            streams.subtotals,
            streams.footers,
            filter_valid_card_links(streams.discounts),
        ]
        fragments = union_all(
            df.withColumn("kind", lit(kind))
            for kind, df in zip([*_REQUIRED_FRAGMENT_KINDS, "link"], dfs)
        )
        return start_batch_query(fragments, self.process, checkpoint, every)

    def process(self, fragments: DataFrame, marker: ProgressMarker) -> None:
        self._pieces.append(
            fragments.withColumn("batch", lit(marker.position).cast(COUNT)), marker
        )
        new_fragments = self._pieces.last_written()
        [candidates] = prune_by_id_ranges(
            [self._pieces.read()], new_fragments, ["shop_id", "till_id"], "receipt_id"
        )
        receipt_keys = materialize(
            new_fragments.select(*RECEIPT_KEY).distinct(), "touched-receipts"
        )
        affected = lookup_join(
            candidates,
            receipt_keys,
            RECEIPT_KEY,
            spread_by=["card_number"],
            how="left_semi",
        )
        self.postings.append(
            get_completed_postings(
                materialize_if_large(affected, [candidates], "touched-pieces"),
                marker.position,
            ),
            marker,
        )


def stream_receipt_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the four receipt tables, each in a different arbitrary order, and return the postings written."""
    replay = StreamReplay(
        ChainTables(spark, data_dir),
        **dict.fromkeys(RECEIPT_TABLE_SCHEMAS, in_any_order),
    )
    job = ReceiptAssembler(spark, replay.root)
    replay.run(
        lambda checkpoint: job.start(
            ReceiptSource(*map(replay.stream, RECEIPT_TABLE_SCHEMAS)), checkpoint
        )
    )
    return job.postings.read()
