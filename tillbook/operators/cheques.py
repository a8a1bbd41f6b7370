"""Card spend from the cheque layout: headers and line items, linked to each shop's card records."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tillbook.functions.money import total
from tillbook.operators.joins import (
    try_broadcast_join_ids,
    lookup_join,
    colocated_lookup_join,
    materialize_if_large,
    prune_by_id_ranges,
)
from tillbook.operators.registry import filter_by_source_type
from tillbook.rules import CHEQUE
from tillbook.sizes import is_broadcastable

# The highest-cardinality column comes first, so most sort comparisons are resolved by that column alone.
CHEQUE_KEY = ["cheque_id", "shop_id"]
LINE_KEY = ["line_id", "shop_id"]
CARD_KEY = ["card_key", "shop_id"]

# Cheques have no till id, so each cheque shop is treated as having a single till with this id.
CHEQUE_TILL_ID = 0


def add_line_amount(lines: DataFrame) -> DataFrame:
    """Add ``amount``: price times quantity before discounts, negative for returns."""
    return lines.withColumn("amount", col("price") * col("quantity"))


@dataclass(frozen=True, eq=False)
class ChequeSource:
    """The four cheque tables, covering any number of shops.

    Each ``discounts`` row links a line to a card. A link is counted only if its line, that line's
    header and its card record all exist in the same shop.
    """

    headers: DataFrame
    lines: DataFrame
    discounts: DataFrame
    cards: DataFrame

    source_type: ClassVar[int] = CHEQUE
    tables: ClassVar[tuple[str, ...]] = ("headers", "lines", "discounts", "cards")

    @property
    def sales(self) -> DataFrame:
        """The table with one row per sale, including its timestamps."""
        return self.headers

    @staticmethod
    def sale_key() -> list[Column]:
        """Return the ``(shop_id, till_id, doc_id)`` key columns for ``sales``, matching those of ``purchases``."""
        till_id = lit(CHEQUE_TILL_ID).cast("bigint").alias("till_id")
        return [col("shop_id"), till_id, col("cheque_id").alias("doc_id")]

    def of_shops(self, shops: DataFrame) -> ChequeSource:
        """Filter every table to the ``shops`` that use the cheque layout."""
        return ChequeSource(
            *[
                filter_by_source_type(getattr(self, name), shops, CHEQUE)
                for name in self.tables
            ]
        )

    def filter_sales(self, condition: Column) -> ChequeSource:
        """Filter to the cheques whose header satisfies ``condition``."""
        return replace(self, headers=self.headers.filter(condition))

    def with_sales(self, headers: DataFrame) -> ChequeSource:
        """Restrict the source to the cheques in ``headers``, such as a time window or a micro-batch."""
        detail_tables = [self.lines, self.discounts]
        headers = materialize_if_large(headers, detail_tables, "chosen-cheques")
        [lines] = prune_by_id_ranges(
            [self.lines], headers, ["shop_id"], "cheque_id", skip_gaps=True
        )
        lines = materialize_if_large(lines, detail_tables, "chosen-lines")
        [discounts] = prune_by_id_ranges(
            [self.discounts], lines, ["shop_id"], "line_id", skip_gaps=True
        )
        discounts = materialize_if_large(discounts, detail_tables, "chosen-links")
        [cards] = prune_by_id_ranges(
            [self.cards], discounts, ["shop_id"], "card_key", skip_gaps=True
        )
        return ChequeSource(headers, lines, discounts, cards)

    def purchases(self) -> DataFrame:
        """Return one row per cheque and non-null card. ``amount`` counts a line once, ``credited`` once per link."""
        non_null_card_source = replace(
            self, cards=self.cards.filter("card_number IS NOT NULL")
        )
        columns = ("card_number", "event_time", "arrived_at", "credited", "amount")
        return join_cheques(non_null_card_source).select(*self.sale_key(), *columns)

    def spend(self, dedupe_links: bool = False) -> DataFrame:
        """Aggregate spend per shop and card, including null card numbers.

        By default a line is counted once per link, and a card has one row for each ``card_percent`` it has
        in the shop. With ``dedupe_links``, a line is counted once per card and each card has one row per shop.
        """
        if dedupe_links:
            return (
                join_cheques(self)
                .groupBy("shop_id", "card_number")
                .agg(total("amount").alias("amount"))
            )
        return aggregate_spend_by_percent(self).select(
            "shop_id", "card_number", "amount"
        )


def join_cheques(source: ChequeSource) -> DataFrame:
    """Join the four tables into one row per cheque and card number, including the header columns.

    Card records within a shop can share a card number, so the number is looked up before links are counted
    per line. That join is salted to handle skew from house cards. All later joins read pre-aggregated rows.
    """
    card_numbers = source.cards.select(*CARD_KEY, "card_number")
    link_counts = (
        lookup_join(source.discounts, card_numbers, CARD_KEY, spread_by=["line_id"])
        .groupBy(*LINE_KEY, "card_number")
        .agg(count("*").alias("links"))
    )
    return (
        add_line_amount(link_counts.join(source.lines, LINE_KEY))
        .groupBy(*CHEQUE_KEY, "card_number")
        .agg(
            total(col("amount") * col("links")).alias("credited"),
            total("amount").alias("amount"),
        )
        .join(source.headers, CHEQUE_KEY)
    )


def aggregate_spend_by_percent(source: ChequeSource, **periods: Column) -> DataFrame:
    """Sum the line amount of every link by shop, card percent, card number and any header-derived ``periods``.

    Amounts are pre-aggregated before the header and card joins, so neither a wholesale cheque nor a house
    card contributes more than one row per period to a join. Without periods the header join is only an
    existence check, which avoids shuffling the lines if a bitmap of the header ids can be broadcast.
    """
    total_amount = total("amount").alias("amount")

    def join_discounts(lines: DataFrame) -> DataFrame:
        return add_line_amount(
            colocated_lookup_join(
                source.discounts, lines, ["shop_id"], "line_id", spread_by=["card_key"]
            )
        )

    should_try_bitmap = not periods and not is_broadcastable(source.headers)
    if (
        should_try_bitmap
        and (
            matched_lines := try_broadcast_join_ids(
                source.lines, source.headers, ["shop_id"], "cheque_id"
            )
        )
        is not None
    ):
        link_amounts = join_discounts(matched_lines)
    else:
        link_amounts = (
            join_discounts(source.lines)
            .groupBy(*CHEQUE_KEY, "card_key")
            .agg(total_amount)
            .join(source.headers, CHEQUE_KEY)
        )
    return (
        link_amounts.groupBy(
            *CARD_KEY, *[period.alias(name) for name, period in periods.items()]
        )
        .agg(total_amount)
        .join(source.cards, CARD_KEY)
        .groupBy("shop_id", "card_percent", "card_number", *periods)
        .agg(total_amount)
    )
