"""Card spend from the receipt layout: a header, a subtotal and a footer per sale, plus card links."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tillbook.functions.money import as_money, total
from tillbook.operators.joins import materialize_if_large, prune_by_id_ranges
from tillbook.operators.registry import filter_by_source_type
from tillbook.rules import RECEIPT, RETURN_TYPES, SALE_TYPES

# The highest-cardinality column comes first, so most sort comparisons are resolved by that column alone.
RECEIPT_KEY = ["receipt_id", "till_id", "shop_id"]


def is_valid_card_link() -> Column:
    """Return whether a link is not deleted and has a non-null card number. An empty string is valid."""
    return (col("deleted") == 0) & col("card_number").isNotNull()


def filter_valid_card_links(discounts: DataFrame) -> DataFrame:
    """Return the receipt key and card number of each valid card link."""
    return discounts.filter(is_valid_card_link()).select(*RECEIPT_KEY, "card_number")


def join_receipts(
    headers: DataFrame, subtotals: DataFrame, footers: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per link whose receipt has a header, a subtotal and a footer.

    All three joins use the same join key, so each input is shuffled once.
    """
    return (
        links.join(footers, RECEIPT_KEY)
        .join(headers, RECEIPT_KEY)
        .join(subtotals, RECEIPT_KEY)
    )


def filter_countable_receipts(
    df: DataFrame, receipt_types: Sequence[int] = SALE_TYPES + RETURN_TYPES
) -> DataFrame:
    """Filter to completed sale and return receipts."""
    return df.filter((col("result") == 0) & col("receipt_type").isin(*receipt_types))


def negate_return_amounts(
    df: DataFrame, return_types: Sequence[int] = RETURN_TYPES
) -> DataFrame:
    """Negate the amounts of returns, which tills record as positive."""
    amount = col("amount")
    return df.withColumn(
        "amount",
        when(col("receipt_type").isin(*return_types), -amount).otherwise(amount),
    )


@dataclass(frozen=True, eq=False)
class ReceiptSource:
    """The four receipt tables, for any number of shops."""

    headers: DataFrame
    subtotals: DataFrame
    footers: DataFrame
    discounts: DataFrame
    sale_types: Sequence[int] = SALE_TYPES
    return_types: Sequence[int] = RETURN_TYPES

    source_type: ClassVar[int] = RECEIPT
    tables: ClassVar[tuple[str, ...]] = ("headers", "subtotals", "footers", "discounts")

    @property
    def sales(self) -> DataFrame:
        """The table with one row per sale, including its timestamps."""
        return self.footers

    @staticmethod
    def sale_key() -> list[Column]:
        """Return the key columns of ``sales``, named as in ``purchases``: ``(shop_id, till_id, doc_id)``."""
        return [col("shop_id"), col("till_id"), col("receipt_id").alias("doc_id")]

    def of_shops(self, shops: DataFrame) -> ReceiptSource:
        """Filter every table to the ``shops`` that use the receipt layout."""
        return replace(
            self,
            **{
                name: filter_by_source_type(getattr(self, name), shops, RECEIPT)
                for name in self.tables
            },
        )

    def filter_sales(self, condition: Column) -> ReceiptSource:
        """Filter to the receipts whose footer matches the condition."""
        return replace(self, footers=self.footers.filter(condition))

    def with_sales(self, footers: DataFrame) -> ReceiptSource:
        """Restrict the source to the receipts in ``footers``, such as a time window or a micro-batch."""
        undated_tables = [self.headers, self.subtotals, self.discounts]
        footers = materialize_if_large(footers, undated_tables, "chosen-receipts")
        headers, subtotals, discounts = prune_by_id_ranges(
            undated_tables,
            footers,
            ["shop_id", "till_id"],
            "receipt_id",
            skip_gaps=True,
        )
        return replace(
            self,
            headers=headers,
            subtotals=subtotals,
            footers=footers,
            discounts=discounts,
        )

    def purchases(self) -> DataFrame:
        """Return one row per receipt and card: ``amount`` counts the receipt once, ``credited`` once per link.

        Links are aggregated before the join, so duplicate links do not fan it out.
        """
        link_counts = (
            filter_valid_card_links(self.discounts)
            .groupBy(*RECEIPT_KEY, "card_number")
            .agg(count("*").alias("links"))
        )
        joined_df = join_receipts(
            self.headers, self.subtotals, self.footers, link_counts
        )
        countable_df = filter_countable_receipts(
            joined_df, [*self.sale_types, *self.return_types]
        )
        return negate_return_amounts(countable_df, self.return_types).select(
            *self.sale_key(),
            "card_number",
            "event_time",
            "arrived_at",
            as_money(col("amount") * col("links")).alias("credited"),
            as_money(col("amount")).alias("amount"),
        )

    def spend(self, dedupe_links: bool = False) -> DataFrame:
        """Return net spend per shop and card. Each link is credited the full receipt unless ``dedupe_links`` is set."""
        net_spend = total("amount" if dedupe_links else "credited")
        return (
            self.purchases()
            .groupBy("shop_id", "card_number")
            .agg(net_spend.alias("amount"))
        )
