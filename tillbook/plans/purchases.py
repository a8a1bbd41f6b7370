"""Batch job that combines both till layouts into a single purchases table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.purchases import build_chain_purchases
from tillbook.session import new_scratch_path
from tillbook.sources.purchases import PurchaseTable
from tillbook.sources.tables import ChainTables


def card_purchases(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write purchases from both till layouts to one table with a row per sale and card, and return it."""
    chain = ChainTables(spark, data_dir)
    table = PurchaseTable(spark, root or new_scratch_path(spark, "purchases"))
    table.write(build_chain_purchases(chain.sources, chain.shops))
    return table.read()
