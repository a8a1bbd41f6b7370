"""Graph reports on shops and cards: customer overlap, customer flows and households."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    when,
)

from tillbook.functions.money import sum_or_zero
from tillbook.operators.graphs import connected_components, pagerank
from tillbook.operators.joins import lookup_join
from tillbook.operators.ledger import aggregate_lifetime_totals
from tillbook.operators.purchases import PURCHASE_KEY, SALE_KEY, filter_dated
from tillbook.operators.timelines import card_visits, is_shop_change, add_previous_visit
from tillbook.rules import STANDARD_TIER, TierRule
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables

MAX_PARTNERS = 20


def count_shared_cards(ledger: DataFrame, block_rows: int = 1024) -> DataFrame:
    """Count the cards shared by each shop pair with ``shop_a <= shop_b``. Self-pairs give a shop's own card count.

    Computes the co-occurrence matrix ``A.T @ A`` of the card-by-shop incidence matrix ``A``. Tasks multiply
    it block by block, so a card used in every shop stays one matrix row instead of exploding into a row per
    shop pair. Cards with the same set of shops share a matrix row, sorting limits the distinct shops per
    block, and the product is computed in chunks of ``block_rows`` shops.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_start in range(0, batch.num_rows, block_rows):
                block = batch.slice(row_start, block_rows)
                shop_ids, col_indices = np.unique(
                    block["shops"].flatten().to_numpy(), return_inverse=True
                )
                row_indices = np.repeat(
                    np.arange(block.num_rows), block["shops"].value_lengths().to_numpy()
                )
                incidence = np.zeros((block.num_rows, len(shop_ids)))
                incidence[row_indices, col_indices] = 1
                for col_start in range(0, len(shop_ids), block_rows):
                    chunk = incidence[:, col_start : col_start + block_rows]
                    tail_ids = shop_ids[col_start:]
                    product = np.triu(
                        chunk.T * block["cards"].to_numpy() @ incidence[:, col_start:]
                    ).astype("int64")
                    a, b = np.nonzero(product)
                    yield pa.record_batch(
                        {
                            "shop_a": tail_ids[a],
                            "shop_b": tail_ids[b],
                            "cards": product[a, b],
                        }
                    )

    return (
        ledger.filter("card_number IS NOT NULL")
        .groupBy("card_number")
        .agg(sort_array(collect_set("shop_id")).alias("shops"))
        .groupBy("shops")
        .agg(count("*").alias("cards"))
        .sortWithinPartitions("shops")
        .mapInArrow(count_cooccurrences, "shop_a bigint, shop_b bigint, cards bigint")
        .groupBy("shop_a", "shop_b")
        .agg(F.sum("cards").alias("shared_cards"))
    )


def compute_card_overlap(ledger: DataFrame) -> DataFrame:
    """Return the shared card count and Jaccard similarity for each pair of shops with a card in common."""
    counts = materialize(count_shared_cards(ledger), "shared-cards")
    pairs = counts.filter("shop_a < shop_b")
    for side in "ab":
        shop_counts = counts.filter("shop_a = shop_b").selectExpr(
            f"shop_{side}", f"shared_cards AS cards_{side}"
        )
        pairs = pairs.join(shop_counts, f"shop_{side}")
    jaccard = col("shared_cards") / (
        col("cards_a") + col("cards_b") - col("shared_cards")
    )
    return pairs.select(
        "shop_a",
        "shop_b",
        "shared_cards",
        "cards_a",
        "cards_b",
        jaccard.alias("overlap_share"),
    )


def rank_shops_by_flow(purchases: DataFrame) -> DataFrame:
    """Return each shop's inbound and outbound move counts and its PageRank ``score`` in the graph of moves.

    A move is a pair of consecutive purchases made with the same card in different shops.
    """
    source_shop = when(is_shop_change(), col("previous.shop_id"))
    transitions = (
        add_previous_visit(card_visits(filter_dated(purchases)))
        .groupBy(source_shop.alias("source"), col("shop_id").alias("target"))
        .agg(count(source_shop).alias("weight"))
    )
    transitions = materialize(transitions, "shop-moves")
    edges = transitions.filter("source IS NOT NULL")
    in_degrees = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    out_degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        in_degrees.join(out_degrees, "node", "left")
        .fillna({"moves_out": 0})
        .join(pagerank(in_degrees.select("node"), edges), "node")
        .withColumnRenamed("node", "shop_id")
    )


def build_household_edges(
    purchases: DataFrame, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Build edges ``(a, b)`` between cards used on the same sale, excluding house cards.

    A house card co-occurs with more than ``max_partners`` distinct cards (its partners). Any card on a sale
    with more than that many other cards is a house card, so partners are only enumerated for small sales.
    Partner lists are capped at ``max_partners + 1`` entries, which is enough to identify a house card.
    """
    sale_cards = materialize(purchases.select(*PURCHASE_KEY), "shown-cards")
    sale_sizes = (
        sale_cards.groupBy(*SALE_KEY)
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    shared_sales = materialize(
        lookup_join(sale_cards, sale_sizes, SALE_KEY, spread_by=["card_number"]),
        "shared-sales",
    )
    is_large_sale = col("others") > max_partners

    partner_rank = row_number().over(
        Window.partitionBy("card_number").orderBy("partner")
    )
    non_house_cards = (
        shared_sales.filter(~is_large_sale)
        .select(
            "card_number",
            collect_list("card_number")
            .over(Window.partitionBy(*SALE_KEY))
            .alias("cards"),
        )
        .select(
            "card_number",
            explode(array_remove("cards", col("card_number"))).alias("partner"),
        )
        .distinct()
        .withColumn("nth", partner_rank)
        .filter(col("nth") <= max_partners + 1)
        .groupBy("card_number")
        .agg(collect_list("partner").alias("partners"))
        .filter(size("partners") <= max_partners)
        .join(
            shared_sales.filter(is_large_sale).select("card_number").distinct(),
            "card_number",
            "left_anti",
        )
    )
    endpoint_cols = ("card_number", "partner")
    return (
        non_house_cards.select("card_number", explode("partners").alias("partner"))
        .groupBy(least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b"))
        .agg(count("*").alias("ordinary_ends"))
        .filter("ordinary_ends = 2")
        .select("a", "b")
    )


def households(
    purchases: DataFrame, ledger: DataFrame, rule: TierRule = STANDARD_TIER
) -> DataFrame:
    """Return each card in a household, with the household's lowest card number, size and combined ledger total."""
    members = connected_components(build_household_edges(purchases)).withColumnRenamed(
        "node", "card_number"
    )
    totals = (
        members.join(aggregate_lifetime_totals(ledger), "card_number", "left")
        .groupBy("component")
        .agg(
            F.min("card_number").alias("household"),
            count("*").alias("household_size"),
            sum_or_zero("total").alias("household_total"),
        )
        .withColumn("qualifies", rule.passed_by(col("household_total")))
    )
    return lookup_join(
        members, materialize(totals, "households"), ["component"], ["card_number"]
    ).drop("component")


def shop_card_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card overlap for each pair of shops, to assess the value of a chain-wide ledger."""
    return compute_card_overlap(ChainTables(spark, data_dir).ledger)


def shop_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by PageRank over cardholder moves between shops."""
    return rank_shops_by_flow(ChainTables(spark, data_dir).purchases)


def card_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards used on the same sale into households and flag those whose total spend qualifies for the discount."""
    tables = ChainTables(spark, data_dir)
    return households(tables.purchases, tables.ledger)
