"""Approximate reports built on bounded-size sketches, for cases where an exact result is not worth the cost."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nvl2,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType

from tillbook.functions.clock import month_of
from tillbook.functions.money import total
from tillbook.operators.joins import materialize_join_side
from tillbook.operators.ledger import filter_valid_postings
from tillbook.operators.purchases import filter_dated
from tillbook.reports.spend import aggregate_all_grains
from tillbook.schemas import COUNT, ID, make_schema
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import VersionedTable

CARD_SKETCHES_SCHEMA = make_schema(
    shop_id=ID, sale_month=DateType(), purchases=COUNT, cards=BinaryType()
)
PERCENTILES = (25, 50, 75, 90, 95, 99)

# 2 ** 14 registers take 16 KiB at most and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 5_000
_MERGE_GROUPS = 256


def build_card_sketches(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of card numbers per shop and month.

    Card numbers are hashed first because the sketch would otherwise ignore empty strings.
    """
    card_sketch = hll_sketch_agg(xxhash64("card_number"), _HLL_LG_CONFIG_K)
    by_shop_month = filter_dated(purchases).groupBy(
        "shop_id", month_of(col("event_time")).alias("sale_month")
    )
    return by_shop_month.agg(count("*").alias("purchases"), card_sketch.alias("cards"))


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct card counts at every grain by merging the sketches."""
    return aggregate_all_grains(
        sketches,
        purchases=F.sum("purchases"),
        card_estimate=hll_sketch_estimate(hll_union_agg("cards")),
    )


def estimate_spend_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of spend per card, for each shop and chain-wide.

    The quantile sketch uses floating point, so each estimate is mapped back to an exact decimal card total.
    """
    group_cols = ["grain", "shop_key"]
    card_totals = (
        filter_valid_postings(ledger)
        .groupingSets(
            [["shop_id", "card_number"], ["card_number"]], "shop_id", "card_number"
        )
        .agg(total("amount").alias("amount"))
        .select(
            nvl2("shop_id", lit("shop"), lit("chain")).alias("grain"),
            coalesce("shop_id", lit(0)).alias("shop_key"),
            "amount",
        )
    )
    card_totals = materialize(card_totals, "card-sums").withColumn(
        "value", col("amount").cast("double")
    )
    fractions = [percent / 100 for percent in percentiles]
    quantiles = card_totals.groupBy(*group_cols).agg(
        percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias("cuts")
    )
    estimates = [
        struct(
            lit(percent).alias("pct"),
            F.min(when(col("value") >= col("cuts")[index], col("amount"))).alias(
                "estimate"
            ),
        )
        for index, percent in enumerate(percentiles)
    ]
    return (
        card_totals.join(materialize_join_side(quantiles, "quantile-cuts"), group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("card_count"), array(*estimates).alias("estimates"))
        .select(
            "*",
            inline("estimates"),
            when(col("grain") == "shop", col("shop_key")).alias("shop_id"),
        )
        .select("grain", "shop_id", "pct", "card_count", "estimate")
    )


def find_heavy_hitter_cards(
    purchases: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all cards with at least ``min_share`` of purchases and none below half that, with estimated counts.

    Each task builds one frequent-items sketch, whose count error is under a quarter of ``min_share``.
    Sketches are merged in two stages so that no single task has to read them all.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    grouped = purchases.withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("merge_group")
    sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(card_number, {max_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    # Grouping by a constant keeps tasks without input from emitting an empty sketch, which Spark cannot merge.
    merged = sketches.groupBy(lit("chain")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("rows").alias("all_purchases"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "all_purchases"
        )
        .select(
            col("item").alias("card_number"),
            col("count").alias("purchase_estimate"),
            "all_purchases",
        )
        .filter(col("purchase_estimate") >= col("all_purchases") * 0.75 * min_share)
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one HyperLogLog sketch per shop and month, then use them to estimate active cards at every grain."""
    sketch_table = VersionedTable(
        spark, new_scratch_path(spark, "card-sketches"), CARD_SKETCHES_SCHEMA
    )
    sketch_table.overwrite(build_card_sketches(ChainTables(spark, data_dir).purchases))
    return estimate_active_cards(sketch_table.read())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of spend per card, to help set tier thresholds."""
    return estimate_spend_quantiles(ChainTables(spark, data_dir).ledger)


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards that account for a large share of all purchases, such as house cards."""
    return find_heavy_hitter_cards(ChainTables(spark, data_dir).purchases)
