"""Data quality checks for till table errors that silently exclude sales from the ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.functions.money import total
from tillbook.operators.cheques import CARD_KEY, CHEQUE_KEY, LINE_KEY, ChequeSource
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.receipts import RECEIPT_KEY, ReceiptSource, is_valid_card_link
from tillbook.schemas import COUNT, ID, TEXT, make_schema
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import VersionedTable

INCOMPLETE_RECEIPTS_SCHEMA = make_schema(
    shop_id=ID, till_id=ID, receipt_id=ID, reason=TEXT
)
CHEQUE_VIOLATIONS_SCHEMA = make_schema(
    shop_id=ID, problem=TEXT, cheque_id=ID, line_id=ID, card_key=ID, row_count=COUNT
)

_INCOMPLETE_REASONS = ("no_header", "no_subtotal", "no_footer")


def receipt_fates(source: ReceiptSource) -> DataFrame:
    """Return every receipt found in any table, with its subtotal and first exclusion ``reason``, or ``counted``.

    The four tables are unioned and aggregated once to avoid three outer joins.
    """
    is_counted_type = col("receipt_type").isin(*source.sale_types, *source.return_types)
    flag_dfs = [
        source.headers.select(
            *RECEIPT_KEY, is_counted_type.eqNullSafe(True).alias("counted_type")
        ),
        source.subtotals.select(*RECEIPT_KEY, lit(True).alias("totalled"), "amount"),
        source.footers.select(
            *RECEIPT_KEY, col("result").eqNullSafe(0).alias("completed")
        ),
        source.discounts.select(
            *RECEIPT_KEY, is_valid_card_link().eqNullSafe(True).alias("live_card")
        ),
    ]
    has_counted_type = F.max("counted_type")
    is_completed = F.max("completed")
    has_valid_card = F.max("live_card")
    reason = (
        when(has_counted_type.isNull(), "no_header")
        .when(F.max("totalled").isNull(), "no_subtotal")
        .when(is_completed.isNull(), "no_footer")
        .when(~is_completed, "not_completed")
        .when(~has_counted_type, "other_type")
        .when(has_valid_card.isNull(), "no_link")
        .when(~has_valid_card, "no_live_card")
        .otherwise("counted")
    )
    receipts = union_all(flag_dfs).dropna(subset=RECEIPT_KEY).groupBy(*RECEIPT_KEY)
    return receipts.agg(reason.alias("reason"), F.max("amount").alias("amount"))


def audit_receipts(source: ReceiptSource, root: str) -> DataFrame:
    """Write the keys of incomplete receipts to ``root`` and return receipt counts and amounts per shop and reason.

    Both outputs come from one pass: complete receipts are aggregated, while incomplete ones keep one row each.
    """
    is_incomplete = col("reason").isin(*_INCOMPLETE_REASONS)
    incomplete_id_cols = [
        when(is_incomplete, col(name)).alias(name) for name in ("till_id", "receipt_id")
    ]
    groups = receipt_fates(source).groupBy("shop_id", "reason", *incomplete_id_cols)
    totals = materialize(
        groups.agg(F.count("*").alias("receipts"), total("amount").alias("amount")),
        "receipt-fates",
    )
    VersionedTable(totals.sparkSession, root, INCOMPLETE_RECEIPTS_SCHEMA).overwrite(
        totals.filter(is_incomplete)
    )
    return totals.groupBy("shop_id", "reason").agg(
        F.sum("receipts").alias("receipts"), total("amount").alias("amount")
    )


def _explode_violations(
    df: DataFrame, id_cols: list[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and violation. ``checks`` maps each problem to a boolean or an affected row count."""
    entries = [
        struct(lit(problem).alias("problem"), count.cast("bigint").alias("row_count"))
        for problem, count in checks.items()
    ]
    return df.select(*id_cols, inline(array(*entries))).filter("row_count > 0")


def _keys(df: DataFrame, key_cols: list[str], flag_col: str) -> DataFrame:
    return df.select(*key_cols, lit(True).alias(flag_col))


def _find_header_violations(source: ChequeSource) -> DataFrame:
    headers = source.headers.join(
        _keys(source.lines, CHEQUE_KEY, "has_lines").distinct(), CHEQUE_KEY, "left"
    )
    checks = {
        "header_without_lines": isnull("has_lines"),
        "header_undated": isnull("event_time"),
    }
    return _explode_violations(headers, CHEQUE_KEY, checks)


def _find_line_violations(source: ChequeSource) -> DataFrame:
    lines = lookup_join(
        source.lines,
        _keys(source.headers, CHEQUE_KEY, "has_header"),
        CHEQUE_KEY,
        ["line_id"],
        "left",
    )
    checks = {
        "line_without_header": isnull("has_header"),
        "line_without_amount": isnull("price") | isnull("quantity"),
    }
    return _explode_violations(lines, [*LINE_KEY, "cheque_id"], checks)


def _find_link_violations(source: ChequeSource) -> DataFrame:
    id_cols = [*LINE_KEY, "card_key"]
    link_count = col("count")
    links = materialize(source.discounts.groupBy(*id_cols).count(), "distinct-links")
    with_lines = lookup_join(
        links, _keys(source.lines, LINE_KEY, "has_line"), LINE_KEY, ["card_key"], "left"
    )
    without_card = lookup_join(
        links, source.cards.select(*CARD_KEY), CARD_KEY, ["line_id"], "left_anti"
    )
    checks = {
        "link_without_line": when(isnull("has_line"), link_count),
        "link_repeated": link_count - 1,
    }
    return _explode_violations(with_lines, id_cols, checks).unionByName(
        _explode_violations(without_card, id_cols, {"link_without_card": link_count})
    )


def _find_card_violations(source: ChequeSource) -> DataFrame:
    join_keys = ["shop_id", "card_number"]
    first_keys = source.cards.groupBy(*join_keys).agg(
        F.min("card_key").alias("first_key"), F.count("*").alias("records")
    )
    cards = lookup_join(
        source.cards, first_keys.filter("records > 1"), join_keys, ["card_key"], "left"
    )
    checks = {
        "card_without_number": coalesce("card_number", lit("")) == "",
        "number_repeated": col("card_key") > col("first_key"),
    }
    return _explode_violations(cards, CARD_KEY, checks)


def audit_cheques(source: ChequeSource, root: str) -> DataFrame:
    """Write the IDs and violations of invalid rows to ``root`` and return the counts per shop and problem."""
    violations = VersionedTable(
        source.headers.sparkSession, root, CHEQUE_VIOLATIONS_SCHEMA
    )
    violations.overwrite(
        union_all(
            check(source)
            for check in (
                _find_header_violations,
                _find_line_violations,
                _find_link_violations,
                _find_card_violations,
            )
        )
    )
    return (
        violations.read()
        .groupBy("shop_id", "problem")
        .agg(F.sum("row_count").alias("row_count"))
    )


def receipt_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each shop's receipts by outcome: counted toward card spend, or excluded for a given reason."""
    return audit_receipts(
        ChainTables(spark, data_dir).receipts,
        new_scratch_path(spark, "incomplete-receipts"),
    )


def cheque_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations, duplicates and missing values in each shop's cheque tables."""
    return audit_cheques(
        ChainTables(spark, data_dir).cheques, new_scratch_path(spark, "cheque-faults")
    )
