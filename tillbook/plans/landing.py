"""The landing zone: central copies of the shops' till tables, with a quarantine for invalid rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.types import DateType

from tillbook.functions.clock import day_column_name, day_of
from tillbook.functions.money import as_money, total
from tillbook.operators.cheques import ChequeSource
from tillbook.operators.extracts import Source
from tillbook.operators.joins import join_shops, union_all
from tillbook.operators.receipts import ReceiptSource
from tillbook.operators.registry import filter_by_shop_ids
from tillbook.rules import CHEQUE, INACTIVE, RECEIPT
from tillbook.schemas import (
    CHEQUE_TABLE_SCHEMAS,
    RECEIPT_TABLE_SCHEMAS,
    TABLE_SCHEMAS,
    TEXT,
    check_schema,
    extend,
)
from tillbook.session import new_scratch_path, run_concurrently
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ShopPartitionedTable, get_write_settings

LANDED = "landed"

_ID_COLUMNS = ("till_id", "receipt_id", "cheque_id", "line_id", "card_key")
_CONTROL_TOTAL_EXPRS = {
    "receipt_subtotals": "amount",
    "cheque_lines": "price * quantity",
}


def classify_rows(df: DataFrame, shops: DataFrame, source_type: int) -> DataFrame:
    """Add a ``verdict`` column: ``unknown_shop``, ``not_polled``, ``no_key`` or ``landed``."""
    is_polled = (col("status") > INACTIVE) & (col("source_type") == source_type)
    shop_flags = shops.select("shop_id", is_polled.eqNullSafe(True).alias("polled"))
    has_null_key = expr(
        " OR ".join(f"{name} IS NULL" for name in _ID_COLUMNS if name in df.columns)
    )
    verdict = (
        when(col("polled").isNull(), "unknown_shop")
        .when(~col("polled"), "not_polled")
        .when(has_null_key, "no_key")
        .otherwise(LANDED)
    )
    return join_shops(df, shop_flags, "left").select(
        *df.columns, verdict.alias("verdict")
    )


def _days(name: str) -> dict[str, Column]:
    time_columns = [
        column
        for column in ("event_time", "arrived_at")
        if column in TABLE_SCHEMAS[name].names
    ]
    return {day_column_name(column): day_of(col(column)) for column in time_columns}


class LandingZone:
    """Till tables stored under ``root``, each partitioned by shop and then by verdict.

    Landed and quarantined rows are written in one pass and replaced together, but can be read separately.
    Files are sorted by sale time, which is also stored as a date column, or by id if the table has no sale
    time, so that incremental loads can skip historical data.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> ShopPartitionedTable:
        schema = extend(
            TABLE_SCHEMAS[name], **dict.fromkeys(_days(name), DateType()), verdict=TEXT
        )
        sort_columns = [
            column for column in ("event_time", *_ID_COLUMNS) if column in schema.names
        ]
        return ShopPartitionedTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            split_by=["verdict"],
            sort_by=sort_columns,
        )

    def land(
        self,
        tables: Mapping[str, DataFrame],
        shops: DataFrame,
        shop_ids: Collection[int] | None = None,
    ) -> None:
        """Write the till tables, keyed by name, overwriting each whole table or only the ``shop_ids`` partitions."""
        for name, df in tables.items():
            check_schema(df.schema, TABLE_SCHEMAS[name], name)

        def land_table(name: str) -> None:
            source_type = RECEIPT if name in RECEIPT_TABLE_SCHEMAS else CHEQUE
            classified_df = classify_rows(
                tables[name].withColumns(_days(name)), shops, source_type
            )
            if shop_ids is None:
                self._table(name).overwrite(classified_df)
            else:
                self._table(name).replace_partitions(
                    filter_by_shop_ids(classified_df, *shop_ids), partitions=shop_ids
                )

        run_concurrently(
            self.spark,
            land_table,
            tables,
            settings=get_write_settings(*tables.values()),
        )

    def landed(self, name: str, shop_ids: Iterable[int] | None = None) -> DataFrame:
        return (
            self._table(name)
            .read(shop_ids)
            .filter(col("verdict") == LANDED)
            .drop("verdict")
        )

    def quarantine(self, name: str) -> DataFrame:
        return self._table(name).read().filter(col("verdict") != LANDED)

    @property
    def sources(self) -> list[Source]:
        """The landed rows of both layouts as sync sources. Raises ``FileNotFoundError`` if a table is missing."""
        if missing := [
            name
            for name in (*RECEIPT_TABLE_SCHEMAS, *CHEQUE_TABLE_SCHEMAS)
            if not self._table(name).exists()
        ]:
            raise FileNotFoundError(
                f"{self.root} is no landing zone: it lacks {', '.join(missing)}"
            )
        return [
            ReceiptSource(*map(self.landed, RECEIPT_TABLE_SCHEMAS)),
            ChequeSource(*map(self.landed, CHEQUE_TABLE_SCHEMAS)),
        ]

    def summary(self, table_names: Iterable[str]) -> DataFrame:
        """Return row counts and control totals per table, shop and verdict."""

        def read_control_amounts(name: str) -> DataFrame:
            amount = as_money(expr(_CONTROL_TOTAL_EXPRS.get(name, "NULL")))
            stored_df = self._table(name).read()
            return stored_df.select(
                lit(name).alias("table_name"),
                "shop_id",
                "verdict",
                amount.alias("amount"),
            )

        grouped = union_all(map(read_control_amounts, table_names)).groupBy(
            "table_name", "shop_id", "verdict"
        )
        return grouped.agg(
            count("*").alias("row_count"), total("amount").alias("amount")
        )


def create_scratch_landing_zone(
    chain: ChainTables,
    table_names: Collection[str] = (*RECEIPT_TABLE_SCHEMAS, *CHEQUE_TABLE_SCHEMAS),
) -> LandingZone:
    """Create a landing zone in the session's shared scratch directory and load the chain's till tables into it."""
    zone = LandingZone(chain.spark, new_scratch_path(chain.spark, "landing"))
    zone.land({name: chain.read(name) for name in table_names}, chain.shops)
    return zone


def receipt_source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four receipt tables, partitioned by shop. Returns a summary that includes quarantined rows."""
    return create_scratch_landing_zone(
        ChainTables(spark, data_dir), RECEIPT_TABLE_SCHEMAS
    ).summary(RECEIPT_TABLE_SCHEMAS)


def cheque_source_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four cheque tables, partitioned by shop. Returns a summary that includes quarantined rows."""
    return create_scratch_landing_zone(
        ChainTables(spark, data_dir), CHEQUE_TABLE_SCHEMAS
    ).summary(CHEQUE_TABLE_SCHEMAS)
