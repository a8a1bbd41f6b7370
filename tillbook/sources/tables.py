"""Read the chain's input tables from a Parquet directory and validate them against their declared schemas."""

from __future__ import annotations

from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook.operators.cheques import ChequeSource
from tillbook.operators.extracts import Source
from tillbook.operators.purchases import build_chain_purchases
from tillbook.operators.receipts import ReceiptSource
from tillbook.schemas import (
    CHEQUE_TABLE_SCHEMAS,
    ID,
    RECEIPT_TABLE_SCHEMAS,
    TABLE_SCHEMAS,
    check_schema,
)
from tillbook.sources.paths import Folder
from tillbook.sources.purchases import PurchaseTable

PURCHASES_SETTING = "spark.tillbook.purchases"


def _read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the Parquet schema. A ``shop_id`` partition column has no stored type, so it is cast to ``ID``."""
    df = spark.read.parquet(path)
    if dict(df.dtypes).get("shop_id") == "int" and "/shop_id=" in df.inputFiles()[0]:
        df = df.withColumn("shop_id", col("shop_id").cast(ID))
    return df.schema


@lru_cache(maxsize=256)
def _read_cached_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Return the schema, cached by modification time because inference triggers a Spark job."""
    return _read_parquet_schema(spark, path)


class ChainTables:
    """The input tables in ``folder``, each a file or directory named ``<table>.parquet``.

    Tables are loaded lazily. A missing or mistyped column raises ``SchemaError``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)

    def path(self, table: str) -> str:
        return f"{self._folder.path}/{table}.parquet"

    def stream_path(self, table: str) -> str:
        """Return the streaming source path for a table. A single-file table requires a glob pattern."""
        return (
            self.path(table)
            if self._folder.is_folder(f"{table}.parquet")
            else f"{self.path(table)}*"
        )

    def check(self, *tables: str) -> None:
        """Validate that each table exists and matches its declared schema."""
        for table in tables:
            name, path = f"{table}.parquet", self.path(table)
            if not self._folder.exists(name):
                raise FileNotFoundError(f"table {table} is missing: there is no {path}")
            if self._folder.is_object_store:
                actual_schema = _read_parquet_schema(self.spark, path)
            else:
                actual_schema = _read_cached_schema(
                    self.spark, path, self._folder.modified_at(name)
                )
            check_schema(actual_schema, TABLE_SCHEMAS[table], path)

    def read(self, table: str) -> DataFrame:
        self.check(table)
        return (
            self.spark.read.schema(TABLE_SCHEMAS[table])
            .parquet(self.path(table))
            .select(*TABLE_SCHEMAS[table].names)
        )

    @cached_property
    def shops(self) -> DataFrame:
        return self.read("shops")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read("card_ledger")

    @cached_property
    def tiers(self) -> DataFrame:
        return self.read("card_tiers")

    @cached_property
    def reports(self) -> DataFrame:
        return self.read("sync_reports")

    @cached_property
    def receipts(self) -> ReceiptSource:
        return ReceiptSource(*map(self.read, RECEIPT_TABLE_SCHEMAS))

    @cached_property
    def cheques(self) -> ChequeSource:
        return ChequeSource(*map(self.read, CHEQUE_TABLE_SCHEMAS))

    @property
    def sources(self) -> list[Source]:
        return [self.receipts, self.cheques]

    @cached_property
    def purchases(self) -> DataFrame:
        """Read the materialized table at ``spark.tillbook.purchases``, or join the till tables if it is unset."""
        root = self.spark.conf.get(PURCHASES_SETTING, None)
        return (
            PurchaseTable(self.spark, root).read()
            if root
            else build_chain_purchases(self.sources, self.shops)
        )
