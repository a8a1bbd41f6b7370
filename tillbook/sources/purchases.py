"""Materialized purchases table, so that audits, reports and models do not have to rejoin the till tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from tillbook.functions.clock import month_of, wall_clock
from tillbook.operators.purchases import PURCHASES_SCHEMA
from tillbook.operators.registry import filter_by_shop_ids
from tillbook.schemas import extend
from tillbook.sources.versioned import VersionedTable


class PurchaseTable:
    """Purchases stored under ``root``, partitioned by month, clustered by shop and sorted by event time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = extend(PURCHASES_SCHEMA, sale_month=DateType())
        self._table = VersionedTable(
            spark,
            root,
            schema,
            partition_by=["sale_month"],
            cluster_by=["shop_id"],
            sort_by=["event_time"],
        )

    def write(self, purchases: DataFrame) -> None:
        self._table.overwrite(
            purchases.withColumn("sale_month", month_of(col("event_time")))
        )

    def read(
        self,
        shop_ids: Collection[int] | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read purchases for ``shop_ids`` in ``[since, until)``. Defaults to all rows, including undated ones."""
        if not self._table.exists():
            raise FileNotFoundError(
                f"no purchases are stored at {self._table.folder.path}"
            )
        df = self._table.read()
        month = col("sale_month")
        event_time = col("event_time")
        if shop_ids is not None:
            df = filter_by_shop_ids(df, *shop_ids)
        if since is not None:
            df = df.filter(
                (month >= month_of(wall_clock(since)))
                & (event_time >= wall_clock(since))
            )
        if until is not None:
            df = df.filter(
                (month <= month_of(wall_clock(until)))
                & (event_time < wall_clock(until))
            )
        return df.select(*PURCHASES_SCHEMA.names)
