"""Replay stored tables through a streaming job, to backfill its tables or to test it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.clock import wall_clock
from tillbook.session import preferring, new_scratch_path, run_concurrently
from tillbook.sources.paths import Folder
from tillbook.sources.tables import ChainTables
from tillbook.streaming.runner import read_stream

DEFAULT_NUM_BATCHES = 3

# Takes a DataFrame and a number of batches, and returns each row's zero-based batch index.
ReplayOrder = Callable[[DataFrame, int], Column]


def order_by_time(time_column: str) -> ReplayOrder:
    """Assign rows to batches by timestamp. Equal timestamps share a batch, and nulls go in the first one."""

    def assign_batch(rows: DataFrame, deliveries: int) -> Column:
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        upper_bounds = (
            rows.agg(percentile_approx(time_column, quantiles, 100)).first()[0] or []
        )
        return sum(
            (
                when(col(time_column) > wall_clock(bound), 1).otherwise(0)
                for bound in upper_bounds[:-1]
            ),
            lit(0),
        )

    return assign_batch


def in_any_order(rows: DataFrame, deliveries: int) -> Column:
    """Assign rows to batches by hash, independent of timestamp or ID order."""
    return pmod(F.hash(*rows.columns), lit(deliveries))


class StreamReplay:
    """Splits tables into batches of similar size and feeds them to a streaming job sequentially.

    Every row is delivered exactly once and unchanged.

    Args:
        chain: The source tables.
        orders: Maps the name of each table to replay to the function that assigns its rows to batches.
    """

    def __init__(
        self,
        chain: ChainTables,
        deliveries: int = DEFAULT_NUM_BATCHES,
        **orders: ReplayOrder,
    ) -> None:
        self.root = new_scratch_path(chain.spark, "replay")
        self._chain = chain
        self._folder = Folder(chain.spark, self.root)
        self._deliveries = deliveries
        self._orders = orders

    def stream(self, table_name: str) -> DataFrame:
        return read_stream(
            self._chain.spark, table_name, f"{self.root}/inbox/{table_name}/*"
        )

    def run(self, start_query: Callable[[str], StreamingQuery]) -> None:
        """After delivering each batch, call ``start_query`` with the checkpoint location and await termination.

        Every run after the first therefore resumes from the previous run's checkpoint.
        """
        spark = self._chain.spark
        with preferring(
            spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(self._deliveries + 1)},
        ):
            run_concurrently(spark, self._prepare, self._orders)
        for batch_index in range(self._deliveries):
            for table_name in self._orders:
                if self._folder.exists(
                    staged_path := f"waiting/{table_name}/delivery={batch_index}"
                ):
                    self._folder.move(staged_path, f"inbox/{table_name}/{batch_index}")
            start_query(f"{self.root}/checkpoint").awaitTermination()

    def _prepare(self, table_name: str) -> None:
        df = self._chain.read(table_name)
        batched_df = df.withColumn(
            "delivery", self._orders[table_name](df, self._deliveries)
        )
        batched_df.write.partitionBy("delivery").parquet(
            f"{self.root}/waiting/{table_name}"
        )
        self._folder.make(f"inbox/{table_name}")
