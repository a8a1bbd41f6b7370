"""Skew-resistant running aggregates and lag values per key.

A window partitioned by card would sort all purchases of a house card in a single task. Instead, each
key's rows are split into ordered chunks, such as days, that are processed independently. Only one or
two boundary rows per chunk are brought together to propagate values across chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that combines two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Partitioning and ordering specification for chunked window operations.

    Attributes:
        key: Partition columns that identify a sequence.
        order: Sort columns within a sequence, ascending with nulls first.
        chunk: A coarse bucket column that is non-decreasing in ``order``, such as the date of a timestamp.
        ties: Tie-breaker columns, needed only if rows can have equal ``order`` values.
    """

    key: Sequence[str]
    order: Sequence[str]
    chunk: str
    ties: Sequence[str] = ()

    def accumulate(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each running aggregate per key. Rows tied on ``order`` get the same result; nulls are ignored."""
        chunk_window = self._in_chunk().orderBy(*self.order, *self.ties)
        full_chunk_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        with_chunk_totals = df.select(
            "*",
            (row_number().over(chunk_window) == 1).alias("_edge"),
            *[
                agg.aggregate(agg.value).over(full_chunk_window).alias(f"_{name}")
                for name, agg in aggregates.items()
            ],
        )

        preceding_chunks_window = (
            self._among_edges()
            .orderBy(self.chunk)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeded_columns = {}
        for name, agg in aggregates.items():
            prefix_aggregate = agg.aggregate(when(col("_edge"), col(f"_{name}"))).over(
                preceding_chunks_window
            )
            seeded_columns[f"_{name}"] = agg.combine(agg.value, prefix_aggregate)

        running_window = self._in_chunk().orderBy(*self.order)
        return with_chunk_totals.withColumns(seeded_columns).select(
            *df.columns,
            *[
                agg.aggregate(col(f"_{name}")).over(running_window).alias(name)
                for name, agg in aggregates.items()
            ],
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row."""
        sort_columns = [*self.order, *self.ties]
        chunk_window = self._in_chunk().orderBy(*sort_columns)
        previous_row = lag(struct(*columns))
        lagged = df.withColumns(
            {
                "previous": previous_row.over(chunk_window),
                "_edge": (row_number().over(chunk_window) == 1)
                | lead(lit(False), 1, True).over(chunk_window),
            }
        )
        previous_across_chunks = previous_row.over(
            self._among_edges().orderBy(*sort_columns)
        )
        return lagged.select(
            *df.columns, coalesce("previous", previous_across_chunks).alias("previous")
        )

    def _in_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.key, self.chunk)

    def _among_edges(self) -> WindowSpec:
        """Return a window that groups a key's boundary rows together and partitions its other rows by chunk."""
        return Window.partitionBy(
            *self.key, "_edge", when(~col("_edge"), col(self.chunk))
        )
