"""DataFrame size estimates from query plan statistics. These do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy. It tends to overestimate after a join."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` without a hint."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
