"""Spark session setup, job configuration and scratch storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load opens one file per shop, which is slow if coalesced into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # The JVM does not JIT-compile methods above this size, which the id range filters for many tills
    # would exceed. With this limit, Spark splits the generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STATIC_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One cycle generates more classes than the default codegen cache holds, so every cycle would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams keep one state row per card indefinitely, so state must not be limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_STATIC_SETTINGS, **JOB_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@cache
def _create_local_checkpoint_dir() -> str:
    return tempfile.mkdtemp(prefix="tillbook-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_local_checkpoint_dir()
    return f"{checkpoint_dir.rstrip('/')}/tillbook/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
    settings: Mapping[str, str] | None = None,
) -> list[Result]:
    """Run one Spark job per item in a thread pool, so that small jobs do not leave cores idle.

    The jobs share the session. Include in ``settings`` everything they would set through ``preferring``,
    so that one job cannot change another's configuration.
    """
    with preferring(spark, {**JOB_SETTINGS, **(settings or {})}), ThreadPoolExecutor(
        max_workers
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
