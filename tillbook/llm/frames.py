"""DataFrame helpers shared by the corpus operators: materialization, deduplication, ID filters and aggregation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillbook.session import preferring, new_scratch_path
from tillbook.sources.paths import Folder

_BITMAP_WORDS = 1 << 20
_COMMIT_MARKER = "finished"
_WRITE_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A materialized table is never recomputed, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text is processed a few megabytes at a time. Larger batches would just be buffered in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with preferring(spark, _WRITE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


def load_or_materialize(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result stored under ``path``, first computing and writing it if it does not exist yet.

    Each attempt writes to a new subdirectory, and a commit marker records the one that succeeded.
    """
    folder = Folder(spark, path)
    if not folder.exists(_COMMIT_MARKER):
        attempt_id = uuid.uuid4().hex
        _write_and_reload(compute(), f"{folder.path}/{attempt_id}")
        folder.create_text(_COMMIT_MARKER, attempt_id)
    return spark.read.parquet(f"{folder.path}/{folder.read_text(_COMMIT_MARKER)}")


class TempWorkspace:
    """Context manager that stores an operator's intermediate tables in a temporary directory, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._context = spark.sparkContext
        self._folder = new_scratch_path(spark, label)
        self._tables = 0

    def __enter__(self) -> TempWorkspace:
        return self

    def __exit__(self, *error: object) -> None:
        path = self._context._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        return _write_and_reload(df, f"{self._folder}/{self._tables}-{name}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``content_column`` value for each ID.

    The duplicate check reads only the ID column, so a table with unique IDs is not shuffled.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    if (
        non_null_df.select(id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    struct_df = non_null_df.select(struct("*").alias("row"))
    sort_key = struct(
        col("row")[content_column].alias("content"),
        xxhash64(col("row").cast("string")).alias("tie"),
    )
    return (
        struct_df.groupBy(col("row")[id_column])
        .agg(max_by("row", sort_key).alias("chosen"))
        .select("chosen.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per document; see ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def exclude_ids(
    df: DataFrame,
    excluded_df: DataFrame,
    id_column: str = "doc_id",
    content_column: str = "text",
) -> DataFrame:
    """Deduplicate ``df`` by ID and anti-join it against ``excluded_df``, preserving column order."""
    ids_df = materialize(excluded_df.select(id_column), "unwanted-ids")
    deduplicated_df = deduplicate_by_id(df, id_column, content_column)
    return deduplicated_df.join(
        ids_df, deduplicated_df[id_column] == ids_df[id_column], "left_anti"
    )


def prefilter_by_ids(
    df: DataFrame, ids_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep the rows whose ID is in ``ids_df``, plus some false positives, without shuffling ``df``.

    The IDs are hashed into a fixed-size broadcast bitmap (a single-hash Bloom filter). Its 64 million bits
    saturate as the ID count approaches that size, after which every row passes.
    """
    id_hash = xxhash64(id_column)
    word_index = pmod(shiftright(id_hash, 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_hash, 64).cast("int")
    )
    bitmap_df = ids_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap_df),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def with_group_totals(
    df: DataFrame, group_keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group totals to each row, like a window aggregate but without sending each group to a single task.

    The totals are pre-aggregated and joined back. Also grouping by a hash forces a shuffle between the
    two steps, which adaptive query execution needs in order to split a skewed join key.
    """
    totals_df = df.groupBy(*group_keys, F.hash(*group_keys)).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return df.join(totals_df.select(*group_keys, *totals), list(group_keys))


def sum_over_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``summarise`` to each partition and return the element-wise sum of the resulting arrays.

    Spark sums the arrays in small chunks and collects only the total, so the data sent to the driver is
    bounded by ``shape`` regardless of the size of ``df``.
    """
    size = int(np.prod(shape))
    value_columns = [f"lane_{i}" for i in range(16)]

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.pad(
            summarise(batches).ravel(), (0, -size % len(value_columns))
        ).reshape(-1, len(value_columns))
        nonzero_indices = np.flatnonzero(chunks.any(axis=1))
        yield pa.record_batch(
            [
                nonzero_indices,
                *np.array(chunks[nonzero_indices].T, np.float64, order="C"),
            ],
            ["strip", *value_columns],
        )

    schema = ", ".join(["strip long", *(f"{name} double" for name in value_columns)])
    sums = (
        df.mapInArrow(emit_chunks, schema)
        .groupBy("strip")
        .sum(*value_columns)
        .toArrow()
    )
    total = np.zeros((-(-size // len(value_columns)), len(value_columns)))
    total[sums["strip"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total.ravel()[:size].reshape(shape)
