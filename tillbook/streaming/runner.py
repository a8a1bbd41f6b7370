"""Helpers for reading file streams and starting streaming queries with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources.paths import Folder
from tillbook.sources.versioned import ProgressMarker

BatchHandler = Callable[[DataFrame, ProgressMarker], None]

# Trigger intervals for the aggregation stage: in availableNow runs and in long-running services, respectively.
_FOLLOW_CLOSELY = "100 milliseconds"
_FOLLOW_AT_LEISURE = "2 seconds"


def read_stream(
    spark: SparkSession, table: str, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the table's declared schema.

    ``max_bytes`` limits the input size of each micro-batch.
    """
    return _read_parquet_stream(spark, TABLE_SCHEMAS[table], path, max_bytes)


def _read_parquet_stream(
    spark: SparkSession, schema: StructType, path: str, max_bytes: int | None = None
) -> DataFrame:
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path).select(*schema.names)


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``10 minutes``), or with ``availableNow`` if unset."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def start_batch_query(
    stream_df: DataFrame, handler: BatchHandler, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its progress marker.

    After a failure, Spark replays the last batch with the same batch ID. Tables that have already
    committed its marker skip the write, and the others apply it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, ProgressMarker(f"stream:{checkpoint_path}", batch_id))

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_path,
        every,
    )


def start_aggregation_query(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stateful aggregation query that calls ``handler`` with the rows updated by each micro-batch."""

    def process_updates(updated_df: DataFrame, marker: ProgressMarker) -> None:
        # Spark commits state as the rows are computed, so the batch must be fully materialized exactly once.
        updated_df.persist()
        try:
            if updated_df.count():
                handler(updated_df, marker)
        finally:
            updated_df.unpersist()

    return start_batch_query(aggregated_df, process_updates, checkpoint_path, every)


@dataclass(frozen=True)
class QueryPair:
    """An upstream query and its synchronized downstream aggregation, awaited and stopped as a single query."""

    leader: StreamingQuery
    follower: StreamingQuery

    def processAllAvailable(self) -> None:
        self.leader.processAllAvailable()

    def awaitTermination(self) -> None:
        try:
            self.leader.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        self.leader.stop()
        self.follower.stop()


@dataclass(frozen=True)
class TwoStageAggregation:
    """A streaming aggregation whose input needs per-batch preprocessing, such as deriving purchases from sales.

    A stream-static join would fully scan the till tables for every micro-batch. Instead, one query transforms
    each batch with batch operators and writes the rows to a staging directory, and a second query aggregates
    them. A batch is committed only after the second query has applied it.

    Attributes:
        schema: Schema of the staged rows.
        prepare: Transforms a micro-batch into the rows to stage.
        aggregate: Aggregates the stream of staged rows, without a watermark.
        apply: Handles the aggregated rows updated by each micro-batch.
    """

    schema: StructType
    prepare: Callable[[DataFrame, ProgressMarker], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame]
    apply: BatchHandler

    def start(
        self, stream_df: DataFrame, checkpoint_path: str, every: str | None
    ) -> QueryPair:
        staging_dir = Folder(stream_df.sparkSession, f"{checkpoint_path}/prepared")
        staging_dir.make("ready")
        aggregated_df = self.aggregate(
            _read_parquet_stream(
                stream_df.sparkSession, self.schema, f"{staging_dir.path}/ready/*"
            )
        )
        trigger_interval = _FOLLOW_AT_LEISURE if every else _FOLLOW_CLOSELY
        aggregation_query = start_aggregation_query(
            aggregated_df,
            self.apply,
            f"{checkpoint_path}/aggregation",
            trigger_interval,
        )

        def stage_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
            if not staging_dir.exists(ready_path := f"ready/{marker.position}"):
                temp_path = f"drafts/{uuid.uuid4().hex}"
                self.prepare(batch_df, marker).to(self.schema).write.parquet(
                    f"{staging_dir.path}/{temp_path}"
                )
                staging_dir.move(temp_path, ready_path)
            # Wait twice: the first call may return after a file listing that started before the rows were staged.
            aggregation_query.processAllAvailable()
            aggregation_query.processAllAvailable()

        return QueryPair(
            start_batch_query(stream_df, stage_batch, checkpoint_path, every),
            aggregation_query,
        )
