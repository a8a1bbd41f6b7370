"""Versioned Parquet tables with atomic commits and idempotent writes.

Spark writes every change to a new directory under ``data``. A small numbered manifest under ``versions``
then lists the directories that make up the table. The change is invisible until that manifest exists, so a
job can safely fail at any point. Files are never overwritten or deleted, and a table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from tillbook.schemas import TEXT, check_schema, extend
from tillbook.session import JOB_SETTINGS, create_local_dataframe, preferring
from tillbook.sizes import estimate_input_bytes
from tillbook.sources.paths import Folder

# Where listing is cheap, the driver lists a few thousand directories faster than Spark can launch a listing job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"
}

Hook = Callable[[], None]


class ProgressMarker(NamedTuple):
    """The position of a recurring job, such as a micro-batch ID or a sync timestamp.

    A marker is committed atomically with its write. A write whose marker the table has
    already reached is skipped, which makes retries idempotent.
    """

    job: str
    position: int | str


@dataclass(frozen=True)
class TableVersion:
    """A manifest: the active ``folders``, those ``written`` by this commit, its ``job``, and every job's position."""

    number: int = 0
    folders: Sequence[str] = ()
    written: Sequence[str] = ()
    job: str | None = None
    marks: Mapping[str, int | str] = field(default_factory=dict)

    @property
    def mark(self) -> ProgressMarker | None:
        return ProgressMarker(self.job, self.marks[self.job]) if self.job else None

    def reached(self, marker: ProgressMarker) -> bool:
        return marker.job in self.marks and self.marks[marker.job] >= marker.position


class VersionedTable:
    """A versioned table stored under ``root``. Reads return no rows until the first write.

    Args:
        partition_by: Partition columns, with one directory per value.
        cluster_by: Clustering columns, whose equal values are co-located in files within each partition.
        sort_by: Additional columns to sort files by, which enables data skipping.
    """

    # An append first compacts the latest writes if the table has more than this many, which keeps reads fast.
    max_writes = 24

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, root)
        self._partition_by = list(partition_by)
        self._group_by = [*partition_by, *cluster_by]
        self._sort_by = [*self._group_by, *sort_by]
        self._last_seen = TableVersion()

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, or the latest by default."""
        if number is None:
            manifests = [
                name
                for name in self.folder.children("versions")
                if name.endswith(".json")
            ]
            number = int(manifests[-1].removesuffix(".json")) if manifests else 0
        cached = self._last_seen
        if number != cached.number:
            cached = (
                TableVersion(
                    **json.loads(self.folder.read_text(_version_file_path(number)))
                )
                if number
                else TableVersion()
            )
            self._last_seen = cached
        return cached

    def exists(self) -> bool:
        return self.version().number > 0

    def reached(self, marker: ProgressMarker) -> bool:
        return self.version().reached(marker)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits don't affect the DataFrame."""
        return self._current(self.version().folders)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._scan(self.version().written).drop("write")

    def append(
        self,
        df: DataFrame,
        marker: ProgressMarker | None = None,
        before_publish: Hook | None = None,
    ) -> None:
        """Append rows. ``before_publish`` is called after they are written but before they are visible to readers."""
        if not (marker and self.reached(marker)):
            self._merge_newest_writes()
        self._change(df, marker, lambda folders, written: folders, before_publish)

    def overwrite(self, df: DataFrame, marker: ProgressMarker | None = None) -> None:
        self._change(df, marker, keep=lambda folders, written: [])

    def undo(self) -> None:
        """Roll back the latest commit, including its progress marker."""
        number = self.version().number
        self._publish(replace(self.version(number - 1), number=number + 1))

    def unused_paths(self) -> list[str]:
        """Return the data directories and manifests that neither the latest nor the previous version needs."""
        latest = self.version()
        previous = self.version(max(latest.number - 1, 0))
        active_write_ids = set(
            map(_parse_write_id, (*latest.folders, *previous.folders))
        )
        unused = [
            f"data/{name}"
            for name in self.folder.children("data")
            if name not in active_write_ids
        ]
        manifests = [f"versions/{name}" for name in self.folder.children("versions")]
        unused += [
            name for name in manifests if name < _version_file_path(previous.number)
        ]
        return [f"{self.folder.path}/{name}" for name in unused]

    def _merge_newest_writes(self) -> None:
        """Compact the latest writes into one, adding each older write while it spans no more commits than they do.

        This size-tiered strategy leaves old, large writes untouched, so each row is rewritten only a few times.
        """
        folders = self.version().folders
        write_ids = sorted(set(map(_parse_write_id, folders)))
        if len(write_ids) <= self.max_writes:
            return
        bounds, start = [
            0,
            *(
                int(write_id[len("write=") :].partition("-")[0])
                for write_id in write_ids
            ),
        ], len(write_ids) - 2
        while (
            start > 0
            and bounds[start] - bounds[start - 1] <= bounds[-1] - bounds[start]
        ):
            start -= 1
        to_compact = [
            folder for folder in folders if _parse_write_id(folder) in write_ids[start:]
        ]
        self._change(
            self._current(to_compact),
            None,
            lambda folders, written: sorted(set(folders) - set(to_compact)),
        )

    def _current(self, folders: Sequence[str]) -> DataFrame:
        """Return the logical table rows stored in the given directories."""
        return self._scan(folders).drop("write")

    def _change(
        self,
        df: DataFrame,
        marker: ProgressMarker | None,
        keep: Callable[[Sequence[str], Sequence[str]], Sequence[str]],
        before_publish: Hook | None = None,
    ) -> None:
        current = self.version()
        if marker and current.reached(marker):
            return
        written = self._write(
            df, f"write={current.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        if before_publish:
            before_publish()
        positions = (
            {**current.marks, marker.job: marker.position} if marker else current.marks
        )
        folders = [*keep(current.folders, written), *written]
        self._publish(
            TableVersion(
                current.number + 1, folders, written, marker and marker.job, positions
            )
        )

    def _write(self, df: DataFrame, write_id: str) -> list[str]:
        """Write the rows to a new directory and return the relative paths to record in the manifest."""
        check_schema(df.schema, self.schema, self.folder.path)
        df = df.select(*self.schema.names)
        settings = JOB_SETTINGS
        if self._group_by:
            # Unlike repartition, rebalance splits a skewed key across as many tasks as it needs.
            settings = {**settings, **get_write_settings(df)}
            df = df.hint("rebalance", *self._group_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        with preferring(df.sparkSession, settings):
            df.write.partitionBy(*self._partition_by).parquet(
                f"{self.folder.path}/data/{write_id}"
            )
        return [write_id]

    def _publish(self, version: TableVersion) -> None:
        self.folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the directories in a single scan, adding a ``write`` column that increases with each commit."""
        schema = extend(self.schema, write=TEXT)
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        base_path = f"{self.folder.path}/data"
        with preferring(
            self.spark, {} if self.folder.is_object_store else _DRIVER_LISTING_SETTINGS
        ):
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            return reader.parquet(
                *[f"{base_path}/{folder}" for folder in folders]
            ).select(*schema.names)


class PartitionedTable(VersionedTable):
    """A table whose first partition column is an integer. Its partitions can be read or replaced individually."""

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned before file listing."""
        if partitions is None:
            return super().read()
        selected = set(partitions)
        return self._current(
            [
                folder
                for folder in self.version().folders
                if _parse_partition_value(folder) in selected
            ]
        )

    def partitions(self) -> list[int]:
        return sorted(set(map(_parse_partition_value, self.version().folders)))

    def last_written_partitions(self) -> list[int]:
        """Return the partitions that the latest commit wrote rows to."""
        return sorted(map(_parse_partition_value, self.version().written))

    def replace_partitions(
        self,
        df: DataFrame,
        marker: ProgressMarker | None = None,
        partitions: Collection[int] = (),
        before_publish: Hook | None = None,
    ) -> None:
        """Atomically overwrite every partition that is present in ``df`` or listed in ``partitions``.

        ``before_publish`` is called after the new rows are written, while readers still see the old ones.
        """

        def get_retained_folders(
            folders: Sequence[str], written: Sequence[str]
        ) -> list[str]:
            replaced = {*partitions, *map(_parse_partition_value, written)}
            return [
                folder
                for folder in folders
                if _parse_partition_value(folder) not in replaced
            ]

        self._change(df, marker, get_retained_folders, before_publish)

    def _write(self, df: DataFrame, write_id: str) -> list[str]:
        super()._write(df, write_id)
        prefix = f"{self._partition_by[0]}="
        return [
            f"{write_id}/{child}"
            for child in self.folder.children(f"data/{write_id}")
            if child.startswith(prefix)
        ]


class ShopPartitionedTable(PartitionedTable):
    """A table partitioned by ``shop_id``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark, root, schema, partition_by=["shop_id", *split_by], sort_by=sort_by
        )


class UpsertTable(VersionedTable):
    """A merge-on-read table: upserts write only the changed keys, and reads return the latest rows for each key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str]
    ) -> None:
        super().__init__(spark, root, schema)
        self.key = list(key)

    def upsert(self, df: DataFrame, marker: ProgressMarker | None = None) -> None:
        """Replace all rows for the keys present in ``df``."""
        self.append(df, marker)

    def _current(self, folders: Sequence[str]) -> DataFrame:
        df = self._scan(folders)
        if len(folders) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("write"))
            )
            df = df.withColumn("age", recency_rank).filter("age = 1")
        return df.select(*self.schema.names)


def unused_paths(spark: SparkSession, root: str) -> list[str]:
    """Return the unused paths of all versioned tables under ``root``."""
    tables = [
        VersionedTable(spark, f"{root}/{name}", StructType())
        for name in Folder(spark, root).children("")
    ]
    return [path for table in tables if table.exists() for path in table.unused_paths()]


def get_write_settings(*dfs: DataFrame) -> dict[str, str]:
    """Return settings that size write tasks to about one core's share of the largest input, within file size limits.

    The setting is session-wide, so tables that are written concurrently must share a single value.
    """
    target_sizes = [
        2 * estimate_input_bytes(df) // df.sparkSession.sparkContext.defaultParallelism
        for df in dfs
    ]
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max([2**17, *target_sizes]), 2**27)
        )
    }


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
