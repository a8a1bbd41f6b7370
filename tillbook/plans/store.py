"""The chain's persistent state, and the commit protocol that keeps the ledger and cursors consistent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillbook.functions.money import total
from tillbook.operators.joins import join_shops
from tillbook.operators.registry import CURSOR_COLUMNS, filter_by_shop_ids
from tillbook.schemas import (
    COUNT,
    ID,
    LEDGER_SCHEMA,
    SHOPS_SCHEMA,
    TEXT,
    TIERS_SCHEMA,
    TIMESTAMP_NTZ,
    make_schema,
)
from tillbook.session import new_scratch_path, run_concurrently
from tillbook.sources.versioned import (
    UpsertTable,
    ProgressMarker,
    ShopPartitionedTable,
    VersionedTable,
    get_write_settings,
)

SHOP_STATE_COLUMNS = ["shop_id", "status", *CURSOR_COLUMNS]
SYNC_LOG_SCHEMA = make_schema(
    as_of=TIMESTAMP_NTZ, shop_id=ID, phase=TEXT, outcome=TEXT, row_count=COUNT
)
FAILURE_LOG_SCHEMA = make_schema(
    as_of=TIMESTAMP_NTZ, shop_id=ID, outcome=TEXT, message=TEXT
)
EARLY_READS_SCHEMA = make_schema(
    shop_id=ID, till_id=ID, doc_id=ID, arrived_at=TIMESTAMP_NTZ
)

_STEP_PREFIX = "step:"


def make_step_marker(name: str, as_of: datetime) -> ProgressMarker:
    """Build the progress marker for a step. The step is committed only once the registry records the marker."""
    return ProgressMarker(_STEP_PREFIX + name, as_of.isoformat(timespec="microseconds"))


class ChainStore:
    """The ledger, registry and tier tables and their audit logs, stored under one ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = ShopPartitionedTable(spark, f"{self.root}/ledger", LEDGER_SCHEMA)
        self.registry = VersionedTable(spark, f"{self.root}/registry", SHOPS_SCHEMA)
        self.tiers = UpsertTable(
            spark, f"{self.root}/tiers", TIERS_SCHEMA, key=["card_number"]
        )
        self.sync_log = VersionedTable(spark, f"{self.root}/sync_log", SYNC_LOG_SCHEMA)
        self.failure_log = VersionedTable(
            spark, f"{self.root}/failure_log", FAILURE_LOG_SCHEMA
        )
        self.quarantine = ShopPartitionedTable(
            spark, f"{self.root}/quarantine", LEDGER_SCHEMA
        )
        self.early_reads = VersionedTable(
            spark, f"{self.root}/early_reads", EARLY_READS_SCHEMA
        )

    @property
    def tables(self) -> list[VersionedTable]:
        logs = [self.sync_log, self.failure_log, self.quarantine, self.early_reads]
        return [self.ledger, self.registry, self.tiers, *logs]

    @classmethod
    def scratch(cls, spark: SparkSession, **tables: DataFrame | None) -> ChainStore:
        """Create a store in the session's shared scratch directory, seeded with the given tables."""
        return cls(spark, new_scratch_path(spark, "store")).seed(**tables)

    def seed(
        self,
        ledger: DataFrame | None = None,
        shops: DataFrame | None = None,
        tiers: DataFrame | None = None,
    ) -> ChainStore:
        """Write the initial version of each given table that does not exist yet."""
        seed_data = [(self.ledger, ledger), (self.registry, shops), (self.tiers, tiers)]
        pending_writes = {
            table: df
            for table, df in seed_data
            if df is not None and not table.exists()
        }
        settings = get_write_settings(*pending_writes.values())
        run_concurrently(
            self.spark,
            lambda table: table.overwrite(pending_writes[table]),
            pending_writes,
            settings=settings,
        )
        return self

    def run_step(
        self,
        marker: ProgressMarker,
        write_ledger: Callable[[], None],
        build_registry: Callable[[], DataFrame],
    ) -> None:
        """Write the ledger and then the registry, exactly once per ``marker``.

        If an earlier attempt was interrupted between the two writes, its ledger rows are kept and only the
        registry is written. ``build_registry`` must therefore derive its result from persisted state.
        """
        if self.registry.reached(marker):
            return
        if self.ledger.version().mark != marker:
            self.settle(resuming=marker)
            write_ledger()
        self.registry.overwrite(build_registry(), marker)

    def settle(self, resuming: ProgressMarker | None = None) -> None:
        """Roll back the writes of any step that never committed its cursors, except the ``resuming`` step.

        The next load reads the same window again, so uncommitted rows left in place would be double-counted.
        """
        for table in (
            self.sync_log,
            self.ledger,
            self.early_reads,
            self.quarantine,
            self.failure_log,
        ):
            marker = table.version().mark
            if (
                marker
                and marker != resuming
                and marker.job.startswith(_STEP_PREFIX)
                and not self.registry.reached(marker)
            ):
                table.undo()

    def ledger_with_state(self, shop_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ledger rows with their shop's status and cursors, plus a null-padded row per shop with no rows."""
        ledger = self.ledger.read(shop_ids)
        shops = self.registry.read().select(*SHOP_STATE_COLUMNS)
        if shop_ids is not None:
            shops = filter_by_shop_ids(shops, *shop_ids)
        shops_without_rows = shops.join(
            ledger.select("shop_id").distinct(), "shop_id", "left_anti"
        )
        joined = join_shops(ledger, shops, "left" if shop_ids is None else "inner")
        return joined.unionByName(shops_without_rows, allowMissingColumns=True).select(
            *LEDGER_SCHEMA.names, "status", *CURSOR_COLUMNS
        )

    def balances_with_state(self) -> DataFrame:
        """Return the ledger row count and total amount per shop and card, with the shop's status and cursors."""
        grouped = self.ledger.read().groupBy("shop_id", "card_number")
        balances = grouped.agg(
            count("*").alias("ledger_rows"), total("amount").alias("amount")
        )
        return join_shops(
            balances, self.registry.read().select(*SHOP_STATE_COLUMNS), "left"
        )
