"""The sync job: bootstrap, incremental load and compaction for every due shop, followed by tier promotion.

Each step processes all shops together as one Spark job. It reads the cursors committed by the
previous step, and takes effect exactly once even if the sync is rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.clock import wall_clock
from tillbook.functions.text import decode
from tillbook.operators.extracts import (
    Source,
    PreAggregatedSource,
    extract_ledger_rows,
    summarize_load,
    plan_windows,
    find_early_read_sales,
)
from tillbook.operators.joins import join_shops, union_all
from tillbook.operators.ledger import compact_ledger
from tillbook.operators.registry import (
    filter_active_shops,
    apply_sync_outcomes,
    add_due_flags,
    set_shop_status,
    filter_by_shop_ids,
    filter_supported_shops,
)
from tillbook.plans.store import ChainStore, make_step_marker
from tillbook.plans.tiers import promote, promotion_mark
from tillbook.rules import (
    COMPACT,
    NO_CORRECTIONS,
    STANDARD_TIER,
    STATUS_BY_OUTCOME,
    Corrections,
    TierRule,
)
from tillbook.sources.versioned import ProgressMarker

# Messages passed to the ``progress`` callback at the two points between writes.
BATCH_APPENDED = "extracted rows are in the ledger; cursors are next"
COMPACTION_WRITTEN = "compacted rows are written; replacing the old ones is next"

_log = logging.getLogger(__name__)


def record_early_reads(
    store: ChainStore,
    sources: Sequence[Source | PreAggregatedSource],
    windows: DataFrame,
    as_of: datetime,
    corrections: Corrections,
    marker: ProgressMarker,
) -> None:
    """Record extracted sales that arrived after ``as_of``, so that a backfill does not post them again."""
    sale_level_sources = [
        source for source in sources if not isinstance(source, PreAggregatedSource)
    ]
    if sale_level_sources:
        early_reads = [
            find_early_read_sales(source, windows, as_of, corrections.half_open)
            for source in sale_level_sources
        ]
        store.early_reads.append(union_all(early_reads), marker)


def confirm_load(
    store: ChainStore,
    windows: DataFrame,
    batch: DataFrame,
    as_of: datetime,
    marker: ProgressMarker,
) -> DataFrame:
    """Log each planned shop's outcome and row count for a written batch, and return the updated registry.

    A shop that yielded no rows keeps its cursors, so that its window is read again on the next run.
    """
    outcome = when(col("row_count") > 0, "ok").otherwise("empty")
    outcomes = summarize_load(batch, windows).withColumns(
        {"outcome": outcome, "as_of": wall_clock(as_of)}
    )
    store.sync_log.append(outcomes, marker)
    return apply_sync_outcomes(
        store.registry.read(), store.sync_log.last_written(), as_of
    )


@dataclass(frozen=True)
class Sync:
    """A single sync of a store as of a given timestamp.

    Attributes:
        store: Holds the ledger and the registry.
        sources: Raw or pre-aggregated till tables, one per source type. Shops of other types are not loaded.
        as_of: The logical run time. The system clock is never read.
        corrections: The optional fixes to apply.
        shop_ids: Sync only these shops, regardless of status. Defaults to all active shops.
        progress: Callback invoked with a message between writes.
    """

    store: ChainStore
    sources: Sequence[Source | PreAggregatedSource]
    as_of: datetime
    corrections: Corrections = NO_CORRECTIONS
    shop_ids: Sequence[int] | None = None
    progress: Callable[[str], None] = _log.info

    def run(self, failures: DataFrame | None = None) -> None:
        """Run the steps that are due for each shop.

        ``failures`` holds one ``(shop_id, outcome, message)`` row for each shop that could not be read.
        Those shops are logged and marked as failed, and keep their cursors and ledger rows.
        """
        if failures is not None:
            self._mark_failures(failures)
        # After a bootstrap, an incremental load is only due if the shop's interval is zero or less. For all
        # other shops the two steps are mutually exclusive, so they can share one scan of the till tables.
        always_due = coalesce(col("sync_every_hours") <= 0, lit(False))
        self._load(
            "load", col("needs_bootstrap") | (col("increment_due") & ~always_due)
        )
        self._load("follow-up", col("increment_due") & always_due)
        self.compact()

    def shops(self) -> DataFrame:
        """Return the selected shops that have not failed, with due flags based on their currently stored cursors."""
        shops = self._invited()
        if self.store.failure_log.reached(self._mark("failures")):
            failures = self.store.failure_log.last_written().filter(
                col("as_of") == wall_clock(self.as_of)
            )
            shops = shops.join(failures, "shop_id", "left_anti")
        return add_due_flags(shops, self.as_of)

    def bootstrap(self) -> None:
        """Load the full history of shops that were never synced, and initialize their cursors."""
        self._load("bootstrap", col("needs_bootstrap"))

    def increment(self) -> None:
        """Load each due shop's spend since its last sync, and advance that cursor."""
        self._load("increment", col("increment_due"))

    def compact(self) -> None:
        """Compact each due shop's ledger rows into one per card. Other shops' partitions are not rewritten."""
        store = self.store
        marker = self._mark("compact")
        cursor_shift = self.corrections.compaction_shift
        due_shops = self.shops().filter("compaction_due")
        if self._is_done("compact") or due_shops.isEmpty():
            return

        def write_ledger() -> None:
            compacted = compact_ledger(
                store.ledger.read(self.shop_ids), due_shops, cursor_shift
            )
            store.ledger.replace_partitions(
                compacted,
                marker,
                before_publish=lambda: self.progress(COMPACTION_WRITTEN),
            )

        def build_registry() -> DataFrame:
            row_counts = summarize_load(
                store.ledger.last_written(), plan_windows(due_shops, COMPACT)
            )
            store.sync_log.append(
                row_counts.withColumns(
                    {"outcome": lit("ok"), "as_of": wall_clock(self.as_of)}
                ),
                marker,
            )
            return apply_sync_outcomes(
                store.registry.read(),
                store.sync_log.last_written(),
                self.as_of,
                cursor_shift,
            )

        store.run_step(marker, write_ledger, build_registry)

    def _load(self, step: str, is_due: Column) -> None:
        store, marker = self.store, self._mark(step)
        has_source = col("source_type").isin(*self._layouts())
        windows = plan_windows(self.shops().filter(has_source & is_due))
        if self._is_done(step) or windows.isEmpty():
            return

        def write_ledger() -> None:
            extract_args = self.sources, windows, self.as_of, self.corrections
            store.ledger.append(
                extract_ledger_rows(*extract_args),
                marker,
                before_publish=lambda: record_early_reads(store, *extract_args, marker),
            )
            self.progress(BATCH_APPENDED)

        store.run_step(
            marker,
            write_ledger,
            lambda: confirm_load(
                store, windows, store.ledger.last_written(), self.as_of, marker
            ),
        )

    def _is_done(self, step: str) -> bool:
        done = self.store.registry.reached(self._mark(step))
        if done:
            _log.warning(
                "skipping the step '%s', which is already done for %s or a later time",
                step,
                self.as_of,
            )
        return done

    def _mark_failures(self, failures: DataFrame) -> None:
        store, marker = self.store, self._mark("failures")
        selected_failures = join_shops(
            failures, self._invited().select("shop_id"), "left_semi"
        )
        log_entries = selected_failures.withColumn("as_of", wall_clock(self.as_of))

        def build_registry() -> DataFrame:
            status = decode(col("outcome"), STATUS_BY_OUTCOME)
            return set_shop_status(
                store.registry.read(),
                store.failure_log.last_written().withColumn("status", status),
            )

        store.run_step(
            marker,
            lambda: store.failure_log.append(log_entries, marker),
            build_registry,
        )

    def _invited(self) -> DataFrame:
        shops = filter_supported_shops(self.store.registry.read())
        return (
            filter_active_shops(shops)
            if self.shop_ids is None
            else filter_by_shop_ids(shops, *self.shop_ids)
        )

    def _layouts(self) -> list[int]:
        return sorted(source.source_type for source in self.sources)

    def _mark(self, step: str) -> ProgressMarker:
        """Build the step's marker. Only a sync with the same shops, source types and corrections can resume it."""
        shop_scope = "all" if self.shop_ids is None else sorted(self.shop_ids)
        enabled_corrections = [
            name for name, enabled in vars(self.corrections).items() if enabled
        ]
        return make_step_marker(
            f"{step} shops={shop_scope} layouts={self._layouts()} corrections={enabled_corrections}",
            self.as_of,
        )


def filter_arrived_by(source: Source, as_of: datetime) -> Source:
    """Filter the source to sales that had arrived by ``as_of``. Sales with a null arrival time are always included."""
    arrived_at = col("arrived_at")
    return source.filter_sales(arrived_at.isNull() | (arrived_at <= wall_clock(as_of)))


def run_polling_cycles(
    store: ChainStore,
    sources: Sequence[Source],
    poll_times: Sequence[datetime],
    rule: TierRule = STANDARD_TIER,
    corrections: Corrections = NO_CORRECTIONS,
    progress: Callable[[str], None] = _log.info,
) -> None:
    """Run a sync and tier promotion at each of ``poll_times``, using only the sales that had arrived by then.

    Completed cycles are detected from the tier table's progress marker, so an interrupted run resumes at
    the first incomplete cycle.
    """
    if any(earlier >= later for earlier, later in pairwise(poll_times)):
        raise ValueError("polling times must rise")
    for as_of in poll_times:
        if not store.tiers.reached(promotion_mark(as_of)):
            source_snapshots = [filter_arrived_by(source, as_of) for source in sources]
            Sync(store, source_snapshots, as_of, corrections, progress=progress).run()
            promote(store, as_of, rule, promotion_mark(as_of))
