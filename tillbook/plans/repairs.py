"""Ledger repair jobs: recover interrupted loads, rebuild failed shops and backfill late-arriving sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType

from tillbook.functions.money import money_or_zero, total, sum_or_zero
from tillbook.operators.extracts import Source, extract_ledger_rows, plan_windows
from tillbook.operators.joins import try_broadcast, union_all
from tillbook.operators.ledger import (
    drop_ledger_rows,
    is_confirmed,
    aggregate_lifetime_totals,
    get_unconfirmed_rows,
)
from tillbook.operators.messages import apply_edits
from tillbook.operators.purchases import PURCHASE_KEY, SALE_KEY, find_late_purchases
from tillbook.operators.registry import (
    min_cursor_literal,
    polled_shops,
    filter_by_shop_ids,
    filter_supported_shops,
    synced_shops,
)
from tillbook.plans.landing import create_scratch_landing_zone
from tillbook.plans.registry import edit_registry
from tillbook.plans.store import SHOP_STATE_COLUMNS, ChainStore, make_step_marker
from tillbook.plans.sync import Sync, confirm_load, record_early_reads
from tillbook.rules import (
    CONNECTION_ERROR,
    NO_CORRECTIONS,
    DEFAULT_AS_OF,
    ERROR,
    FULL,
    INCREMENT,
    STANDARD_TIER,
    Corrections,
    TierRule,
)
from tillbook.schemas import (
    COUNT,
    ID,
    LEDGER_SCHEMA,
    MONEY,
    SHOPS_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    make_schema,
    extend,
)
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker, VersionedTable

BACKFILLED_SALES_SCHEMA = make_schema(
    shop_id=ID,
    till_id=ID,
    doc_id=ID,
    card_number=TEXT,
    credited=MONEY,
    last_sync=TIMESTAMP_NTZ,
)
RESETS_SCHEMA = extend(
    SHOPS_SCHEMA, was_reset=BooleanType(), kept_rows=COUNT, kept_amount=MONEY
)

# End of the one-week period of sync reports that follows DEFAULT_AS_OF.
POST_REPORTS_AS_OF = DEFAULT_AS_OF + timedelta(days=7)


def recover_loads(
    store: ChainStore,
    sources: Sequence[Source],
    as_of: datetime,
    corrections: Corrections = NO_CORRECTIONS,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Quarantine ledger rows posted after their shop's cursor and reload those shops' extract windows.

    Returns the removed and loaded row counts and amounts per repaired shop and card. Shops in ``failures``,
    whose sales could not be fetched, are skipped.
    """
    marker = make_step_marker("recover", as_of)
    shops = _exclude_failed_shops(
        synced_shops(polled_shops(store.registry.read())), failures
    )
    staging_table = VersionedTable(store.spark, f"{store.root}/reloaded", LEDGER_SCHEMA)

    def plan_reload_windows() -> DataFrame:
        return plan_windows(
            filter_by_shop_ids(shops, *store.quarantine.last_written_partitions()),
            INCREMENT,
        )

    def write_ledger() -> None:
        store.quarantine.append(
            get_unconfirmed_rows(store.ledger.read(), shops), marker
        )
        affected_shop_ids = store.quarantine.last_written_partitions()
        staging_table.overwrite(
            extract_ledger_rows(sources, plan_reload_windows(), as_of, corrections)
        )
        record_early_reads(
            store, sources, plan_reload_windows(), as_of, corrections, marker
        )
        retained_rows = drop_ledger_rows(
            store.ledger.read(affected_shop_ids), shops, ~is_confirmed()
        )
        store.ledger.replace_partitions(
            retained_rows.unionByName(staging_table.read()),
            marker,
            partitions=affected_shop_ids,
        )

    store.run_step(
        marker,
        write_ledger,
        lambda: confirm_load(
            store, plan_reload_windows(), staging_table.read(), as_of, marker
        ),
    )
    return _summarize_ledger_sets(
        removed=store.quarantine.last_written(), loaded=staging_table.read()
    )


def _summarize_ledger_sets(**ledger_sets: DataFrame) -> DataFrame:
    """Return the row count and total amount of each named set of ledger rows, per shop and card."""
    agg_exprs = []
    for label in ledger_sets:
        has_label = col("side") == label
        agg_exprs.append(count_if(has_label).alias(f"{label}_rows"))
        agg_exprs.append(
            sum_or_zero(when(has_label, col("amount"))).alias(f"{label}_amount")
        )
    labeled_rows = union_all(
        df.withColumn("side", lit(label)) for label, df in ledger_sets.items()
    )
    return labeled_rows.groupBy("shop_id", "card_number").agg(*agg_exprs)


def rebuild_failed_shops(
    store: ChainStore,
    sources: Sequence[Source],
    as_of: datetime,
    corrections: Corrections = NO_CORRECTIONS,
    failures: DataFrame | None = None,
) -> None:
    """Replace the ledger rows of shops in an error state with a full extract.

    A shop whose extract is empty keeps its rows, since its database may simply have been wiped. Shops
    in ``failures``, whose sales could not be fetched, are skipped.
    """
    marker = make_step_marker("rebuild", as_of)
    windows = plan_windows(
        _exclude_failed_shops(failed_shops(store.registry.read()), failures), FULL
    )

    def write_ledger() -> None:
        extract_args = sources, windows, as_of, corrections
        store.ledger.replace_partitions(
            extract_ledger_rows(*extract_args),
            marker,
            (),
            lambda: record_early_reads(store, *extract_args, marker),
        )

    store.run_step(
        marker,
        write_ledger,
        lambda: confirm_load(
            store, windows, store.ledger.last_written(), as_of, marker
        ),
    )


def failed_shops(shops: DataFrame) -> DataFrame:
    return filter_supported_shops(shops).filter(
        col("status").isin(ERROR, CONNECTION_ERROR)
    )


def _exclude_failed_shops(shops: DataFrame, failures: DataFrame | None) -> DataFrame:
    return shops if failures is None else shops.join(failures, "shop_id", "left_anti")


def backfill_late_spend(
    store: ChainStore, sources: Sequence[Source], before_bootstrap: bool = False
) -> DataFrame:
    """Post the spend of late-arriving sales that their shop's cursor skipped, and return the new ledger rows.

    Run this before each sync: once the cursor also passes a sale's arrival time, the sale is no longer detected
    as late. Sales are written to a journal before they are posted, which prevents duplicate postings and lets
    the next run finish an interrupted one. Sales that a load has already extracted are skipped, as are shops
    that have not been bootstrapped yet, unless ``before_bootstrap`` is set.
    """
    journal = VersionedTable(
        store.spark, f"{store.root}/backfilled_sales", BACKFILLED_SALES_SCHEMA
    )

    def post_journal_batch(batch_marker: ProgressMarker) -> None:
        grouped = journal.last_written().groupBy(
            "shop_id", "card_number", col("last_sync").alias("posted_at")
        )
        store.ledger.append(
            grouped.agg(total("credited").alias("amount")).filter("amount <> 0"),
            batch_marker,
        )

    store.settle()
    previous_version = journal.version()
    if previous_version.mark:
        post_journal_batch(previous_version.mark)
    marker = ProgressMarker("backfill", previous_version.number + 1)
    shops = store.registry.read().filter(
        lit(before_bootstrap) | isnotnull("last_total_sync")
    )
    already_loaded = store.early_reads.read().filter(
        col("arrived_at") > min_cursor_literal(shops)
    )
    missed_purchases = find_late_purchases(sources, shops).join(
        already_loaded, SALE_KEY, "left_anti"
    )
    journal.append(
        missed_purchases.join(journal.read(), PURCHASE_KEY, "left_anti"), marker
    )
    post_journal_batch(marker)
    return store.ledger.last_written()


def repair_chain(
    store: ChainStore,
    sources: Sequence[Source],
    as_of: datetime,
    corrections: Corrections = NO_CORRECTIONS,
    failures: DataFrame | None = None,
) -> None:
    """Backfill late sales, recover interrupted loads, rebuild failed shops, sync, then backfill again.

    ``failures`` lists the shops that could not be read, as in ``Sync.run``. Rerunning leaves all totals unchanged.
    """
    backfill_late_spend(store, sources)
    recover_loads(store, sources, as_of, corrections, failures)
    rebuild_failed_shops(store, sources, as_of, corrections, failures)
    Sync(store, sources, as_of, corrections).run(failures)
    backfill_late_spend(store, sources)


def reload_reset_shops(
    store: ChainStore, sources: Sequence[Source], reports: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply the edits in ``reports`` and bootstrap the polled shops that they reset to never synced.

    Those shops' existing rows are retained, so their spend may be double-counted. Returns each shop's state
    with the retained and loaded row counts and amounts. Idempotent for a given ``as_of``.
    """
    marker = ProgressMarker("reset", as_of.isoformat(timespec="microseconds"))
    resets_table = VersionedTable(store.spark, f"{store.root}/resets", RESETS_SCHEMA)
    if not resets_table.reached(marker):
        store.settle()
        edited_shops = apply_edits(
            store.registry.read().withColumn(
                "was_synced", isnotnull("last_total_sync")
            ),
            reports,
        )
        flagged_shops = edited_shops.withColumn(
            "was_reset", col("was_synced") & isnull("last_total_sync")
        )
        resets_table.overwrite(
            _add_ledger_totals(flagged_shops, store.ledger.read(), "kept"), marker
        )
    edit_registry(store, reports, marker)
    reset_shop_ids = [
        row.shop_id
        for row in polled_shops(resets_table.read()).filter("was_reset").collect()
    ]
    Sync(store, sources, as_of, shop_ids=reset_shop_ids).bootstrap()

    shops = (
        resets_table.read()
        .drop(*SHOP_STATE_COLUMNS[1:])
        .join(store.registry.read().select(*SHOP_STATE_COLUMNS), "shop_id")
    )
    summary = shops.select(
        "shop_id", "was_reset", *SHOP_STATE_COLUMNS[1:], "kept_rows", "kept_amount"
    )
    return _add_ledger_totals(
        summary,
        filter_by_shop_ids(store.ledger.last_written(), *reset_shop_ids),
        "loaded",
    )


def _add_ledger_totals(shops: DataFrame, ledger: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_rows`` and ``<prefix>_amount``: each shop's row count and total amount in ``ledger``."""
    shop_totals = ledger.groupBy("shop_id").agg(
        count("*").alias(f"{prefix}_rows"), total("amount").alias(f"{prefix}_amount")
    )
    return shops.join(shop_totals, "shop_id", "left").fillna({f"{prefix}_rows": 0})


def flag_newly_qualifying_cards(
    corrections: DataFrame, ledger: DataFrame, rule: TierRule = STANDARD_TIER
) -> DataFrame:
    """Add ``tips_card``: whether the card qualifies with all its corrections, but not on ``ledger`` alone.

    Only the corrected cards are aggregated, unless there are too many to broadcast.
    """
    corrected_card_hashes = try_broadcast(
        corrections.select(xxhash64("card_number").alias("_card")).distinct()
    )
    if corrected_card_hashes is not None:
        ledger = ledger.join(
            corrected_card_hashes, xxhash64("card_number") == col("_card"), "left_semi"
        )
    total_before = money_or_zero("total")
    total_after = total_before + F.sum("amount").over(Window.partitionBy("card_number"))
    newly_qualifies = rule.passed_by(total_after) & ~rule.passed_by(total_before)
    with_totals = corrections.join(
        aggregate_lifetime_totals(ledger), "card_number", "left"
    )
    return with_totals.select(*LEDGER_SCHEMA.names, newly_qualifies.alias("tips_card"))


def interrupted_load_recovery(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recover shops whose last load was interrupted. Returns the removed and loaded totals per shop and card."""
    chain = ChainTables(spark, data_dir)
    sources = chain.sources
    return recover_loads(
        ChainStore.scratch(spark, ledger=chain.ledger, shops=chain.shops),
        sources,
        as_of,
    )


def failed_shop_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild failed shops from their full history without double-counting. Returns the ledger."""
    chain = ChainTables(spark, data_dir)
    sources = chain.sources
    store = ChainStore.scratch(spark, ledger=chain.ledger, shops=chain.shops)
    rebuild_failed_shops(store, sources, as_of)
    return store.ledger.read()


def late_spend_backfill(
    spark: SparkSession, data_dir: str, rule: TierRule = STANDARD_TIER
) -> DataFrame:
    """Backfill the spend that the cursors skipped. Returns the corrections, flagging newly qualifying cards."""
    chain = ChainTables(spark, data_dir)
    sources = chain.sources
    store = ChainStore.scratch(spark, ledger=chain.ledger, shops=chain.shops)
    return flag_newly_qualifying_cards(
        backfill_late_spend(store, sources, before_bootstrap=True), chain.ledger, rule
    )


def chain_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest sales into a landing zone, then sync from it with all repairs. Returns the balances and shop states."""
    chain = ChainTables(spark, data_dir)
    sources = create_scratch_landing_zone(chain).sources
    store = ChainStore.scratch(spark, ledger=chain.ledger, shops=chain.shops)
    repair_chain(store, sources, as_of)
    return store.balances_with_state()


def shop_reset_reload(
    spark: SparkSession, data_dir: str, as_of: datetime = POST_REPORTS_AS_OF
) -> DataFrame:
    """Reload shops that operators reset to never synced. Returns the existing and newly loaded spend per shop."""
    chain = ChainTables(spark, data_dir)
    sources, reports = chain.sources, chain.reports
    store = ChainStore.scratch(spark, ledger=chain.ledger, shops=chain.shops)
    return reload_reset_shops(store, sources, reports, as_of)
