"""The command line. It ends with status 0 on success, 1 if a job fails and 2 for bad arguments."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillbook import catalog
from tillbook.functions.clock import wall_clock
from tillbook.operators.extracts import Source
from tillbook.operators.joins import union_all
from tillbook.operators.registry import (
    advance_both_cursors,
    clear_cursors,
    polled_shops,
)
from tillbook.plans.central import CentralDatabase, import_quarantine, update_central
from tillbook.plans.databases import export_balances, pull_shops, sync_from_servers
from tillbook.plans.landing import LandingZone
from tillbook.plans.ledger import merge_stored_deltas
from tillbook.plans.purchases import card_purchases
from tillbook.plans.repairs import (
    backfill_late_spend,
    failed_shops,
    rebuild_failed_shops,
    recover_loads,
    repair_chain,
)
from tillbook.plans.store import SHOP_STATE_COLUMNS, ChainStore
from tillbook.plans.sync import Sync, run_polling_cycles
from tillbook.plans.tiers import promote
from tillbook.rules import STANDARD_TIER, Corrections, TierRule
from tillbook.schemas import CHEQUE_TABLE_SCHEMAS, RECEIPT_TABLE_SCHEMAS
from tillbook.session import build_session, create_local_dataframe
from tillbook.sources.database import Database, overwrite_table
from tillbook.sources.paths import Folder
from tillbook.sources.servers import ShopServers
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import unused_paths
from tillbook.streaming.ingest import ChainStream
from tillbook.streaming.runner import read_stream
from tillbook.streaming.sales import union_closed_sales

_CHECKPOINT = "checkpoint"

_log = logging.getLogger("tillbook")


def _print_rows(rows: DataFrame) -> None:
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*["" if value is None else value for value in row], sep="\t")


def _print_steps(store: ChainStore, times: Sequence[datetime]) -> None:
    steps = union_all([store.sync_log.read(), store.failure_log.read().drop("message")])
    _print_rows(
        steps.filter(col("as_of").isin(*map(wall_clock, times))).orderBy(
            "as_of", "shop_id", desc("phase")
        )
    )


def _open_input_and_store(
    spark: SparkSession, args: Namespace
) -> tuple[ChainTables, ChainStore]:
    """The checked input, and the store, which takes from the input whichever central tables it lacks."""
    chain = ChainTables(spark, args.input)
    store = ChainStore(spark, args.store)
    chain.check(*RECEIPT_TABLE_SCHEMAS, *CHEQUE_TABLE_SCHEMAS)
    if Folder(spark, store.root).exists(_CHECKPOINT):
        raise ValueError(
            f"a stream feeds {store.root}; loading it by cursor would count sales twice"
        )
    stored = {"ledger": store.ledger, "shops": store.registry, "tiers": store.tiers}
    return chain, store.seed(
        **{
            name: getattr(chain, name)
            for name, table in stored.items()
            if not table.exists()
        }
    )


def _open_existing_store(spark: SparkSession, args: Namespace) -> ChainStore:
    store = ChainStore(spark, args.store)
    if not (store.registry.exists() or store.ledger.exists()):
        raise FileNotFoundError(f"there is no store at {args.store}")
    return store


def _load_till_sources(
    spark: SparkSession,
    args: Namespace,
    wanted: Callable[[DataFrame], DataFrame] = polled_shops,
) -> tuple[ChainStore, list[Source], DataFrame | None]:
    """The store, the till tables from where the arguments say, and the failures of shops that were asked for theirs.

    Of the shops' own servers, only those of the ``wanted`` shops are read.
    """
    if args.input:
        chain, store = _open_input_and_store(spark, args)
        return store, chain.sources, None
    store = _open_existing_store(spark, args)
    if args.zone:
        return store, LandingZone(spark, args.zone).sources, None
    shops = wanted(store.registry.read())
    # A failed shop is rebuilt from its whole history, like one that was never synced.
    failed = [shop.shop_id for shop in failed_shops(shops).collect()]
    pulled = pull_shops(clear_cursors(shops, *failed), ShopServers(spark))
    return store, pulled.sources, pulled.failures


def _sync_store(
    spark: SparkSession, args: Namespace, store: ChainStore, sources: Sequence[Source]
) -> None:
    job = Sync(store, sources, args.as_of, args.corrections, args.shops)
    if args.from_shops:
        sync_from_servers(job, ShopServers(spark), args.sums_only)
    else:
        job.run()
    promote(store, args.as_of, args.rule)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the due shops into the ledger, then refresh the tiers."""
    store, sources = (
        (_open_existing_store(spark, args), [])
        if args.from_shops
        else _load_till_sources(spark, args)[:2]
    )
    _sync_store(spark, args, store, sources)
    _print_steps(store, [args.as_of])


def sync_central(spark: SparkSession, args: Namespace) -> None:
    """Sync and promote on the state in the central database, and write the changes back into its tables."""
    central = CentralDatabase(
        spark, Database.of_session(spark, args.url), text_fractions=True
    )
    if args.from_shops:
        sources = []
    else:
        sources = (
            ChainTables(spark, args.input)
            if args.input
            else LandingZone(spark, args.zone)
        ).sources
    store = update_central(
        central,
        args.store,
        args.as_of,
        lambda copy: _sync_store(spark, args, copy, sources),
    )
    _print_steps(store, [args.as_of])


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Sync and promote at each of several times, skipping those that are done."""
    store, sources, _ = _load_till_sources(spark, args)
    run_polling_cycles(store, sources, args.at, args.rule, args.corrections)
    _print_steps(store, args.at)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Post sales and promote cards as files of footers and cheque headers appear in the input."""
    chain = ChainTables(spark, args.input)
    store = ChainStore(spark, args.store)
    chain.check("shops", *RECEIPT_TABLE_SCHEMAS, *CHEQUE_TABLE_SCHEMAS)
    if store.registry.exists():
        raise ValueError(
            f"{store.root} is loaded by cursor; a stream would count its sales again"
        )
    sale_tables = ("receipt_footers", "cheque_headers")
    sales = union_closed_sales(
        *[
            read_stream(spark, name, chain.stream_path(name), args.batch_bytes)
            for name in sale_tables
        ]
    )
    job = ChainStream(
        store,
        lambda: ChainTables(spark, args.input),
        args.rule,
        args.compact_every,
        args.retries,
    )
    job.start(sales, f"{store.root}/{_CHECKPOINT}", args.every).awaitTermination()
    job.compact()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the ledger rows of the shops that are due for it."""
    Sync(
        _open_existing_store(spark, args), [], args.as_of, args.corrections, args.shops
    ).compact()


def merge_deltas(spark: SparkSession, args: Namespace) -> None:
    """Fold the delta rows of all active shops."""
    merge_stored_deltas(_open_existing_store(spark, args), args.as_of)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the rows of loads that broke off, and load those windows again."""
    store, sources, failures = _load_till_sources(spark, args)
    recover_loads(store, sources, args.as_of, args.corrections, failures)
    _print_steps(store, [args.as_of])


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace the ledger rows of failed shops by a full extract."""
    store, sources, failures = _load_till_sources(spark, args, failed_shops)
    rebuild_failed_shops(store, sources, args.as_of, args.corrections, failures)
    _print_steps(store, [args.as_of])


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Post the sales that arrived behind their shop's cursor."""
    store, sources, _ = _load_till_sources(spark, args)
    print(f"posted {backfill_late_spend(store, sources).count()} corrections")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill, recover, rebuild, sync and backfill again, then refresh the tiers."""
    store, sources, failures = _load_till_sources(spark, args)
    repair_chain(store, sources, args.as_of, args.corrections, failures)
    promote(store, args.as_of, args.rule)
    _print_steps(store, [args.as_of])


def edit_shops(spark: SparkSession, args: Namespace) -> None:
    """Set the status or the cursors of shops, for instance status 0 to stop polling them."""
    store = _open_existing_store(spark, args)
    store.settle()
    edits = [
        (shop_id, args.status, args.last_sync, args.last_total_sync)
        for shop_id in set(args.shop_ids)
    ]
    shops = (
        clear_cursors(store.registry.read(), *args.shop_ids)
        if args.never_synced
        else store.registry.read()
    )
    store.registry.overwrite(
        advance_both_cursors(
            shops,
            create_local_dataframe(
                spark, edits, shops.select(*SHOP_STATE_COLUMNS).schema
            ),
        )
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy the till tables into a landing zone, from the input or else from the shops' own servers."""
    zone = LandingZone(spark, args.zone)
    if args.input:
        chain, store = _open_input_and_store(spark, args)
        zone.land(
            {
                name: chain.read(name)
                for name in (*RECEIPT_TABLE_SCHEMAS, *CHEQUE_TABLE_SCHEMAS)
            },
            store.registry.read(),
        )
    else:
        shops = _open_existing_store(spark, args).registry.read()
        pulled = pull_shops(polled_shops(shops), ShopServers(spark), whole_history=True)
        zone.land(pulled.tables, shops, pulled.shop_ids)
        _print_rows(pulled.failures.select("shop_id", "outcome"))


def import_central(spark: SparkSession, args: Namespace) -> None:
    """Make the registry, ledger and tiers of a store those in the chain's central database."""
    store = ChainStore(spark, args.store)
    CentralDatabase(spark, Database.of_session(spark, args.url)).import_into(store)
    for name in ("registry", "ledger"):
        print(
            f"set aside {import_quarantine(store, name).read().count()} rows of the {name}"
        )


def store_purchases(spark: SparkSession, args: Namespace) -> None:
    """Store the purchases, for the named queries to read where spark.tillbook.purchases names the folder."""
    card_purchases(spark, args.input, args.folder)


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish the balances per shop and card, and the tiers, to a database."""
    store = _open_existing_store(spark, args)
    database = Database.of_session(spark, args.url)
    export_balances(store.ledger.read(), database, args.balances_table)
    overwrite_table(store.tiers.read(), database, args.tiers_table)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write registry, ledger and tiers as plain Parquet tables, which named queries and other tools can read."""
    store = _open_existing_store(spark, args)
    for name, table in {
        "shops": store.registry,
        "card_ledger": store.ledger,
        "card_tiers": store.tiers,
    }.items():
        table.read().write.parquet(ChainTables(spark, args.folder).path(name))


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the files of superseded versions, which may be deleted while no job runs."""
    for path in unused_paths(spark, _open_existing_store(spark, args).root):
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and write its result as Parquet or show its first rows."""
    result = catalog.discover_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _wall_clock_time(text: str) -> datetime:
    try:
        moment = datetime.fromisoformat(text)
    except ValueError as fault:
        raise ArgumentTypeError(str(fault)) from fault
    if moment.tzinfo:
        raise ArgumentTypeError("give the shops' wall-clock time, without a zone")
    return moment


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as fault:
        raise ArgumentTypeError(f"{text!r} is not a number") from fault


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


_OPTIONS = {
    "--store": {
        "required": True,
        "help": "folder of the stored ledger, registry and tiers",
    },
    "--input": {"required": True, "help": "folder of the input tables"},
    "--as-of": {
        "required": True,
        "type": _wall_clock_time,
        "help": "the time to treat as now",
    },
    "--at": {
        "required": True,
        "type": _wall_clock_time,
        "nargs": "+",
        "help": "the times of the cycles, rising",
    },
    "--shops": {
        "type": int,
        "nargs": "+",
        "help": "only these shops, whatever their status",
    },
    "--threshold": {
        "type": _amount,
        "default": STANDARD_TIER.threshold,
        "help": "the total that a card must exceed",
    },
    "--percent": {
        "type": int,
        "default": STANDARD_TIER.percent,
        "help": "the discount that it then earns",
    },
    "--dedupe-links": {
        "action": "store_true",
        "help": "count a receipt or line once per card",
    },
    "--half-open": {
        "action": "store_true",
        "help": "don't read the start of a window again",
    },
    "--exact-cheques": {
        "action": "store_true",
        "help": "keep the fractions of cheque increments",
    },
    "--keep-cursor": {
        "action": "store_true",
        "help": "don't skip two seconds at compaction",
    },
    "--every": {
        "help": "an interval such as '10 minutes'; without it, stop when the input is used up"
    },
    "--compact-every": {
        "type": _positive,
        "default": ChainStream.compact_every,
        "help": "batches between compactions",
    },
    "--retries": {
        "type": _positive,
        "default": ChainStream.retries,
        "help": "batches that a sale waits for its rows",
    },
    "--sums-only": {
        "action": "store_true",
        "help": "with --from-shops, have each server send only its sums per card",
    },
    "--never-synced": {
        "action": "store_true",
        "help": "clear both cursors; the shop's old ledger rows stay",
    },
    "--batch-bytes": {"type": _positive, "help": "the most input per layout and batch"},
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--balances-table": {"default": "card_balances"},
    "--tiers-table": {"default": "card_tiers"},
    "--zone": {"required": True, "help": "folder of the landing zone"},
    "--output": {"help": "a new folder for the result"},
    "--status": {"type": int},
    "--last-sync": {"type": _wall_clock_time},
    "--last-total-sync": {"type": _wall_clock_time},
    "folder": {"help": "a folder that doesn't hold these tables yet"},
    "shop_ids": {"type": int, "nargs": "+"},
}
_RULE_OPTIONS = ("--threshold", "--percent")
_CORRECTION_OPTIONS = (
    "--dedupe-links",
    "--half-open",
    "--exact-cheques",
    "--keep-cursor",
)
_SYNC_OPTIONS = (
    "--as-of",
    "--shops",
    "--sums-only",
    *_RULE_OPTIONS,
    *_CORRECTION_OPTIONS,
)
_FOLDER_OPTIONS = ("--input", "--zone")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillbook",
        description="Consolidate and analyse a chain's loyalty-card spend.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    def add_origins(
        command: ArgumentParser, *folders: str, servers: bool = True
    ) -> None:
        origin = command.add_mutually_exclusive_group(required=True)
        for option in folders:
            origin.add_argument(option, help=_OPTIONS[option]["help"])
        if servers:
            origin.add_argument(
                "--from-shops",
                action="store_true",
                help="read the servers that the registry names",
            )

    add_origins(add(sync, "--store", *_SYNC_OPTIONS), *_FOLDER_OPTIONS)
    add_origins(add(sync_central, "--store", "--url", *_SYNC_OPTIONS), *_FOLDER_OPTIONS)
    add_origins(add(land, "--store", "--zone"), "--input")
    add_origins(
        add(repair, "--store", "--as-of", *_RULE_OPTIONS, *_CORRECTION_OPTIONS),
        *_FOLDER_OPTIONS,
    )
    add_origins(
        add(recover, "--store", "--as-of", *_CORRECTION_OPTIONS), *_FOLDER_OPTIONS
    )
    add_origins(
        add(rebuild, "--store", "--as-of", *_CORRECTION_OPTIONS), *_FOLDER_OPTIONS
    )
    # These two go by the time at which each sale arrived, which the shops' servers don't keep.
    add_origins(add(backfill, "--store"), *_FOLDER_OPTIONS, servers=False)
    add_origins(
        add(catch_up, "--store", "--at", *_RULE_OPTIONS, *_CORRECTION_OPTIONS),
        *_FOLDER_OPTIONS,
        servers=False,
    )
    add(
        stream,
        "--store",
        "--input",
        "--every",
        "--compact-every",
        "--retries",
        "--batch-bytes",
        *_RULE_OPTIONS,
    )
    add(compact, "--store", "--as-of", "--shops", "--keep-cursor")
    add(merge_deltas, "--store", "--as-of")
    add(
        edit_shops,
        "--store",
        "--status",
        "--last-sync",
        "--last-total-sync",
        "--never-synced",
        "shop_ids",
    )
    add(import_central, "--store", "--url")
    add(store_purchases, "--input", "folder")
    add(export, "--store", "--url", "--balances-table", "--tiers-table")
    add(snapshot, "--store", "folder")
    add(unused, "--store")
    names = add(query).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in catalog.discover_queries().items():
        named = names.add_parser(
            name, help=catalog.summary(function).replace("%", "%%")
        )
        for option in ("--input", "--output"):
            named.add_argument(option, **_OPTIONS[option])
    return parser


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.rule = (
            TierRule(args.threshold, args.percent)
            if "threshold" in args
            else STANDARD_TIER
        )
    except ValueError as fault:
        parser.error(str(fault))
    if "at" in args and args.at != sorted(set(args.at)):
        parser.error("the times after --at must rise")
    args.corrections = Corrections(
        **{fix.name: getattr(args, fix.name, False) for fix in fields(Corrections)}
    )
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except Exception:
        _log.exception("%s failed", args.run.__name__)
        return 1
    return 0
