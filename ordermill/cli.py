"""Load order emails into a sales warehouse and run reports on it."""

import argparse
import importlib
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.load import load_staged, process_and_load
from ordermill.plans.process import process_orders
from ordermill.plans.takeover import compute_import_control_totals, import_history
from ordermill.rules import DEFAULT_RULES, Month, Rules
from ordermill.schemas import TABLES
from ordermill.session import build_session
from ordermill.sources.archive import pack_archive, read_archive
from ordermill.sources.csv_files import read_csv, write_csv
from ordermill.sources.database import Database
from ordermill.sources.documents import DocumentReader, json_reader, pdf_reader
from ordermill.sources.folder import SourceFolder
from ordermill.sources.masters import NO_MASTERS, Masters, read_master_keys
from ordermill.sources.tables import read_table
from ordermill.sources.watcher import MailWatcher
from ordermill.streaming.late_orders import read_pending_mails, recover_late_orders
from ordermill.streaming.orders import process_order_stream
from ordermill.warehouse.changes import Change
from ordermill.warehouse.dealers import (
    backfill_dealer_provinces,
    merge_duplicate_dealers,
)
from ordermill.warehouse.facts import (
    rebuild_facts,
    refresh_fact_months,
    find_stale_fact_months,
)
from ordermill.warehouse.loads import LoadJournal
from ordermill.warehouse.maintenance import compact_order_lines, recompute_order_totals
from ordermill.warehouse.products import activate_products
from ordermill.warehouse.store import DatabaseWarehouse, Warehouse
from ordermill.warehouse.withdrawal import withdraw_load

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "sources",
    "extraction",
    "quality",
    "warehouse",
    "plans",
    "audits",
    "matching",
    "reports",
    "models",
)
_CORRECTIONS = {
    "order-totals": recompute_order_totals,
    "duplicate-dealers": merge_duplicate_dealers,
    "dealer-provinces": backfill_dealer_provinces,
}
_POLL_INTERVAL_SECONDS = 60
_JDBC_URL_ENV_VAR = "ORDERMILL_JDBC_URL"
_RULE_OPTIONS = ("seller_name", "seller_tax_code", "mail_folder", "sidecar_folder")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "load", False) and not args.warehouse:
        parser.error("--load needs --warehouse")
    if getattr(args, "patience", None) is not None and not args.await_sidecars:
        parser.error("--patience-days needs --await-sidecars")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    needs_spark = args.run is not _list_queries
    spark = (
        (SparkSession.getActiveSession() or build_session()) if needs_spark else None
    )
    try:
        args.run(spark, args)
    except (FileExistsError, FileNotFoundError, ModuleNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in the packages' ``queries`` modules, keyed by name."""
    modules = (
        importlib.import_module(f"ordermill.{name}.queries") for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process a folder of emails into CSV outputs and, with --load, into the warehouse."""
    options = {
        "limit": args.limit,
        "reader": _get_document_reader(args),
        "rules": _build_rules(args),
    }
    source = read_archive(spark, args.source) if args.archive else _source(spark, args)
    if args.load:
        process_and_load(
            _warehouse(spark, args), source, args.out, fact_months=args.month, **options
        )
    else:
        process_orders(spark, source, args.out, _masters(spark, args), **options)


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder's new emails and sidecars to a Parquet archive."""
    log.info("Archived: %s", pack_archive(_source(spark, args), args.archive_dir))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process emails as they arrive in a folder, appending to Parquet outputs."""
    source = _source(spark, args)
    load_masters = partial(_masters, spark, args)
    watcher = MailWatcher(source, f"{args.out}/arrivals")
    options = {"reader": _get_document_reader(args), "rules": _build_rules(args)}
    if args.await_sidecars:
        writer = recover_late_orders(
            watcher.stream(), args.out, load_masters, patience=args.patience, **options
        )
    else:
        writer = process_order_stream(
            watcher.stream(), lambda: source, args.out, load_masters, **options
        )

    def process_available_data() -> None:
        writer.trigger(availableNow=True).start().awaitTermination()

    while True:
        watcher.poll(args.files_per_batch)
        process_available_data()
        if args.await_sidecars and watcher.poll_sidecars(
            read_pending_mails(spark, args.out)
        ):
            process_available_data()
        if args.once:
            return
        time.sleep(_POLL_INTERVAL_SECONDS)


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse from a folder of Parquet tables and build its fact table."""
    table_reader = partial(read_table, spark, args.data_dir)
    rebuild_facts(
        Warehouse.create(spark, args.warehouse, table_reader, args.line_buckets)
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse from a SQL warehouse's CSV exports and show its control totals."""
    compute_import_control_totals(
        import_history(spark, args.exports, args.warehouse)
    ).show(100, truncate=60)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the selected correction to stored rows and preview the results."""
    _CORRECTIONS[args.what](Warehouse(spark, args.warehouse)).show(truncate=60)


def _loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest loads, optionally filtered to those that stored a given order."""
    journal = LoadJournal(Warehouse(spark, args.warehouse))
    loads = journal.loads_of_order(args.order) if args.order else journal.loads()
    loads.orderBy("load_number", ascending=False).show(args.latest, truncate=False)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a warehouse load and show what was removed."""
    withdraw_load(Warehouse(spark, args.warehouse), args.number).show()


def _activate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply review decisions to placeholder products and preview the results."""
    decisions = read_csv(
        spark, args.decisions, "product_decision", TABLES["product_decision"]
    )
    activate_products(Warehouse(spark, args.warehouse), decisions).show(truncate=60)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the order lines appended by loads into their buckets."""
    log.info(
        "Rewrote %d order lines", compact_order_lines(Warehouse(spark, args.warehouse))
    )


def _load_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV outputs of an earlier run."""
    load_staged(_warehouse(spark, args), args.exports, fact_months=args.month)


def _refresh_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the given months of the fact table, defaulting to all stale months."""
    warehouse = _warehouse(spark, args)
    Change.complete_latest(warehouse)
    months = args.month or [
        Month(*row[:2]) for row in find_stale_fact_months(warehouse).collect()
    ]
    log.info(
        "Rebuilt %d fact rows in %d months",
        refresh_fact_months(warehouse, months),
        len(months),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder or warehouse."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.out is None:
        result.show(truncate=60)
    elif args.format == "csv":
        write_csv(result, args.out, args.name)
    else:
        result.write.mode("overwrite").parquet(f"{args.out}/{args.name}.parquet")


def _list_queries(_spark: SparkSession | None, _args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _source(spark: SparkSession, args: argparse.Namespace) -> SourceFolder:
    return SourceFolder(spark, args.source, _build_rules(args), args.roots)


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        spark, args.jdbc_url, dict(pair.split("=", 1) for pair in args.jdbc_table)
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.jdbc_url:
        return DatabaseWarehouse(_build_database(spark, args), args.warehouse)
    return Warehouse(spark, args.warehouse)


def _masters(spark: SparkSession, args: argparse.Namespace) -> Masters:
    if not (args.jdbc_url or args.warehouse):
        return NO_MASTERS
    master_source = (
        _build_database(spark, args)
        if args.jdbc_url
        else Warehouse(spark, args.warehouse)
    )
    return read_master_keys(master_source.read, optional=args.masters_optional)


def _get_document_reader(args: argparse.Namespace) -> DocumentReader:
    return pdf_reader() if args.documents == "pdf" else json_reader


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(**{name: getattr(args, name) for name in _RULE_OPTIONS})


def _month(text: str) -> Month:
    first_day = datetime.strptime(text, "%Y-%m")
    return Month(first_day.year, first_day.month)


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    process = add_command("process", _process)
    watch = add_command("watch", _watch)
    pack = add_command("pack", _pack)
    for subparser in (process, watch, pack):
        subparser.add_argument(
            "source", help="the folder that holds the mail and sidecar folders"
        )
        subparser.add_argument(
            "--roots", default="", help="a pattern for subfolders that each hold those"
        )
        for name in _RULE_OPTIONS:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=getattr(DEFAULT_RULES, name)
            )
    for ingest_parser in (process, watch):
        ingest_parser.add_argument("out", help="the folder for the four outputs")
        ingest_parser.add_argument(
            "--documents", choices=("pdf", "json"), default="pdf"
        )
        ingest_parser.add_argument(
            "--warehouse", help="check orders against this warehouse's masters"
        )
        ingest_parser.add_argument(
            "--masters-optional",
            action="store_true",
            help="go on if they can't be read",
        )
    pack.add_argument(
        "archive_dir", help="the folder of the archive, which may hold earlier runs"
    )
    process.add_argument(
        "--archive", action="store_true", help="the source is an archive made by pack"
    )
    process.add_argument(
        "--limit", type=int, help="only the first so many mails by file name"
    )
    process.add_argument(
        "--load", action="store_true", help="also load the accepted orders"
    )
    watch.add_argument(
        "--files-per-batch", type=int, help="by default, as many as suit the cluster"
    )
    watch.add_argument(
        "--await-sidecars", action="store_true", help="hold mails until their PDF lands"
    )
    watch.add_argument(
        "--patience-days",
        dest="patience",
        type=_days,
        help="give up on a PDF after so long",
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when the folder is caught up"
    )

    init = add_command("init", _init)
    init.add_argument("data_dir")
    init.add_argument(
        "--line-buckets",
        type=int,
        help="for the size that the order lines will grow to",
    )
    staged = add_command("load-staged", _load_staged)
    facts = add_command("refresh-facts", _refresh_facts)
    staged.add_argument("exports", help="the output folder of an earlier run")
    import_parser = add_command("import", _import)
    correct = add_command("correct", _correct)
    import_parser.add_argument(
        "exports", help="the folder with one <table>.csv for each table"
    )
    correct.add_argument("what", choices=_CORRECTIONS)
    withdraw = add_command("withdraw", _withdraw)
    activate = add_command("activate", _activate)
    withdraw.add_argument(
        "number", type=int, help="the load's number, as the loads command shows it"
    )
    activate.add_argument("decisions", help="the folder with product_decision.csv")
    for write_parser in (
        init,
        staged,
        facts,
        import_parser,
        correct,
        withdraw,
        activate,
        add_command("compact", _compact),
    ):
        write_parser.add_argument("--warehouse", required=True)
    for write_parser in (process, staged, facts):
        write_parser.add_argument(
            "--month", type=_month, action="append", help="a fact month, YYYY-MM"
        )
    for jdbc_parser in (process, watch, staged, facts):
        jdbc_parser.add_argument(
            "--jdbc-url",
            default=os.environ.get(_JDBC_URL_ENV_VAR),
            help=f"the database that holds the base tables; set {_JDBC_URL_ENV_VAR} to hide a password",
        )
        jdbc_parser.add_argument(
            "--jdbc-table", action="append", default=[], metavar="NAME=ITS_NAME_THERE"
        )

    loads = add_command("loads", _loads)
    loads.add_argument("--warehouse", required=True)
    loads.add_argument("--order", help="an order number")
    loads.add_argument("--latest", type=int, default=50, help="how many loads to show")

    add_command("queries", _list_queries)
    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument("data_dir")
    query.add_argument(
        "--out", help="write the whole result to this folder instead of showing it"
    )
    query.add_argument("--format", choices=("csv", "parquet"), default="csv")
    return parser
