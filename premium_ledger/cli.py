"""Run the desk's jobs, streams and reports from a shell or through ``spark-submit``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger import queries
from premium_ledger.operators.quotes import calculate_commissions
from premium_ledger.plans import daily, intake, maintenance, posting
from premium_ledger.queries import streams
from premium_ledger.reports.desk import (
    collection_details,
    collection_report,
    daily_dashboard,
    find_policies,
)
from premium_ledger.reports.runs import run_summary
from premium_ledger.schemas import TABLES
from premium_ledger.session import build_session
from premium_ledger.sources.batch import Store
from premium_ledger.sources.database import Database
from premium_ledger.sources.tables import query_tables, stream_table
from premium_ledger.sources.uploads import desk_files, folder_files
from premium_ledger.sources.warehouse import Warehouse
from premium_ledger.streaming import desk, live_tables, matching

Options = argparse.Namespace

# Each stream with the tables that it follows.
STREAMS = {
    "uploads": (desk.stream_uploads, ["desk_requests"]),
    "posting": (desk.stream_posting, ["staging"]),
    "ledger": (desk.stream_upload_to_ledger, ["desk_requests"]),
    "quotes": (desk.stream_commission_quotes, ["desk_requests"]),
    "latest-pending": (live_tables.stream_latest_pending, ["staging"]),
    "dashboard": (live_tables.stream_daily_dashboard, ["collections"]),
    "balances": (live_tables.stream_customer_balances, ["gl_lines"]),
    "receipts": (matching.stream_receipt_matching, ["collections", "gl_transactions"]),
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the packages in ``queries``, by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{found.name}")
        for found in pkgutil.iter_modules(queries.__path__)
        if found.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_store(spark: SparkSession, options: Options) -> Store:
    if options.data.startswith("jdbc:"):
        return Database(spark, options.data)
    if options.state is None:
        raise SystemExit("--state must name the folder that keeps the changes")
    return Warehouse(spark, options.data, options.state)


def _list_desk_files(store: Store, options: Options) -> DataFrame:
    if options.folder:
        return folder_files(store.spark, options.folder)
    return desk_files(store.tables()["desk_requests"])


def _import(store: Store, options: Options) -> DataFrame:
    """Merge uploaded policy lists into the queue."""
    return intake.import_uploads(
        store, _list_desk_files(store, options), options.as_of
    )["upload_jobs"]


def _post(store: Store, options: Options) -> DataFrame:
    """Post the pending queue."""
    return run_summary(posting.process_pending(store, options.as_of))


def _day(store: Store, options: Options) -> DataFrame:
    """Import, post and summarise."""
    return daily.upload_to_ledger(
        store, _list_desk_files(store, options), options.as_of
    )


def _quick(store: Store, options: Options) -> DataFrame:
    """Collect the pending queue without commissions or journals."""
    return posting.quick_collections(store, options.as_of)["quick_outcomes"]


def _reprocess(store: Store, options: Options) -> DataFrame:
    """Post the named policies, staged or not."""
    return posting.reprocess_policies(store, options.numbers, options.as_of)[
        "posting_outcomes"
    ]


def _quote(store: Store, options: Options) -> DataFrame:
    """Quote the commission of the named policies."""
    paid = options.paid or options.as_of.date()
    requests = store.spark.createDataFrame(
        [(number, paid) for number in options.numbers],
        "policy_number string, payment_date date",
    )
    return calculate_commissions(requests, store.tables())


def _find(store: Store, options: Options) -> DataFrame:
    """Look up the named policies."""
    return find_policies(store.tables(), options.numbers)


def _dashboard(store: Store, options: Options) -> DataFrame:
    """Count one day's collections."""
    day = options.day or options.as_of.date()
    return daily_dashboard(store.tables()["collections"], day, day)


def _report(store: Store, options: Options) -> DataFrame:
    """List one day's collections."""
    day = options.day or options.as_of.date()
    return collection_report(store.tables()["collections"], day, day).orderBy(
        "position"
    )


def _details(store: Store, options: Options) -> DataFrame:
    """Show the collections with the given ids."""
    tables = store.tables()
    return collection_details(tables["collections"], tables["parties"], options.ids)


def _carry(store: Store, options: Options) -> None:
    """Write the books as they stand to a new folder, to be used as --data from then on."""
    maintenance.export_snapshot(store, options.folder)


def _delete(store: Store, options: Options) -> DataFrame:
    """Delete the collections with the given ids."""
    return maintenance.delete_collections(store, options.ids)["deletions"]


def _dedupe(store: Store, options: Options) -> None:
    """Keep only the newest staging row of the named policies, or of all."""
    intake.dedupe_staging(store, options.numbers or None)


def _close(store: Store, options: Options) -> DataFrame:
    """Mark as netted the collections that stopped after their receipt."""
    return maintenance.close_collections(store, options.as_of)["collections"]


def _discard(store: Store, _: Options) -> None:
    """Remove the collections that stopped before their receipt."""
    maintenance.discard_failed(store)


def _number(store: Store, _: Options) -> DataFrame:
    """Number the draft journals."""
    return maintenance.number_drafts(store)["draft_numbers"]


def _align(store: Store, _: Options) -> DataFrame:
    """Catch up the journal counters that are behind the ledger."""
    return maintenance.align_journal_counters(store)["ledger_setup"]


def _show(store: Store, options: Options) -> DataFrame:
    """Show a table as it stands."""
    return store.tables()[options.table]


def _sql(store: Store, options: Options) -> DataFrame:
    """Run SQL over the tables as they stand."""
    arguments = dict(argument.split("=", 1) for argument in options.arguments)
    return query_tables(store.spark, store.tables(), options.statement, **arguments)


def _stream(store: Store, options: Options) -> None:
    """Follow the files that are added to the tables."""
    if not isinstance(store, Warehouse):
        raise SystemExit("streams follow folders, not databases")
    start, names = STREAMS[options.name]
    sources = (
        stream_table(store.spark, options.data, name, options.files_per_batch)
        for name in names
    )
    start(*sources, store, interval=options.interval).awaitTermination()


def _query(spark: SparkSession, options: Options) -> DataFrame:
    query = all_queries()[options.name]
    timed = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    follows_files = query.__module__ == streams.__name__
    books = (
        options.data
        if follows_files
        else Warehouse(spark, options.data, options.state).current_dir
    )
    return query(spark, books, **timed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="premium-ledger", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder or JDBC URL of the business tables"
    )
    parser.add_argument(
        "--state", help="folder that keeps the changes to a folder of tables"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(), help="run time"
    )
    parser.add_argument(
        "--out", help="new folder to write the result to, instead of showing its start"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        subparser.set_defaults(
            run=lambda spark, options: job(_create_store(spark, options), options)
        )
        return subparser

    for job in (_import, _day):
        command(job).add_argument(
            "--folder", help="take the files from here, not from the desk's requests"
        )
    for job in (_post, _quick, _close, _discard, _number, _align):
        command(job)
    for job in (_dashboard, _report):
        command(job).add_argument(
            "--day", type=date.fromisoformat, help="the day, if not the run's"
        )
    for job in (_reprocess, _find):
        command(job).add_argument("numbers", nargs="+")
    command(_details).add_argument("ids", nargs="+", type=int)
    command(_carry).add_argument("folder")
    command(_dedupe).add_argument("numbers", nargs="*")
    command(_delete).add_argument("ids", nargs="+")
    command(_show).add_argument("table", choices=TABLES)

    sql = command(_sql)
    sql.add_argument(
        "statement",
        help="such as 'SELECT * FROM {policies} WHERE policy_number = :number'",
    )
    sql.add_argument("arguments", nargs="*", metavar="name=value")

    quote = command(_quote)
    quote.add_argument("numbers", nargs="+")
    quote.add_argument(
        "--paid", type=date.fromisoformat, help="payment date, if not the run's"
    )

    stream = command(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when no input is left"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = commands.add_parser(
        "query", help="Run a report, or try a job out without keeping its changes."
    )
    query.add_argument("name", choices=sorted(all_queries()))
    query.set_defaults(run=_query)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    result = options.run(build_session(), options)
    if result is None:
        return
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(50, truncate=False)
