"""Ledger maintenance jobs: delete, discard or close collections, number journals and export data."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.operators import numbering, removal, series, settlement
from premium_ledger.operators.keyed import semi_join
from premium_ledger.operators.numbering import DraftStatus
from premium_ledger.operators.scope import prune_to_collections
from premium_ledger.operators.staging import reset_staging
from premium_ledger.reports.accounts import ledger_period
from premium_ledger.reports.audits import journal_counter_drift
from premium_ledger.schemas import COLLECTION_CHILDREN, LIVE_TABLES, TABLES
from premium_ledger.session import pin, run_concurrently
from premium_ledger.sources.batch import (
    Batch,
    Store,
    Write,
    append,
    delete,
    replace,
    upsert,
)
from premium_ledger.sources.desk import as_requests
from premium_ledger.sources.tables import Tables


def _plan_cascade_delete(collections: DataFrame, tables: Tables) -> list[Write]:
    """Plan the deletion of the headers and child rows matching ``collection_id``. Their IDs are not reused."""
    last_ids = series.last_values(
        tables, series.get_high_water_marks(tables), series.COLLECTION_SERIES
    )
    high_water_marks = series.compute_high_water_marks(
        collections, **{name: F.lit(last_id) for name, last_id in last_ids.items()}
    )
    pruned_tables = prune_to_collections(tables, collections, "upload_report")
    report_rows = semi_join(
        pruned_tables["upload_report"], collections, "collection_id"
    )
    header_ids = collections.select(F.col("collection_id").alias("id"))
    child_deletes = (delete(table, collections) for table in COLLECTION_CHILDREN)
    return [
        delete("collections", header_ids),
        *child_deletes,
        append("series_marks", high_water_marks),
        upsert("upload_report", report_rows.drop("collection_id"), ["collection_id"]),
    ]


def delete_collections(
    store: Store, requests: DataFrame | Sequence[str], run_id: str | None = None
) -> Tables:
    """Delete the requested collections and their acceptance records so the policies can be reposted.

    Journals, invoices and nettings are retained. Each request is processed once and logged in ``deletions``,
    so replaying an unmatched request cannot delete a collection that was later assigned that ID.
    """
    requests = as_requests(store.spark, requests, "collection_ref", datetime.now())

    def build_batch(tables: Tables) -> Batch:
        unprocessed = pin(
            requests.join(
                tables["deletions"], ["request_id", "created_at"], "left_anti"
            )
        )
        parsed_refs = removal.parse_collection_refs(unprocessed)
        pruned_tables = prune_to_collections(
            tables, parsed_refs, "collections", "accruals", "accepted"
        )
        matched = pin(removal.find_collections(unprocessed, pruned_tables))
        accepted_to_delete = pin(
            removal.filter_accepted_by_collection(matched, pruned_tables["accepted"])
        )
        return Batch(
            [
                append(
                    "deletions",
                    removal.deletion_outcomes(unprocessed, matched, accepted_to_delete),
                ),
                upsert("staging", reset_staging(tables["staging"], accepted_to_delete)),
                delete("accepted", accepted_to_delete),
                *_plan_cascade_delete(matched, tables),
            ]
        )

    return store.run(build_batch, run_id)


def discard_failed(store: Store, run_id: str | None = None) -> None:
    """Delete collections whose posting failed before the receipt was written, retaining their journals."""
    store.run(
        lambda tables: Batch(
            _plan_cascade_delete(pin(removal.failed_collections(tables)), tables)
        ),
        run_id,
    )


def close_collections(
    store: Store,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
    run_id: str | None = None,
) -> Tables:
    """Mark collections as netted if their posting was interrupted after the receipt was written."""

    def build_batch(tables: Tables) -> Batch:
        return Batch(
            [upsert("collections", settlement.close_collections(tables, as_of, config))]
        )

    return store.run(build_batch, run_id)


def number_drafts(
    store: Store, config: PostingConfig = DEFAULTS, run_id: str | None = None
) -> Tables:
    """Number the draft journals and advance the counters, unless any new code already exists.

    ``draft_numbers`` is always written, listing each draft's proposed number and any code collisions.
    """

    def build_batch(tables: Tables) -> Batch:
        drafts = pin(numbering.assign_journal_numbers(tables, config))
        report_write = replace("draft_numbers", drafts)
        if not drafts.filter(F.col("status") == DraftStatus.COLLISION).isEmpty():
            return Batch([report_write])
        numbered = drafts.filter(F.col("status") == DraftStatus.OK)
        update_columns = ["journal_no", "segment_code", "fiscal_year"]
        headers = (
            tables["gl_transactions"]
            .filter(F.col("journal_no").isNull())
            .drop(*update_columns)
            .join(numbered.select(F.col("trn_id").alias("id"), *update_columns), "id")
        )
        return Batch(
            [
                report_write,
                upsert("gl_transactions", headers, update_columns),
                upsert("ledger_setup", numbering.advance_journal_counters(numbered)),
            ]
        )

    return store.run(build_batch, run_id)


def align_journal_counters(store: Store, run_id: str | None = None) -> Tables:
    """Advance lagging counters to match the ledger, unblocking runs that failed on a code collision.

    Counters ahead of the ledger are unchanged, since the numbers in between may have been assigned elsewhere.
    """

    def build_batch(tables: Tables) -> Batch:
        lagging_counters = journal_counter_drift(tables).filter(
            F.col("counter_no") < F.col("ledger_no")
        )
        last_used_numbers = lagging_counters.withColumnRenamed(
            "ledger_no", "journal_no"
        )
        return Batch(
            [
                upsert(
                    "ledger_setup",
                    numbering.advance_journal_counters(last_used_numbers),
                )
            ]
        )

    return store.run(build_batch, run_id)


def extract_ledger_period(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Overwrite ``ledger_extract`` with the lines in the inclusive date range and return it."""
    lines = ledger_period(store.tables(), start_date, end_date)
    written = store.run(lambda _: Batch([replace("ledger_extract", lines)]))
    return written["ledger_extract"].select(
        *(F.col(name).cast(dtype) for name, dtype in lines.dtypes)
    )


def export_snapshot(store: Store, output_dir: str) -> None:
    """Export the current tables as Parquet to a new ``output_dir`` that later runs can use as input.

    Warehouse reads slow down with every committed run, so take a snapshot periodically. The live tables
    are excluded because their streams rebuild them from the new directory.
    """
    tables = store.tables()
    table_names = TABLES.keys() - LIVE_TABLES
    writes = (
        partial(tables[name].write.parquet, f"{output_dir}/{name}.parquet")
        for name in table_names
    )
    run_concurrently(store.spark, writes)
