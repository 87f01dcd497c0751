"""Queries that execute posting runs and return views of their output.

A run is always committed atomically. Queries with the same ``state_dir`` and ``as_of`` share a single run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType, RequestKind
from premium_ledger.functions.money import cast_to_total_type
from premium_ledger.operators import documents
from premium_ledger.operators.assessment import (
    OUTCOME_COLUMNS,
    get_outcomes,
    get_pending_requests,
)
from premium_ledger.operators.keyed import with_match_flag, union_all
from premium_ledger.operators.receivables import debit_notes, select_journal_columns
from premium_ledger.plans import daily, posting
from premium_ledger.queries import NEXT_RUN
from premium_ledger.reports.receivables import debit_note_dues
from premium_ledger.schemas import MONEY
from premium_ledger.sources.desk import select_requests
from premium_ledger.sources.tables import Tables
from premium_ledger.sources.warehouse import Warehouse, open_tables


def _post(
    spark: SparkSession, data_dir: str, as_of: datetime, state_dir: str | None
) -> tuple[Tables, Tables]:
    """Post the pending queue and return the rows written by the run and the updated tables."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    posted = posting.process_pending(
        warehouse, as_of, run_id=f"pending-{as_of.isoformat()}"
    )
    return posted, warehouse.tables()


def _new_headers(posted: Tables) -> DataFrame:
    return posted["gl_transactions"].filter(F.col("trt_code") != JournalType.DEBIT_NOTE)


def process_pending(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Post the pending queue and return each row's collection or the reason it was not posted."""
    posted, _ = _post(spark, data_dir, as_of, state_dir)
    return (
        posted["posting_outcomes"]
        .select(*OUTCOME_COLUMNS)
        .withColumnRenamed("request_id", "staging_id")
    )


def preview_pending(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Dry-run the pending queue and return each row's outcome without writing anything."""
    tables = open_tables(spark, data_dir)
    outcomes = posting.preview_posting(
        get_pending_requests(tables["staging"], tables), tables, as_of
    )
    return outcomes.select(*OUTCOME_COLUMNS).withColumnRenamed(
        "request_id", "staging_id"
    )


def reprocess_policies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Process each retry request once and return the outcome of every request."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    retry_requests = select_requests(
        warehouse.tables()["desk_requests"], RequestKind.REPROCESS
    )
    posting.reprocess_policies(warehouse, retry_requests, as_of)
    request_keys = retry_requests.select(
        "request_id", F.col("created_at").alias("requested_at")
    )
    outcomes = get_outcomes(warehouse.tables(), RequestKind.REPROCESS)
    return outcomes.join(request_keys, request_keys.columns, "left_semi").select(
        *OUTCOME_COLUMNS
    )


def quick_collections(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Create collections for the queue without commissions or journals, and return each row's outcome."""
    return posting.quick_collections(Warehouse(spark, data_dir, state_dir), as_of)[
        "quick_outcomes"
    ]


def status_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the status history of all collections after the run, flagging the entries it added."""
    posted, updated_tables = _post(spark, data_dir, as_of, state_dir)
    new_ids = posted["collections"].select(F.col("id").alias("collection_id"))
    return with_match_flag(
        documents.explode_status_history(updated_tables["collections"]),
        new_ids,
        "collection_id",
        "is_new",
    )


def transaction_log(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the id, number, code and amount of every journal posted by the run."""
    posted, _ = _post(spark, data_dir, as_of, state_dir)
    return posted["transaction_log"].drop("created_at")


def journal_headers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the journal headers that the run added to the ledger, with fiscal period and narration."""
    posted, _ = _post(spark, data_dir, as_of, state_dir)
    return _new_headers(posted).select(
        F.col("id").alias("trn_id"),
        "trt_code",
        "sub_type",
        "journal_no",
        "segment_code",
        "journal_date",
        "fiscal_year",
        "fiscal_month",
        "source",
        "branch_id",
        "cashier_id",
        *cast_to_total_type("total_amount"),
        "notes",
    )


def nettings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the run's nettings, which link each receipt to the debit note it pays."""
    posted, _ = _post(spark, data_dir, as_of, state_dir)
    netting_log = posted["netting_log"].select("netting_id", "collection_id")
    return (
        posted["nettings"]
        .join(netting_log, "netting_id")
        .select(
            "collection_id",
            "netting_id",
            "debit_trn_id",
            "debit_line",
            "invoice_serial",
            "receipt_trn_id",
            "receipt_line",
            "amount",
            "amount_lc",
        )
    )


def settle_dues(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Return each debit note's outstanding balance after the run, and whether the run settled it."""
    posted, updated_tables = _post(spark, data_dir, as_of, state_dir)
    settled_notes = select_journal_columns(debit_notes(posted["gl_transactions"]))
    return with_match_flag(
        debit_note_dues(updated_tables), settled_notes, "trn_id", "settled"
    ).select(
        "trn_id",
        "settled",
        "due_amount_fc",
        "due_amount_lc",
        "details_due_fc",
        "details_due_lc",
        "invoice_due",
    )


def accept_policies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the accepted and staging rows after the run moves posted policies from staging to accepted."""
    _, updated_tables = _post(spark, data_dir, as_of, state_dir)
    labeled_dfs = (
        updated_tables[name].withColumn("list_name", F.lit(name))
        for name in ("accepted", "staging")
    )
    return union_all(labeled_dfs).select(
        "list_name",
        "id",
        "policy_number",
        "created_at",
        "collection_id",
        "collection_serial",
    )
