"""Maintenance queries that correct the ledger after posting."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.codes import RequestKind
from premium_ledger.operators import numbering, removal, settlement
from premium_ledger.operators.keyed import with_match_flag
from premium_ledger.operators.setup import SERIES, journal_counters
from premium_ledger.plans import maintenance
from premium_ledger.queries import NEXT_RUN
from premium_ledger.queries.intake import STAGING_COLUMNS
from premium_ledger.sources.desk import select_requests
from premium_ledger.sources.tables import Tables
from premium_ledger.sources.warehouse import Warehouse, open_tables


def _run_delete_requests(warehouse: Warehouse) -> Tables:
    requests = select_requests(warehouse.tables()["desk_requests"], RequestKind.DELETE)
    return maintenance.delete_collections(warehouse, requests)


def delete_collections(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Delete the requested collections and return what each request removed and released."""
    return _run_delete_requests(Warehouse(spark, data_dir, state_dir))[
        "deletions"
    ].drop("created_at")


def reset_staging(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Delete the requested collections and return the staging table, flagging the rows that were reset."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    reset_rows = _run_delete_requests(warehouse)["staging"]
    staging = with_match_flag(
        warehouse.tables()["staging"], reset_rows, "id", "was_reset"
    )
    return staging.select("id", "was_reset", *STAGING_COLUMNS[1:])


def discard_failed(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Delete partially written collections and return the remaining ones with their child row counts."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    maintenance.discard_failed(warehouse)
    return removal.count_children(warehouse.tables())


def resolve_netting_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoice to net for each collection that was posted but never netted."""
    tables = open_tables(spark, data_dir)
    resolved = settlement.resolve_netting_invoice(
        tables["collections"], tables["invoices"]
    )
    return resolved.select(
        F.col("id").alias("collection_id"), "outcome", "netting_serial"
    )


def close_collections(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Close collections that are missing only the netted status and return every collection's status."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    closed = maintenance.close_collections(warehouse, as_of)["collections"]
    return with_match_flag(
        warehouse.tables()["collections"], closed, "id", "closed_now"
    ).select(
        F.col("id").alias("collection_id"),
        "closed_now",
        "status",
        "trn_id",
        "status_date",
    )


def assign_journal_numbers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Number the draft journals and return each one's code and whether it collides with the ledger."""
    return maintenance.number_drafts(Warehouse(spark, data_dir, state_dir))[
        "draft_numbers"
    ]


def align_journal_counters(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Advance journal counters that lag the ledger and return all counters, flagging the updated ones."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    updated = maintenance.align_journal_counters(warehouse)["ledger_setup"]
    return with_match_flag(
        journal_counters(warehouse.tables()["ledger_setup"]),
        updated,
        SERIES,
        "was_behind",
    )


def receipt_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent each receipt inherits from the ledger, alongside its collection's agent."""
    return numbering.receipt_agent(open_tables(spark, data_dir))


def extract_ledger_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 1, 1),
    end_date: date = date(2023, 12, 31),
    state_dir: str | None = None,
) -> DataFrame:
    """Export the ledger lines in a date range with their header codes, and read the extract back."""
    return maintenance.extract_ledger_period(
        Warehouse(spark, data_dir, state_dir), start_date, end_date
    )
