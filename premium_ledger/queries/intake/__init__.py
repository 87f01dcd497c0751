"""Queries for file uploads and the staging queue they populate."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.codes import RequestKind
from premium_ledger.operators import staging, suggestions
from premium_ledger.operators.keyed import distinct_keys, union_all
from premium_ledger.queries import NEXT_RUN
from premium_ledger.reports import uploads as upload_reports
from premium_ledger.session import new_work_folder
from premium_ledger.sources.desk import select_requests
from premium_ledger.sources.report_files import export_report_csv, read_report_csv
from premium_ledger.sources.warehouse import Warehouse, open_tables

STAGING_COLUMNS = (
    "id",
    "element_id",
    "policy_number",
    "created_at",
    "processed_flag",
    "processed_at",
    "error_msg",
)


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each registered or requested policy number is already accepted or pending."""
    tables = open_tables(spark, data_dir)
    all_numbers = union_all(
        tables[name].select("policy_number") for name in ("policies", "desk_requests")
    )
    distinct_numbers = distinct_keys(all_numbers, "policy_number")
    return staging.flag_duplicates(
        distinct_numbers, tables["staging"], tables["accepted"]
    )


def pending_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that the next run will process, numbered in processing order."""
    tables = open_tables(spark, data_dir)
    return staging.pending_queue(tables["staging"], tables["accepted"]).select(
        "staging_id", "queue_pos", "policy_number", "element_id", "created_at"
    )


def latest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the queue, keeping the latest pending row for each policy."""
    tables = open_tables(spark, data_dir)
    return staging.latest_pending(tables["staging"], tables["accepted"])


def suggest_policy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely policy number for each staged number that matches no policy."""
    tables = open_tables(spark, data_dir)
    return suggestions.suggest_policy_numbers(tables["staging"], tables["policies"])
