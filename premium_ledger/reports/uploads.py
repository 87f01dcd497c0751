"""Row-level status and error reports for uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import Status
from premium_ledger.operators.keyed import last_per_key, lookup
from premium_ledger.operators.staging import count_by_job

RETRY_COLUMNS = ["status", "error_code", "collection_id"]


def upload_row_errors(report: DataFrame) -> DataFrame:
    """Collect each file's failed rows into an array in row order, bounded by the file's row count."""
    error = F.struct("row_no", "policy_number", "error_code")
    return (
        report.filter(F.col("status") == Status.ERROR)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("error_count"),
            F.sort_array(F.collect_list(error)).alias("errors"),
        )
    )


def retried_rows(report: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the report rows for retried policy numbers, updated with the latest retry outcome."""
    latest_outcomes = last_per_key(
        outcomes, "policy_number", ["requested_at", "request_id", "processed_at"]
    )
    updates = latest_outcomes.select(
        "policy_number", *RETRY_COLUMNS, F.lit(True).alias("retried")
    )
    return lookup(
        report.drop(*RETRY_COLUMNS, "retried"), updates, "policy_number", "inner"
    )


def with_job_counts(report: DataFrame) -> DataFrame:
    """Add each upload job's ``success_count`` and ``error_count`` to its rows."""
    job_counts = count_by_job(report).toDF("job_id", "success_count", "error_count")
    return lookup(report, job_counts, "job_id")
