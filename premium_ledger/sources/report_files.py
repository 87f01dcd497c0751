"""Read and write the row-level upload report as CSV files partitioned by date."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.functions.dates import truncate_to_day, format_timestamp

REPORT_SCHEMA = (
    "job_id bigint, row_no bigint, created_at string, policy_number string, element_id string, "
    "status string, error_code string, report_date date"
)

# Escape quotes by doubling them, as spreadsheets expect. Disable whitespace trimming and line separator
# detection so that strings round-trip unchanged.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_report_csv(
    report_df: DataFrame, output_dir: str, date_prefix: str | None = None
) -> None:
    """Write the report to a new directory, optionally filtered by a date prefix such as ``2024-01``."""
    df = report_df.select(
        "job_id",
        "row_no",
        format_timestamp("created_at").alias("created_at"),
        "policy_number",
        "element_id",
        "status",
        "error_code",
        truncate_to_day("created_at").alias("report_date"),
    )
    if date_prefix:
        df = df.filter(F.col("created_at").startswith(date_prefix))
    # Rebalancing writes one file for a small date partition and splits a large one across many tasks.
    rebalanced_df = df.hint("rebalance", F.col("report_date"))
    rebalanced_df.write.partitionBy("report_date").options(**CSV_DIALECT).csv(
        output_dir
    )


def read_report_csv(spark: SparkSession, report_dir: str) -> DataFrame:
    # Use a random nullValue that matches no real data, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(REPORT_SCHEMA).csv(report_dir)
