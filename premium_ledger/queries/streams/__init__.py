"""Queries that run a streaming job over all available input and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.queries import NEXT_RUN
from premium_ledger.queries.intake import STAGING_COLUMNS
from premium_ledger.sources.tables import stream_table
from premium_ledger.sources.warehouse import Warehouse
from premium_ledger.streaming import live_tables, matching


def stream_latest_pending(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream the staging table and return each pending policy's latest row and wait time."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    staging = stream_table(spark, data_dir, "staging")
    live_tables.stream_latest_pending(staging, warehouse).awaitTermination()
    return warehouse.tables()["latest_pending"]


def stream_daily_dashboard(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream collections and return the dashboard metrics per day and branch."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    collections = stream_table(spark, data_dir, "collections")
    live_tables.stream_daily_dashboard(collections, warehouse).awaitTermination()
    return warehouse.tables()["branch_dashboard"]


def stream_customer_balances(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Stream ledger lines and return each customer's outstanding balance per currency."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    gl_lines = stream_table(spark, data_dir, "gl_lines")
    live_tables.stream_customer_balances(gl_lines, warehouse).awaitTermination()
    return warehouse.tables()["customer_balances"]


def stream_receipt_matching(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Join the collection and receipt streams and report which collections matched within one hour."""
    warehouse = Warehouse(spark, data_dir, state_dir)
    collections = stream_table(spark, data_dir, "collections")
    journals = stream_table(spark, data_dir, "gl_transactions")
    matching.stream_receipt_matching(
        collections, journals, warehouse
    ).awaitTermination()
    return warehouse.tables()["receipt_matches"].drop("collected_at", "received_at")
