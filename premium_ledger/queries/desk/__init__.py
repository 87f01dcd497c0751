"""Dashboard, list and search queries for the collections desk."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.codes import RequestKind, StagingFlag
from premium_ledger.operators.keyed import anti_join, union_all
from premium_ledger.operators.removal import parse_collection_refs
from premium_ledger.reports import desk
from premium_ledger.session import run_concurrently
from premium_ledger.sources.desk import select_requests
from premium_ledger.sources.warehouse import open_tables

# Each saved search is a (list name, search terms, staging flag) tuple.
SAVED_SEARCHES = (
    ("staging", ("mtr/23", "el-"), StagingFlag.PENDING),
    ("accepted", ("Med/",), StagingFlag.QUICK),
    ("uploads", ("BRANCH_", ".xlsx"), None),
)


def daily_dashboard(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count collections, successes and errors for ``day``, or for every day since the first collection."""
    return desk.daily_dashboard(open_tables(spark, data_dir)["collections"], day, day)


def collection_report(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """List the collections for ``day`` (default: all days), newest first, with daily counts."""
    return desk.collection_report(open_tables(spark, data_dir)["collections"], day, day)


def collection_details(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the collections with the given ``ids`` (default: all), with customer names and lines."""
    tables = open_tables(spark, data_dir)
    return desk.collection_details(tables["collections"], tables["parties"], ids)


def recent_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 postings, minus those that no longer exist or have a delete request."""
    tables = open_tables(spark, data_dir)
    delete_requests = parse_collection_refs(
        select_requests(tables["desk_requests"], RequestKind.DELETE)
    )
    recent_postings = desk.recent_successes(tables["accepted"], tables["collections"])
    return anti_join(recent_postings, delete_requests, "collection_id").select(
        *recent_postings.columns
    )


def search_records(
    spark: SparkSession,
    data_dir: str,
    searches: tuple = SAVED_SEARCHES,
    start_date: date | None = date(2023, 7, 1),
    end_date: date | None = None,
) -> DataFrame:
    """Return the records in a date range that match ``searches``, newest first within each list."""
    tables = open_tables(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            (
                partial(desk.search_records, tables, *search, start_date, end_date)
                for search in searches
            ),
        )
    )
