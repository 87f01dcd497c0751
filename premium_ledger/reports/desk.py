"""Collection desk reports: dashboard, daily listings, collection details and searches."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus, RequestKind, Status
from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import (
    day_literal,
    truncate_to_day,
    format_timestamp,
    is_within_days,
)
from premium_ledger.functions.lists import coalesce_to_empty_array, sort_nulls_last
from premium_ledger.functions.text import has_all_terms
from premium_ledger.operators.context import lookup_policies, select_party_names
from premium_ledger.operators.keyed import lookup
from premium_ledger.operators.ordered import assign_ids, with_running_aggregates
from premium_ledger.operators.scope import id_sieve
from premium_ledger.session import pin
from premium_ledger.sources.desk import as_requests, select_requests
from premium_ledger.sources.tables import Tables, apply_key_filter

# Historically, the desk counts only POSTED collections as successes, although completed collections
# move on to NETTED. Pass both statuses to include them.
SUCCESS_STATUSES = (CollectionStatus.POSTED,)
RECENT_LIST_SIZE = 100


def dashboard_counts(
    success_statuses: Sequence[int] = SUCCESS_STATUSES,
) -> list[Column]:
    """Return aggregate expressions for the ``total``, ``success`` and ``errors`` collection counts."""
    is_success = F.col("status").isin(*success_statuses)
    return alias_columns(
        total=F.count("*"),
        success=F.count_if(is_success),
        errors=F.count_if(~is_success),
    )


def daily_dashboard(
    collections: DataFrame,
    first: date | None = None,
    last: date | None = None,
    success_statuses: Sequence[int] = SUCCESS_STATUSES,
) -> DataFrame:
    """Return collection counts for every day from ``first`` through ``last`` (default: full history)."""
    daily_counts = pin(
        collections.filter(is_within_days("created_at", first, last))
        .groupBy(truncate_to_day("created_at").alias("report_date"))
        .agg(*dashboard_counts(success_statuses))
    )
    date_bounds = daily_counts.agg(
        F.min("report_date").alias("first"), F.max("report_date").alias("last")
    )
    days = F.sequence(
        day_literal(first) if first else "first", day_literal(last) if last else "last"
    )
    calendar = date_bounds.select(F.explode(days).alias("report_date"))
    return calendar.join(daily_counts, "report_date", "left").fillna(0)


def collection_report(
    collections: DataFrame,
    first: date | None = None,
    last: date | None = None,
    success_statuses: Sequence[int] = SUCCESS_STATUSES,
) -> DataFrame:
    """Return each day's collections formatted for display, numbered newest first, with daily counts."""
    report_rows = collections.filter(is_within_days("created_at", first, last)).select(
        "id",
        "serial",
        "policy_number",
        "status",
        "created_at",
        truncate_to_day("created_at").alias("report_date"),
    )
    daily_counts = report_rows.groupBy("report_date").agg(
        *dashboard_counts(success_statuses)
    )
    ranked = with_running_aggregates(
        report_rows, [F.desc("created_at"), F.desc("id")], ["report_date"]
    )
    status_label = F.when(
        F.col("status").isin(*success_statuses), Status.SUCCESS
    ).otherwise(Status.PENDING)
    return lookup(ranked, daily_counts, "report_date").select(
        F.col("id").cast("string").alias("collection_id"),
        "report_date",
        "position",
        F.col("serial").cast("string"),
        "policy_number",
        *alias_columns(
            created_at=format_timestamp("created_at"),
            status=status_label,
            success_count="success",
            skipped_count="errors",
        ),
    )


def collection_details(
    collections: DataFrame, parties: DataFrame, ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each collection with its customer name and sorted lines, optionally filtered to ``ids``."""
    if ids is not None:
        collections = collections.filter(F.col("id").isin(list(ids)))
        parties = apply_key_filter(
            parties, "id", id_sieve(collections.select("customer_id"))
        )
    sorted_lines = sort_nulls_last(
        F.array_compact("quick_lines"), "line_num", "debit_amount", "credit_amount"
    )
    customer_names = select_party_names(parties, "customer_id", "customer_name")
    return lookup(collections, customer_names, "customer_id").select(
        F.col("id").alias("collection_id"),
        "serial",
        "status",
        "status_date",
        F.col("total_debit").alias("total_amount"),
        "policy_number",
        "customer_name",
        coalesce_to_empty_array(sorted_lines).alias("details"),
    )


def find_policies(
    tables: Tables, policy_numbers: Sequence[str] | None = None
) -> DataFrame:
    """Look up ``policy_numbers`` as requests 1, 2, ..., defaulting to the desk's FIND requests."""
    policies = tables["policies"]
    parties = tables["parties"]
    if policy_numbers is None:
        requests = select_requests(tables["desk_requests"], RequestKind.FIND)
    else:
        requests = as_requests(
            policies.sparkSession, policy_numbers, "policy_number", datetime.now()
        )
        policies = policies.filter(F.col("policy_number").isin(list(policy_numbers)))
        parties = apply_key_filter(
            parties, "id", id_sieve(policies.select("acc_customer_id"))
        )
    return lookup_policies(requests, {"policies": policies, "parties": parties}).select(
        "request_id",
        "found",
        "policy_id",
        "currency",
        "net_premium",
        "customer_name",
        "subject_serial",
        "subject_description",
    )


def recent_successes(
    accepted: DataFrame, collections: DataFrame, limit: int = RECENT_LIST_SIZE
) -> DataFrame:
    """Take up to ``limit`` successes, newest day first, then drop those whose collection was deleted."""
    newest_day_first = -F.unix_date(truncate_to_day("created_at"))
    latest = (
        accepted.dropna(subset=["collection_id"])
        .select(
            *alias_columns(
                run=newest_day_first, processed_at="created_at", accepted_id="id"
            ),
            "policy_number",
            "collection_id",
        )
        .orderBy("run", "processed_at", "accepted_id")
        .limit(limit)
    )
    ranked = (
        latest.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias("position"), "col.*")
    )
    collection_ids = collections.select(F.col("id").alias("collection_id"))
    return collection_ids.join(F.broadcast(ranked), "collection_id").select(
        "position", "accepted_id", "policy_number", "collection_id", "processed_at"
    )


def _get_search_source(
    tables: Tables, list_name: str
) -> tuple[DataFrame, str | None, list[str]]:
    """Return the records, flag column (if any) and searchable columns for ``list_name``."""
    if list_name in ("staging", "accepted"):
        return tables[list_name], "processed_flag", ["policy_number", "element_id"]
    if list_name == "uploads":
        uploads = tables["desk_requests"].filter(F.col("kind") == RequestKind.UPLOAD)
        files = uploads.select("id", "created_at", "source_filename").distinct()
        return files, None, ["source_filename"]
    if list_name == "jobs":
        jobs = tables["upload_jobs"].withColumnRenamed("job_id", "id")
        return jobs, "status", ["source_filename"]
    raise ValueError(f"there is no list called {list_name}")


def search_records(
    tables: Tables,
    list_name: str,
    terms: Sequence[str] = (),
    flag: int | str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Search ``staging``, ``accepted``, ``uploads`` or import ``jobs``, numbering matches newest first."""
    records, flag_column, search_columns = _get_search_source(tables, list_name)
    if flag is not None:
        if flag_column is None:
            raise ValueError(f"{list_name} have no flag")
        records = records.filter(F.col(flag_column) == flag)
    matches = records.filter(
        is_within_days("created_at", first, last) & has_all_terms(search_columns, terms)
    )
    matches = matches.select(
        "id", F.col(search_columns[0]).alias("label"), "created_at"
    )
    return assign_ids(matches, [F.desc("created_at"), F.desc("id")], "position").select(
        F.lit(list_name).alias("list_name"), "id", "position", "label", "created_at"
    )
