"""Streaming aggregations that incrementally update stored tables.

These streams have no watermark because rows that arrive weeks late must still be counted. State is
therefore unbounded and kept in RocksDB, unless the session configures its own state store provider.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from premium_ledger.codes import CollectionStatus, StagingFlag
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import truncate_to_day
from premium_ledger.functions.money import total
from premium_ledger.operators.keyed import semi_join, anti_join, union_all
from premium_ledger.operators.scope import id_sieve, number_sieve
from premium_ledger.reports.accounts import (
    is_credit,
    is_debit,
    active_lines,
    is_in_accounts,
)
from premium_ledger.reports.activity import booking_branch
from premium_ledger.reports.desk import SUCCESS_STATUSES, dashboard_counts
from premium_ledger.reports.receivables import ACCOUNT_KEYS
from premium_ledger.sources.batch import Batch, upsert
from premium_ledger.sources.tables import Tables, read_filtered
from premium_ledger.sources.warehouse import Warehouse
from premium_ledger.streaming.runner import start_stream


def stream_latest_pending(
    staging: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_pending``: the latest pending row and earliest pending time per unaccepted policy."""
    latest_row = F.max(F.struct("created_at", "id", "element_id"))
    pending_df = (
        staging.filter(F.col("processed_flag") == StagingFlag.PENDING)
        .groupBy("policy_number")
        .agg(
            *alias_columns(
                staging_id=latest_row["id"],
                element_id=latest_row["element_id"],
                created_at=latest_row["created_at"],
                pending_rows=F.count("*"),
                waiting_since=F.min("created_at"),
            )
        )
    )

    def plan_writes(updates_df: DataFrame, tables: Tables) -> Batch:
        accepted_df = read_filtered(
            tables, "accepted", "policy_number", number_sieve(updates_df)
        )
        return Batch(
            [
                upsert(
                    "latest_pending",
                    anti_join(updates_df, accepted_df, "policy_number"),
                )
            ]
        )

    return start_stream(
        pending_df,
        warehouse,
        "latest_pending",
        plan_writes,
        interval,
        output_mode="update",
    )


def stream_daily_dashboard(
    collections: DataFrame,
    warehouse: Warehouse,
    config: PostingConfig = DEFAULTS,
    success_statuses: Sequence[int] = SUCCESS_STATUSES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``branch_dashboard``: collection counts per day and branch."""
    grouped = collections.groupBy(
        truncate_to_day("created_at").alias("report_date"), booking_branch(config)
    )
    counts_df = grouped.agg(
        *dashboard_counts(success_statuses),
        F.count_if(F.col("status") == CollectionStatus.NETTED).alias("netted"),
        F.max("created_at").alias("last_created_at"),
    )

    def plan_writes(updates_df: DataFrame, _: Tables) -> Batch:
        return Batch([upsert("branch_dashboard", updates_df)])

    return start_stream(
        counts_df,
        warehouse,
        "branch_dashboard",
        plan_writes,
        interval,
        output_mode="update",
    )


def stream_customer_balances(
    gl_lines: DataFrame,
    warehouse: Warehouse,
    config: PostingConfig = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``customer_balances``: billed, received and outstanding amounts per customer and currency.

    Duplicate lines are counted once, no matter how late they arrive.
    """
    receivable_df = (
        active_lines(gl_lines)
        .filter(is_in_accounts(config.receivable_account) & (is_debit() | is_credit()))
        .dropna(subset=["customer_id"])
    )
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp() is
    # fixed per micro-batch, even on replay, so a line is new if its min and max seen_at are equal.
    deduplicated_df = (
        receivable_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(*gl_lines.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )

    def plan_writes(updates_df: DataFrame, tables: Tables) -> Batch:
        new_lines_df = updates_df.filter("is_new")
        customer_filter = id_sieve(new_lines_df.select("customer_id").distinct())
        balances_df = read_filtered(
            tables, "customer_balances", "customer_id", customer_filter
        )
        return Batch(
            [
                upsert(
                    "customer_balances",
                    _updated_balances(new_lines_df, balances_df, config),
                )
            ]
        )

    return start_stream(
        deduplicated_df,
        warehouse,
        "customer_balances",
        plan_writes,
        interval,
        output_mode="update",
    )


def _updated_balances(
    lines_df: DataFrame, balances_df: DataFrame, config: PostingConfig
) -> DataFrame:
    """Add ``lines_df`` to the existing balances and return only the affected balances."""
    deltas_df = lines_df.select(
        "customer_id",
        *alias_columns(
            currency=F.coalesce("currency", F.lit(config.local_currency)),
            line_count=F.lit(1),
            billed=F.when(is_debit(), F.col("amount")),
            received=F.when(is_credit(), F.col("amount")),
            last_journal_date="journal_date",
        ),
    )
    return (
        union_all([deltas_df, semi_join(balances_df, deltas_df, ACCOUNT_KEYS)])
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            *alias_columns(
                line_count=F.sum("line_count"),
                billed=total("billed"),
                received=total("received"),
                balance=total("billed") - total("received"),
                last_journal_date=F.max("last_journal_date"),
            )
        )
    )
