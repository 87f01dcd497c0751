"""Read-only phase of a posting run: validate requests and compute their amounts.

Requests have a ``request_id``, a ``policy_number`` and a ``created_at``, and are processed oldest first.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import RejectionReason, StagingFlag, Status
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.dates import time_literal
from premium_ledger.operators.commission import compute_posting_amounts
from premium_ledger.operators.context import (
    POLICY_CONTEXT_COLUMNS,
    deduplicate_policies_by_number,
    build_policy_context,
)
from premium_ledger.operators.keyed import lookup
from premium_ledger.operators.receivables import resolve_ledger
from premium_ledger.operators.scope import prune_to_policy_numbers, number_sieve
from premium_ledger.operators.staging import pending_rows
from premium_ledger.operators.validation import (
    commission_eligibility,
    with_rejection_codes,
)
from premium_ledger.session import pin, run_concurrently
from premium_ledger.sources.tables import Tables, read_filtered

REQUEST_ORDER = ["created_at", "request_id"]
OUTCOME_COLUMNS = (
    "request_id",
    "policy_number",
    "status",
    "error_code",
    "collection_id",
    "collection_serial",
)
POSTED_COLUMNS = (
    "policy_id",
    "customer_id",
    "agent_id",
    "payee",
    "branch_id",
    "payment_method",
    "currency",
    "exrate",
    "premium",
    "debit_trn_id",
    "invoice_serial",
    "cpc_id",
    "calc_flag",
)


@dataclass(frozen=True)
class Assessment:
    """Materialized validation results for a batch of requests.

    ``verdicts`` has one row per requested policy number, with its earliest request (``queued``), its
    ``error_code`` and the columns needed to build its documents. ``commissions`` holds the commissions
    the policies would earn, and ``reached`` holds the tables pruned to the requested policies.
    """

    requests: DataFrame
    verdicts: DataFrame
    commissions: DataFrame
    reached: Tables

    @property
    def valid(self) -> DataFrame:
        return self.verdicts.filter(F.col("error_code").isNull()).drop(
            "error_code", "is_accepted"
        )


def get_pending_requests(staging: DataFrame, tables: Tables) -> DataFrame:
    """Return the pending rows of ``staging`` as posting requests."""
    pending_filter = number_sieve(
        staging.filter(F.col("processed_flag") == StagingFlag.PENDING)
    )
    accepted = read_filtered(tables, "accepted", "policy_number", pending_filter)
    return pending_rows(staging, accepted).withColumnRenamed("staging_id", "request_id")


def get_outcomes(tables: Tables, request_kind: str) -> DataFrame:
    """Return the stored outcomes for ``request_kind``. Each kind has its own request ID namespace."""
    return tables["posting_outcomes"].filter(F.col("request_kind") == request_kind)


def filter_unprocessed_requests(
    requests: DataFrame, tables: Tables, request_kind: str
) -> DataFrame:
    processed = get_outcomes(tables, request_kind).withColumnRenamed(
        "requested_at", "created_at"
    )
    return requests.join(processed, REQUEST_ORDER, "left_anti")


def assess_requests(
    requests: DataFrame,
    tables: Tables,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
) -> Assessment:
    requests = pin(requests.select("policy_number", *REQUEST_ORDER))
    pruned_tables = prune_to_policy_numbers(tables, requests)
    policies = deduplicate_policies_by_number(
        pruned_tables["policies"], *POLICY_CONTEXT_COLUMNS
    )
    commissions, resolved = run_concurrently(
        requests.sparkSession,
        [
            lambda: pin(
                compute_posting_amounts(policies, pruned_tables, as_of, config)
            ),
            lambda: pin(
                resolve_ledger(
                    build_policy_context(policies, pruned_tables, as_of, config),
                    pruned_tables,
                    config,
                )
            ),
        ],
    )
    commission_counts = commissions.groupBy("policy_id").agg(
        F.count("*").alias("commission_rows")
    )
    first_requests = requests.groupBy("policy_number").agg(
        F.min(F.struct(*REQUEST_ORDER)).alias("queued")
    )
    validated = with_rejection_codes(
        first_requests,
        commission_eligibility(resolved, commission_counts),
        pruned_tables["accepted"],
    )
    validated = pin(
        validated.select(
            "policy_number", "queued", "is_accepted", "error_code", *POSTED_COLUMNS
        )
    )
    return Assessment(requests, validated, commissions, pruned_tables)


def request_outcomes(
    assessment: Assessment,
    collections: DataFrame,
    as_of: datetime,
    accepted_status: str = Status.ERROR,
) -> DataFrame:
    """Return the outcome of each request.

    ``collections`` provides the ``collection_id`` and ``collection_serial`` of each valid policy number.
    Only the first request for a valid number succeeds; duplicates are rejected as already processed.
    """
    policy_results = assessment.verdicts.select(
        "policy_number", "is_accepted", "error_code", "queued"
    ).join(
        collections.select("policy_number", "collection_id", "collection_serial"),
        "policy_number",
        "left",
    )
    is_success = F.col("error_code").isNull() & (
        F.col("request_id") == F.col("queued.request_id")
    )
    status = (
        F.when(is_success, Status.SUCCESS)
        .when(F.col("is_accepted"), accepted_status)
        .otherwise(Status.ERROR)
    )
    error_code = F.when(
        F.col("policy_number").isNull(), RejectionReason.POLICY_NOT_FOUND
    ).when(
        ~is_success, F.coalesce("error_code", F.lit(RejectionReason.ALREADY_PROCESSED))
    )
    return lookup(assessment.requests, policy_results, "policy_number").select(
        "request_id",
        "policy_number",
        status.alias("status"),
        error_code.alias("error_code"),
        F.when(is_success, F.col("collection_id")).alias("collection_id"),
        F.when(is_success, F.col("collection_serial")).alias("collection_serial"),
        F.col("created_at").alias("requested_at"),
        time_literal(as_of).alias("processed_at"),
    )
