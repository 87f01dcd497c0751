"""Validation rules that can reject a posting, applied before any ID or journal number is assigned."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import RejectionReason, SkipReason
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.operators.commission import count_commissions
from premium_ledger.operators.context import (
    POLICY_CONTEXT_COLUMNS,
    attach_parties,
    deduplicate_policies_by_number,
    apply_policy_defaults,
)
from premium_ledger.operators.keyed import distinct_keys
from premium_ledger.operators.receivables import resolve_ledger
from premium_ledger.sources.tables import Tables


def commission_eligibility(
    policies: DataFrame, commission_counts: DataFrame
) -> DataFrame:
    """Add ``skip_reason``, ``calc_flag`` and the number of ``commission_rows`` a posting would book.

    ``policies`` must be the output of ``resolve_ledger``.
    """
    skip_reason = (
        F.when(~F.col("receivable_found"), SkipReason.NO_RECEIVABLE)
        .when(F.col("billed_directly"), SkipReason.NO_LINE_AGENT)
        .when(F.col("commission_rows").isNull(), SkipReason.NO_COMMISSION)
    )
    earns_commission = skip_reason.isNull()
    return policies.join(commission_counts, "policy_id", "left").withColumns(
        {
            "skip_reason": skip_reason,
            "calc_flag": earns_commission.cast("int"),
            "commission_rows": F.when(
                earns_commission, F.col("commission_rows")
            ).otherwise(0),
        }
    )


def _rejection_code() -> Column:
    earns_commission = F.col("calc_flag") == 1
    return (
        F.when(F.col("is_accepted"), RejectionReason.ALREADY_PROCESSED)
        .when(F.col("policy_id").isNull(), RejectionReason.POLICY_NOT_FOUND)
        .when(F.col("policy_id") == 0, RejectionReason.POLICY_ID_MISSING)
        .when(F.col("customer_id").isNull(), RejectionReason.CUSTOMER_MISSING)
        .when(~F.col("customer_known"), RejectionReason.CUSTOMER_UNKNOWN)
        .when(
            F.col("agent_id").isNotNull() & ~F.col("agent_known"),
            RejectionReason.AGENT_UNKNOWN,
        )
        .when(~F.col("receivable_found"), RejectionReason.RECEIVABLE_NOT_FOUND)
        .when(
            earns_commission & F.col("net_premium").isNull(),
            RejectionReason.PREMIUM_MISSING,
        )
        .when(
            earns_commission & F.col("agent_id").isNull(),
            RejectionReason.COMMISSION_AGENT_MISSING,
        )
    )


def with_rejection_codes(
    policy_numbers: DataFrame, assessed: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Join distinct ``policy_numbers`` to their assessed policies and add ``error_code``, null if valid."""
    accepted_keys = distinct_keys(accepted, "policy_number").withColumn(
        "is_accepted", F.lit(True)
    )
    return (
        policy_numbers.join(accepted_keys, "policy_number", "left")
        .join(assessed, "policy_number", "left")
        .withColumn("error_code", _rejection_code())
    )


def validate_policies(
    policy_numbers: DataFrame,
    tables: Tables,
    posting_date: date,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Return whether each distinct policy can be posted on ``posting_date``, and its first rejection code."""
    policies = deduplicate_policies_by_number(
        tables["policies"], *POLICY_CONTEXT_COLUMNS
    )
    unpaid = policies.join(
        distinct_keys(tables["accepted"], "policy_number"), "policy_number", "left_anti"
    )
    commission_counts = count_commissions(unpaid, tables, posting_date, config)
    assessed = (
        apply_policy_defaults(unpaid, config)
        .transform(attach_parties, tables["parties"], config)
        .transform(resolve_ledger, tables, config)
        .transform(commission_eligibility, commission_counts)
    )
    results = with_rejection_codes(
        distinct_keys(policy_numbers, "policy_number"), assessed, tables["accepted"]
    )
    return results.select(
        "policy_number", F.col("error_code").isNull().alias("is_valid"), "error_code"
    )
