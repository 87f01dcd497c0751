"""Read-only queries for quoting, calculating and auditing agent commissions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.codes import RequestKind
from premium_ledger.operators import commission, quotes, validation
from premium_ledger.operators.context import select_policies_by_id
from premium_ledger.operators.receivables import resolve_ledger
from premium_ledger.queries import NEXT_RUN
from premium_ledger.reports import commissions as reports
from premium_ledger.sources.desk import select_requests
from premium_ledger.sources.warehouse import open_tables


def calculate_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate commission and tax per rule for each policy and payment date in the quote requests."""
    tables = open_tables(spark, data_dir)
    return quotes.calculate_commissions(
        select_requests(tables["desk_requests"], RequestKind.QUOTE), tables
    )


def match_commission_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rules matching each quote, including those overridden by an agent-specific rule."""
    tables = open_tables(spark, data_dir)
    return quotes.explain_quotes(
        select_requests(tables["desk_requests"], RequestKind.QUOTE), tables
    )


def commission_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commissionable revenue lines for each policy and voucher."""
    tables = open_tables(spark, data_dir)
    return commission.commission_basis(
        select_policies_by_id(tables["policies"]), tables
    ).select(
        "policy_id",
        "voucher_id",
        "trn_id",
        "cpc_id",
        "account_code",
        "line_agent_id",
        "effective_date",
    )


def posting_amounts(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Compute the commission amounts that would be posted if every policy were paid at ``as_of``."""
    tables = open_tables(spark, data_dir)
    return commission.compute_posting_amounts(
        select_policies_by_id(tables["policies"]), tables, as_of
    )


def commission_eligibility(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Return each policy's commission eligibility at ``as_of``, with the skip reason if ineligible."""
    tables = open_tables(spark, data_dir)
    policies = select_policies_by_id(tables["policies"])
    commission_counts = commission.count_commissions(policies, tables, as_of)
    return validation.commission_eligibility(
        resolve_ledger(policies, tables), commission_counts
    ).select("policy_id", "calc_flag", "skip_reason", "commission_rows")


def commission_rule_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Count matches and payouts per rule across all policies to find unused and overridden rules."""
    return reports.commission_rule_usage(open_tables(spark, data_dir), as_of)


def commission_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Project each agent's unpaid commission for each day of payment delay over the next 30 days."""
    return reports.commission_outlook(open_tables(spark, data_dir), as_of)


def commission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past collections whose posted commission differs from the amount the rules calculate."""
    return reports.commission_audit(open_tables(spark, data_dir))


def commission_band_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps in the age bands of the commission rules."""
    return reports.commission_band_conflicts(
        open_tables(spark, data_dir)["commission_rules"]
    )
