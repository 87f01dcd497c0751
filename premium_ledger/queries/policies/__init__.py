"""Policy lookups and validation against the register and the ledger before posting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.functions.columns import alias_columns
from premium_ledger.operators import context, receivables
from premium_ledger.operators.keyed import union_all
from premium_ledger.plans.posting import screen_policies
from premium_ledger.queries import NEXT_RUN
from premium_ledger.reports.desk import find_policies
from premium_ledger.sources.warehouse import Warehouse, open_tables


def lookup_policies(
    spark: SparkSession, data_dir: str, numbers: Sequence[str] | None = None
) -> DataFrame:
    """Look up the policy, first insured subject and billed party for ``numbers`` or each find request."""
    return find_policies(open_tables(spark, data_dir), numbers)


def policy_context(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Return the payer, agent, branch, defaults and exchange rate that each policy would be posted with."""
    tables = open_tables(spark, data_dir)
    policies = context.deduplicate_policies_by_number(
        tables["policies"], *context.POLICY_CONTEXT_COLUMNS
    )
    return context.build_policy_context(policies, tables, as_of).select(
        "policy_number",
        "policy_id",
        "customer_id",
        "payee",
        "agent_id",
        "currency",
        "premium",
        "payment_method",
        "branch_id",
        "exrate",
    )


def resolve_receivable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the debit note and invoice that each policy's payment would settle."""
    tables = open_tables(spark, data_dir)
    return receivables.resolve_receivable(
        context.select_policies_by_id(tables["policies"]), tables
    ).select(
        "policy_id",
        *alias_columns(
            trn_id="debit_trn_id",
            invoice_serial="invoice_serial",
            found="receivable_found",
        ),
    )


def resolve_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cost centre that each policy's commission is charged to."""
    tables = open_tables(spark, data_dir)
    policies = context.select_policies_by_id(tables["policies"])
    return receivables.resolve_cost_center(policies, tables).select(
        "policy_id", "cpc_id"
    )


def validate_policies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEXT_RUN,
    state_dir: str | None = None,
) -> DataFrame:
    """Validate each registered or staged policy number for posting, reporting the first failure if any."""
    tables = open_tables(spark, data_dir)
    numbers = union_all(
        tables[name].select("policy_number") for name in ("policies", "staging")
    )
    return screen_policies(Warehouse(spark, data_dir, state_dir), numbers, as_of)
