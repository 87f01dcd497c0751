"""Financial statements covering earnings, payments and outstanding balances."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.queries import NEXT_RUN
from premium_ledger.reports import accounts, receivables
from premium_ledger.sources.warehouse import open_tables


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening balance, movements and closing balance per account and month."""
    return accounts.trial_balance(open_tables(spark, data_dir)["gl_lines"])


def agent_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission earned and paid per agent and journal, with the running balance."""
    return accounts.agent_statement(open_tables(spark, data_dir)["gl_lines"])


def withheld_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and year-to-date tax withheld from each agent."""
    return accounts.withheld_tax_report(open_tables(spark, data_dir))


def commission_expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission-to-revenue ratio by year and cost centre, with all subtotals."""
    return accounts.commission_expense_rollup(open_tables(spark, data_dir)["gl_lines"])


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Return each customer's unpaid premium by aging bucket."""
    return receivables.receivables_aging(open_tables(spark, data_dir), as_of)


def revalue_open_receivables(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Compute the exchange gain or loss on each open foreign-currency debit note."""
    return receivables.revalue_open_receivables(open_tables(spark, data_dir), as_of)


def allocate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each customer's payments to their debit notes in FIFO order."""
    return receivables.allocate_receipts(open_tables(spark, data_dir)["gl_lines"])


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster policies that share debit notes and return each policy's cluster and its amount due."""
    return receivables.settlement_clusters(open_tables(spark, data_dir))


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's group of linked policyholders and payers, with the group's unpaid premium."""
    return receivables.payer_groups(open_tables(spark, data_dir))
