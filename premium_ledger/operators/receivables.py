"""Enrich policies with ledger attributes by joining their vouchers to journals.

Lines and invoices are pre-aggregated to one row per journal. Vouchers are then joined once, so a
journal shared by many policies does not also fan out by its lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.operators.keyed import distinct_keys, lookup
from premium_ledger.sources.tables import Tables


def select_journal_columns(gl_transactions: DataFrame, *columns: str) -> DataFrame:
    return gl_transactions.select(F.col("id").alias("trn_id"), *columns)


def debit_notes(gl_transactions: DataFrame) -> DataFrame:
    return gl_transactions.filter(F.col("trt_code") == JournalType.DEBIT_NOTE)


def is_direct_billing(config: PostingConfig = DEFAULTS) -> Column:
    """Check whether a ledger line bills a premium directly. Directly billed debit notes earn no commission."""
    return (F.col("account_code") == config.receivable_account) & F.col(
        "agent_id"
    ).isNull()


def _with_first_invoice(journals: DataFrame, invoices: DataFrame) -> DataFrame:
    first_invoices = invoices.groupBy("trn_id").agg(
        F.min("serial").alias("invoice_serial")
    )
    return journals.join(first_invoices, "trn_id", "left")


def _with_first_cost_center(journals: DataFrame, gl_lines: DataFrame) -> DataFrame:
    first_cost_centers = (
        gl_lines.dropna(subset=["cpc_id"])
        .groupBy("trn_id")
        .agg(F.min(F.struct("serial", "cpc_id"))["cpc_id"].alias("cpc_id"))
    )
    return journals.join(first_cost_centers, "trn_id", "left")


def _with_direct_billing(
    journals: DataFrame, gl_lines: DataFrame, config: PostingConfig
) -> DataFrame:
    direct_billing_ids = distinct_keys(
        gl_lines.filter(is_direct_billing(config)), "trn_id"
    )
    return journals.join(
        direct_billing_ids.withColumn("billed_directly", F.lit(True)), "trn_id", "left"
    )


def _aggregate_per_policy(
    policies: DataFrame, vouchers: DataFrame, journals: DataFrame, *aggregates: Column
) -> DataFrame:
    policy_journals = lookup(
        vouchers.select("policy_id", "trn_id"), journals, "trn_id", "inner"
    )
    return policies.join(
        policy_journals.groupBy("policy_id").agg(*aggregates), "policy_id", "left"
    )


def _first_debit_note_value(column: str) -> Column:
    return F.min_by(
        column, F.when(F.col("trt_code") == JournalType.DEBIT_NOTE, F.col("trn_id"))
    )


def _receivable_aggregates() -> list[Column]:
    return [
        _first_debit_note_value("trn_id").alias("debit_trn_id"),
        _first_debit_note_value("invoice_serial").alias("invoice_serial"),
    ]


def _receivable_found() -> Column:
    return (F.zeroifnull("debit_trn_id") != 0) & (F.zeroifnull("invoice_serial") != 0)


def _cost_center_aggregate() -> Column:
    return F.min_by(
        "cpc_id", F.when(F.col("cpc_id").isNotNull(), F.col("trn_id"))
    ).alias("cpc_id")


def resolve_receivable(policies: DataFrame, tables: Tables) -> DataFrame:
    """Add each policy's first debit note, that note's first invoice, and a flag for whether both were found."""
    notes = select_journal_columns(debit_notes(tables["gl_transactions"]), "trt_code")
    notes = _with_first_invoice(notes, tables["invoices"])
    resolved = _aggregate_per_policy(
        policies, tables["vouchers"], notes, *_receivable_aggregates()
    )
    return resolved.withColumn("receivable_found", _receivable_found())


def resolve_cost_center(
    policies: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Add ``cpc_id``, the first non-null cost centre across the policy's journal lines, or the default."""
    journals = _with_first_cost_center(
        select_journal_columns(tables["gl_transactions"]), tables["gl_lines"]
    )
    resolved = _aggregate_per_policy(
        policies, tables["vouchers"], journals, _cost_center_aggregate()
    )
    return resolved.fillna(config.default_cost_center, ["cpc_id"])


def resolve_ledger(
    policies: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Add the receivable, its ``billed_directly`` flag and the cost centre in a single pass."""
    journals = (
        select_journal_columns(tables["gl_transactions"], "trt_code")
        .transform(_with_first_invoice, tables["invoices"])
        .transform(_with_first_cost_center, tables["gl_lines"])
        .transform(_with_direct_billing, tables["gl_lines"], config)
    )
    billed_directly = _first_debit_note_value("billed_directly").alias(
        "billed_directly"
    )
    aggregates = [*_receivable_aggregates(), _cost_center_aggregate(), billed_directly]
    return (
        _aggregate_per_policy(policies, tables["vouchers"], journals, *aggregates)
        .fillna({"cpc_id": config.default_cost_center, "billed_directly": False})
        .withColumn("receivable_found", _receivable_found())
    )
