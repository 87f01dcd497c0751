"""Build the subledger records for a posting: collection documents, accruals and accepted policies.

The builders are projections of the journals after ID assignment. ``receipts`` has one row per
collection, and ``credit_notes`` has one row per commission.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus, CollectionType, JournalLine, Side
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import literal_columns, alias_columns
from premium_ledger.functions.dates import truncate_to_day
from premium_ledger.functions.money import percent_to_fraction, to_local_currency

STATUS_SEQUENCE = (
    CollectionStatus.CREATED,
    CollectionStatus.POSTING,
    CollectionStatus.POSTED,
    CollectionStatus.NETTED,
)


def history_entry(status: int, created_at: Column) -> Column:
    return F.struct(F.lit(status).alias("status"), created_at.alias("created_at"))


def build_collection_headers(
    receipts: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build headers in their final state: netted, linked to the receipt, with full status history."""
    status_history = F.array(
        *(history_entry(status, F.col("created_at")) for status in STATUS_SEQUENCE)
    )
    return receipts.select(
        "policy_number",
        "customer_id",
        "branch_id",
        "trn_id",
        "debit_trn_id",
        "invoice_serial",
        "payment_method",
        "currency",
        "exrate",
        "calc_flag",
        "created_at",
        *alias_columns(
            id="collection_id",
            serial="collection_serial",
            total_debit="premium",
            status_date="created_at",
            history=status_history,
        ),
        *literal_columns(
            status=CollectionStatus.NETTED,
            collection_type=CollectionType.FULL,
            total_credit=0,
            trans_type=config.collection_trans_type,
            source=config.collection_source,
            cashier_id=config.collection_cashier,
            created_by=config.posting_user,
        ),
    )


def collection_lines(receipts: DataFrame) -> DataFrame:
    """Build one line per collection that settles its debit note line and invoice in full."""
    return receipts.select(
        "collection_id",
        "debit_trn_id",
        "invoice_serial",
        "exrate",
        *alias_columns(
            amount="premium", paid_amount="premium", virtual_due_amount="premium"
        ),
        *literal_columns(debit_line=JournalLine.DEBIT_NOTE_RECEIVABLE, due_amount=0),
    )


def collection_payments(
    receipts: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build one payment record per collection with its payment method, payer and receiving bank."""
    local_amount = to_local_currency("premium", "exrate")
    return receipts.select(
        "collection_id",
        "payment_method",
        "payee",
        "customer_id",
        "currency",
        "exrate",
        "created_at",
        *alias_columns(
            amount="premium",
            due_amount="premium",
            amount_lc=local_amount,
            amount_after_exclusions=local_amount,
        ),
        *literal_columns(
            serial=1,
            account_code=config.payment_account,
            bank_code=config.bank_code,
            bank_branch_code=config.bank_branch_code,
        ),
    )


def collection_summaries(
    receipts: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build each collection's ledger summary: a single credit to the receivable account."""
    return receipts.select(
        "collection_id",
        "customer_id",
        "agent_id",
        "debit_trn_id",
        "invoice_serial",
        "currency",
        "exrate",
        "created_at",
        *alias_columns(
            amount="premium", amount_lc=to_local_currency("premium", "exrate")
        ),
        *literal_columns(
            dr_cr=Side.CREDIT,
            account_code=config.receivable_account,
            debit_line=JournalLine.DEBIT_NOTE_RECEIVABLE,
        ),
    )


def build_commission_accruals(credit_notes: DataFrame) -> DataFrame:
    """Build one expense accrual per commission, charged to the policy's cost centre."""
    return credit_notes.select(
        "collection_id",
        "comm_type",
        "commission.debit_account",
        "commission.credit_account",
        "customer_id",
        "agent_id",
        "cpc_id",
        "currency",
        "exrate",
        *alias_columns(
            credit_note_id="trn_id",
            serial="commission.accrual_serial",
            parent_trn_id="debit_trn_id",
            comm_perc=percent_to_fraction("percentage"),
            amount="amt",
            amount_lc="amt_lc",
            paid_amount="amt_lc",
        ),
    )


def accrual_details(credit_notes: DataFrame) -> DataFrame:
    """Build the tax details for each accrual, linked to that accrual's credit note."""
    return credit_notes.select(
        "collection_id",
        "payment_method",
        *alias_columns(
            credit_note_id="trn_id",
            serial="commission.accrual_serial",
            amount="amt",
            tax_perc=percent_to_fraction("tax_per"),
            tax_amount="tax",
            due_date=truncate_to_day("created_at"),
        ),
    )


def build_accepted_policies(receipts: DataFrame) -> DataFrame:
    """Build the ``accepted`` rows that prevent a policy from being posted twice."""
    return receipts.select(
        F.col("accepted_id").alias("id"),
        "policy_number",
        "collection_id",
        "collection_serial",
        "created_at",
    )


def explode_status_history(collections: DataFrame) -> DataFrame:
    """Explode each collection's ``history`` array into one row per non-null entry."""
    entries = F.inline(F.array_compact("history"))
    return collections.select(F.col("id").alias("collection_id"), entries)
