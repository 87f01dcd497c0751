"""Build the ledger output of a posting run: journal headers, double-entry lines, open items and audit log.

Each function is a projection of the numbered ``journals``, or of their ``credit_notes`` or
``receipts`` subset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import (
    InvoiceStatus,
    JournalKind,
    JournalType,
    JournalLine,
    Side,
)
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import literal_columns, alias_columns
from premium_ledger.functions.dates import truncate_to_day, fiscal_period
from premium_ledger.functions.journals import journal_notes
from premium_ledger.functions.money import DECIMAL_PLACES, percent_to_fraction
from premium_ledger.operators.numbering import is_receipt


def _when_receipt(*, receipt, credit_note) -> Column:
    return F.when(is_receipt(), receipt).otherwise(credit_note)


def _journal_amount() -> Column:
    """Return the journal amount: in policy currency for receipts, in local currency for credit notes."""
    return _when_receipt(receipt=F.col("premium"), credit_note=F.col("amt_lc"))


def _line_struct(
    serial: int, dr_cr: int, account_code: Column | int, **fields
) -> Column:
    return F.struct(
        *literal_columns(
            serial=serial, dr_cr=dr_cr, account_code=account_code, **fields
        )
    )


def build_journal_headers(
    journals: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build a posted header row for each credit note and receipt."""
    notes = journal_notes(
        F.col("trt_code"), F.col("commission.name"), F.col("collection_serial"), config
    )
    return journals.select(
        "trt_code",
        "commission.sub_type",
        "journal_no",
        "segment_code",
        "collection_id",
        "created_at",
        *fiscal_period(F.col("created_at")),
        *alias_columns(
            id="trn_id",
            journal_date="created_at",
            total_amount=_journal_amount(),
            notes=notes,
            source=_when_receipt(
                receipt=config.receipt_source, credit_note=config.collection_source
            ),
            branch_id=_when_receipt(
                receipt=F.col("branch_id"), credit_note=config.default_branch
            ),
            cashier_id=_when_receipt(receipt=config.receipt_cashier, credit_note=None),
        ),
        *literal_columns(is_posted=1, created_by=config.posting_user),
    )


def build_credit_note_lines(
    credit_notes: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build lines that debit the expense, credit the net amount to the agent and the rest to the tax account.

    The tax line is emitted only for a positive tax, so the credit note for a refunded premium does not balance.
    """
    agent_id = F.col("agent_id")
    cost_center = F.col("cpc_id")
    lines = F.array(
        _line_struct(
            JournalLine.CREDIT_NOTE_PAYABLE,
            Side.CREDIT,
            config.commission_payable_account,
            amount=F.col("net"),
            agent_id=agent_id,
            cpc_id=None,
            tax_perc=None,
        ),
        _line_struct(
            JournalLine.CREDIT_NOTE_TAX,
            Side.CREDIT,
            config.tax_account,
            amount=F.col("tax"),
            agent_id=None,
            cpc_id=cost_center,
            tax_perc=percent_to_fraction("tax_per"),
        ),
        _line_struct(
            JournalLine.CREDIT_NOTE_EXPENSE,
            Side.DEBIT,
            F.col("commission.debit_account"),
            amount=F.col("amt_lc"),
            agent_id=None,
            cpc_id=cost_center,
            tax_perc=None,
        ),
    )
    return (
        credit_notes.select(
            "trn_id",
            "trt_code",
            "policy_number",
            truncate_to_day("created_at").alias("journal_date"),
            *literal_columns(
                currency=config.local_currency,
                exrate=1,
                branch_id=config.default_branch,
                is_deleted=0,
            ),
            F.inline(lines),
        )
        .filter(
            (F.col("serial") != JournalLine.CREDIT_NOTE_TAX) | (F.col("amount") > 0)
        )
        .withColumn("amount_lc", F.col("amount"))
    )


def build_receipt_lines(
    receipts: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build lines that debit cash and credit the customer's receivable. ``amount_lc`` is left unconverted."""
    lines = F.array(
        _line_struct(
            JournalLine.RECEIPT_CASH,
            Side.DEBIT,
            config.cash_account,
            customer_id=None,
            agent_id=None,
        ),
        _line_struct(
            JournalLine.RECEIPT_RECEIVABLE,
            Side.CREDIT,
            config.receivable_account,
            customer_id=F.col("customer_id"),
            agent_id=F.col("receipt_agent_id"),
        ),
    )
    return receipts.select(
        "trn_id",
        "trt_code",
        "payment_method",
        "payee",
        "currency",
        *alias_columns(
            amount="premium",
            amount_lc="premium",
            exrate=F.round("exrate", DECIMAL_PLACES),
            journal_date=truncate_to_day("created_at"),
        ),
        *literal_columns(branch_id=config.default_branch, is_deleted=0),
        F.inline(lines),
    )


def _build_open_items(
    journals: DataFrame,
    line_serial: int,
    party_col: str,
    amount_col: str,
    exrate: Column,
) -> DataFrame:
    posting_date = truncate_to_day("created_at")
    return journals.select(
        "trn_id",
        *alias_columns(
            serial="new_invoice_serial",
            customer_id=party_col,
            amount=amount_col,
            amount_lc=amount_col,
            due_amount=amount_col,
            exrate=exrate,
            due_date=posting_date,
            status_date=posting_date,
        ),
        *literal_columns(
            line_serial=line_serial,
            trt_code=JournalType.CREDIT_NOTE,
            status=InvoiceStatus.OPEN,
            due_amount_fc=0,
        ),
    )


def build_credit_note_invoices(credit_notes: DataFrame) -> DataFrame:
    """Build an open item for the net amount payable to the agent on each credit note."""
    return _build_open_items(
        credit_notes,
        JournalLine.CREDIT_NOTE_PAYABLE,
        "agent_id",
        "net",
        F.col("exrate"),
    )


def build_receipt_invoices(receipts: DataFrame) -> DataFrame:
    """Build the customer's open item for each receipt. It is a credit, so it uses the credit note type."""
    exrate = F.round("exrate", DECIMAL_PLACES)
    return _build_open_items(
        receipts, JournalLine.RECEIPT_RECEIVABLE, "customer_id", "premium", exrate
    )


def invoice_links(credit_notes: DataFrame) -> DataFrame:
    """Link each credit note and its invoice to the originating debit note and invoice."""
    return credit_notes.select(
        "policy_number",
        "debit_trn_id",
        "created_at",
        *alias_columns(
            credit_note_id="trn_id",
            credit_invoice_serial="new_invoice_serial",
            debit_invoice_serial="invoice_serial",
        ),
    )


def transaction_log(journals: DataFrame) -> DataFrame:
    """Build one audit log row per journal."""
    tran_type = _when_receipt(
        receipt=JournalKind.RECEIPT, credit_note=JournalKind.CREDIT_NOTE
    )
    return journals.select(
        "trn_id",
        "collection_id",
        "collection_serial",
        "policy_number",
        "comm_type",
        "journal_no",
        "segment_code",
        "created_at",
        *alias_columns(tran_type=tran_type, amount=_journal_amount()),
    )
