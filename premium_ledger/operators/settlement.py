"""Net receipts against debit notes and settle the outstanding balances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus, CollectionType, JournalLine
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import literal_columns, alias_columns
from premium_ledger.functions.dates import time_literal
from premium_ledger.functions.lists import coalesce_to_empty_array
from premium_ledger.operators.documents import history_entry
from premium_ledger.operators.keyed import with_match_flag, semi_join, lookup
from premium_ledger.operators.numbering import is_receipt
from premium_ledger.operators.receivables import debit_notes
from premium_ledger.sources.tables import Tables

DUE_COLUMNS = ("due_amount_fc", "due_amount_lc", "due_details")


class NettingChoice:
    KEPT = "KEPT"
    REPLACED = "REPLACED"
    SKIPPED = "SKIPPED"


def nettings(receipts: DataFrame) -> DataFrame:
    """Net each receipt against its debit note for the full premium, regardless of the amount due."""
    return receipts.select(
        "netting_id",
        "debit_trn_id",
        "invoice_serial",
        "created_at",
        *alias_columns(receipt_trn_id="trn_id", amount="premium", amount_lc="premium"),
        *literal_columns(
            debit_line=JournalLine.DEBIT_NOTE_RECEIVABLE,
            receipt_line=JournalLine.RECEIPT_RECEIVABLE,
        ),
    )


def netting_log(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "netting_id",
        "collection_id",
        F.col("trn_id").alias("receipt_trn_id"),
        "created_at",
    )


def settle_dues(paid_policies: DataFrame, tables: Tables) -> DataFrame:
    """Return all debit notes of the paid policies, including shared notes, with balances set to zero."""
    paid_vouchers = lookup(tables["vouchers"], paid_policies, "policy_id", "left_semi")
    paid_note_ids = paid_vouchers.select(F.col("trn_id").alias("id"))
    zero_balance = F.struct(*literal_columns(due_amount_fc=0, due_amount_lc=0))
    return semi_join(
        debit_notes(tables["gl_transactions"]), paid_note_ids, "id"
    ).withColumns(
        {
            "due_amount_fc": F.lit(0),
            "due_amount_lc": F.lit(0),
            "due_details": F.array_repeat(zero_balance, F.array_size("due_details")),
        }
    )


def settle_invoices(netted: DataFrame, invoices: DataFrame) -> DataFrame:
    """Zero the amount due on invoices matching ``invoice_serial``. A note's other invoices stay open."""
    serials = netted.select(F.col("invoice_serial").alias("serial"))
    return semi_join(invoices, serials, "serial").withColumn("due_amount", F.lit(0))


def resolve_netting_invoice(collections: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return posted collections with the invoice to net (``netting_serial``) and the lookup ``outcome``.

    If the invoice no longer exists, fall back to the latest invoice of the collection's debit note.
    """
    posted = collections.filter(F.col("status") == CollectionStatus.POSTED)
    serials = invoices.select(F.col("serial").alias("invoice_serial"))
    latest_serials = invoices.groupBy(F.col("trn_id").alias("debit_trn_id")).agg(
        F.max("serial").alias("latest_serial")
    )
    outcome = (
        F.when(F.zeroifnull("invoice_serial") == 0, NettingChoice.SKIPPED)
        .when(F.col("invoice_exists"), NettingChoice.KEPT)
        .when(F.col("latest_serial") != 0, NettingChoice.REPLACED)
        .otherwise(NettingChoice.SKIPPED)
    )
    netting_serial = F.when(
        F.col("outcome") == NettingChoice.KEPT, F.col("invoice_serial")
    ).when(F.col("outcome") == NettingChoice.REPLACED, F.col("latest_serial"))
    return (
        lookup(
            with_match_flag(posted, serials, "invoice_serial", "invoice_exists"),
            latest_serials,
            "debit_trn_id",
        )
        .withColumn("outcome", outcome)
        .select(*collections.columns, "outcome", netting_serial.alias("netting_serial"))
    )


def is_full_collection() -> Column:
    return F.col("collection_type") == CollectionType.FULL


def close_collections(
    tables: Tables, as_of: datetime, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Return the posted collections that have a receipt and an invoice to net, marked as netted."""
    first_receipts = (
        tables["gl_transactions"]
        .filter(is_receipt())
        .groupBy("collection_id")
        .agg(
            F.min("id").alias("receipt_id"),
            F.min_by(F.col("source").contains(config.receipt_source), "id").alias(
                "by_cashier"
            ),
        )
        .withColumnRenamed("collection_id", "id")
    )
    nettable = resolve_netting_invoice(
        tables["collections"], tables["invoices"]
    ).filter(F.col("outcome") != NettingChoice.SKIPPED)
    should_link_receipt = is_full_collection() & F.col("by_cashier")
    netted_entry = history_entry(CollectionStatus.NETTED, time_literal(as_of))
    return (
        nettable.join(first_receipts, "id")
        .withColumns(
            {
                "status": F.lit(CollectionStatus.NETTED),
                "trn_id": F.when(should_link_receipt, F.col("receipt_id")).otherwise(
                    F.col("trn_id")
                ),
                "history": F.array_append(
                    coalesce_to_empty_array("history"), netted_entry
                ),
            }
        )
        .select(*tables["collections"].columns)
    )
