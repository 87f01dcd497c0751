"""Assign ids, gap-free journal numbers and segment codes, and resolve the agent of each receipt."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.dates import day_literal, truncate_to_day, time_literal
from premium_ledger.functions.journals import commission_accounts, segment_code
from premium_ledger.operators.keyed import (
    broadcast_if_small,
    with_match_flag,
    highest,
    lookup,
)
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.operators.receivables import select_journal_columns
from premium_ledger.operators.series import (
    SERIES_COLUMNS,
    last_values,
    compute_high_water_marks,
    get_high_water_marks,
)
from premium_ledger.operators.setup import COUNTER_ROW, SERIES, journal_counters
from premium_ledger.schemas import ID
from premium_ledger.session import run_concurrently
from premium_ledger.sources.tables import Tables

CREDIT_NOTE_ORDER = [
    "comm_type",
    "voucher_id",
    "from_day",
    "to_day",
    "percentage",
    "tax_per",
]
NOTE_SERIES = "commission_note_id"


class DraftStatus:
    OK = "OK"
    COLLISION = "COLLISION"
    INVALID = "INVALID"


@dataclass(frozen=True)
class HighWaterMarks:
    """The last value of every series that a posting run continues from."""

    collection_id: int
    collection_serial: int
    invoice_serial: int
    accepted_id: int
    netting_id: int
    credit_note_no: int
    receipt_no: int
    trn_id: int
    credited_agent: int | None


def is_receipt() -> Column:
    return F.col("trt_code") == JournalType.RECEIPT


def _is_commission_note(config: PostingConfig) -> Column:
    has_prefix = F.col("segment_code").contains(config.credit_note_prefix)
    return (F.col("source") == config.collection_source) & has_prefix


def _get_invoiced_parties(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("trn_id").agg(
        F.min_by("customer_id", "serial").alias("party_id")
    )


def get_commission_notes(tables: Tables, config: PostingConfig = DEFAULTS) -> DataFrame:
    """Return the invoiced commission notes, each with the ``party_id`` of its first invoice."""
    headers = tables["gl_transactions"].filter(_is_commission_note(config))
    return select_journal_columns(headers, "collection_id").join(
        _get_invoiced_parties(tables["invoices"]), "trn_id"
    )


def _get_last_credited_agent(
    tables: Tables, marks: Mapping[str, int], config: PostingConfig
) -> int | None:
    """Return the party id of the latest invoiced commission note, or None if there is none."""
    notes = tables["gl_transactions"].filter(_is_commission_note(config))
    if NOTE_SERIES in marks:
        notes = notes.filter(F.col("id") >= marks[NOTE_SERIES])
    [last_note_id] = notes.agg(F.max("id")).first()
    if last_note_id is None:
        return None
    # Fast path: the latest note almost always has an invoice, which avoids joining the two tables.
    note = (
        _get_invoiced_parties(tables["invoices"])
        .filter(F.col("trn_id") == last_note_id)
        .first()
    )
    note = (
        note or get_commission_notes(tables, config).orderBy(F.desc("trn_id")).first()
    )
    return note["party_id"] if note else None


def read_high_water_marks(
    tables: Tables, fiscal_year: int, config: PostingConfig = DEFAULTS
) -> HighWaterMarks:
    def counter_value(trt_code: int) -> Column:
        in_series = (F.col("trt_code") == trt_code) & (
            F.col("fiscal_year") == fiscal_year
        )
        return F.when((F.col("kind") == COUNTER_ROW) & in_series, F.col("journal_no"))

    marks = get_high_water_marks(tables)
    ledger_setup = tables["ledger_setup"]
    last_ids, agent_id, (credit_note_no, receipt_no) = run_concurrently(
        ledger_setup.sparkSession,
        [
            partial(last_values, tables, marks),
            partial(_get_last_credited_agent, tables, marks, config),
            partial(
                highest,
                ledger_setup,
                counter_value(JournalType.CREDIT_NOTE),
                counter_value(JournalType.RECEIPT),
            ),
        ],
    )
    return HighWaterMarks(
        **last_ids,
        credit_note_no=credit_note_no,
        receipt_no=receipt_no,
        credited_agent=agent_id
    )


def advance_series_marks(journals: DataFrame) -> DataFrame:
    """Compute the high-water marks that let the next run skip rows up to these journals."""
    series_columns = {name: name for name in SERIES_COLUMNS} | {
        "invoice_serial": "new_invoice_serial",
        NOTE_SERIES: F.when(~is_receipt(), F.col("trn_id")),
    }
    return compute_high_water_marks(journals, **series_columns)


def number_journals(
    policies: DataFrame,
    commissions: DataFrame,
    marks: HighWaterMarks,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Return one row per journal of a posting run, with its policy columns and all assigned ids.

    ``policies`` holds the valid policies, with their queue sort key in ``queued``. Each gets one credit
    note per commission earned, followed by a receipt. Every series is derived from a journal's
    position and the number of preceding receipts, so only one sort is needed.
    """
    credit_notes = lookup(
        commissions.drop("exrate"),
        policies.filter(F.col("calc_flag") == 1),
        "policy_id",
        "inner",
    )
    journals = credit_notes.withColumn(
        "trt_code", F.lit(JournalType.CREDIT_NOTE)
    ).unionByName(
        policies.withColumn("trt_code", F.lit(JournalType.RECEIPT)),
        allowMissingColumns=True,
    )
    ranked = with_running_aggregates(
        journals,
        ["queued.created_at", "queued.request_id", is_receipt(), *CREDIT_NOTE_ORDER],
        sums={"receipts_before": is_receipt().cast(ID)},
        latest={"credited_agent": F.when(~is_receipt(), F.col("agent_id"))},
    )

    position = F.col("position")
    policy_rank = F.col("receipts_before") + 1
    journal_no = F.when(is_receipt(), policy_rank + marks.receipt_no).otherwise(
        position - F.col("receipts_before") + marks.credit_note_no
    )
    if config.receipt_agent == "own":
        credited_agent = F.when(F.col("calc_flag") == 1, F.col("agent_id"))
    else:
        credited_agent = F.coalesce("credited_agent", F.lit(marks.credited_agent))
    return ranked.withColumns(
        {
            "collection_id": policy_rank + marks.collection_id,
            "collection_serial": policy_rank + marks.collection_serial,
            "accepted_id": policy_rank + marks.accepted_id,
            "netting_id": policy_rank + marks.netting_id,
            "trn_id": position + marks.trn_id,
            "new_invoice_serial": position + marks.invoice_serial,
            "journal_no": journal_no,
            "segment_code": segment_code(
                F.col("trt_code"), day_literal(as_of), journal_no, config
            ),
            "receipt_agent_id": F.coalesce(credited_agent, "customer_id"),
            "commission": commission_accounts(F.col("comm_type"), config),
            "created_at": time_literal(as_of),
        }
    ).drop("position", "receipts_before", "credited_agent")


def find_segment_code_collisions(
    journals: DataFrame, gl_transactions: DataFrame
) -> DataFrame:
    """Return the new journals whose ``segment_code`` already exists in the ledger."""
    return journals.join(
        gl_transactions.select("segment_code"), "segment_code", "left_semi"
    )


def advance_journal_counters(headers: DataFrame) -> DataFrame:
    """Build counter rows holding the highest newly assigned journal number in each series."""
    return (
        headers.groupBy(*SERIES)
        .agg(F.max("journal_no").alias("journal_no"))
        .withColumn("kind", F.lit(COUNTER_ROW))
    )


def assign_journal_numbers(
    tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Compute the proposed number, segment code and ``DraftStatus`` of each unnumbered journal.

    Numbers continue from the stored counter for the journal's type and fiscal year, ordered by date and id.
    """
    ledger = tables["gl_transactions"]
    drafts = select_journal_columns(
        ledger.filter(F.col("journal_no").isNull()), "trt_code", "journal_date"
    )
    has_series = F.col("trt_code").isin(JournalType.RECEIPT, JournalType.CREDIT_NOTE)
    is_valid = (has_series & F.col("journal_date").isNotNull()).eqNullSafe(True)

    valid_drafts = drafts.filter(is_valid).withColumn(
        "fiscal_year", F.year("journal_date")
    )
    counters = broadcast_if_small(journal_counters(tables["ledger_setup"]))
    code = segment_code(
        F.col("trt_code"), truncate_to_day("journal_date"), F.col("journal_no"), config
    )
    numbered = (
        with_running_aggregates(valid_drafts, ["journal_date", "trn_id"], SERIES)
        .join(counters, SERIES, "left")
        .withColumn("journal_no", F.zeroifnull("journal_no") + F.col("position"))
        .withColumn("segment_code", code)
    )
    status = F.when(F.col("is_taken"), DraftStatus.COLLISION).otherwise(DraftStatus.OK)
    checked_drafts = with_match_flag(
        numbered, ledger, "segment_code", "is_taken"
    ).select("trn_id", status.alias("status"), *SERIES, "journal_no", "segment_code")
    invalid_drafts = drafts.filter(~is_valid).select(
        "trn_id", F.lit(DraftStatus.INVALID).alias("status")
    )
    return checked_drafts.unionByName(invalid_drafts, allowMissingColumns=True)


def receipt_agent(tables: Tables, config: PostingConfig = DEFAULTS) -> DataFrame:
    """Resolve each receipt's agent as the party of the latest preceding commission note.

    ``agent_id`` considers all notes, and ``own_agent_id`` only those of the receipt's collection.
    Both fall back to the collection's customer if there is no such note.
    """
    notes = get_commission_notes(tables, config).withColumn(
        "note", F.struct("trn_id", "party_id")
    )
    receipts = select_journal_columns(
        tables["gl_transactions"].filter(is_receipt()), "collection_id"
    )
    timeline = receipts.unionByName(notes.drop("party_id"), allowMissingColumns=True)

    order_by = ["trn_id", F.col("note").isNotNull()]
    timeline = with_running_aggregates(
        timeline, order_by, latest={"any_note": F.col("note")}
    ).drop("position")
    timeline = with_running_aggregates(
        timeline, order_by, ["collection_id"], latest={"own_note": F.col("note")}
    )

    customers = tables["collections"].select(
        F.col("id").alias("collection_id"), "customer_id"
    )
    own_party = F.when(F.col("collection_id").isNotNull(), F.col("own_note.party_id"))
    return lookup(
        timeline.filter(F.col("note").isNull()), customers, "collection_id"
    ).select(
        "trn_id",
        F.col("any_note.trn_id").alias("credit_note_id"),
        F.coalesce("any_note.party_id", "customer_id").alias("agent_id"),
        F.coalesce(own_party, "customer_id").alias("own_agent_id"),
    )
