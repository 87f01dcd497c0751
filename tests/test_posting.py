"""Tests for a posting run on hand-built ledger data, including reruns, failure recovery and split batches."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from premium_ledger.config import DEFAULTS
from premium_ledger.operators.assessment import get_pending_requests
from premium_ledger.plans import maintenance, posting
from premium_ledger.queries.posting import preview_pending
from premium_ledger.reports import audits
from premium_ledger.reports.commissions import commission_audit
from premium_ledger.schemas import POSTING_TABLES
from premium_ledger.sources.warehouse import Warehouse
from tests.support.books import AGENT, COVER_START, CUSTOMER, RUN_TIME, Books
from tests.support.compare import assert_same_rows, sorted_tuples

UNTAXED_AGENT = 201
LEDGER_TABLES = [
    "collections",
    "gl_transactions",
    "gl_lines",
    "invoices",
    "ledger_setup",
    "accepted",
]
REJECTIONS = {
    "missing": "POLICY_NOT_FOUND",
    "P0": "POLICY_ID_MISSING",
    "P11": "CUSTOMER_MISSING",
    "P12": "CUSTOMER_UNKNOWN",
    "P13": "AGENT_UNKNOWN",
    "P14": "RECEIVABLE_NOT_FOUND",
    "P15": "PREMIUM_MISSING",
    "P16": "COMMISSION_AGENT_MISSING",
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    books = Books(spark, tmp_path_factory.mktemp("books"))
    books.policy(1, line_agent=None, installments=2)
    books.policy(2)
    books.policy(3, currency="USD")
    books.policy(4, net_premium=-1000)
    books.policy(5, net_premium=Decimal("1.5625"), agent_id=UNTAXED_AGENT)
    books.policy(6, net_premium=None)
    books.policy(0)
    books.policy(11, customer_id=0)
    books.policy(12, acc_customer_id=999)
    books.policy(13, agent_id=999)
    books.policy(14, installments=0)
    books.policy(15, net_premium=None)
    books.policy(16, agent_id=None)
    books.policy(17)
    for policy_id in (1, 2, 3, 4, 15, 16):
        books.rule(policy_id)
    books.rule(5, percentage="1")
    books.add("parties", id=UNTAXED_AGENT)
    books.add("accepted", id=40, policy_number="P17", created_at=COVER_START)
    books.add("accepted", id=41, policy_number=None, created_at=COVER_START)
    books.add("collections", id=7, serial=507, status=5, created_at=COVER_START)
    books.rate("USD", 2)
    books.counter(2, 2026, 999_998)
    books.counter(7, 2025, 77)
    books.stage("P1", *REJECTIONS, "P2", "P3", "P2", "P4", "P5", "P6", "P17")
    books.stage("P3", flag=3)
    return books.warehouse()


@pytest.fixture(scope="module")
def posted(warehouse):
    return posting.process_pending(warehouse, RUN_TIME, run_id="first")


@pytest.fixture(scope="module")
def after(warehouse, posted):
    return warehouse.tables()


@pytest.fixture
def fresh(warehouse):
    return Warehouse(warehouse.spark, warehouse.data_dir)


def _credit_note_lines(posted, policy_number: str) -> list[tuple]:
    credit_note_df = posted["gl_lines"].filter(F.col("policy_number") == policy_number)
    lines = sorted_tuples(credit_note_df, "dr_cr", "account_code", "amount")
    return [
        (dr_cr, account_code, float(amount)) for dr_cr, account_code, amount in lines
    ]


def test_successful_requests_get_consecutive_ids_in_queue_order(posted):
    success_df = posted["posting_outcomes"].filter("status = 'SUCCESS'")
    assert sorted_tuples(
        success_df, "policy_number", "collection_id", "collection_serial"
    ) == [
        (f"P{policy_id}", 7 + policy_id, 507 + policy_id) for policy_id in range(1, 7)
    ]


def test_failed_requests_report_first_error_and_stay_pending(posted, after):
    errors_df = posted["posting_outcomes"].filter(
        "status = 'ERROR' AND collection_id IS NULL"
    )
    assert dict(
        sorted_tuples(errors_df, "policy_number", "error_code")
    ) == REJECTIONS | {"P2": "ALREADY_PROCESSED"}
    assert {number for number, in sorted_tuples(after["staging"], "policy_number")} == {
        *REJECTIONS,
        "P17",
    }


def test_tax_is_withheld_from_the_agent(posted):
    assert _credit_note_lines(posted, "P2") == [
        (1, 4616, 35),
        (2, 4508, 27.65),
        (2, 4522, 7.35),
    ]


def test_foreign_currency_commission_is_converted_but_tax_and_receipt_are_not(posted):
    assert _credit_note_lines(posted, "P3") == [
        (1, 4616, 70),
        (2, 4508, 62.65),
        (2, 4522, 7.35),
    ]
    assert sorted_tuples(
        posted["collection_payments"].filter("currency = 'USD'"), "amount_lc"
    ) == [(2000,)]
    assert sorted_tuples(
        posted["gl_lines"].filter("currency = 'USD'"), "amount_lc"
    ) == [(1000,), (1000,)]


def test_commission_rounds_half_up_without_creating_tax_line(posted):
    assert _credit_note_lines(posted, "P5") == [(1, 4616, 0.01563), (2, 4508, 0.01563)]


def test_only_credit_note_with_negative_tax_is_unbalanced(posted, after):
    assert _credit_note_lines(posted, "P4") == [(1, 4616, -35), (2, 4508, -27.65)]
    assert sorted_tuples(audits.unbalanced_journals(after), "debit") == [(-35,)]


def test_journal_numbers_reset_yearly_and_are_not_truncated(posted):
    assert [
        code
        for _, code in sorted_tuples(
            posted["transaction_log"], "trn_id", "segment_code"
        )
    ][:3] == [
        "RV-RCT-01-26-03-999999",
        "CN-COL-01-26-03-000001",
        "RV-RCT-01-26-03-1000000",
    ]


def test_run_passes_journal_number_and_commission_audits(after):
    assert audits.journal_number_gaps(after["gl_transactions"]).isEmpty()
    assert sorted_tuples(
        audits.journal_counter_drift(after), "fiscal_year", "counter_no", "state"
    ) == [
        (2025, 77, "AHEAD"),
        (2026, 4, "IN_STEP"),
        (2026, 1_000_004, "IN_STEP"),
    ]
    assert commission_audit(after).isEmpty()


def test_settles_all_debit_notes_of_policy_but_only_first_invoice(after):
    debit_notes_df = after["gl_transactions"].filter("id IN (11, 12, 111)")
    assert sorted_tuples(debit_notes_df, "id", "due_amount_lc") == [
        (11, 0),
        (12, 0),
        (111, 1000),
    ]
    invoices_df = after["invoices"].filter("serial IN (11, 12)")
    assert sorted_tuples(invoices_df, "serial", "due_amount") == [(11, 0), (12, 1000)]


def test_posted_documents_follow_accounting_conventions(posted):
    def distinct_values(table: str, *columns: str) -> set:
        return set(sorted_tuples(posted[table], *columns))

    assert distinct_values(
        "collections", "collection_type", "source", "cashier_id"
    ) == {(1, "COL", 1923)}
    assert distinct_values("collections", "total_credit", "trans_type") == {(0, 3)}
    assert distinct_values("collections", "id", "trn_id") == distinct_values(
        "netting_log", "collection_id", "receipt_trn_id"
    )
    assert distinct_values("collection_lines", "debit_line", "due_amount") == {(1, 0)}
    assert distinct_values("collection_payments", "serial", "account_code") == {
        (1, 4374)
    }
    assert distinct_values("collection_payments", "bank_code", "bank_branch_code") == {
        (142, 182)
    }
    assert distinct_values("collection_summaries", "dr_cr", "account_code") == {
        (2, 4430)
    }
    assert distinct_values("gl_lines", "branch_id", "is_deleted") == {(1241, 0)}


def test_receipt_inherits_latest_agent_unless_configured_to_use_own(posted, fresh):
    def get_receipt_agents(batch) -> list[int]:
        credits_df = batch["gl_lines"].filter("account_code = 4430")
        return [
            agent_id for _, agent_id in sorted_tuples(credits_df, "trn_id", "agent_id")
        ]

    own_agent_batch = posting.process_pending(
        fresh, RUN_TIME, replace(DEFAULTS, receipt_agent="own")
    )
    assert get_receipt_agents(posted) == [
        CUSTOMER,
        AGENT,
        AGENT,
        AGENT,
        UNTAXED_AGENT,
        UNTAXED_AGENT,
    ]
    assert get_receipt_agents(own_agent_batch) == [
        CUSTOMER,
        AGENT,
        AGENT,
        AGENT,
        UNTAXED_AGENT,
        CUSTOMER,
    ]


def test_rerun_is_idempotent(warehouse, after):
    rerun_batch = posting.process_pending(warehouse, RUN_TIME)
    assert (
        dict(
            sorted_tuples(
                rerun_batch["posting_outcomes"], "policy_number", "error_code"
            )
        )
        == REJECTIONS
    )
    for name in LEDGER_TABLES:
        assert_same_rows(warehouse.tables()[name], after[name])


def test_failed_run_exposes_no_partial_writes_and_resumes_on_restart(
    fresh, after, monkeypatch
):
    original_write = Warehouse._write

    def fail_on_gl_lines_write(self, change):
        if change.table == "gl_lines":
            raise OSError("made-up failure")
        return original_write(self, change)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_write", fail_on_gl_lines_write)
        posting.process_pending(fresh, RUN_TIME)
    restarted = Warehouse(fresh.spark, fresh.data_dir, fresh.state_dir)
    assert restarted.tables()["accepted"].count() == 2
    assert restarted.tables()["transaction_log"].isEmpty()

    posting.process_pending(restarted, RUN_TIME)
    for name in [*LEDGER_TABLES, "transaction_log", "staging"]:
        assert_same_rows(restarted.tables()[name], after[name])
    success_markers = Path(fresh.state_dir.removeprefix("file:")).glob(
        "transaction_log/*/_SUCCESS"
    )
    assert len(list(success_markers)) == 1


def test_two_batches_post_the_same_rows_as_one(fresh, after):
    posting.reprocess_policies(fresh, ["P1", "P2", None], RUN_TIME)
    queue_df = get_pending_requests(fresh.tables()["staging"], fresh.tables())
    stale_queue_df = queue_df.union(
        queue_df.filter("policy_number = 'P3'").withColumn("policy_number", F.lit("P1"))
    )
    outcomes_df = posting.process_queue(fresh, stale_queue_df, RUN_TIME)[
        "posting_outcomes"
    ]
    assert sorted_tuples(
        outcomes_df.filter("status = 'DUPLICATE'"), "policy_number"
    ) == [("P1",)]
    for name in {*LEDGER_TABLES, *POSTING_TABLES} - {"posting_outcomes"}:
        assert_same_rows(fresh.tables()[name], after[name])


def test_stale_journal_counter_aborts_run_before_any_write(books):
    books.policy(1)
    books.stage("P1")
    books.add(
        "gl_transactions",
        id=99,
        trt_code=2,
        journal_no=1,
        journal_date=RUN_TIME,
        segment_code="RV-RCT-01-26-03-000001",
    )
    warehouse = books.warehouse()
    with pytest.raises(posting.JournalCodeCollision):
        preview_pending(books.spark, warehouse.data_dir, RUN_TIME)
    with pytest.raises(posting.JournalCodeCollision, match="RV-RCT-01-26-03-000001"):
        posting.process_pending(warehouse, RUN_TIME)
    assert not Path(warehouse.state_dir.removeprefix("file:")).exists()

    maintenance.align_journal_counters(warehouse)
    log_df = posting.process_pending(warehouse, RUN_TIME)["transaction_log"]
    assert sorted_tuples(log_df, "segment_code") == [("RV-RCT-01-26-03-000002",)]


def test_max_premium_with_larger_commission_posts_without_overflow(books):
    books.policy(1, currency="USD", net_premium=10**13 - 1)
    books.rule(1, percentage="50", is_taxable=0)
    books.rate("USD", 50)
    log_df = posting.reprocess_policies(books.warehouse(), ["P1"], RUN_TIME)[
        "transaction_log"
    ]
    assert sorted_tuples(log_df, "amount") == [(10**13 - 1,), (25 * (10**13 - 1),)]


def test_quick_collections_write_header_line_and_acceptance_but_no_journal(books):
    books.policy(1, currency="USD", acc_customer_id=CUSTOMER)
    books.policy(2, subjects=[])
    books.rate("USD", 2)
    books.stage("P2", "P1", "P1")
    batch = posting.quick_collections(books.warehouse(), RUN_TIME)
    assert sorted_tuples(
        batch["collections"], "id", "status", "notes", "quick_lines"
    ) == [
        (collection_id, 1, "Collection - Customer", [(1, 2000, 0)])
        for collection_id in (1, 2)
    ]
    assert sorted_tuples(batch["accepted"], "collection_id", "processed_flag") == [
        (1, 2),
        (2, 2),
    ]
    assert batch["gl_transactions"].isEmpty()
