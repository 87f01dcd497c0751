"""Test the report queries against small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from premium_ledger.queries import (
    audits,
    commissions,
    desk,
    finance,
    insights,
    intake,
    maintenance,
    policies,
)
from tests.support.books import AGENT, CUSTOMER, RUN_TIME, Books
from tests.support.compare import sorted_tuples

DAY = date(2023, 12, 5)
NOON = datetime(2023, 12, 5, 12)
DEBIT, CREDIT = 1, 2


def collect_query_rows(
    books: Books, query, *columns: str, **query_kwargs
) -> list[tuple]:
    """Run the query and return its rows as sorted tuples of the given columns (all by default)."""
    result_df = query(books.spark, books.warehouse().data_dir, **query_kwargs)
    return sorted_tuples(result_df, *(columns or result_df.columns))


def fill(books: Books, table: str, columns: str, *rows: tuple, **defaults) -> None:
    for row in rows:
        books.add(table, **defaults | dict(zip(columns.split(), row, strict=True)))


def after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


def test_flag_duplicates(books):
    fill(books, "policies", "id policy_number", (1, "A"), (2, "B"), (3, "C"), (4, None))
    fill(books, "desk_requests", "id policy_number", (1, "A"), (2, "a"), kind="find")
    fill(books, "accepted", "id policy_number", (1, "A"), (2, "A"), (3, None))
    books.stage("B", "B")
    books.stage("C", flag=3)
    assert collect_query_rows(books, intake.flag_duplicates) == [
        ("A", True, True),
        ("B", False, True),
        ("C", False, False),
        ("a", False, False),
    ]


def test_latest_pending(books):
    books.stage("A", "B", "A", "DONE")
    books.stage("B", flag=0)
    fill(books, "accepted", "id policy_number", (1, "DONE"), (2, None))
    assert collect_query_rows(
        books,
        intake.latest_pending,
        "queue_pos",
        "policy_number",
        "staging_id",
        "element_id",
    ) == [
        (1, "B", 2, "E2"),
        (2, "A", 3, "E3"),
    ]


def test_lookup_policies(books):
    books.policy(1, subjects=[])
    books.policy(
        2,
        policy_number="P1",
        acc_customer_id=AGENT,
        subjects=[(None, "Boat", 1), (4, "Van", 1)],
    )
    books.policy(3)
    fill(
        books,
        "desk_requests",
        "id policy_number",
        (1, "P1"),
        (1, "P1"),
        (2, "P3"),
        (3, " P3"),
        kind="find",
    )
    expected = [
        (1, True, 2, None, 1000, "Agent", 4, "Van"),
        (2, True, 3, None, 1000, None, 1, "Car"),
        (3, False, None, None, None, None, None, None),
    ]
    assert collect_query_rows(books, policies.lookup_policies) == expected
    assert (
        collect_query_rows(books, policies.lookup_policies, numbers=["P1", "P3", " P3"])
        == expected
    )


def test_resolve_cost_center(books):
    fill(books, "policies", "id", (1,), (2,))
    fill(
        books,
        "vouchers",
        "id policy_id trn_id",
        (1, 1, 9),
        (2, 1, 10),
        (3, 1, 11),
        (4, 2, 9),
    )
    fill(books, "gl_transactions", "id", (10,), (11,))
    fill(
        books,
        "gl_lines",
        "trn_id serial cpc_id",
        (9, 1, 1),
        (10, 1, None),
        (10, 2, 8),
        (10, 3, 5),
        (11, 1, 2),
        is_deleted=1,
    )
    assert collect_query_rows(books, policies.resolve_cost_center) == [(1, 8), (2, 0)]


def test_resolve_netting_invoice(books):
    fill(books, "invoices", "serial trn_id", (5, 10), (6, 10), (7, 11))
    fill(
        books,
        "collections",
        "id status invoice_serial debit_trn_id",
        (1, 3, 7, 10),
        (2, 3, 99, 10),
        (3, 3, 99, 12),
        (4, 3, 0, 10),
        (5, 5, 5, 10),
    )
    assert collect_query_rows(books, maintenance.resolve_netting_invoice) == [
        (1, "KEPT", 7),
        (2, "REPLACED", 6),
        (3, "SKIPPED", None),
        (4, "SKIPPED", None),
    ]


def test_reset_staging(books):
    books.add("collections", id=7, serial=7, policy_number="B")
    books.add("accepted", id=1, policy_number="A", collection_id=7)
    books.add(
        "desk_requests", id=1, kind="delete", collection_ref="07", created_at=NOON
    )
    books.stage("A", "B", flag=3)
    assert collect_query_rows(
        books,
        maintenance.reset_staging,
        "id",
        "was_reset",
        "processed_flag",
        "element_id",
    ) == [
        (1, True, 0, None),
        (2, False, 3, "E2"),
    ]


def test_receipt_agent(books):
    fill(books, "collections", "id customer_id", (1, 101), (2, 102))
    fill(
        books, "gl_transactions", "id collection_id", (1, 1), (4, 1), (5, 2), trt_code=2
    )
    fill(
        books,
        "gl_transactions",
        "id collection_id",
        (2, 1),
        (3, 2),
        source="COL",
        segment_code="CN-COL-01-23",
    )
    fill(books, "invoices", "serial trn_id customer_id", (1, 2, 202), (2, 2, 201))
    assert collect_query_rows(books, maintenance.receipt_agent) == [
        (1, None, 101, 101),
        (4, 2, 202, 202),
        (5, 2, 202, 102),
    ]


def test_recent_successes(books):
    fill(books, "collections", "id", (1,), (2,), (3,))
    fill(
        books,
        "accepted",
        "id collection_id created_at",
        (1, 1, NOON),
        (2, 2, after_noon(days=1, hours=3)),
        (3, 3, after_noon(days=1, hours=2)),
        (4, 99, after_noon(days=1, hours=1)),
        (5, None, after_noon(days=2)),
    )
    books.add("desk_requests", id=1, kind="delete", collection_ref="2", created_at=NOON)
    assert collect_query_rows(
        books, desk.recent_successes, "position", "accepted_id"
    ) == [(2, 3), (4, 1)]


def test_collection_report_and_dashboard(books):
    fill(
        books,
        "collections",
        "id serial status created_at",
        (1, 11, 3, NOON),
        (2, 12, 5, NOON),
        (3, 13, 3, after_noon(seconds=1.5)),
        (4, 14, 1, after_noon(hours=12)),
        policy_number="P",
    )
    first_day_rows = [
        ("1", DAY, 3, "11", "P", "2023-12-05 12:00:00", "SUCCESS", 2, 1),
        ("2", DAY, 2, "12", "P", "2023-12-05 12:00:00", "PENDING", 2, 1),
        ("3", DAY, 1, "13", "P", "2023-12-05 12:00:01", "SUCCESS", 2, 1),
    ]
    next_day_row = (
        "4",
        date(2023, 12, 6),
        1,
        "14",
        "P",
        "2023-12-06 00:00:00",
        "PENDING",
        0,
        1,
    )
    assert collect_query_rows(books, desk.collection_report) == [
        *first_day_rows,
        next_day_row,
    ]
    assert collect_query_rows(books, desk.collection_report, day=DAY) == first_day_rows
    assert collect_query_rows(books, desk.daily_dashboard, day=DAY) == [(DAY, 3, 2, 1)]


def test_collection_details(books):
    fill(
        books,
        "collections",
        "id customer_id quick_lines",
        (1, CUSTOMER, [(None, 1, 0), (2, 5, 0), None, (1, 9, 0), (2, 5, 0)]),
        (2, 999, None),
    )
    columns = "collection_id", "customer_name", "details"
    assert collect_query_rows(books, desk.collection_details, *columns) == [
        (1, "Customer", [(1, 9, 0), (2, 5, 0), (2, 5, 0), (None, 1, 0)]),
        (2, None, []),
    ]
    assert collect_query_rows(books, desk.collection_details, *columns, ids=[2]) == [
        (2, None, [])
    ]


def test_commission_rule_matching_and_usage(books):
    books.policy(1, installments=2)
    books.rule(1, percentage="3")
    books.rule(1, percentage="4", agent_id=AGENT)
    books.rule(1, percentage="5", comm_type=1)
    books.rule(1, percentage="6", band=(74, 90))
    books.add(
        "desk_requests",
        id=1,
        kind="quote",
        policy_number="P1",
        payment_date=RUN_TIME.date(),
    )
    assert collect_query_rows(
        books,
        commissions.match_commission_rules,
        "percentage",
        "days",
        "basis_rows",
        "pays",
    ) == [
        (3, 73, 2, False),
        (4, 73, 2, True),
        (5, 73, 2, True),
    ]
    columns = "percentage", "matched", "applied"
    usage_rows = collect_query_rows(
        books, commissions.commission_rule_usage, *columns, as_of=RUN_TIME
    )
    assert usage_rows == [(3, 2, 0), (4, 2, 2), (5, 2, 2), (6, 0, 0)]


def test_commission_outlook(books):
    for policy_id, max_days in ((1, 73), (2, 74), (3, 90)):
        books.policy(policy_id, installments=policy_id)
        books.rule(policy_id, band=(0, max_days))
    books.add("accepted", id=1, policy_number="P3")
    assert collect_query_rows(
        books, commissions.commission_outlook, as_of=RUN_TIME
    ) == [
        (AGENT, "EGP", date(2026, 3, 15), 2, 3, 105),
        (AGENT, "EGP", date(2026, 3, 16), 1, 2, 70),
    ]


def test_commission_audit(books):
    books.policy(1)
    books.policy(2, line_agent=None)
    books.rule(1)
    books.rule(2)
    fill(
        books,
        "collections",
        "id policy_number debit_trn_id accruals",
        (1, "P1", 11, [(6, 0, Decimal("35.01"), 0)]),
        (2, "P1", 11, [(6, 0, 10, 0), (6, 0, 10, 0)]),
        (3, "P2", 21, [(6, 0, 35, 0)]),
        status=5,
        collection_type=1,
        created_at=RUN_TIME,
    )
    assert collect_query_rows(books, commissions.commission_audit) == [
        (2, 6, 35, 20, -15),
        (3, 6, 0, 35, 35),
    ]


def test_journal_number_gaps(books):
    fill(
        books,
        "gl_transactions",
        "id journal_no",
        (1, 3),
        (2, 4),
        (3, 4),
        (4, 8),
        trt_code=2,
        journal_date=NOON,
    )
    books.add(
        "gl_transactions",
        id=5,
        journal_no=6,
        trt_code=2,
        journal_date=after_noon(days=30),
    )
    assert collect_query_rows(books, audits.journal_number_gaps) == [
        (2, 2023, 4, 4, "REPEAT", 2),
        (2, 2023, 5, 7, "GAP", 0),
    ]


def test_orphan_journals(books):
    books.add("collections", id=1)
    fill(
        books,
        "gl_transactions",
        "id collection_id trt_code total_amount",
        (1, 1, 2, 50),
        (2, 9, 7, 35),
        (3, 9, 2, 1000),
        (4, 9, 7, None),
        (5, None, 2, 1),
    )
    fill(
        books, "invoices", "serial trn_id due_amount", (1, 2, 20), (2, 2, 7), (3, 1, 50)
    )
    assert collect_query_rows(books, audits.orphan_journals) == [
        (9, 3, 2, 35, 1000, 27)
    ]


def test_double_collections(books):
    fill(
        books,
        "collections",
        "id policy_number status created_at",
        (9, "A", 3, NOON),
        (2, "A", 5, after_noon(hours=13)),
        (3, "A", 5, after_noon(days=4)),
        (4, None, 5, NOON),
        (5, None, 5, NOON),
        (6, "a", 5, NOON),
    )
    assert collect_query_rows(books, audits.double_collections) == [
        (2, "A", 2, 9, 1, False),
        (3, "A", 3, 9, 3, True),
    ]


def test_acceptance_reconciliation(books):
    fill(
        books,
        "collections",
        "id serial policy_number status",
        (1, 2, "A", 5),
        (2, 7, "A", 5),
        (3, 3, "B", 5),
        (4, 4, "C", 3),
    )
    fill(
        books,
        "accepted",
        "id policy_number collection_id",
        (1, "A", 2),
        (2, "A", 7),
        (3, "A", 3),
        (4, "Z", 1),
    )
    assert collect_query_rows(books, audits.acceptance_reconciliation) == [
        (None, 3, "B", "NOT_ACCEPTED"),
        (1, 2, "A", "ID"),
        (2, 2, "A", "SERIAL"),
        (3, 1, "A", "NUMBER"),
        (4, None, "Z", "NONE"),
    ]


def test_dues_reconciliation(books):
    books.policy(1, installments=2)
    books.add("invoices", serial=99, trn_id=12, due_amount=5)
    books.add("gl_transactions", id=13, trt_code=6, due_details=[(4, 0), (4, 0)])
    assert collect_query_rows(books, audits.dues_reconciliation) == [
        (12, 1000, 1000, 1005, 2),
        (13, 0, 8, 0, 0),
    ]


def test_broken_references(books):
    books.policy(1, acc_customer_id=0)
    books.stage("P1", "p1", "p1", "P2")
    assert collect_query_rows(books, audits.broken_references) == [
        ("accepted.collection_id", 0, 0, 0, 0),
        ("collections.invoice_serial", 0, 0, 0, 0),
        ("gl_lines.agent_id", 2, 1, 0, 0),
        ("gl_lines.trn_id", 2, 0, 0, 0),
        ("invoices.trn_id", 1, 0, 0, 0),
        ("policies.acc_customer_id", 1, 0, 1, 1),
        ("policies.agent_id", 1, 0, 0, 0),
        ("staging.policy_number", 4, 0, 3, 2),
        ("vouchers.policy_id", 1, 0, 0, 0),
        ("vouchers.trn_id", 1, 0, 0, 0),
    ]


def test_booked_rate_check(books):
    books.rate("USD", 31, DAY)
    books.rate("USD", 30, DAY)
    fill(
        books,
        "gl_lines",
        "currency exrate amount amount_lc",
        ("USD", 30, 2, 60),
        ("USD", 31, 1, 1),
        ("EUR", None, 5, None),
        ("EGP", 9, 9, 9),
        is_deleted=0,
        journal_date=DAY,
    )
    assert collect_query_rows(books, audits.booked_rate_check) == [
        ("EUR", DAY, False, 1, 1, 1, 0, 5),
        ("USD", DAY, True, 30, 2, 1, 61, 90),
    ]


def test_agent_statement(books):
    earlier_date = date(2022, 1, 1)
    fill(
        books,
        "gl_lines",
        "trn_id serial journal_date dr_cr amount_lc",
        (9, 1, earlier_date, CREDIT, 100),
        (9, 1, earlier_date, CREDIT, 100),
        (2, 1, DAY, DEBIT, 70),
        (2, 2, DAY, CREDIT, 5),
        account_code=4508,
        agent_id=AGENT,
        is_deleted=0,
    )
    assert collect_query_rows(books, finance.agent_statement) == [
        (AGENT, earlier_date, 9, 1, 100, 0, 100),
        (AGENT, DAY, 2, 2, 5, 70, 35),
    ]


def test_withheld_tax_report(books):
    for trn_id, offset_days in enumerate((-30, 0, 1, 30)):
        books.add(
            "gl_transactions",
            id=trn_id,
            trt_code=7,
            source="COL",
            journal_date=after_noon(days=offset_days),
        )
        fill(
            books,
            "gl_lines",
            "serial account_code agent_id amount_lc",
            (1, 4508, AGENT, 80),
            (2, 4522, None, 20),
            (3, 4616, None, 100),
            trn_id=trn_id,
            is_deleted=0,
        )
    assert collect_query_rows(books, finance.withheld_tax_report) == [
        (AGENT, date(2023, 11, 1), "Agent", 1, 100, 20, 80, 20),
        (AGENT, date(2023, 12, 1), "Agent", 2, 200, 40, 160, 60),
        (AGENT, date(2024, 1, 1), "Agent", 1, 100, 20, 80, 20),
    ]


def test_commission_expense_rollup(books):
    fill(
        books,
        "gl_lines",
        "serial cpc_id account_code dr_cr amount_lc",
        (1, 7, 5001, CREDIT, 500),
        (2, 7, 5002, DEBIT, 100),
        (3, 7, 4616, DEBIT, 100),
        (4, None, 4618, DEBIT, 100),
        trn_id=1,
        is_deleted=0,
        journal_date=DAY,
    )
    assert collect_query_rows(books, finance.commission_expense_rollup) == [
        (year, *values)
        for year in (None, 2023)
        for values in ((None, 200, 400, 0.5), (0, 100, 0, None), (7, 100, 400, 0.25))
    ]


def test_collection_cohorts(books):
    fill(
        books,
        "policies",
        "id policy_number",
        (1, "A"),
        (2, "B"),
        (3, "C"),
        (4, "D"),
        (5, "A"),
        effective_date=NOON,
    )
    fill(
        books,
        "collections",
        "id policy_number status created_at",
        (1, "A", 5, after_noon(days=-60)),
        (2, "A", 5, after_noon(days=30)),
        (3, "B", 5, after_noon(days=30)),
        (4, "C", 3, NOON),
    )
    assert collect_query_rows(books, insights.collection_cohorts) == [
        (date(2023, 12, 1), 0, 4, 1, 0.25),
        (date(2023, 12, 1), 1, 4, 2, 0.5),
    ]


def test_collection_step_times(books):
    for collection_id, seconds in enumerate((10.9, -2, 40, 20)):
        history = [
            (3, after_noon(days=1)),
            (3, after_noon(seconds=seconds)),
            (1, NOON),
            (2, None),
        ]
        books.add("collections", id=collection_id, created_at=NOON, history=history)
    assert collect_query_rows(books, insights.collection_step_times) == [
        (date(2023, 12, 1), 1, 3, 4, 17.0, 10, 40, 40)
    ]
