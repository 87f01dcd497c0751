"""Report tests with hand-computed results for edge cases that sample data rarely covers."""

from datetime import date, datetime, timedelta

from premium_ledger.operators.numbering import read_high_water_marks
from premium_ledger.reports import accounts, activity, commissions, desk, receivables
from premium_ledger.streaming.matching import match_receipts
from tests.support.books import COVER_START
from tests.support.compare import sorted_tuples

TODAY = date(2026, 3, 15)


def _add_gl_line(books, trn_id, dr_cr, amount, day=TODAY, **overrides):
    books.add(
        "gl_lines",
        **dict(
            trn_id=trn_id,
            serial=1,
            dr_cr=dr_cr,
            amount=amount,
            amount_lc=amount,
            journal_date=day,
            account_code=4430,
            customer_id=1,
            currency="USD",
            is_deleted=0,
        )
        | overrides,
    )


def test_receipts_are_allocated_fifo_and_excess_stays_unallocated(books):
    for trn_id, amount in ((1, 100), (2, 50), (3, 70)):
        _add_gl_line(books, trn_id, 1, amount)
    for trn_id, amount in ((11, 30), (11, 30), (12, 120), (13, 500), (14, 5)):
        _add_gl_line(books, trn_id, 2, amount)
    _add_gl_line(books, 15, 2, 9, currency="EUR")
    allocations_df = receivables.allocate_receipts(books.tables()["gl_lines"])
    assert sorted_tuples(
        allocations_df, "debit_trn_id", "credit_trn_id", "allocated"
    ) == [
        (1, 11, 30),
        (1, 12, 70),
        (2, 12, 50),
        (3, 13, 70),
    ]


def test_each_invoice_falls_into_exactly_one_aging_bucket(books):
    for index, days_overdue in enumerate((0, 1, 30, 31, 60, 61, 90, 91)):
        books.add(
            "invoices",
            serial=index,
            customer_id=1,
            trt_code=6,
            due_amount=10**index,
            exrate=1,
            due_date=TODAY - timedelta(days=days_overdue),
        )
    aging_df = receivables.receivables_aging(books.tables(), TODAY)
    assert sorted_tuples(
        aging_df, "not_due", "days_1_30", "days_31_60", "days_61_90", "over_90"
    ) == [
        (1, 110, 11_000, 1_100_000, 10_000_000),
    ]


def test_exchange_rate_applies_until_next_positive_rate(books):
    for rate, day in (
        (20, date(2025, 1, 31)),
        (0, date(2025, 3, 1)),
        (30, date(2025, 6, 1)),
    ):
        books.rate("USD", rate, day)
    for trn_id, billed_at in enumerate(
        (datetime(2025, 1, 30), datetime(2025, 5, 31, 23), datetime(2027, 1, 1))
    ):
        books.add(
            "gl_transactions",
            id=trn_id,
            trt_code=6,
            due_amount_fc=2,
            journal_date=billed_at,
        )
        _add_gl_line(books, trn_id, 1, 2)
    revalued_df = receivables.revalue_open_receivables(books.tables(), TODAY)
    assert sorted_tuples(revalued_df, "trn_id", "billed_rate", "gain_lc") == [
        (0, None, None),
        (1, 20, 20),
        (2, 30, 0),
    ]


def test_balance_carries_forward_through_months_without_activity(books):
    _add_gl_line(books, 1, 1, 10, day=date(2025, 12, 31))
    _add_gl_line(books, 2, 2, 4, day=date(2026, 2, 1))
    _add_gl_line(books, 3, 1, 7, day=date(2026, 3, 1), account_code=None)
    balance_df = accounts.trial_balance(books.tables()["gl_lines"])
    rows = sorted_tuples(balance_df, "account_code", "period", "opening", "closing")
    assert [row[2:] for row in rows] == [(0, 7), (0, 10), (10, 10), (10, 6), (6, 6)]


def test_band_conflicts_flag_overlaps_and_gaps_but_not_adjacent_bands(books):
    for band in (
        (0, 30),
        (0, 30),
        (31, 60),
        (55, 70),
        (58, 59),
        (80, 2**31 - 1),
        (9, 5),
    ):
        books.rule(1, band=band)
    conflicts_df = commissions.commission_band_conflicts(
        books.tables()["commission_rules"]
    )
    assert sorted_tuples(conflicts_df, "first_day", "last_day", "problem") == [
        (55, 60, "OVERLAP"),
        (71, 79, "GAP"),
    ]


def test_dashboard_includes_empty_days_and_can_count_netted_collections(books):
    for status in (1, 3, 5):
        books.add("collections", id=status, status=status, created_at=COVER_START)
    collections_df = books.tables()["collections"]
    day = COVER_START.date()
    assert desk.daily_dashboard(collections_df).collect() == [(day, 3, 1, 2)]
    with_netted_df = desk.daily_dashboard(
        collections_df, day, day + timedelta(days=1), success_statuses=(3, 5)
    )
    assert sorted_tuples(with_netted_df, "total", "success", "errors") == [
        (0, 0, 0),
        (3, 2, 1),
    ]


def test_days_to_collect_allows_negative_values_and_requires_effective_date(books):
    books.policy(1)
    books.policy(2, effective_date=None)
    for collection_id, (policy_number, days) in enumerate(
        [("P1", -3), ("P1", 4), ("P1", 90), ("P2", 1), (None, 1)]
    ):
        books.add(
            "collections",
            id=collection_id,
            policy_number=policy_number,
            status=5,
            created_at=COVER_START + timedelta(days=days),
        )
    quantiles_df = activity.approx_days_to_collect(books.tables())
    assert sorted_tuples(quantiles_df, *quantiles_df.columns) == [
        (None, 3, 4, 90, 90),
        (1241, 3, 4, 90, 90),
    ]


def test_last_credited_agent_ignores_credit_notes_without_invoice(books):
    for trn_id in (1, 2):
        books.add(
            "gl_transactions",
            id=trn_id,
            source="COL",
            segment_code=f"CN-COL-01-25-01-00000{trn_id}",
        )
    books.add("invoices", serial=9, trn_id=1, customer_id=77)
    books.add("invoices", serial=8, trn_id=1, customer_id=88)
    marks = read_high_water_marks(books.tables(), 2026)
    assert (
        marks.trn_id,
        marks.invoice_serial,
        marks.credited_agent,
        marks.collection_id,
    ) == (2, 9, 88, 0)


def test_receipt_matches_within_inclusive_one_hour_window_after_collection(spark):
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    delays = [-microsecond, timedelta(), hour - microsecond, hour, hour + microsecond]
    collections_df = spark.createDataFrame(
        [(key, COVER_START) for key in range(len(delays))],
        "collection_id int, collected_at timestamp_ntz",
    )
    receipts_df = spark.createDataFrame(
        [(key, COVER_START + delay, key) for key, delay in enumerate(delays)],
        "collection_id int, received_at timestamp_ntz, receipt_trn_id int",
    )
    wait_times = sorted_tuples(
        match_receipts(collections_df, receipts_df, hour),
        "collection_id",
        "wait_seconds",
    )
    assert [wait_seconds for _, wait_seconds in wait_times] == [
        None,
        0,
        3599,
        3600,
        None,
    ]
