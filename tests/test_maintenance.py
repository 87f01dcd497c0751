"""Test the delete, discard, close and numbering jobs and the changes they persist."""

from datetime import date, datetime

import pytest
from premium_ledger.plans import maintenance, posting
from premium_ledger.schemas import COLLECTION_CHILDREN
from premium_ledger.sources.desk import select_requests
from tests.support.books import COVER_START, RUN_TIME
from tests.support.compare import sorted_tuples


def test_deleting_collection_keeps_journals_and_makes_policy_eligible_again(books):
    books.policy(1)
    books.rule(1)
    books.add("collections", id=6, serial=506, status=5, created_at=COVER_START)
    warehouse = books.warehouse()
    posting.reprocess_policies(warehouse, ["P1"], RUN_TIME)

    deletions_df = maintenance.delete_collections(warehouse, ["507", "007", "7"])[
        "deletions"
    ]
    assert sorted_tuples(
        deletions_df, "request_id", "status", "child_rows", "affected_policies"
    ) == [
        (1, "NOT_FOUND", 0, []),
        (2, "DELETED", 5, ["P1"]),
        (3, "NOT_FOUND", 0, []),
    ]
    tables = warehouse.tables()
    assert all(tables[name].isEmpty() for name in [*COLLECTION_CHILDREN, "accepted"])
    assert [
        tables[name].count() for name in ("collections", "gl_transactions", "nettings")
    ] == [1, 3, 1]
    assert sorted_tuples(
        maintenance.delete_collections(warehouse, ["7"])["deletions"], "status"
    ) == [("NOT_FOUND",)]
    assert sorted_tuples(
        posting.screen_policies(warehouse, tables["policies"], RUN_TIME), "is_valid"
    ) == [(True,)]


def test_replayed_request_does_not_delete_later_collection_with_same_id(books):
    books.policy(1)
    books.stage("P1")
    books.add(
        "desk_requests", id=1, kind="delete", collection_ref="1", created_at=COVER_START
    )
    warehouse = books.warehouse()
    requests_df = select_requests(warehouse.tables()["desk_requests"], "delete")
    maintenance.delete_collections(warehouse, requests_df)
    posting.quick_collections(warehouse, RUN_TIME)
    maintenance.delete_collections(warehouse, requests_df)
    assert sorted_tuples(warehouse.tables()["collections"], "id") == [(1,)]


def test_stalled_collections_are_closed_with_receipt_and_discarded_without(books):
    books.policy(1)
    stalled_fields = dict(
        collection_type=1, status=3, invoice_serial=11, created_at=COVER_START
    )
    books.add("collections", id=1, **stalled_fields, history=[(3, COVER_START)])
    books.add("collections", id=2, **stalled_fields)
    books.add("collections", id=3, status=1, created_at=COVER_START)
    books.add("gl_transactions", id=50, trt_code=2, collection_id=1, source="RCT-WEB")
    warehouse = books.warehouse()
    for _ in ("repair", "repeat"):
        maintenance.close_collections(warehouse, RUN_TIME)
        maintenance.discard_failed(warehouse)
    assert sorted_tuples(
        warehouse.tables()["collections"], "id", "status", "trn_id", "history"
    ) == [
        (1, 5, 50, [(3, COVER_START), (5, RUN_TIME)]),
        (3, 1, None, None),
    ]


@pytest.mark.parametrize(
    "taken, numbers, counters",
    [
        ("CN-COL-01-25-12-000041", [42, 1], [(2025, 42), (2026, 1)]),
        ("CN-COL-01-25-12-000042", [None, None], [(2025, 41)]),
    ],
)
def test_drafts_are_numbered_only_if_no_segment_code_collides(
    books, taken, numbers, counters
):
    books.counter(7, 2025, 41)
    books.add("gl_transactions", id=1, trt_code=7, journal_date=datetime(2025, 12, 31))
    books.add("gl_transactions", id=2, trt_code=7, journal_date=datetime(2026, 1, 1))
    books.add("gl_transactions", id=3, trt_code=7, journal_no=0, segment_code=taken)
    warehouse = books.warehouse()
    maintenance.number_drafts(warehouse)
    tables = warehouse.tables()
    assert [
        number
        for _, number in sorted_tuples(tables["gl_transactions"], "id", "journal_no")
    ] == [*numbers, 0]
    assert (
        sorted_tuples(tables["ledger_setup"], "fiscal_year", "journal_no") == counters
    )


def test_ledger_extract_overwrites_previous_extract(books):
    for year in (2024, 2025):
        books.add("gl_lines", trn_id=year, serial=1, journal_date=date(year, 12, 31))
    warehouse = books.warehouse()
    for year in (2024, 2025):
        maintenance.extract_ledger_period(
            warehouse, date(year, 1, 1), date(year, 12, 31)
        )
    assert sorted_tuples(
        warehouse.tables()["ledger_extract"], "trn_id", "has_header"
    ) == [(2025, False)]
