"""Tests for retries, deletions and the upload report on a warehouse with existing state."""

import pytest

from premium_ledger.plans import maintenance
from premium_ledger.plans import posting as jobs
from premium_ledger.sources.batch import Batch, append
from premium_ledger.sources.warehouse import Warehouse
from tests.support.books import COVER_START, RUN_TIME
from tests.support.compare import sorted_tuples

REPORT_COLUMNS = ("policy_number", "retried", "status", "error_code", "collection_id")
EXPECTED_REFRESHED_ROWS = [
    ("P1", True, "SUCCESS", None, 1),
    ("P2", False, "SUCCESS", None, None),
    ("typo", True, "ERROR", "POLICY_NOT_FOUND", None),
]


@pytest.fixture
def warehouse(books) -> Warehouse:
    books.policy(1)
    books.policy(2)
    books.upload(9, "list.csv", b"POLICY_NUMBER\nP1\nP2\ntypo")
    for request_id, policy_number in ((1, "P1"), (2, "typo")):
        books.add(
            "desk_requests",
            id=request_id,
            kind="reprocess",
            policy_number=policy_number,
            created_at=COVER_START,
        )
    books.add(
        "staging", id=1, policy_number="stuck", processed_flag=1, created_at=COVER_START
    )
    return books.warehouse()


def call_query(query, warehouse: Warehouse):
    return query(warehouse.spark, warehouse.data_dir, RUN_TIME, warehouse.state_dir)


def test_id_sequence_continues_after_external_inserts_and_deletes(warehouse):
    def add_collection(collection_id: int) -> None:
        collection_df = warehouse.spark.sql(
            f"SELECT {collection_id} AS id, {collection_id} AS serial"
        )
        warehouse.run(lambda _: Batch([append("collections", collection_df)]))

    add_collection(40)
    maintenance.delete_collections(warehouse, ["40"])
    assert sorted_tuples(
        jobs.reprocess_policies(warehouse, ["P1"], RUN_TIME)["collections"], "id"
    ) == [(41,)]
    add_collection(70)
    assert sorted_tuples(
        jobs.reprocess_policies(warehouse, ["P2"], RUN_TIME)["collections"], "id"
    ) == [(71,)]
