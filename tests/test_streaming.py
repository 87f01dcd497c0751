"""Streaming results must match batch results despite out-of-order chunks, duplicate rows and a crash."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from premium_ledger.queries import streams
from premium_ledger.sources.tables import stream_table
from premium_ledger.sources.warehouse import Warehouse
from premium_ledger.streaming import live_tables, matching
from tests.support.compare import assert_same_rows, expected, open_in_duckdb
from tests.support.rough import TABLES_ALLOWING_DUPLICATES

NUM_CHUNKS = 3


@pytest.fixture(scope="module")
def database(small_dir):
    return open_in_duckdb(small_dir)


@pytest.fixture
def feed(spark, small_dir, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def write_chunk(name: str, chunk_index: int) -> None:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        duplicate_indices = (
            shuffled_indices[: len(table) // 4]
            if name in TABLES_ALLOWING_DUPLICATES
            else []
        )
        chunk = table.take(
            shuffled_indices[chunk_index::NUM_CHUNKS] + duplicate_indices
        )
        pq.write_table(chunk, tmp_path / f"{name}.parquet/{chunk_index}.parquet")

    def run(start_stream, *table_names: str, **options):
        def run_to_completion() -> Warehouse:
            warehouse = Warehouse(session, small_dir, str(tmp_path / "state"))
            sources = (
                stream_table(session, str(tmp_path), name, files_per_batch=1)
                for name in table_names
            )
            start_stream(*sources, warehouse, **options).awaitTermination()
            return warehouse

        for name in table_names:
            write_chunk(name, 0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Warehouse, "run", _crash_after_commit)
            run_to_completion()
        for name in table_names:
            for chunk_index in range(1, NUM_CHUNKS):
                write_chunk(name, chunk_index)
        warehouse = run_to_completion()
        assert (
            len(list(Path(tmp_path).glob("state/streams/*/commits/[0-9]")))
            == NUM_CHUNKS
        )
        return warehouse.tables()

    return run


def _crash_after_commit(*arguments, run=Warehouse.run):
    run(*arguments)
    raise OSError("made-up crash")


def test_uses_rocksdb_state_store_without_changing_session_config(
    scattered, small_dir, tmp_path
):
    streams.stream_daily_dashboard(scattered, small_dir, str(tmp_path))
    assert list(tmp_path.glob("streams/*/state/0/0/*.changelog"))
    assert (
        scattered.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


@pytest.mark.parametrize(
    "start, sources, table, statement",
    [
        (
            live_tables.stream_latest_pending,
            ["staging"],
            "latest_pending",
            "waiting_policies",
        ),
        (
            live_tables.stream_daily_dashboard,
            ["collections"],
            "branch_dashboard",
            "branch_dashboard",
        ),
        (
            live_tables.stream_customer_balances,
            ["gl_lines"],
            "customer_balances",
            "customer_balances",
        ),
        (
            matching.stream_receipt_matching,
            ["collections", "gl_transactions"],
            "receipt_matches",
            "receipt_matches",
        ),
    ],
)
def test_streaming_output_matches_batch_result(
    feed, database, start, sources, table, statement
):
    expected_table = expected(database, statement)
    assert_same_rows(
        feed(start, *sources)[table].select(*expected_table.column_names),
        expected_table,
    )
