"""Tests for the query plan properties that determine whether jobs scale on a cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.operators import keyed, scope
from premium_ledger.operators.commission import compute_posting_amounts
from premium_ledger.operators.context import select_policies_by_id
from premium_ledger.operators.keyed import broadcast_if_small, semi_join, lookup
from premium_ledger.operators.suggestions import suggest_policy_numbers
from premium_ledger.plans import maintenance, posting
from premium_ledger.queries import (
    NEXT_RUN,
    audits,
    commissions,
    desk,
    finance,
    policies,
)
from premium_ledger.session import shared_folder
from premium_ledger.sources.batch import Batch, append, delete
from premium_ledger.sources.tables import read_filtered, read_tables
from tests.support.books import CUSTOMER, RUN_TIME
from tests.support.compare import assert_same_rows, sorted_tuples


def _executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _has_full_table_shuffle(plan: str, table: str) -> bool:
    """Return whether a scan of the table or its change files is shuffled before any key filter is applied."""
    # Split on plan node prefixes, since a literal in the plan may contain newlines.
    lines = re.split(r"\n(?=[ :]*[+:]- )", plan)
    scan_pattern = re.compile(
        rf"/{table}(\.parquet|/\d+-)(?!.*PushedFilters: \[[^]]*IsNull)"
    )
    for scan_index in (
        index for index, line in enumerate(lines) if scan_pattern.search(line)
    ):
        depth = len(lines[scan_index])
        for line in lines[scan_index::-1]:
            if (indent := re.match(r"[ :+-]*", line).end()) < depth:
                depth = indent
                # When Spark builds a runtime Bloom filter, it shuffles the filter rather than the rows.
                if re.search(
                    "BroadcastHashJoin.*LeftSemi|partial_bloom_filter_agg", line
                ):
                    break
                if "Exchange" in line:
                    return True
    return False


@pytest.fixture
def pinned_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return plans


def test_lookup_uses_skew_join_even_against_aggregated_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 999, 0) AS key", "id"
    )
    joined_df = lookup(
        skewed_df,
        session.range(2000).groupBy((F.col("id") % 999).alias("key")).count(),
        "key",
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in _executed_plan(joined_df)


def test_only_small_tables_get_broadcast_hint(scattered, small_dir):
    tables = read_tables(scattered, small_dir)
    for max_bytes, expect_broadcast in ((1 << 20, True), (100, False)):
        joined_df = tables["gl_lines"].join(
            broadcast_if_small(tables["commission_rules"], max_bytes), "cpc_id"
        )
        assert ("BroadcastHashJoin" in _executed_plan(joined_df)) is expect_broadcast


@pytest.mark.parametrize(
    "query",
    [
        commissions.calculate_commissions,
        commissions.posting_amounts,
        commissions.commission_eligibility,
        commissions.commission_outlook,
        commissions.commission_audit,
        policies.policy_context,
        finance.revalue_open_receivables,
        audits.acceptance_reconciliation,
        audits.broken_references,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(scattered, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|MapIn", _executed_plan(query(scattered, small_dir))
    )


def test_eligibility_pushes_down_filters_and_prunes_gl_lines_columns(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _executed_plan(commissions.commission_eligibility(session, small_dir))
    scans = [line for line in plan.splitlines() if "gl_lines.parquet" in line]
    assert len(scans) == 2
    assert all(
        re.search(r"PushedFilters.*EqualTo", scan) and "amount" not in scan
        for scan in scans
    )


@pytest.mark.parametrize("max_keys", [0, 2, 3, 100])
def test_pruning_preserves_posting_amounts_at_any_broadcast_key_limit(
    books, monkeypatch, max_keys
):
    monkeypatch.setattr(scope, "MAX_BROADCAST_KEYS", max_keys)
    books.policy(1, installments=2, effective_date=NEXT_RUN)
    books.policy(2, policy_number="P1", effective_date=NEXT_RUN)
    books.policy(3, effective_date=NEXT_RUN)
    books.policy(4, policy_number="P1", effective_date=NEXT_RUN)
    for policy_id in (1, 2, 3):
        books.rule(policy_id, band=(-1, 0))
    books.stage("P1", "unknown")
    tables = books.tables()
    pruned_tables = scope.prune_to_policy_numbers(tables, tables["staging"])
    staged_policies_df = semi_join(
        tables["policies"], tables["staging"], "policy_number"
    )
    assert pruned_tables["gl_lines"].count() == (8 if max_keys == 100 else 10)
    assert_same_rows(
        compute_posting_amounts(
            select_policies_by_id(pruned_tables["policies"]), pruned_tables, NEXT_RUN
        ),
        compute_posting_amounts(
            select_policies_by_id(staged_policies_df), tables, NEXT_RUN
        ),
    )


def test_pruning_to_unknown_policy_numbers_returns_empty_tables(books):
    books.policy(1)
    books.stage("unknown")
    tables = books.tables()
    pruned_tables = scope.prune_to_policy_numbers(tables, tables["staging"])
    assert all(
        pruned_tables[name].isEmpty()
        for name in ("policies", "vouchers", *scope.JOURNAL_KEYS)
    )


@pytest.fixture
def used_books(books, scattered, pinned_plans):
    for policy_id in range(1, 6):
        books.policy(policy_id, acc_customer_id=CUSTOMER)
    books.stage("P4", "P5")
    books.spark = scattered
    warehouse = books.warehouse()
    for policy_number in ("P1", "P2"):
        posting.reprocess_policies(warehouse, [policy_number], RUN_TIME)
    maintenance.delete_collections(warehouse, ["1"])
    assert _has_full_table_shuffle(
        _executed_plan(warehouse.tables()["invoices"]), "invoices"
    )
    pinned_plans.clear()
    return warehouse


def _assert_read_without_shuffle(plans: list[str], *tables: str) -> None:
    for table in tables:
        assert any(f"/{table}.parquet" in plan for plan in plans), table
        assert not any(_has_full_table_shuffle(plan, table) for plan in plans), table


def test_incremental_run_avoids_full_shuffle_of_large_tables(used_books, pinned_plans):
    assert posting.process_pending(used_books, RUN_TIME)["accepted"].count() == 2
    _assert_read_without_shuffle(
        pinned_plans,
        "gl_transactions",
        "gl_lines",
        "invoices",
        "accepted",
        "parties",
        "policies",
        "vouchers",
    )


def test_quick_collections_and_deletions_avoid_full_shuffle_of_large_tables(
    used_books, pinned_plans
):
    assert (
        posting.quick_collections(used_books, RUN_TIME)["quick_outcomes"].count() == 2
    )
    _assert_read_without_shuffle(pinned_plans, "accepted", "parties", "policies")
    pinned_plans.clear()
    deletion = maintenance.delete_collections(used_books, ["2"])["deletions"].first()
    assert deletion.affected_policies == ["P2"]
    _assert_read_without_shuffle(pinned_plans, "accepted", "collections")


def test_retry_shuffles_only_affected_upload_report_rows(used_books, monkeypatch):
    report_df = used_books.spark.range(9).selectExpr(
        "1 AS job_id", "id AS row_no", "'P' || id AS policy_number"
    )
    used_books.run(lambda _: Batch([append("upload_report", report_df)]))
    monkeypatch.setattr(used_books, "run", lambda job, run_id: job(used_books.tables()))
    updates_df = (
        posting.reprocess_policies(used_books, ["P3", "P4"], RUN_TIME).writes[-1].rows
    )
    assert "/upload_report/" in _executed_plan(
        updates_df
    ) and not _has_full_table_shuffle(_executed_plan(updates_df), "upload_report")
    assert sorted_tuples(updates_df, "row_no", "status") == [
        (3, "SUCCESS"),
        (4, "SUCCESS"),
    ]


def test_key_only_delete_removes_row_from_filtered_read(used_books):
    def count_filtered_rows() -> int:
        return read_filtered(
            used_books.tables(), "accepted", "policy_number", policy_number_filter
        ).count()

    policy_number_filter = scope.number_sieve(used_books.tables()["policies"])
    assert count_filtered_rows() == 1
    used_books.run(
        lambda tables: Batch([delete("accepted", tables["accepted"].select("id"))])
    )
    assert count_filtered_rows() == 0


def test_only_high_fanout_join_keys_are_salted(scattered, monkeypatch):
    monkeypatch.setattr(keyed, "PAIRS_PER_SALT", 1000)
    left_df = scattered.range(600).selectExpr(
        "if(id < 400, 0, id % 50 + 1) AS key", "id AS a"
    )
    right_df = scattered.range(120).selectExpr(
        "if(id < 20, 0, id % 50 + 1) AS key", "id AS b"
    )
    salt_counts_df = keyed.compute_salt_counts(
        left_df.groupBy("key").count(), right_df, "key"
    )
    assert sorted_tuples(salt_counts_df, "key", "salts") == [(0, 8)]
    joined_df = keyed.salted_join(left_df, right_df, "key", salt_counts_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 1


def test_commissions_are_salted_only_when_skewed_and_results_match(
    scattered, small_dir, monkeypatch
):
    unsalted_df = commissions.calculate_commissions(scattered, small_dir)
    monkeypatch.setattr(keyed, "PAIRS_PER_SALT", 1)
    salted_df = commissions.calculate_commissions(scattered, small_dir)
    assert "salts" not in _executed_plan(unsalted_df) and "salts" in _executed_plan(
        salted_df
    )
    assert_same_rows(salted_df, unsalted_df)


def test_suggestions_sort_only_long_policy_numbers_and_filter_before_shuffle(
    scattered, pinned_plans
):
    known_df = scattered.range(100, 200).selectExpr(
        "concat('MTR/', id) AS policy_number"
    )
    input_df = scattered.sql("SELECT 'MTX/150' AS policy_number")
    suggestions_df = suggest_policy_numbers(
        input_df, known_df, max_broadcast_cuts=len("MTX/150") + 1
    )
    _, known_numbers_plan = (plan for plan in pinned_plans if "Window" in plan)
    assert "octet_length" in known_numbers_plan.partition("Window")[2]
    assert re.search("BroadcastHashJoin.*LeftSemi", known_numbers_plan)
    assert (
        len(re.findall("BroadcastHashJoin.*LeftSemi", _executed_plan(suggestions_df)))
        == 2
    )
    assert [tuple(row) for row in suggestions_df.collect()] == [
        ("MTX/150", 1, 1, "MTR/150")
    ]


def test_desk_query_filters_are_pushed_down_to_scan(scattered, small_dir, pinned_plans):
    assert "EqualTo(id,7)" in _executed_plan(
        desk.collection_details(scattered, small_dir, ids=[7])
    )
    assert "EqualTo(policy_number,P7)" in _executed_plan(
        policies.lookup_policies(scattered, small_dir, ["P7"])
    )
    for query in (desk.daily_dashboard, desk.collection_report):
        query(scattered, small_dir, day=date(2023, 5, 7))
        assert "GreaterThanOrEqual(created_at,2023-05-07" in pinned_plans[-1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
