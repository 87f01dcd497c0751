from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from premium_ledger.llm import mixing, queries
from premium_ledger.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    plan_mix,
    pivotal_sample,
    compute_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    documents,
    sorted_rows,
    table,
    with_clashing_columns,
)

WEIGHTS = cycling_weights([5, 2, 1])


def compute_targets(spark, sizes: dict, weight_fn=WEIGHTS, share=1.0) -> dict:
    targets_df = compute_source_targets(
        table(spark, list(sizes.items()), source="string", size="int64"),
        weight_fn,
        share,
        3,
    )
    return {row.source: row.target for row in targets_df.collect()}


def assert_near_targets(plan: list, get_source) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[get_source(row)].append(row)
    for rows in by_source.values():
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in rows
            if row.size
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Z, a, é and null have weights 5, 2, 1 and 5. Redistributing Z's excess pushes a over its cap too.
    targets = compute_targets(spark, {"a": 80, "Z": 10, None: 210, "é": 1000})
    assert targets == pytest.approx({"Z": 30, "a": 240, None: 630, "é": 400})


def test_unweighted_or_empty_sources_get_zero_target(spark):
    weight_fn = named_weights({"a": 1, "b": 3, "c": 9})
    targets = compute_targets(
        spark, {"a": 100, "b": 100, "c": 0, None: 200}, weight_fn, share=0.5
    )
    assert targets == pytest.approx({"a": 50, "b": 150, "c": 0, None: 0})


def test_pivotal_sample_preserves_inclusion_probabilities_and_totals(scattered):
    probabilities = [0.1, 0.9, 0.5, 0.25, 0.75, 0.3, 0.2]
    sizes = [1] * 7
    candidates = scattered.range(7 * 1500).select(
        F.expr("id div 7").alias("source"),
        F.col("id").alias("key"),
        F.xxhash64("id").alias("lot"),
        F.lit(sizes)[F.col("id") % 7].alias("size"),
        F.lit(probabilities)[F.col("id") % 7].alias("chance"),
    )
    sampled_keys = np.array(
        [row.key for row in pivotal_sample(candidates, 7, fan_in=2, seed=0).collect()]
    )
    assert set(np.bincount(sampled_keys // 7)) == {3}
    assert np.bincount(sampled_keys % 7) / 1500 == pytest.approx(
        probabilities, abs=0.04
    )


def test_inclusion_probability_is_independent_of_document_length(scattered):
    candidates = scattered.range(8000).select(
        F.lit("web").alias("source"),
        F.col("id").alias("key"),
        F.xxhash64("id").alias("lot"),
        (1 + 99 * (F.col("id") % 2)).alias("size"),
        F.lit(0.3).alias("chance"),
    )
    sampled_keys = np.array(
        [
            row.key
            for row in pivotal_sample(candidates, 8000, fan_in=30, seed=0).collect()
        ]
    )
    n_short, n_long = np.bincount(sampled_keys % 2)
    assert (n_short / 4000, n_long / 4000) == pytest.approx((0.3, 0.3), abs=0.025)
    assert abs(n_short + 100 * n_long - 0.3 * 4000 * 101) <= 50


def test_skewed_source_meets_target_regardless_of_partitioning(spark, scattered):
    sources = ["hot", "hot", "b", "hot", None]
    rows = [
        (doc_id, "word " * (1 + doc_id % 37), sources[doc_id % 5])
        for doc_id in range(900)
    ]
    baseline_plan, repartitioned_plan = (
        plan_mix(
            documents(session, input_rows),
            WEIGHTS,
            keep=["doc_id", "source"],
            fan_in=16,
        ).collect()
        for session, input_rows in ((spark, rows), (scattered, rows[::-1]))
    )
    assert_near_targets(baseline_plan, lambda row: row.row.source)
    assert sorted_rows(baseline_plan) == sorted_rows(repartitioned_plan)


def test_mix_matches_plan_for_edge_case_rows_without_broadcast(scattered, monkeypatch):
    docs = with_clashing_columns(
        documents(scattered, EDGE_CASE_ROWS + [(77, "same row again", "copies")] * 50)
    )
    plan = plan_mix(docs, cycling_weights([1, 400, 1]), keep=["*"]).collect()
    assert len(plan) == docs.count()
    assert all(row.copies == 0 for row in plan if row.size == 0)
    assert_near_targets(plan, lambda row: row.row.source)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_MASKS", 0)
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    mixed_df = mix_sources(docs, cycling_weights([1, 400, 1]))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(mixed_df.collect()) == Counter(
        row.row for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(spark):
    assert not mix_sources(documents(spark, []), WEIGHTS).collect()


def test_query_matches_sql_and_meets_targets(spark, medium_dir):
    plan_df = queries.source_mix(spark, medium_dir)
    assert_equals_sql(plan_df, medium_dir, "mix_targets")
    source_by_doc_id = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "source")
        .collect()
    )
    assert_near_targets(plan_df.collect(), lambda row: source_by_doc_id[row.doc_id])
