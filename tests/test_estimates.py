"""Test approximate aggregates against exact results, and models against held-out data."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from premium_ledger.models.forecast import forecast_daily_collections
from premium_ledger.models.lateness import predict_late_collection
from premium_ledger.models.unusual import score_unusual_journals
from premium_ledger.queries import insights
from premium_ledger.reports.activity import approx_agent_reach
from premium_ledger.sources.tables import read_tables
from tests.support.compare import open_in_duckdb, sorted_tuples


def test_agent_reach_is_within_five_percent(spark):
    customer_counts = {1: 1, 2: 40, 3: 3000, 4: 60_000}
    lines_df = spark.createDataFrame(
        customer_counts.items(), "agent_id bigint, size bigint"
    ).selectExpr(
        "agent_id",
        "explode(sequence(1, size)) AS customer_id",
        "4430 AS account_code",
        "1 AS dr_cr",
        "0 AS is_deleted",
        "explode(array(DATE'2024-01-05', DATE'2024-01-06', DATE'2024-02-01', NULL)) AS journal_date",
    )
    rows = approx_agent_reach(lines_df).collect()
    assert len(rows) == 3 * len(customer_counts)
    for row in rows:
        customer_count = customer_counts[row.agent_id]
        assert (
            row.line_count
            == customer_count
            * {None: 3, date(2024, 1, 1): 2, date(2024, 2, 1): 1}[row.period]
        )
        assert row.customers == pytest.approx(customer_count, rel=0.05)


def test_days_to_collect_rank_error_is_within_half_a_percent(spark, medium_dir):
    days_by_branch = dict(open_in_duckdb(medium_dir).sql("""
        SELECT coalesce(c.branch_id, 1241) AS branch, list(c.created_at::DATE - p.start::DATE)
        FROM collections c
        JOIN (SELECT policy_number, first(effective_date ORDER BY id) AS start FROM policies GROUP BY 1) p
            USING (policy_number)
        WHERE c.status = 5 AND p.start IS NOT NULL
        GROUP BY ROLLUP (branch)
    """).fetchall())
    rows = insights.approx_days_to_collect(spark, medium_dir).collect()
    assert {row.branch_id: row.collection_count for row in rows} == {
        key: len(days_by_branch[key]) for key in days_by_branch
    }
    for row in rows:
        values = np.array(days_by_branch[row.branch_id])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def test_lateness_model_meets_auc_threshold_without_label_leakage(spark, medium_dir):
    tables = dict(read_tables(spark, medium_dir))
    split_date = date(2023, 7, 1)
    scored = (
        predict_late_collection(tables, split_date)
        .toPandas()
        .set_index("policy_id")
        .sort_index()
    )
    late, on_time = (
        scored.late_probability[scored.is_late == label].to_numpy()
        for label in (True, False)
    )
    assert scored.late_probability.between(0, 1).all()
    assert (np.sign(late[:, None] - on_time).mean() + 1) / 2 >= 0.74

    train_policies_df = tables["policies"].where(F.col("effective_date") < split_date)
    tables["collections"] = tables["collections"].join(
        train_policies_df, "policy_number", "left_semi"
    )
    without_holdout = (
        predict_late_collection(tables, split_date)
        .toPandas()
        .set_index("policy_id")
        .sort_index()
    )
    assert np.allclose(
        without_holdout.late_probability, scored.late_probability, atol=1e-6
    )


def test_late_probability_defaults_to_half_without_training_data(books):
    books.policy(1, net_premium=None, agent_id=None)
    assert predict_late_collection(books.tables(), date(2020, 1, 1)).collect() == [
        (1, None, 0.5)
    ]


@pytest.mark.parametrize("bulk_load", [0, 2000])
def test_forecast_learns_weekly_seasonality_and_trend_without_leakage(spark, bulk_load):
    rng = np.random.default_rng(2)
    start_date = datetime(2024, 1, 1)
    rows = [(9, start_date - timedelta(days=900)), (8, start_date)]
    rows += [(2, start_date - timedelta(days=45))] * bulk_load
    for branch, base_rate in ((1, 12), (2, 5), (None, 2)):
        for offset in range(-200, 31):
            day = start_date + timedelta(days=offset)
            rate = (
                base_rate
                * (1 + offset / 400)
                * (1.5, 1.5, 1, 1, 0, 0.4, 1.5)[day.weekday()]
            )
            rows += [(branch, day)] * rng.poisson(rate)
    collections_df = spark.createDataFrame(
        rows, "branch_id bigint, created_at timestamp_ntz"
    )

    def run_forecast(df):
        forecast = forecast_daily_collections(df, start_date.date()).toPandas()
        return forecast.sort_values(["branch_id", "forecast_date"], ignore_index=True)

    result = run_forecast(collections_df)
    without_holdout = run_forecast(collections_df.where("created_at < '2024-01-01'"))
    assert result.branch_id.value_counts().to_dict() == {1: 31, 2: 31, 9: 31, 1241: 31}
    assert result.actual.sum() == sum(day >= start_date for _, day in rows) - 1
    trailing_28d_count = sum(0 < (start_date - day).days <= 28 for _, day in rows)
    assert result.baseline.sum() / 31 == pytest.approx(trailing_28d_count / 28)
    assert ((result.forecast - result.actual) ** 2).sum() < 0.5 * (
        (result.baseline - result.actual) ** 2
    ).sum()
    assert (result.forecast >= 0).all() and np.allclose(
        result.forecast, without_holdout.forecast
    )
    assert result.forecast[result.branch_id == 9].sum() > 0


@pytest.mark.parametrize(
    "copies",
    [
        "1",
        "if(created_at >= '2023-11-06', 4, 1)",
        "if(to_date(created_at) = '2023-12-19', 100, 1)",
    ],
    ids=["as recorded", "lasting rise", "bulk load"],
)
def test_forecast_outperforms_trailing_mean_baseline(spark, data_root, copies):
    source_df = read_tables(spark, str(data_root / "sf0.1"))["collections"]
    collections_df = source_df.selectExpr(
        "branch_id", "created_at", f"explode(sequence(1, {copies}))"
    )
    result = forecast_daily_collections(collections_df, date(2024, 1, 1)).toPandas()
    assert result.actual.sum() >= 1000
    assert ((result.forecast - result.actual) ** 2).sum() <= 0.8 * (
        (result.baseline - result.actual) ** 2
    ).sum()


def test_journal_anomalies_are_scored_against_per_agent_baseline(books):
    rng = random.Random(4)
    monday = datetime(2025, 1, 6, 10)

    def add_journal(
        trn_id,
        agent_id,
        amount,
        account_code=4616,
        created_at=monday,
        journal_date=None,
    ):
        books.add(
            "gl_transactions",
            id=trn_id,
            trt_code=7,
            total_amount=amount,
            created_at=created_at,
            journal_date=journal_date or created_at,
        )
        books.add(
            "gl_lines",
            trn_id=trn_id,
            serial=1,
            dr_cr=1,
            account_code=account_code,
            agent_id=agent_id,
            is_deleted=0,
        )

    for trn_id in range(100, 2100):
        agent_id = trn_id % 2
        add_journal(trn_id, agent_id, rng.randint(80, 120) * (1, 100)[agent_id])
    add_journal(1, 0, 10_000)
    add_journal(2, 0, 100, account_code=4825)
    add_journal(3, 0, 100, created_at=monday.replace(hour=3))
    add_journal(4, 0, 100, created_at=monday + timedelta(days=5))
    add_journal(5, 0, 100, journal_date=monday - timedelta(days=60))
    add_journal(6, None, None)
    scored_df = score_unusual_journals(books.tables())
    assert sorted_tuples(scored_df.where("rank <= 5"), "trn_id", "reason") == [
        (1, "amount"),
        (2, "accounts"),
        (3, "hour"),
        (4, "weekday"),
        (5, "delay"),
    ]
    assert sorted_tuples(scored_df.where("score >= 0"), "rank") == list(
        zip(range(1, 2007))
    )
