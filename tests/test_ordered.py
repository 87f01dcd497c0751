"""Test id assignment and running aggregates across partitions against plain Python reference loops."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from premium_ledger.operators.ordered import assign_ids, with_running_aggregates
from tests.support.compare import sorted_tuples

SCHEMA = "place int, series string, value int"


@pytest.fixture(scope="module", params=[1, 23])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    series = ["hot"] * 30 + [None] * 10 + list("abcdefghijklmnopqrst")
    return [
        (
            sort_key,
            rng.choice(series),
            rng.randint(-9, 9) if rng.random() < 0.05 else None,
        )
        for sort_key in rng.sample(range(5000), 600)
    ]


def test_ids_are_consecutive_in_sort_order(session, rows):
    numbered_df = assign_ids(
        session.createDataFrame(rows, SCHEMA), [F.desc("place")], "id", after=1 << 40
    )
    sort_keys = sorted((sort_key for sort_key, _, _ in rows), reverse=True)
    assert sorted_tuples(numbered_df, "id", "place") == list(
        enumerate(sort_keys, (1 << 40) + 1)
    )


@pytest.mark.parametrize("partition_by", [[], ["series"]])
def test_running_aggregates_match_reference_loop(session, rows, partition_by):
    preceding_values, expected = defaultdict(list), []
    for sort_key, series, value in sorted(rows):
        values = preceding_values[series if partition_by else None]
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                sort_key,
                len(values) + 1,
                sum(non_null),
                non_null[-1] if non_null else None,
            )
        )
        values.append(value)
    actual_df = with_running_aggregates(
        session.createDataFrame(rows, SCHEMA),
        ["place"],
        partition_by,
        sums={"total": F.col("value")},
        latest={"last": F.col("value")},
    )
    assert sorted_tuples(actual_df, "place", "position", "total", "last") == expected


def test_empty_input_returns_no_rows(session):
    empty_df = session.createDataFrame([], SCHEMA)
    assert assign_ids(empty_df, ["place"], "id").isEmpty()
    assert with_running_aggregates(empty_df, ["place"], ["series"]).isEmpty()
