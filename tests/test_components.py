"""Test connected components on graphs with known components."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from premium_ledger.operators import components

SCHEMA = "a bigint, b bigint"


def _find_components(edges_df, **options) -> set[frozenset]:
    members = defaultdict(list)
    for node, component in components.connected_components(
        edges_df, **options
    ).collect():
        members[component].append(node)
    assert all(
        label in nodes and len(nodes) == len(set(nodes))
        for label, nodes in members.items()
    )
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("links_per_merge", [components.LINKS_PER_MERGE, 50])
def test_long_chains_stars_and_trees_converge_in_few_iterations(
    spark, monkeypatch, links_per_merge
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(5)
    chain, star = range(3000), range(10_000, 11_500)
    tree = [-(1 << 63), (1 << 63) - 1, *rng.sample(range(1 << 40, 1 << 50), 400)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *((node, rng.choice(tree[:i])) for i, node in enumerate(tree) if i),
        (20_000, 20_001),
        (20_001, 20_000),
        (20_000, 20_001),
        (30_000, 30_000),
    ]
    merge_spy = Mock(wraps=components._merge_links)
    monkeypatch.setattr(components, "_merge_links", merge_spy)

    actual = _find_components(
        session.createDataFrame(edges, SCHEMA), links_per_merge=links_per_merge
    )
    assert actual == set(map(frozenset, [chain, star, tree, [20_000, 20_001]]))
    assert merge_spy.call_count <= 14


def test_empty_graph_has_no_components(spark):
    assert _find_components(spark.createDataFrame([], SCHEMA)) == set()
