import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from premium_ledger.llm import queries
from premium_ledger.llm.multi_index import (
    CellGrid,
    IndexSettings,
    MultiIndex,
    build_index,
    find_nearest_neighbours,
)
from tests.llm.corpus import table, with_clashing_columns


def embeddings(spark, rows):
    return table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float32()))


def brute_force(vectors: np.ndarray, query_ids) -> dict[tuple[int, int], float]:
    ground_truth = {}
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        ground_truth |= {(query_id, vec_id): distances[vec_id] for vec_id in nearest}
    return ground_truth


def recall(results: list, ground_truth: dict) -> float:
    hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert len(results) == len(ground_truth)
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_traverse_yields_all_cells_by_ascending_summed_distance():
    rng = np.random.default_rng(0)
    left_codebook = rng.normal(size=(7, 3))
    right_codebook = rng.normal(size=(5, 2))
    query = rng.normal(size=5)
    distances = [
        np.sum((np.concatenate([left, right]) - query) ** 2)
        for left in left_codebook
        for right in right_codebook
    ]
    assert (
        list(
            CellGrid([left_codebook, right_codebook], np.ones(35, int)).traverse(query)
        )
        == np.argsort(distances).tolist()
    )


def test_clustered_data_needs_few_candidates_and_skewed_cell_is_split(scattered):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    vectors = np.float32(
        centres[rng.integers(60, size=3000)] + 0.2 * rng.normal(size=(3000, 16))
    )
    vectors[2920:] = vectors[2920]
    embeddings_df = embeddings(scattered, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, IndexSettings(training_rows=1000, block_rows=25))
    block_sizes = index.entries.groupBy("block").count().toArrow()["count"].to_numpy()
    assert block_sizes.sum() == 3000 and block_sizes.max() < 50

    n_candidates = index.candidates_for(0.95, k=10)
    assert n_candidates < 300
    results = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), 10, n_candidates
    ).collect()
    assert recall(results, brute_force(vectors, range(0, 3000, 20))) >= 0.9


def test_duplicate_vectors_do_not_increase_search_depth_or_repeat_probes(
    scattered, monkeypatch
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = np.float32(
        centres[rng.integers(60, size=3000)] + 0.2 * rng.normal(size=(3000, 16))
    )
    vectors[::3] = rng.normal(size=16)
    embeddings_df = embeddings(scattered, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, IndexSettings(block_rows=200))
    n_candidates = index.candidates_for(0.97, k=10)
    assert index.entries.count() == 3000 and n_candidates < 300

    query_counts = []
    original_probes = MultiIndex._probes

    def spy_probes(self, queries_df, depth):
        query_counts.append(queries_df.count())
        return original_probes(self, queries_df, depth)

    monkeypatch.setattr(MultiIndex, "_probes", spy_probes)
    results = index.search(
        embeddings_df.filter("vec_id % 3 = 0 or vec_id % 30 = 1"), 10, n_candidates
    ).collect()
    assert query_counts == [1, 10 + 100]
    duplicate_results, unique_results = (
        [row for row in results if row.query_id % 3 == remainder]
        for remainder in (0, 1)
    )
    assert recall(duplicate_results, brute_force(vectors, range(0, 3000, 3))) == 1
    assert recall(unique_results, brute_force(vectors, range(1, 3000, 30))) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    embeddings_df = with_clashing_columns(
        embeddings(
            spark,
            [
                (0, [1, 0, 0]),
                (0, [1, 0, 0]),
                (5, [1, 2, 0]),
                (3, [1, -2, 0]),
                (9, [1, 0, 0]),
                (4, [4, 4, 0]),
                (4, [4, 4, 0]),
                (None, [1, 0, 0]),
                (10, None),
                (11, []),
                (12, [0, 0, 0]),
                (13, [1, None, 0]),
                (14, [1, math.nan, 0]),
                (15, [1, -math.inf, 0]),
                (16, [1, 0]),
            ],
        )
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, 4, 5.0),
        (0, 5, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_valid_rows(spark, rows):
    result_df = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows)
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and not result_df.collect()
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    embeddings_table = pq.read_table(
        data_root / "sf0.1" / "embeddings.parquet"
    ).sort_by("vec_id")
    vectors = np.stack(embeddings_table["embedding"].to_numpy())
    results = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert recall(results, brute_force(vectors, range(0, len(vectors), 100))) >= 0.9
