import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from premium_ledger.llm import queries
from premium_ledger.llm.darts import WeightedSets, count_shingles, compute_signatures
from premium_ledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from premium_ledger.llm.overlaps import pairwise_similarities, spanning_forest_links
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_prose,
    with_clashing_columns,
)


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected duplicate classes by comparing every pair of rows that shares a shingle."""
    shingle_counts = [shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for row_index, counts in enumerate(shingle_counts):
        for shingle in counts:
            inverted_index[shingle].append(row_index)
    classes = [{row_index} for row_index in range(len(rows))]
    posting_lists = set(map(tuple, inverted_index.values()))
    for left, right in {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }:
        if (
            right not in classes[left]
            and jaccard(shingle_counts[left], shingle_counts[right]) >= 0.8
        ):
            for member in (merged := classes[left] | classes[right]):
                classes[member] = merged
    return sorted_rows(
        (
            row[0],
            min(
                (rows[member][0] for member in members if rows[member][0] is not None),
                default=None,
            ),
        )
        for row, members in zip(rows, classes)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Return edited copies above and below the threshold, a transitive chain, a shared passage and exact duplicates."""
    chain = [generate_prose(120, 2)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *(
            apply_random_edits(generate_prose(150, 1), 1 + seed % 4, seed)
            for seed in range(120)
        ),
        *chain,
        *(
            f"{generate_prose(80, 3)} {generate_prose(2 + seed % 40, 100 + seed)}"
            for seed in range(120)
        ),
        *[generate_prose(60, 9)] * 150,
        *(generate_prose(100, 500 + seed) for seed in range(30)),
    ]
    random.Random(0).shuffle(texts)
    return EDGE_CASE_ROWS + list(enumerate(texts, 100))


@pytest.mark.parametrize("scale", [0.05, 1, 30])
def test_signature_collision_rate_estimates_weighted_jaccard_similarity(scale):
    weights = scale * np.random.default_rng(0).exponential(size=(2, 40))
    sets = WeightedSets(
        3,
        np.repeat([0, 1], 40),
        np.tile(np.arange(40, dtype=np.uint64), 2),
        weights.ravel(),
    )
    left, right, empty = compute_signatures(sets, 4000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(similarity, abs=0.03)
    assert np.isfinite([left, right]).all() and np.isinf(empty).all()


def test_signatures_are_independent_of_batching():
    texts = [row[1] for row in EDGE_CASE_ROWS]
    unbatched = [
        compute_signatures(count_shingles(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(count_shingles(pa.array(texts), 5), 64), unbatched
    )


def test_block_similarities_are_exact(crowded_rows):
    texts = [row[1] for row in crowded_rows[8:70]] + ["a " * 20, "A " * 30]
    is_left = np.arange(len(texts)) % 2 == 0
    is_right = np.ones(len(texts), bool)
    shingle_counts = list(map(shingles, texts))
    similarities = pairwise_similarities(
        count_shingles(pa.array(texts), 5), is_left, is_right
    )
    assert similarities.tolist() == [
        [jaccard(left, right) for right in shingle_counts]
        for left in shingle_counts[::2]
    ]


def test_clique_reduces_to_spanning_tree():
    labels = np.arange(10, 60)
    members, roots = spanning_forest_links(np.ones((50, 50), bool), labels, labels)
    assert len(members) == 49 and len(set(roots)) == 1


@pytest.mark.parametrize("block_bytes", [2 << 20, 12_000])
def test_classes_match_brute_force_regardless_of_block_size(
    scattered, crowded_rows, block_bytes
):
    docs = with_clashing_columns(documents(scattered, crowded_rows))
    result_df = assign_duplicate_classes(
        docs, SimilarityConfig(block_bytes=block_bytes)
    )
    assert sorted_rows(result_df) == brute_force_classes(crowded_rows)


def test_keeps_one_unmodified_row_per_duplicate_class(spark):
    words = [f"w{i}" for i in range(54)]
    at_threshold = " ".join(words[:44])
    below_threshold = " ".join(words[11:])
    rows = EDGE_CASE_ROWS + [
        (30, " ".join(words)),
        (31, at_threshold),
        (32, below_threshold),
        (None, at_threshold.upper()),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 1, 2, 5, 6, 7, 8, -9, None, 30, 32]
    )


def test_empty_input_returns_no_rows(spark):
    assert not drop_near_duplicates(documents(spark, [])).collect()


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == brute_force_classes(rows)
