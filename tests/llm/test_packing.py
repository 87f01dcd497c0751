import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from premium_ledger.llm import queries
from premium_ledger.llm.genetic import Island
from premium_ledger.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from premium_ledger.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    table,
    with_clashing_columns,
)


def make_triplet_sizes(n_bins: int) -> list[int]:
    """Generate triplets of item sizes that exactly fill bins of capacity 1000, a hard case for best fit alone."""
    rng, sizes = np.random.default_rng(1), []
    for _ in range(n_bins):
        first = int(rng.integers(380, 490))
        second = int(rng.integers(250, (1000 - first) // 2))
        sizes += [first, second, 1000 - first - second]
    return sizes


def reference_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None)
@given(
    sizes=st.lists(st.integers(1, 49), min_size=1, max_size=60), seed=st.integers(0, 99)
)
def test_offspring_assign_every_item_once_within_capacity(sizes, seed):
    island = Island(np.sort(sizes), 50, np.random.default_rng(seed))
    offspring = island.crossover(island.founder(0), island.founder(0.9))
    for child in (offspring, island.mutate(offspring)):
        assert set(child) == set(range(child.max() + 1))
        assert island.loads(child).sum() == sum(sizes)
        assert island.loads(child).max() <= 50


def test_crossover_preserves_full_donor_bins():
    island = Island(np.array([3, 3, 3, 3, 4, 4]), 10, np.random.default_rng(0))
    receiver = island.founder(0)
    donor = np.array([0, 0, 1, 1, 0, 1])
    assert island.loads(receiver).tolist() == [8, 9, 3]
    assert island.loads(island.crossover(receiver, donor)).tolist() == [10, 10]


def test_genetic_algorithm_outperforms_best_fit_decreasing(scattered):
    pieces = table(
        scattered, [(size,) for size in make_triplet_sizes(60)], length="int64"
    )
    greedy_count = count_valid_sequences(
        pack_pieces(pieces, 1000, EvolutionConfig(epochs=1, generations=0)).collect(),
        1000,
    )
    evolved_count = count_valid_sequences(pack_pieces(pieces, 1000).collect(), 1000)
    assert greedy_count >= 68
    assert 60 <= evolved_count <= 65


def test_duplicate_rows_are_distributed_across_bounded_pools(scattered):
    pieces = table(scattered, [(7, 25)] * 2000, doc_id="int64", length="int64")
    packed = pack_pieces(
        with_clashing_columns(pieces), 100, EvolutionConfig(pool_size=200)
    ).collect()
    assert len(packed) == 2000
    assert {row.pool for row in packed} == {"extra"}
    assert 500 <= count_valid_sequences(packed, 100) <= 510


def test_edge_case_documents_round_trip_through_sequences(scattered):
    docs = with_clashing_columns(
        documents(scattered, EDGE_CASE_ROWS + [(20, "a " * 63), (21, "a " * 64)])
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, 64),
        64,
    )
    rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        reference_pieces(docs.collect(), 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 64)
    for row in rows:
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_unpackable_lengths_get_separate_sequences(spark):
    packed = pack_pieces(
        table(spark, [(None,), (0,), (10,), (99,)], length="int64"), 10
    ).collect()
    assert len({row.sequence_id for row in packed}) == 4
    assert {row.offset for row in packed} == {0}


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 1, 64
        ),
        64,
    ).isEmpty()


def test_query_reaches_lower_bound_on_sequence_count(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = reference_pieces([(doc["doc_id"], doc["text"]) for doc in docs], 4096)
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert count_valid_sequences(rows, 4096) == math.ceil(
        sum(row.length for row in rows) / 4096
    )
