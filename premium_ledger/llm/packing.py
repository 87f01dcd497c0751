"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Pieces are hash-partitioned into pools of a fixed target size, so every pool reflects the corpus's length
distribution and no source or group of duplicates can cause skew. Each pool is packed by an island-model
genetic algorithm, with the islands running in parallel. Between epochs, a shuffle migrates each island's
best packing to the next island in a ring topology.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.llm.arrays import lengths_to_run_ids, concat_ranges
from premium_ledger.llm.frames import select_id_and_text, with_surrogate_key, spread
from premium_ledger.llm.genetic import Island
from premium_ledger.llm.tokens import serialize_token_ids, broadcast_encoder
from premium_ledger.session import pin

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PACKING_SCHEMA = "pool long, island int, is_elite boolean, cost double, sizes array<int>, bins array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``generations`` is the number of offspring per island per epoch."""

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields only ``end_id``. Rows with a null or duplicate id
    are processed like any other document. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in get_encoder().encode_batches(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_index = lengths_to_run_ids(piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            bounds = np.append(
                offsets[doc_index] + piece_index * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(bounds),
                    "ids": serialize_token_ids(token_ids, bounds),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    """Evolve every island for one epoch. Only each island's elite row retains the pool's ``sizes``."""

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(sizes.astype(np.int64), capacity, rng)
        parents = [
            bins.values.to_numpy().astype(np.int64)
            for bins in group["bins"].drop_null()
        ]
        fittest = island.evolve(parents, config.population, config.generations)
        n_non_elite = len(fittest) - 1
        return pa.table(
            {
                "pool": np.full(len(fittest), pool_id),
                "island": np.full(len(fittest), island_id, np.int32),
                "is_elite": [True] + [False] * n_non_elite,
                "cost": [island.cost(bins) for bins in fittest],
                "sizes": [sizes] + [None] * n_non_elite,
                "bins": [bins.astype(np.int32) for bins in fittest],
            }
        )

    return (
        spread(packings, "pool", "island")
        .groupBy("pool", "island")
        .applyInArrow(evolve_island, PACKING_SCHEMA)
    )


def _migrate(packings: DataFrame, n_islands: int) -> DataFrame:
    current_island = F.col("island")
    next_island = (F.col("island") + 1) % n_islands
    destinations = F.when(
        F.col("is_elite"), F.array(current_island, next_island)
    ).otherwise(F.array(current_island))
    return packings.withColumn("island", F.explode(destinations))


def _search_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    initial_islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.size").alias("sizes"),
        F.lit(None).cast("array<int>").alias("bins"),
    )
    packings = _run_epoch(initial_islands, capacity, config, 0)
    for epoch in range(1, config.epochs):
        packings = _run_epoch(
            _migrate(packings, config.islands), capacity, config, epoch
        )
    return packings.groupBy("pool").agg(
        F.min_by("bins", F.struct("cost", "island")).alias("bins")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Offsets are contiguous from 0. No pool uses more sequences than best-fit decreasing would. Duplicate
    rows are packed individually, and empty input produces empty output. A piece whose length is null,
    non-positive, or at least ``capacity`` gets its own sequence.
    """
    keyed_pieces = with_surrogate_key(pieces, size=F.col("length").try_cast("int"))
    packable_pieces = keyed_pieces.filter(F.col("size").between(1, capacity - 1))
    n_pools = max(1, math.ceil(packable_pieces.count() / config.pool_size))
    pools = pin(
        packable_pieces.groupBy(
            F.pmod(F.xxhash64("key"), F.lit(n_pools)).alias("pool")
        ).agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("items"))
    )
    sequence_window = Window.partitionBy("pool", "bins").orderBy("items.key")
    assignments = (
        pools.join(_search_best_packings(pools, capacity, config).hint("merge"), "pool")
        .select("pool", F.inline(F.arrays_zip("items", "bins")))
        .select(
            "items.key",
            F.first("items.key").over(sequence_window).alias("sequence_id"),
            (F.sum("items.size").over(sequence_window) - F.col("items.size")).alias(
                "offset"
            ),
        )
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.coalesce("sequence_id", "key"))
        .withField("offset", F.coalesce("offset", F.lit(0)))
    )
    return (
        keyed_pieces.join(assignments.hint("shuffle_hash"), "key", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus piece ``offsets`` and ``doc_ids`` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
