"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, and the pair of centroids identifies the vector's cell.
A query probes cells in order of summed distance until it has enough candidates, which are then reranked
by exact distance. The number of candidates is calibrated on the data against exhaustive search.

Cells are laid out contiguously and split into equal-sized blocks, so a skewed cell spans several blocks.
Queries are shuffled to the blocks they probe and streamed against them. Large groups of queries with the
same vector are deduplicated first, which avoids comparing duplicates pairwise. Only the two codebooks and
the cell sizes, both bounded by ``max_centroids``, are broadcast.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.llm.arrays import lengths_to_offsets, concat_ranges, iter_run_slices
from premium_ledger.llm.frames import cache_per_worker, spread, uniform_hash
from premium_ledger.operators.keyed import lookup
from premium_ledger.session import pin

KMEANS_ITERATIONS = 15
QUERIES_PER_BATCH = 64
PROBE_SCHEMA = "vec_id long, vector array<double>, block long, cells array<long>"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Codebooks are fitted on about ``training_rows`` vectors, but every row is indexed. ``min_candidates``
    is a lower bound on the candidates per query, since reranking that many costs less than routing it.
    """

    training_rows: int = 20_000
    calibration_queries: int = 200
    min_candidates: int = 512
    rows_per_cell: int = 8
    max_centroids: int = 1024
    block_rows: int = 4096
    seed: int = 0


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    points = np.unique(points, axis=0)
    centroids = rng.permutation(points)[:k]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


class CellGrid:
    """The two codebooks and the number of entries in each cell (pair of centroids)."""

    def __init__(self, codebooks: list[np.ndarray], sizes: np.ndarray):
        self.codebooks = codebooks
        self.sizes = sizes
        self.starts = lengths_to_offsets(sizes)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. A cell is pushed onto the heap once its predecessor is popped."""
        distances = [
            ((codebook - subvector) ** 2).sum(axis=1)
            for codebook, subvector in zip(self.codebooks, _split_subvectors(query))
        ]
        rows, columns = (np.argsort(dists).tolist() for dists in distances)
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))

    def visit(self, query: np.ndarray, n_candidates: int) -> np.ndarray:
        """Return the nearest non-empty cells, stopping once they hold at least ``n_candidates`` entries."""
        cells, sizes = [], self.sizes.data
        for cell in self.traverse(query):
            if sizes[cell]:
                cells.append(cell)
                n_candidates -= sizes[cell]
                if n_candidates <= 0:
                    break
        return np.array(cells, np.int64)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a double-precision ``vector`` for rows with an id and a finite, non-zero embedding."""
    vectors = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _top_k_indices(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest distances, breaking ties by the smaller id.

    Only distances up to the k-th smallest are sorted.
    """
    cutoff = np.partition(distances, k - 1)[k - 1] if len(distances) > k else math.inf
    shortlist = np.flatnonzero(distances <= cutoff)
    return shortlist[np.lexsort([ids[shortlist], distances[shortlist]])[:k]]


def _rerank(
    entries: pa.RecordBatch, probes: pa.RecordBatch, k: int, skip_own: bool
) -> pa.RecordBatch:
    """Return the ``k`` nearest entries in each probe's cells. ``entries`` must be sorted by cell."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    query_ids = probes["vec_id"].to_numpy()
    rows_per_query = []
    scores = []
    for query_id, query, probed_cells in zip(
        query_ids, _to_matrix(probes["vector"]), probes["cells"]
    ):
        starts, ends = (
            cells.searchsorted(probed_cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        if skip_own:
            rows = rows[ids[rows] != query_id]
        differences = vectors.take(rows, axis=0)
        differences -= query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        nearest = _top_k_indices(distances, ids[rows], k)
        rows_per_query.append(rows[nearest])
        scores.append(distances[nearest])
    neighbour_rows = np.concatenate(rows_per_query)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, list(map(len, rows_per_query))),
            "vec_id": ids[neighbour_rows],
            "score": np.concatenate(scores),
            "cell": cells[neighbour_rows],
        }
    )


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` (``vec_id``, ``vector``, ``cell``, ``block``), their grid and the training ``sample``."""

    entries: DataFrame
    grid: CellGrid
    sample: pa.Table
    settings: IndexSettings

    def _probes(self, queries: DataFrame, n_candidates: int) -> DataFrame:
        """Return one row per query and probed ``block``, with the ``cells`` to scan in that block."""
        get_grid = cache_per_worker(
            queries.sparkSession, CellGrid, self.grid.codebooks, self.grid.sizes
        )
        block_rows = self.settings.block_rows

        def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            grid = get_grid()
            rows = []
            probed_blocks = []
            probed_cells = []
            for row, query in enumerate(_to_matrix(batch["vector"])):
                cells = np.sort(grid.visit(query, n_candidates))
                first = grid.starts[cells] // block_rows
                last = (grid.starts[cells + 1] - 1) // block_rows
                blocks = concat_ranges(first, last - first + 1)
                cells = np.repeat(cells, last - first + 1)
                for run in iter_run_slices(blocks):
                    rows.append(row)
                    probed_blocks.append(blocks[run.start])
                    probed_cells.append(cells[run])
            routed = batch.take(rows).append_column("block", probed_blocks)
            return routed.append_column("cells", probed_cells)

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_BATCH):
                    yield route_batch(batch.slice(start, QUERIES_PER_BATCH))

        return queries.mapInArrow(route_partition, PROBE_SCHEMA)

    def _askable(self, queries: DataFrame) -> DataFrame:
        """Keep queries that match the index's dimensionality, deduplicated to one ``vector`` per ``vec_id``."""
        dimensions = sum(codebook.shape[1] for codebook in self.grid.codebooks)
        valid_queries = queries.filter(F.size("vector") == dimensions)
        return valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def _search(
        self, queries: DataFrame, k: int, n_candidates: int, skip_own: bool = True
    ) -> DataFrame:
        def rerank_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_block, entry_batches = None, []
            for batch in batches:
                block = batch["block"].to_numpy()
                is_probe = batch["cell"].is_null().to_numpy(False)
                for run in iter_run_slices(2 * block + is_probe):
                    if block[run.start] != current_block:
                        current_block = block[run.start]
                        entry_batches = []
                    if not is_probe[run.start]:
                        entry_batches.append(batch[run])
                    elif entry_batches:
                        yield _rerank(
                            pa.concat_batches(entry_batches), batch[run], k, skip_own
                        )

        probes = self._probes(
            spread(queries.select("vec_id", "vector"), "vector", "vec_id"), n_candidates
        )
        entries_and_probes = self.entries.unionByName(probes, allowMissingColumns=True)
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            spread(entries_and_probes, "block")
            .sortWithinPartitions("block", F.asc_nulls_last("cell"))
            .mapInArrow(
                rerank_blocks, "query_id long, vec_id long, score double, cell long"
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
                "cell",
            )
            .filter(F.col("rank") <= k)
        )

    def _shared_answers(
        self, frequent_vectors: DataFrame, k: int, n_candidates: int
    ) -> DataFrame:
        """Search once per frequent ``vector`` and collect its neighbours, including self-matches, in ``found``."""
        neighbours = (
            self._search(frequent_vectors, k, n_candidates, skip_own=False)
            .groupBy("query_id")
            .agg(F.collect_list(F.struct("rank", "vec_id", "score")).alias("found"))
        )
        return neighbours.join(
            frequent_vectors, F.col("query_id") == F.col("vec_id")
        ).select("vector", "found")

    def candidates_for(self, recall: float, k: int) -> int:
        """Estimate the number of candidates a query must scan to reach ``recall`` on its ``k`` true neighbours.

        Runs an exhaustive search for some of the sampled vectors and measures the scan depth at which each
        true neighbour's cell is reached. Cells are always scanned in full, so the size of the neighbour's
        own cell, however large, does not add to the required depth.
        """
        calibration_sample = self.sample.slice(0, self.settings.calibration_queries)
        n_entries = int(self.grid.sizes.sum())
        queries = self._askable(
            self.entries.sparkSession.createDataFrame(calibration_sample)
        )
        ground_truth = self._search(queries, k, n_entries).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        required_depths = [0]
        for query_id, query in zip(
            calibration_sample["vec_id"].to_numpy(),
            _to_matrix(calibration_sample["vector"].combine_chunks()),
        ):
            cells = self.grid.visit(query, n_entries)
            cell_depths = np.zeros_like(self.grid.sizes)
            cell_depths[cells] = lengths_to_offsets(self.grid.sizes[cells])[:-1] + 1
            required_depths += cell_depths[true_cells[query_ids == query_id]].tolist()
        return max(k + 1, int(np.quantile(required_depths, recall, method="higher")))

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Return each query's ``k`` nearest of about ``n_candidates`` entries; see ``find_nearest_neighbours``."""
        valid_queries = pin(self._askable(select_valid_vectors(queries)))
        vector_counts = valid_queries.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("askers")
        )
        frequent_vectors = vector_counts.filter(F.col("askers") > k)
        if frequent_vectors.isEmpty():
            return self._search(valid_queries, k, n_candidates).drop("cell")
        valid_queries = pin(
            lookup(
                valid_queries,
                self._shared_answers(pin(frequent_vectors), k, n_candidates),
                "vector",
            )
        )
        # Queries with the same vector share one result, except the few whose own id appears in it.
        can_reuse = F.array_contains("found.vec_id", F.col("vec_id")).eqNullSafe(False)
        reused_results = valid_queries.filter(can_reuse).select(
            F.col("vec_id").alias("query_id"), F.inline("found")
        )
        return (
            self._search(valid_queries.filter(~can_reuse), k, n_candidates)
            .drop("cell")
            .unionByName(reused_results)
        )


def build_index(
    df: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex | None:
    """Index the valid vectors of the most common length (the shorter on a tie), or return None if there are none."""
    vectors = select_valid_vectors(df)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    if (
        most_common := length_counts.orderBy(F.desc("count"), "length").first()
    ) is None:
        return None
    dimensions, n_rows = most_common
    vectors = vectors.filter(F.size("vector") == dimensions)

    sample_hash = uniform_hash(F.lit(settings.seed), "vec_id", "vector")
    sample_df = (
        vectors.filter(sample_hash <= settings.training_rows / n_rows)
        .orderBy(sample_hash)
        .limit(settings.training_rows)
    )
    sample = sample_df.toArrow()
    if not len(sample):
        sample = vectors.limit(1).toArrow()
    k = min(
        settings.max_centroids, math.ceil(math.sqrt(n_rows / settings.rows_per_cell))
    )
    rng = np.random.default_rng(settings.seed)
    codebooks = [
        _fit_k_means(subvectors, k, rng)
        for subvectors in _split_subvectors(
            _to_matrix(sample["vector"].combine_chunks())
        )
    ]

    @F.arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        row, column = map(
            _nearest_centroid, _split_subvectors(_to_matrix(vectors)), codebooks
        )
        return pa.array(row * len(codebooks[1]) + column)

    entries = pin(
        vectors.withColumns(
            {
                "cell": assign_cell("vector"),
                "lot": F.xxhash64(F.monotonically_increasing_id()),
            }
        )
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    get_grid = cache_per_worker(df.sparkSession, CellGrid, codebooks, sizes)

    @F.arrow_udf("long")
    def assign_block(cells: pa.Array, salts: pa.Array) -> pa.Array:
        grid, cells = get_grid(), cells.to_numpy()
        return pa.array(
            (grid.starts[cells] + salts.to_numpy() % grid.sizes[cells])
            // settings.block_rows
        )

    indexed_entries = entries.select(
        "vec_id", "vector", "cell", assign_block("cell", "lot").alias("block")
    )
    return MultiIndex(indexed_entries, CellGrid(codebooks, sizes), sample, settings)


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query in ``corpus``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (Euclidean distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id is
    null, or its vector is null, all zeros, not entirely finite or not of the corpus's most common length.
    A query never matches its own id, ties are broken by the smaller id, and duplicate corpus rows are
    returned once per occurrence. If several queries share an id, the lexicographically smallest vector is
    used. The result is empty if there are no valid rows.
    """
    index = build_index(corpus, settings)
    if index is None:
        return corpus.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    return index.search(
        queries, k, max(index.candidates_for(recall, k), settings.min_candidates)
    )
