"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and a cell is a pair of centroids. A query probes cells in order
of summed distance until it has enough candidates, which are then reranked by exact distance. The candidate count is
calibrated at build time with a brute-force search for a sample of the indexed vectors.
Ties are broken by id, so only the first few duplicates of a vector can be returned and searches skip the rest.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from moodtide.llm.batches import (
    map_rows,
    lists_to_matrix,
    sizes_to_offsets,
    run_start_mask,
    with_kernel_columns,
)
from moodtide.llm.scratch import Scratch, materialize
from moodtide.scaling.joins import SkewAwareLookupJoin, prefilter_by_bitmap
from moodtide.scaling.partitions import ensure_parallelism

_VISIT_SCHEMA = "query_id long, embedding array<double>, block long, cells array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_ENTRIES_PER_CELL = 16
_SAMPLES_PER_CENTROID = 16
_KMEANS_PASSES = 12
_TRIAL_QUERIES = 200
_MIN_ENTRIES_PER_NEIGHBOUR = 16
_QUERIES_PER_TASK = 4096
_MIN_BLOCKS, _MAX_BLOCK_ENTRIES = 32, 8192


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means on each half, initialised from the first rows of a randomly ordered sample."""
        return cls(
            *(
                _kmeans(half, n_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def dimension(self) -> int:
        """The dimension of the full vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each vector half to the centroids of its codebook."""
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(left, self.first), _squared_distances(
            right, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        left, right = self.half_distances(vectors)
        return left.argmin(axis=1) * len(self.second) + right.argmin(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds only the frontier of the grid of sorted centroids."""
        distances = [half[0] for half in self.half_distances(query[None])]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        left, right = (np.sort(half).tolist() for half in distances)
        frontier = [(left[0] + right[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(frontier, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (left[i + 1] + right[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``vec_id``, ``embedding``, ``is_spare``, ``cell``) and the per-query candidate count.

    ``is_spare`` flags redundant duplicates that are never returned; ``cell_sizes`` and ``n_candidates`` exclude them.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    n_candidates: int
    k: int

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate nearest neighbours of each query (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties go to
        the smaller id. Each query returns ``k`` rows (fewer if the index is too small), excluding the entry with its
        own id. Invalid queries are dropped; see ``build_index``.

        Cells are packed into blocks of bounded size, and large cells are split across blocks. Each task processes one
        block with a bounded batch of the queries that probe it.
        """
        queries = materialize(
            _filter_valid_vectors(queries, self.codebooks.dimension), "queries"
        )
        n_batches = max(math.ceil(queries.count() / _QUERIES_PER_TASK), 1)
        layout = _BlockLayout(
            sizes_to_offsets(self.cell_sizes),
            min(self.cell_sizes.sum() // _MIN_BLOCKS + 1, _MAX_BLOCK_ENTRIES),
        )
        probe_fn = partial(_generate_probes, self.codebooks, layout, self.n_candidates)
        probes = map_rows(ensure_parallelism(queries), probe_fn, _VISIT_SCHEMA)
        probes = materialize(
            probes.withColumn("batch", pmod(xxhash64("query_id"), lit(n_batches))),
            "visits",
        )
        searchable = self.entries.filter(~col("is_spare"))
        entries_with_block = with_kernel_columns(
            searchable, array("cell", xxhash64("vec_id")), layout.place, "block long"
        )
        task_entries = entries_with_block.join(
            materialize(probes.select("block", "batch").distinct(), "search-tasks"),
            "block",
        )
        cogrouped = probes.groupBy("block", "batch").cogroup(
            task_entries.groupBy("block", "batch")
        )
        k = self.k
        return _select_top_k(
            cogrouped.applyInArrow(
                lambda probe_batch, block: _rerank(probe_batch, block, k),
                _RESULT_SCHEMA,
            ),
            k,
        )


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    max_training_vectors: int = 16_384,
) -> MultiIndex:
    """Build a ``k``-nearest-neighbour index over all valid (``vec_id``, ``embedding``) rows.

    A row is invalid if its id is null, or if its vector is null or zero, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated by id, keeping the smallest vector. Only centroid
    training uses a sample, of at most ``max_training_vectors`` rows. Searching an empty index returns no rows. Other
    columns are ignored.
    """
    dimension_counts = (
        _filter_finite_nonzero(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        empty_entries = _filter_valid_vectors(vectors, 0).withColumns(
            {"is_spare": lit(False), "cell": lit(0)}
        )
        return MultiIndex(
            empty_entries,
            Codebooks(np.zeros((1, 0)), np.zeros((1, 0))),
            np.zeros(1, np.int64),
            0,
            k,
        )
    with Scratch(vectors.sparkSession, "multi-index") as scratch:
        valid_vectors = scratch.store(
            _filter_valid_vectors(vectors, most_common.length)
        )
        valid_vectors = _flag_redundant_duplicates(valid_vectors, k, scratch)
        searchable = valid_vectors.filter(~col("is_spare"))
        n_vectors = searchable.count()
        sample = _sample_by_hash(searchable, n_vectors, max_training_vectors)
        n_centroids = max(
            min(
                math.isqrt(n_vectors // _ENTRIES_PER_CELL),
                len(sample) // _SAMPLES_PER_CENTROID,
            ),
            1,
        )
        codebooks = Codebooks.fit(lists_to_matrix(sample["embedding"]), n_centroids)

        def quantise(embeddings: pa.Array) -> dict:
            return {"cell": codebooks.cells(lists_to_matrix(embeddings))}

        entries = materialize(
            with_kernel_columns(valid_vectors, col("embedding"), quantise, "cell long"),
            "multi-index",
        )
    searchable = entries.filter(~col("is_spare"))
    counts = searchable.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(n_centroids**2, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    depths = _measure_neighbour_depths(
        searchable, codebooks, cell_sizes, sample[:_TRIAL_QUERIES], k
    )
    required_depth = (
        int(np.quantile(depths, target_recall, method="higher")) if depths else 0
    )
    return MultiIndex(
        entries,
        codebooks,
        cell_sizes,
        max(required_depth, _MIN_ENTRIES_PER_NEIGHBOUR * k),
        k,
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Partitions the index entries, ordered by cell, into fixed-size blocks."""

    cell_offsets: np.ndarray
    block_entries: int

    def place(self, cells_and_hashes: pa.Array) -> dict:
        cells, hashes = lists_to_matrix(cells_and_hashes).T
        starts = self.cell_offsets[cells]
        return {
            "block": (starts + hashes % (self.cell_offsets[cells + 1] - starts))
            // self.block_entries
        }

    def blocks(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Return a (block, cells) pair for each block that overlaps the given sorted, non-empty cells."""
        first = self.cell_offsets[cells] // self.block_entries
        stop = (self.cell_offsets[cells + 1] - 1) // self.block_entries + 1
        blocks = _concat_ranges(first, stop)
        starts = np.flatnonzero(run_start_mask(blocks))
        return zip(
            blocks[starts].tolist(),
            np.split(np.repeat(cells, stop - first), starts[1:]),
        )


def _filter_finite_nonzero(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return non_null.filter(is_finite & exists("embedding", lambda value: value != 0))


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_finite_nonzero(vectors).filter(
        size("embedding") == dimension
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _flag_redundant_duplicates(
    vectors: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Flag duplicates beyond a vector's first ``k + 1`` ids. They miss the top ``k`` even if a self-match is dropped."""
    hashed = vectors.withColumn("digest", xxhash64("embedding"))
    frequent_digests = hashed.groupBy("digest").count().filter(col("count") > k + 1)
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    cutoffs = (
        prefilter_by_bitmap(hashed, frequent_digests, "digest")
        .withColumn("place", row_number)
        .filter(col("place") == k + 1)
    )
    cutoffs = scratch.store(cutoffs.select("embedding", col("vec_id").alias("last_id")))
    is_redundant = coalesce(col("vec_id") > col("last_id"), lit(False)).alias(
        "is_spare"
    )
    return (
        SkewAwareLookupJoin(vectors, "embedding")
        .join(cutoffs, "left")
        .select("vec_id", "embedding", is_redundant)
    )


def _sample_by_hash(vectors: DataFrame, n_vectors: int, limit: int) -> pa.Table:
    """Sample the rows with the smallest id hashes. Prefiltering avoids collecting ``limit`` rows from every task."""
    hash_fraction = pmod(xxhash64("vec_id"), lit(1 << 53)) / (1 << 53)
    return (
        vectors.filter(hash_fraction <= (2 * limit + 32) / n_vectors)
        .orderBy(hash_fraction, "vec_id")
        .limit(limit)
        .toArrow()
    )


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_PASSES):
        chunks = np.array_split(points, math.ceil(len(points) / 1024))
        nearest = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=n_centroids)
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    offsets = sizes_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def _measure_neighbour_depths(
    entries: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    sample_queries: pa.Table,
    k: int,
) -> list[int]:
    """Return the number of entries a traversal scans to reach each true neighbour of the sample queries."""
    queries = dict(
        zip(
            sample_queries["vec_id"].to_pylist(),
            lists_to_matrix(sample_queries["embedding"]),
        )
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), lists_to_matrix(
                batch["embedding"]
            )
            yield pa.concat_batches(
                [_find_nearest(*query, ids, vectors, k) for query in queries.items()]
            )

    ground_truth = _select_top_k(
        entries.mapInArrow(search_brute_force, _RESULT_SCHEMA), k
    )
    neighbour_cells = (
        entries.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(collect_list("cell"))
    )
    depths = []
    for query_id, cells in neighbour_cells.collect():
        left, right = codebooks.half_distances(queries[query_id][None])
        cell_distances = (left.T + right).ravel()
        depths += [
            int(cell_sizes[cell_distances < cell_distances[cell]].sum()) + 1
            for cell in cells
        ]
    return depths


def _generate_probes(
    codebooks: Codebooks,
    layout: _BlockLayout,
    n_candidates: int,
    queries: Iterator[dict],
) -> Iterator[tuple]:
    cell_sizes = np.diff(layout.cell_offsets).tolist()
    for query in queries:
        vector = query["embedding"]
        cells = []
        n_entries = 0
        for cell in filter(cell_sizes.__getitem__, codebooks.traverse(vector)):
            cells.append(cell)
            n_entries += cell_sizes[cell]
            if n_entries >= n_candidates:
                break
        for block, probed_cells in layout.blocks(np.array(sorted(cells), np.int32)):
            yield query["vec_id"], vector, block, probed_cells


def _rerank(probes: pa.Table, block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("cell")
    ids = block["vec_id"].to_numpy()
    cells = block["cell"].to_numpy()
    queries = lists_to_matrix(probes["embedding"])
    vectors = lists_to_matrix(block["embedding"]) if len(block) else queries[:0]
    results = []
    for query_id, query, probed_cells in zip(
        probes["query_id"].to_pylist(), queries, probes["cells"].to_numpy()
    ):
        rows = _concat_ranges(
            cells.searchsorted(probed_cells), cells.searchsorted(probed_cells, "right")
        )
        results.append(_find_nearest(query_id, query, ids[rows], vectors[rows], k))
    return pa.Table.from_batches(results).combine_chunks()


def _find_nearest(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> pa.RecordBatch:
    differences = vectors - query
    scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))[ids != query_id]
    ids = ids[ids != query_id]
    if len(ids) > k:
        within_cutoff = scores <= np.partition(scores, k - 1)[k - 1]
        scores = scores[within_cutoff]
        ids = ids[within_cutoff]
    top_k = np.lexsort((ids, scores))[:k]
    return pa.record_batch(
        {
            "query_id": np.full(len(top_k), query_id),
            "vec_id": ids[top_k],
            "score": scores[top_k],
        }
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
