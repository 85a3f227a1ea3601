"""Exact k-nearest-neighbour search using a block matrix join, with lossless pruning on int8-quantised vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, asc, col, explode, lit, pmod, xxhash64

from spinledger.llm.arrays import runs
from spinledger.llm.tables import index_range, read_corpus_table
from spinledger.llm.vectors import as_matrix, is_valid_vector, row_norms
from spinledger.operators.ranking import top_n_per_key

QUERY_SAMPLE_INTERVAL = 100
NEIGHBOUR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Number of candidate ids per batch when computing distance bounds against a query block.
TILE_SIZE = 1024


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block_size: int = 2048,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for the `k` nearest candidates to each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the Euclidean distance in
    double precision. Ranks start at 1, and ties are broken by the smaller id. A query never matches its own id and
    only matches vectors of the same dimension. Rows are skipped if the id is null, or if the vector is null, zero
    or has a null or non-finite component. Duplicate ids are deduplicated by keeping the minimum distance.
    If either input is empty, the result is empty.

    Both inputs are hash-partitioned by id into blocks of roughly the given sizes, and each pair of blocks is
    searched independently, so duplicate vectors do not cause skew. Nothing is broadcast.
    """

    def assign_blocks(
        df: DataFrame, block_size: int, block_column: str
    ) -> tuple[DataFrame, int]:
        n_blocks = df.count() // block_size + 1
        valid_df = df.select(
            col("vec_id").cast("long"), col("embedding").cast("ARRAY<DOUBLE>")
        ).filter(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
        block_id = pmod(xxhash64("vec_id"), lit(n_blocks))
        return (
            valid_df.withColumns(
                {block_column: block_id, "length": array_size("embedding")}
            ),
            n_blocks,
        )

    queries, n_query_blocks = assign_blocks(queries, query_block_size, "row")
    candidates, n_candidate_blocks = assign_blocks(
        candidates, candidate_block_size, "column"
    )
    left = queries.withColumn("column", explode(index_range(lit(n_candidate_blocks))))
    right = candidates.withColumn("row", explode(index_range(lit(n_query_blocks))))
    block_matches = (
        left.groupBy("row", "column", "length")
        .cogroup(right.groupBy("row", "column", "length"))
        .applyInArrow(
            lambda query_block, candidate_block: _search_block_pair(
                query_block, candidate_block, k
            ),
            NEIGHBOUR_SCHEMA,
        )
    )
    # Each id maps to one block per side, but a pair can still repeat if its ids have vectors of several dimensions.
    deduplicated = block_matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    nearest = top_n_per_key(
        deduplicated, ["query_id"], [asc("score"), asc("vec_id")], k
    )
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors quantised to int8 `codes` with per-vector `scales`. `errors` bounds each vector's quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        norms = row_norms(dequantised)
        # The second term allows for floating-point cancellation when a small distance is derived from large squared norms.
        return cls(
            codes, scales, norms**2, row_norms(vectors - dequantised) + 1e-6 * norms
        )

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances, using the triangle inequality."""
        # BLAS has no int8 matrix product, but a float product is exact as long as the sums fit in the mantissa.
        exact_dtype = np.float32 if 127**2 * self.codes.shape[1] < 2**24 else np.float64
        dot_products = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        ) * np.outer(self.scales, other.scales)
        distances = np.sqrt(
            np.maximum(
                self.squared_norms[:, None] + other.squared_norms - 2 * dot_products, 0
            )
        )
        max_error = self.errors[:, None] + other.errors
        return distances - max_error, distances + max_error


def _search_block_pair(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest candidates for each query within one pair of blocks."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
    query_ids = queries["vec_id"].to_numpy()
    if len(queries) and len(candidates):
        query_vectors = as_matrix(queries["embedding"])
        quantised_queries = QuantisedVectors.of(query_vectors)
        thresholds = np.full(len(query_vectors), np.inf)
        for tile in _split_into_tiles(candidates.sort_by("vec_id")):
            candidate_ids = tile["vec_id"].to_numpy()
            candidate_vectors = as_matrix(tile["embedding"])
            lower, upper = quantised_queries.distance_bounds(
                QuantisedVectors.of(candidate_vectors)
            )
            is_self_match = query_ids[:, None] == candidate_ids
            upper[is_self_match] = np.inf
            upper = upper[:, runs(candidate_ids)[0]]
            if upper.shape[1] >= k:
                thresholds = np.minimum(
                    thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1]
                )
            shortlist_mask = (lower <= thresholds[:, None]) & ~is_self_match
            for i in np.flatnonzero(shortlist_mask.any(axis=1)):
                distances = row_norms(
                    candidate_vectors[shortlist_mask[i]] - query_vectors[i]
                )
                thresholds[i] = min(
                    thresholds[i],
                    _update_top_k(
                        heaps[i], candidate_ids[shortlist_mask[i]], distances, k
                    ),
                )

    matches = [entry for heap in heaps for entry in heap]
    return pa.table(
        {
            "query_id": (
                np.repeat(query_ids, [len(heap) for heap in heaps])
                if heaps
                else query_ids
            ),
            "vec_id": pa.array([-negated_id for _, negated_id in matches], pa.int64()),
            "score": pa.array(
                [-negated_distance for negated_distance, _ in matches], pa.float64()
            ),
        }
    )


def _split_into_tiles(sorted_candidates: pa.Table) -> list[pa.Table]:
    """Split a table sorted by `vec_id` into tiles, keeping rows with the same id in the same tile."""
    boundaries = [
        *runs(sorted_candidates["vec_id"].to_numpy())[0][::TILE_SIZE],
        len(sorted_candidates),
    ]
    return [
        sorted_candidates.slice(start, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _update_top_k(
    heap: list[tuple[float, int]], ids: np.ndarray, distances: np.ndarray, k: int
) -> float:
    """Update a max-heap of the `k` nearest candidates and return the k-th distance, or infinity if it is not full."""
    starts, _ = runs(ids)
    for distance, vec_id in zip(
        np.minimum.reduceat(distances, starts).tolist(), ids[starts].tolist()
    ):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(
            heap, (-distance, -vec_id)
        )
    return -heap[0][0] if len(heap) == k else np.inf


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector, excluding the vector itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )
