"""Cluster near-duplicate embeddings by cosine similarity, using lattice LSH to generate candidate pairs.

Exact duplicates are collapsed before the search. Only ids and 16-byte sketches are shuffled to the LSH cells, a few
hash tables at a time, and oversized cells are split into tiles. Full vectors are joined in only for tiles where they
pass the sketch filter. Each tile emits a link count and a single edge per vector, so the pairs of a large cluster
are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    md5,
    pmod,
    unhex,
    when,
    xxhash64,
)

from spinledger.llm.arrays import (
    iter_bucket_indices,
    changes,
    concat_ranges,
    runs,
    align_batches_to_groups,
)
from spinledger.llm.lattice import LatticeHash
from spinledger.llm.tables import index_range, read_corpus_table
from spinledger.llm.vectors import (
    as_matrix,
    sketch_hamming_distance,
    is_valid_vector,
    max_hamming_distance,
    row_norms,
    compute_sign_sketches,
)
from spinledger.operators.graphs import connected_components
from spinledger.operators.joins import join_on
from spinledger.workspace import drop_working_tables, materialize

TILE_KEYS = ["cell", "host_block", "guest_block"]
SKETCH_COLUMNS = ["first_signs", "last_signs"]
HASH_ENTRY_SCHEMA = "first_id BIGINT, first_signs BIGINT, last_signs BIGINT, cell BIGINT, table INT, resident BOOLEAN"
EDGE_SCHEMA = "source BIGINT, target BIGINT, links BIGINT"

# Number of hash tables materialized at once. Bounds disk usage regardless of how many tables the corpus needs.
HASH_TABLES_PER_PASS = 4

# Batch sizes within a task: sketch pairs to compare, and vectors from small tiles to verify together.
PAIRS_PER_BATCH = 2**16
ROWS_PER_BATCH = 512

# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
SKETCH_RISK_FRACTION = 0.01


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 512,
) -> DataFrame:
    """Return (`vec_id`, `n_links`, `component_id`, `kept`) per id, keeping the minimum id of each component.

    Two vectors are linked if they collide in an LSH cell and their double-precision cosine similarity is at least
    `threshold`. A pair at the threshold is found with probability `recall`, and closer pairs with higher
    probability. `block_size` bounds the work per tile and does not affect the result.

    Vectors that are null, zero or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. Duplicate ids resolve to their minimum valid vector. Rows with a null id are dropped,
    other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    vectors = materialize(
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(when(is_valid_vector(col("embedding")), col("embedding"))).alias(
                "embedding"
            )
        )
        .withColumn("digest", unhex(md5(col("embedding").cast("string"))))
    )
    distinct_vectors = materialize(
        vectors.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    sketch_miss_rate = (1 - recall) * SKETCH_RISK_FRACTION
    hashing = LatticeHash.for_corpus(
        distinct_vectors.count(), threshold, recall + sketch_miss_rate
    )
    limit = max_hamming_distance(threshold, sketch_miss_rate)
    tables = range(hashing.tables)

    candidate_dfs = [
        _build_candidate_tiles(
            distinct_vectors,
            hashing,
            tables[start : start + HASH_TABLES_PER_PASS],
            block_size,
            limit,
        )
        for start in tables[::HASH_TABLES_PER_PASS]
    ]
    edges = materialize(
        reduce(DataFrame.unionByName, candidate_dfs)
        .join(distinct_vectors.drop("digest"), "first_id")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(
            partial(
                _verify_candidates, hashing=hashing, threshold=threshold, limit=limit
            ),
            EDGE_SCHEMA,
        )
    )
    drop_working_tables(*candidate_dfs)
    link_counts = edges.groupBy(col("source").alias("first_id")).agg(
        F.sum("links").alias("links")
    )
    clusters = (
        distinct_vectors.drop("embedding")
        .join(link_counts, "first_id", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "first_id"),
            "first_id",
            "left",
        )
    )
    component = coalesce("component", "first_id", "vec_id")
    return vectors.join(clusters, "digest", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _build_candidate_tiles(
    distinct_vectors: DataFrame,
    hashing: LatticeHash,
    tables: range,
    block_size: int,
    limit: int,
) -> DataFrame:
    """Materialize the tile assignments for the given hash tables, keeping only rows that pass the sketch filter."""
    hash_fn = partial(_hash_vectors, hashing=hashing, tables=tables)
    entries = materialize(
        distinct_vectors.select("first_id", "embedding").mapInArrow(
            hash_fn, HASH_ENTRY_SCHEMA
        )
    )
    oversized_cells = materialize(
        entries.groupBy("cell")
        .agg(
            count("*").alias("guests"),
            greatest(count_if("resident"), lit(1)).alias("hosts"),
        )
        .filter(col("guests") > block_size)
        .select(
            "cell",
            *(
                ceil(col(role) / block_size).alias(f"{role}_blocks")
                for role in ("hosts", "guests")
            ),
        )
    )
    tiles = _assign_tiles(
        join_on(entries, oversized_cells, ["cell"], "left").fillna(
            1, ["hosts_blocks", "guests_blocks"]
        )
    )
    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
    candidates = materialize(
        sorted_tiles.mapInArrow(partial(_filter_by_sketch, limit=limit), tiles.schema)
    )
    drop_working_tables(entries, oversized_cells)
    return candidates


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to every tile where it is on the index side (`is_host`) or the query side (`is_guest`).

    The index side holds the vectors that hash to the cell. The query side holds those that hash to it or probe it.
    """
    n_index_blocks = col("hosts_blocks")
    n_query_blocks = col("guests_blocks")
    replica = col("visit")
    index_block, query_block = (
        pmod(xxhash64("first_id"), n_blocks)
        for n_blocks in (n_index_blocks, n_query_blocks)
    )
    # Every entry gets one replica per index block. Indexed entries get one more for each of the other query blocks.
    replicas = entries.withColumn(
        "visit",
        explode(
            index_range(
                n_index_blocks + col("resident").cast("int") * (n_query_blocks - 1)
            )
        ),
    )
    is_query = replica < n_index_blocks
    return replicas.select(
        "first_id",
        *SKETCH_COLUMNS,
        "table",
        "cell",
        when(is_query, replica).otherwise(index_block).alias("host_block"),
        when(is_query, query_block)
        .otherwise((query_block + 1 + replica - n_index_blocks) % n_query_blocks)
        .alias("guest_block"),
        (col("resident") & (~is_query | (replica == index_block))).alias("is_host"),
        is_query.alias("is_guest"),
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / row_norms(matrix)[:, None]


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash, tables: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, indices in iter_bucket_indices(
            pc.list_value_length(batch["embedding"]).to_numpy()
        ):
            unit_vectors = _to_unit_vectors(batch["embedding"].take(indices))
            ids = batch["first_id"].to_numpy()[indices]
            vector_columns = dict(
                zip(
                    ["first_id", *SKETCH_COLUMNS],
                    [ids, *compute_sign_sketches(unit_vectors)],
                )
            )
            for table in tables:
                cells = hashing.cells(unit_vectors, table)
                yield pa.record_batch(
                    {
                        **{
                            name: np.repeat(values, cells.shape[1])
                            for name, values in vector_columns.items()
                        },
                        "cell": cells.ravel(),
                        "table": np.full(cells.size, table, np.int32),
                        "resident": np.arange(cells.size) % cells.shape[1] == 0,
                    }
                )


def _get_role_masks(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        batch[role].to_numpy(zero_copy_only=False) for role in ("is_host", "is_guest")
    ]


def _get_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([batch[name].to_numpy() for name in SKETCH_COLUMNS])


def _filter_by_sketch(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, TILE_KEYS):
        tile_ids = np.cumsum(changes(*(batch[key].to_numpy() for key in TILE_KEYS)))
        (index_rows, query_rows), sketches = map(
            np.flatnonzero, _get_role_masks(batch)
        ), _get_sketches(batch)
        starts = np.searchsorted(tile_ids[query_rows], tile_ids[index_rows])
        counts = (
            np.searchsorted(tile_ids[query_rows], tile_ids[index_rows], "right")
            - starts
        )
        is_candidate = np.zeros(len(batch), bool)
        for chunk in np.split(
            np.arange(len(index_rows)),
            runs(np.cumsum(counts) // PAIRS_PER_BATCH)[0][1:],
        ):
            left = np.repeat(index_rows[chunk], counts[chunk])
            right = query_rows[concat_ranges(starts[chunk], counts[chunk])]
            is_similar = (left != right) & (
                sketch_hamming_distance(sketches, left, right) <= limit
            )
            is_candidate[left[is_similar]] = is_candidate[right[is_similar]] = True
        yield batch.filter(is_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    hashing: LatticeHash,
    threshold: float,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, TILE_KEYS):
        starts, sizes = runs(*(batch[key].to_numpy() for key in TILE_KEYS))
        for tile_batch in map(
            batch.slice, *runs(np.repeat(starts // ROWS_PER_BATCH, sizes))
        ):
            for _, same_dim_indices in iter_bucket_indices(
                pc.list_value_length(tile_batch["embedding"]).to_numpy()
            ):
                yield _build_tile_edges(
                    tile_batch.take(same_dim_indices), hashing, threshold, limit
                )


def _build_tile_edges(
    batch: pa.RecordBatch, hashing: LatticeHash, threshold: float, limit: int
) -> pa.RecordBatch:
    """Return each vector's count of new links per tile, with an edge to the first vector of its component there.

    `batch` must contain complete tiles.
    """
    unit_vectors, (is_indexed, is_query), pairs = (
        _to_unit_vectors(batch["embedding"]),
        _get_role_masks(batch),
        [],
    )
    for start, size in zip(*runs(*(batch[key].to_numpy() for key in TILE_KEYS))):
        index_rows, query_rows = (
            start + np.flatnonzero(mask[start : start + size])
            for mask in (is_indexed, is_query)
        )
        left, right = (
            unit_vectors[index_rows] @ unit_vectors[query_rows].T >= threshold
        ).nonzero()
        pairs.append([index_rows[left], query_rows[right]])
    left, right = np.hstack(pairs)
    is_similar = (left != right) & (
        sketch_hamming_distance(_get_sketches(batch), left, right) <= limit
    )

    ids, copies, tables = (
        batch[name].to_numpy() for name in ("first_id", "copies", "table")
    )
    left, right = _deduplicate_candidate_pairs(
        unit_vectors, ids, tables, left[is_similar], right[is_similar], hashing
    )
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    columns = {
        "source": ids,
        "target": ids[_label_components(len(ids), left, right)],
        "links": link_counts.astype(np.int64),
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _deduplicate_candidate_pairs(
    unit_vectors: np.ndarray,
    ids: np.ndarray,
    tables: np.ndarray,
    index_rows: np.ndarray,
    query_rows: np.ndarray,
    hashing: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the first collision of each pair, so that exactly one tile counts it.

    A pair is dropped if it collided in an earlier table, or in the same table with a smaller id on the index side.
    """
    is_first = np.ones(len(index_rows), bool)
    pending = np.arange(len(index_rows))
    for table in range(hashing.tables):
        pending = pending[is_first[pending] & (tables[index_rows[pending]] >= table)]
        if len(pending) == 0:
            break
        left = index_rows[pending]
        right = query_rows[pending]
        needs_hash = np.bincount(np.concatenate((left, right)), minlength=len(ids)) > 0
        cells = np.zeros((len(ids), hashing.probes + 1), np.int64)
        cells[needs_hash] = hashing.cells(unit_vectors[needs_hash], table)
        in_right_cell = (cells[left] == cells[right, :1]).any(axis=1)
        in_left_cell = (cells[right] == cells[left, :1]).any(axis=1)
        is_first[pending] = ~np.where(
            tables[left] > table,
            in_right_cell | in_left_cell,
            in_right_cell & (ids[right] < ids[left]),
        )
    return index_rows[is_first], query_rows[is_first]


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node of its connected component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its component, and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
