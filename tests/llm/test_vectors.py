"""Tests for embedding deduplication and nearest-neighbour search."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from spinledger.llm.embedding_dedup import (
    embedding_duplicate_groups,
    find_near_duplicate_vectors,
)
from spinledger.llm.lattice import E8_ROOTS, LatticeHash, nearest_e8
from spinledger.llm.neighbours import (
    QuantisedVectors,
    nearest_embeddings,
    find_nearest_neighbours,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import find_connected_components, read_table

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
]


def create_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).repartition(
        3
    )


def round_to_float32(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float32).astype(np.float64)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def brute_force_nearest_neighbors(
    vectors: np.ndarray, query_ids, k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        top_k = [
            idx
            for idx in np.argsort(distances, kind="stable").tolist()
            if idx != query_id
        ][:k]
        rows += [
            (query_id, rank, idx, float(distances[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return to_sorted_tuples(rows)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_e8(points)
    assert (
        len(E8_ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-9).all()


def test_lattice_hash_scales_with_corpus_and_has_low_collision_rate():
    small_hash, large_hash = (
        LatticeHash.for_corpus(n_vectors, 0.9, 0.99) for n_vectors in (10**4, 10**9)
    )
    assert (
        large_hash.blocks > small_hash.blocks and large_hash.tables > small_hash.tables
    )
    random_vectors = normalize_vectors(np.random.default_rng(1).normal(size=(5000, 64)))
    _, cell_sizes = np.unique(
        small_hash.cells(random_vectors, 0)[:, 0], return_counts=True
    )
    assert (cell_sizes * (cell_sizes - 1)).sum() < 0.001 * 5000**2


def test_duplicate_groups_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(200, 32))
    cluster = base[0] + 0.08 * rng.normal(size=(150, 32))
    parts = (base, cluster, cluster[:20], base[1:30] * 3, np.tile(base[40], (90, 1)))
    vectors = round_to_float32(rng.permutation(np.vstack(parts)))
    adjacency = build_adjacency_matrix(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (idx, int(adjacency[idx].sum()), components[idx], components[idx] == idx)
        for idx in range(len(vectors))
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(create_embeddings_df(spark, vectors), block_size=40)
    ) == to_sorted_tuples(expected)


def test_high_recall_and_no_false_positives_near_similarity_threshold(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = normalize_vectors(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9001, 0.8999], 500)[:, None]
    vectors = np.vstack((base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal))
    n_links = np.array(
        [
            row.n_links
            for row in sorted(
                find_near_duplicate_vectors(
                    create_embeddings_df(spark, vectors)
                ).collect()
            )
        ]
    )
    assert (
        n_links.max() == 1
        and n_links[:500].mean() >= 0.97
        and n_links[500:1000].sum() == 0
    )


def test_invalid_vectors_have_no_near_duplicates(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e30, 2e30]),
        (21, [1e-30, 2e-30]),
        (21, None),
        (21, [1e-30, 2e-30]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (None, [1.0, 2.0])]
    embeddings = spark.createDataFrame(
        [(*row, 0) for row in rows], f"{SCHEMA}, cell INT"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(embeddings)
    ) == to_sorted_tuples(expected)
    assert find_near_duplicate_vectors(embeddings.limit(0)).isEmpty()


def test_search_and_dedup_match_brute_force_on_medium_dataset(spark, medium_dir):
    vectors = np.array(
        read_table(medium_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert to_sorted_tuples(
        nearest_embeddings(spark, medium_dir)
    ) == brute_force_nearest_neighbors(vectors, range(0, len(vectors), 100), 10)
    groups = sorted(embedding_duplicate_groups(spark, medium_dir).collect())
    assert [row.n_links for row in groups] == build_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()


def test_quantised_distance_bounds_contain_exact_distances():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 20)) * 10.0 ** rng.integers(-3, 4, (300, 1))
    lower, upper = QuantisedVectors.of(vectors).distance_bounds(
        QuantisedVectors.of(vectors)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        (lower <= distances).all()
        and (distances <= upper).all()
        and np.median(upper / (distances + 1e-9)) < 1.02
    )


@pytest.mark.parametrize(("query_block", "candidate_block"), [(20, 700), (2048, 8192)])
def test_nearest_neighbours_match_brute_force(spark, query_block, candidate_block):
    rng = np.random.default_rng(5)
    grid = np.array(list(product((1.0, 2.0), repeat=8)))
    parts = (
        rng.normal(size=(1500, 8)),
        100 + 0.01 * rng.normal(size=(300, 8)),
        np.ones((500, 8)),
        grid,
    )
    vectors = round_to_float32(rng.permutation(np.vstack(parts)))
    embeddings = create_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"),
        embeddings,
        10,
        query_block,
        candidate_block,
    )
    assert to_sorted_tuples(neighbours_df) == brute_force_nearest_neighbors(
        vectors, range(0, len(vectors), 50), 10
    )


def test_search_excludes_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (11, [1.0, 9.0]),
    ]
    rows += [(12, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    embeddings = spark.createDataFrame(
        [(*row, 0) for row in rows], f"{SCHEMA}, row INT"
    )
    assert to_sorted_tuples(find_nearest_neighbours(embeddings, embeddings)) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]
    assert find_nearest_neighbours(embeddings.limit(0), embeddings).isEmpty()
    assert find_nearest_neighbours(embeddings, embeddings.limit(0)).isEmpty()


def test_search_and_dedup_match_brute_force_on_dirty_dataset(spark, dirty_dir):
    rows = read_table(dirty_dir, "embeddings").sort_by("vec_id").to_pylist()
    vectors_by_id = {
        row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows
    }
    valid_ids = [
        vec_id
        for vec_id, vector in vectors_by_id.items()
        if np.isfinite(vector).all() and vector.any()
    ]
    vectors = np.array([vectors_by_id[vec_id] for vec_id in valid_ids])
    neighbours = brute_force_nearest_neighbors(
        vectors, [idx for idx, vec_id in enumerate(valid_ids) if vec_id % 100 == 0], 10
    )
    expected = [
        (valid_ids[query_idx], rank, valid_ids[idx], distance)
        for query_idx, rank, idx, distance in neighbours
    ]
    assert to_sorted_tuples(nearest_embeddings(spark, dirty_dir)) == to_sorted_tuples(
        expected
    )
    n_links = dict.fromkeys(vectors_by_id, 0) | dict(
        zip(valid_ids, build_adjacency_matrix(vectors).sum(axis=1).tolist())
    )
    assert to_sorted_tuples(
        embedding_duplicate_groups(spark, dirty_dir).select("vec_id", "n_links")
    ) == to_sorted_tuples(n_links.items())
