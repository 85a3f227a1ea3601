"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice, the densest packing in eight dimensions."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from spinledger.llm.arrays import mix64

# The 240 offsets from a lattice point to its nearest neighbours.
E8_ROOTS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if sum(map(abs, offset)) == 2]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)

# Cell width, as a multiple of the Euclidean distance at the similarity threshold.
RELATIVE_CELL_WIDTH = 5.0

# Maximum average number of unrelated vectors per cell before the hash length is increased.
TARGET_CELL_SIZE = 512


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point along the last axis (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even coordinate sum and the same points shifted by one half.
    """
    integer_points = _nearest_even_sum(points)
    half_integer_points = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer_points).sum(axis=-1) <= np.square(
        points - half_integer_points
    ).sum(axis=-1)
    return np.where(is_integer_closer[..., None], integer_points, half_integer_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + (
        is_max_error & (rounded.sum(axis=-1, keepdims=True) % 2 != 0)
    ) * np.where(errors >= 0, 1, -1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` hash tables, each a random projection onto `blocks` copies of E8 scaled by `width`.

    A vector hashes to one primary cell per table and also probes the `probes` closest neighbouring cells.
    """

    width: float
    blocks: int
    tables: int
    probes: int = 3

    @classmethod
    def for_corpus(cls, n_vectors: int, threshold: float, recall: float) -> LatticeHash:
        """Choose parameters that keep cells small for `n_vectors` and achieve `recall` at the cosine `threshold`.

        Under Gaussian projection, the offset between two vectors has a distribution that depends only on their
        distance. The per-table collision probability is therefore estimated from simulated offsets and holds for
        any data. Closer pairs have higher recall.
        """
        distance = math.sqrt(2 - 2 * min(threshold, 0.9999))
        width = RELATIVE_CELL_WIDTH * distance
        # Probability that two orthogonal vectors collide in a single block.
        block_collision_prob = (width**2 / (4 * math.pi + 0.45 * width**2)) ** 4
        blocks = max(
            2,
            math.ceil(
                math.log(max(n_vectors / TARGET_CELL_SIZE, 1))
                / -math.log(min(block_collision_prob, 0.5))
            ),
        )
        trial_hash = cls(width, blocks, tables=1)
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (8192, blocks, 8))
        offsets = rng.normal(size=points.shape) / RELATIVE_CELL_WIDTH
        left = trial_hash.cells_at(points, 0)
        right = trial_hash.cells_at(points + offsets, 0)
        table_recall = np.mean(
            (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(axis=1)
        )
        return replace(
            trial_hash,
            tables=math.ceil(
                math.log(1 - recall) / math.log(1 - max(table_recall, 1 / len(points)))
            ),
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's primary cell id in `table`, followed by the ids of the cells it probes."""
        rng = np.random.default_rng([table, unit_vectors.shape[1]])
        projected = (
            unit_vectors
            @ rng.normal(size=(unit_vectors.shape[1], 8 * self.blocks))
            / self.width
        )
        points = (projected + rng.uniform(0, 2, 8 * self.blocks)).reshape(
            len(unit_vectors), self.blocks, 8
        )
        return self.cells_at(points, table << 32 | unit_vectors.shape[1])

    def cells_at(self, points: np.ndarray, salt: int) -> np.ndarray:
        # Cell ids are linear in the doubled coordinates, so a neighbour's id takes a single addition.
        weights = mix64(np.arange(1, 8 * self.blocks + 1)).reshape(self.blocks, 8)
        neighbour_deltas = (weights @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        nearest = nearest_e8(points)
        cell_ids = [((2 * nearest).astype(np.int64) * weights).sum(axis=(1, 2))]
        probe_scores = ((points - nearest).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), -1
        )
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), best_probe] = -np.inf
            cell_ids.append(cell_ids[0] + neighbour_deltas[best_probe])
        return np.stack(cell_ids, axis=1) + mix64(np.array([salt]))
