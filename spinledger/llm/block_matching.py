"""Find repeated integer blocks using exact convolution with the number-theoretic transform (NTT).

A block matches a slice of the window that follows it if their sum of squared differences (SSD) is zero. The SSD
is the sum of squares of both minus twice their cross-correlation, and one transform gives the cross-correlation
at every offset.
"""

from __future__ import annotations

import numpy as np

# Maps each NTT prime to a primitive root. All of these primes have roots of unity of order 2^24, and are small
# enough that a transform's intermediate sums fit in 64 bits without modular reduction.
PRIMITIVE_ROOTS = {469_762_049: 3, 167_772_161: 3, 754_974_721: 11}
MAX_BLOCK_LENGTH = 2**23

# Number of elements transformed per tile, chosen to fit in the CPU cache.
TILE_SIZE = 2**15
MIN_BLOCKS_PER_TILE = 16


def find_block_recurrences(blocks: np.ndarray) -> np.ndarray:
    """Return a mask whose entry (i, d) is True if block i repeats `block_length + d` positions later.

    Blocks must be consecutive, with a power-of-two length and values in [0, 2^27). The last two blocks have no
    complete window and never match. An SSD is zero if it is divisible by primes whose product exceeds it (Chinese
    remainder theorem). Each prime is applied only to blocks that still have candidate matches.
    """
    num_blocks, block_length = blocks.shape
    if block_length > MAX_BLOCK_LENGTH:
        raise ValueError(f"A block can hold {MAX_BLOCK_LENGTH} numbers at most.")
    matches = np.ones((num_blocks, block_length), bool)
    matches[-2:] = False
    max_ssd = block_length * int(blocks.max(initial=0)) ** 2
    modulus = 1
    for prime in PRIMITIVE_ROOTS:
        if modulus > max_ssd:
            break
        is_candidate = matches.any(axis=1)
        active_indices = np.flatnonzero(
            is_candidate | np.roll(is_candidate, 1) | np.roll(is_candidate, 2)
        )
        roots = _roots_of_unity(2 * block_length, prime)
        blocks_per_tile = max(TILE_SIZE // block_length, MIN_BLOCKS_PER_TILE)
        for start in range(0, len(active_indices) - 2, blocks_per_tile):
            tile = active_indices[start : start + blocks_per_tile + 2]
            matches[tile[:-2]] &= (
                _sum_squared_differences(
                    blocks.take(tile, axis=0).T.copy(), roots, prime
                ).T
                == 0
            )
        modulus *= prime
    return matches


def _sum_squared_differences(
    blocks: np.ndarray, roots: np.ndarray, prime: int
) -> np.ndarray:
    """Compute each column's SSD against the next two at every offset, scaled by the block length, modulo `prime`."""
    block_length = len(blocks)
    spectra = _reduce_mod_prime(
        transform(np.concatenate((blocks, np.zeros_like(blocks))), roots, prime), prime
    )
    # A window is the sum of two zero-padded blocks, the second shifted by half the transform size, so its
    # spectrum can be derived from theirs.
    window_spectra = spectra[:, 1:-1].copy()
    window_spectra[0::2] += spectra[0::2, 2:]
    window_spectra[1::2] -= spectra[1::2, 2:]
    products = _reduce_mod_prime(
        spectra[:, :-2] * window_spectra[-np.arange(2 * block_length)], prime
    )
    correlations = transform(products, roots, prime)[:block_length]

    squares = _reduce_mod_prime(blocks * blocks, prime)
    block_sums = squares.sum(axis=0)
    prefix_sums = np.cumsum(squares, axis=0) - squares
    sum_of_squares = _reduce_mod_prime(
        block_sums[:-2] + block_sums[1:-1] - prefix_sums[:, 1:-1] + prefix_sums[:, 2:],
        prime,
    )
    return _reduce_mod_prime(sum_of_squares * block_length - correlations, prime)


def transform(columns: np.ndarray, roots: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each column, not fully reduced modulo `prime`. Stockham ordering avoids bit reversal."""
    size = len(columns)
    values = columns.reshape(1, -1)
    while (stage_size := len(values)) < size:
        half = values.shape[1] // 2
        even, odd = values[:, :half], values[:, half:]
        if stage_size > 1:
            odd = _reduce_mod_prime(
                odd * roots[:: size // (2 * stage_size), None], prime
            )
        values = np.empty((2 * stage_size, half), np.int64)
        np.add(even, odd, out=values[:stage_size])
        np.subtract(even, odd, out=values[stage_size:])
    return values


def _roots_of_unity(order: int, prime: int) -> np.ndarray:
    """Return the first `order / 2` powers of a root of unity of the given order, as residues centered on zero."""
    root = pow(PRIMITIVE_ROOTS[prime], (prime - 1) // order, prime)
    powers = np.ones(1, np.int64)
    while 2 * len(powers) < order:
        powers = np.concatenate(
            (powers, powers * pow(root, len(powers), prime) % prime)
        )
    return np.where(powers > prime // 2, powers - prime, powers)


def _reduce_mod_prime(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `values` modulo `prime` in place. In NumPy, division by a constant is several times faster than `%`."""
    multiples = values // prime
    multiples *= prime
    values -= multiples
    return values
