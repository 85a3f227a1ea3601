"""Vectorized word and n-gram extraction on Arrow byte buffers, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinledger.llm.arrays import mix64, lengths_to_offsets, concat_ranges, runs

CHUNK_BYTES = 2 * 2**20

# ASCII whitespace: space, and tab through carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

# 2^64 divided by the golden ratio, an odd multiplier that makes combined hashes order-dependent.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15).view(np.int64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `chunk_bytes` of `text`, to bound task memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        for start, length in zip(*runs(ends // chunk_bytes)):
            yield batch.slice(start, length)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of non-`WHITESPACE` bytes in the output of `get_text_buffers`."""
    return find_true_runs(~is_whitespace(data), offsets)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text.

    A word is a run of non-`WHITESPACE` bytes. ASCII letters are lowercased before hashing.
    """
    data, offsets = get_text_buffers(texts)
    starts, lengths = find_word_spans(data, offsets)

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[: len(data)] = data | (data - np.uint8(ord("A")) < 26).view(
        np.uint8
    ) << np.uint8(5)
    uint64_view = np.ndarray(len(data) + 1, "<u8", lowercased, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << unused_bits) + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_words] - 1) // 8
    skip = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
    tails = hash_blocks(
        np.repeat(starts[long_words], n_tail) + skip,
        np.repeat(lengths[long_words], n_tail) - skip,
    )
    hashes[long_words] += np.add.reduceat(tails, lengths_to_offsets(n_tail)[:-1])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle and the count per text. A shorter non-empty text is one shingle."""
    remaining = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes.copy()
    for shift in range(1, width):
        head = hashes[:-shift]
        np.copyto(
            head,
            head * GOLDEN_RATIO_64 + word_hashes[shift:],
            where=remaining[:-shift] > shift,
        )
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    return (
        mix64(
            hashes[concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)]
        ),
        shingle_counts,
    )
