"""Detects periodic runs (tandem repeats) in text, such as those produced by a looping generator or a broken scraper.

Periods from s up to 2s are searched using blocks of s words, for s = 1, 2, 4 and so on. A run of four periods
contains two adjacent blocks that both recur one period later. Together they are longer than the period, so they
cannot both recur at a shorter distance. Each pair of blocks therefore seeds at most one candidate period, and a text
of n words takes O(n log^2 n) time however repetitive it is. Texts are processed map-side, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_size,
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    transform,
)

from spinledger.functions.arrays import integer_divide
from spinledger.llm.arrays import changes, lengths_to_offsets, concat_ranges, runs
from spinledger.llm.block_matching import find_block_recurrences
from spinledger.llm.text import (
    WHITESPACE,
    is_whitespace,
    get_text_buffers,
    iter_text_chunks,
    find_word_spans,
)

# A run with fewer periods is not guaranteed to contain two full blocks and their recurrence.
MIN_REPEATS = 4

COLLAPSED_SCHEMA = "doc_id BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text STRING"


def collapse_runs(
    documents: DataFrame, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return (`doc_id`, `runs`, `text`) for every row, with each periodic run in the text collapsed to one period.

    A run is a maximal span of words with smallest `period` q and a `length` of at least `min_words` and
    `min_repeats` * q. Its `start` is a zero-based word index, and runs are sorted by start and period. Words are
    split on ASCII whitespace and compared exactly. A word is removed, along with its preceding whitespace, if it
    falls after the first period of any run. The rest of the text is unchanged.

    A null text is treated as empty and has no runs. Each text is searched in full, up to 2^26 words. Invalid UTF-8
    is replaced first. Duplicate rows and null ids get no special handling, other columns are ignored, and empty
    input gives an empty result.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"A run must have at least {MIN_REPEATS} periods.")
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_collapse_batches, min_words=min_words, min_repeats=min_repeats),
        COLLAPSED_SCHEMA,
    )


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = get_text_buffers(chunk["text"])
        word_starts, word_lengths = find_word_spans(data, offsets)
        first_word_indices = np.searchsorted(word_starts, offsets)
        word_ids = (
            _to_string_array(
                data[~is_whitespace(data)], lengths_to_offsets(word_lengths)
            )
            .dictionary_encode()
            .indices.to_numpy()
        )
        text_index, start, length, period = find_runs(
            word_ids, np.diff(first_word_indices), min_words, min_repeats
        )

        run_structs = pa.StructArray.from_arrays(
            [start, length, period], ["start", "length", "period"]
        )
        word_ends = word_starts + word_lengths
        index_before_run = first_word_indices[text_index] + start - 1
        columns = {
            "doc_id": chunk["doc_id"],
            "runs": pa.ListArray.from_arrays(
                np.searchsorted(text_index, np.arange(len(offsets))), run_structs
            ),
            "text": _remove_byte_ranges(
                data,
                offsets,
                word_ends[index_before_run + period],
                word_ends[index_before_run + length],
            ),
        }
        yield pa.record_batch(columns)


def find_runs(
    word_ids: np.ndarray, word_counts: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Find all runs and return an array whose four rows are text index, start, length and period.

    `word_ids` holds the dictionary-encoded words of all texts, concatenated, and `word_counts` each text's length.
    """
    all_runs = [np.zeros((4, 0), np.int64)]
    text_offsets = lengths_to_offsets(word_counts)[:-1]
    block_size = 1
    while len(
        text_indices := np.flatnonzero(
            word_counts >= max(min_words, min_repeats * block_size)
        )
    ):
        padded_ids, text_starts = _pad_with_sentinels(
            word_ids[
                concat_ranges(text_offsets[text_indices], word_counts[text_indices])
            ],
            word_counts[text_indices],
            block_size,
        )
        start, length, period = _extend_seeds(
            padded_ids,
            block_size,
            *_find_seeds(find_block_recurrences(padded_ids.reshape(-1, block_size))),
        )
        local_text_index = np.searchsorted(text_starts, start, side="right") - 1
        is_run = length >= np.maximum(min_words, min_repeats * period)
        all_runs.append(
            np.array(
                [
                    text_indices[local_text_index],
                    start - text_starts[local_text_index],
                    length,
                    period,
                ]
            )[:, is_run]
        )
        block_size *= 2
    # Deduplicate: a long run is detected again at larger block sizes, with a multiple of its period.
    all_runs = np.hstack(all_runs)
    all_runs = all_runs[:, np.lexsort(all_runs[::-1])]
    return all_runs[:, changes(*all_runs[:3])]


def _pad_with_sentinels(
    word_ids: np.ndarray, word_counts: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Separate and pad the texts with unique sentinels to fill whole blocks. Return the array and each text's start."""
    separator_positions = lengths_to_offsets(word_counts + 1)
    is_word = np.zeros((separator_positions[-1] // block_size + 3) * block_size, bool)
    is_word[: separator_positions[-1]] = True
    is_word[separator_positions] = False
    padded_ids = np.empty(len(is_word), np.int64)
    padded_ids[is_word] = word_ids
    padded_ids[~is_word] = (
        int(word_ids.max()) + 1 + np.arange(len(padded_ids) - len(word_ids))
    )
    return padded_ids, separator_positions[:-1] + 1


def _find_seeds(recurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and distance of each span of blocks whose adjacent pairs share a minimum recurrence distance."""
    block_size = recurrences.shape[1]
    pair_recurrences = recurrences[:-1] & recurrences[1:]
    block_indices, distance_offsets = np.divmod(
        np.flatnonzero(pair_recurrences), block_size
    )
    is_nearest = changes(block_indices)
    block_indices = block_indices[is_nearest]
    distances = block_size + distance_offsets[is_nearest]
    seed_indices, pair_counts = runs(
        block_indices - np.arange(len(block_indices)), distances
    )
    return (
        block_indices[seed_indices] * block_size,
        (block_indices[seed_indices] + pair_counts + 1) * block_size,
        distances[seed_indices],
    )


def _extend_seeds(
    padded_ids: np.ndarray,
    block_size: int,
    start: np.ndarray,
    end: np.ndarray,
    period: np.ndarray,
) -> tuple:
    """Extend each seed to a maximal span and return its start, length and period. Each side grows by less than a block."""

    def count_leading_matches(positions: np.ndarray) -> np.ndarray:
        return (
            padded_ids[positions]
            != padded_ids.take(positions + period[:, None], mode="clip")
        ).argmax(axis=1)

    offsets = np.arange(block_size)
    start = start - count_leading_matches(start[:, None] - 1 - offsets)
    end = end + count_leading_matches(end[:, None] + offsets)
    return start, end + period - start, period


def _remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. Ranges may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(ends, offsets, side="right")
    ]
    return _to_string_array(data[keep_mask], offsets - cumulative_removed)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each row's run count, its longest run, and SHA-256 digests of its runs and of the remaining words."""

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    ranked_runs = transform(
        "runs", lambda run: struct((-run.length).alias("rank"), run.alias("run"))
    )
    normalised_text = regexp_replace(
        btrim("text", lit(WHITESPACE)), r"[ \t-\r]{2,}+|[\t-\r]", " "
    )
    with_longest_run = collapse_runs(documents).withColumn(
        "longest", array_min(ranked_runs)["run"]
    )
    return with_longest_run.select(
        "doc_id",
        array_size("runs").cast("long").alias("n_runs"),
        "longest.*",
        integer_divide(1000 * col("longest.length"), col("longest.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(normalised_text, 256).alias("collapsed_sha256"),
    )
