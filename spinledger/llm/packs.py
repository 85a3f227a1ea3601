"""Shuffles large numbers of small integer rows by serialising them into one compressed pack per input chunk and bucket.

A pack contains sections, each an independent table. The first column of a section is delta-encoded, and all columns
are split into byte planes, so small or repeated values compress very well. Encoding is vectorised over a whole
chunk, so the cost per pack is little more than one call to the compressor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from spinledger.llm.arrays import changes, lengths_to_offsets

BUCKET_ROWS = "bucket INT, n_values INT, packed BINARY"

# Maximum number of packs per chunk, and the number of values an intermediate (relay) task buffers before repacking.
MOST_PACKS = 8192
RELAYED_VALUES = 2**22
BUCKETS_PER_RELAY = 16

# (bucket id of each row, data columns)
Section = tuple[np.ndarray, Sequence[np.ndarray]]


def pack_by_bucket(*sections: Section) -> pa.Table:
    """Serialise sections into a `BUCKET_ROWS` table with one pack per non-empty bucket, preserving row order."""
    buckets, planes = zip(*(_to_sorted_byte_planes(*section) for section in sections))
    distinct_buckets = np.unique(
        np.concatenate([bucket_ids[changes(bucket_ids)] for bucket_ids in buckets])
    )
    bounds = np.array(
        [
            np.append(np.searchsorted(bucket_ids, distinct_buckets), len(bucket_ids))
            for bucket_ids in buckets
        ]
    ).T
    column_counts = np.array([len(columns) for _, columns in sections])
    row_counts = np.diff(bounds, axis=0)
    headers = np.column_stack(
        (
            np.tile([len(column_counts), *column_counts], (len(distinct_buckets), 1)),
            row_counts,
        )
    ).astype("<i4")
    compress, bounds = pa.Codec("zstd").compress, bounds.tolist()
    packs = [
        header.tobytes()
        + compress(
            b"".join(
                [
                    section_planes[:, start:end].tobytes()
                    for section_planes, start, end in zip(planes, starts, ends)
                ]
            ),
            True,
        )
        for header, starts, ends in zip(headers, bounds, bounds[1:])
    ]
    metadata_columns = {
        "bucket": distinct_buckets.astype(np.int32),
        "n_values": (row_counts @ column_counts).astype(np.int32),
    }
    return pa.table(metadata_columns | {"packed": pa.array(packs, pa.binary())})


def _to_sorted_byte_planes(
    buckets: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by bucket and return the sorted bucket ids and the byte planes, one for each byte of each column."""
    relative_buckets = buckets - buckets.min(initial=2**31)
    order = np.argsort(
        relative_buckets.astype(np.min_scalar_type(relative_buckets.max(initial=0))),
        kind="stable",
    )
    buckets = buckets[order]
    values = np.array([column[order] for column in columns], "<i8")
    deltas = np.where(changes(buckets), values[0], np.diff(values[0], prepend=0))
    # Zigzag-encode the deltas so that small negative values need as few bytes as small positive ones.
    values[0] = (deltas << 1) ^ (deltas >> 63)
    planes = (
        values.view(np.uint8).reshape(len(columns), len(order), 8).transpose(0, 2, 1)
    )
    return buckets, np.ascontiguousarray(planes).reshape(8 * len(columns), len(order))


def unpack_all(packs: Sequence[bytes]) -> list[np.ndarray]:
    """Deserialise one or more packs and return the columns of all sections, each concatenated across packs."""
    n_sections = int.from_bytes(packs[0][:4], "little")
    headers = np.frombuffer(
        b"".join([pack[4 : 4 + 8 * n_sections] for pack in packs]), "<i4"
    ).reshape(-1, 2, n_sections)
    column_counts = headers[0, 0].tolist()
    row_counts = headers[:, 1].astype(np.int64)
    end_offsets = np.cumsum(8 * row_counts * column_counts, axis=1).tolist()
    decompress = pa.Codec("zstd").decompress
    parts_by_section = [[] for _ in column_counts]
    for pack, section_ends in zip(packs, end_offsets):
        payload = np.frombuffer(
            decompress(pack[4 + 8 * n_sections :], section_ends[-1], True), np.uint8
        )
        for parts, n_columns, start, end in zip(
            parts_by_section, column_counts, [0, *section_ends], section_ends
        ):
            parts.append(payload[start:end].reshape(8 * n_columns, -1))

    columns = []
    for parts, n_columns, rows_per_pack in zip(
        parts_by_section, column_counts, row_counts.T
    ):
        planes = np.split(np.concatenate(parts, axis=1), n_columns)
        zigzag_deltas, *other_columns = (
            np.stack(list(column_planes), axis=1).view("<i8").ravel()
            for column_planes in planes
        )
        prefix_sums = lengths_to_offsets(
            (zigzag_deltas.view(np.uint64) >> np.uint64(1)).view(np.int64)
            ^ -(zigzag_deltas & 1)
        )
        columns += [
            prefix_sums[1:]
            - np.repeat(
                prefix_sums[lengths_to_offsets(rows_per_pack)[:-1]], rows_per_pack
            ),
            *other_columns,
        ]
    return columns


def iter_pack_batches(
    batches: Iterable[pa.RecordBatch], n_values: int
) -> Iterator[list[bytes]]:
    """Yield the non-empty packs from `BUCKET_ROWS` batches, grouped into lists of about `n_values` values."""
    buffer, n_buffered_values = [], 0
    for batch in batches:
        for value_count, pack in zip(batch["n_values"].to_pylist(), batch["packed"]):
            buffer += [pack.as_py()] * (value_count > 0)
            n_buffered_values += value_count
            if n_buffered_values >= n_values:
                yield buffer
                buffer, n_buffered_values = [], 0
    if buffer:
        yield buffer


def spans(buckets: int) -> list[int]:
    """Return the number of consecutive buckets that share a pack at each shuffle level. The last is always 1."""
    n_levels = max(math.ceil(math.log(buckets, MOST_PACKS)), 1)
    fan_out = math.ceil(buckets ** (1 / n_levels))
    return [fan_out**level for level in reversed(range(n_levels))]


def repartition_packs(
    packs: DataFrame, buckets: int, repack: Callable[[list[bytes], int], pa.Table]
) -> DataFrame:
    """Repartition packs built for the first level of `spans` into single-bucket packs, using a multi-level shuffle.

    With one pack per chunk and bucket, packs would shrink to single rows as the corpus grows. Instead, each level
    merges packs for the same bucket range and calls `repack` to split them by bucket id divided by the next span.
    Any number of tasks can share a bucket range, since a bucket's rows do not need to be co-located yet.
    """

    def repack_partition(
        batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        for pack_batch in iter_pack_batches(batches, RELAYED_VALUES):
            yield from repack(pack_batch, span).to_batches()

    level_spans = spans(buckets)
    for input_span, output_span in zip(level_spans, level_spans[1:]):
        tasks_per_range = -(-input_span // BUCKETS_PER_RELAY)
        packs_with_task = packs.withColumn(
            "task",
            col("bucket") * tasks_per_range + spark_partition_id() % tasks_per_range,
        )
        n_tasks = -(-buckets // input_span) * tasks_per_range
        packs = packs_with_task.repartitionById(n_tasks, "task").mapInArrow(
            partial(repack_partition, span=output_span), BUCKET_ROWS
        )
    return packs
