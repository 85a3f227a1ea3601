"""Shuffle helpers for tables with large repeated values, like a track in many markets or an API response in many listings.

Spark's partial aggregation holds all of a task's groups, and saves nothing when rows differ in a small column.
These helpers combine one bounded chunk at a time on the map side, and scale the partition count with the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, inline, inline_outer, isnotnull, struct
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from spinledger.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MEMBERS = "members"
COPIES = "copies"
CHUNK_BYTES = 32 * 2**20

# Each amounts to about 100 MB of task memory, for narrow rows and for rows holding an API response respectively.
ROWS_PER_TASK = 500_000
ANSWERS_PER_TASK = 100_000


def estimate_partition_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a partition count for `df`, at least one per core. Triggers a count, so `df` should be materialized."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task)
    )


def packed(df: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Pack rows with equal `shared` columns (null-safe) into one row per chunk, without a shuffle.

    The `members` array holds the remaining columns of each distinct row and its count, `copies`. Matching rows in
    different chunks are not merged.
    """
    shared, other_cols, chunk_bytes = (
        list(shared),
        [name for name in df.columns if name not in shared],
        CHUNK_BYTES,
    )
    member_type = StructType(
        [*(df.schema[name] for name in other_cols), StructField(COPIES, LongType())]
    )
    schema = StructType(
        [
            *(df.schema[name] for name in shared),
            StructField(MEMBERS, ArrayType(member_type)),
        ]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            counts = chunk.group_by(
                [*shared, *other_cols], use_threads=False
            ).aggregate([([], "count_all")])
            indexed = counts.select(shared).append_column(
                "_at", pa.array(np.arange(len(counts)))
            )
            groups = indexed.group_by(shared, use_threads=False).aggregate(
                [("_at", "list")]
            )
            indices = groups["_at_list"].combine_chunks()
            values = [
                counts[name].combine_chunks().take(indices.values)
                for name in [*other_cols, "count_all"]
            ]
            members = pa.ListArray.from_arrays(
                indices.offsets,
                pa.StructArray.from_arrays(values, [*other_cols, COPIES]),
            )
            yield from groups.select(shared).append_column(
                MEMBERS, members
            ).to_batches()

    return df.mapInArrow(pack_partition, schema)


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def combine_and_repartition(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Combine duplicate rows map-side and repartition by `keys`. A row may recur, each with a partial `copies` count.

    A subsequent aggregation or window over these keys and any additional columns needs no further shuffle.
    """
    return (
        packed(df, keys).repartition(n_partitions, *keys).select(*keys, inline(MEMBERS))
    )


def join_packed_aggregates(
    df: DataFrame,
    packed_df: DataFrame,
    keys: Sequence[str],
    n_partitions: int,
    **aggregates: Column,
) -> DataFrame:
    """Add to each row of `df` the `aggregates` over the rows of `packed_df` with matching `keys`. Null keys never match.

    Both sides are shuffled once on the first key, and the result stays partitioned by it. That key must be a `shared`
    column of `packed_df` and have a bounded number of rows per value. The aggregates also see the rows of `df` as
    nulls, and must ignore them.
    """
    (partition_key, *other_keys), row = keys, col("_row")
    nested = df.select(
        partition_key, struct(*df.drop(partition_key).columns).alias("_row")
    )
    combined = nested.unionByName(packed_df, allowMissingColumns=True).repartition(
        n_partitions, partition_key
    )
    keys_not_null = reduce(and_, map(isnotnull, keys))
    window = Window.partitionBy(
        partition_key, *(coalesce(row[key], col(key)) for key in other_keys)
    )
    return (
        combined.select(*combined.drop(MEMBERS).columns, inline_outer(MEMBERS))
        .filter(row.isNotNull() | keys_not_null)
        .select(
            partition_key,
            row,
            *(agg.over(window).alias(name) for name, agg in aggregates.items()),
        )
        .filter(row.isNotNull())
        .select(partition_key, "_row.*", *aggregates)
        .select(*df.columns, *aggregates)
    )
