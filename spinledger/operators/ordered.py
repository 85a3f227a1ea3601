"""Row positions, running aggregates and lag/lead values that scale to groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows into evenly sized
slices, apply windows within each slice, and propagate a group's state across slices with one summary row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from spinledger.operators.joins import join_on
from spinledger.workspace import materialize

SLICE_COLUMN = "_slice"


def build_range_predicates(
    df: DataFrame, range_col: Column, num_ranges: int
) -> list[Column]:
    """Return predicates that split rows by an integer column into `num_ranges` similar-sized ranges, keeping ties together."""
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds = df.agg(percentile_approx(range_col, fractions, 100)).first()[0] or []
    range_index = sum(
        ((range_col > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )
    return [range_index == i for i in range(num_ranges)]


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's zero-based position within its key, in ascending `order_by` order.

    Any number of rows may tie; tied rows get consecutive positions. `df` should be materialized
    so that a retried task reads the rows in the same order.
    """
    row_id = monotonically_increasing_id()
    partitioned_df = (
        df.withColumn("_tie", row_id)
        .repartitionByRange(*keys, *order_by, "_tie")
        .drop("_tie")
    )
    # IDs are consecutive within a partition, so a position is the ID plus one offset per key and slice.
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*keys, *order_by).withColumns(
            {SLICE_COLUMN: spark_partition_id(), "_id": row_id}
        )
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    ) - col("_rows")
    offsets = materialize(
        sorted_df.groupBy(*keys, SLICE_COLUMN)
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(
            *keys, SLICE_COLUMN, (preceding_count - col("_first_id")).alias("_offset")
        )
    )
    return join_on(sorted_df, offsets, [*keys, SLICE_COLUMN]).select(
        *df.columns, (col("_id") + col("_offset")).alias(output_col)
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates and lag/lead columns per key, in ascending `order_by` order.

    `totals` are running sums and `maxima` are running maximums, both including the current row. `previous`
    holds lag values and `following` holds lead values. Each maps an output column name to an expression.
    `order_by` must be unique within a key. The result retains its slice column, so a later scan in the
    same order, even on a subset of the rows, skips the range partitioning.
    """
    totals, maxima, previous, following = (
        totals or {},
        maxima or {},
        previous or {},
        following or {},
    )
    if SLICE_COLUMN not in df.columns:
        # Range bounds come from a random sample, so materialize to give both consumers below the same slices.
        df = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                SLICE_COLUMN, spark_partition_id()
            )
        )

    sort_key = struct(*order_by)
    slice_summaries = df.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
        *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
        *(min_by(value, sort_key).alias(name) for name, value in following.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = slice_summaries.select(
        *keys,
        SLICE_COLUMN,
        coalesce(
            lag(SLICE_COLUMN).over(key_window), lead(SLICE_COLUMN).over(key_window)
        ).alias("_adjacent"),
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in totals),
            *(F.max(name).over(preceding_window).alias(name) for name in maxima),
            *(lag(name).over(key_window).alias(name) for name in previous),
            *(lead(name).over(key_window).alias(name) for name in following),
        ).alias("_carried"),
    )
    # Only a slice's first and last keys can span other slices, so at most two rows per slice are broadcast.
    boundary_df = broadcast(
        carry_df.filter(col("_adjacent").isNotNull()).drop("_adjacent")
    )

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = col("_carried")

    def get_adjacent_value(offset_fn, name: str, value: Column) -> Column:
        return when(
            offset_fn(SLICE_COLUMN).over(slice_window).isNull(), carry[name]
        ).otherwise(offset_fn(value).over(slice_window))

    new_columns = {
        **{
            name: F.sum(value).over(running_window) + coalesce(carry[name], lit(0))
            for name, value in totals.items()
        },
        **{
            name: greatest(F.max(value).over(running_window), carry[name])
            for name, value in maxima.items()
        },
        **{
            name: get_adjacent_value(lag, name, value)
            for name, value in previous.items()
        },
        **{
            name: get_adjacent_value(lead, name, value)
            for name, value in following.items()
        },
    }
    return (
        join_on(df, boundary_df, [*keys, SLICE_COLUMN], "left")
        .withColumns(new_columns)
        .drop("_carried")
    )
