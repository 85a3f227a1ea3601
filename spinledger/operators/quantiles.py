"""Exact percentiles that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, exists, floor, when

from spinledger.operators.joins import join_on
from spinledger.workspace import materialize

# The 32-bit range splits into 2**22 bands of this width, which bounds the size of every window partition below.
BAND_WIDTH = 1024


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each non-null 32-bit value of `value_col` per key and materialize the result for reuse."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return materialize(
        non_null_df.groupBy(*keys, col(value_col).alias("value")).agg(
            count("*").alias("occurrences")
        )
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return each key's value count as `size` and one linearly interpolated percentile per fraction.

    Spark's `percentile` holds all of a group's values in one task's memory. This function takes the output of
    `value_counts`, finds the few bands that contain a target rank, and sorts only the values in those bands.
    """
    banded_counts = counts.withColumn("_band", floor(col("value") / BAND_WIDTH))
    key_window = Window.partitionBy(*keys)
    bands = (
        banded_counts.groupBy(*keys, "_band")
        .agg(F.sum("occurrences").alias("_in_band"))
        .withColumn("size", F.sum("_in_band").over(key_window))
        .withColumn(
            "_band_start",
            F.sum("_in_band").over(key_window.orderBy("_band")) - col("_in_band"),
        )
    )

    def compute_rank(fraction: float) -> Column:
        return (col("size") - 1) * fraction

    def contains_rank(start_col: str, length_col: str, rank: Column) -> Column:
        return (col(start_col) <= rank) & (rank < col(start_col) + col(length_col))

    target_ranks = array(
        *(
            round_fn(compute_rank(fraction))
            for fraction in fractions.values()
            for round_fn in (floor, ceil)
        )
    )
    target_bands = bands.filter(
        exists(
            target_ranks, lambda rank: contains_rank("_band_start", "_in_band", rank)
        )
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "_band").orderBy("value")
    )
    ranked_values = join_on(banded_counts, target_bands, [*keys, "_band"]).withColumn(
        "_start", col("_band_start") + running_count - col("occurrences")
    )

    def interpolate_percentile(fraction: float) -> Column:
        rank = compute_rank(fraction)
        lower, upper = (
            F.max(
                when(
                    contains_rank("_start", "occurrences", round_fn(rank)), col("value")
                )
            ).cast("double")
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (rank - floor(rank))

    return ranked_values.groupBy(*keys, "size").agg(
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
