"""First, last and top-N rows per key, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key."""
    return top_n_per_key(df, keys, [asc(name) for name in order_by], 1).drop("place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1).drop("place")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by`, with their one-based rank as `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit
    in each task before the shuffle, so skewed keys are not a problem.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
