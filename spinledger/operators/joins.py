"""Join helpers for nullable or skewed keys, and for inputs whose size the planner underestimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

# Maximum number of narrow rows to broadcast, small enough to fit in every executor's memory.
MOST_BROADCAST_ROWS = 1_000_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on identically named `keys`, keeping the left side's key columns.

    Also use this wherever a key may be skewed. A plain join shares its partitioning with an adjacent aggregation,
    which stops adaptive query execution (AQE) from splitting a hot key. Null-safe keys give each side its own
    shuffle, which AQE can split, or replace with a broadcast once it knows the size.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, n_salts: int = 16
) -> DataFrame:
    """Join on a low-cardinality `key` without sending all rows of one value to a single task.

    `right` should be a narrow, materialized table, and is broadcast if it is small enough. Otherwise the join is
    salted: `right` is replicated `n_salts` times, and `left` is distributed across the replicas by hashing `spread_by`.
    """
    if right.count() <= MOST_BROADCAST_ROWS:
        return left.join(broadcast(right), key)
    salted_right = right.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted_left = left.withColumn("_salt", pmod(F.hash(spread_by), lit(n_salts)))
    return join_on(salted_left, salted_right, [key, "_salt"]).drop("_salt")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with a table of JSON or array columns.

    The planner estimates size from the compressed files, so it could mistake a gigabyte for a few megabytes.
    """
    return df.hint("merge")
