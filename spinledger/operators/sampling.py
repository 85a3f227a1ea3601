"""Deterministic sampling that depends only on the data and the seed, not on partitioning or row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from spinledger.operators.joins import join_on
from spinledger.operators.ranking import top_n_per_key
from spinledger.workspace import materialize

# The expected number of candidates in the final ranking is twice the sample size plus this margin. The
# probability of getting fewer candidates than the sample size is below e**-100.
OVERSAMPLING_MARGIN = 200


def sample_per_key(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows per key without replacement; duplicate rows count separately.
    A sampled row's `weight` is the number of input rows it represents.

    Each row gets an exponentially distributed score (`_ticket`), and the lowest scores are selected. Duplicates
    are counted first, and only their `sample_size` lowest scores are generated: the spacings between the sorted
    scores of n rows are also exponential, with rates n, n - 1, and so on (Renyi, 1953).
    """
    columns = df.columns
    duplicate_count = col("_copies")
    # xxhash64 skips nulls, so null flags are needed to distinguish (a, null) from (null, a).
    fingerprint = xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))

    def compute_spacing(rank: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("_fingerprint", rank), 12) + 0.5
        ) / 2.0**52
        return -log(uniform) / (duplicate_count - rank + 1)

    score = aggregate(
        sequence(lit(1), col("_copy")),
        lit(0.0),
        lambda acc, rank: acc + compute_spacing(rank),
    )
    population_sizes = materialize(
        df.groupBy(*keys).agg(count("*").alias("_population"))
    )
    population = col("_population")
    oversample_size = 2 * sample_size + OVERSAMPLING_MARGIN
    is_candidate = (population <= oversample_size) | (
        compute_spacing(lit(1)) < -log1p(-oversample_size / population)
    )
    candidates = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_fingerprint", fingerprint)
        .transform(join_on, population_sizes, keys)
        .filter(is_candidate)
        .withColumn(
            "_copy",
            explode(
                sequence(lit(1), least(duplicate_count, lit(sample_size)).cast("int"))
            ),
        )
        .withColumn("_ticket", score)
    )
    sampled_df = top_n_per_key(
        candidates, keys, [asc("_ticket"), asc("_fingerprint")], sample_size
    )
    return sampled_df.select(
        *columns, (population / least(population, lit(sample_size))).alias("weight")
    )
