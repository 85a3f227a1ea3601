"""Exact Jaccard set similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spinledger.functions.arrays import integer_divide
from spinledger.operators.joins import join_on
from spinledger.operators.ordered import scan_in_order
from spinledger.workspace import materialize

# Approximate number of sets indexed per (token, shard) join key.
SETS_PER_SHARD = 512


def find_similar_sets(
    set_tokens: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs (`first`, `second`, `shared`, `similarity`) at or above `threshold`, with `first` < `second`.

    `set_tokens` has columns (`set_id`, `token`). With each set's tokens sorted by ascending frequency, two
    similar sets must share a token in their prefixes (prefix filtering; Xiao et al., 2008). Frequent tokens sort
    last and so generate no candidates. Sets are never collected into arrays, so they can be of any size.
    """
    set_tokens = materialize(set_tokens.select("set_id", "token").distinct())
    set_sizes = (
        set_tokens.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    token_frequencies = set_tokens.groupBy("token").agg(count("*").alias("frequency"))
    enriched_tokens = join_on(
        join_on(set_tokens, set_sizes, ["set_id"]), token_frequencies, ["token"]
    )
    ranked_tokens = scan_in_order(
        enriched_tokens, ["set_id"], ["frequency", "token"], totals={"rank": lit(1)}
    )
    # `left` is the suffix length, including the current token. A token unique to one set can't produce a match.
    prefixes = materialize(
        ranked_tokens.select(
            "set_id",
            "token",
            "size",
            (col("size") - col("rank") + 1).alias("left"),
            "frequency",
        )
        .filter(
            (col("frequency") > 1)
            & _meets_ratio_threshold(col("left"), threshold, col("size"))
        )
        .drop("frequency")
    )

    candidates = _find_candidate_pairs(prefixes, threshold)
    small_set_tokens = join_on(
        candidates, set_tokens.withColumnRenamed("set_id", "small"), ["small"]
    )
    shared_tokens = join_on(
        small_set_tokens,
        set_tokens.withColumnRenamed("set_id", "large"),
        ["large", "token"],
        "left_semi",
    )
    intersection_sizes = shared_tokens.groupBy("small", "large", "sizes").agg(
        count("*").alias("shared")
    )
    union_size = col("sizes") - col("shared")
    return intersection_sizes.filter(
        _meets_ratio_threshold(col("shared"), threshold, union_size)
    ).select(
        least("small", "large").alias("first"),
        greatest("small", "large").alias("second"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (`small`, `large`, `sizes`) that pass the prefix and positional filters."""
    min_overlap_ratio = threshold / (1 + threshold)
    # The smaller set in a pair must share a larger fraction of its tokens, so a shorter prefix is indexed.
    index_prefixes = prefixes.filter(
        _meets_ratio_threshold(col("left"), 2 * min_overlap_ratio, col("size"))
    )
    shard_counts = index_prefixes.groupBy("token").agg(
        (integer_divide(count("*"), SETS_PER_SHARD) + 1).alias("shards")
    )

    def build_join_side(df: DataFrame, name: str, shard: Column) -> DataFrame:
        set_info = struct("size", "set_id", "left").alias(name)
        return join_on(df, shard_counts, ["token"]).select(
            "token", shard.alias("shard"), set_info
        )

    token_matches = build_join_side(
        index_prefixes, "small", pmod(xxhash64("set_id"), col("shards"))
    ).join(
        build_join_side(
            prefixes, "large", explode(sequence(lit(0), col("shards") - 1))
        ),
        ["token", "shard"],
    )
    combined_size = col("small.size") + col("large.size")
    return (
        token_matches.filter(
            (col("small") < col("large")) & (col("small.set_id") != col("large.set_id"))
        )
        .filter(
            _meets_ratio_threshold(
                least("small.left", "large.left"), min_overlap_ratio, combined_size
            )
        )
        .select(
            col("small.set_id").alias("small"),
            col("large.set_id").alias("large"),
            combined_size.alias("sizes"),
        )
        .distinct()
    )


def _meets_ratio_threshold(part: Column, share: Fraction, total: Column) -> Column:
    return part * share.denominator >= total * share.numerator
