"""Helpers for preparing MLlib training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, greatest, least, lit

from spinledger.workspace import materialize


def feature_vector(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(array(*(col(name).cast("double") for name in feature_cols)))


def aggregate_weighted_examples(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Aggregate identical examples into one row with a `features` vector, the label and their count as `weight`.

    Every feature must have low cardinality. The result is then small regardless of input size,
    so an iterative estimator scans the full data once instead of once per iteration.
    """
    weighted_df = materialize(
        examples.groupBy(*feature_cols, label_col).agg(
            count("*").cast("double").alias("weight")
        )
    )
    sorted_df = weighted_df.coalesce(1).sortWithinPartitions(*feature_cols, label_col)
    return sorted_df.select(
        feature_vector(feature_cols).alias("features"), label_col, "weight"
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the range [`lower`, `upper`]. Nulls map to `lower`."""
    return least(greatest(value, lit(lower)), lit(upper))
