"""Pairwise intersection sizes for a small number of large sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, lit, sort_array

from spinledger.operators.shipping import register_pickle_by_value
from spinledger.workspace import materialize

register_pickle_by_value(__name__)


def count_shared_items(
    df: DataFrame, owner_col: str, item_cols: Sequence[str]
) -> DataFrame:
    """Return one row (`first`, `second`, `shared`) per ordered pair of owners, including self-pairs.

    Items are never expanded into owner pairs, so their number can be very large. Items with the same owners
    are aggregated, and each task multiplies its rows of the item-by-owner matrix by their transpose.
    """
    owner_sets = materialize(
        df.groupBy(*item_cols)
        .agg(sort_array(collect_set(owner_col)).alias("owners"))
        .groupBy("owners")
        .agg(count("*").alias("items"))
    )
    # Add a row with all owners and an item count of zero so that pairs with no overlap appear in the result.
    all_owners = owner_sets.select(explode("owners").alias("owner")).agg(
        collect_set("owner").alias("owners"), lit(0).cast("long").alias("items")
    )
    return (
        owner_sets.unionByName(all_owners)
        .mapInArrow(
            _compute_partial_products, "first STRING, second STRING, shared BIGINT"
        )
        .groupBy("first", "second")
        .agg(F.sum("shared").alias("shared"))
    )


def _compute_partial_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners = batch["owners"].flatten().dictionary_encode()
        num_owners = len(owners.dictionary)
        incidence_matrix = np.zeros((batch.num_rows, num_owners))
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["owners"].value_lengths().to_numpy()
        )
        incidence_matrix[row_indices, owners.indices.to_numpy()] = 1
        shared_counts = incidence_matrix.T @ (
            incidence_matrix * batch["items"].to_numpy()[:, None]
        )
        first_indices, second_indices = np.indices(shared_counts.shape).reshape(2, -1)
        yield pa.record_batch(
            {
                "first": owners.dictionary.take(first_indices),
                "second": owners.dictionary.take(second_indices),
                "shared": shared_counts.ravel().astype(np.int64),
            }
        )
