"""Bin-packs documents into training sequences of several allowed lengths, splitting only those that exceed the longest."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, least, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spinledger.llm.tables import index_range, read_corpus_table
from spinledger.llm.vocabulary import Vocabulary, count_tokens
from spinledger.workspace import materialize

# Cost of a sequence in tokens: a fixed overhead, its length, and a quadratic term for attention.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}

LONGEST_FIRST_SORT_KEYS = [
    ("n_tokens", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]
PLACEMENT_SCHEMA = (
    "doc_id BIGINT, piece BIGINT, token_start BIGINT, n_tokens BIGINT, "
    "sequence_id BIGINT, capacity BIGINT, offset BIGINT, sequence_tokens BIGINT"
)


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_size: int = 4096,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pack (`doc_id`, `n_tokens`) rows into sequences whose allowed capacities are the keys of `costs`.

    Returns one row per document `piece`: the `n_tokens` tokens starting at `token_start` are placed at `offset` in
    sequence `sequence_id`, which uses `sequence_tokens` of its `capacity`. A document is split into several pieces
    only if it exceeds the maximum capacity. Pieces are hash-partitioned into groups of about `group_size` that are
    packed independently, which wastes less than one sequence per group.

    Rows with a null or non-positive length are dropped, and empty input gives an empty result. Null ids are packed
    like any other. The `keys` columns distinguish documents with the same id and pass through to the output. Rows
    are deduplicated on id, length and `keys`. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("At least one capacity is needed, and all must be positive.")
    max_capacity, costs = max(costs), dict(costs)
    documents = lengths.select(
        col("doc_id").cast("long"), col("n_tokens").cast("long").alias("length"), *keys
    )
    token_start = col("piece") * max_capacity
    n_tokens = least(col("length") - token_start, lit(max_capacity))
    pieces = materialize(
        documents.filter(col("length") > 0)
        .distinct()
        .withColumn("piece", explode(index_range(ceil(col("length") / max_capacity))))
        .select(
            "doc_id",
            "piece",
            token_start.alias("token_start"),
            n_tokens.alias("n_tokens"),
            *keys,
        )
    )
    n_groups = pieces.count() // group_size + 1

    def pack_group(key, table):
        table = table.drop_columns("group").sort_by(
            LONGEST_FIRST_SORT_KEYS + [(name, "ascending") for name in keys]
        )
        bin_ids, offsets, bin_loads = pack_best_fit(
            table["n_tokens"].to_pylist(), costs
        )
        capacities = np.array(
            [find_cheapest_capacity(load, costs) for load in bin_loads]
        )
        placement_columns = {
            "sequence_id": np.array(bin_ids) * n_groups + key[0].as_py(),
            "capacity": capacities[bin_ids],
            "offset": np.array(offsets),
            "sequence_tokens": np.array(bin_loads)[bin_ids],
        }
        return pa.table(
            {name: table[name] for name in table.column_names} | placement_columns
        )

    grouped = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "piece", "n_tokens", *keys), lit(n_groups))
    )
    schema = StructType(
        [*StructType.fromDDL(PLACEMENT_SCHEMA), *(pieces.schema[name] for name in keys)]
    )
    return grouped.groupBy("group").applyInArrow(pack_group, schema)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Run best-fit-decreasing bin packing and return each piece's bin id and offset, and each bin's token count.

    `lengths` must be sorted in descending order. Each piece goes into the open bin with the least free space that
    fits it. If none does, a new bin is opened with the capacity that is cheapest per token among those large enough.
    """
    capacities_by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(
                capacity for capacity in capacities_by_unit_cost if capacity >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets, bin_loads


def find_cheapest_capacity(n_tokens: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest capacity that fits `n_tokens`, used to shrink a bin after packing."""
    return min(
        (capacity for capacity in costs if capacity >= n_tokens),
        key=lambda capacity: (costs[capacity], capacity),
    )


def pack_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each text's tokens, add one for the end token, and apply `pack_sequences`. Even empty texts are packed.

    Each piece also carries `text_hash`, Spark's `xxhash64` of its text, so ids may be duplicated or null.
    """
    token_counts = count_tokens(
        documents, vocabulary, xxhash64("text").alias("text_hash")
    )
    return pack_sequences(
        token_counts.withColumn("n_tokens", col("n_tokens") + 1), keys=["text_hash"]
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document's tokens in sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.read()
    )
