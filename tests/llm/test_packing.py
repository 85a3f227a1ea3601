from __future__ import annotations

import random
from collections import defaultdict

import pytest

from spinledger.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    pack_sequences,
    packed_documents,
)
from spinledger.llm.vocabulary import count_tokens
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_document_texts

SCHEMA = "doc_id BIGINT, n_tokens BIGINT"


def validate_packing_and_get_cost(
    placements: list, lengths: dict[int, int], costs: dict[int, float]
) -> float:
    """Validate a packing and return its total cost.

    Every token must be placed exactly once, and every sequence must use the smallest capacity that fits.
    """
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in placements:
        by_document[row.doc_id].append((row.piece, row.token_start, row.n_tokens))
        by_sequence[row.sequence_id].append(row)
    max_capacity = max(costs)
    assert {doc_id: sorted(chunks) for doc_id, chunks in by_document.items()} == {
        doc_id: [
            (chunk_index, start, min(max_capacity, length - start))
            for chunk_index, start in enumerate(range(0, length, max_capacity))
        ]
        for doc_id, length in lengths.items()
    }
    for rows in by_sequence.values():
        used_tokens = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == used_tokens
            used_tokens += row.n_tokens
        assert {(row.sequence_tokens, row.capacity) for row in rows} == {
            (used_tokens, min(c for c in costs if c >= used_tokens))
        }
    return sum(costs[rows[0].capacity] for rows in by_sequence.values())


def test_best_fit_uses_tightest_bin_or_opens_cheapest_per_token():
    bins, offsets, bin_loads = pack_best_fit(
        [12, 7, 6, 3, 2, 1], {5: 6, 10: 10, 20: 30}
    )
    assert (bins, offsets, bin_loads) == (
        [0, 0, 1, 1, 2, 0],
        [0, 12, 0, 6, 0, 19],
        [20, 9, 2],
    )


def test_bins_shrink_to_smallest_capacity_that_fits(spark):
    packed_df = pack_sequences(
        spark.createDataFrame([(1, 7), (2, 4)], SCHEMA), {5: 6, 10: 10}
    )
    assert to_sorted_tuples(packed_df.select("doc_id", "capacity")) == [(1, 10), (2, 5)]


def test_mixed_capacities_reduce_cost_with_little_padding(spark):
    rng = random.Random(1)
    lengths = {doc_id: int(rng.lognormvariate(6.5, 1.2)) + 1 for doc_id in range(3000)}
    lengths_df = spark.createDataFrame(list(lengths.items()), SCHEMA)
    placements = pack_sequences(lengths_df, group_size=1000).collect()
    baseline_costs = {8192: SEQUENCE_COSTS[8192]}
    cost = validate_packing_and_get_cost(placements, lengths, SEQUENCE_COSTS)
    assert cost < 0.96 * validate_packing_and_get_cost(
        pack_sequences(lengths_df, baseline_costs).collect(), lengths, baseline_costs
    )
    assert sum(
        {row.sequence_id: row.capacity for row in placements}.values()
    ) < 1.01 * sum(lengths.values())
    assert to_sorted_tuples(
        pack_sequences(lengths_df.repartition(7), group_size=1000)
    ) == to_sorted_tuples(placements)


def test_handles_edge_case_lengths_and_ids(spark):
    rows = [
        (1, 4, 0),
        (1, 4, 0),
        (None, 4, 0),
        (2, None, 0),
        (3, 0, 0),
        (4, -1, 0),
        (5, 1000, 0),
    ]
    packed_df = pack_sequences(
        spark.createDataFrame(rows, f"{SCHEMA}, piece INT"), {4: 4, 8: 8}
    )
    validate_packing_and_get_cost(
        packed_df.collect(), {1: 4, None: 4, 5: 1000}, {4: 4, 8: 8}
    )
    assert pack_sequences(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        pack_sequences(spark.createDataFrame([], SCHEMA), {})


def test_token_counts_match_tokenizer(spark, vocabulary, encoding):
    counts_df = count_tokens(create_documents_df(spark, EDGE_CASE_TEXTS), vocabulary)
    expected = [len(encoding.encode_ordinary(text or "")) for text in EDGE_CASE_TEXTS]
    assert dict(counts_df.collect()) == dict(enumerate(expected))


def test_packs_distinct_texts_with_duplicate_or_null_ids(spark, vocabulary):
    rows = [(None, "one"), (None, "two"), (7, "three"), (7, "four"), (7, "four")]
    documents_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "doc_id BIGINT, text STRING, text_hash INT"
    )
    packed_df = pack_documents(documents_df, vocabulary).select(
        "doc_id", "text_hash", "n_tokens"
    )
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        documents_df.selectExpr("doc_id", "xxhash64(text)", "2").distinct()
    )


def test_placements_match_brute_force_best_fit_decreasing(spark):
    rng = random.Random(2)
    costs = {16: 20, 32: 33, 64: 70}
    lengths = [rng.randint(1, 64) for _ in range(500)]
    bins = []
    for doc_id, length in sorted(enumerate(lengths), key=lambda document: -document[1]):
        free_space = [
            (size - sum(lengths[packed_id] for packed_id in ids), bin_id)
            for bin_id, (size, ids) in enumerate(bins)
        ]
        if candidates := [entry for entry in free_space if entry[0] >= length]:
            bins[min(candidates)[1]][1].append(doc_id)
        else:
            bins.append(
                (
                    min((costs[size] / size, size) for size in costs if size >= length)[
                        1
                    ],
                    [doc_id],
                )
            )
    expected = [
        (
            doc_id,
            bin_id,
            min(size for size in costs if size >= sum(doc_lengths)),
            sum(doc_lengths[:i]),
        )
        for bin_id, (_, ids) in enumerate(bins)
        for doc_lengths in [[lengths[packed_id] for packed_id in ids]]
        for i, doc_id in enumerate(ids)
    ]
    packed_df = pack_sequences(
        spark.createDataFrame(list(enumerate(lengths)), SCHEMA), costs
    )
    assert to_sorted_tuples(
        packed_df.select("doc_id", "sequence_id", "capacity", "offset")
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("data_dir", ["medium", "dirty"], indirect=True)
def test_packed_documents_cover_every_token(spark, data_dir, encoding):
    lengths = {
        doc_id: len(encoding.encode_ordinary(text or "")) + 1
        for doc_id, text in read_document_texts(data_dir).items()
    }
    validate_packing_and_get_cost(
        packed_documents(spark, data_dir).collect(), lengths, SEQUENCE_COSTS
    )
