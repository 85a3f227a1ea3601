from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from spinledger.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.corpus import assert_no_python_udfs, read_document_texts

LINKS_SCHEMA = "doc_id BIGINT, link BIGINT"


def validate_shards(rows: list, doc_ids, n_shards: int) -> dict[int, int]:
    """Assert one slot per document, contiguous slots and balanced shards, then return the shard of each document."""
    assert sorted(row.doc_id for row in rows) == sorted(doc_ids)
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    return {row.doc_id: row.shard for row in rows}


@pytest.mark.parametrize("data_dir", ["medium", "dirty"], indirect=True)
def test_duplicate_texts_are_assigned_to_same_shard(spark, data_dir):
    texts = read_document_texts(data_dir)
    assignments_df = document_shards(spark, data_dir)
    assert_no_python_udfs(assignments_df)
    rows = assignments_df.collect()
    shards = validate_shards(rows, texts, 24)
    shards_by_text = defaultdict(set)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(data) + 8,
            zlib.crc32(data),
            "rows",
            None,
        )
        shards_by_text[data].add(shards[row.doc_id])
    assert max(map(len, shards_by_text.values())) == 1


def test_splits_only_groups_larger_than_a_shard(spark):
    links = [(doc_id, -1) for doc_id in range(1000)] + [
        (doc_id, doc_id // 3) for doc_id in range(1002, 1602)
    ]
    assignments_df = assign_shards(
        spark.range(3001).toDF("doc_id"), spark.createDataFrame(links, LINKS_SCHEMA), 8
    )
    shards = validate_shards(assignments_df.collect(), range(3001), 8)
    assert len({shards[doc_id] for doc_id in range(1000)}) <= 4
    assert all(
        shards[doc_id] == shards[doc_id - doc_id % 3] for doc_id in range(1002, 1602)
    )


@pytest.mark.parametrize(
    ("count", "link", "most_split"),
    [
        (2400, "doc_id % 240", 0),
        (48_000, "doc_id % 4800", 0),
        (48_000, "if(doc_id < 24000, doc_id % 120, NULL)", 0),
        (48_000, "floor(pow(doc_id, 0.7))", 23),
    ],
)
def test_groups_are_colocated_under_tight_shard_capacity(
    spark, count, link, most_split
):
    documents = (
        spark.range(count).toDF("doc_id").selectExpr("doc_id", f"{link} AS link")
    )
    shards = validate_shards(
        assign_shards(documents, documents, 24).collect(), range(count), 24
    )
    shards_by_group = defaultdict(set)
    for doc_id, group in documents.dropna().collect():
        shards_by_group[group].add(shards[doc_id])
    assert (
        sum(len(group_shards) > 1 for group_shards in shards_by_group.values())
        <= most_split
    )


@pytest.mark.parametrize(
    "groups",
    [
        [(0, 1, 2), (3, 4, 5), (6, 7), (8, 9), (10, 11)],
        [range(8), (8, 9, 10)],
        [(0, 1, 2, 3), (3, 4), (5, 6, 7), (7, 8), (8, 9)],
    ],
)
def test_small_graph_cut_matches_brute_force_minimum_bisection(spark, groups):
    def count_cut_edges(partition) -> int:
        return sum(
            (left in partition) != (right in partition)
            for group in groups
            for left, right in combinations(group, 2)
        )

    links = spark.createDataFrame(
        [(node, link_id) for link_id, group in enumerate(groups) for node in group],
        LINKS_SCHEMA,
    )
    shards = validate_shards(
        assign_shards(spark.range(12).toDF("doc_id"), links, 2).collect(), range(12), 2
    )
    assert count_cut_edges({node for node in shards if shards[node]}) == min(
        map(count_cut_edges, combinations(range(12), 6))
    )


def test_edge_cut_stays_low_without_spare_shard_capacity(spark):
    rng = random.Random(6)
    edges = [
        (node, node - node % 25 + rng.randrange(25))
        for node in range(1000)
        for _ in range(5)
    ]
    edges += [(rng.randrange(1000), rng.randrange(1000)) for _ in range(200)]
    links = spark.createDataFrame(
        [(node, link_id) for link_id, edge in enumerate(edges) for node in edge],
        LINKS_SCHEMA,
    )
    shards = validate_shards(
        assign_shards(spark.range(1000).toDF("doc_id"), links, 4).collect(),
        range(1000),
        4,
    )
    assert sum(shards[left] != shards[right] for left, right in edges) < 0.25 * len(
        edges
    )


def test_assign_and_write_shards_handle_edge_cases(spark, tmp_path):
    documents = spark.createDataFrame(
        [(1, 9), (1, 9), (2, 9), (3, 9), (None, 9)], "doc_id BIGINT, shard INT"
    )
    links = spark.createDataFrame(
        [(1, 5), (1, 5), (2, None), (3, None), (None, 5), (77, 5)], LINKS_SCHEMA
    )
    assignments_df = assign_shards(documents, links, 5)
    shards = validate_shards(assignments_df.collect(), [1, 2, 3], 5)
    write_shards(documents, assignments_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row.doc_id, row.shard) for row in written_rows) == [
        (doc_id, shards[doc_id]) for doc_id in (1, 1, 2, 3)
    ]
    assert assign_shards(documents.limit(0), links, 5).isEmpty()
