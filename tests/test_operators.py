"""Compare the generic operators with brute-force reference implementations on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, greatest, lit, sha1

from spinledger.functions.arrays import split_into_chunks, greatest_common_divisor
from spinledger.operators import graphs, set_similarity
from spinledger.operators.joins import join_on
from spinledger.operators.ordered import SLICE_COLUMN, scan_in_order, with_position
from spinledger.operators.overlap import count_shared_items
from spinledger.operators.quantiles import exact_percentiles, value_counts
from spinledger.operators.sampling import sample_per_key
from spinledger.sources.batch_tables import KeyedTable
from tests.comparison import to_sorted_tuples


def generate_skewed_rows(count: int) -> list[tuple]:
    """Return (key, position, value) tuples, most of which share one hot key."""
    choice = random.Random(1).choice
    return [
        (
            choice(["hot"] * 6 + [None, None, "a", f"rare{position}"]),
            position,
            choice([None, -3, 0, 8]),
        )
        for position in range(count)
    ]


def test_scan_in_order_splits_hot_key_and_carries_state_across_slices(spark, settings):
    rows = generate_skewed_rows(900)
    value = col("value")
    with settings({"spark.sql.shuffle.partitions": "12"}):
        actual = scan_in_order(
            spark.createDataFrame(rows, "key STRING, place INT, value INT"),
            ["key"],
            ["place"],
            totals={"total": coalesce(value, lit(0))},
            previous={"before": value},
            following={"after": value},
        ).collect()
    expected = []
    for key in {row[0] for row in rows}:
        positions, values = zip(*(row[1:] for row in rows if row[0] == key))
        expected += zip(
            positions,
            accumulate(value or 0 for value in values),
            (None, *values),
            (*values[1:], None),
        )
    assert to_sorted_tuples(
        (row.place, row.total, row.before, row.after) for row in actual
    ) == to_sorted_tuples(expected)
    assert max(Counter(row[SLICE_COLUMN] for row in actual).values()) < 900 / 6


def test_positions_are_consecutive_across_slices_of_duplicate_rows(spark, settings):
    rows = [(key, value) for key, _, value in generate_skewed_rows(900)] + [
        ("hot", 8)
    ] * 900
    with settings({"spark.sql.shuffle.partitions": "12"}):
        result_df = with_position(
            spark.createDataFrame(rows, "key STRING, value INT"),
            ["key"],
            ["value"],
            "position",
        )
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(
            (value for row_key, value in rows if row_key == key),
            key=lambda value: (value is not None, value),
        )
        expected += [(key, value, position) for position, value in enumerate(values)]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert len(result_df.inputFiles()) > 12


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(500)],
        "dense": [rng.randrange(-1500, 1500) for _ in range(4001)],
        "ties": [7] * 99 + [9000],
        None: [5],
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key STRING, x INT",
    )
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.995, "most": 1.0}
    actual = exact_percentiles(
        value_counts(df, ["key"], "x"), ["key"], quantiles
    ).collect()
    assert {row.key: row["size"] for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        assert list(row[2:]) == pytest.approx(
            np.quantile(groups[row.key], list(quantiles.values())), rel=1e-12
        )


def test_array_functions(spark):
    arrays = [
        [1],
        [6, 4],
        [49, 7 * 11],
        [97, 97],
        [2**40, 3 * 2**36],
        [12, 18, 27, 9, 3],
    ]
    df = spark.createDataFrame([(array,) for array in arrays], "a ARRAY<BIGINT>")
    actual = df.select(
        greatest_common_divisor(col("a")), split_into_chunks("a", 2)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (
            math.gcd(*array),
            [array[start : start + 2] for start in range(0, len(array), 2)],
        )
        for array in arrays
    ]


def test_join_with_aggregate_uses_skew_join_for_hot_key(spark, settings):
    df = spark.range(0, 60_000, numPartitions=8).select(
        greatest(col("id") - 59_000, lit(0)).alias("key"), sha1(F.bin("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(skew_join_conf):
        joined_df = join_on(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_handles_long_chains_across_partitions(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(700)]
    rng.shuffle(nodes)
    chains = [nodes[:500], nodes[500:699], nodes[699:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:] or chain)]
    rng.shuffle(edges)
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "source STRING, target STRING")
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_breadth_first_search_finds_shortest_paths_in_long_cycle(spark):
    node_count = 41
    cycle_edges = [
        (f"n{i:02}", f"n{(i + step) % node_count:02}")
        for i in range(node_count)
        for step in (1, -1)
    ]
    edges_df = spark.createDataFrame(
        [*cycle_edges, ("x", "y"), ("y", "x")], "source STRING, target STRING"
    )
    result_df = graphs.breadth_first_search(
        edges_df, spark.createDataFrame([("n00",)], "node STRING"), links_per_bucket=10
    )
    parents = {
        i: i - 1 if i <= node_count // 2 else (i + 1) % node_count
        for i in range(1, node_count)
    }
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [
            ("n00", 0, None),
            *(
                (f"n{i:02}", min(i, node_count - i), f"n{parent:02}")
                for i, parent in parents.items()
            ),
        ]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "SETS_PER_SHARD", 3)
    rng = random.Random(4)
    base_sets = [rng.sample(range(60), rng.randint(1, 20)) for _ in range(25)]
    sets = {
        f"s{i}": {
            "common",
            *(f"t{token}" for token in rng.choice(base_sets) if rng.random() < 0.9),
            f"t{rng.randrange(5)}",
        }
        for i in range(200)
    }
    members_df = spark.createDataFrame(
        [(set_id, token) for set_id in sets for token in sets[set_id]] * 2,
        "set_id STRING, token STRING",
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(set_id for set_id in sets if len(sets[set_id]) >= 3), 2
        )
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    assert (
        to_sorted_tuples(set_similarity.find_similar_sets(members_df, threshold, 3))
        == to_sorted_tuples(expected)
        != []
    )


def test_shared_item_counts_include_pairs_with_no_overlap(spark, settings):
    rng = random.Random(5)
    rows = [
        (rng.choice("ABCDE"), rng.choice([None, *range(80)])) for _ in range(300)
    ] + [("alone", -1)]
    items_by_owner = defaultdict(set)
    for owner, item in rows:
        items_by_owner[owner].add(item)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = to_sorted_tuples(
            count_shared_items(
                spark.createDataFrame(rows, "owner STRING, item INT"), "owner", ["item"]
            )
        )
    assert actual == to_sorted_tuples(
        (a, b, len(items_by_owner[a] & items_by_owner[b]))
        for a in items_by_owner
        for b in items_by_owner
    )


def test_sampling_is_uniform_over_duplicate_rows(spark):
    population = F.array(*map(lit, ["copy"] * 30 + [f"single{i}" for i in range(10)]))
    df = spark.range(1500).select(
        col("id").alias("key"), explode(population).alias("name")
    )
    sample_df = sample_per_key(df, ["key"], 8, seed=1)
    counts_df = sample_df.groupBy("key").agg(
        F.count("*"), count_if(col("name") == "copy")
    )
    _, sample_sizes, duplicate_counts = np.array(counts_df.collect()).T
    assert set(sample_sizes) == {8}
    # Hypergeometric mean and variance: 8 draws without replacement from 40 rows, 30 of which are duplicates.
    assert duplicate_counts.mean() == pytest.approx(6, abs=0.1)
    assert duplicate_counts.var() == pytest.approx(8 * 0.75 * 0.25 * 32 / 39, abs=0.15)


def test_keyed_table_upserts_groups_idempotently_and_reads_from_snapshot(
    spark, tmp_path
):
    table = KeyedTable(
        str(tmp_path), "key STRING, value INT", ["key"], snapshot_every=3
    )
    batches = [
        [("a", 0), ("a", 1), (None, 2)],
        [],
        [("b", 3)],
        [("a", 4)],
        [(None, 5), (None, 6)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
        if batch_id == 3:
            assert to_sorted_tuples(
                table.read_before(3, spark.createDataFrame([("a",)], "key STRING"))
            ) == [("a", 0), ("a", 1)]
    current_df = table.read(spark)
    assert to_sorted_tuples(current_df) == to_sorted_tuples(
        [("a", 4), ("b", 3), (None, 5), (None, 6)]
    )
    assert all(
        "batch_id=3" in path or "batch_id=4" in path for path in current_df.inputFiles()
    )
    assert to_sorted_tuples(
        table.read_before(4, spark.createDataFrame([("a",)], "key STRING"))
    ) == [("a", 4)]
    assert sorted(batch_dir.name for batch_dir in tmp_path.glob("bucket=*/*")) == [
        "batch_id=3",
        "batch_id=4",
    ]


def test_keyed_table_reads_and_writes_one_bucket_for_small_batch(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key BIGINT, value INT", ["key"], snapshot_every=2, buckets=8
    )
    table.upsert(spark.range(8000).selectExpr("id AS key", "0 AS value"), 0)
    for batch_id in (1, 2, 3):
        updates_df = spark.createDataFrame([(7, batch_id)], table.schema)
        existing_df = table.read_before(batch_id, updates_df.select("key"))
        assert (
            to_sorted_tuples(existing_df) == [(7, batch_id - 1)]
            and len({path.split("/")[-3] for path in existing_df.inputFiles()}) == 1
        )
        table.upsert(updates_df, batch_id)
    assert (
        len(list(tmp_path.glob("bucket=*/batch_id=0"))) == 7
        and len(list(tmp_path.glob("bucket=*/batch_id=3"))) == 1
    )
    assert table.read(spark).selectExpr("count(*)", "sum(value)").first() == (8000, 3)
