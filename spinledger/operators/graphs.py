"""Algorithms on undirected graphs with string or integer node ids.

`links` has one (`source`, `target`) row per edge and direction. Every step is either an aggregation with a
map-side combine or a join that adaptive query execution can split, so nodes may have any degree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spinledger.operators.joins import join_on
from spinledger.operators.shipping import register_pickle_by_value
from spinledger.sources.tables import write_table
from spinledger.workspace import (
    materialize,
    remove_owned_folder,
    replace_working_table,
    create_temp_folder,
)

register_pickle_by_value(__name__)

# Planning time grows with every chained join, so checkpoint the state at this interval to truncate the lineage.
STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in `edges`, where `component` is the component's minimum node id.

    Edges only need to be listed in one direction, and a self-loop just adds its node. Alternating large-star
    and small-star steps (Kiveris et al., 2014) halve long chains, so the number of iterations is logarithmic
    in the component size rather than proportional to its diameter.
    """
    dtype = edges.schema["source"].dataType.simpleString()
    parents = materialize(
        edges.select("source", "target").mapInArrow(
            _contract_batch_edges, f"node {dtype}, parent {dtype}"
        )
    )
    stars = parents.filter(col("node") != col("parent"))
    while not _is_star_forest(stars):
        stars = replace_working_table(stars, _small_star(_large_star(stars)))
    return (
        stars.unionByName(parents)
        .groupBy("node")
        .agg(F.min("parent").alias("component"))
    )


def with_group_sizes(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the number of rows that share each row's `group_col` value."""
    return join_on(
        df, df.groupBy(group_col).agg(F.count("*").alias(output_col)), [group_col]
    )


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return (`node`, `degree`, `score`) after a fixed number of PageRank power iterations from uniform scores."""
    degrees = materialize(
        links.groupBy(col("source").alias("node")).agg(F.count("*").alias("degree"))
    )
    uniform_score = 1 / max(degrees.count(), 1)

    def update_scores(scores: DataFrame) -> DataFrame:
        contribs = scores.select(
            col("node").alias("source"), (col("score") / col("degree")).alias("share")
        )
        return (
            join_on(links, contribs, ["source"])
            .groupBy(col("target").alias("node"))
            .agg(
                F.count("*").alias("degree"),
                ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
                    "score"
                ),
            )
        )

    return _iterate(
        degrees.withColumn("score", lit(uniform_score)), update_scores, iterations
    )


def propagate_labels(links: DataFrame, iterations: int) -> DataFrame:
    """Return (`node`, `label`) after a fixed number of label propagation steps. Each node starts with its own id
    and adopts the most frequent label among itself and its neighbours, with ties going to the smallest label.
    """
    nodes = links.select("source").distinct()
    links_with_self_loops = materialize(
        links.unionByName(nodes.withColumn("target", col("source")))
    )

    def step(labels: DataFrame) -> DataFrame:
        return (
            join_on(
                links_with_self_loops,
                labels.withColumnRenamed("node", "source"),
                ["source"],
            )
            .groupBy(col("target").alias("node"), "label")
            .agg(F.count("*").alias("votes"))
            .groupBy("node")
            .agg(F.min(struct(-col("votes"), "label"))["label"].alias("label"))
        )

    return _iterate(
        nodes.select(col("source").alias("node"), col("source").alias("label")),
        step,
        iterations,
    )


def breadth_first_search(
    links: DataFrame, start_nodes: DataFrame, links_per_bucket: int = 2**20
) -> DataFrame:
    """Return (`node`, `hops`, `via`) for every node reachable from `start_nodes`, using breadth-first search.

    `via` is the smallest neighbour one hop closer to the start. Links are stored bucketed by source, so each hop
    reads only its frontier's buckets. Each hop runs as one job, which adds a partition to a single table of layers.
    """
    spark = links.sparkSession
    temp_dir = create_temp_folder(spark, "search")
    n_buckets = links.count() // links_per_bucket + 1

    def hash_bucket(node_col: str) -> Column:
        return pmod(xxhash64(node_col), lit(n_buckets)).cast("int")

    bucketed = links.withColumn("bucket", hash_bucket("source")).hint(
        "rebalance", "bucket"
    )
    bucketed = write_table(bucketed, f"{temp_dir}/links", ["bucket"])
    frontier = start_nodes.select("node", when(lit(False), col("node")).alias("via"))
    schema, recent_layers = frontier.schema, []
    for hops in count():
        observation = Observation()
        layer = frontier.observe(
            observation, collect_set(hash_bucket("node")).alias("buckets")
        )
        recent_layers = [
            *recent_layers[-1:],
            write_table(layer, f"{temp_dir}/layers/hops={hops}"),
        ]
        if not (buckets := observation.get.get("buckets")):
            break
        frontier = (
            bucketed.filter(col("bucket").isin(buckets))
            .join(recent_layers[-1], col("source") == col("node"), "left_semi")
            .groupBy(col("target").alias("node"))
            .agg(F.min("source").alias("via"))
            # In an undirected graph, any previously visited neighbour is in one of the last two layers.
            .join(reduce(DataFrame.unionByName, recent_layers), "node", "left_anti")
        )
    layers = spark.read.schema(f"{schema.toDDL()}, hops INT").parquet(
        f"{temp_dir}/layers"
    )
    visited = materialize(layers.select("node", "hops", "via"))
    remove_owned_folder(spark, temp_dir)
    return visited


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    checkpoint = state
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint = replace_working_table(checkpoint, state)
    return state


def _contract_batch_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find before the first shuffle, mapping each node to the smallest node reachable within its batch."""
    for batch in batches:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            min_root, max_root = sorted((find_root(source), find_root(target)))
            parents[max_root] = min_root
        nodes = list(parents)
        columns = {"node": nodes, "parent": [find_root(node) for node in nodes]}
        yield pa.record_batch(
            {
                name: pa.array(values, batch["source"].type)
                for name, values in columns.items()
            }
        )


def _find_min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if it has one."""
    with_min_parent = join_on(
        edges, _find_min_parents(edges, "parent"), ["parent"], "left"
    )
    return with_min_parent.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all of its parents to the smallest of those parents."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    with_min_parent = join_on(edges, _find_min_parents(edges, "node"), ["node"])
    return with_min_parent.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one parent and that no parent has a parent of its own."""
    # Treat each parent as its own parent, so a node that is both child and parent also shows up with two.
    pairs = edges.select(explode(array("node", "parent")).alias("member"), "parent")
    return (
        pairs.groupBy("member")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
