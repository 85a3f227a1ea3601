"""K-means clustering of sets, each represented as a unit vector with one dimension per item.

Sets and centroids stay distributed as one row per item. Only a few statistics per cluster are collected
to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    first,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from spinledger.operators.joins import join_on
from spinledger.workspace import drop_working_tables, materialize, replace_working_table

# Number of distinct sets sampled per cluster as seed candidates.
CANDIDATES_PER_CLUSTER = 8

# Minimum decrease in squared distance for a set to be reassigned, so that rounding errors cannot trigger a move.
MIN_GAIN = 1e-10


def cluster_sets(df: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence on (`owner`, `item`) rows and return (`owner`, `cluster`, `distance`, `size`).

    All `n_clusters` are used if there are enough distinct sets. `distance` is measured to the assigned centroid.
    """
    items = materialize(df.select("owner", "item").distinct())
    sizes = materialize(
        items.groupBy("owner").agg(
            F.count("*").alias("size"), bit_xor(xxhash64("item")).alias("fingerprint")
        )
    )
    state = _assign_initial_clusters(items, sizes, n_clusters)
    n_active = state.select("cluster").distinct().count()
    while n_active:
        state = replace_working_table(
            state, _compute_dot_products(items, state, n_active)
        )
        sq_dists = _compute_squared_distances(state)
        current = sq_dists[col("cluster")]
        best = array_min(sq_dists)
        nearest = when(
            current - best > MIN_GAIN, array_position(sq_dists, best) - 1
        ).otherwise(col("cluster"))
        scored = state.withColumns(
            {"nearest": nearest.cast("int"), "squared": greatest(current, lit(0.0))}
        )
        n_reassigned, nonempty_clusters, farthest_owner = scored.agg(
            count_if(col("nearest") != col("cluster")),
            collect_set("nearest"),
            F.max(struct("squared", "owner"))["owner"],
        ).first()
        if not n_reassigned:
            drop_working_tables(items, sizes)
            return scored.select(
                "owner", "cluster", sqrt("squared").alias("distance"), "size"
            )
        checkpoint = state
        state = scored.withColumn("cluster", col("nearest"))
        if empty_clusters := set(range(n_active)) - set(nonempty_clusters):
            # Move only the farthest set instead, which reduces the distances without leaving a cluster empty.
            fallback = when(
                col("owner") == lit(farthest_owner), min(empty_clusters)
            ).otherwise(col("cluster"))
            state = scored.withColumn("cluster", fallback)
        state = replace_working_table(
            checkpoint, state.select("owner", "size", "cluster")
        )
    return state.select("owner", "cluster", lit(0.0).alias("distance"), "size")


def _assign_initial_clusters(
    items: DataFrame, sizes: DataFrame, n_clusters: int
) -> DataFrame:
    """Assign each set to its nearest seed. Seeds are chosen greedily to maximize total squared cosine similarity."""
    # Hashing each owner samples distinct sets in proportion to their frequency.
    candidates = (
        sizes.groupBy("fingerprint", "size")
        .agg(F.min(struct(xxhash64("owner").alias("lot"), "owner")).alias("drawn"))
        .orderBy("drawn")
        .limit(n_clusters * CANDIDATES_PER_CLUSTER)
        .collect()
    )
    candidate_id = (
        array_position(
            lit([row.drawn.owner for row in candidates] or [""]), col("owner")
        )
        - 1
    )
    item_index = (
        items.filter(candidate_id >= 0)
        .groupBy("item")
        .agg(collect_list(candidate_id).alias("candidates"))
    )
    cosines = [
        count_if(array_contains("candidates", i))
        / sqrt(first("size").cast("double") * row["size"])
        for i, row in enumerate(candidates)
    ]
    similarities = materialize(
        join_on(join_on(items, item_index, ["item"], "left"), sizes, ["owner"])
        .groupBy("owner")
        .agg(first("size").alias("size"), array(*cosines, lit(0.0)).alias("cosines"))
    )
    seeds: list[int] = []
    for _ in range(min(n_clusters, len(candidates))):
        best_cosine = array_max(
            array(lit(0.0), *(col("cosines")[seed] for seed in seeds))
        )
        exploded = similarities.select(
            best_cosine.alias("so_far"), posexplode("cosines").alias("at", "cosine")
        )
        total = F.round(F.sum(greatest("so_far", "cosine") ** 2), 9)
        remaining = exploded.filter(~col("at").isin(*seeds, len(candidates)))
        seeds.append(
            remaining.groupBy("at")
            .agg(total.alias("total"))
            .orderBy(desc("total"), "at")
            .first()["at"]
        )
    seed_cosines = array(*(col("cosines")[seed] for seed in seeds), lit(-1.0))
    cluster = (array_position(seed_cosines, array_max(seed_cosines)) - 1).cast("int")
    return replace_working_table(
        similarities, similarities.select("owner", "size", cluster.alias("cluster"))
    )


def _compute_dot_products(
    items: DataFrame, state: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute `dots`, the dot products of each set with every cluster's vector sum."""
    weight = 1 / sqrt("size")
    assigned = join_on(items, state.select("owner", "size", "cluster"), ["owner"])
    per_cluster = (
        F.sum(when(col("cluster") == cluster, weight).otherwise(0))
        for cluster in range(n_clusters)
    )
    sums = assigned.groupBy("item").agg(array(*per_cluster).alias("sums"))
    dots = (F.sum(weight * col("sums")[cluster]) for cluster in range(n_clusters))
    return (
        join_on(assigned, sums, ["item"])
        .groupBy("owner", "size", "cluster")
        .agg(array(*dots).alias("dots"))
    )


def _compute_squared_distances(state: DataFrame) -> Column:
    totals = (
        state.groupBy("cluster")
        .agg(F.count("*"), F.sum(col("dots")[col("cluster")]))
        .collect()
    )
    dots = col("dots")
    return array(
        *(
            1 - 2 * dots[cluster] / count + sq_norm / count**2
            for cluster, count, sq_norm in sorted(totals)
        )
    )
