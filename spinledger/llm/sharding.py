"""Partition documents into equally sized shards, co-locating linked documents where possible.

Uses balanced label propagation (Ugander and Backstrom, 2013). Documents with identical links are collapsed into one
weighted node and move together. Only linked documents are propagated; unlinked ones then fill the remaining capacity.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    from_json,
    greatest,
    least,
    length,
    lit,
    log2,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from spinledger.functions.arrays import integer_divide
from spinledger.llm.tables import read_corpus_table
from spinledger.operators.joins import join_on
from spinledger.operators.ordered import scan_in_order, with_position
from spinledger.workspace import drop_working_tables, materialize, replace_working_table

# Moves are bucketed into this many gain classes and accepted highest gain first. The gain halves with each class.
N_GAIN_CLASSES = 16
QUOTA_ITERATIONS = 30

# A node is heavy if fewer than this many nodes of its weight would fill a shard. This bounds the heavy node count.
HEAVY_NODES_PER_SHARD = 64


def assign_shards(
    documents: DataFrame, links: DataFrame, n_shards: int, max_steps: int = 8
) -> DataFrame:
    """Return (`doc_id`, `shard`, `slot`) per document. Shard sizes differ by at most one, and slots are contiguous.

    `links` has columns `doc_id` and `link`; all documents with the same `link` are neighbours. An edge is a link with
    two documents, and larger groups need not be expanded into pairs. A group larger than a shard is split into full
    shards plus a remainder. Beyond that, the final rebalancing splits fewer nodes than there are shards.

    In each step, every node proposes a move to the shard with most of its neighbours, and each shard accepts the
    highest-gain moves up to its quota. Only counts per shard pair and the heavy nodes are collected to the driver.

    Documents are deduplicated by `doc_id`, and null ids are dropped. Null links, duplicate links, links to unknown
    documents and extra columns are ignored. Empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("At least one shard is needed.")
    doc_ids = materialize(documents.select("doc_id").dropna().distinct())
    base_size, remainder = divmod(doc_ids.count(), n_shards)
    capacities = [base_size + (shard < remainder) for shard in range(n_shards)]

    members = (
        links.select("doc_id", "link")
        .dropna()
        .join(doc_ids, "doc_id", "left_semi")
        .distinct()
    )
    link_sizes = (
        members.groupBy("link")
        .agg(F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    members = materialize(join_on(members, link_sizes, ["link"]))

    nodes = _assign_nodes(members, max(base_size, 1))
    weighted = (
        members.join(nodes, "doc_id")
        .groupBy("node", "link", "members")
        .agg(F.count("*").alias("weight"))
    )
    members = replace_working_table(members, weighted)

    labels = _assign_initial_shards(members, capacities)
    proposals = doc_ids.limit(0)
    full = []
    weight = col("weight")
    for step in range(max_steps + 1):
        proposals = labels = replace_working_table(
            proposals, _propose_moves(members, labels, full)
        )
        move_stats = (
            proposals.groupBy("shard", "wanted", "gain")
            .agg(F.sum(weight), F.sum(weight**2))
            .collect()
        )
        moves, squares = (
            {tuple(row[:3]): row[column] for row in move_stats} for column in (3, 4)
        )
        loads = _sum_by_key((shard, count) for (shard, _, _), count in moves.items())
        quotas = _compute_quotas(
            moves,
            squares,
            [capacity - loads[shard] for shard, capacity in enumerate(capacities)],
        )
        if step == max_steps or not quotas:
            break
        labels = _apply_moves(proposals, quotas, n_shards, step)
        # Mark a shard as full if it rejected moves and has no outgoing proposals, so that nodes target other shards.
        source_shards = {shard for shard, _, gain in moves if gain is not None}
        full = sorted(
            {
                *full,
                *(shard for shard, quota in quotas.items() if quota < N_GAIN_CLASSES),
            }
            - source_shards
        )

    linked_docs = join_on(
        nodes, proposals.select("node", "shard", "looseness"), ["node"]
    )
    assignments = replace_working_table(
        proposals, doc_ids.join(linked_docs, "doc_id", "left")
    )
    drop_working_tables(doc_ids, members, nodes)
    return _rebalance_and_assign_slots(
        assignments, capacities, [loads[shard] for shard in range(n_shards)]
    )


def _assign_nodes(members: DataFrame, max_weight: int) -> DataFrame:
    """Assign documents with identical links to the same `node`, with at most `max_weight` documents per node."""
    hashed = materialize(
        members.groupBy("doc_id").agg(bit_xor(xxhash64("link")).alias("links"))
    )
    node = xxhash64("links", integer_divide(col("position"), max_weight)).alias("node")
    return replace_working_table(
        hashed,
        with_position(hashed, ["links"], ["doc_id"], "position").select("doc_id", node),
    )


def _assign_initial_shards(members: DataFrame, capacities: list[int]) -> DataFrame:
    """Assign each node an initial `shard`, staying within capacity where possible.

    Heavy nodes are bin-packed greedily. The rest are sorted by minimum link hash to keep neighbours adjacent, then
    split into ranges proportional to each shard's remaining capacity.
    """
    weight = col("weight")
    nodes = members.groupBy("node").agg(
        F.max(weight).alias("weight"), F.min(xxhash64("link")).alias("ticket")
    )
    nodes = materialize(nodes)
    is_heavy = weight > max(capacities[0] / HEAVY_NODES_PER_SHARD, 1)
    heavy_nodes = nodes.filter(is_heavy).orderBy(weight.desc(), "node").collect()

    def bin_pack(choose: Callable) -> tuple[int, list[int], list[tuple[int, int]]]:
        remaining, assignments = list(capacities), []
        for node in heavy_nodes:
            candidates = [free for free in remaining if free >= node.weight]
            assignments.append(
                (
                    node.node,
                    remaining.index(
                        choose(candidates) if candidates else max(remaining)
                    ),
                )
            )
            remaining[assignments[-1][1]] -= node.weight
        return (
            -sum(min(free, 0) for free in remaining),
            [max(free, 0) for free in remaining],
            assignments,
        )

    # Worst-fit leaves space for a node's neighbours, while best-fit packs more nodes. Use whichever overflows less.
    _, remaining, assignments = min(
        bin_pack(max), bin_pack(min), key=lambda result: result[0]
    )
    total_weight, max_weight = (
        nodes.filter(~is_heavy).agg(F.sum(weight), F.max(weight)).fillna(0).first()
    )
    safe_capacities = [max(free - max_weight, 0) for free in remaining]
    ends = list(
        accumulate(
            safe_capacities if sum(safe_capacities) >= total_weight else remaining
        )
    )
    boundaries = lit([end * total_weight / max(ends[-1], 1) for end in ends])
    light_df = scan_in_order(
        nodes.filter(~is_heavy), [], ["ticket", "node"], totals={"so_far": weight}
    )
    drop_working_tables(nodes)
    shard = array_size(
        F.filter(boundaries, lambda boundary: boundary < col("so_far") - weight / 2)
    )
    heavy_pairs = from_json(lit(json.dumps(assignments)), "ARRAY<ARRAY<BIGINT>>")
    heavy_df = members.sparkSession.range(1).select(explode(heavy_pairs).alias("pair"))
    pair = col("pair")
    return light_df.select("node", shard.alias("shard")).union(
        heavy_df.select(pair[0], pair[1].cast("int"))
    )


def _propose_moves(
    members: DataFrame, labels: DataFrame, full_shards: list[int]
) -> DataFrame:
    """Return each node's current `shard`, target shard (`wanted`) and, if they differ, per-document `gain` class.

    Each neighbour is weighted by the inverse of its link's member count.
    """
    labeled = members.join(labels.select("node", "shard"), "node")
    link_counts = labeled.groupBy("link", col("shard").alias("wanted")).agg(
        F.sum("weight").alias("count")
    )
    is_current = col("wanted") == col("shard")
    is_full = col("wanted").isin(full_shards)
    self_weight = when(is_current, col("weight")).otherwise(0)
    # Synchronous updates could make neighbours oscillate forever, so a node's documents also vote for their current
    # shard. A fractional vote breaks ties consistently for all members of a link, and against full shards.
    tiebreak = self_weight + when(is_full, 0).otherwise(
        0.25 + _hash_to_unit_interval("link", "wanted") / 2
    )
    best = F.max(struct(col("share") + col("tiebreak"), "share", "wanted"))
    baseline = F.max(when(is_current, col("share")))
    gain_class = greatest(
        lit(0), least(floor(-log2(best["share"] - baseline)), lit(N_GAIN_CLASSES - 1))
    )
    return (
        join_on(labeled, link_counts, ["link"])
        .filter(is_current | ~is_full)
        .groupBy("node", "weight", "shard", "wanted")
        .agg(
            F.sum((col("count") - self_weight) / col("members")).alias("share"),
            F.max(tiebreak / col("members")).alias("tiebreak"),
        )
        .groupBy("node", "weight", "shard")
        .agg(
            best["wanted"].alias("wanted"),
            when(best["wanted"] != col("shard"), gain_class).alias("gain"),
            (1 / col("weight") - baseline).alias("looseness"),
        )
    )


def _compute_quotas(
    moves: dict[tuple, int], squares: dict[tuple, float], headroom: list[int]
) -> dict[int, float]:
    """Return how many gain classes each target shard accepts. The fraction is the acceptance rate of the last class.

    A shard's quota is its headroom plus its accepted outflow, so full shards can still swap documents. All moves are
    accepted at first, then reduced iteratively to meet the quotas. `squares` holds each move's sum of squared weights.
    """
    moves = {move: count for move, count in moves.items() if move[2] is not None}
    demand, demand_squares = (
        _sum_by_key((move[1:], sums[move]) for move in moves)
        for sums in (moves, squares)
    )

    def compute_quota(target: int, available: float, n_sigma: float) -> float:
        for gain in range(N_GAIN_CLASSES):
            if (count := demand[target, gain]) > available:
                variance = (
                    demand_squares[target, gain]
                    * available
                    / count
                    * (1 - available / count)
                )
                return gain + max(available - n_sigma * math.sqrt(variance), 0) / count
            available -= count
        return N_GAIN_CLASSES

    def tighten_quotas(
        quotas: dict[int, float], n_sigma: float = 0
    ) -> dict[int, float]:
        outflow = _sum_by_key(
            (shard, count * min(max(quotas[target] - gain, 0), 1))
            for (shard, target, gain), count in moves.items()
        )
        return {
            target: compute_quota(
                target, max(headroom[target] + outflow[target], 0), n_sigma
            )
            for target in quotas
        }

    quotas = {target: N_GAIN_CLASSES for target, _ in demand}
    for _ in range(QUOTA_ITERATIONS):
        quotas = tighten_quotas(quotas)
    # The last class is sampled randomly, so leave a safety margin against overflowing the shard by chance.
    return tighten_quotas(quotas, n_sigma=2.5)


def _sum_by_key(pairs: Iterable[tuple[Hashable, float]]) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def _apply_moves(
    proposals: DataFrame, quotas: dict[int, float], n_shards: int, step: int
) -> DataFrame:
    limits = lit([float(quotas.get(shard, 0)) for shard in range(n_shards)])
    is_accepted = (
        col("gain") + _hash_to_unit_interval("node", lit(step)) < limits[col("wanted")]
    )
    return proposals.select(
        "node", when(is_accepted, col("wanted")).otherwise(col("shard")).alias("shard")
    )


def _hash_to_unit_interval(*keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(2**30)) / 2**30


def _rebalance_and_assign_slots(
    placed: DataFrame, capacities: list[int], loads: list[int]
) -> DataFrame:
    """Assign slots, filling under-capacity shards with overflow documents and all unlinked documents.

    Quotas only hold on average, so this step makes the sizes exact. The most weakly connected nodes are evicted first.
    """
    excess = [
        0,
        *accumulate(
            max(load - capacity, 0) for load, capacity in zip(loads, capacities)
        ),
    ]
    gaps = [
        0,
        *accumulate(
            max(capacity - load, 0) for load, capacity in zip(loads, capacities)
        ),
    ]
    ordered = placed.withColumn("node", coalesce("node", xxhash64("doc_id")))
    ordered = with_position(
        ordered, ["shard"], ["looseness", "node", "doc_id"], "position"
    )
    drop_working_tables(placed)

    def lookup(values: list[int], shard: Column) -> Column:
        return lit(values).cast("ARRAY<BIGINT>")[shard]

    shard = col("shard")
    position = col("position")
    filler = col("filler")
    surplus = position - lookup(capacities, shard)
    filler_index = when(shard.isNull(), excess[-1] + position).when(
        surplus >= 0, lookup(excess, shard) + surplus
    )
    filler_shard = array_size(F.filter(lit(gaps[1:]), lambda end: end <= filler))
    target_shard = when(filler.isNull(), shard).otherwise(filler_shard)
    return (
        ordered.withColumn("filler", filler_index)
        .withColumn("shard", target_shard)
        .select(
            "doc_id",
            "shard",
            coalesce(
                lookup(loads, shard) + filler - lookup(gaps, shard), position
            ).alias("slot"),
        )
    )


def write_shards(
    documents: DataFrame, assignments: DataFrame, output_path: str
) -> None:
    """Write a new Parquet table partitioned by `shard`, with each file sorted by `slot`.

    Existing `shard` and `slot` columns in `documents` are replaced, and rows without an assignment are dropped.
    """
    sharded = (
        documents.drop("shard", "slot")
        .join(assignments, "doc_id")
        .repartitionByRange("shard", "slot")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by row count, co-locating identical texts.

    Null texts are treated as empty and grouped with the empty ones. Texts of any length are compared by MD5 digest.
    """
    text = coalesce("text", lit("")).cast("binary")
    documents = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(text).cast("long") + 8).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(md5(text)).alias("link"),
        )
    )
    return documents.join(
        assign_shards(documents, documents, n_shards=24), "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
