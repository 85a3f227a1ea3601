"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Build the posting lists of all shingles in hash buckets. Each list sends its length and its leader (the minimum
   document id) back to its documents.
2. Prune documents with too many unshared shingles to reach the threshold, and collapse identical sets. The rest can
   match only if they share one of their rarest shingles (prefix filtering), so each document is assigned to the
   cells keyed by the leaders of those shingles.
3. Split each cell into blocks of bounded size and search each block with DivideSkip.
4. Replicate the cell's anchor document to every block. Documents connected to the anchor need not be compared with
   each other, so a cluster of duplicates has linear cost. Only unmatched documents, which are not connected to the
   anchor (the `stray` column), are compared against the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    md5,
    pmod,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from spinledger.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    runs,
    iter_sorted_groups,
)
from spinledger.llm.divide_skip import InvertedIndex
from spinledger.llm.packs import (
    BUCKET_ROWS,
    pack_by_bucket,
    repartition_packs,
    spans,
    unpack_all,
)
from spinledger.llm.tables import (
    group_by_bucket,
    index_range,
    read_corpus_table,
    exclude_documents,
)
from spinledger.llm.text import hash_shingles, iter_text_chunks, hash_words
from spinledger.operators.graphs import connected_components
from spinledger.operators.joins import join_on
from spinledger.workspace import drop_working_tables, materialize

POSTINGS_PER_BUCKET = 2**20
BUCKETS_PER_HOME = 2
SHINGLES_PER_BLOCK = 2**19

# A shingle in this many documents of one chunk may have a posting list too long for one task. The most frequent of
# these are broadcast with their counts, and their postings are salted across all buckets to avoid skew.
CROWD = 4
MOST_CROWDED_SHINGLES = 2**18

# Any other shingles with posting lists longer than this are also salted. They are flagged in a bitmap of
# BITMAP_WORDS 64-bit words.
LONGEST_LIST = 2**20
BITMAP_WORDS = 2**21

LINKS = "doc_id BIGINT, linked_to BIGINT, cell BIGINT, stray BOOLEAN"


class FrequentShingles(NamedTuple):
    """The most frequent `shingles`, sorted, with their posting list `lengths` and `leaders`, plus a sparse bitmap.

    A shingle flagged in the bitmap is treated as shared and gets its own cell, so a false positive adds work but
    never loses a link.
    """

    shingles: np.ndarray
    lengths: np.ndarray
    leaders: np.ndarray
    words: np.ndarray
    bits: np.ndarray

    def marked(self, shingles: np.ndarray) -> np.ndarray:
        hits, positions = _find_in_sorted(
            self.words, (shingles >> 6) & (BITMAP_WORDS - 1)
        )
        return hits[(self.bits[positions] >> (shingles[hits] & 63)) & 1 == 1]


def find_jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 1024
) -> DataFrame:
    """Return (`doc_id`, `n_shingles`, `component_id`), labelling each connected component with its minimum id.

    A document's shingle set holds its distinct `width`-word n-grams, or the whole word sequence if it is shorter.
    Two documents are linked if their Jaccard similarity is at least `threshold`. Shingles are compared by 64-bit
    hash. `block_size` bounds the number of documents a task searches at once and does not affect the result.

    A text that is null or has no words has an empty set and is never linked. Rows with the same `doc_id` are treated
    as one document with the union of their sets, and rows with a null id are dropped. Texts may have any length,
    other columns are ignored, and empty input returns an empty result.
    """
    if not (width >= 1 and 0 < threshold <= 1):
        raise ValueError(
            "The width must be at least 1, and the threshold above 0 and at most 1."
        )
    share = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )

    shingle_sets = _build_shingle_sets(texts, width, share)
    components = connected_components(
        _find_similarity_edges(shingle_sets, share, block_size)
    )
    return (
        texts.select("doc_id")
        .distinct()
        .join(shingle_sets.select("doc_id", "size"), "doc_id", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `documents`, keeping the minimum `doc_id` of each component from `find_jaccard_components`."""
    components = find_jaccard_components(documents, width, threshold)
    return exclude_documents(
        documents, materialize(components.filter(col("doc_id") != col("component_id")))
    )


def _build_shingle_sets(texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Return each document's set `size` and `shared` count, plus its shared `tokens` and `cells` unless pruned."""
    sc = texts.sparkSession.sparkContext
    shingle_counts = materialize(
        texts.mapInArrow(
            partial(_count_frequent_shingles, width=width),
            "shingle BIGINT, count BIGINT, leader BIGINT",
        )
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"), F.min("leader").alias("leader"))
    )
    n_postings = (
        shingle_counts.filter(col("shingle").isNull()).agg(F.sum("count")).first()[0]
        or 0
    )
    buckets = max(n_postings // POSTINGS_PER_BUCKET + 1, sc.defaultParallelism)
    n_doc_buckets = buckets // BUCKETS_PER_HOME + 1
    frequent_broadcast = sc.broadcast(
        _build_frequent_shingle_columns(shingle_counts.dropna())
    )

    pack_postings = partial(_partition_postings, buckets, frequent_broadcast)
    posting_span = spans(buckets)[0]
    doc_span = spans(n_doc_buckets)[0]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, ids in _iter_postings(batches, width):
            yield from pack_postings([ids, shingles], posting_span).to_batches()

    def summarize_bucket(key, rows):
        return _partition_by_document(
            n_doc_buckets,
            _summarize_posting_lists(key[0].as_py(), rows, buckets, frequent_broadcast),
            doc_span,
        )

    postings = repartition_packs(
        texts.mapInArrow(emit_postings, BUCKET_ROWS),
        buckets,
        lambda packs, span: pack_postings(unpack_all(packs), span),
    )
    summaries = group_by_bucket(postings, buckets).applyInArrow(
        summarize_bucket, BUCKET_ROWS
    )
    summaries = repartition_packs(
        summaries,
        n_doc_buckets,
        lambda packs, span: _partition_by_document(
            n_doc_buckets, unpack_all(packs), span
        ),
    )
    shingle_sets = materialize(
        group_by_bucket(summaries, n_doc_buckets).applyInArrow(
            lambda rows: _assemble_sets(rows, share, buckets),
            "doc_id BIGINT, size BIGINT, shared BIGINT, tokens BINARY, cells ARRAY<BIGINT>",
        )
    )
    drop_working_tables(shingle_counts)
    frequent_broadcast.destroy()
    return shingle_sets


def _build_frequent_shingle_columns(shingle_counts: DataFrame) -> list[np.ndarray]:
    """Collect the fields of `FrequentShingles`. Both the top shingles and the bitmap are bounded in size."""
    top_shingles = (
        shingle_counts.orderBy(desc("count"), "shingle")
        .limit(MOST_CROWDED_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    overflow_shingles = shingle_counts.filter(
        col("count").between(LONGEST_LIST + 1, pc.min(top_shingles["count"]).as_py())
    )
    word = shiftright("shingle", 6).bitwiseAND(BITMAP_WORDS - 1).alias("word")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), col("shingle").bitwiseAND(63).cast("int")
    )
    bitmap = overflow_shingles.groupBy(word).agg(bit_or(bit)).toArrow().sort_by("word")
    return [column.to_numpy() for column in (*top_shingles.columns, *bitmap.columns)]


def _iter_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (shingle, doc_id) postings, deduplicated within each input row."""
    for chunk in iter_text_chunks(batches):
        shingles, counts = hash_shingles(*hash_words(chunk["text"]), width)
        offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        is_distinct = changes(shingles, ids)
        yield shingles[is_distinct], ids[is_distinct]


def _count_frequent_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts of each chunk's frequent shingles, plus its total posting count under a null shingle."""
    for shingles, ids in _iter_postings(batches, width):
        order = np.argsort(shingles)
        starts, counts = runs(shingles[order])
        leaders = np.minimum.reduceat(ids[order], starts)
        is_frequent = counts >= CROWD
        yield pa.record_batch(
            {
                "shingle": pa.array(
                    [None, *shingles[order[starts[is_frequent]]].tolist()], pa.int64()
                ),
                "count": np.append(len(ids), counts[is_frequent]),
                "leader": np.append(0, leaders[is_frequent]),
            }
        )


def _find_in_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_keys`, and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, values)
    hits = np.flatnonzero(
        (positions < len(sorted_keys))
        & (np.append(sorted_keys, 0)[positions] == values)
    )
    return hits, positions[hits]


def _partition_postings(
    buckets: int, crowded: Broadcast, postings: Sequence[np.ndarray], span: int
) -> pa.Table:
    (ids, shingles), frequent = postings, FrequentShingles(*crowded.value)
    partition_keys = shingles.copy()
    salted = np.append(
        _find_in_sorted(frequent.shingles, shingles)[0], frequent.marked(shingles)
    )
    partition_keys[salted] = shingles[salted] + mix64(ids[salted])
    return pack_by_bucket((partition_keys % buckets // span, postings))


def _summarize_posting_lists(
    bucket: int, rows: pa.Table, buckets: int, crowded: Broadcast
) -> list[np.ndarray]:
    """Return each document's count of unshared shingles in this bucket, and one record per shared shingle.

    Records are encoded compactly: a posting list is identified by its source bucket and its number within that
    bucket, its length is stored as a bit length, and its leader as a delta from the document id.
    """
    ids, shingles = unpack_all(rows["packed"].to_pylist())
    order = np.argsort(ids)
    order = order[np.argsort(shingles[order], kind="stable")]
    order = order[changes(shingles[order], ids[order])]
    shingles, ids = shingles[order], ids[order]

    starts, posting_counts = runs(shingles)
    lengths = posting_counts.copy()
    leaders = ids[starts]
    source_buckets = np.full(len(starts), bucket)
    list_numbers = np.cumsum(lengths > 1)
    frequent = FrequentShingles(*crowded.value)
    flagged = frequent.marked(shingles[starts])
    source_buckets[flagged], lengths[flagged] = buckets, LONGEST_LIST
    list_numbers[flagged] = leaders[flagged] = shingles[starts[flagged]]
    hits, positions = _find_in_sorted(frequent.shingles, shingles[starts])
    source_buckets[hits], list_numbers[hits] = buckets, positions
    lengths[hits], leaders[hits] = (
        frequent.lengths[positions],
        frequent.leaders[positions],
    )

    is_shared = lengths > 1
    unshared_doc_ids, n_unshared = np.unique(
        ids[starts[~is_shared]], return_counts=True
    )
    shared_doc_ids = ids[np.repeat(is_shared, posting_counts)]
    list_indices = np.repeat(np.flatnonzero(is_shared), posting_counts[is_shared])
    length_bits = np.frexp(lengths[list_indices] - 1)[1]
    records = np.array(
        [
            shared_doc_ids,
            source_buckets[list_indices],
            list_numbers[list_indices],
            length_bits,
            shared_doc_ids - leaders[list_indices],
        ]
    )
    return [
        unshared_doc_ids,
        n_unshared,
        *records[:, np.argsort(shared_doc_ids, kind="stable")],
    ]


def _partition_by_document(
    homes: int, columns: Sequence[np.ndarray], span: int
) -> pa.Table:
    """Hash-partition the unshared counts and shared records into `homes` buckets by their first column, the doc id."""
    return pack_by_bucket(
        *(
            (mix64(records[0]) % homes // span, records)
            for records in (columns[:2], columns[2:])
        )
    )


def _assemble_sets(rows: pa.Table, share: Fraction, buckets: int) -> pa.Table:
    (
        unshared_doc_ids,
        n_unshared,
        shared_doc_ids,
        source_buckets,
        list_numbers,
        length_bits,
        leader_deltas,
    ) = unpack_all(rows["packed"].to_pylist())
    ids = np.union1d(unshared_doc_ids, shared_doc_ids)
    tokens = list_numbers * (buckets + 1) + source_buckets
    order = np.argsort(shared_doc_ids)
    offsets = np.append(np.searchsorted(shared_doc_ids[order], ids), len(order))
    n_shared = np.diff(offsets)
    sizes = n_shared + np.bincount(
        np.searchsorted(ids, unshared_doc_ids), n_unshared, len(ids)
    ).astype(np.int64)
    # Prefix filter: the rarest shingle in common with any match is among this many of the rarest shared shingles.
    prefix_lengths = n_shared - _ceil_fraction(sizes, share) + 1

    candidates = np.flatnonzero(prefix_lengths > 0)
    token_sets = [tokens[:0]]
    cells = [None] * len(ids)
    for doc_index in candidates:
        record_indices = order[offsets[doc_index] : offsets[doc_index + 1]]
        prefix = record_indices[
            np.lexsort((tokens[record_indices], length_bits[record_indices]))[
                : prefix_lengths[doc_index]
            ]
        ]
        token_sets.append(np.sort(tokens[record_indices]))
        cells[doc_index] = np.unique(ids[doc_index] - leader_deltas[prefix])
    packs = pack_by_bucket(
        (np.repeat(candidates, n_shared[candidates]), [np.concatenate(token_sets)])
    )["packed"]
    packs = packs.take(
        pa.array(np.cumsum(prefix_lengths > 0) - 1, mask=prefix_lengths <= 0)
    )
    columns = {"tokens": packs, "cells": pa.array(cells, pa.list_(pa.int64()))}
    return pa.table({"doc_id": ids, "size": sizes, "shared": n_shared, **columns})


def _ceil_fraction(values: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-values * share.numerator // share.denominator)


def _find_similarity_edges(
    shingle_sets: DataFrame, share: Fraction, block_size: int
) -> DataFrame:
    """Return enough (`source`, `target`) edges to preserve the connected components of the similarity graph."""
    duplicate_edges = _copies(shingle_sets)
    distinct_sets = shingle_sets.join(
        duplicate_edges.select(col("source").alias("doc_id")), "doc_id", "left_anti"
    )
    cell_assignments = distinct_sets.select(
        "doc_id", "size", "shared", explode("cells").alias("cell")
    )
    n_blocks = ceil(
        greatest(count("*") / block_size, F.sum("shared") / SHINGLES_PER_BLOCK)
    )
    cells = materialize(
        cell_assignments.groupBy("cell")
        .agg(
            count("*").alias("members"),
            n_blocks.alias("blocks"),
            F.min("size").alias("least_size"),
            F.min(struct(col("size") - col("shared"), "doc_id"))["doc_id"].alias(
                "anchor"
            ),
        )
        .filter(col("members") > 1)
    )
    is_anchor = col("doc_id") == col("anchor")
    min_union_size = col("size") + greatest(col("least_size") - col("shared"), lit(0))
    members = materialize(
        cell_assignments.join(cells, "cell")
        .filter(
            is_anchor
            | (col("shared") * share.denominator >= min_union_size * share.numerator)
        )
        .select("cell", "doc_id", "blocks", is_anchor.alias("is_anchor"))
        .withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
    )

    def search(block_assignments: DataFrame) -> DataFrame:
        return materialize(
            block_assignments.select(
                "cell", "block", "visit", "doc_id", "settled", "searches"
            )
            .join(
                shingle_sets.filter(col("tokens").isNotNull()).select(
                    "doc_id", "size", "shared", "tokens"
                ),
                "doc_id",
            )
            .repartition("cell", "block", "visit")
            .sortWithinPartitions("cell", "block", "visit", desc("settled"), "doc_id")
            .mapInArrow(partial(_search_blocks, share=share), LINKS)
        )

    assigned_blocks = when(col("is_anchor"), index_range("blocks")).otherwise(
        array("block")
    )
    intra_block_links = search(
        members.withColumn("block", explode(assigned_blocks)).withColumns(
            {"visit": lit(0), "settled": col("is_anchor"), "searches": lit(True)}
        )
    )
    multi_block_members = members.filter((col("blocks") > 1) & ~col("is_anchor"))
    multi_block_members = materialize(
        multi_block_members.join(
            intra_block_links.select("cell", "doc_id", "stray"), ["cell", "doc_id"]
        )
    )
    links = intra_block_links
    if not multi_block_members.filter("stray").isEmpty():
        links = links.unionByName(search(_build_unmatched_tiles(multi_block_members)))
    drop_working_tables(cells, members, multi_block_members)
    edges = links.select(
        col("doc_id").alias("source"), col("linked_to").alias("target")
    )
    return edges.filter(col("source") != col("target")).unionByName(duplicate_edges)


def _copies(shingle_sets: DataFrame) -> DataFrame:
    """Materialize an edge from each exact duplicate to the minimum document id with the same shingle set."""
    fully_shared = shingle_sets.filter(col("shared") == col("size"))
    digests = fully_shared.select(
        col("doc_id").alias("source"), unhex(md5("tokens")).alias("digest")
    )
    edges = join_on(
        digests,
        digests.groupBy("digest").agg(F.min("source").alias("target")),
        ["digest"],
    )
    return materialize(
        edges.filter(col("source") != col("target")).select("source", "target")
    )


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a cell with each block-sized batch of the cell's unmatched documents."""
    n_batches = ceil(count_if("stray") * F.max("blocks") / count("*"))
    members = join_on(
        members,
        members.groupBy("cell").agg(n_batches.alias("batches")).filter("batches > 0"),
        ["cell"],
    )
    index_side = members.withColumn("visit", explode(index_range("batches")))
    query_side = (
        members.filter("stray")
        .withColumn("visit", pmod(xxhash64("doc_id", "cell"), "batches"))
        .withColumn("block", explode(array_remove(index_range("blocks"), col("block"))))
    )
    return (
        index_side.withColumn("searches", lit(False))
        .unionByName(query_side.withColumn("searches", lit(True)))
        .withColumn("settled", ~col("stray"))
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], share: Fraction
) -> Iterator[pa.RecordBatch]:
    edge_arrays = []
    for block in iter_sorted_groups(batches, ["cell", "block", "visit"]):
        ids = block["doc_id"].to_numpy()
        settled = block["settled"].to_numpy(zero_copy_only=False)
        labels = _label_block_components(block, settled, share)
        is_unmatched = ~(settled[0] & (labels == labels[0]))
        edge_arrays.append(
            np.array([ids, ids[labels], block["cell"].to_numpy(), is_unmatched])[
                :, ~settled | (labels != 0)
            ]
        )
        if len(edge_arrays) == 1024:
            yield _to_edge_batch(edge_arrays)
            edge_arrays = []
    if edge_arrays:
        yield _to_edge_batch(edge_arrays)


def _to_edge_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    ids, linked_to, cells, is_unmatched = np.hstack(edge_arrays)
    return pa.record_batch(
        {
            "doc_id": ids,
            "linked_to": linked_to,
            "cell": cells,
            "stray": is_unmatched.astype(bool),
        }
    )


def _label_block_components(
    block: pa.RecordBatch, settled: np.ndarray, share: Fraction
) -> np.ndarray:
    """Label each row of a block with the first row of its connected component.

    The `settled` rows must come first and are already known to be connected.
    """
    (tokens,) = unpack_all(block["tokens"].to_pylist())
    index = InvertedIndex(np.split(tokens, np.cumsum(block["shared"])[:-1]))
    sizes = block["size"].to_numpy()
    is_query = block["searches"].to_numpy(zero_copy_only=False)
    labels = np.where(settled, 0, np.arange(len(block)))
    # If every row is a query, compare each pair once. Otherwise skip query-query pairs, which are already covered.
    needs_comparison = np.ones(len(block), bool) if is_query.all() else ~is_query
    for query in np.flatnonzero(is_query):
        needs_comparison[query] = False
        min_overlap = _ceil_fraction(sizes + sizes[query], share / (1 + share))
        eligible = (
            needs_comparison
            & (labels != labels[query])
            & (np.minimum(index.shared, index.shared[query]) >= min_overlap)
        )
        if eligible.any():
            labels_to_merge = np.append(
                labels[index.search(query, eligible, min_overlap)], labels[query]
            )
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct four-word shingle count and its component at Jaccard similarity >= 0.85."""
    return find_jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
