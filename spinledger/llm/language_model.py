"""Train a trigram language model of any size on a full corpus, and score documents with it.

The model is stored as shards in a shared folder. Tokens are shuffled to their shard in compressed packs, and only
per-document sums are shuffled back. Training aggregates trigram counts both before and after the shuffle.
Scoring lookups need no grouping, so adaptive query execution can split a skewed shard's packs across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from spinledger.llm.arrays import mix64, runs
from spinledger.llm.ngram_trie import (
    QUANTISATION_STEPS,
    ModelHeader,
    lookup_trigrams,
    write_shard,
)
from spinledger.llm.packs import (
    BUCKET_ROWS,
    iter_pack_batches,
    pack_by_bucket,
    repartition_packs,
    spans,
    unpack_all,
)
from spinledger.llm.tables import is_in_fold, read_corpus_table
from spinledger.llm.text import GOLDEN_RATIO_64, iter_text_chunks, hash_words
from spinledger.workspace import (
    create_folder,
    drop_working_tables,
    materialize,
    qualify_path,
    create_temp_folder,
)

HELD_OUT_FOLD = 1
CHUNK_BYTES = 4 * 2**20
TOKENS_PER_LOOKUP = 2**19

# Target number of documents per bucket when aggregating partial sums.
DOCUMENTS_PER_HOME = 2048

# Fixed-point unit for base scores. Summing integers keeps results independent of task completion order.
BASE_UNIT = 2.0**-32

SCORES = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


def train_language_model(
    documents: DataFrame,
    output: str | None = None,
    *,
    bigram_prior: float = 1000.0,
    trigram_prior: float = 10.0,
    most_head_words: int = 2**23,
    tokens_per_shard: int = 750_000,
) -> str:
    """Count all n-grams in the `text` column, write the model to the new folder `output`, and return its path.

    Each text is tokenized into words, with ASCII letters lowercased, followed by one end token. Null texts are
    treated as empty. No n-grams are pruned. Words with a relative frequency of at least 1 / `most_head_words` form
    the head vocabulary that every task memory-maps, so it has at most `most_head_words` words. If `output` is
    omitted, the model is written to a temporary folder that lasts for the lifetime of the application.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = (
        create_folder(spark, output)
        if output
        else create_temp_folder(spark, "language-model")
    )
    word_counts = materialize(
        texts.mapInArrow(_count_words, "hash BIGINT, count BIGINT")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    end_token_count = when(isnull("hash"), col("count"))
    n_tokens, n_distinct, n_texts = (
        word_counts.agg(F.sum("count"), count("*"), F.max(end_token_count))
        .fillna(0)
        .first()
    )
    frequent_words = (
        word_counts.dropna()
        .filter(col("count") >= n_tokens / most_head_words)
        .toArrow()
    )
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    drop_working_tables(word_counts)

    n_shards = n_tokens // tokens_per_shard + 1
    counts = np.append(n_texts, frequent_words["count"].to_numpy())
    ModelHeader(
        frequent_words["hash"].to_numpy(),
        counts,
        n_tokens,
        n_distinct,
        n_shards,
        bigram_prior,
        trigram_prior,
    ).write(folder)

    def build_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        header = ModelHeader.open(folder)
        write_shard(
            folder,
            key[0].as_py(),
            header,
            *_merge_counts(batches, header, 2 * tokens_per_shard),
        )
        yield pa.record_batch({"shard": [key[0].as_py()]})

    # Add an empty pack per shard so that shards with no n-grams still get a file.
    empty_packs = (
        spark.range(n_shards)
        .select("id", lit(0), lit(b""))
        .toDF("bucket", "n_values", "packed")
    )
    packs = texts.mapInArrow(
        partial(_count_trigrams, folder=folder, span=spans(n_shards)[0]), BUCKET_ROWS
    )
    packs = repartition_packs(
        packs, n_shards, partial(_repack_trigrams, folder=folder, combine=True)
    ).unionByName(empty_packs)
    drop_working_tables(
        materialize(packs.groupBy("bucket").applyInArrow(build_shard, "shard BIGINT"))
    )
    return folder


def score_documents(documents: DataFrame, model: str) -> DataFrame:
    """Return one row per `doc_id` with the log10 probability of its `text` under the model stored at `model`.

    `score` uses the trigram model and `base_score` the unigram model. `n_known` is how many of the document's
    `n_tokens` were seen in training, and `train_tokens` is the training token count. All out-of-vocabulary words are
    treated as a single unseen word. Null texts are treated as empty, rows with the same id are summed, and rows with
    a null id are dropped. Texts may have any length, other columns are ignored, and empty input returns an empty
    result.
    """
    folder = qualify_path(documents.sparkSession, model)
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    header = ModelHeader.open(folder)
    n_doc_buckets = texts.count() // DOCUMENTS_PER_HOME + 1
    lookup_requests = texts.mapInArrow(
        partial(_ask, folder=folder, span=spans(header.n_shards)[0]), BUCKET_ROWS
    )
    partial_scores = (
        repartition_packs(
            lookup_requests,
            header.n_shards,
            partial(_repack_trigrams, folder=folder, combine=False),
        )
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(
                _score_trigrams,
                folder=folder,
                homes=n_doc_buckets,
                span=spans(n_doc_buckets)[0],
            ),
            BUCKET_ROWS,
        )
    )
    return (
        repartition_packs(
            partial_scores,
            n_doc_buckets,
            lambda packs, span: _partition_by_document(
                _sum_by_id(*unpack_all(packs)), n_doc_buckets, span
            ),
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_document_scores, SCORES)
        .withColumn("train_tokens", lit(header.n_tokens).cast("long"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts by hash, with the end token counted under a null hash."""
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        hashes, counts = np.unique(hash_words(chunk["text"])[0], return_counts=True)
        yield pa.record_batch({"hash": hashes, "count": counts})
        yield pa.record_batch({"hash": pa.nulls(1, pa.int64()), "count": [len(chunk)]})


def _pack_trigrams(
    header: ModelHeader, trigrams: np.ndarray, values: np.ndarray, span: int
) -> pa.Table:
    """Pack trigrams and their values by shard, storing rare words' long keys separately so the short keys compress."""
    n_head = len(header.counts)
    shards = header.shard_of(trigrams) // span
    rare_keys = ((shards[keys >= n_head], [keys[keys >= n_head]]) for keys in trigrams)
    return pack_by_bucket((shards, [values, *np.minimum(trigrams, n_head)]), *rare_keys)


def _repack_trigrams(
    held: list[bytes], span: int, folder: str, combine: bool
) -> pa.Table:
    header = ModelHeader.open(folder)
    rows = _unpack_trigrams(header, held)
    return _pack_trigrams(
        header,
        *(_sum_trigram_counts(rows[:3], rows[3]) if combine else (rows[:3], rows[3])),
        span,
    )


def _unpack_trigrams(header: ModelHeader, packs: list[bytes]) -> np.ndarray:
    """Decode packs into a 4 x n array whose rows are the trigram keys (u, v, w) and the values."""
    values, *keys = unpack_all(packs)
    for short_keys, rare_keys in zip(keys[:3], keys[3:]):
        short_keys[short_keys == len(header.counts)] = rare_keys
    return np.array([*keys[:3], values])


def _sum_trigram_counts(
    trigrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    u, v, w = trigrams
    hashes = mix64(mix64(u) + v) * GOLDEN_RATIO_64 + w
    order = np.argsort(hashes)
    starts, _ = runs(hashes[order])
    return trigrams[:, order[starts]], np.add.reduceat(counts[order], starts)


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], folder: str, span: int
) -> Iterator[pa.RecordBatch]:
    header = ModelHeader.open(folder)
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        trigrams, _ = header.trigrams(chunk["text"])
        ngram_counts = header.with_pair_totals(
            *_sum_trigram_counts(trigrams, np.ones(trigrams.shape[1], np.int64))
        )
        yield from _pack_trigrams(header, *ngram_counts, span).to_batches()


def _merge_counts(
    batches: Iterator[pa.RecordBatch], header: ModelHeader, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    buffer, min_limit = [np.zeros((4, 0), np.int64)], limit
    for packs in iter_pack_batches(batches, 4 * TOKENS_PER_LOOKUP):
        buffer.append(_unpack_trigrams(header, packs))
        if sum(rows.shape[1] for rows in buffer) > limit:
            rows = np.hstack(buffer)
            buffer = [np.vstack(_sum_trigram_counts(rows[:3], rows[3]))]
            limit = max(min_limit, 2 * buffer[0].shape[1])
    rows = np.hstack(buffer)
    return _sum_trigram_counts(rows[:3], rows[3])


def _ask(
    batches: Iterator[pa.RecordBatch], folder: str, span: int
) -> Iterator[pa.RecordBatch]:
    header = ModelHeader.open(folder)
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        trigrams, n_tokens = header.trigrams(chunk["text"])
        yield from _pack_trigrams(
            header, trigrams, np.repeat(chunk["doc_id"].to_numpy(), n_tokens), span
        ).to_batches()


def _score_trigrams(
    batches: Iterator[pa.RecordBatch], folder: str, homes: int, span: int
) -> Iterator[pa.RecordBatch]:
    header = ModelHeader.open(folder)
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*runs(batch["bucket"].to_numpy()))
    )
    for shard, shard_batches in groupby(
        slices, key=lambda batch_slice: batch_slice["bucket"][0].as_py()
    ):
        for packs in iter_pack_batches(shard_batches, 4 * TOKENS_PER_LOOKUP):
            rows = _unpack_trigrams(header, packs)
            counts, quantised_scores = lookup_trigrams(folder, shard, header, rows[:3])
            base_scores = np.rint(
                -np.log10(header.probability(counts)) / BASE_UNIT
            ).astype(np.int64)
            sums = _sum_by_id(
                rows[3],
                np.ones_like(counts),
                counts == 0,
                base_scores,
                -quantised_scores,
            )
            yield from _partition_by_document(sums, homes, span).to_batches()


def _partition_by_document(sums: np.ndarray, homes: int, span: int) -> pa.Table:
    return pack_by_bucket((mix64(sums[0]) % homes // span, sums))


def _sum_by_id(ids: np.ndarray, *values: np.ndarray) -> np.ndarray:
    order = np.argsort(ids, kind="stable")
    starts, _ = runs(ids[order])
    return np.array(
        [
            ids[order[starts]],
            *(
                np.add.reduceat(value[order], starts, dtype=np.int64)
                for value in values
            ),
        ]
    )


def _aggregate_document_scores(rows: pa.Table) -> pa.Table:
    ids, n_tokens, n_unknown, base_scores, quantised_scores = _sum_by_id(
        *unpack_all(rows["packed"].to_pylist())
    )
    scores = {
        "base_score": -base_scores * BASE_UNIT,
        "score": -quantised_scores / QUANTISATION_STEPS,
    }
    return pa.table(
        {"doc_id": ids, "n_tokens": n_tokens, "n_known": n_tokens - n_unknown, **scores}
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus, with a held-out flag.

    Total log probability mostly reflects text length, so compare documents by `perplexity` or by `context_gain`, the
    mean per-token improvement of the trigram model over the unigram model.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(HELD_OUT_FOLD)
    scores = score_documents(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    score = col("score")
    n_tokens = col("n_tokens")
    per_token_metrics = {
        "perplexity": F.pow(10.0, -score / n_tokens),
        "context_gain": (score - col("base_score")) / n_tokens,
    }
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *count_columns, "base_score", "score"
    ).withColumns(per_token_metrics)
