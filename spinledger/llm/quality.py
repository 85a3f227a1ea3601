"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

The features capture style rather than topic, so a single model works for all languages:
byte bigrams, character-class trigrams, and repetition rates of words and word bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from spinledger.llm.arrays import mix64, lengths_to_offsets, runs
from spinledger.llm.tables import is_in_fold, read_corpus_table, exclude_documents
from spinledger.llm.text import (
    hash_shingles,
    get_text_buffers,
    iter_text_chunks,
    hash_words,
)
from spinledger.workspace import materialize

HELD_OUT_FOLD = 0
MIN_QUALITY_SCORE = 0.3

# Byte classes: lowercase, uppercase, digits, spaces, line breaks, punctuation and non-ASCII.
# Any other byte falls into an implicit symbol class.
BYTE_CLASSES = (
    bytes(range(0x61, 0x7B)),
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:?'\"-",
    bytes(range(0x80, 0x100)),
)
BYTE_PAIR_TERMS = 512
CLASS_TERMS = 8**3
REPEAT_TERMS = 16
N_TERMS = BYTE_PAIR_TERMS + CLASS_TERMS + 2 * REPEAT_TERMS

# Votes are weighted by cosine similarity to this power, so a few close examples of a rare type outweigh distant ones.
SIMILARITY_SHARPNESS = 16

# Number of texts whose term weights and similarities to all examples are held in memory at once.
BLOCK_SIZE = 256


@dataclass(frozen=True)
class QualityModel:
    """Labelled examples as unit vectors, plus the matrix that projects term weights into the latent space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, term_weights: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours, including ties at the cutoff."""
        similarities = _normalise_rows(term_weights @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - n_neighbours, 0)
        cutoff = (
            np.partition(similarities, kth, axis=1)[:, kth, None]
            if len(self.labels)
            else 0
        )
        text_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(cutoff, 0) - 1e-12
        )
        weights = (
            np.maximum(similarities[text_idx, neighbour_idx], 0) ** SIMILARITY_SHARPNESS
        )
        positive, total = (
            np.bincount(text_idx, w, len(term_weights))
            for w in (weights * self.labels[neighbour_idx], weights)
        )
        prior = self.labels.mean() if len(self.labels) else 0.5
        return np.divide(
            positive, total, out=np.full(len(term_weights), prior), where=total > 0
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    n_components: int = 48,
) -> QualityModel:
    """Fit a model on up to `max_examples` documents with a `quality` in `labels`, sampled by `doc_id` hash.

    The limit bounds the data collected to the driver and later broadcast. Null labels are ignored, and
    multiple labels for the same document are averaged.
    """
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            serialised = [
                row.tobytes()
                for row in compute_term_weights(block["text"]).astype(np.float32)
            ]
            yield block.drop_columns("text").append_column(
                "terms", pa.array(serialised, pa.binary())
            )

    examples = (
        documents.select(col("doc_id").cast("long"), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(extract_features, "doc_id BIGINT, label DOUBLE, terms BINARY")
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_weights = np.frombuffer(
        b"".join(examples["terms"].to_pylist()), np.float32
    ).reshape(-1, N_TERMS)
    idf = (
        np.log(
            (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
        ).astype(np.float32)
        + 1
    )
    tfidf = _normalise_rows(term_weights * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = idf[:, None] * eigenvectors[:, -n_components:]
    return QualityModel(
        projection,
        _normalise_rows(term_weights @ projection),
        examples["label"].to_numpy(),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, n_neighbours: int = 15
) -> DataFrame:
    """Return (`doc_id`, `score`) for every row. Scores range from 0 to 1 and depend only on the full `text`.

    A text with no similar example, such as a null or empty one, gets the mean training label, or 0.5 if the
    model has no examples. Texts may be any length, duplicate rows and null ids are scored too, other columns
    are ignored, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(**broadcast_model.value)
        for block in _blocks(batches):
            scores = local_model.vote(compute_term_weights(block["text"]), n_neighbours)
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE"
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Drop all rows for any `doc_id` with a text scoring below `min_score`. Rows with a null id are kept."""
    return exclude_documents(
        documents,
        materialize(score_quality(documents, model).filter(col("score") < min_score)),
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of term frequencies per text, normalised per feature group and square-rooted so no term dominates."""
    data, offsets = get_text_buffers(texts)
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint16)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[data]
    class_trigrams = classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
    bigram_to_term = (mix64(np.arange(2**16)) % BYTE_PAIR_TERMS).astype(np.uint16)
    byte_bigrams = bigram_to_term[data[:-1].astype(np.uint16) << 8 | data[1:]]
    word_hashes, n_words = hash_words(texts)
    shingle_hashes, n_shingles = hash_shingles(word_hashes, n_words, 2)

    def count_terms(term_ids: np.ndarray, ngram_size: int, n_bins: int) -> np.ndarray:
        ids_per_text = (
            term_ids[start : max(end - ngram_size + 1, start)]
            for start, end in zip(offsets, offsets[1:])
        )
        return np.array([np.bincount(ids, minlength=n_bins) for ids in ids_per_text])

    feature_groups = (
        count_terms(byte_bigrams, 2, BYTE_PAIR_TERMS),
        count_terms(class_trigrams, 3, CLASS_TERMS),
        _compute_repetition_features(word_hashes, n_words),
        _compute_repetition_features(shingle_hashes, n_shingles),
    )
    return np.hstack(
        [
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
            for counts in feature_groups
        ]
    )


def _compute_repetition_features(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a histogram of each text's tokens by log2 inverse frequency. The last bin counts tokens that occur once."""
    offsets = lengths_to_offsets(counts)
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes[start:end].sort()
    text_idx = np.repeat(np.arange(len(counts)), counts)
    run_starts, run_lengths = runs(sorted_hashes, text_idx)
    log_inverse_freq = np.log2(counts[text_idx[run_starts]] / run_lengths).astype(
        np.int64
    )
    bins = np.where(
        run_lengths == 1,
        REPEAT_TERMS - 1,
        np.minimum(log_inverse_freq, REPEAT_TERMS - 2),
    )
    flat_idx = text_idx[run_starts] * REPEAT_TERMS + bins
    return np.bincount(flat_idx, run_lengths, len(counts) * REPEAT_TERMS).reshape(
        -1, REPEAT_TERMS
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield from (
            chunk.slice(start, BLOCK_SIZE) for start in range(0, len(chunk), BLOCK_SIZE)
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def fit_on_training_folds(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Fit a model on the labels in `data_dir`, holding out one fifth of them for evaluation."""
    return fit_quality_model(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(~is_in_fold(HELD_OUT_FOLD)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and whether it is in the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(
        documents, fit_on_training_folds(spark, documents, data_dir)
    ).select(
        "doc_id",
        is_in_fold(HELD_OUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
