from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinledger.llm.quality import (
    SIMILARITY_SHARPNESS,
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    quality_scores,
    score_quality,
    compute_term_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_table,
    read_document_texts,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic clean and low-quality documents, with labels that include nulls, duplicates and an unmatched ID."""
    rng = random.Random(2)
    texts = [" ".join(generate_words(rng, 80)) for _ in range(60)]
    texts += [
        " ".join(f"{word.upper()}!!" for word in generate_words(rng, 80))
        for _ in range(20)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return create_documents_df(spark, texts), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(medium_dir, "labels").to_pylist()
    }
    scores = quality_scores(spark, medium_dir).collect()
    assert len(scores) == len(read_table(medium_dir, "documents"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_match_brute_force_knn_on_dirty_data(spark, dirty_dir):
    texts = read_document_texts(dirty_dir)
    label_rows = read_table(dirty_dir, "labels").to_pylist()
    labels = {
        row["doc_id"]: row["quality"]
        for row in label_rows
        if row["quality"] is not None and row["doc_id"] in texts
    }
    labels = {
        doc_id: label for doc_id, label in labels.items() if not is_held_out(doc_id)
    }
    term_weights = dict(
        zip(texts, compute_term_weights(pa.array(texts.values(), pa.string())))
    )
    train_matrix = np.array([term_weights[doc_id] for doc_id in labels])
    idf = np.log((1 + len(train_matrix)) / (1 + (train_matrix > 0).sum(axis=0))) + 1

    def l2_normalize(vector: np.ndarray) -> np.ndarray:
        return vector / (np.linalg.norm(vector) or 1)

    components = np.linalg.svd(
        [l2_normalize(row * idf) for row in train_matrix], full_matrices=False
    )[2][:48]
    embeddings = {
        doc_id: l2_normalize(components @ (row * idf))
        for doc_id, row in term_weights.items()
    }

    def compute_expected_score(doc_id: int) -> float:
        votes = sorted(
            (
                (embeddings[doc_id] @ embeddings[train_id], label)
                for train_id, label in labels.items()
            ),
            reverse=True,
        )
        votes = [
            (cosine**SIMILARITY_SHARPNESS, label)
            for cosine, label in votes
            if cosine > max(votes[14][0] - 1e-9, 0)
        ]
        weights, neighbor_labels = zip(
            *votes or [(1, label) for label in labels.values()]
        )
        return np.average(neighbor_labels, weights=weights)

    scores = dict(quality_scores(spark, dirty_dir).select("doc_id", "score").collect())
    assert scores == pytest.approx(
        {doc_id: compute_expected_score(doc_id) for doc_id in texts}, abs=1e-3
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, tmp_path
):
    documents = read_table(small_dir, "documents")
    labels = read_table(small_dir, "labels")
    flipped_labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(documents.select(["doc_id", "text"]), tmp_path / "documents.parquet")
    assert flipped_labels != labels.to_pylist()
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        quality_scores(spark, small_dir).collect()
    )


def test_votes_are_weighted_by_similarity_and_include_ties():
    embeddings = np.array([[1, 0], [0.8, 0.6], [0.8, -0.6], [0, 1]])
    model = QualityModel(np.eye(2), embeddings, np.array([1.0, 0.0, 0.0, 1.0]))
    assert model.vote(np.array([[2.0, 0], [0, 0], [-1, 0]]), 2) == pytest.approx(
        [1 / (1 + 2 * 0.8**16), 0.5, 0.5]
    )


def test_caps_training_sample_and_filters_on_full_text(spark, examples):
    model = fit_quality_model(*examples, max_examples=50)
    assert len(model.labels) == 50
    good_text = " ".join(generate_words(random.Random(9), 80))
    bad_text = "W12!! W3!! W400!! " * 9000
    rows = [
        (1, good_text, 0.0),
        (1, good_text, 0.0),
        (2, f"{good_text} {bad_text}", 1.0),
        (None, bad_text, 1.0),
    ]
    filtered_df = drop_low_quality(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING, score DOUBLE"), model
    )
    assert sorted((row.doc_id or 0, row.score) for row in filtered_df.collect()) == [
        (0, 1.0),
        (1, 0.0),
        (1, 0.0),
    ]


def test_scores_edge_case_texts(spark, examples):
    model = fit_quality_model(*examples)
    scores = dict(
        score_quality(create_documents_df(spark, EDGE_CASE_TEXTS), model).collect()
    )
    assert scores[0] == scores[1] == 0.75
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_scores_default_to_one_half_without_labels(spark, examples):
    model = fit_quality_model(examples[0], spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in score_quality(examples[0], model).collect()} == {0.5}
