from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from spinledger.llm.tables import read_corpus_table
from spinledger.workspace import materialize
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import apply_random_edits, generate_words

FOOTER = "all rights kept by nobody"


def write_synthetic_corpus(folder) -> dict[int, str | None]:
    """Write synthetic documents and labels tables and return the texts by document ID.

    In order, the corpus contains clean prose, low-quality uppercase texts, exact duplicates,
    a near duplicate, a footer-only text, and null and empty texts.
    """
    rng = random.Random(8)
    clean_docs = [generate_words(rng, 200) for _ in range(60)]
    texts = [
        " ".join(words) + f"\n{FOOTER}" * (i % 2) for i, words in enumerate(clean_docs)
    ]
    texts += [
        " ".join(f"{word.upper()}!!" for word in generate_words(rng, 100))
        for _ in range(20)
    ]
    texts += [
        texts[0],
        " ".join(clean_docs[1]),
        " ".join(apply_random_edits(rng, clean_docs[2], 2)),
        FOOTER,
        None,
        "",
    ]
    ids = list(range(len(texts)))
    columns = {
        "lang": pa.nulls(len(ids), pa.string()),
        "source": ["made up"] * len(ids),
        "n_chars": [0] * len(ids),
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **columns}),
        folder / "documents.parquet",
    )
    quality = pa.array([int(i < 60) for i in range(80)], pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids[:80], "quality": quality}), folder / "labels.parquet"
    )
    return dict(enumerate(texts))


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path, encoding):
    texts = write_synthetic_corpus(tmp_path)
    documents_df = read_corpus_table(spark, str(tmp_path), "documents").selectExpr(
        "*", "7 AS n_dropped", "8 AS score"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, str(tmp_path))
        )
        assert documents_df.dtypes == input_df.dtypes
        stage_outputs.append({row.doc_id: row for row in documents_df.collect()})

    assert texts.keys() - stage_outputs[0].keys() - {83} == set(range(60, 80))
    assert stage_outputs[1].keys() == stage_outputs[0].keys() - {83}
    assert stage_outputs[2].keys() == {*range(60), 84, 85}
    for doc_id, row in stage_outputs[2].items():
        text = texts[doc_id] and texts[doc_id].removesuffix(f"\n{FOOTER}")
        assert (row.text, row.n_chars, row.n_dropped, row.score) == (
            text,
            text if text is None else len(text),
            7,
            8,
        )

    placements = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.n_tokens) for row in placements) == [
        (doc_id, len(encoding.encode_ordinary(row.text or "")) + 1)
        for doc_id, row in sorted(stage_outputs[2].items())
    ]


def test_packs_all_tokens_with_duplicate_rows_null_ids_and_long_text(
    spark, tmp_path, encoding
):
    write_synthetic_corpus(tmp_path)
    long_text, text_a, text_b = (
        " ".join(generate_words(random.Random(seed), n))
        for seed, n in ((1, 200_000), (2, 200), (3, 200))
    )
    extra_rows = [
        (100, long_text),
        (101, text_a),
        (101, text_a),
        (None, text_a),
        (None, text_b),
    ]
    documents_df = read_corpus_table(spark, str(tmp_path), "documents")
    documents_df = documents_df.unionByName(
        spark.createDataFrame(extra_rows, "doc_id BIGINT, text STRING"),
        allowMissingColumns=True,
    )
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)))
    totals_df = (
        documents_df.filter("doc_id IS NULL OR doc_id >= 100")
        .groupBy("doc_id", "text_hash")
        .sum("n_tokens")
    )
    expected = [
        (doc_id, len(encoding.encode_ordinary(text)) + 1)
        for doc_id, text in set(extra_rows)
    ]
    assert to_sorted_tuples(totals_df.drop("text_hash")) == to_sorted_tuples(expected)


def test_all_stages_handle_empty_input(spark, small_dir):
    documents_df = read_corpus_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, small_dir))
    assert documents_df.isEmpty()
