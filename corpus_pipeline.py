"""Pipeline that converts raw documents into packed training sequences: filter, clean, deduplicate, pack.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the data
directory for any other tables. All stages except the last preserve the columns of `docs`, including extra ones.
Empty input produces empty output, and rows with a null `doc_id` are never dropped as low quality or as near
duplicates. Texts are evaluated in full, without truncation. Duplicate rows are kept or dropped together in the
first three stages, and are packed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, struct

from spinledger.llm.jaccard_join import drop_near_duplicates
from spinledger.llm.line_dedup import drop_common_lines
from spinledger.llm.packing import pack_documents
from spinledger.llm.quality import drop_low_quality, fit_on_training_folds
from spinledger.llm.tables import read_corpus_table
from spinledger.llm.text import WHITESPACE
from spinledger.llm.vocabulary import Vocabulary
from spinledger.workspace import replace_working_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are low quality. Null and empty texts get the mean label."""
    return drop_low_quality(docs, fit_on_training_folds(spark, docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop any document left blank as a result."""
    input_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    became_blank = (col("n_dropped") > 0) & (btrim("text", lit(WHITESPACE)) == "")
    cleaned_df = (
        drop_common_lines(input_df).filter(~became_blank).select("text", "others.*")
    )
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.select(*docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and an end token into sequences, returning one row per document chunk."""
    return pack_documents(docs, Vocabulary.read())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_working_table(docs, stage(spark, docs, sf_dir))
    return docs
