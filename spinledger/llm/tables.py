"""Corpus table schemas and readers, plus joins and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import aggregate, array, broadcast, col, crc32, lit, sequence

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

N_FOLDS = 5

# A hash table of this many 64-bit ids takes about 100 MB.
MAX_BROADCAST_IDS = 4_000_000

BUCKETS_PER_TASK = 4


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int) -> Column:
    """Check whether `doc_id` is in `fold`, one of five CRC32 folds any tool can reproduce. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS).eqNullSafe(
        fold
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in the materialized table `excluded`.

    The ids are counted and, if there are few enough, broadcast to avoid shuffling the texts.
    """
    ids = excluded.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return documents.join(
        broadcast(ids) if can_broadcast else ids, "doc_id", "left_anti"
    ).select(*documents.columns)


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by `bucket`, an integer below `n_buckets`.

    Buckets are assigned to tasks round-robin, since hash partitioning would be uneven. The task count scales with
    the bucket count, so each task's input stays bounded even if the session has few shuffle partitions.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min(shuffle_partitions, n_buckets), -(-n_buckets // BUCKETS_PER_TASK)
    )
    return df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` uses it in every iteration of a lambda."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))


def index_range(count: Column | str) -> Column:
    """Return the array of integers from 0 to `count` (exclusive). `count` must be at least 1."""
    return sequence(
        lit(0).cast("long"), (col(count) if isinstance(count, str) else count) - 1
    )
