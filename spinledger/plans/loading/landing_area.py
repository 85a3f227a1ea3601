"""Maintains a landing area with the latest document for each market, regardless of arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, struct

from spinledger.functions.json_text import to_json_line
from spinledger.operators.parsing import with_parsed_json
from spinledger.sources.batch_tables import BatchLog
from spinledger.sources.landing import publish_documents, read_document_texts


@dataclass(frozen=True)
class LandingArea:
    """Stores one document per market in `<folder>/documents`.

    Documents don't contain their fetch time, so `<folder>/ledger` records the latest document per market
    in each batch. This prevents a late-arriving batch from overwriting a newer file.
    """

    folder: str

    @property
    def documents_path(self) -> str:
        return f"{self.folder}/documents"

    @property
    def ledger(self) -> BatchLog:
        return BatchLog(
            f"{self.folder}/ledger",
            "market STRING, fetched_at TIMESTAMP, doc_id BIGINT, documents BIGINT",
        )

    def deliver(self, documents: DataFrame, batch_id: int) -> None:
        """Upsert the typed documents that are now the latest for their market, leaving other files untouched.

        Documents with a null `market` or `data` are skipped, but an empty document clears its market. This is
        idempotent: replaying a batch with the same ID at any later time changes nothing.
        """
        valid = documents.filter(col("market").isNotNull() & col("data").isNotNull())
        self.ledger.write(_newest(valid.withColumn("documents", lit(1))), batch_id)
        latest_ids = _newest(self.ledger.read(documents.sparkSession)).select("doc_id")
        updates = valid.join(latest_ids, "doc_id", "left_semi")
        texts = updates.select(
            "market", to_json_line(struct("data", "market")).alias("document")
        )
        publish_documents(texts, self.documents_path)

    def contents(self, spark: SparkSession) -> DataFrame:
        """Return each market's stored document, with its album count and the number of documents it superseded."""
        ledger = _newest(self.ledger.read(spark))
        texts = read_document_texts(spark, self.documents_path)
        stored = with_parsed_json(
            texts,
            col("document"),
            "market STRING, data ARRAY<STRUCT<id: STRING>>",
            "parsed",
        )
        return (
            stored.select(
                "parsed.market",
                array_size("parsed.data").alias("album_count"),
                "document",
            )
            .join(ledger, "market")
            .select(
                "market",
                "doc_id",
                "album_count",
                (col("documents") - 1).alias("replaced_count"),
                "document",
            )
        )


def _newest(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("market")
        .agg(
            F.max(struct("fetched_at", "doc_id")).alias("newest"),
            F.sum("documents").alias("documents"),
        )
        .select("market", "newest.*", "documents")
    )
