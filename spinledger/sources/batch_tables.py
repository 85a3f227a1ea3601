"""Parquet tables with idempotent batch writes.

Each batch writes to its own `batch_id=<n>` partition. A batch that is replayed after a restart overwrites
that partition and reads only earlier ones.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from spinledger.operators.joins import join_on
from spinledger.session import use_concurrent_writers
from spinledger.sources.tables import create_empty_df, partition_overwrite_writer
from spinledger.workspace import (
    list_child_names,
    register_owned_folder,
    drop_working_tables,
    materialize,
    remove_owned_folder,
)

BATCH = "batch_id"
BUCKET = "bucket"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID."""

    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def write(self, df: DataFrame, batch_id: int) -> None:
        typed_df = df.select(
            *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema))
        )
        with use_concurrent_writers(df.sparkSession):
            partition_overwrite_writer(
                typed_df.withColumn(BATCH, lit(batch_id)), BATCH
            ).parquet(self.path)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def batch_ids(self, spark: SparkSession) -> list[int]:
        name_parts = (
            name.partition("=") for name in list_child_names(spark, self.path)
        )
        return sorted(int(value) for column, _, value in name_parts if column == BATCH)

    def read(
        self, spark: SparkSession, batch_ids: Container[int] | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        schema = f"{self.schema}, {BATCH} BIGINT"
        # An empty batch has no partition directory.
        stored_ids = [
            stored_id
            for stored_id in self.batch_ids(spark)
            if batch_ids is None or stored_id in batch_ids
        ]
        if not stored_ids:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, stored_ids))
        )

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self.read(spark, range(batch_id))

    def read_touched(
        self, spark: SparkSession, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Read all rows up to and including `batch_id` whose `keys` occur in that batch.

        The first key should increase over time. Filtering on its minimum in the batch then lets the scan skip
        old files using Parquet statistics.
        """
        batch_keys = self.read(spark, [batch_id]).select(*keys)
        min_key = batch_keys.agg(F.min(keys[0])).first()[0]
        recent_df = self.read(spark, range(batch_id + 1)).filter(
            col(keys[0]) >= lit(min_key)
        )
        return join_on(recent_df, batch_keys.distinct(), keys, "left_semi").select(
            *self.columns
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same `keys`.

    Rows are hash-bucketed on the first key and stored under `bucket=<k>/batch_id=<n>`, so `buckets` must not
    change once the table exists. A batch reads only the buckets it touches and writes only its changes.
    Every `snapshot_every` batches, staggered by bucket, a touched bucket is compacted into a full snapshot
    instead, and its earlier partitions are never read again.
    """

    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 8
    buckets: int = 1

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def upsert(self, df: DataFrame, batch_id: int, *, is_stored: bool = False) -> None:
        """Upsert a batch. With multiple buckets `df` is read repeatedly, so it is materialized unless `is_stored`."""
        spark = df.sparkSession
        typed_df = df.select(
            *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema))
        )
        staged_df = (
            materialize(typed_df) if self.buckets > 1 and not is_stored else typed_df
        )
        touched_buckets = self._touched(staged_df)
        snapshot_buckets = [
            bucket for bucket in touched_buckets if self._is_snapshot(bucket, batch_id)
        ]
        for folder in self.superseded(spark, batch_id):
            remove_owned_folder(spark, folder)

        changes = staged_df.withColumn(BATCH, lit(batch_id))
        if snapshot_buckets:
            in_snapshot = self._bucket().isin(snapshot_buckets)
            snapshot_df = self._newest(
                self._versions(spark, snapshot_buckets, batch_id).unionByName(
                    changes.filter(in_snapshot)
                )
            )
            changes = (
                snapshot_df
                if len(snapshot_buckets) == len(touched_buckets)
                else snapshot_df.unionByName(changes.filter(~in_snapshot).drop(BATCH))
            )
        output_df = changes.withColumns({BUCKET: self._bucket(), BATCH: lit(batch_id)})
        with use_concurrent_writers(spark):
            partition_overwrite_writer(
                output_df.hint("rebalance", BUCKET), BUCKET, BATCH
            ).parquet(self.path)
        for bucket in touched_buckets:
            register_owned_folder(self._folder(bucket, batch_id))
        drop_working_tables(staged_df)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._newest(self._versions(spark, range(self.buckets), None))

    def read_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows before `batch_id` that match the keys or key prefixes in the materialized `keys_df`."""
        versions = self._versions(
            keys_df.sparkSession, self._touched(keys_df), batch_id
        )
        return self._newest(
            versions.join(
                keys_df,
                [key for key in self.keys if key in keys_df.columns],
                "left_semi",
            )
        )

    def superseded(self, spark: SparkSession, before: int) -> list[str]:
        """List the partition paths that no batch from `before` onward reads. A process deletes only those it wrote."""
        return [
            folder
            for bucket in range(self.buckets)
            for folder in self._folders(spark, bucket, before)[0]
        ]

    def touched_buckets(self) -> Column:
        """Return an aggregate expression that collects the rows' buckets, for use in an existing pass over the data."""
        return collect_set(self._bucket())

    def touching(self, buckets: Sequence[int] | None) -> KeyedTable:
        """Prune this table for one batch whose rows all fall in `buckets`. If None, rows are scanned to find them."""
        return (
            self
            if buckets is None
            else _PrunedKeyedTable(**vars(self) | {"touched": buckets})
        )

    def _bucket(self) -> Column:
        key_type = StructType.fromDDL(self.schema)[self.keys[0]].dataType
        return pmod(xxhash64(col(self.keys[0]).cast(key_type)), lit(self.buckets)).cast(
            "int"
        )

    def _touched(self, df: DataFrame) -> list[int]:
        return (
            [row[0] for row in df.select(self._bucket()).distinct().collect()]
            if self.buckets > 1
            else [0]
        )

    def _is_snapshot(self, bucket: int, batch_id: int) -> bool:
        return (bucket + batch_id) % self.snapshot_every == 0

    def _folder(self, bucket: int, batch_id: int) -> str:
        return f"{self.path}/{BUCKET}={bucket}/{BATCH}={batch_id}"

    def _folders(
        self, spark: SparkSession, bucket: int, before: int | None
    ) -> tuple[list[str], list[str]]:
        """Split a bucket's partition paths prior to batch `before` into (superseded, active) at the last snapshot."""
        stored_ids = BatchLog(f"{self.path}/{BUCKET}={bucket}", self.schema).batch_ids(
            spark
        )
        stored_ids = [
            batch_id for batch_id in stored_ids if before is None or batch_id < before
        ]
        snapshot_index = max(
            (
                i
                for i, batch_id in enumerate(stored_ids)
                if self._is_snapshot(bucket, batch_id)
            ),
            default=0,
        )
        folders = [self._folder(bucket, batch_id) for batch_id in stored_ids]
        return folders[:snapshot_index], folders[snapshot_index:]

    def _versions(
        self, spark: SparkSession, buckets: Iterable[int], before: int | None
    ) -> DataFrame:
        schema = f"{self.schema}, {BATCH} BIGINT"
        folders = [
            folder
            for bucket in buckets
            for folder in self._folders(spark, bucket, before)[1]
        ]
        if not folders:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(*self.columns, BATCH)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(Window.partitionBy(*self.keys).orderBy(desc(BATCH)))
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(*self.columns)
        )


@dataclass(frozen=True)
class _PrunedKeyedTable(KeyedTable):
    touched: Sequence[int] = ()

    def _touched(self, df: DataFrame) -> list[int]:
        return list(self.touched)
