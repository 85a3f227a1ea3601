"""Maintain a catalog of current track details and build the per-artist track credits table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, posexplode, struct

from spinledger.functions.text import join_artist_names
from spinledger.operators.ranking import last_per_key
from spinledger.plans.catalog.sightings import TRACK_ORDER, extract_track_sightings
from spinledger.sources.batch_tables import BatchLog
from spinledger.sources.tables import resolve_output_folder, read_archive, write_table
from spinledger.workspace import (
    register_owned_folder,
    get_folder_size,
    remove_owned_folder,
)

_DETAIL_COLUMNS = ["album_id", "track_name", "duration_ms", "is_explicit", "artists"]
_STORED_TRACK_SCHEMA = (
    "track_id STRING, album_id STRING, track_name STRING, duration_ms INT, is_explicit BOOLEAN, artists STRING, "
    "first_seen_at TIMESTAMP, sighting_count BIGINT, fetched_at TIMESTAMP, doc_id BIGINT, album_pos INT, track_pos INT"
)


@dataclass(frozen=True)
class TrackCatalog:
    """A merge-on-read table with one current row per track ID.

    Each row stores the ordering columns of its source sighting, so late-arriving documents update the counts
    without overwriting newer values, and merging is order-independent. A batch can therefore append its
    aggregated rows to `changes` without reading the catalog; readers merge them with the latest of the
    `snapshots`. Compaction writes a new snapshot once the changes are larger than both the previous snapshot and
    `least_compacted_bytes`, which keeps the total cost of snapshots close to that of writing the changes.
    """

    path: str
    least_compacted_bytes: int = 64 * 2**20

    @property
    def changes(self) -> BatchLog:
        return BatchLog(f"{self.path}/changes", _STORED_TRACK_SCHEMA)

    @property
    def snapshots(self) -> BatchLog:
        return BatchLog(f"{self.path}/snapshots", _STORED_TRACK_SCHEMA)

    def merge(self, documents: DataFrame, batch_id: int) -> None:
        """Upsert the batch's tracks into the catalog. Batch IDs must be increasing, and replaying
        an already merged batch ID is a no-op."""
        spark = documents.sparkSession
        if (
            batch_id in self.changes.batch_ids(spark)
            or [batch_id] <= self.snapshots.batch_ids(spark)[-1:]
        ):
            return
        sightings = extract_track_sightings(documents).select(
            "track_id",
            col("album.id").alias("album_id"),
            col("track.name").alias("track_name"),
            "track.duration_ms",
            col("track.explicit").alias("is_explicit"),
            join_artist_names(col("track.artists")).alias("artists"),
            col("fetched_at").alias("first_seen_at"),
            lit(1).alias("sighting_count"),
            *TRACK_ORDER,
        )
        self.changes.write(_merge_track_rows(sightings), batch_id)
        register_owned_folder(self.changes.folder(batch_id))

        base_dirs, delta_dirs = (
            [log.folder(id_) for id_ in batch_ids]
            for log, batch_ids in self._current(spark)
        )
        base_bytes, delta_bytes = (
            sum(get_folder_size(spark, folder) for folder in dirs)
            for dirs in (base_dirs, delta_dirs)
        )
        if delta_bytes > max(base_bytes, self.least_compacted_bytes):
            latest_batch_id = self.changes.batch_ids(spark)[-1]
            self.snapshots.write(self._rows(spark), latest_batch_id)
            register_owned_folder(self.snapshots.folder(latest_batch_id))
            for folder in base_dirs + delta_dirs:
                remove_owned_folder(spark, folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark).select(
            "track_id",
            *_DETAIL_COLUMNS,
            "first_seen_at",
            col("fetched_at").alias("last_seen_at"),
            "sighting_count",
        )

    def _current(self, spark: SparkSession) -> list[tuple[BatchLog, list[int]]]:
        """Return (log, batch IDs) pairs for the latest snapshot, if any, and the changes after it."""
        base_ids = self.snapshots.batch_ids(spark)[-1:]
        delta_ids = [
            batch_id
            for batch_id in self.changes.batch_ids(spark)
            if [batch_id] > base_ids
        ]
        return [(self.snapshots, base_ids), (self.changes, delta_ids)]

    def _rows(self, spark: SparkSession) -> DataFrame:
        base_df, delta_df = (
            log.read(spark, batch_ids) for log, batch_ids in self._current(spark)
        )
        return _merge_track_rows(base_df.unionByName(delta_df))


def _merge_track_rows(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("track_id")
        .agg(
            F.max(struct(*TRACK_ORDER, *_DETAIL_COLUMNS)).alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("sighting_count").alias("sighting_count"),
        )
        .select("track_id", "latest.*", "first_seen_at", "sighting_count")
    )


def get_current_credits(documents: DataFrame) -> DataFrame:
    """Return one row per artist on each track's latest sighting. The history table only has concatenated names."""
    sightings = extract_track_sightings(documents).select(
        "track_id", *TRACK_ORDER, "track.artists"
    )
    return (
        last_per_key(sightings, ["track_id"], TRACK_ORDER)
        .withColumn("credit_count", array_size("artists"))
        .select(
            "track_id",
            "credit_count",
            posexplode("artists").alias("artist_pos", "artist"),
        )
        .select(
            "track_id",
            "artist_pos",
            col("artist.id").alias("artist_id"),
            col("artist.name").alias("artist_name"),
            "credit_count",
        )
    )


def track_artist_credits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the artist credits of all archived tracks to a table."""
    credits = get_current_credits(
        read_archive(spark, data_dir, track=["id", "artists"])
    )
    return write_table(credits, resolve_output_folder(spark, output, "credits"))
