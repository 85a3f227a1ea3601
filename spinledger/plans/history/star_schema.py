"""Star schema for the history: a narrow fact table and dimensions with stable surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    unix_date,
)

from spinledger.operators.gathering import (
    COPIES,
    ROWS_PER_TASK,
    combine_and_repartition,
    estimate_partition_count,
)
from spinledger.operators.joins import join_on
from spinledger.operators.ordered import build_range_predicates
from spinledger.plans.history.terms import TRACK, distinct_rows
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.sources.batch_tables import BATCH, BatchLog
from spinledger.sources.tables import resolve_output_folder, read_history
from spinledger.workspace import drop_working_tables, materialize

# Natural key schema of each dimension. Null is a valid key value, so every row maps to all three dimensions.
DIMENSIONS = {
    "track": "release_date STRING, track_name STRING, duration_ms INT, artists STRING",
    "credit": "artists STRING",
    "market": "market STRING",
}
_FACTS = "load_date DATE, market_key BIGINT, credit_key BIGINT, track_key BIGINT, row_count BIGINT"


@dataclass(frozen=True)
class StarSchema:
    """The append-only `facts`, `tracks`, `credits` and `markets` tables, stored under one folder."""

    folder: str

    @property
    def facts(self) -> BatchLog:
        return BatchLog(f"{self.folder}/facts", _FACTS)

    def dimension(self, name: str) -> BatchLog:
        return BatchLog(
            f"{self.folder}/{name}s", f"{name}_key BIGINT, {DIMENSIONS[name]}"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the facts for a batch of complete load dates, along with any new dimension members.

        Batch IDs must increase. Each task assigns surrogate keys from its own range, above all existing keys.
        Facts are written last and act as the commit: a batch with facts is skipped, and any other is rerun
        from scratch.

        A track's facts (one per load and market) are collected into a single row for the track and credit joins.
        """
        spark = batch_df.sparkSession
        if batch_id in self.facts.batch_ids(spark):
            return
        listings = collect_list(
            struct("load_date", "market", col(COPIES).alias("row_count"))
        ).alias("listings")
        tracks = materialize(
            distinct_rows(batch_df).groupBy("release_date", *TRACK).agg(listings)
        )
        facts = self._with_key(
            "credit",
            self._with_key("track", tracks, tracks, batch_id),
            tracks,
            batch_id,
        )
        facts = facts.select("track_key", "credit_key", inline("listings"))
        self.facts.write(
            self._with_key(
                "market", facts, tracks.select(inline("listings")), batch_id
            ),
            batch_id,
        )
        drop_working_tables(tracks)

    def _with_key(
        self, name: str, df: DataFrame, source_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Insert new members from `source_df` into a dimension, then return `df` with that dimension's surrogate key."""
        spark = df.sparkSession
        table = self.dimension(name)
        (surrogate_key, *natural_key), existing_members = (
            table.columns,
            table.read_before(spark, batch_id),
        )
        new_members = join_on(
            source_df.select(*natural_key).distinct(),
            existing_members,
            natural_key,
            "left_anti",
        )
        next_key = (
            coalesce(existing_members.agg(F.max(surrogate_key)).scalar(), lit(0)) + 1
        )
        table.write(
            new_members.withColumn(
                surrogate_key, next_key + monotonically_increasing_id()
            ),
            batch_id,
        )
        return join_on(
            df, table.read_before(spark, batch_id + 1).drop(BATCH), natural_key
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the facts joined to their dimensions, with each track's first load date across all markets."""
        stored_facts = self.facts.read(spark).drop(BATCH)
        keys = ["track_key", "credit_key"]
        dimensions = {
            name: self.dimension(name).read(spark).drop(BATCH) for name in DIMENSIONS
        }
        listings = collect_list(
            struct("load_date", "market_key", "row_count", COPIES)
        ).alias("listings")
        # Each track has exactly one credit, because `artists` is part of its natural key.
        grouped_facts = combine_and_repartition(
            stored_facts, keys, estimate_partition_count(stored_facts, ROWS_PER_TASK)
        ).groupBy(*keys)
        tracks = grouped_facts.agg(
            listings, F.min("load_date").alias("track_first_load")
        )
        tracks = join_on(
            join_on(tracks, dimensions["credit"], keys[1:]),
            dimensions["track"].drop("artists"),
            keys[:1],
        )
        facts = tracks.select("*", inline("listings")).withColumn(
            "row_count", col("row_count") * col(COPIES)
        )
        facts = join_on(facts, dimensions["market"], ["market_key"])
        return facts.select(
            *self.facts.columns[:-1],
            *HISTORY_COLUMNS[:-1],
            "track_first_load",
            "row_count",
        )


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the history into a star schema in batches of complete load dates, oldest first, and return its facts."""
    history = read_history(spark, data_dir)
    star = StarSchema(resolve_output_folder(spark, output, "star"))
    load_dates = history.select("load_date").distinct()
    for batch_id, predicate in enumerate(
        build_range_predicates(load_dates, unix_date("load_date"), batches)
    ):
        star.add(history.filter(predicate), batch_id)
    return star.read(spark)
