"""Maintenance jobs for the history table: backfill, partition overwrite, deduplication and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    row_number,
)

from spinledger.functions.arrays import greatest_common_divisor, integer_divide
from spinledger.operators.expansion import repeat_rows
from spinledger.operators.joins import join_on
from spinledger.plans.history.terms import (
    ENTRY,
    distinct_rows,
    build_load_calendar,
    total_duration,
)
from spinledger.plans.loading.facts import read_archive_facts
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.session import use_concurrent_writers
from spinledger.sources.history import HistoryTable
from spinledger.sources.tables import resolve_output_folder, read_history, write_table
from spinledger.workspace import list_child_names, materialize

LOAD_AND_MARKET = ["load_date", "market"]


def _open_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> HistoryTable:
    """Open the history table at `output`, seeding it from `data_dir` if empty. The source is never modified."""
    table = HistoryTable(resolve_output_folder(spark, output, "history"))
    if not any(
        name.startswith("load_date=")
        for name in list_child_names(spark, table.location)
    ):
        table.replace_dates(read_history(spark, data_dir))
    return table


def backfill(history: HistoryTable, facts: DataFrame) -> DataFrame:
    """Append the facts, even to existing partitions, and return table statistics per load date and
    market. `rows_added` is the increase in the stored table's row count."""
    spark = facts.sparkSession
    counts_before = materialize(
        history.read(spark)
        .groupBy(*LOAD_AND_MARKET)
        .agg(count("*").alias("rows_before"))
    )
    history.append(facts)
    stats_after = (
        history.read(spark)
        .groupBy(*LOAD_AND_MARKET)
        .agg(
            count("*").alias("row_count"),
            total_duration(),
            count_distinct("artists").alias("credit_count"),
        )
    )
    return join_on(stats_after, counts_before, LOAD_AND_MARKET, "left").select(
        *LOAD_AND_MARKET,
        "row_count",
        (col("row_count") - coalesce("rows_before", lit(0))).alias("rows_added"),
        "duration_ms_total",
        "credit_count",
    )


def backfill_history_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the full archive to the history table at `output`, seeding the table from `data_dir` if empty."""
    return backfill(
        _open_history(spark, data_dir, output), read_archive_facts(spark, data_dir)
    )


def overwrite_load_dates(history: HistoryTable, facts: DataFrame) -> DataFrame:
    """Overwrite each `load_date` partition present in `facts`, across all markets, and return table statistics
    per load date and market. Unlike appending, this is idempotent and safe to rerun after an interruption.
    """
    history.replace_dates(facts)
    overwritten_dates = facts.select("load_date", lit(True).alias("rebuilt")).distinct()
    return (
        history.read(facts.sparkSession)
        .groupBy(*LOAD_AND_MARKET)
        .agg(count("*").alias("row_count"), total_duration())
        .join(overwritten_dates, "load_date", "left")
        .fillna(False, ["rebuilt"])
    )


def replace_load_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the archive's load dates in the history table at `output`, seeding it from `data_dir` if empty."""
    return overwrite_load_dates(
        _open_history(spark, data_dir, output), read_archive_facts(spark, data_dir)
    )


def deduplicate_repeated_loads(history: DataFrame) -> DataFrame:
    """Remove the duplicates caused by loading a date more than once, and add each date's `times_loaded`.

    A single load can contain legitimate duplicates, so `dropDuplicates` would lose data. Running a load n
    times multiplies every row's count by n, so n is inferred as the greatest common divisor of the counts.
    """
    row_counts = materialize(distinct_rows(history))
    # The collected set stays small: a date with n rows has fewer than sqrt(2n) distinct counts.
    counts_by_date = row_counts.groupBy("load_date").agg(
        collect_set("copies").alias("counts")
    )
    load_counts = materialize(
        counts_by_date.select(
            "load_date", greatest_common_divisor(col("counts")).alias("times_loaded")
        )
    )
    # Safe to broadcast: at most one row per calendar day.
    corrected_counts = row_counts.join(broadcast(load_counts), "load_date").select(
        *HISTORY_COLUMNS,
        "times_loaded",
        integer_divide(col("copies"), col("times_loaded")).alias("copies"),
    )
    return repeat_rows(corrected_counts, "copies")


def repair_repeated_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate repeated loads and write the result as a new table."""
    deduplicated = deduplicate_repeated_loads(read_history(spark, data_dir))
    with use_concurrent_writers(spark):
        return write_table(
            deduplicated,
            resolve_output_folder(spark, output, "repaired-history"),
            ["load_date"],
        )


def find_spells(history: DataFrame) -> DataFrame:
    """Return one row per spell, a sequence of consecutive loads that contain an entry (gaps and islands).

    A week with no load does not end a spell. Duplicates are aggregated first, giving one row per entry and load.
    """
    calendar = build_load_calendar(history).select("load_date", "load_no")
    entry_loads = distinct_rows(history).join(calendar, "load_date")
    spell_id = col("load_no") - row_number().over(
        Window.partitionBy(*ENTRY).orderBy("load_no")
    )
    spells = (
        entry_loads.withColumn("spell", spell_id)
        .groupBy(*ENTRY, "spell")
        .agg(
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
            count("*").cast("int").alias("load_count"),
            F.sum("copies").alias("row_count"),
        )
    )
    latest_load = calendar.agg(F.max("load_date")).scalar()
    return spells.drop("spell").withColumn("is_open", col("last_load") == latest_load)


def compact_history_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the history into spells and write them as a table."""
    return write_table(
        find_spells(read_history(spark, data_dir)),
        resolve_output_folder(spark, output, "spells"),
    )
