"""Pre-aggregate the dashboard's chart data into one small table so page views never scan the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from spinledger.functions.arrays import integer_divide
from spinledger.functions.dates import parse_strict_date
from spinledger.operators.ranking import top_n_per_key
from spinledger.plans.dashboard.overview import MS_PER_MINUTE
from spinledger.plans.history.terms import (
    TRACK,
    repartition_by_track,
    filter_listed_tracks,
    positive_duration,
)
from spinledger.sources.tables import resolve_output_folder, read_history, write_table
from spinledger.workspace import materialize

TOP_CREDITS = 10
LAST_BAR_MINUTES = 10


def build_chart_data(history: DataFrame) -> DataFrame:
    """Return one row per chart bar, with its track count and average duration.

    Charts are computed per load date and market, plus an all-markets rollup where `market` is null:

    - 'total' has one bar. It feeds the map (by market) and the timeline (by load date).
    - 'release_day' has one bar per release date.
    - 'minutes' has one bar per whole minute of duration; the last, '10', is open-ended.
    - 'artists' has the top ten artist credits by track count.

    Tracks are deduplicated within each chart, so repeated loads don't inflate the counts. Tracks with an
    unknown release date or duration get a null `label`.
    """
    group_cols = ["load_date", "market"]
    tracks = (
        repartition_by_track(filter_listed_tracks(history), *group_cols, "release_date")
        .withColumn("released_on", parse_strict_date(col("release_date")))
        .withColumn("market", explode(array("market", lit(None))))
        .groupBy(*group_cols, *TRACK)
        .agg(F.min("released_on").alias("released_on"))
    )
    minutes = integer_divide(positive_duration(), MS_PER_MINUTE)
    labels = {
        "total": lit("all"),
        "release_day": col("released_on").cast("string"),
        "minutes": when(minutes > LAST_BAR_MINUTES, LAST_BAR_MINUTES)
        .otherwise(minutes)
        .cast("string"),
        "artists": col("artists"),
    }
    bar_keys = array(
        *(
            struct(lit(name).alias("chart"), label.alias("label"))
            for name, label in labels.items()
        )
    )
    bars = materialize(
        tracks.select(*group_cols, "duration_ms", inline(bar_keys))
        .groupBy(*group_cols, "chart", "label")
        .agg(
            count("*").alias("track_count"),
            try_divide(F.sum(positive_duration()), count(positive_duration())).alias(
                "avg_duration_ms"
            ),
        )
    )
    is_artist_chart = col("chart") == "artists"
    artist_bars = bars.filter(is_artist_chart & (col("label") != ""))
    top_artists = top_n_per_key(
        artist_bars, group_cols, [desc("track_count"), asc("label")], TOP_CREDITS
    ).drop("place")
    return bars.filter(~is_artist_chart).unionByName(top_artists)


def hosted_dashboard_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the chart data table for the hosted dashboard."""
    return write_table(
        build_chart_data(read_history(spark, data_dir)),
        resolve_output_folder(spark, output, "charts"),
    )
