"""Market models: segmentation, artist recommendations and volume forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    inline,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
)

from spinledger.operators.clustering import cluster_sets
from spinledger.operators.joins import join_skewed
from spinledger.operators.ranking import top_n_per_key
from spinledger.plans.dashboard.markets import compute_market_similarities
from spinledger.plans.history.terms import (
    TRACK,
    filter_credited_rows,
    filter_listed_tracks,
)
from spinledger.sources.tables import read_history
from spinledger.workspace import materialize

HALF_LIFE_DAYS = 14
FORECAST_LOADS = 4
BLEND_WEIGHTS = [step / 10 for step in range(11)]


def _cosine_similarity() -> Column:
    return col("shared") / sqrt(col("first_size").cast("double") * col("second_size"))


def segment_markets(history: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster markets by artist credits with k-means and return each market's distance to its centroid.

    A market's feature vector has one dimension per credit. There is no limit on the number of markets or credits.
    """
    market_credits = filter_credited_rows(history).select(
        col("market").alias("owner"), col("artists").alias("item")
    )
    return cluster_sets(market_credits, num_segments).toDF(
        "market", "segment", "distance", "credit_count"
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all markets in the history into six segments."""
    return segment_markets(read_history(spark, data_dir))


def recommend_credits(history: DataFrame, cutoff: date, top_n: int = 10) -> DataFrame:
    """Recommend to each market the top artist credits that only other markets listed before `cutoff`.

    Uses collaborative filtering: each market that listed a credit casts a vote, weighted by its similarity to
    the target market and decayed with a two-week half-life since it last listed the credit. Credits with identical
    votes get the same score, so each such group (`ballot`) is pruned to `top_n` credits and scored once.
    """
    market_credits = materialize(
        filter_credited_rows(history)
        .filter(col("load_date") < cutoff)
        .groupBy("market", "artists")
        .agg(F.max("load_date").alias("last_load"))
    )
    vote = struct("market", "last_load")
    credit_groups = market_credits.groupBy("artists").agg(
        sort_array(collect_list(vote)).alias("votes")
    )
    credit_groups = materialize(
        top_n_per_key(credit_groups, ["votes"], [asc("artists")], top_n)
        .groupBy("votes")
        .agg(sort_array(collect_list("artists")).alias("credits"))
    )
    age_days = datediff(market_credits.agg(F.max("last_load")).scalar(), "last_load")
    votes = credit_groups.select(
        col("credits")[0].alias("ballot"), inline("votes")
    ).select(
        "ballot",
        col("market").alias("voter"),
        F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("freshness"),
    )
    similarities = materialize(
        compute_market_similarities(market_credits, ["artists"]).select(
            col("first").alias("market"),
            col("second").alias("voter"),
            F.pow(_cosine_similarity(), 2).alias("likeness"),
        )
    )
    scores = (
        join_skewed(votes, similarities, "voter", spread_by="ballot")
        .groupBy("market", "ballot")
        .agg(
            (
                F.sum(F.round(col("likeness") * col("freshness") * 1e12).cast("long"))
                / 1e12
            ).alias("score"),
            bool_or(col("voter") == col("market")).alias("has_it"),
        )
    )
    top_groups = top_n_per_key(
        scores.filter(~col("has_it")), ["market"], [desc("score"), asc("ballot")], top_n
    )
    credits = credit_groups.select(
        col("credits")[0].alias("ballot"), explode("credits").alias("artists")
    )
    top_credits = top_n_per_key(
        top_groups.join(credits, "ballot"),
        ["market"],
        [desc("score"), asc("artists")],
        top_n,
    )
    return top_credits.select("market", "place", "artists", "score")


def recommend_artists_to_markets(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Return the top ten artist recommendations for each market."""
    return recommend_credits(read_history(spark, data_dir), cutoff)


def forecast_volumes(history: DataFrame, horizon: int = FORECAST_LOADS) -> DataFrame:
    """Return each market's actual and forecast track counts for the last `horizon` loads, trained on earlier loads.

    Volumes drift but are mean-reverting, so the forecast is a weighted average of a market's last and mean volume.
    The weight minimizes absolute error across all markets and training loads. As a convex combination,
    the forecast never has a higher total error than the worse of its two components.
    """
    volumes = materialize(
        filter_listed_tracks(history)
        .select("market", "load_date", *TRACK)
        .distinct()
        .groupBy("market", "load_date")
        .agg(count("*").alias("volume"))
    )
    # Safe to collect: there is at most one load date per calendar day.
    load_dates = sorted(
        row.load_date for row in volumes.select("load_date").distinct().collect()
    )
    train_end_date = load_dates[-horizon - 1] if len(load_dates) > horizon else None
    is_training = col("load_date") <= lit(train_end_date).cast("date")
    market_window = Window.partitionBy("market").orderBy("load_date")
    series = (
        volumes.filter(is_training)
        .select("market")
        .distinct()
        .withColumn("load_date", explode(lit(load_dates).cast("array<date>")))
        .join(volumes, ["market", "load_date"], "left")
        .fillna(0, ["volume"])
        .withColumn("mean", avg("volume").over(market_window))
        .withColumn(
            "ahead",
            collect_list(struct("load_date", "volume")).over(
                market_window.rowsBetween(1, horizon)
            ),
        )
        .select(
            "market",
            col("load_date").alias("origin"),
            col("volume").alias("last"),
            "mean",
            inline("ahead"),
        )
    )
    forecast = col("weight") * col("last") + (1 - col("weight")) * col("mean")
    best_weight = (
        series.filter(is_training)
        .withColumn("weight", explode(lit(BLEND_WEIGHTS)))
        .groupBy("weight")
        .agg(
            F.sum(F.round(F.abs(forecast - col("volume")) * 1000).cast("long")).alias(
                "error"
            )
        )
        .agg(coalesce(min_by("weight", struct("error", "weight")), lit(0.0)))
    )
    return (
        series.filter(col("origin") == lit(train_end_date).cast("date"))
        .withColumn("weight", best_weight.scalar())
        .select(
            "market",
            "load_date",
            col("volume").alias("actual_tracks"),
            forecast.alias("forecast_tracks"),
        )
    )


def forecast_market_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's track count for the last four loads in the history."""
    return forecast_volumes(read_history(spark, data_dir))
