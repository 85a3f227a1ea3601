"""Track duration prediction and imputation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    log,
    try_element_at,
    when,
)

from spinledger.functions.dates import to_utc_date
from spinledger.functions.text import distinct_words
from spinledger.operators.joins import join_on
from spinledger.operators.quantiles import exact_percentiles, value_counts
from spinledger.operators.ranking import first_per_key
from spinledger.plans.catalog.sightings import TRACK_ORDER, extract_track_sightings
from spinledger.plans.models.training import clamp
from spinledger.sources.tables import read_archive
from spinledger.workspace import materialize

# Categorical features in fitting order, each with a smoothing pseudo-count that shrinks the effects
# of rare values toward zero.
FEATURE_SMOOTHING = {"last_word": 5, "lead_artist": 1, "album_id": 4}
# Clip residuals to this magnitude (log scale) to limit the influence of outliers; some durations are hours off.
MAX_RESIDUAL = 1.2


def predict_durations(documents: DataFrame, cutoff: date) -> DataFrame:
    """Predict durations for tracks first seen on or after `cutoff` and for earlier tracks without a valid one.

    Log duration is modeled as the log of the training median plus effects for the title's last word (such as
    'interlude' or 'mix'), the lead artist and the album. Each effect is fitted to the residuals of the previous
    ones. Effects are kept in DataFrames, so the model scales to any number of artists and albums.
    """
    sightings = extract_track_sightings(documents).select(
        "track_id",
        *TRACK_ORDER,
        "track.name",
        col("track.duration_ms").alias("actual_ms"),
        get("track.artists.id", 0).alias("lead_artist"),
        col("album.id").alias("album_id"),
    )
    is_training = (to_utc_date("fetched_at") < cutoff) & (col("actual_ms") > 0)
    tracks = materialize(
        first_per_key(sightings, ["track_id"], TRACK_ORDER)
        .withColumn("last_word", try_element_at(distinct_words(col("name")), lit(-1)))
        .select(
            "track_id",
            "actual_ms",
            when(is_training, col("actual_ms")).alias("taught_ms"),
            *FEATURE_SMOOTHING,
        )
    )
    median_row = exact_percentiles(
        value_counts(tracks, [], "taught_ms"), [], {"median": 0.5}
    ).first()
    if median_row is None:
        return tracks.select(
            "track_id", "actual_ms", lit(None).cast("double").alias("predicted_ms")
        ).limit(0)

    tracks = tracks.withColumn("estimate", log(lit(median_row["median"])))
    residual = clamp(log("taught_ms") - col("estimate"), -MAX_RESIDUAL, MAX_RESIDUAL)
    updated_estimate = col("estimate") + coalesce("effect", lit(0.0))
    for feature, pseudo_count in FEATURE_SMOOTHING.items():
        effect = (
            F.sum(F.round(residual * 1e6).cast("long"))
            / 1e6
            / (count("*") + pseudo_count)
        )
        effects = (
            tracks.dropna(subset=["taught_ms", feature])
            .groupBy(feature)
            .agg(effect.alias("effect"))
        )
        with_effect = join_on(tracks, effects, [feature], "left")
        tracks = materialize(
            with_effect.withColumn("estimate", updated_estimate).drop(feature, "effect")
        )
    inference_df = tracks.filter(col("taught_ms").isNull())
    return inference_df.select(
        "track_id", "actual_ms", exp("estimate").alias("predicted_ms")
    )


def impute_track_durations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 8, 5)
) -> DataFrame:
    """Predict durations for archived tracks that were first seen on or after `cutoff` or have no valid duration."""
    fields = {
        "album": ["id"],
        "track": ["id", "name", "duration_ms", "artists"],
        "artist": ["id"],
    }
    return predict_durations(read_archive(spark, data_dir, **fields), cutoff)
