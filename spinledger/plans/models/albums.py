"""Album models: album type classification and next-week relisting prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    exp,
    floor,
    get,
    lead,
    lit,
    log2,
    row_number,
    transform,
    when,
)

from spinledger.functions.arrays import sorted_distinct_values, array_size_or_zero
from spinledger.functions.dates import parse_strict_date, to_utc_date, weeks_between
from spinledger.operators.joins import join_on
from spinledger.operators.ranking import first_per_key
from spinledger.plans.catalog.albums import get_weekly_listings
from spinledger.plans.catalog.sightings import ALBUM_ORDER, extract_album_sightings
from spinledger.plans.models.training import (
    clamp,
    feature_vector,
    aggregate_weighted_examples,
)
from spinledger.sources.tables import read_archive
from spinledger.workspace import materialize


def classify_albums(documents: DataFrame, cutoff: date) -> DataFrame:
    """Predict the type of albums first seen on or after `cutoff`, using a decision tree trained on
    earlier albums. The features are the track count and the number of distinct lead artists.

    The tree is kept shallow to avoid overfitting, because some training labels are wrong.
    """
    tracks = col("album.tracks")
    lead_artist_ids = sorted_distinct_values(
        transform(tracks, lambda track: get(track["artists"], 0)["id"])
    )
    features = {
        "size": clamp(coalesce("album.total_tracks", array_size(tracks)), 0, 30),
        "lead_artists": clamp(array_size_or_zero(lead_artist_ids), 0, 8),
    }
    sightings = extract_album_sightings(documents).select(
        "album_id",
        *ALBUM_ORDER,
        col("album.album_type").alias("actual_type"),
        *(value.alias(name) for name, value in features.items()),
    )
    albums = materialize(first_per_key(sightings, ["album_id"], ALBUM_ORDER))
    is_new = to_utc_date("fetched_at") >= cutoff
    train_df = aggregate_weighted_examples(
        albums.filter(~is_new & col("actual_type").isNotNull()),
        list(features),
        "actual_type",
    )
    if train_df.isEmpty():
        return albums.select(
            "album_id", "actual_type", col("actual_type").alias("predicted_type")
        ).limit(0)

    label_indexer = StringIndexer(
        inputCol="actual_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    classifier = DecisionTreeClassifier(
        weightCol="weight", maxDepth=4, minWeightFractionPerNode=0.02
    )
    model = classifier.fit(label_indexer.transform(train_df))
    predictions = model.transform(
        albums.filter(is_new).withColumn("features", feature_vector(list(features)))
    )
    type_name = get(lit(list(label_indexer.labels)), col("prediction").cast("int"))
    return predictions.select(
        "album_id", "actual_type", type_name.alias("predicted_type")
    )


def album_type_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 8, 5)
) -> DataFrame:
    """Classify the archived albums first seen on or after `cutoff`."""
    fields = {
        "album": ["id", "album_type", "total_tracks"],
        "track": ["artists"],
        "artist": ["id"],
    }
    return classify_albums(read_archive(spark, data_dir, **fields), cutoff)


def predict_relisting(documents: DataFrame, week: date) -> DataFrame:
    """Predict the probability that each album a market lists in `week` (a Monday) is relisted the next week.
    The actual outcome is returned as `relisted`, which is null if the market has no listing that next week.

    Trains a logistic regression on all earlier pairs of consecutive weeks. Albums drop off the bottom of a
    listing, so the features are listing position, weeks listed, weeks since release and number of markets.
    """
    listings = materialize(
        get_weekly_listings(documents)
        .filter(col("week_start") <= week + timedelta(weeks=1))
        .groupBy("market", "week_start", "album_id")
        .agg(
            F.min("place").alias("place"),
            F.min(col("place") / col("listing_length")).alias("depth"),
            F.max(parse_strict_date(col("album.release_date"))).alias("released_on"),
        )
    )
    # Shift each listing week back by one week to find the weeks whose outcome is known.
    labeled_weeks = listings.select(
        "market", date_sub("week_start", 7).alias("week_start")
    ).distinct()
    album_window = Window.partitionBy("market", "album_id").orderBy("week_start")
    is_relisted = (
        weeks_between("week_start", lead("week_start").over(album_window)) == 1
    )
    features = {
        "depth_tenths": ceil(col("depth") * 10),
        "place_scale": clamp(F.round(2 * log2("place")), 0, 12),
        "weeks_listed": clamp(row_number().over(album_window), 1, 6),
        "weeks_out": clamp(floor(datediff("week_start", "released_on") / 7), 0, 6),
        "reach_scale": clamp(
            floor(log2(count("*").over(Window.partitionBy("album_id", "week_start")))),
            0,
            6,
        ),
    }
    examples = materialize(
        listings.withColumns({**features, "stays": is_relisted})
        .transform(
            join_on,
            labeled_weeks.withColumn("otherwise", lit(False)),
            ["market", "week_start"],
            "left",
        )
        .withColumn("relisted", when(col("stays"), True).otherwise(col("otherwise")))
        .select("market", "week_start", "album_id", *features, "relisted")
    )
    labeled_df = examples.filter(
        (col("week_start") < week) & col("relisted").isNotNull()
    )
    train_df = aggregate_weighted_examples(
        labeled_df.withColumn("label", col("relisted").cast("double")),
        list(features),
        "label",
    )
    test_df = examples.filter(col("week_start") == week)
    if train_df.select("label").distinct().count() < 2:
        return test_df.select(
            "market", "album_id", lit(0.5).alias("probability"), "relisted"
        )

    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        train_df
    )
    terms = (
        col(name) * float(coefficient)
        for name, coefficient in zip(features, model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    return test_df.select(
        "market",
        "album_id",
        (1 / (1 + exp(-log_odds))).alias("probability"),
        "relisted",
    )


def album_relisting_prediction(
    spark: SparkSession, data_dir: str, week: date = date(2024, 8, 19)
) -> DataFrame:
    """Predict which archived albums listed in `week` are relisted the next week."""
    return predict_relisting(
        read_archive(spark, data_dir, album=["id", "release_date"]), week
    )
