"""Artist profiles keyed by ID and the collaboration graph of shared tracks. Album-level credits are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    inline,
    lit,
    max_by,
    md5,
    posexplode,
    struct,
    to_json,
    unhex,
    when,
)

from spinledger.operators import graphs
from spinledger.operators.expansion import member_pairs
from spinledger.operators.joins import join_on, disable_broadcast
from spinledger.plans.catalog.sightings import (
    TRACK_ORDER,
    lineup,
    explode_tracks,
    extract_track_sightings,
)
from spinledger.sources.tables import read_archive
from spinledger.workspace import materialize

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85
LABEL_PROPAGATION_ITERATIONS = 10


def profile_artists(documents: DataFrame) -> DataFrame:
    """Return each artist's latest name, counts of tracks, lead credits, albums and markets, and first/last seen times.

    Names and counts are aggregated separately: selecting the latest name requires a sort, and the distinct
    counts would quadruple that sort's input.
    """
    credits = (
        explode_tracks(documents)
        .select("*", posexplode("track.artists").alias("artist_pos", "artist"))
        .withColumn("artist_id", col("artist.id"))
        .filter(col("artist_id").isNotNull())
    )
    latest_names = (
        credits.filter(col("artist.name").isNotNull())
        .groupBy("artist_id")
        .agg(
            max_by("artist.name", struct(*TRACK_ORDER, "artist_pos")).alias(
                "artist_name"
            )
        )
    )
    counts = credits.groupBy("artist_id").agg(
        count_distinct("track.id").alias("track_count"),
        count_distinct(when(col("artist_pos") == 0, col("track.id"))).alias(
            "lead_track_count"
        ),
        count_distinct("album.id").alias("album_count"),
        count_distinct("market").alias("market_count"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    profiles = counts.join(disable_broadcast(latest_names), "artist_id", "left")
    return profiles.select("artist_id", "artist_name", *counts.columns[1:])


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for all artists in the archive."""
    return profile_artists(
        read_archive(spark, data_dir, album=["id"], track=["id", "artists"])
    )


def build_collaboration_pairs(documents: DataFrame) -> DataFrame:
    """Return the artist pairs that share a track, with distinct counts of their tracks, albums and markets.

    Sightings are first deduplicated to each lineup's distinct tracks, albums and markets, and each lineup is
    expanded into pairs once. A pair that appears in a single lineup reuses that lineup's counts. Only pairs in
    multiple lineups are joined back to the underlying values, since those may overlap between lineups.
    """
    metric_columns = {
        "track_count": "track_id",
        "album_count": "album.id",
        "market_count": "market",
    }
    metric_structs = (
        struct(lit(metric).alias("kind"), col(name).alias("value"))
        for metric, name in metric_columns.items()
    )
    lineup_values = materialize(
        extract_track_sightings(documents)
        .filter(array_size("track.artists") > 1)
        .select(lineup().alias("lineup"), "fetched_at", inline(array(*metric_structs)))
        .groupBy("lineup", "kind", "value")
        .agg(F.min("fetched_at").alias("first_seen_at"))
        .withColumn("lineup_id", unhex(md5(to_json("lineup"))))
    )
    aggregations = [
        *(
            count(when(col("kind") == metric, col("value"))).alias(metric)
            for metric in metric_columns
        ),
        F.min("first_seen_at").alias("first_seen_at"),
    ]
    pair_keys = ["artist_a", "artist_b"]
    pairs = materialize(
        member_pairs(
            lineup_values.groupBy("lineup_id", "lineup").agg(*aggregations),
            "lineup",
            *pair_keys,
        )
    )
    multi_lineup_pairs = materialize(
        pairs.groupBy(*pair_keys).count().filter(col("count") > 1)
    )
    multi_lineup_stats = (
        join_on(
            pairs.join(multi_lineup_pairs, pair_keys, "left_semi").select(
                *pair_keys, "lineup_id"
            ),
            lineup_values.drop("lineup"),
            ["lineup_id"],
        )
        .groupBy(*pair_keys, "kind", "value")
        .agg(F.min("first_seen_at").alias("first_seen_at"))
        .groupBy(*pair_keys)
        .agg(*aggregations)
    )
    return (
        pairs.join(multi_lineup_pairs, pair_keys, "left_anti")
        .select(*multi_lineup_stats.columns)
        .unionByName(multi_lineup_stats)
    )


def artist_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build artist collaboration pairs for the full archive."""
    return build_collaboration_pairs(
        read_archive(
            spark, data_dir, album=["id"], track=["id", "artists"], artist=["id"]
        )
    )


def get_distinct_lineups(documents: DataFrame) -> DataFrame:
    """Return the distinct lineups, where a lineup is the set of artists credited on a track."""
    # Sorting IDs is more expensive than comparing them, so deduplicate the many repeated sightings first.
    distinct_credits = (
        explode_tracks(documents)
        .select(struct("track.artists").alias("track"))
        .distinct()
    )
    return (
        distinct_credits.select(lineup().alias("lineup"))
        .filter(array_size("lineup") > 0)
        .distinct()
    )


def build_collaboration_edges(lineups: DataFrame) -> DataFrame:
    """Build and materialize edges in both directions between artists that share a lineup."""
    pairs = member_pairs(lineups, "lineup", "source", "target").distinct()
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return materialize(
        pairs.select(inline(array(struct("source", "target"), reverse_edge)))
    )


def _read_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_lineups(
        read_archive(spark, data_dir, track=["artists"], artist=["id"])
    )


def find_artist_components(lineups: DataFrame) -> DataFrame:
    """Assign each artist to its connected component in the collaboration graph, labeled by the minimum artist ID.

    Connecting each artist to the first one in its lineup yields the same components as connecting all pairs.
    """
    edges = lineups.select(
        col("lineup")[0].alias("source"), explode("lineup").alias("target")
    )
    components = materialize(graphs.connected_components(edges)).toDF(
        "artist_id", "group_id"
    )
    return graphs.with_group_sizes(components, "group_id", "group_size")


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of all artists in the archive."""
    return find_artist_components(_read_lineups(spark, data_dir))


def compute_influence_scores(lineups: DataFrame) -> DataFrame:
    """Compute the degree and PageRank of each artist with at least one collaborator. Scores sum to 1."""
    ranks = graphs.page_rank(
        build_collaboration_edges(lineups), PAGERANK_ITERATIONS, PAGERANK_DAMPING
    )
    return ranks.select(
        col("node").alias("artist_id"), col("degree").alias("link_count"), "score"
    )


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute influence scores for all collaborating artists in the archive."""
    return compute_influence_scores(_read_lineups(spark, data_dir))


def compute_distances_from_hub(lineups: DataFrame) -> DataFrame:
    """Compute each artist's hop count from the highest-degree artist and its predecessor on the shortest
    path. Both are null if the artist is unreachable."""
    lineups = materialize(lineups)
    edges = build_collaboration_edges(lineups)
    artists = lineups.select(explode("lineup").alias("node")).distinct()
    degrees = edges.groupBy(col("source").alias("node")).agg(count("*").alias("degree"))
    hub = (
        artists.join(degrees, "node", "left")
        .orderBy(desc_nulls_last("degree"), "node")
        .limit(1)
    )
    distances = artists.join(graphs.breadth_first_search(edges, hub), "node", "left")
    return distances.select(
        col("node").alias("artist_id"), "hops", col("via").alias("via_artist_id")
    )


def artist_collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from the hub for all artists in the archive."""
    return compute_distances_from_hub(_read_lineups(spark, data_dir))


def detect_communities(lineups: DataFrame) -> DataFrame:
    """Assign each collaborating artist to a densely connected community (`scene_id`) using label propagation."""
    labels = graphs.propagate_labels(
        build_collaboration_edges(lineups), LABEL_PROPAGATION_ITERATIONS
    ).toDF("artist_id", "scene_id")
    return graphs.with_group_sizes(labels, "scene_id", "scene_size")


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities among all collaborating artists in the archive."""
    return detect_communities(_read_lineups(spark, data_dir))
