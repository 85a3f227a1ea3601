"""DuckDB reference queries for the catalog jobs, run against views named after the tables."""


def join_artist_names(artists: str) -> str:
    return f"coalesce(array_to_string(list_transform({artists}, lambda artist: artist.name), ', '), '')"


SIGHTINGS_CTES = """
albums AS (
    SELECT doc_id, fetched_at, market, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on,
        date_trunc('week', fetched_on)::DATE AS week_start,
        unnest(data) AS album, (generate_subscripts(data, 1) - 1)::INT AS album_pos
    FROM market_documents
), tracks AS (
    SELECT *, unnest(album.tracks) AS track, generate_subscripts(album.tracks, 1) - 1 AS track_pos FROM albums
), credits AS (
    SELECT * EXCLUDE (album, track), album.id AS album_id, track.id AS track_id, unnest(track.artists) AS artist,
        (generate_subscripts(track.artists, 1) - 1)::INT AS artist_pos
    FROM tracks
), latest_tracks AS (
    SELECT * FROM tracks WHERE track.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY track.id ORDER BY fetched_at DESC, doc_id DESC, album_pos DESC, track_pos DESC) = 1
)"""

ARTIST_GRAPH_CTES = f"""{SIGHTINGS_CTES},
artists AS (SELECT DISTINCT artist.id AS artist_id FROM credits WHERE artist.id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.artist.id AS source, b.artist.id AS target
    FROM credits a JOIN credits b USING (doc_id, album_pos, track_pos) WHERE a.artist.id <> b.artist.id
), degrees AS MATERIALIZED (SELECT source AS artist_id, count(*) AS link_count FROM links GROUP BY source)"""

ALBUM_ENTRIES = f"""
WITH {SIGHTINGS_CTES}
SELECT doc_id, album_pos, market, album.id AS album_id, album.name AS album_name, album.album_type,
    album.release_date, {join_artist_names("album.artists")} AS album_artists, len(album.tracks)::INT AS track_count,
    coalesce(list_sum(list_transform(album.tracks, lambda track: track.duration_ms)), 0)::BIGINT AS duration_ms_total
FROM albums"""

ALBUM_VERSION_HISTORY = f"""
WITH {SIGHTINGS_CTES}, details AS (
    SELECT album.id AS album_id, album.name AS album_name, album.album_type, album.release_date, album.total_tracks,
        fetched_at, row_number() OVER (PARTITION BY album.id ORDER BY fetched_at, doc_id, album_pos) AS turn
    FROM albums WHERE album.id IS NOT NULL
), islands AS (
    SELECT *, turn - row_number() OVER (
        PARTITION BY album_id, album_name, album_type, release_date, total_tracks ORDER BY turn) AS island
    FROM details
), versions AS (
    SELECT album_id, album_name, album_type, release_date, total_tracks, island,
        min(turn) AS first_turn, min(fetched_at) AS valid_from, count(*) AS sighting_count
    FROM islands GROUP BY ALL
)
SELECT album_id, (row_number() OVER in_order)::INT AS version_no, album_name, album_type, release_date,
    total_tracks, valid_from, lead(valid_from) OVER in_order AS valid_to, sighting_count
FROM versions WINDOW in_order AS (PARTITION BY album_id ORDER BY first_turn)"""

ALBUM_RANK_MOVEMENT = f"""
WITH {SIGHTINGS_CTES}, places AS (
    SELECT market, week_start, album.id AS album_id, min(album_pos) + 1 AS best_place
    FROM albums WHERE market IS NOT NULL AND album.id IS NOT NULL GROUP BY ALL
)
SELECT p.*, q.best_place AS previous_place,
    CASE WHEN p.best_place < q.best_place THEN 'up' WHEN p.best_place > q.best_place THEN 'down'
        WHEN p.best_place = q.best_place THEN 'same'
        WHEN p.week_start > min(p.week_start) OVER (PARTITION BY p.market, p.album_id) THEN 'returned'
        ELSE 'new' END AS movement
FROM places p
LEFT JOIN places q ON q.market = p.market AND q.album_id = p.album_id AND q.week_start = p.week_start - 7"""

MARKET_ROLLOUT_DELAY = f"""
WITH {SIGHTINGS_CTES}, firsts AS (
    SELECT market, album.id AS album_id, min(week_start) AS week
    FROM albums WHERE market IS NOT NULL AND album.id IS NOT NULL GROUP BY ALL
), launches AS (SELECT album_id, min(week) AS launch FROM firsts GROUP BY album_id HAVING count(*) >= 2)
SELECT market, count(*) AS album_count, count(*) FILTER (week = launch) AS first_wave_count,
    avg((week - launch) // 7) AS avg_delay_weeks, max((week - launch) // 7)::INT AS max_delay_weeks
FROM firsts JOIN launches USING (album_id) GROUP BY market"""

TRACK_ARTIST_CREDITS = f"""
WITH {SIGHTINGS_CTES}
SELECT track_id, artist_pos, artist.id AS artist_id, artist.name AS artist_name,
    (count(*) OVER (PARTITION BY track_id))::INT AS credit_count
FROM credits SEMI JOIN latest_tracks USING (doc_id, album_pos, track_pos)"""

ARTIST_PROFILES = f"""
WITH {SIGHTINGS_CTES}
SELECT artist.id AS artist_id,
    last(artist.name ORDER BY fetched_at, doc_id, album_pos, track_pos, artist_pos)
        FILTER (artist.name IS NOT NULL) AS artist_name,
    count(DISTINCT track_id) AS track_count, count(DISTINCT track_id) FILTER (artist_pos = 0) AS lead_track_count,
    count(DISTINCT album_id) AS album_count, count(DISTINCT market) AS market_count,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM credits WHERE artist.id IS NOT NULL GROUP BY artist.id"""

ARTIST_COLLABORATION_PAIRS = f"""
WITH {SIGHTINGS_CTES}
SELECT a.artist.id AS artist_a, b.artist.id AS artist_b, count(DISTINCT a.track_id) AS track_count,
    count(DISTINCT a.album_id) AS album_count, count(DISTINCT a.market) AS market_count,
    min(a.fetched_at) AS first_seen_at
FROM credits a JOIN credits b USING (doc_id, album_pos, track_pos)
WHERE a.track_id IS NOT NULL AND a.artist.id < b.artist.id GROUP BY ALL"""

ARTIST_COLLABORATION_GROUPS = f"""
WITH RECURSIVE {ARTIST_GRAPH_CTES}, reach AS (
    SELECT artist_id, artist_id AS origin FROM artists
    WHERE artist_id NOT IN (SELECT source FROM links WHERE target < source)
    UNION SELECT target, origin FROM reach JOIN links ON source = artist_id WHERE origin < target
), grouped AS (SELECT artist_id, min(origin) AS group_id FROM reach GROUP BY artist_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""

ARTIST_INFLUENCE_RANK = f"""
WITH RECURSIVE {ARTIST_GRAPH_CTES}, scores AS (
    SELECT 0 AS step, artist_id, 1::DOUBLE / (SELECT count(*) FROM degrees) AS score FROM degrees
    UNION ALL
    SELECT step + 1, target, 0.15::DOUBLE / (SELECT count(*) FROM degrees) + 0.85 * sum(score / link_count)
    FROM scores JOIN degrees USING (artist_id) JOIN links ON source = artist_id WHERE step < 20 GROUP BY step, target
)
SELECT artist_id, link_count, score FROM scores JOIN degrees USING (artist_id) WHERE step = 20"""

ARTIST_COLLABORATION_DISTANCE = f"""
WITH RECURSIVE {ARTIST_GRAPH_CTES}, centre AS (
    SELECT artist_id FROM artists LEFT JOIN degrees USING (artist_id)
    ORDER BY link_count DESC NULLS LAST, artist_id LIMIT 1
), layers AS (
    SELECT 0 AS hops, list(artist_id) AS layer, list(artist_id) AS seen FROM centre
    UNION ALL
    SELECT hops + 1, list(DISTINCT target), any_value(seen) || list(DISTINCT target)
    FROM (SELECT hops, seen, unnest(layer) AS source FROM layers) JOIN links USING (source)
    WHERE NOT list_contains(seen, target) GROUP BY hops
), distances AS (SELECT unnest(layer) AS artist_id, hops FROM layers)
SELECT artist_id, hops, (
    SELECT min(source) FROM links JOIN distances nearer ON nearer.artist_id = source
    WHERE target = d.artist_id AND nearer.hops = d.hops - 1) AS via_artist_id
FROM artists LEFT JOIN distances d USING (artist_id)"""

ARTIST_SCENES = f"""
WITH RECURSIVE {ARTIST_GRAPH_CTES}, ballots AS (FROM links UNION ALL SELECT artist_id, artist_id FROM degrees),
labels AS (
    SELECT 0 AS step, artist_id, artist_id AS label FROM degrees
    UNION ALL
    SELECT step + 1, target, first(label ORDER BY votes DESC, label) FROM (
        SELECT step, target, label, count(*) AS votes
        FROM labels JOIN ballots ON source = artist_id WHERE step < 10 GROUP BY ALL
    ) GROUP BY step, target
)
SELECT artist_id, label AS scene_id, count(*) OVER (PARTITION BY label) AS scene_size FROM labels WHERE step = 10"""

SAME_RECORDING_GROUPS = f"""
WITH RECURSIVE {SIGHTINGS_CTES}, described AS MATERIALIZED (
    SELECT track.id AS track_id, replace(lower(track.name), ' ', '') AS title, track.duration_ms::BIGINT AS length,
        list_transform(track.artists, lambda artist: artist.id) AS artist_ids
    FROM latest_tracks
), matches AS MATERIALIZED (
    SELECT a.track_id AS source, b.track_id AS target FROM described a JOIN described b USING (title)
    WHERE title <> '' AND a.length > 0 AND b.length > 0 AND abs(a.length - b.length) <= 2000
        AND list_has_any(a.artist_ids, b.artist_ids)
), reach AS (
    SELECT track_id, track_id AS origin FROM described
    UNION SELECT target, origin FROM reach JOIN matches ON source = track_id
), grouped AS (SELECT track_id, min(origin) AS recording_id FROM reach GROUP BY track_id)
SELECT *, count(*) OVER (PARTITION BY recording_id) AS group_size FROM grouped"""

NEAR_DUPLICATE_ALBUMS = f"""
WITH {SIGHTINGS_CTES}, titles AS (
    SELECT *, count(*) OVER (PARTITION BY album_id) AS size FROM (
        SELECT DISTINCT album.id AS album_id, lower(track.name) AS title FROM tracks
        WHERE album.id IS NOT NULL AND track.name IS NOT NULL)
)
SELECT a.album_id AS album_a, b.album_id AS album_b, count(*)::INT AS shared_titles,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM titles a JOIN titles b USING (title) WHERE a.album_id < b.album_id AND a.size >= 3 AND b.size >= 3
GROUP BY a.album_id, b.album_id, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""
