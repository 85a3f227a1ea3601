"""DuckDB reference queries for the history jobs, run against views named after the tables."""

from spinledger.plans.catalog.sql import SIGHTINGS_CTES, join_artist_names
from spinledger.plans.loading.sql import FILES_CTES, WEEKLY_REFRESH_CYCLE

ARCHIVE_FACTS_CTES = f"""{SIGHTINGS_CTES}, facts AS (
    SELECT market, album.release_date, track.name AS track_name, track.duration_ms,
        {join_artist_names("track.artists")} AS artists, fetched_on AS load_date
    FROM tracks
)"""

FULL_DATE_EXPR = """CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
    THEN try_cast(release_date AS DATE) END"""

LOADS_CTE = """loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no,
        lag(load_date) OVER (ORDER BY load_date) AS previous_load_date
    FROM (SELECT DISTINCT load_date FROM track_history)
)"""

BACKFILL_HISTORY_APPEND = f"""
WITH {ARCHIVE_FACTS_CTES}
SELECT load_date, market, count(*) AS row_count, count(*) FILTER (added) AS rows_added,
    coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms_total, count(DISTINCT artists) AS credit_count
FROM (SELECT *, false AS added FROM track_history UNION ALL BY NAME SELECT *, true AS added FROM facts) GROUP BY ALL"""

REPLACE_LOAD_DATES = f"""
WITH {ARCHIVE_FACTS_CTES}
SELECT load_date, market, count(*) AS row_count, coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms_total, rebuilt
FROM (
    SELECT *, false AS rebuilt FROM track_history WHERE load_date NOT IN (SELECT load_date FROM facts)
    UNION ALL BY NAME SELECT *, true AS rebuilt FROM facts
) GROUP BY ALL"""

REPAIR_REPEATED_LOADS = """
WITH counted AS (SELECT *, count(*) AS copies FROM track_history GROUP BY ALL),
repeats AS (
    SELECT load_date, list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS times_loaded
    FROM counted GROUP BY load_date
)
SELECT * EXCLUDE (copies, copy) FROM (
    SELECT *, unnest(range(copies // times_loaded)) AS copy FROM counted JOIN repeats USING (load_date))"""

COMPACT_HISTORY_SPELLS = f"""
WITH {LOADS_CTE}, islands AS (
    SELECT *, load_no - dense_rank() OVER (
        PARTITION BY market, release_date, track_name, duration_ms, artists ORDER BY load_no) AS island
    FROM track_history JOIN loads USING (load_date)
)
SELECT market, release_date, track_name, duration_ms, artists, min(load_date) AS first_load,
    max(load_date) AS last_load, count(DISTINCT load_date)::INT AS load_count, count(*) AS row_count,
    max(load_date) = (SELECT max(load_date) FROM loads) AS is_open
FROM islands GROUP BY market, release_date, track_name, duration_ms, artists, island"""

HISTORY_QUALITY_PROFILE = f"""
SELECT load_date, count(*) AS row_count, count(*) FILTER (market IS NULL) AS null_market,
    count(*) FILTER (market IS NOT NULL AND market NOT IN (SELECT market FROM markets)) AS unknown_market,
    count(*) FILTER (track_name IS NULL OR track_name = '') AS no_track_name,
    count(*) FILTER (duration_ms IS NULL) AS null_duration, count(*) FILTER (duration_ms <= 0) AS nonpositive_duration,
    count(*) FILTER (artists = '') AS no_artist, count(*) FILTER ({FULL_DATE_EXPR} IS NULL) AS no_full_date,
    count(*) - count(DISTINCT (market, release_date, track_name, duration_ms, artists)) AS surplus_rows
FROM track_history GROUP BY load_date"""

STALE_MARKET_LOADS = """
WITH snapshots AS (
    SELECT market, load_date, count(*) AS distinct_rows, list(entry ORDER BY entry) AS entries FROM (
        SELECT DISTINCT market, load_date, json_array(release_date, track_name, duration_ms, artists)::VARCHAR AS entry
        FROM track_history WHERE market IS NOT NULL)
    GROUP BY market, load_date
), judged AS (
    SELECT *, coalesce(entries = lag(entries) OVER (PARTITION BY market ORDER BY load_date), false) AS stale
    FROM snapshots
)
SELECT s.market, s.load_date, max(f.load_date) AS fresh_load_date,
    (s.load_date - max(f.load_date))::INT AS days_stale, s.distinct_rows
FROM judged s JOIN judged f ON f.market = s.market AND f.load_date < s.load_date AND NOT f.stale
WHERE s.stale GROUP BY s.market, s.load_date, s.distinct_rows"""

MISSING_MARKET_LOADS = """
WITH loaded AS (SELECT DISTINCT market, load_date, date_trunc('week', load_date)::DATE AS week FROM track_history),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM loaded)
SELECT market, week_start, week_start NOT IN (SELECT week FROM loaded) AS whole_load_missing,
    (SELECT max(load_date) FROM loaded WHERE loaded.market = m.market AND load_date < week_start) AS last_load_date
FROM markets m, weeks WHERE NOT EXISTS (FROM loaded WHERE loaded.market = m.market AND week = week_start)"""

RECONCILE_HISTORY_WITH_ARCHIVE = f"""
WITH {ARCHIVE_FACTS_CTES}, sides AS (
    SELECT *, 'both' AS side FROM (FROM track_history INTERSECT ALL FROM facts)
    UNION ALL SELECT *, 'history' FROM (FROM track_history EXCEPT ALL FROM facts)
    UNION ALL SELECT *, 'archive' FROM (FROM facts EXCEPT ALL FROM track_history)
)
SELECT load_date, market, count(*) FILTER (side = 'both') AS matched_rows,
    count(*) FILTER (side = 'history') AS history_only_rows, count(*) FILTER (side = 'archive') AS archive_only_rows
FROM sides WHERE load_date IN (SELECT load_date FROM track_history) AND load_date IN (SELECT load_date FROM facts)
GROUP BY load_date, market"""

NORMALIZE_RELEASE_DATES = """
WITH texts AS (
    SELECT release_date, count(*) AS row_count,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}){0,2}') AND release_date >= '0001'
            THEN try_cast((release_date || '-01-01')[:10] AS DATE) END AS first_day
    FROM track_history GROUP BY release_date
)
SELECT release_date,
    CASE WHEN coalesce(release_date, '') = '' THEN 'missing' WHEN first_day IS NULL THEN 'invalid'
        WHEN length(release_date) = 4 THEN 'year' WHEN length(release_date) = 7 THEN 'month' ELSE 'day' END
        AS date_precision,
    first_day,
    CASE length(release_date) WHEN 4 THEN make_date(year(first_day), 12, 31) WHEN 7 THEN last_day(first_day)
        ELSE first_day END AS last_day,
    row_count
FROM texts"""

LOAD_TO_LOAD_CHANGES = f"""
WITH {LOADS_CTE}, listed AS (FROM track_history WHERE market IS NOT NULL AND track_name IS NOT NULL),
later AS (
    SELECT load_date, market, track_name, artists, duration_ms, previous_load_date
    FROM listed JOIN loads USING (load_date) WHERE previous_load_date IS NOT NULL
), earlier AS (
    SELECT loads.load_date, market, track_name, artists, duration_ms, previous_load_date
    FROM listed JOIN loads ON listed.load_date = previous_load_date
)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

SPLIT_HISTORY_CREDITS = f"""
WITH {SIGHTINGS_CTES}, named AS (
    SELECT *, {join_artist_names("track.artists")} AS artists,
        list_filter(track.artists, lambda artist: artist.name IS NOT NULL) AS lineup
    FROM tracks
), lineups AS (
    SELECT artists, last(lineup ORDER BY fetched_at, doc_id, album_pos, track_pos) AS lineup,
        count(DISTINCT lineup) AS lineup_count
    FROM named GROUP BY artists
), members AS (
    SELECT artists, lineup_count, unnest(lineup) AS artist, (generate_subscripts(lineup, 1) - 1)::INT AS artist_pos
    FROM lineups
)
SELECT artists, artist_pos, artist.id AS artist_id, artist.name AS artist_name,
    coalesce(lineup_count, 0) AS lineup_count, row_count
FROM (SELECT artists, count(*) AS row_count FROM track_history WHERE artists <> '' GROUP BY artists)
LEFT JOIN members USING (artists)"""

ENTRY_KEY = "market, release_date, track_name, duration_ms, artists"

SNAPSHOT_METRICS = f"""count(*) AS row_count, count(DISTINCT ({ENTRY_KEY})) AS distinct_rows,
    coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms_total"""

ASSEMBLE_FULL_HISTORY = f"""
WITH offered AS (
    SELECT 1 AS rank, load_date, {ENTRY_KEY} FROM track_history
    UNION ALL (WITH {ARCHIVE_FACTS_CTES} SELECT 2, load_date, {ENTRY_KEY} FROM facts)
    UNION ALL (WITH {FILES_CTES} SELECT 3, written_on, {ENTRY_KEY} FROM file_facts)
    UNION ALL SELECT 4, load_date, {ENTRY_KEY} FROM ({WEEKLY_REFRESH_CYCLE})
)
SELECT load_date, market, ['history', 'archive', 'files', 'logs'][rank] AS source, row_count,
    (sum(row_count) OVER snapshot - row_count)::BIGINT AS rows_skipped, duration_ms_total, distinct_rows
FROM (SELECT load_date, market, rank, {SNAPSHOT_METRICS} FROM offered GROUP BY ALL)
WINDOW snapshot AS (PARTITION BY load_date, market) QUALIFY rank = min(rank) OVER snapshot"""

RETIRE_OLD_LOADS = f"""
SELECT load_date, market,
    CASE WHEN max(load_date) OVER () - load_date <= 56
        OR load_date = max(load_date) OVER (PARTITION BY market, date_trunc('month', load_date))
        THEN 'history' ELSE 'cold' END AS tier,
    row_count, distinct_rows, duration_ms_total
FROM (SELECT load_date, market, {SNAPSHOT_METRICS} FROM track_history GROUP BY ALL)"""
