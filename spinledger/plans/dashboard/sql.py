"""DuckDB reference queries for the exact dashboard reports, run against views named after the tables."""

from spinledger.plans.history.sql import FULL_DATE_EXPR

LISTED_CTE = """listed AS (
    SELECT *, date_trunc('month', load_date)::DATE AS load_month, date_trunc('week', load_date)::DATE AS week
    FROM track_history WHERE market IS NOT NULL AND track_name IS NOT NULL
)"""

TRACK_KEY = "track_name, artists, duration_ms"

LATEST_MARKET_SNAPSHOT = """
SELECT *, count(*) AS copies, ((SELECT max(load_date) FROM track_history) - load_date)::INT AS days_behind
FROM track_history h WHERE load_date = (SELECT max(load_date) FROM track_history WHERE market = h.market)
GROUP BY market, release_date, track_name, duration_ms, artists, load_date"""

MARKET_LOAD_SUMMARY = f"""
WITH {LISTED_CTE}, tracks AS (SELECT load_date, market, {TRACK_KEY}, count(*) AS copies FROM listed GROUP BY ALL)
SELECT load_date, market, sum(copies)::BIGINT AS row_count, count(*) AS track_count,
    count(DISTINCT artists) FILTER (artists <> '') AS credit_count,
    coalesce(sum(duration_ms) FILTER (duration_ms > 0), 0) / 60000 AS total_minutes,
    avg(duration_ms) FILTER (duration_ms > 0) AS avg_duration_ms
FROM tracks GROUP BY load_date, market"""

DASHBOARD_TOTALS_CUBE = f"""
SELECT grouping(load_month) = 0 AS by_month, grouping(market) = 0 AS by_market, grouping(release_year) = 0 AS by_year,
    load_month, market, release_year, count(*) AS row_count,
    count(DISTINCT ({TRACK_KEY})) FILTER (track_name IS NOT NULL) AS track_count,
    coalesce(sum(duration_ms), 0)::BIGINT AS duration_ms_total
FROM (
    SELECT *, date_trunc('month', load_date)::DATE AS load_month,
        CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}') THEN release_date[:4]::INT END AS release_year
    FROM track_history
) GROUP BY CUBE (load_month, market, release_year) HAVING count(*) > 0"""

SEARCH_TRACKS = f"""
WITH {LISTED_CTE}
SELECT {TRACK_KEY}, count(DISTINCT market) AS market_count, count(DISTINCT load_date) AS load_count,
    min(load_date) AS first_load, max(load_date) AS last_load
FROM listed WHERE contains(lower(track_name), 'remix') OR contains(lower(artists), 'remix') GROUP BY ALL"""

TOP_ARTISTS_PER_MARKET = f"""
WITH {LISTED_CTE}, credits AS (
    SELECT market, load_month, artists, count(DISTINCT ({TRACK_KEY})) AS track_count
    FROM listed WHERE artists <> '' GROUP BY ALL
)
SELECT market, load_month,
    (row_number() OVER (PARTITION BY market, load_month ORDER BY track_count DESC, artists))::INT AS place,
    artists, track_count, track_count / sum(track_count) OVER (PARTITION BY market, load_month) AS track_share
FROM credits QUALIFY place <= 10"""

WIDEST_RELEASED_TRACKS = f"""
WITH {LISTED_CTE}, reach AS (
    SELECT load_date, {TRACK_KEY}, count(DISTINCT market) AS market_count, list_sort(list(DISTINCT market)) AS market_list
    FROM listed GROUP BY ALL
)
SELECT load_date, (row_number() OVER (
    PARTITION BY load_date ORDER BY market_count DESC, track_name, artists, duration_ms NULLS LAST))::INT AS place,
    {TRACK_KEY}, market_count, market_list
FROM reach QUALIFY place <= 20"""

LONGEST_TRACKS_PER_MARKET = f"""
WITH {LISTED_CTE}
SELECT *, (rank() OVER (PARTITION BY market, load_date ORDER BY duration_ms DESC))::INT AS place,
    printf('%d:%02d', duration_ms // 60000, duration_ms // 1000 % 60) AS length_text
FROM (SELECT DISTINCT market, load_date, {TRACK_KEY} FROM listed WHERE duration_ms > 0) QUALIFY place <= 5"""

TOP_TITLE_WORDS = f"""
WITH words AS (
    SELECT date_trunc('month', load_date)::DATE AS load_month, {TRACK_KEY},
        unnest(regexp_extract_all(lower(track_name), '[\\pL\\pM\\pN]+')) AS word
    FROM track_history
), counted AS (SELECT load_month, word, count(DISTINCT ({TRACK_KEY})) AS track_count FROM words GROUP BY ALL)
SELECT load_month, (row_number() OVER (PARTITION BY load_month ORDER BY track_count DESC, word))::INT AS place,
    word, track_count
FROM counted QUALIFY place <= 20"""

DURATION_HISTOGRAM = f"""
WITH {LISTED_CTE}, tracks AS (SELECT DISTINCT market, {TRACK_KEY} FROM listed WHERE duration_ms > 0)
SELECT market, bucket::INT AS bucket_start_seconds,
    count(*) FILTER (least(duration_ms // 30000 * 30, 600) = bucket) AS track_count,
    track_count / count(*) AS track_share
FROM tracks, generate_series(0, 600, 30) AS buckets (bucket) GROUP BY market, bucket"""

DURATION_PERCENTILES = f"""
WITH {LISTED_CTE}
SELECT market, load_month, count(*) AS track_count,
    quantile_cont(duration_ms, 0.25) AS p25_ms, quantile_cont(duration_ms, 0.5) AS median_ms,
    quantile_cont(duration_ms, 0.75) AS p75_ms, quantile_cont(duration_ms, 0.95) AS p95_ms
FROM (SELECT DISTINCT market, load_month, {TRACK_KEY} FROM listed WHERE duration_ms > 0) GROUP BY ALL"""

RELEASE_CALENDAR = f"""
SELECT release_date[:7] AS release_month, count(*) FILTER (isodow(day) = 1) AS monday,
    count(*) FILTER (isodow(day) = 2) AS tuesday, count(*) FILTER (isodow(day) = 3) AS wednesday,
    count(*) FILTER (isodow(day) = 4) AS thursday, count(*) FILTER (isodow(day) = 5) AS friday,
    count(*) FILTER (isodow(day) = 6) AS saturday, count(*) FILTER (isodow(day) = 7) AS sunday,
    count(*) AS release_count
FROM (SELECT DISTINCT release_date, {TRACK_KEY}, {FULL_DATE_EXPR} AS day FROM track_history WHERE track_name IS NOT NULL)
WHERE day IS NOT NULL GROUP BY release_month"""

RELEASE_LISTING_LAG = f"""
WITH {LISTED_CTE}, lags AS (
    SELECT market, min(load_date) - {FULL_DATE_EXPR} AS days FROM listed GROUP BY market, release_date, {TRACK_KEY}
)
SELECT market, count(*) AS release_count, count(*) FILTER (days < 0) AS early_count,
    count(*) FILTER (days BETWEEN 0 AND 7) AS first_week_count, count(*) FILTER (days > 7) AS later_count,
    median(days) AS median_lag_days
FROM lags WHERE days IS NOT NULL GROUP BY market"""

WEEKLY_NEW_TRACK_TREND = f"""
WITH {LISTED_CTE}, firsts AS (SELECT market, min(week) AS week FROM listed GROUP BY market, {TRACK_KEY}),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM listed),
counted AS (
    SELECT market, week_start, count(*) FILTER (week = week_start) AS new_tracks FROM firsts, weeks GROUP BY ALL
)
SELECT *, new_tracks - lag(new_tracks) OVER by_week AS week_change,
    avg(new_tracks) OVER (by_week ROWS 3 PRECEDING) AS avg_4_weeks,
    (sum(new_tracks) OVER by_week)::BIGINT AS total_so_far
FROM counted WINDOW by_week AS (PARTITION BY market ORDER BY week_start)"""

LISTING_RETENTION_COHORTS = f"""
WITH {LISTED_CTE}, presence AS (
    SELECT DISTINCT market, {TRACK_KEY}, week, min(week) OVER (PARTITION BY market, {TRACK_KEY}) AS cohort_week FROM listed
), sizes AS (SELECT cohort_week, count(DISTINCT (market, {TRACK_KEY})) AS cohort_size FROM presence GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS still_listed, cohort_size,
    count(*) / cohort_size AS retention
FROM presence JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_size"""

MARKET_EXCLUSIVE_TRACKS = f"""
WITH {LISTED_CTE}, credits AS (
    SELECT artists, count(DISTINCT market) = 1 AS is_local FROM listed WHERE artists <> '' GROUP BY artists
)
SELECT {TRACK_KEY}, min(market) AS market, min(load_date) AS first_load, max(load_date) AS last_load,
    count(DISTINCT load_date) AS load_count, is_local AS artist_is_local
FROM listed LEFT JOIN credits USING (artists) GROUP BY {TRACK_KEY}, is_local HAVING count(DISTINCT market) = 1"""

MARKET_OVERLAP = f"""
WITH {LISTED_CTE}, held AS (SELECT DISTINCT market, json_array({TRACK_KEY})::VARCHAR AS track FROM listed),
sizes AS (SELECT market, count(*) AS size FROM held GROUP BY market),
shared AS (
    SELECT a.market AS market_a, b.market AS market_b, count(*) AS tracks
    FROM held a JOIN held b USING (track) GROUP BY ALL
)
SELECT a.market AS market_a, b.market AS market_b, coalesce(tracks, 0) AS shared_tracks,
    a.size - shared_tracks AS only_a, b.size - shared_tracks AS only_b,
    shared_tracks / (a.size + b.size - shared_tracks) AS similarity
FROM sizes a JOIN sizes b ON a.market < b.market
LEFT JOIN shared ON shared.market_a = a.market AND shared.market_b = b.market"""

HOSTED_DASHBOARD_REPORT = f"""
WITH {LISTED_CTE}, views AS (
    SELECT load_date, market, {TRACK_KEY}, min({FULL_DATE_EXPR}) AS released_on FROM listed GROUP BY ALL
    UNION ALL
    SELECT load_date, NULL, {TRACK_KEY}, min({FULL_DATE_EXPR}) FROM listed GROUP BY load_date, {TRACK_KEY}
), labelled AS (
    SELECT *, 'total' AS chart, 'all' AS label FROM views
    UNION ALL SELECT *, 'release_day', released_on::VARCHAR FROM views
    UNION ALL SELECT *, 'minutes', CASE WHEN duration_ms > 0 THEN least(duration_ms // 60000, 10)::VARCHAR END
        FROM views
    UNION ALL SELECT *, 'artists', artists FROM views WHERE artists <> ''
), bars AS (
    SELECT load_date, market, chart, label, count(*) AS track_count,
        avg(duration_ms) FILTER (duration_ms > 0) AS avg_duration_ms
    FROM labelled GROUP BY ALL
)
SELECT * FROM bars
QUALIFY chart <> 'artists'
    OR row_number() OVER (PARTITION BY load_date, market, chart ORDER BY track_count DESC, label) <= 10"""
