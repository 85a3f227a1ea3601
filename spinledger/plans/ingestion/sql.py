"""Expected results of the ingestion jobs, as plain DuckDB SQL over views named after the tables."""

RESPONSES_CTES = """
listing_bodies AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS answer
    FROM (SELECT DISTINCT * FROM listing_responses)
), listing_items AS (
    SELECT *, coalesce(json_extract(answer, '$.albums.items[*]'), []) AS items FROM listing_bodies
), listings AS (
    SELECT *, coalesce(json_type(answer) = 'OBJECT'
        AND coalesce(json_type(answer, '$.albums'), 'OBJECT') = 'OBJECT'
        AND coalesce(json_type(answer, '$.albums.items'), 'ARRAY') = 'ARRAY'
        AND len(list_filter(items, lambda album: json_type(album, '$.id') = 'VARCHAR')) = len(items), false) AS usable
    FROM listing_items
), entries AS (
    SELECT run_id, market, (place - 1)::INT AS album_pos, album ->> '$.id' AS album_id, album
    FROM (SELECT *, unnest(items) AS album, generate_subscripts(items, 1) AS place FROM listings WHERE usable)
    WHERE place <= 50
), attempt_bodies AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS answer
    FROM (SELECT DISTINCT * FROM track_responses)
), attempts AS (
    SELECT *, coalesce(json_type(answer) = 'OBJECT', false) AS succeeded FROM attempt_bodies
), last_attempts AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (PARTITION BY run_id, market, album_id ORDER BY album_pos DESC, attempt DESC) = 1
), last_successes AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, market, album_id) AS success_count FROM attempts WHERE succeeded
    QUALIFY row_number() OVER (PARTITION BY run_id, market, album_id ORDER BY album_pos DESC, attempt DESC) = 1
)"""

# Must follow RESPONSES_CTES. Joins each listing entry to its first and final attempts.
FINAL_ATTEMPTS_CTE = """
final_attempts AS (
    SELECT e.run_id, e.market, e.album_pos, e.album_id, coalesce(first.status = 429, false) AS retried,
        first.retry_after, final.status, final.body, final.answer, final.succeeded
    FROM entries e
    LEFT JOIN attempts first
        ON (first.run_id, first.market, first.album_pos, first.attempt) = (e.run_id, e.market, e.album_pos, 1)
    LEFT JOIN attempts final
        ON (final.run_id, final.market, final.album_pos) = (e.run_id, e.market, e.album_pos)
        AND final.attempt = CASE WHEN first.status = 429 THEN 2 ELSE 1 END
)"""

DURATION_EXPR = """CASE WHEN json_type(track, '$.duration_ms') LIKE '%BIGINT'
    THEN try_cast(track ->> '$.duration_ms' AS INT) END"""

# Extracts the history table's track columns from a JSON value named `track`.
TRACK_COLUMNS = f"""track ->> '$.name' AS track_name, {DURATION_EXPR} AS duration_ms,
    coalesce(array_to_string(list_transform(json_extract(track, '$.artists[*]'), lambda a: a ->> '$.name'), ', '), '')
        AS artists"""

RETRY_SECONDS_EXPR = "CASE WHEN regexp_full_match(retry_after, '[0-9]{1,9}') THEN retry_after::INT ELSE 1 END"

LISTED_ALBUMS = f"""
WITH {RESPONSES_CTES}
SELECT run_id, market, album_pos, album_id, album ->> '$.name' AS album_name,
    album ->> '$.release_date' AS release_date,
    'https://api.music.example/v1/albums/' || replace(url_encode(album_id), '~', '%7E') || '/tracks' AS tracks_url
FROM entries"""

ALBUMS_PER_LISTING = f"""
WITH {RESPONSES_CTES}
SELECT run_id, market, len(items)::INT AS albums_returned, least(len(items), 50)::INT AS albums_kept,
    len(list_distinct(list_transform(items[1:50], lambda album: album ->> '$.id')))::INT AS distinct_albums,
    len(items) > 50 OR coalesce(json_type(answer, '$.albums.next') = 'VARCHAR', false) AS has_more
FROM listings WHERE usable"""

LAST_SUCCESSFUL_TRACKS = f"""
WITH {RESPONSES_CTES}
SELECT run_id, market, album_id, album_pos, attempt,
    CASE WHEN coalesce(json_type(answer, '$.items'), 'ARRAY') = 'ARRAY'
        THEN list_transform(json_extract(answer, '$.items[*]'), lambda track: track ->> '$.name') END AS track_names,
    success_count
FROM last_successes"""

FETCH_LISTINGS = f"""
WITH {RESPONSES_CTES}
SELECT run_id, market, 'https://api.music.example/v1/new-releases?limit=50&market=' || market AS url, status, body,
    CASE WHEN usable THEN 'ok' WHEN status = 200 THEN 'unusable' WHEN status IS NULL THEN 'no_answer'
        ELSE 'failed' END AS outcome
FROM (SELECT run_id, market FROM ingest_runs, markets) LEFT JOIN listings USING (run_id, market)"""

FETCH_ALBUM_TRACKS = f"""
WITH {RESPONSES_CTES}, {FINAL_ATTEMPTS_CTE}
SELECT run_id, market, album_pos, album_id, CASE WHEN retried THEN 2 ELSE 1 END AS attempts,
    CASE WHEN retried THEN {RETRY_SECONDS_EXPR} ELSE 0 END AS wait_seconds, status, body
FROM final_attempts"""

FETCH_BATCH_PLAN = f"""
WITH {RESPONSES_CTES},
turns AS (SELECT market, row_number() OVER (ORDER BY market_pos, market) - 1 AS turn FROM markets),
batches AS (
    SELECT run_id, market, turn, (album_pos // 10 + 1)::INT AS batch_no, list(album_id ORDER BY album_pos) AS album_ids
    FROM entries JOIN turns USING (market) GROUP BY ALL
)
SELECT run_id, market, batch_no, (count(*) OVER (PARTITION BY run_id, market))::INT AS batch_total, album_ids,
    5 * turn + 2 * (row_number() OVER (PARTITION BY run_id ORDER BY turn, batch_no) - 1) AS paused_before_seconds
FROM batches"""

FETCH_ONCE_PER_ALBUM = f"""
WITH {RESPONSES_CTES}, {FINAL_ATTEMPTS_CTE}
SELECT run_id, album_id, count(*) AS entry_count, count(DISTINCT market) AS market_count,
    min(market) AS asked_market, first(status ORDER BY market, album_pos) AS status
FROM final_attempts GROUP BY run_id, album_id"""

RESUME_STOPPED_INGESTION = f"""
WITH {RESPONSES_CTES}, due AS (SELECT run_id, market FROM ingest_runs, markets)
SELECT run_id, market, 'listing' AS kind, NULL::VARCHAR AS album_id, status AS last_status
FROM due LEFT JOIN listings USING (run_id, market) WHERE usable IS NOT TRUE
UNION ALL
SELECT DISTINCT run_id, market, 'tracks', album_id, status
FROM due JOIN entries USING (run_id, market)
ANTI JOIN last_successes USING (run_id, market, album_id)
LEFT JOIN last_attempts USING (run_id, market, album_id)"""

REPLAY_INGESTION = f"""
WITH {RESPONSES_CTES}, {FINAL_ATTEMPTS_CTE},
lengths AS (
    SELECT run_id, market, album_id, first(json_array_length(answer, '$.items') ORDER BY album_pos DESC) AS tracks
    FROM final_attempts WHERE succeeded GROUP BY ALL
)
SELECT run_id, market, 'new_releases_' || market || '.json' AS file_name,
    coalesce(list(album_id ORDER BY album_pos) FILTER (album_id IS NOT NULL), []) AS album_ids,
    coalesce(sum(tracks), 0)::BIGINT AS track_count
FROM listings JOIN ingest_runs USING (run_id) JOIN markets USING (market)
LEFT JOIN entries USING (run_id, market) LEFT JOIN lengths USING (run_id, market, album_id)
WHERE usable GROUP BY run_id, market"""

FETCH_AUDIT = """
WITH requests AS (
    SELECT DISTINCT run_id, market, 'listing' AS kind, false AS retried, status FROM listing_responses
    UNION ALL
    SELECT run_id, market, 'tracks', attempt > 1, status FROM track_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, market, album_pos ORDER BY attempt DESC) = 1
)
SELECT market, kind,
    CASE WHEN retried AND status = 200 THEN 'ok_after_retry' WHEN retried THEN 'failed_after_retry'
        WHEN status = 200 THEN 'ok' WHEN status = 429 THEN 'throttled' WHEN status IS NULL THEN 'no_answer'
        ELSE 'failed' END AS outcome,
    count(*) AS request_count, count(DISTINCT run_id) AS run_count
FROM requests GROUP BY ALL"""

RUN_SUMMARY = """
WITH l AS (SELECT DISTINCT * FROM listing_responses), t AS (SELECT DISTINCT * FROM track_responses),
sent AS (SELECT run_id, status, requested_at FROM l UNION ALL SELECT run_id, status, requested_at FROM t)
SELECT run_id,
    (SELECT count(*) FROM l WHERE l.run_id = r.run_id) AS listings_sent,
    (SELECT count(*) FROM l WHERE l.run_id = r.run_id AND status = 200) AS listings_ok,
    (SELECT count(*) FROM markets WHERE market NOT IN (SELECT market FROM l WHERE l.run_id = r.run_id))
        AS markets_missing,
    (SELECT count(DISTINCT (market, album_pos)) FROM t WHERE t.run_id = r.run_id) AS track_requests,
    (SELECT count(*) FROM t WHERE t.run_id = r.run_id AND attempt > 1) AS retries,
    (SELECT count(*) FROM sent WHERE sent.run_id = r.run_id AND status = 429) AS throttled,
    (SELECT epoch_us(max(requested_at)) - epoch_us(r.started_at) FROM sent WHERE sent.run_id = r.run_id)::DOUBLE
        / 1000000 AS elapsed_seconds
FROM ingest_runs r"""

PEAK_REQUEST_RATE = """
WITH requests AS (
    SELECT requested_at, status FROM (SELECT DISTINCT * FROM listing_responses)
    UNION ALL SELECT requested_at, status FROM (SELECT DISTINCT * FROM track_responses)
), pressures AS (
    SELECT *, count(*) OVER (ORDER BY epoch_us(requested_at) RANGE 29999999 PRECEDING) AS pressure FROM requests
)
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS request_count,
    count(*) FILTER (status = 429) AS throttled_count, max(pressure) AS peak_pressure,
    first(requested_at ORDER BY pressure DESC, requested_at) AS peak_at
FROM pressures GROUP BY hour_start"""

ALBUMS_LOST_IN_LOAD = f"""
WITH {RESPONSES_CTES}
SELECT run_id, market, e.album_pos, album_id,
    CASE WHEN s.succeeded THEN 'no_tracks' WHEN a.attempt IS NULL THEN 'not_recorded'
        WHEN a.status = 429 THEN 'throttled' WHEN a.status = 200 THEN 'bad_body'
        WHEN a.status IS NULL THEN 'no_answer' ELSE 'http_error' END AS cause
FROM entries e
LEFT JOIN last_successes s USING (run_id, market, album_id)
LEFT JOIN last_attempts a USING (run_id, market, album_id)
WHERE coalesce(json_array_length(s.answer, '$.items'), 0) = 0"""

INCOMPLETE_TRACK_LISTS = f"""
WITH {RESPONSES_CTES}, pages AS (
    SELECT album_id, json_array_length(answer, '$.items')::INT AS tracks_received,
        CASE WHEN json_type(answer, '$.total') LIKE '%BIGINT' THEN try_cast(answer ->> '$.total' AS INT) END
            AS tracks_total,
        CASE WHEN json_type(answer, '$.next') = 'VARCHAR' THEN answer ->> '$.next' END AS next_url,
        count(DISTINCT market) OVER (PARTITION BY album_id) AS market_count
    FROM attempts WHERE succeeded AND json_type(answer, '$.items') = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY album_id ORDER BY requested_at DESC, run_id DESC, market DESC, album_pos DESC, attempt DESC) = 1
)
SELECT * FROM pages WHERE next_url IS NOT NULL OR tracks_total > tracks_received"""

RETRY_OUTCOMES = f"""
WITH attempts AS (SELECT DISTINCT * FROM track_responses),
throttled AS (SELECT *, {RETRY_SECONDS_EXPR} AS wait_seconds FROM attempts WHERE attempt = 1 AND status = 429)
SELECT wait_seconds, count(*) AS throttled_count, count(retry.attempt) AS retried_count,
    count(*) FILTER (retry.status = 200) AS recovered_count,
    count(*) FILTER (retry.status = 429) AS throttled_again_count,
    count(*) FILTER (epoch_us(retry.requested_at) - epoch_us(t.requested_at) < wait_seconds * 1e6) AS too_early_count
FROM throttled t LEFT JOIN (FROM attempts WHERE attempt = 2) retry USING (run_id, market, album_pos)
GROUP BY wait_seconds"""

RECOVER_LOST_ALBUMS = f"""
WITH {RESPONSES_CTES}, latest AS (
    SELECT album_id, run_id AS source_run_id, market AS source_market, json_extract(answer, '$.items[*]') AS tracks
    FROM attempts WHERE succeeded AND json_array_length(answer, '$.items') > 0
    QUALIFY row_number() OVER (
        PARTITION BY album_id ORDER BY requested_at DESC, run_id DESC, market DESC, album_pos DESC, attempt DESC) = 1
), recovered AS (
    SELECT *, unnest(tracks) AS track, (generate_subscripts(tracks, 1) - 1)::INT AS track_pos
    FROM entries ANTI JOIN last_successes USING (run_id, market, album_id) JOIN latest USING (album_id)
)
SELECT run_id, market, album_pos, track_pos, album ->> '$.release_date' AS release_date, {TRACK_COLUMNS},
    source_run_id, source_market
FROM recovered"""

INCREMENTAL_TRACK_FETCH = f"""
WITH RECURSIVE {RESPONSES_CTES}, {FINAL_ATTEMPTS_CTE}, queue AS MATERIALIZED (
    SELECT run_id, market, album_pos, album_id, retried, epoch_us(started_at) AS started,
        row_number() OVER (ORDER BY started_at, run_id, market, album_pos) AS place,
        CASE WHEN succeeded THEN nullif(len(json_extract(answer, '$.items[*]')), 0)::INT END AS tracks
    FROM final_attempts JOIN ingest_runs USING (run_id)
), stored AS (
    SELECT min(place) AS place FROM queue WHERE tracks > 0 GROUP BY album_id
    UNION ALL
    SELECT min(later.place) FROM stored JOIN queue USING (place) JOIN queue later USING (album_id)
    WHERE later.tracks > 0 AND later.started - queue.started >= 336 * 3600000000 GROUP BY album_id
)
SELECT e.run_id, e.market, e.album_pos, e.album_id,
    CASE WHEN a.place IS NULL THEN 'failed' WHEN a.place = e.place THEN 'api' ELSE 'store' END AS source,
    CASE WHEN a.place < e.place THEN 0 WHEN e.retried THEN 2 ELSE 1 END AS attempts,
    a.run_id AS answer_run_id, a.tracks AS track_count
FROM queue e LEFT JOIN (FROM stored JOIN queue USING (place)) a
    ON a.album_id = e.album_id AND a.place <= e.place AND e.started - a.started < 336 * 3600000000"""
