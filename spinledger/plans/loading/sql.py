"""Reference DuckDB SQL for the output of the loading jobs, run against views named after the tables."""

from spinledger.plans.ingestion.sql import DURATION_EXPR, RESPONSES_CTES, TRACK_COLUMNS

FILES_CTES = f"""
file_values AS (
    SELECT *, make_timestamp(epoch_us(written_at))::DATE AS written_on, ends_with(file_name, '.json') AS is_json,
        regexp_full_match(file_text, '[ \\t\\r\\n]*') AS is_blank,
        CASE WHEN json_valid(file_text) THEN file_text::JSON END AS value
    FROM landed_files
), files AS (
    SELECT *, CASE WHEN is_json AND json_type(value) = 'OBJECT' THEN value END AS document FROM file_values
), file_albums AS (
    SELECT file_id, file_name, written_on, document ->> '$.market' AS market,
        unnest(json_extract(document, '$.data[*]')) AS album
    FROM files
), file_tracks AS (
    SELECT * EXCLUDE album, album ->> '$.release_date' AS release_date,
        unnest(json_extract(album, '$.tracks[*]')) AS track
    FROM file_albums
), file_facts AS (SELECT * EXCLUDE track, {TRACK_COLUMNS} FROM file_tracks)"""

SCAN_LANDED_DOCUMENTS = f"""
WITH {FILES_CTES}
SELECT file_id, document ->> '$.market' AS market,
    CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN list_transform(json_extract(document, '$.data[*]'),
        lambda album: CASE WHEN json_type(album) = 'OBJECT' THEN {{
            'release_date': album ->> '$.release_date',
            'tracks': CASE WHEN json_type(album, '$.tracks') = 'ARRAY' THEN list_transform(
                json_extract(album, '$.tracks[*]'),
                lambda track: CASE WHEN json_type(track) = 'OBJECT' THEN {{
                    'name': track ->> '$.name',
                    'duration_ms': {DURATION_EXPR},
                    'artists': CASE WHEN json_type(track, '$.artists') = 'ARRAY' THEN list_transform(
                        json_extract(track, '$.artists[*]'),
                        lambda artist: CASE WHEN json_type(artist) = 'OBJECT'
                            THEN {{'name': artist ->> '$.name'}} END) END
                }} END) END
        }} END) END AS data,
    document IS NULL AS unreadable
FROM files WHERE is_json AND NOT is_blank"""

LOAD_STAGE_COUNTS = f"""
WITH {FILES_CTES}
SELECT 'documents' AS stage, count(*) AS row_count FROM files WHERE is_json AND NOT is_blank
UNION ALL SELECT 'albums', count(*) FROM file_albums
UNION ALL SELECT 'tracks', count(*) FROM file_tracks
UNION ALL SELECT 'facts', count(*) FROM file_facts"""

LOAD_CURRENT_LANDING = f"""
WITH {FILES_CTES}
SELECT file_name, market, release_date, track_name, duration_ms, artists, DATE '2024-09-30' AS load_date
FROM file_facts
WHERE file_id IN (SELECT first(file_id ORDER BY written_at DESC, file_id DESC) FROM landed_files GROUP BY file_name)"""

VALIDATE_LANDED_FILES = f"""
WITH {FILES_CTES}, mistyped AS (
    SELECT file_id FROM files WHERE json_type(document, '$.data') NOT IN ('NULL', 'ARRAY')
    UNION SELECT file_id FROM file_albums WHERE json_type(album, '$.tracks') NOT IN ('NULL', 'ARRAY')
    UNION SELECT file_id FROM file_tracks WHERE json_type(track, '$.artists') NOT IN ('NULL', 'ARRAY')
        OR (json_type(track, '$.duration_ms') <> 'NULL' AND {DURATION_EXPR} IS NULL)
)
SELECT file_id, file_name, document ->> '$.market' AS market,
    CASE WHEN NOT is_json THEN 'ignored' WHEN is_blank THEN 'empty' WHEN document IS NULL THEN 'corrupt'
        WHEN file_id IN (FROM mistyped) THEN 'mistyped' WHEN market IS NULL THEN 'no_market'
        WHEN file_name <> 'new_releases_' || market || '.json' THEN 'misnamed' ELSE 'ok' END AS verdict
FROM files"""

# Requires a preceding `quarantine` CTE. A corrupt file counts as a truncated JSON object if some suffix makes it
# valid. It is repaired by cutting and closing it at the last position that leaves no album incomplete.
REPAIRED_JSON_CTES = r"""
lexed AS (
    SELECT file_id, regexp_extract_all(file_text, '(?s)"(?:[^"\\]|\\.)*"|".*|[\[\]{}]|[^"\[\]{}]+') AS tokens
    FROM quarantine WHERE verdict = 'corrupt' AND regexp_matches(file_text, '^[ \t\r\n]*\{')
), tokens AS (
    SELECT *, (sum(length(token)) OVER so_far)::BIGINT AS reach,
        sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT) OVER so_far AS depth
    FROM (SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lexed)
    WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
), unclosed AS (
    SELECT file_id, string_agg(translate(token, '[{', ']}'), '' ORDER BY place DESC) AS closers
    FROM (FROM tokens QUALIFY depth = min(depth) OVER (PARTITION BY file_id ORDER BY place DESC))
    WHERE token IN ('[', '{') GROUP BY file_id
), beginnings AS (
    SELECT DISTINCT file_id, file_text
    FROM unclosed JOIN quarantine USING (file_id),
        unnest(['', '"', 'n"', '0000"', '0', 'rue', 'ue', 'e', 'alse', 'lse', 'se', 'ull', 'll', 'l']) AS t(token_end),
        unnest(['', ':0', '"":0']) AS m(member_end)
    WHERE json_valid(file_text || token_end || member_end || closers)
), closed_texts AS (
    SELECT file_id, arg_max(file_text[:reach] || closing, reach) AS closed_text
    FROM (SELECT *, if(depth = 1, '}', ']}') AS closing FROM tokens WHERE depth <= 2) JOIN beginnings USING (file_id)
    WHERE json_valid(file_text[:reach] || closing) GROUP BY file_id
)"""

SALVAGE_QUARANTINED_FILES = f"""
WITH quarantine AS (
    SELECT * EXCLUDE market FROM ({VALIDATE_LANDED_FILES}) JOIN landed_files USING (file_id, file_name)
    WHERE verdict NOT IN ('ok', 'ignored', 'empty')
), {REPAIRED_JSON_CTES}, mended AS (
    SELECT file_id, verdict, make_timestamp(epoch_us(written_at))::DATE AS load_date,
        nullif(regexp_extract(file_name, '(?s)^new_releases_(.+)[.]json$', 1), '') AS named_market,
        if(verdict = 'corrupt', closed_text, file_text)::JSON AS document
    FROM quarantine LEFT JOIN closed_texts USING (file_id)
), kept_albums AS (
    SELECT * EXCLUDE albums, unnest(albums) AS album, (generate_subscripts(albums, 1) - 1)::INT AS album_pos
    FROM (
        SELECT file_id, verdict, load_date, coalesce(document ->> '$.market', named_market) AS market,
            json_extract(document, '$.data[*]') AS albums
        FROM mended)
), kept_tracks AS (
    SELECT * EXCLUDE album, album ->> '$.release_date' AS release_date,
        unnest(json_extract(album, '$.tracks[*]')) AS track,
        (generate_subscripts(json_extract(album, '$.tracks[*]'), 1) - 1)::INT AS track_pos
    FROM kept_albums
)
SELECT file_id, album_pos, track_pos, verdict, market, release_date, track ->> '$.name' AS track_name,
    CASE WHEN json_type(track, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(track ->> '$.duration_ms', '[0-9]+')
        THEN try_cast(floor(try_cast(track ->> '$.duration_ms' AS DOUBLE)) AS INT) END AS duration_ms,
    coalesce(if(json_type(track, '$.artists') = 'OBJECT', track ->> '$.artists.name',
        array_to_string(json_extract_string(track, '$.artists[*].name'), ', ')), '') AS artists,
    load_date
FROM kept_tracks"""

LANDED_SCHEMA_DRIFT = f"""
WITH RECURSIVE {FILES_CTES}, walk AS (
    SELECT file_id, written_on, '' AS path, document AS value FROM files WHERE document IS NOT NULL
    UNION ALL
    SELECT file_id, written_on,
        walk.path || CASE WHEN json_type(walk.value) = 'ARRAY' THEN '[]' ELSE '.' || child.key END, child.value
    FROM walk, json_each(walk.value) AS child WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
)
SELECT path[2:] AS json_path,
    CASE coalesce(json_type(value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
        AS json_type,
    count(*) AS value_count, count(DISTINCT file_id) AS file_count,
    min(written_on) AS first_day, max(written_on) AS last_day
FROM walk WHERE path <> '' GROUP BY ALL"""

# Must follow RESPONSES_CTES. Produces one row per listing entry and track in the album's last successful response.
ENTRY_FACTS_CTES = f"""
entry_tracks AS (
    SELECT run_id, market, e.album_pos, album ->> '$.release_date' AS release_date,
        unnest(json_extract(answer, '$.items[*]')) AS track,
        (generate_subscripts(json_extract(answer, '$.items[*]'), 1) - 1)::INT AS track_pos
    FROM entries e JOIN last_successes USING (run_id, market, album_id)
), entry_facts AS (SELECT run_id, market, album_pos, track_pos, release_date, {TRACK_COLUMNS} FROM entry_tracks)"""

WEEKLY_REFRESH_CYCLE = f"""
WITH {RESPONSES_CTES}, {ENTRY_FACTS_CTES},
turns AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn FROM ingest_runs),
present AS (
    SELECT loading.run_id, make_timestamp(epoch_us(loading.started_at))::DATE AS load_date, market,
        arg_max(landing.run_id, landing.turn) AS source_run_id
    FROM listings JOIN turns landing USING (run_id) JOIN turns loading ON landing.turn <= loading.turn
    WHERE usable GROUP BY ALL
)
SELECT p.run_id, source_run_id, p.market, release_date, track_name, duration_ms, artists, load_date
FROM present p JOIN entry_facts f ON f.run_id = p.source_run_id AND f.market = p.market"""

FAILED_MARKET_REPORT = f"""
WITH {RESPONSES_CTES}, {ENTRY_FACTS_CTES},
turns AS (
    SELECT run_id, make_timestamp(epoch_us(started_at))::DATE AS day,
        row_number() OVER (ORDER BY started_at, run_id) AS turn
    FROM ingest_runs
), sizes AS (SELECT run_id, market, count(*) AS size FROM entry_facts GROUP BY ALL),
due AS (
    SELECT *, bool_or(usable) OVER (PARTITION BY run_id) IS NOT TRUE AS whole_run_failed,
        arg_max({{'run_id': run_id, 'day': day, 'size': size}}, turn) FILTER (usable)
            OVER (PARTITION BY market ORDER BY turn) AS stale
    FROM (FROM turns, markets) LEFT JOIN listings USING (run_id, market) LEFT JOIN sizes USING (run_id, market)
)
SELECT run_id, market,
    CASE WHEN usable IS NULL THEN 'not_recorded' WHEN status IS NULL THEN 'no_answer'
        WHEN status = 200 THEN 'unusable' ELSE 'http_error' END AS cause,
    status, body, stale.run_id AS stale_run_id, (day - stale.day)::INT AS stale_days,
    coalesce(stale.size, 0) AS stale_rows, whole_run_failed
FROM due WHERE usable IS NOT TRUE"""
