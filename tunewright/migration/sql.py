"""DuckDB reference queries that compute the expected results of the migration jobs for tests."""

from tunewright.functions.sql import (
    DURATION_MS,
    VIDEO_URL,
    fold_case_and_accents,
    is_object,
    mysql_literal,
    valid_or_null,
    deterministic_id,
    extract_text,
)

LOGGED_COUNT = f"""TRY_CAST(
    regexp_extract({extract_text("datasource_count", "all")}, '^[0-9]{{1,18}}$') AS BIGINT)"""
FORMAT_SCORE = """CASE WHEN format_id = 'FMT_A' THEN 10 WHEN format_id = 'FMT_B' THEN 9
    WHEN format_id = 'FMT_C' THEN 8 WHEN format_id <> '' THEN 7 ELSE 6 END"""
CANDIDATE_ORDER = "source_count DESC NULLS LAST, format_score DESC, datasource_id"
EXT_WITH_TITLE = f"""
    CASE WHEN {is_object("ext")} AND NOT json_exists({valid_or_null("ext")}, '$.Title')
         THEN '{{"Title":' || coalesce(to_json(title)::VARCHAR, 'null')
              || CASE WHEN len(json_keys({valid_or_null("ext")})) > 0 THEN ',' ELSE '' END
              || substr(json({valid_or_null("ext")})::VARCHAR, 2)
         ELSE ext END"""

ENTRIES_AND_SOURCES = f"""
urls AS (SELECT *, {VIDEO_URL} AS youtube_url FROM videos),
live AS (SELECT * FROM collections WHERE valid = 1 AND user_valid = 1),
eligible AS (
    SELECT c.uuid AS collection_uuid, youtube_url, e.video_id, e.rank, e.ext,
           e.created_at, c.user_id,
           EXISTS (SELECT 1 FROM collection_datasource l
                   WHERE l.collection_id = c.uuid AND l.source_uri = youtube_url) AS linked
    FROM collection_video e JOIN live c ON c.id = e.collection_id
    JOIN urls v ON v.id = e.video_id AND v.valid = 1
    WHERE e.created_at > TIMESTAMP '2019-06-28 00:00:00'
),
pending AS (SELECT * EXCLUDE (created_at, user_id, linked) FROM eligible WHERE NOT linked),
logged AS (
    SELECT track_id, max({LOGGED_COUNT}) AS source_count, count(*) AS log_rows
    FROM track_counts GROUP BY track_id
),
scored AS (
    SELECT d.id AS datasource_id, source_uri, d.track_id, source_count,
           {FORMAT_SCORE} AS format_score, t.title, t.artist
    FROM datasources d JOIN tracks t ON t.id = d.track_id AND t.valid = 1
    LEFT JOIN logged ON logged.track_id = d.track_id
    WHERE d.valid = 1 AND d.track_id <> '' AND source_uri IS NOT NULL
),
ranked AS (
    SELECT * EXCLUDE (title, artist),
           row_number() OVER (PARTITION BY source_uri ORDER BY {CANDIDATE_ORDER}) AS position
    FROM scored
    WHERE EXISTS (SELECT 1 FROM releases
                  WHERE valid = 1 AND track_name = title AND track_artist = artist)
),
best AS (
    SELECT source_uri AS youtube_url, datasource_id FROM ranked
    WHERE position = 1 AND source_uri IN (SELECT youtube_url FROM pending)
),
unmatched AS (SELECT youtube_url FROM pending EXCEPT SELECT youtube_url FROM best),
kept AS (
    SELECT p.*, coalesce(b.datasource_id,
               (SELECT min(id) FROM datasources WHERE old_video_id = p.video_id)) AS datasource_id,
           b.datasource_id IS NOT NULL AS matched
    FROM pending p LEFT JOIN best b ON b.youtube_url = p.youtube_url
    QUALIFY row_number() OVER (PARTITION BY collection_uuid, p.youtube_url
                               ORDER BY rank NULLS FIRST, video_id, ext NULLS FIRST) = 1
),
links AS (
    SELECT collection_uuid AS collection_id, datasource_id, rank AS priority,
           {valid_or_null("ext")} AS ext, youtube_url AS source_uri,
           datasource_id IS NOT NULL AND youtube_url IS NOT NULL AS resolved, video_id, matched
    FROM kept
),
unmatched_videos AS (
    SELECT *, EXISTS (SELECT 1 FROM datasources WHERE old_video_id = urls.id) AS already_migrated
    FROM urls
    WHERE id IN (SELECT video_id FROM pending) AND youtube_url IN (SELECT * FROM unmatched)
),
new_sources AS (
    SELECT {deterministic_id("video-source", "200805", "id")} AS id, youtube_url AS source_uri,
           '' AS track_id, '' AS format_id, 1 AS valid, v.id AS old_video_id,
           NULL::TIMESTAMP AS updated_at, created_at, 'youtube' AS source_name, 0 AS data_verified,
           NULL::TIMESTAMP AS data_verified_at, 1 AS is_video, artist AS artist_name,
           'cdn0.example' AS cdn, filename || '.mp4' AS file_name, {DURATION_MS} AS duration_ms,
           integrated_loudness, width, height,
           json_object('catalog_title', title, 'catalog_artist', artist)::VARCHAR AS info,
           0 AS display_status, {EXT_WITH_TITLE} AS ext, right(youtube_url, 11) AS youtube_id,
           200805 AS is_migrate
    FROM unmatched_videos v WHERE NOT already_migrated
)"""


def select(query: str) -> str:
    """Prefix ``query`` with the CTEs defined in ``ENTRIES_AND_SOURCES``."""
    return f"WITH {ENTRIES_AND_SOURCES}\n{query}"


PENDING_ENTRIES = select("SELECT * FROM pending")
BEST_SOURCES = select("SELECT * FROM best")
UNMATCHED_URLS = select("SELECT * FROM unmatched")
RANKED_CANDIDATES = select("SELECT * FROM ranked")
NEW_SOURCES = select("SELECT * FROM new_sources")
LINKS_TO_BEST = select("SELECT * EXCLUDE (matched) FROM kept WHERE matched")
LINKS_TO_MIGRATED = select("SELECT * EXCLUDE (matched) FROM kept WHERE NOT matched")
PLAYLIST_LINKS = select("SELECT * EXCLUDE (video_id, matched) FROM links")

NORMALIZED_BEST_SOURCES = select(f""",
folded AS (
    SELECT source_uri AS youtube_url, datasource_id FROM scored
    WHERE source_uri IN (SELECT youtube_url FROM pending)
      AND EXISTS (SELECT 1 FROM releases WHERE valid = 1 AND {fold_case_and_accents("track_name")} = {fold_case_and_accents("title")}
                  AND {fold_case_and_accents("track_artist")} = {fold_case_and_accents("artist")})
    QUALIFY row_number() OVER (PARTITION BY source_uri ORDER BY {CANDIDATE_ORDER}) = 1
)
SELECT youtube_url, f.datasource_id, b.datasource_id AS exact_datasource_id,
       CASE WHEN b.datasource_id IS NULL THEN 'gained'
            WHEN b.datasource_id = f.datasource_id THEN 'same' ELSE 'different' END AS effect
FROM folded f LEFT JOIN best b USING (youtube_url)
""")

UNMATCHED_REASONS = select(""",
supply AS (
    SELECT source_uri AS youtube_url, count(*) AS sources,
           CASE WHEN count(*) FILTER (d.valid = 1) = 0 THEN 'source_invalid'
                WHEN count(t.id) FILTER (d.valid = 1) = 0 THEN 'no_track'
                WHEN count(*) FILTER (d.valid = 1 AND t.valid = 1) = 0 THEN 'track_invalid'
                ELSE 'no_release' END AS reason
    FROM datasources d LEFT JOIN tracks t ON t.id = nullif(d.track_id, '') GROUP BY 1
)
SELECT youtube_url, coalesce(reason, 'no_source') AS reason, coalesce(sources, 0) AS sources,
       count(*) AS pending_entries, count(DISTINCT collection_uuid) AS playlists
FROM unmatched JOIN pending USING (youtube_url) LEFT JOIN supply USING (youtube_url)
GROUP BY 1, 2, 3
""")

SOURCE_SCRIPT_LITERALS = select(f"""
SELECT id AS video_id, already_migrated, {mysql_literal("youtube_url")} AS uri_literal,
       {mysql_literal("right(youtube_url, 11)")} AS key_literal
FROM unmatched_videos
""")

LINK_STATEMENT = f"""
    'INSERT INTO collection_datasource (collection_id,datasource_id,priority,ext,source_uri)'
    || ' VALUES (' || {mysql_literal("collection_id")} || ',' || {mysql_literal("datasource_id")} || ','
    || coalesce(priority::VARCHAR, 'NULL') || ',CAST(' || {mysql_literal("ext")} || ' AS JSON),'
    || {mysql_literal("source_uri")} || ');'"""

LINK_SCRIPT = select(f"""
SELECT row_number() OVER (ORDER BY collection_id, priority NULLS FIRST, source_uri) AS line_no,
       {LINK_STATEMENT} AS statement
FROM links WHERE resolved
""")

PLAYLIST_DOCUMENTS = select("""
SELECT c.uuid AS collection_uuid, c.user_id,
       coalesce(list(d.id ORDER BY priority NULLS FIRST, d.id) FILTER (d.id IS NOT NULL), [])
       AS source_ids,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       count(l.datasource_id) - count(d.id) AS dead_links
FROM live c LEFT JOIN collection_datasource l ON l.collection_id = c.uuid
LEFT JOIN datasources d ON d.id = l.datasource_id AND d.valid = 1
GROUP BY c.uuid, c.user_id
""")

PLAYLIST_PAGES = select(""",
placed AS (
    SELECT c.uuid AS collection_uuid, c.user_id, d.id, duration_ms,
           row_number() OVER (PARTITION BY c.uuid ORDER BY priority NULLS FIRST, d.id) AS place
    FROM live c JOIN collection_datasource l ON l.collection_id = c.uuid
    JOIN datasources d ON d.id = l.datasource_id AND d.valid = 1
)
SELECT collection_uuid, user_id, (place + 99) // 100 AS page, list(id ORDER BY place) AS source_ids,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM placed GROUP BY 1, 2, 3
""")

VIDEO_OUTCOMES = f"""
WITH fates AS (
    SELECT video_id, EXISTS (
        SELECT 1 FROM collection_datasource l
        JOIN collections c ON c.uuid = l.collection_id
        JOIN datasources s ON s.id = l.datasource_id AND s.valid = 1
        JOIN videos v ON {VIDEO_URL} = l.source_uri
        WHERE c.id = e.collection_id AND v.id = e.video_id) AS replaced
    FROM collection_video e
)
SELECT id AS video_id, count(*) FILTER (replaced) AS entries_archived,
       count(*) FILTER (NOT replaced) AS entries_kept,
       CASE WHEN entries_kept > 0 THEN 'keep'
            WHEN id IN (SELECT old_video_id FROM datasources) THEN 'keep_file'
            ELSE 'retire' END AS action
FROM videos LEFT JOIN fates ON fates.video_id = id GROUP BY id
"""
