"""DuckDB SQL equivalents of the individual pipeline steps, used as references in tests."""

from tunewright.curation import sql as curation
from tunewright.functions.sql import (
    DURATION_MS,
    VIDEO_KEY,
    VIDEO_URL,
    is_object,
    mysql_literal,
    valid_or_null,
    deterministic_id,
)
from tunewright.migration import sql as migration

_PLACE = "sheet, kind, sheet_date, row_no"

PAGE_SHEET_ROWS = curation.select(f"""
SELECT {_PLACE}, item_key, artist_uuid, image_flag, image_url FROM data_rows
WHERE kind IN ('album_page', 'single_page')
""")
SOURCE_TABLE = "SELECT * FROM datasources"
STORED_LYRICS_REPORT = f"""
SELECT sheet_date, r.* FROM ({curation.TRACK_LYRICS}) r JOIN sheet_rows USING (sheet)
WHERE row_no = 1
"""
STORED_WIKI_SHEETS = f"""
SELECT {_PLACE}, coalesce(n.cells, s.cells) AS cells
FROM sheet_rows s LEFT JOIN ({curation.SHEET_NOTES}) n USING (sheet, row_no)
WHERE kind IN ('track_wiki', 'album_wiki')
"""
STORED_WIKI_SCRIPT = f"SELECT statement FROM ({curation.WIKI_STATEMENTS})"
QUEUE_WITH_REQUESTS = curation.select("""
SELECT * FROM crawl_tasks
UNION ALL BY NAME SELECT id, action_id, object_id, task_detail, priority FROM tasks
""")
ALBUMS_AFTER_EDITS = f"""
SELECT uuid, title, artist, wiki_url, wiki_content
FROM albums JOIN ({curation.UPDATED_ALBUMS}) USING (uuid)
"""

SHEET_KEYS = curation.select(f"""
SELECT {_PLACE}, item_key FROM data_rows
WHERE kind = 'album_page' AND item_key NOT IN ('', 'Album_UUID')
   OR kind = 'single_page' AND item_key NOT IN ('', 'TrackId')
""")
LISTED_TRACKS = (
    f"SELECT DISTINCT track_id AS id, title, artist FROM ({curation.TRACK_LYRICS})"
)
MISSING_IMAGE_ROWS = curation.select(
    f"SELECT {_PLACE}, artist_uuid, image_flag, image_url FROM requests"
)
ALL_IMAGE_TASKS = curation.select("SELECT * FROM tasks")
TASK_DAYS = "SELECT id, created_at::DATE AS created_on FROM crawl_tasks"
TASKS_OF_DAY = """
SELECT * FROM crawl_tasks WHERE created_at::DATE = (SELECT max(created_at)::DATE FROM crawl_tasks)
"""
ARTIST_FAILURES = curation.select("""
SELECT uuid AS artist_uuid, created_at::DATE AS sheet_date, id AS task_id, url AS old_image_url,
       status AS task_status, created_at AS failed_at, name AS artist_name,
       square_image_url AS artist_image_url
FROM fetches JOIN artists ON uuid = object_id WHERE status = 'incomplete' AND created_at IS NOT NULL
""")
ALL_FAILED_IMAGES = curation.select("SELECT * EXCLUDE (kind) FROM failure_report")
SUCCESS_MESSAGES = curation.select(
    "SELECT sheet, artist_name AS message FROM failure_report WHERE task_id IS NULL"
)
REVIEWED_EDITS = curation.select("""
SELECT sheet, sheet_date, row_no, item_key, memo, url_to_add, content_to_add, target FROM edits
""")
ROW_NOTES = curation.select("""
SELECT sheet, row_no, memo,
       CASE WHEN memo = 'not ok' THEN 'remove wiki'
            WHEN memo = 'added' AND url_to_add || content_to_add IS NOT NULL THEN 'wiki added'
       END AS note
FROM data_rows WHERE kind IN ('track_wiki', 'album_wiki')
""")
ESCAPED_CONTENTS = curation.select(
    f"SELECT sheet, row_no, {mysql_literal('content_to_add')} AS content_literal FROM edits"
)
EDITED_WIKIS = curation.select(
    f"SELECT target, item_key, edits, {curation.WIKI_COLUMNS} FROM updated_items WHERE edits > 0"
)

RECENT_ENTRIES = (
    "SELECT * FROM collection_video WHERE created_at > TIMESTAMP '2019-06-28'"
)
ENTRY_SETTINGS = (
    f"SELECT * REPLACE ({valid_or_null('ext')} AS ext) FROM collection_video"
)
JOINED_ENTRIES = migration.select("SELECT * EXCLUDE (created_at, linked) FROM eligible")
UNLINKED_ITEMS = migration.select(
    "SELECT collection_uuid, youtube_url, count(*) AS entries FROM pending GROUP BY 1, 2"
)
SORTED_ENTRIES = migration.select(
    "SELECT * FROM pending ORDER BY collection_uuid, rank NULLS FIRST, video_id, ext NULLS FIRST"
)
FIRST_ENTRIES = migration.select("SELECT * EXCLUDE (datasource_id, matched) FROM kept")
WAITING_URLS = migration.select("SELECT DISTINCT youtube_url FROM pending")
SOURCELESS_URLS = migration.select(
    "SELECT youtube_url FROM urls WHERE valid = 1 EXCEPT SELECT source_uri FROM ranked"
)
SOURCES_WITH_TRACKS = """
SELECT id AS datasource_id, source_uri, track_id, format_id FROM datasources
WHERE valid = 1 AND track_id <> ''
"""
TRACKS_IN_STORES = """
SELECT DISTINCT id AS track_id FROM tracks t
JOIN releases r ON track_name = title AND track_artist = artist WHERE t.valid = 1 AND r.valid = 1
"""
LOG_COUNTS = f"SELECT *, {migration.LOGGED_COUNT} AS source_count FROM track_counts"
TRACKS_WITH_COUNTS = migration.select(
    f"SELECT track_id, source_count FROM ({TRACKS_IN_STORES}) LEFT JOIN logged USING (track_id)"
)
FORMAT_SCORES = (
    f"SELECT id, format_id, {migration.FORMAT_SCORE} AS format_score FROM datasources"
)
URL_TRACKS = migration.select(
    "SELECT DISTINCT * EXCLUDE (datasource_id, position) FROM ranked"
)
CANDIDATE_PLACES = migration.select(
    "SELECT source_uri, position, datasource_id FROM ranked"
)
URL_WINNERS = migration.select("""
SELECT source_uri, datasource_id, source_count, format_score,
       count(*) OVER (PARTITION BY source_uri) AS candidates
FROM ranked QUALIFY position = 1
""")
MIGRATED_FLAGS = """
SELECT id AS video_id,
       EXISTS (SELECT 1 FROM datasources WHERE old_video_id = videos.id) AS already_migrated
FROM videos
"""
PREFERRED_LINKS = migration.select("""
SELECT collection_id, min(datasource_id) AS datasource_id, source_uri, false AS planned
FROM collection_datasource GROUP BY collection_id, source_uri
UNION ALL SELECT collection_id, datasource_id, source_uri, true FROM links WHERE resolved
""")
STORED_LINK_STATEMENTS = f"""
SELECT collection_id, datasource_id, {migration.LINK_STATEMENT} AS statement
FROM collection_datasource
"""


def _select_per_video(columns: str) -> str:
    return f"SELECT id AS video_id, {columns} FROM videos"


UPLOAD_NAMES = _select_per_video("filename[9:] AS upload_name")
LEADING_DELIMITERS = _select_per_video("filename[9:11] = '___' AS opens_with_delimiter")
VIDEO_KEYS = _select_per_video(f"{VIDEO_KEY} AS video_key")
SOURCE_IDS = _select_per_video(
    f"{deterministic_id('video-source', '200805', 'id')} AS id"
)
SOURCE_ADDRESSES = _select_per_video(
    f"{VIDEO_URL} AS source_uri, filename || '.mp4' AS file_name"
)
SOURCE_URL_KEYS = _select_per_video(f"right({VIDEO_URL}, 11) AS youtube_id")
SOURCE_DURATIONS = _select_per_video(f"{DURATION_MS} AS duration_ms")
SOURCE_BASICS = _select_per_video(
    "artist AS artist_name, created_at, width, height, '' AS track_id, 1 AS valid,"
    " 'cdn0.example' AS cdn, 200805 AS is_migrate"
)
SOURCE_INFOS = _select_per_video(
    "json_object('catalog_title', title, 'catalog_artist', artist)::VARCHAR AS info"
)
SOURCE_EXTS = _select_per_video(f"{migration.EXT_WITH_TITLE} AS ext")


def _select_merged_info(json_patch: str, only_if: str = "true") -> str:
    return curation.select(f"""
SELECT target, item_key,
       CASE WHEN {is_object("info")} AND {only_if}
            THEN json_merge_patch({valid_or_null("info")}, '{json_patch}')::VARCHAR ELSE info END AS info
FROM items
""")


STORED_WIKIS = curation.select(
    f"SELECT target, item_key, {curation.WIKI_COLUMNS} FROM items"
)
STARTING_INFOS = curation.select(
    "SELECT target, item_key, coalesce(info, '{}') AS info FROM items"
)
WITHOUT_SUMMARIES = _select_merged_info('{"wiki": null}')
WITH_LINKS_REJECTED = _select_merged_info(
    '{"wiki_url": "not ok"}', f"json_exists({valid_or_null('info')}, '$.wiki_url')"
)
WITH_ALL_REJECTED = _select_merged_info('{"wiki_url": "not ok"}')
