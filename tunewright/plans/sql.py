"""DuckDB reference queries that compute the expected pipeline results for the tests."""

from tunewright.curation import sql as curation
from tunewright.migration.sql import ENTRIES_AND_SOURCES

ADDED_LINKS = f"""{ENTRIES_AND_SOURCES},
planned AS (
    SELECT l.collection_id, coalesce('video:' || n.old_video_id, l.datasource_id) AS source_ref,
           coalesce(n.id, l.datasource_id) AS datasource_id, l.priority, l.ext, l.source_uri,
           CASE WHEN matched THEN 'best' WHEN n.id IS NULL THEN 'migrated' ELSE 'created' END
           AS origin
    FROM links l LEFT JOIN new_sources n ON n.old_video_id = l.video_id
),
added AS (
    SELECT * FROM planned ANTI JOIN collection_datasource USING (collection_id, datasource_id)
    WHERE datasource_id IS NOT NULL AND source_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY collection_id, datasource_id ORDER BY source_uri) = 1
)"""

MIGRATED_LINK_TABLE = f"""
WITH {ADDED_LINKS}
SELECT * FROM added
UNION ALL BY NAME
SELECT *, datasource_id AS source_ref, 'stored' AS origin FROM collection_datasource
"""

ADDED_LINKS_BY_USER = f"""
WITH {ADDED_LINKS}
SELECT user_id, added.* FROM added JOIN collections ON uuid = collection_id
"""

MOST_ACTIVE_USER_LINKS = f"""{ADDED_LINKS_BY_USER}
WHERE user_id = (SELECT user_id FROM eligible WHERE NOT linked AND user_id IS NOT NULL
                 GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
"""

MIGRATION_WAVES = f"""
WITH {ENTRIES_AND_SOURCES}
SELECT (generate_series(1, 10) || generate_series(10, 1, -1))[
           (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1) % 20 + 1]::INTEGER AS wave,
       user_id, count(*) AS pending_entries
FROM eligible WHERE NOT linked AND user_id IS NOT NULL GROUP BY user_id
"""

CURATION_RUN_RECORD = curation.select(f""",
jobs (job, kind, needed) AS (VALUES
    ('album_wiki_report', 'album_page', ['albumuuid']),
    ('album_page_image_tasks', 'album_page', ['Artist_UUID', 'A12', 'image_url']),
    ('album_page_failed_images', 'album_page', ['Artist_UUID', 'A12', 'image_url']),
    ('track_wiki_report', 'single_page', ['TrackId']),
    ('track_lyrics_report', 'single_page', ['TrackId']),
    ('single_page_image_tasks', 'single_page', ['Artist_UUID', 's12', 'image_url']),
    ('single_page_failed_images', 'single_page', ['Artist_UUID', 's12', 'image_url']),
    ('track_wiki_update', 'track_wiki', ['id', 'memo', 'url_to_add', 'content_to_add']),
    ('album_wiki_update', 'album_wiki', ['uuid', 'memo', 'url_to_add', 'content_to_add'])
),
produced AS (
    SELECT 'album_wiki_report' AS job, sheet FROM ({curation.ALBUM_WIKIS})
    UNION ALL SELECT 'track_wiki_report', sheet FROM ({curation.TRACK_WIKIS})
    UNION ALL SELECT 'track_lyrics_report', sheet FROM ({curation.TRACK_LYRICS})
    UNION ALL SELECT kind || '_image_tasks', sheet FROM tasks
    UNION ALL SELECT kind || '_failed_images', sheet FROM failure_report
    UNION ALL SELECT kind || '_update', sheet FROM states
)
SELECT sheet_date, job, count(*) AS sheets,
       count(*) FILTER (NOT list_has_all(header, needed)) AS skipped_sheets,
       coalesce(sum(row_count), 0)::BIGINT AS rows_out
FROM (SELECT DISTINCT sheet, kind, sheet_date, header FROM grid) JOIN jobs USING (kind)
LEFT JOIN (SELECT job, sheet, count(*) AS row_count FROM produced GROUP BY ALL) USING (job, sheet)
GROUP BY sheet_date, job
""")
