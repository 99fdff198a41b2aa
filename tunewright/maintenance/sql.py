"""DuckDB reference queries that tests use to verify the maintenance jobs."""

from tunewright.migration.sql import CANDIDATE_ORDER, select

MERGED_LINKS = select(""",
incoming AS (
    SELECT * FROM links WHERE resolved
    QUALIFY row_number() OVER (PARTITION BY collection_id, datasource_id ORDER BY source_uri) = 1
)
SELECT i.collection_id, i.datasource_id, i.priority, i.ext, i.source_uri,
       CASE WHEN s.collection_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       s.source_uri AS previous_uri
FROM incoming i LEFT JOIN collection_datasource s
  ON s.collection_id = i.collection_id AND s.datasource_id = i.datasource_id
UNION ALL
SELECT *, 'kept', NULL
FROM collection_datasource ANTI JOIN incoming USING (collection_id, datasource_id)
""")

_REDIRECTS = """
SELECT l.collection_id, l.datasource_id AS old_datasource_id, t.datasource_id AS new_datasource_id,
       l.priority,
       CASE WHEN s.collection_id IS NULL
             AND row_number() OVER (PARTITION BY l.collection_id, t.datasource_id
                                    ORDER BY l.priority NULLS FIRST, l.datasource_id) = 1
            THEN 'repoint' ELSE 'drop' END AS action
FROM collection_datasource l JOIN targets t ON t.source_uri = l.source_uri
LEFT JOIN collection_datasource s
  ON s.collection_id = l.collection_id AND s.datasource_id = t.datasource_id
"""

LINK_REDIRECTS = select(f""",
targets AS (SELECT * FROM ranked WHERE position = 1)
{_REDIRECTS}
WHERE l.datasource_id NOT IN (SELECT id FROM datasources WHERE valid = 1 AND track_id <> '')
""")

DUPLICATE_TRACK_LINKS = """
SELECT collection_id, datasource_id, priority, track_id,
       first(datasource_id) OVER (PARTITION BY collection_id, track_id
                                  ORDER BY priority NULLS FIRST, datasource_id)
                                  AS kept_datasource_id
FROM collection_datasource JOIN datasources ON id = datasource_id
WHERE valid = 1 AND track_id <> ''
QUALIFY datasource_id <> kept_datasource_id
"""

REFRESHED_COUNTS = select(""",
counted AS (
    SELECT t.id AS track_id,
           (SELECT count(*) FROM datasources d WHERE d.valid = 1 AND nullif(d.track_id, '') = t.id)
           AS source_count, coalesce(log_rows, 0) AS log_rows, logged.source_count AS logged_count
    FROM tracks t LEFT JOIN logged ON logged.track_id = t.id
)
SELECT *, CASE WHEN log_rows = 0 THEN 'inserted' WHEN logged_count = source_count THEN 'unchanged'
               ELSE 'updated' END AS action
FROM counted
""")

MERGED_SOURCES = """
WITH members AS (
    SELECT id AS datasource_id, source_uri,
           first(id) OVER (PARTITION BY source_uri
                           ORDER BY valid IS DISTINCT FROM 1, created_at NULLS LAST, id)
           AS survivor_id
    FROM datasources
    WHERE old_video_id IS NOT NULL AND coalesce(track_id, '') = '' AND source_uri IS NOT NULL
),
fates AS (
    SELECT datasource_id, row_number() OVER (
        PARTITION BY collection_id, survivor_id
        ORDER BY datasource_id <> survivor_id, priority NULLS FIRST, datasource_id) AS place
    FROM collection_datasource JOIN members USING (datasource_id)
)
SELECT datasource_id, survivor_id, source_uri, count(*) FILTER (place = 1) AS links_moved,
       count(*) FILTER (place > 1) AS links_dropped
FROM members LEFT JOIN fates USING (datasource_id)
WHERE datasource_id <> survivor_id GROUP BY 1, 2, 3
"""

ROLLED_BACK_SOURCES = """
SELECT id AS datasource_id, old_video_id, is_migrate AS batch,
       CASE WHEN coalesce(track_id, '') = '' THEN 'deleted' ELSE 'kept' END AS action,
       (SELECT count(*) FROM collection_datasource l
        WHERE l.datasource_id = id AND coalesce(track_id, '') = '') AS links_removed
FROM datasources WHERE is_migrate = (SELECT max(is_migrate) FROM datasources WHERE is_migrate > 0)
"""

DANGLING_LINK_REDIRECTS = f"""
WITH targets AS (
    SELECT source_uri, first(id ORDER BY coalesce(track_id, '') = '', id) AS datasource_id
    FROM datasources WHERE valid = 1 GROUP BY source_uri
)
{_REDIRECTS} WHERE l.datasource_id NOT IN (SELECT id FROM datasources)
"""

RENUMBERED_LINKS = """
SELECT collection_id, datasource_id, l.priority AS old_priority,
       (row_number() OVER places)::INTEGER AS priority
FROM collection_datasource l
WINDOW places AS (PARTITION BY collection_id ORDER BY l.priority NULLS FIRST, datasource_id)
QUALIFY row_number() OVER places IS DISTINCT FROM l.priority
"""


def _canonical_url(url: str) -> str:
    url_pattern = (
        r"^https://(?:video\.example/watch\?v=|v\.example/)([\w-]{11})(?:[?&#]|$)"
    )
    video_key = f"regexp_extract({url}, '{url_pattern}', 1)"
    return f"'https://video.example/watch?v=' || nullif({video_key}, '')"


REPAIRED_LINK_URLS = f"""
SELECT * FROM (
    SELECT collection_id, datasource_id, l.source_uri AS old_uri,
           {_canonical_url("coalesce(l.source_uri, d.source_uri)")} AS source_uri
    FROM collection_datasource l LEFT JOIN datasources d ON d.id = datasource_id
) WHERE source_uri IS NOT NULL AND source_uri IS DISTINCT FROM old_uri
"""

VARIANT_SOURCES = select(f"""
SELECT youtube_url, datasource_id, source_uri,
       (SELECT count(*) FROM pending p WHERE p.youtube_url = u.youtube_url) AS pending_entries
FROM unmatched u JOIN ranked ON youtube_url = {_canonical_url("source_uri")}
QUALIFY row_number() OVER (PARTITION BY youtube_url ORDER BY {CANDIDATE_ORDER}) = 1
""")
