"""DuckDB reference queries that tests use to verify the audit results."""

from tunewright.audits.data_quality import JSON_COLUMNS, FOREIGN_KEYS
from tunewright.functions.sql import VIDEO_KEY, is_object, json_type_name, valid_or_null
from tunewright.migration.sql import select

AUDITED_VIDEOS = select(f"""
SELECT id AS video_id, youtube_url, right(youtube_url, 11) AS youtube_id,
       CASE WHEN filename IS NULL THEN 'no_filename'
            WHEN regexp_full_match({VIDEO_KEY}, '[A-Za-z0-9_-]{{11}}') THEN 'ok'
            WHEN regexp_full_match(filename[9:19], '[A-Za-z0-9_-]{{11}}')
             AND filename[20:22] IN ('___', '') THEN 'truncated'
            ELSE 'malformed' END AS key_status,
       CASE WHEN key_status = 'truncated' THEN filename[9:19] END AS repaired_key,
       count(youtube_url) OVER (PARTITION BY youtube_url) AS videos_with_url,
       EXISTS (SELECT 1 FROM datasources WHERE old_video_id = urls.id) AS already_migrated
FROM urls
""")

ENTRY_SETTINGS = f"""
SELECT ext, count(*) AS entries,
       coalesce({json_type_name(f"json_type({valid_or_null('ext')})")}, 'invalid') AS json_kind,
       CASE WHEN json_kind = 'object' THEN list_unique(json_keys({valid_or_null("ext")}))::INTEGER END
       AS key_count, {valid_or_null("ext")} AS normalized
FROM collection_video WHERE ext IS NOT NULL GROUP BY ext
"""

_DOCUMENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS json_column, {name} AS doc FROM {name.split('.')[0]}"
    for name in JSON_COLUMNS
)
KEY_PROFILE = f"""
WITH documents AS (
    SELECT *, CASE WHEN {is_object("doc")} THEN json_keys({valid_or_null("doc")}) ELSE [] END AS keys
    FROM ({_DOCUMENTS})
),
entries AS (SELECT json_column, doc, unnest(keys) AS json_key FROM documents)
SELECT json_column, json_key, {json_type_name("json_type(doc, '/' || json_key)")} AS value_type,
       count(*) AS documents
FROM entries GROUP BY 1, 2, 3
UNION ALL
SELECT json_column, NULL,
       CASE WHEN doc IS NULL THEN 'missing' WHEN {is_object("doc")} THEN 'empty'
            WHEN json_valid(doc) THEN 'not_object' ELSE 'invalid' END, count(*)
FROM documents WHERE len(keys) = 0 GROUP BY 1, 2, 3
"""

BROKEN_REFERENCES = " UNION ALL ".join(f"""
SELECT '{fk.name}' AS relation, count(*) AS total_rows,
       count(*) FILTER (blank) AS blank_rows,
       count(*) FILTER (NOT blank AND p.{fk.parent_key} IS NULL) AS dangling_rows,
       count(DISTINCT pointer) FILTER (NOT blank AND p.{fk.parent_key} IS NULL)
       AS dangling_values,
       count(p.{fk.parent_key}) FILTER (NOT blank AND p.valid IS DISTINCT FROM 1)
       AS invalid_parent_rows
FROM (SELECT {fk.column} AS pointer, coalesce(pointer::VARCHAR, '') = '' AS blank
      FROM {fk.table})
LEFT JOIN {fk.parent} p ON p.{fk.parent_key} = pointer
""" for fk in FOREIGN_KEYS)

ENTRY_FUNNEL = select(""",
classified AS (
    SELECT e.collection_id, e.video_id, date_trunc('month', e.created_at)::DATE AS month, CASE
        WHEN c.id IS NULL THEN 'no_collection'
        WHEN c.valid IS DISTINCT FROM 1 THEN 'collection_invalid'
        WHEN c.user_valid IS DISTINCT FROM 1 THEN 'user_invalid'
        WHEN e.created_at IS NULL OR e.created_at <= TIMESTAMP '2019-06-28' THEN 'before_cutoff'
        WHEN v.id IS NULL THEN 'no_video'
        WHEN v.valid IS DISTINCT FROM 1 THEN 'video_invalid'
        WHEN v.filename IS NULL THEN 'no_url'
        WHEN EXISTS (SELECT 1 FROM collection_datasource l
                     WHERE l.collection_id = c.uuid AND l.source_uri = v.youtube_url)
            THEN 'already_linked'
        WHEN v.youtube_url IN (SELECT youtube_url FROM best) THEN 'best_source'
        WHEN v.id IN (SELECT old_video_id FROM datasources) THEN 'migrated_source'
        ELSE 'needs_source' END AS outcome
    FROM collection_video e LEFT JOIN collections c ON c.id = e.collection_id
    LEFT JOIN urls v ON v.id = e.video_id
)
SELECT month, outcome, count(*) AS entries, count(DISTINCT collection_id) AS playlists,
       count(DISTINCT video_id) AS videos
FROM classified GROUP BY month, outcome
""")

USER_PROGRESS = select("""
SELECT user_id, count(DISTINCT collection_uuid) AS playlists,
       count(DISTINCT (collection_uuid, youtube_url)) FILTER (linked) AS linked_items,
       count(DISTINCT (collection_uuid, youtube_url)) FILTER (NOT linked) AS pending_items,
       linked_items / (linked_items + pending_items) AS linked_share,
       CASE WHEN pending_items = 0 THEN 'done' WHEN linked_items = 0 THEN 'not_started'
            ELSE 'partial' END AS state,
       min(created_at) FILTER (NOT linked) AS oldest_pending_at
FROM eligible WHERE user_id IS NOT NULL AND youtube_url IS NOT NULL GROUP BY user_id
""")

PLAYLIST_DIFFERENCES = select(""",
seen AS (
    SELECT c.uuid, youtube_url AS url, true AS is_old,
           coalesce(e.created_at > TIMESTAMP '2019-06-28', false) AS recent
    FROM collection_video e JOIN live c ON c.id = e.collection_id
    JOIN urls v ON v.id = e.video_id AND v.valid = 1
    UNION ALL SELECT collection_id, source_uri, false, false FROM collection_datasource
),
sides AS (
    SELECT uuid, bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new, bool_or(recent) AS recent
    FROM seen WHERE url IS NOT NULL GROUP BY uuid, url
)
SELECT uuid AS collection_uuid, count(*) FILTER (in_old AND in_new) AS in_both,
       count(*) FILTER (NOT in_new) AS only_old, count(*) FILTER (NOT in_old) AS only_new,
       count(*) FILTER (NOT in_new AND NOT recent) AS stranded,
       only_old = 0 AND only_new = 0 AS in_sync
FROM live LEFT JOIN sides USING (uuid) GROUP BY uuid
""")

ORDER_DRIFT = select(""",
shared AS (
    SELECT c.uuid, youtube_url, min(e.rank) AS was, min(l.priority) AS now
    FROM collection_video e JOIN collections c ON c.id = e.collection_id
    JOIN urls v ON v.id = e.video_id
    JOIN collection_datasource l ON l.collection_id = c.uuid AND l.source_uri = youtube_url
    GROUP BY 1, 2 HAVING was IS NOT NULL AND now IS NOT NULL
),
crossings AS (
    SELECT a.uuid, count(*) AS pairs FROM shared a JOIN shared b
      ON a.uuid = b.uuid AND a.was < b.was AND a.now > b.now GROUP BY 1
)
SELECT uuid AS collection_uuid, count(*) AS shared_urls, count(*) FILTER (was <> now) AS moved_urls,
       coalesce(pairs, 0) AS inverted_pairs,
       inverted_pairs / (shared_urls * (shared_urls - 1) / 2) AS drift
FROM shared LEFT JOIN crossings USING (uuid) GROUP BY uuid, pairs HAVING shared_urls > 1
""")

EXACT_MIGRATION_SIZE = select("""
SELECT coalesce(strftime(created_at, '%Y-%m'), 'all') AS period, count(*) AS entries,
       count(DISTINCT user_id) AS users, count(DISTINCT youtube_url) AS urls,
       count(DISTINCT (collection_uuid, youtube_url)) FILTER (youtube_url IS NOT NULL) AS links
FROM eligible WHERE NOT linked GROUP BY ROLLUP (strftime(created_at, '%Y-%m')) HAVING count(*) > 0
""")

HOT_URLS = select("""
SELECT youtube_url, count(*) AS estimated_entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM collection_video JOIN urls ON id = video_id WHERE youtube_url IS NOT NULL
GROUP BY youtube_url QUALIFY estimated_entries * 2000 >= total_entries
""")
