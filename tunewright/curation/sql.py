"""DuckDB reference queries that compute the curation jobs' expected results for the tests."""

from tunewright.functions.sql import (
    is_object,
    mysql_literal,
    valid_or_null,
    deterministic_id,
    extract_text,
)
from tunewright.rules import CrawlRules
from tunewright.sources.sql import SHEET_CELLS

WIKI_URL = extract_text("info", "wiki_url")
WIKI_COLUMNS = (
    f"{WIKI_URL} AS wiki_url, {extract_text('info', 'wiki.brief')} AS wiki_content"
)
TASK_DETAIL = """json_object(
    'url', image_url, 'object_type', 'artist', 'when_exists', 'replace', 'PIC', 'curator'
)::VARCHAR"""

REQUESTS_AND_EDITS = f"""{SHEET_CELLS},
requests AS (
    SELECT * FROM data_rows
    WHERE image_flag = 'missing' AND image_url <> '' AND artist_uuid NOT IN ('', 'Artist_UUID')
),
tasks AS (
    SELECT kind, sheet_date, sheet, row_no,
           {deterministic_id("image-request", "sheet", "row_no", "artist_uuid", "image_url")} AS id,
           'FETCH_IMAGE' AS action_id, artist_uuid AS object_id, image_url,
           {TASK_DETAIL} AS task_detail, 99 AS priority
    FROM requests
),
fetches AS (
    SELECT *, {extract_text("task_detail", "url")} AS url
    FROM crawl_tasks WHERE action_id = 'FETCH_IMAGE'
),
failures AS (
    SELECT DISTINCT r.kind, r.sheet, f.id AS task_id, a.name AS artist_name, a.uuid AS artist_uuid,
           f.url AS old_image_url, f.status AS task_status, a.square_image_url AS artist_image_url,
           f.created_at AS failed_at
    FROM requests r
    JOIN fetches f ON f.object_id = r.artist_uuid AND f.created_at::DATE = r.sheet_date
    JOIN artists a ON a.uuid = f.object_id
    WHERE f.status = 'incomplete'
),
failure_report AS (
    SELECT * EXCLUDE (failed_at) FROM failures
    UNION ALL BY NAME
    SELECT kind, sheet, '{CrawlRules.success_message}' AS artist_name FROM grid
    WHERE row_no = 1 AND list_contains(header, flag_header)
      AND list_has_all(header, ['Artist_UUID', 'image_url'])
      AND sheet NOT IN (SELECT sheet FROM failures)
),
edits AS (
    SELECT *, CASE kind WHEN 'track_wiki' THEN 'tracks' ELSE 'albums' END AS target,
           row_number() OVER item AS version, lead(sheet_date) OVER item AS next_date,
           bool_or(memo = 'added') OVER item AS any_added
    FROM data_rows
    WHERE kind IN ('track_wiki', 'album_wiki') AND memo IN ('added', 'not ok')
      AND item_key IS NOT NULL AND url_to_add IS NOT NULL AND content_to_add IS NOT NULL
    WINDOW item AS (PARTITION BY kind, item_key ORDER BY sheet, row_no)
),
items AS (
    SELECT 'tracks' AS target, id AS item_key, artist, info FROM tracks
    UNION ALL SELECT 'albums', uuid, artist, info FROM albums
),
states AS (
    SELECT e.*, i.info AS stored_info,
           CASE WHEN NOT ({is_object("i.info")} OR i.info IS NULL AND any_added) THEN i.info
                ELSE json_merge_patch(
                    coalesce({valid_or_null("i.info")}, '{{}}'), '{{"wiki": null}}',
                    CASE WHEN memo = 'added' THEN json_object(
                             'wiki', json_object('brief', content_to_add), 'wiki_url', url_to_add)
                         WHEN any_added OR json_exists({valid_or_null("i.info")}, '$.wiki_url')
                             THEN json_object('wiki_url', 'not ok')
                         ELSE json_object() END)::VARCHAR END AS info
    FROM edits e JOIN items i USING (target, item_key)
),
updated_items AS (
    SELECT target, item_key, artist, i.info AS stored_info, coalesce(version, 0) AS edits,
           CASE WHEN version IS NULL THEN i.info ELSE s.info END AS info, sheet, row_no
    FROM items i LEFT JOIN (SELECT * FROM states WHERE next_date IS NULL) s USING (target, item_key)
)"""


def _build_listed_items_query(
    kind: str, repeated_header: str, table: str, key: str, columns: str
) -> str:
    return f"""
WITH {SHEET_CELLS}
SELECT DISTINCT sheet, {columns} FROM data_rows JOIN {table} ON {key} = item_key
WHERE kind = '{kind}' AND item_key NOT IN ('', '{repeated_header}')
"""


def select(query: str) -> str:
    """Prefix ``query`` with the CTEs defined in ``REQUESTS_AND_EDITS``."""
    return f"WITH {REQUESTS_AND_EDITS}\n{query}"


ALBUM_WIKIS = _build_listed_items_query(
    "album_page", "Album_UUID", "albums", "uuid", f"uuid, title, artist, {WIKI_COLUMNS}"
)
TRACK_WIKIS = _build_listed_items_query(
    "single_page",
    "TrackId",
    "tracks",
    "id",
    f"id AS track_id, title, artist, {WIKI_COLUMNS}",
)
TRACK_LYRICS = _build_listed_items_query(
    "single_page", "TrackId", "tracks", "id", "id AS track_id, title, artist, lyrics"
)

ALBUM_PAGE_TASKS = select(
    "SELECT * EXCLUDE (kind, sheet_date) FROM tasks WHERE kind = 'album_page'"
)
SINGLE_PAGE_TASKS = select(
    "SELECT * EXCLUDE (kind, sheet_date) FROM tasks WHERE kind = 'single_page'"
)
ALBUM_PAGE_FAILURES = select(
    "SELECT * EXCLUDE (kind) FROM failure_report WHERE kind = 'album_page'"
)
SINGLE_PAGE_FAILURES = select(
    "SELECT * EXCLUDE (kind) FROM failure_report WHERE kind = 'single_page'"
)

UPDATED_TRACKS = select(
    f"SELECT item_key AS id, info, edits, {WIKI_COLUMNS} FROM updated_items WHERE target = 'tracks'"
)
UPDATED_ALBUMS = select(f"""
SELECT item_key AS uuid, info, edits, {WIKI_COLUMNS} FROM updated_items WHERE target = 'albums'
""")

EDITED_ITEMS = select(f"""
SELECT target, item_key, info, edits, {WIKI_COLUMNS},
       sheet AS last_sheet, row_no AS last_row_no
FROM updated_items WHERE edits > 0
""")

SHEET_NOTES = f"""
WITH {SHEET_CELLS},
noted AS (
    SELECT *, url_to_add IS NOT NULL AND content_to_add IS NOT NULL AS whole,
           CASE WHEN row_no = 1 THEN 'note' WHEN memo = 'not ok' THEN 'remove wiki'
                WHEN memo = 'added' AND whole THEN 'wiki added' END AS note,
           CASE kind WHEN 'track_wiki' THEN 8 ELSE 10 END AS place
    FROM named
    WHERE kind IN ('track_wiki', 'album_wiki')
      AND list_has_all(header, [key_header, 'memo', 'url_to_add', 'content_to_add'])
)
SELECT sheet, row_no, note,
       coalesce(row_no > 1 AND memo IN ('added', 'not ok') AND whole, false) AS applied,
       CASE WHEN note IS NULL THEN cells ELSE list_transform(
           generate_series(1, greatest(len(cells), place)),
           lambda i: CASE WHEN i = place THEN note WHEN i > len(cells) THEN '' ELSE cells[i] END
       ) END AS cells
FROM noted
"""

EDIT_HISTORY = select(f"""
SELECT sheet, row_no, target, item_key, version, memo,
       CASE WHEN version = 1 THEN {extract_text("stored_info", "wiki_url")}
            ELSE lag({WIKI_URL}) OVER (PARTITION BY target, item_key ORDER BY version)
       END AS url_before,
       {WIKI_URL} AS url_after, sheet_date AS valid_from, next_date AS valid_to
FROM states
""")

WIKI_COVERAGE = select(f"""
SELECT target, CASE grouping(artist) WHEN 1 THEN 'total' ELSE 'artist' END AS level, artist,
       count(*) AS item_count,
       count(*) FILTER ({extract_text("stored_info", "wiki_url")} NOT IN ('', 'not ok'))
       AS covered_before,
       count(*) FILTER ({WIKI_URL} NOT IN ('', 'not ok')) AS covered_after,
       count(*) FILTER ({WIKI_URL} = 'not ok') AS rejected_after,
       covered_after / item_count AS coverage
FROM updated_items GROUP BY GROUPING SETS ((target, artist), (target))
""")

WIKI_STATEMENTS = select(f"""
SELECT sheet, row_no, 1 AS step, target,
       'UPDATE ' || target || ' SET info = JSON_REPLACE(JSON_REMOVE(info,''$.wiki''),'
       || '''$.wiki_url'',''not ok'') WHERE ' || key_header || ' = ' || {mysql_literal("item_key")} || ';'
       AS statement
FROM edits
UNION ALL
SELECT sheet, row_no, 2, target,
       'UPDATE ' || target || ' SET info = JSON_SET(IF(info IS NULL,JSON_OBJECT(),info),''$.wiki'','
       || 'JSON_OBJECT(''brief'',' || {mysql_literal("content_to_add")} || '),''$.wiki_url'','
       || {mysql_literal("url_to_add")}
       || ') WHERE ' || key_header || ' = ' || {mysql_literal("item_key")} || ';'
FROM edits WHERE memo = 'added'
""")

TASK_STATEMENTS = select(f"""
SELECT sheet, row_no, {mysql_literal("object_id")} AS artist_literal,
       {mysql_literal("image_url")} AS url_literal,
       'INSERT INTO crawl_tasks (id,action_id,object_id,task_detail,priority) VALUES (''' || id
       || ''',''FETCH_IMAGE'',' || artist_literal || ',JSON_OBJECT(''url'',' || url_literal
       || ',''object_type'',''artist'',''when_exists'',''replace'',''PIC'',''curator''),99);'
       AS statement
FROM tasks
""")

REQUEST_OUTCOMES = select("""
SELECT sheet, row_no, artist_uuid, count(f.id) AS attempts,
       min(created_at) FILTER (status = 'complete') AS first_complete_at,
       CASE WHEN attempts = 0 THEN 'never_queued' WHEN first_complete_at IS NOT NULL THEN 'complete'
            WHEN first(status ORDER BY created_at DESC, f.id DESC) = 'incomplete' THEN 'failed'
            ELSE 'open' END AS outcome
FROM requests r LEFT JOIN fetches f
  ON f.object_id = r.artist_uuid AND f.url = r.image_url
 AND f.created_at >= r.sheet_date AND f.created_at < r.sheet_date + 7
GROUP BY sheet, row_no, artist_uuid
""")

RETRY_DECISIONS = select(f""",
latest AS (
    SELECT *, count(*) FILTER (status = 'incomplete') OVER (PARTITION BY object_id, url) AS failures
    FROM fetches
    WHERE object_id IN (SELECT uuid FROM artists) AND created_at IS NOT NULL AND url <> ''
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT object_id AS artist_uuid, id AS failed_task_id, url AS image_url, failures,
       CASE WHEN failures < 3 THEN 'retry' ELSE 'give_up' END AS action,
       CASE WHEN failures < 3 THEN {deterministic_id("image-retry", "id")} END AS new_task_id
FROM latest WHERE status = 'incomplete'
""")

HOST_OUTCOMES = select("""
SELECT date_trunc('week', created_at)::DATE AS week,
       CASE WHEN starts_with(url, 'http://') OR starts_with(url, 'https://')
            THEN lower(string_split_regex(url, '[/?#:]')[4]) ELSE '' END AS host,
       count(*) AS tasks, count(*) FILTER (status = 'complete') AS completed,
       count(*) FILTER (status = 'incomplete') AS failed,
       failed / nullif(completed + failed, 0) AS failure_rate,
       count(DISTINCT object_id) FILTER (status = 'incomplete') AS failed_objects
FROM fetches WHERE created_at IS NOT NULL GROUP BY 1, 2
""")

SHEET_PROBLEMS = select(""",
expected AS (
    SELECT *, flag_header IS NOT NULL AS on_page,
           CASE WHEN on_page THEN [key_header, 'Artist_UUID', flag_header, 'image_url']
                ELSE [key_header, 'memo', 'url_to_add', 'content_to_add'] END AS required,
           list_has_all(header, required) AS usable
    FROM named WHERE key_header IS NOT NULL
),
filled AS (
    SELECT *, coalesce(item_key IN (key_header, 'Album_UUID'), false) AS pasted,
           CASE WHEN kind LIKE 'album%' THEN item_key IN (SELECT uuid FROM albums)
                ELSE item_key IN (SELECT id FROM tracks) END AS known_key,
           coalesce(artist_uuid IN (SELECT uuid FROM artists), false) AS known_artist
    FROM expected WHERE usable AND row_no > 1 AND array_to_string(cells, '') <> ''
),
found AS (
    SELECT sheet, row_no, unnest(CASE WHEN pasted THEN ['repeated_header'] ELSE [
        CASE WHEN len(cells) > len(header) THEN 'too_long' END,
        CASE WHEN coalesce(item_key, '') = '' THEN 'blank_key'
             WHEN NOT known_key THEN 'unknown_key' END,
        CASE WHEN image_flag <> 'missing' AND lower(trim(image_flag, ' ')) = 'missing'
             THEN 'odd_flag' END,
        CASE WHEN image_flag = 'missing' AND coalesce(image_url, '') = '' THEN 'no_image_url' END,
        CASE WHEN image_flag = 'missing' AND NOT known_artist THEN 'unknown_artist' END,
        CASE WHEN NOT on_page AND memo NOT IN ('added', 'not ok')
              AND lower(trim(memo, ' ')) IN ('added', 'not ok') THEN 'odd_memo' END,
        CASE WHEN NOT on_page AND memo IN ('added', 'not ok')
              AND (url_to_add IS NULL OR content_to_add IS NULL) THEN 'incomplete_edit' END
    ] END) AS problem
    FROM filled
)
SELECT * FROM found WHERE problem IS NOT NULL
UNION ALL SELECT DISTINCT sheet, 1, 'missing_header' FROM expected WHERE NOT usable
UNION ALL SELECT sheet, 1, 'duplicate_header' FROM expected
WHERE usable AND row_no = 1 AND len(list_filter(header, lambda h: h IN required)) > 4
""")

LISTENERS_CTE = """
listeners AS (
    SELECT d.track_id, c.id AS collection_id, c.user_id
    FROM collection_datasource l
    JOIN collections c ON c.uuid = l.collection_id AND c.valid = 1 AND c.user_valid = 1
    JOIN datasources d ON d.id = l.datasource_id AND d.valid = 1 AND d.track_id <> ''
)"""

BACKLOG = f"""
WITH {LISTENERS_CTE},
gaps AS (
    SELECT 'wiki' AS gap, * FROM tracks WHERE coalesce({WIKI_URL}, '') = ''
    UNION ALL SELECT 'lyrics', * FROM tracks
    WHERE coalesce(trim(lyrics, ' ' || chr(9) || chr(10) || chr(13)), '') = ''
),
reach AS (SELECT track_id, count(DISTINCT collection_id) AS playlists FROM listeners GROUP BY 1)
SELECT gap, (row_number() OVER (PARTITION BY gap ORDER BY playlists DESC, id))::INTEGER AS position,
       track_id, title, artist, playlists
FROM gaps JOIN reach ON track_id = id WHERE valid = 1 QUALIFY position <= 200
"""

UNCURATED_REACH = f"""
WITH {LISTENERS_CTE}
SELECT track_id, user_id FROM listeners JOIN tracks ON id = track_id
WHERE valid = 1 AND coalesce({WIKI_URL}, '') = '' AND user_id IS NOT NULL
"""

EDIT_CONFLICTS = select("""
SELECT target, item_key, sheet_date, count(*) AS edits, count(DISTINCT url) AS urls,
       last(sheet ORDER BY version) AS winning_sheet,
       last(row_no ORDER BY version) AS winning_row_no, last(url ORDER BY version) AS winning_url
FROM (SELECT *, CASE memo WHEN 'added' THEN url_to_add ELSE 'not ok' END AS url FROM edits)
WHERE item_key <> '' GROUP BY 1, 2, 3 HAVING urls > 1
""")

NOTE_COLUMN_CONFLICTS = select(f"""
SELECT sheet, nullif(header[place], '') AS header,
       count(*) FILTER (row_no > 1 AND g.cells[place] <> '') AS cells_lost
FROM (SELECT *, CASE kind WHEN 'track_wiki' THEN 8 ELSE 10 END AS place FROM grid) g
JOIN ({SHEET_NOTES}) USING (sheet, row_no)
WHERE note IS NOT NULL AND g.header[place] IS DISTINCT FROM 'note'
GROUP BY 1, 2 HAVING bool_or(g.cells[place] <> '')
""")

ARTIST_IMAGES = select(f""",
completed AS (
    SELECT object_id AS uuid, id, url, {extract_text("task_detail", "when_exists")} AS when_exists,
           row_number() OVER (PARTITION BY object_id ORDER BY created_at NULLS FIRST, id) AS turn
    FROM fetches
    WHERE status = 'complete' AND url <> '' AND {extract_text("task_detail", "object_type")} = 'artist'
)
SELECT a.uuid AS artist_uuid, square_image_url AS old_image_url,
       coalesce(max_by(url, turn), square_image_url) AS image_url, max_by(id, turn) AS task_id,
       coalesce(image_url, '') = '' AS still_missing
FROM artists a LEFT JOIN completed c
  ON c.uuid = a.uuid
  AND (when_exists = 'replace' OR turn = 1 AND coalesce(square_image_url, '') = '')
GROUP BY a.uuid, square_image_url
""")

POINT_IN_TIME_WIKIS = select(f""",
listed AS (
    SELECT sheet, uuid AS item_key, 'albums' AS target FROM ({ALBUM_WIKIS})
    UNION ALL SELECT sheet, track_id, 'tracks' FROM ({TRACK_WIKIS})
),
seen AS (
    SELECT l.*, d.sheet_date, coalesce(version, 0) AS edits_seen,
           CASE WHEN version IS NULL THEN i.info ELSE s.info END AS info
    FROM listed l JOIN (SELECT DISTINCT sheet, sheet_date FROM sheet_rows) d USING (sheet)
    JOIN items i USING (target, item_key)
    LEFT JOIN states s ON (s.target, s.item_key) = (l.target, l.item_key)
     AND s.sheet_date < d.sheet_date AND coalesce(s.next_date >= d.sheet_date, true)
)
SELECT sheet, item_key, sheet_date, target, {WIKI_COLUMNS}, edits_seen FROM seen
""")

WORKBOOK_CELLS = select(f""",
next_day AS (
    SELECT DISTINCT r.sheet, f.id, [a.name, a.uuid, f.url, f.status, a.square_image_url] AS cells
    FROM requests r
    JOIN fetches f ON f.object_id = r.artist_uuid AND f.created_at::DATE = r.sheet_date + 1
    JOIN artists a ON a.uuid = f.object_id
    WHERE f.status = 'incomplete'
),
pages AS (SELECT * FROM grid WHERE row_no = 1 AND kind IN ('album_page', 'single_page')),
headers AS (
    SELECT sheet, 'wiki' AS tab, [if(kind = 'album_page', 'uuid', 'trackid'),
                                  'title', 'artist', 'wiki_url', 'wiki_content'] AS cells
    FROM pages WHERE list_contains(header, key_header)
    UNION ALL
    SELECT sheet, 'lyrics', ['trackid', 'title', 'artist', 'lyrics']
    FROM pages WHERE kind = 'single_page' AND list_contains(header, key_header)
    UNION ALL
    SELECT sheet, 'failed_images',
           ['Artistname', 'ArtistUUID', 'Old_imageurl', 'Crawlingtask_status', 'artists.Imageurl']
    FROM pages WHERE list_has_all(header, [flag_header, 'Artist_UUID', 'image_url'])
),
bodies (sheet, tab, sort_key, cells) AS (
    SELECT sheet, 'wiki', uuid, [uuid, title, artist, wiki_url, wiki_content]
    FROM (FROM ({ALBUM_WIKIS}) UNION ALL FROM ({TRACK_WIKIS}))
    UNION ALL SELECT sheet, 'lyrics', track_id, [track_id, title, artist, lyrics]
    FROM ({TRACK_LYRICS})
    UNION ALL SELECT sheet, 'failed_images', id, cells FROM next_day
    UNION ALL SELECT sheet, tab, NULL, ['{CrawlRules.success_message}']
    FROM headers ANTI JOIN next_day USING (sheet) WHERE tab = 'failed_images'
)
SELECT sheet, tab, 1 AS row_no, 'A1' AS start_cell, cells FROM headers
UNION ALL
SELECT sheet, tab, 1 + row_number() OVER (PARTITION BY sheet, tab ORDER BY sort_key), 'A1', cells
FROM bodies
UNION ALL
SELECT sheet, 'notes', row_no, if(kind = 'track_wiki', 'H1', 'J1'), [note]
FROM ({SHEET_NOTES}) JOIN sheet_rows USING (sheet, row_no)
""")
