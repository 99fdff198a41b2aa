"""Brute-force DuckDB reference queries that tests use to verify the matching jobs."""

from tunewright.functions.sql import VIDEO_URL, fold_case_and_accents

RELEASE_MATCHES = f"""
WITH counted AS (
    SELECT id AS track_id,
           (SELECT count(*) FROM releases r
            WHERE r.valid = 1 AND track_name = title AND track_artist = artist) AS exact_releases,
           (SELECT count(*) FROM releases r WHERE r.valid = 1
            AND {fold_case_and_accents("track_name")} = {fold_case_and_accents("title")}
            AND {fold_case_and_accents("track_artist")} = {fold_case_and_accents("artist")}) AS folded_releases
    FROM tracks
)
SELECT *, CASE WHEN exact_releases > 0 THEN 'exact' WHEN folded_releases > 0 THEN 'folded'
               ELSE 'none' END AS match_kind
FROM counted
"""

TRACK_CLUSTERS = """
WITH RECURSIVE nodes AS (SELECT * FROM tracks WHERE valid = 1),
played AS (
    SELECT DISTINCT track_id, source_uri FROM datasources
    WHERE valid = 1 AND source_uri <> '' AND nullif(track_id, '') IN (SELECT id FROM nodes)
),
edges AS (
    SELECT a.id AS one, b.id AS other FROM nodes a JOIN nodes b USING (title, artist)
    WHERE title <> '' AND artist <> ''
    UNION SELECT a.track_id, b.track_id FROM played a JOIN played b USING (source_uri)
),
reached (track_id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT track_id, edges.other FROM reached JOIN edges ON edges.one = reached.other
)
SELECT track_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached GROUP BY track_id
"""

ALL_SIMILAR_PLAYLISTS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY collection_id) AS urls FROM (
        SELECT DISTINCT collection_id, {VIDEO_URL} AS url
        FROM collection_video JOIN videos v ON v.id = video_id AND v.valid = 1
        JOIN collections c ON c.id = collection_id AND c.valid = 1 AND c.user_valid = 1
        WHERE filename IS NOT NULL
    ) QUALIFY urls >= 5
)
SELECT a.collection_id AS collection_a, b.collection_id AS collection_b, count(*) AS shared_urls,
       count(*) / (a.urls + b.urls - count(*)) AS similarity
FROM held a JOIN held b ON a.url = b.url AND a.collection_id < b.collection_id
GROUP BY a.collection_id, b.collection_id, a.urls, b.urls HAVING similarity >= 0.8
"""
