"""DuckDB SQL reference implementation of worksheet parsing, used by the tests."""


def cell_by_header(header_expr: str) -> str:
    """Build SQL that looks up a row's cell by header name, given as a SQL expression."""
    return f"cells[CASE WHEN {header_expr} IS NOT NULL THEN list_position(header, {header_expr}) END]"


SHEET_CELLS = f"""
grid AS (
    SELECT r.*, coalesce(h.cells, []) AS header,
           CASE r.kind WHEN 'album_page' THEN 'albumuuid' WHEN 'single_page' THEN 'TrackId'
                       WHEN 'track_wiki' THEN 'id' WHEN 'album_wiki' THEN 'uuid' END AS key_header,
           CASE r.kind WHEN 'album_page' THEN 'A12' WHEN 'single_page' THEN 's12' END AS flag_header
    FROM sheet_rows r LEFT JOIN sheet_rows h ON h.sheet = r.sheet AND h.row_no = 1
),
named AS (
    SELECT *, {cell_by_header("key_header")} AS item_key, {cell_by_header("'Artist_UUID'")} AS artist_uuid,
           {cell_by_header("flag_header")} AS image_flag, {cell_by_header("'image_url'")} AS image_url,
           {cell_by_header("'memo'")} AS memo, {cell_by_header("'url_to_add'")} AS url_to_add,
           {cell_by_header("'content_to_add'")} AS content_to_add
    FROM grid
),
data_rows AS (SELECT * FROM named WHERE row_no > 1)"""

WORKSHEET_TABLE = f"""
WITH {SHEET_CELLS}
SELECT sheet, row_no, kind, item_key, artist_uuid, image_flag, image_url, memo, url_to_add,
       content_to_add, greatest(len(cells) - len(header), 0)::INTEGER AS extra_cells
FROM data_rows
"""
