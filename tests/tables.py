"""Small test catalogs. All names, URLs and malformed values here are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tunewright.rules import MigrationRules
from tunewright.sources.schemas import SCHEMAS

URL_PREFIX = MigrationRules.url_prefix
RECENT_TIMESTAMP = datetime(2020, 1, 1)
HEADERS = {
    "album_page": ["albumuuid", "Artist_UUID", "A12", "image_url"],
    "single_page": ["TrackId", "Artist_UUID", "s12", "image_url"],
    "track_wiki": ["id", "memo", "url_to_add", "content_to_add"],
    "album_wiki": ["uuid", "memo", "url_to_add", "content_to_add"],
}
SQL_INJECTION_TEXT = "it's \"so\"\\ \t\r\n é 🎵'); DROP TABLE tracks; --"


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every catalog table as Parquet. Omitted tables are empty; omitted columns are null."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark, columns: str, rows):
    """Create a DataFrame from tuples, inferring the schema from their values."""
    return spark.createDataFrame(pa.Table.from_pylist(make_rows(columns, *rows)))


def sheet(
    kind: str, *data: list[str], day: int = 1, header: list[str] | None = None
) -> list[dict]:
    """Build the rows of a June 2020 worksheet, defaulting to the required headers for its kind."""
    sheet_date = date(2020, 6, day)
    metadata = {"sheet": f"{sheet_date}_{kind}", "kind": kind, "sheet_date": sheet_date}
    grid = [HEADERS[kind] if header is None else header, *data]
    return [
        {**metadata, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(grid, 1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables from small value pools to cover most edge-case combinations."""
    rng = random.Random(seed)
    valid_flags = [1] * 8 + [0, 2, None]
    artist_names = ["Ana", "Ana", "ana", "Aná", "Aná", "Bo ", "", None]
    titles = [
        "Intro",
        "Intro",
        "INTRO",
        "Intró",
        "Intros",
        "Night Drive",
        SQL_INJECTION_TEXT,
        "",
        None,
    ]
    artist_ids, album_ids, track_ids, datasource_ids = (
        [f"{prefix}{i}" for i in range(count)]
        for prefix, count in (("a", 5), ("b", 20), ("t", 60), ("s", 160))
    )
    track_ids.append("")
    video_keys = [f"key{i:08d}" for i in range(24)] + [
        "___defghijk",
        "____efghijk",
        "abc",
        "",
        "k'\\\"é",
    ]
    uris = [URL_PREFIX + key for key in video_keys] + ["", "short", None]
    uris += [f"https://v.example/{key}" for key in video_keys[:8]] + [
        f"{URL_PREFIX}{video_keys[9]}&t=3"
    ]
    filenames = [f"uploads/{key}___word" for key in video_keys]
    filenames += [
        "uploads/abcdefghij____t",
        "uploads/abc___ghijk",
        "uploads/key00000001",
        "tiny",
        None,
    ]
    non_object_json = [
        None,
        None,
        "",
        "None",
        '{"cut": "of',
        "[]",
        "null",
        '"text"',
        "7",
        "true",
    ]
    info_values = (
        non_object_json
        + [
            " { } ",
            '{"plays": 9007199254740993, "gain": 1.0, "tags": [null, {"wiki_url": "nested"}]}',
            '{"wiki_url": "https://wiki.example/\\u00f3", "wiki": {"brief": "b", "lang": "en"}}',
            '{"wiki_url": null, "wiki": "plain"}',
            '{"wiki_url": "", "Wiki": 1}',
            '{"wiki_url": "not ok"}',
        ]
        * 3
    )
    ext_values = non_object_json + [
        "{}",
        '{"Title": null}',
        '{"title": "é", "cdn": "c", "tmp": {"n": 2.5}}',
    ]
    datasource_counts = [None, "", "{}", "[3]", '{"all": ']
    datasource_counts += [
        json.dumps({"all": n})
        for n in (0, 3, 3, "3", 12, "012", -4, 2.5, "x", None, 10**18)
    ]
    image_urls = [
        "https://Pics.example/a.jpg",
        "http://b.example:80?q",
        "no-scheme/x",
        SQL_INJECTION_TEXT,
        "",
    ]
    task_details = [json.dumps({"url": url}) for url in image_urls * 3] + [
        '{"url": null}',
        *non_object_json[:5],
    ]
    cutoff = MigrationRules.cutoff
    added_times = [
        cutoff + timedelta(minutes=m)
        for m in (-9, 0, 1, 31, 45, 62, 200, 9000, 500_000)
    ]
    queued_times = [
        datetime(2020, 6, day, hour) for day in (1, 2, 3, 8, 9) for hour in (0, 23)
    ]

    def draw(count: int, **choices: list) -> list[dict]:
        """Return `count` rows, sampling each column from its candidate values."""
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]

    def draw_with_ids(id_column: str, ids: list, **choices: list) -> list[dict]:
        """Return one random row per ID, with the ID stored in `id_column`."""
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(ids, draw(len(ids), **choices))
        ]

    cell_values = {
        "albumuuid": album_ids[:9] + ["", "Album_UUID", "albumuuid", " b1"],
        "TrackId": track_ids[:9] + ["", "TrackId", "T1"],
        "id": track_ids[:30] + ["", "id", "gone"],
        "uuid": album_ids + ["", "gone"],
        "Artist_UUID": artist_ids + ["", "Artist_UUID", "gone"],
        "A12": ["missing"] * 4 + [" Missing", "ok", ""],
        "s12": ["missing"] * 4 + ["MISSING", "ok", ""],
        "image_url": image_urls
        + [f"https://new.example/never-queued/{i}" for i in range(3)],
        "memo": ["added", "not ok"] * 3 + ["ok", "Added ", ""],
        "url_to_add": ["https://wiki.example/new", "", "not ok", SQL_INJECTION_TEXT],
        "content_to_add": ["summary 1.50", "", SQL_INJECTION_TEXT],
        "wiki_url": ["https://wiki.example/page/Intro_(list)", "http%", ""],
        "title": titles[:-1],
    }
    sheet_rows = []
    for sheet_no in range(40):
        kind = [*HEADERS, "other"][sheet_no % 5]
        header = HEADERS.get(kind, ["id", "memo", "Artist_UUID"]) + rng.sample(
            sorted(cell_values), sheet_no % 4 * 2
        )
        rng.shuffle(header)
        row_lengths = [len(header)] * 8 + [0, 2, len(header) - 1, 12]
        data = [
            ([rng.choice(cell_values[column]) for column in header] + ["spare"] * 12)[
                : rng.choice(row_lengths)
            ]
            for _ in range(rng.choice([0, 6, 30, 50]))
        ]
        rows = sheet(
            kind, *data, day=rng.choice([1, 2, 3]), header=header[sheet_no % 7 == 0 :]
        )
        sheet_rows += [
            {**row, "sheet": f"{row['sheet']}_{sheet_no}"}
            for row in rows[sheet_no % 13 == 1 :]
        ]

    ranks = [None, -1, 1, 1, 2, 3, 10, 40, 2000]
    links = draw(
        220,
        collection_id=[f"c{i}" for i in range(16)] + [""],
        datasource_id=datasource_ids + ["nan", ""],
        priority=ranks,
        ext=ext_values,
        source_uri=uris,
    )
    playlists = draw_with_ids(
        "id",
        range(15),
        user_id=[1, 2, 3, None],
        valid=valid_flags,
        user_valid=valid_flags,
    )
    tables = {
        "sheet_rows": rng.sample(sheet_rows, len(sheet_rows)),
        "artists": draw_with_ids(
            "uuid", artist_ids, name=artist_names, square_image_url=image_urls + [None]
        ),
        "albums": draw_with_ids(
            "uuid", album_ids, title=titles, artist=artist_names, info=info_values
        ),
        "tracks": draw_with_ids(
            "id",
            track_ids,
            title=titles,
            artist=artist_names,
            lyrics=[None, "", " \t\r\n", "la\nla", "\\N", SQL_INJECTION_TEXT],
            info=info_values,
            valid=valid_flags,
        ),
        "releases": draw(
            35, track_name=titles, track_artist=artist_names, valid=valid_flags
        ),
        "track_counts": draw(
            90, track_id=track_ids + ["gone", None], datasource_count=datasource_counts
        ),
        "crawl_tasks": draw_with_ids(
            "id",
            [f"task{i}" for i in range(200)],
            action_id=["FETCH_IMAGE"] * 5 + ["OTHER", None],
            object_id=artist_ids + ["gone", None],
            task_detail=task_details,
            priority=[99, None],
            status=["incomplete"] * 4 + ["complete", "Incomplete", "pending", None],
            created_at=queued_times + [None],
        ),
        "collections": [{**row, "uuid": f"c{row['id']}"} for row in playlists],
        "collection_video": draw(
            900,
            collection_id=[*range(1, 17), None],
            video_id=[*range(92), None],
            rank=ranks,
            ext=ext_values,
            created_at=added_times + [None],
        ),
        "videos": draw_with_ids(
            "id",
            range(90),
            filename=filenames,
            title=titles,
            artist=artist_names,
            duration=[1.001, 0.0005, 0.0, -0.0001, 1e300, float("nan"), None],
            integrated_loudness=[-9.5, float("nan"), None],
            width=[640, None],
            ext=ext_values,
            created_at=[datetime(2017, 1, 1), datetime(2018, 6, 1), None],
            valid=valid_flags,
        ),
        "datasources": draw_with_ids(
            "id",
            datasource_ids,
            source_uri=uris,
            track_id=track_ids + ["", None] * 20 + ["gone"],
            format_id=["FMT_A", "FMT_B", "FMT_C", "fmt_a", "", None],
            valid=valid_flags,
            old_video_id=[*range(40), 999] + [None] * 30,
            created_at=added_times[:2] + [None],
            source_name=["youtube", None],
            cdn=["cdn1.example", None],
            duration_ms=[None, 0, 1000, 2500],
            integrated_loudness=[-9.5, -3.0, float("nan"), float("-inf"), None],
            info=info_values,
            ext=ext_values,
            is_migrate=[None, 0, -5, 190628, 200310],
        ),
        "collection_datasource": list(
            {
                (link["collection_id"], link["datasource_id"]): link for link in links
            }.values()
        ),
    }

    # Add cases too rare to rely on random sampling: a valid sheet on a known date, and title typos.
    tables["sheet_rows"] += sheet("single_page", ["t1"], ["t2"], day=2)
    typos = [
        "Nigth Drive",
        "NIGHT DRÍVEN",
        "ight Driv",
        "Night🎵Drive",
        "Nite Drv",
        "Dawn",
        "Dawns",
    ]
    tables["tracks"] += [
        {"id": typo, "title": typo, "artist": "Cý", "valid": 1} for typo in typos
    ]
    tables["releases"] += [
        {"track_name": title, "track_artist": "cy", "valid": 1}
        for title in ("Night Drive", "Night Drives", "Daw")
    ]
    return tables
