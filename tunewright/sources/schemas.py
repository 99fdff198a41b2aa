"""Schemas and primary keys of the catalog tables. JSON columns are stored as strings."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = JSON = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "sheet_rows": _build_schema(
        sheet=TEXT, kind=TEXT, sheet_date=DateType(), row_no=LONG, cells=ArrayType(TEXT)
    ),
    "artists": _build_schema(uuid=TEXT, name=TEXT, square_image_url=TEXT),
    "albums": _build_schema(uuid=TEXT, title=TEXT, artist=TEXT, info=JSON),
    "tracks": _build_schema(
        id=TEXT, title=TEXT, artist=TEXT, lyrics=TEXT, info=JSON, valid=INT
    ),
    "releases": _build_schema(track_name=TEXT, track_artist=TEXT, valid=INT),
    "track_counts": _build_schema(track_id=TEXT, datasource_count=JSON),
    "crawl_tasks": _build_schema(
        id=TEXT,
        action_id=TEXT,
        object_id=TEXT,
        task_detail=JSON,
        priority=INT,
        status=TEXT,
        created_at=TIME,
    ),
    "collections": _build_schema(
        id=LONG, uuid=TEXT, user_id=LONG, valid=INT, user_valid=INT
    ),
    "collection_video": _build_schema(
        collection_id=LONG, video_id=LONG, rank=INT, ext=JSON, created_at=TIME
    ),
    "videos": _build_schema(
        id=LONG,
        filename=TEXT,
        title=TEXT,
        artist=TEXT,
        duration=DOUBLE,
        integrated_loudness=DOUBLE,
        width=INT,
        height=INT,
        ext=JSON,
        created_at=TIME,
        valid=INT,
    ),
    "datasources": _build_schema(
        id=TEXT,
        source_uri=TEXT,
        track_id=TEXT,
        format_id=TEXT,
        valid=INT,
        old_video_id=LONG,
        updated_at=TIME,
        created_at=TIME,
        source_name=TEXT,
        data_verified=INT,
        data_verified_at=TIME,
        is_video=INT,
        artist_name=TEXT,
        cdn=TEXT,
        file_name=TEXT,
        duration_ms=LONG,
        integrated_loudness=DOUBLE,
        width=INT,
        height=INT,
        info=JSON,
        display_status=INT,
        ext=JSON,
        youtube_id=TEXT,
        is_migrate=INT,
    ),
    "collection_datasource": _build_schema(
        collection_id=TEXT, datasource_id=TEXT, priority=INT, ext=JSON, source_uri=TEXT
    ),
}

PRIMARY_KEYS = {
    "sheet_rows": ["sheet", "row_no"],
    "artists": ["uuid"],
    "albums": ["uuid"],
    "tracks": ["id"],
    "crawl_tasks": ["id"],
    "collections": ["id"],
    "videos": ["id"],
    "datasources": ["id"],
    "collection_datasource": ["collection_id", "datasource_id"],
}

LINK_KEY = PRIMARY_KEYS["collection_datasource"]
LINK_COLUMNS = SCHEMAS["collection_datasource"].names
