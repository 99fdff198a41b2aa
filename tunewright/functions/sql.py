"""DuckDB SQL equivalents of this package's expressions, used by the ``sql`` modules.

Each job package has a ``sql`` module with reference implementations of its jobs in plain SQL. They
assume the default rules and are not designed to scale. Tests compare job output against them.
"""


def valid_or_null(doc: str) -> str:
    """Return SQL that yields the string if it is valid JSON, otherwise null."""
    return f"CASE WHEN json_valid({doc}) THEN {doc} END"


def is_object(doc: str) -> str:
    """Return SQL that checks whether the string is a JSON object."""
    return f"coalesce(json_type({valid_or_null(doc)}) = 'OBJECT', false)"


def extract_text(doc: str, path: str) -> str:
    """Return SQL that extracts the text at a dot-separated key path."""
    return f"json_extract_string({valid_or_null(doc)}, '$.{path}')"


def json_type_name(json_type: str) -> str:
    """Return SQL that maps a DuckDB JSON type to this package's type name."""
    return (
        f"CASE WHEN {json_type} = 'VARCHAR' THEN 'string'"
        f" WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'"
        f" ELSE lower({json_type}) END"
    )


def fold_case_and_accents(text: str) -> str:
    """Return SQL that lowercases the text and strips accents."""
    return f"lower(strip_accents({text}))"


def deterministic_id(namespace: str, *parts: str) -> str:
    """Return SQL that derives a deterministic ID from a namespace and ``parts``."""
    length_prefixed_parts = "".join(
        f" || ':' || length({part}::VARCHAR) || ':' || {part}" for part in parts
    )
    return f"upper(md5('{namespace}'{length_prefixed_parts}))"


def mysql_literal(text: str) -> str:
    """Return SQL that formats the text as a MySQL string literal."""
    escaped = rf"""regexp_replace({text}, '([\\''"])', '\\\1', 'g')"""
    single_line = rf"replace(replace({escaped}, chr(10), '\n'), chr(13), '\r')"
    return f"coalesce('''' || {single_line} || '''', 'NULL')"


VIDEO_KEY = """array_to_string(
    string_split(filename[9:], '___')[1:if(filename[9:11] = '___', 2, 1)], '___')"""
VIDEO_URL = f"'https://video.example/watch?v=' || {VIDEO_KEY}"
DURATION_MS = (
    "CASE WHEN duration >= 0 THEN TRY_CAST(round(duration * 1000) AS BIGINT) END"
)
