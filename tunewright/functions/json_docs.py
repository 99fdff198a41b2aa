"""Read and edit JSON strings with the semantics of a strict JSON database column.

Spark's JSON readers are too lenient for that: they ignore text after the first value, and they
reformat numbers (``1.0`` becomes ``1``, long integers lose precision). These expressions use the
variant type and avoid both problems. They require a session set up by
``session.configure_session``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    map_concat,
    map_filter,
    map_from_arrays,
    parse_json,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# To preserve number formatting during parsing, each number is boxed as a string between these two
# sentinels. Both are noncharacters, which Unicode reserves for internal use.
_OPEN, _CLOSE = chr(0xFDD0), chr(0xFDD1)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-+.\deE]++)'
_BOXED_NUMBER_PATTERN = rf'"?{_OPEN}([-+.\deE]+){_CLOSE}"?'
# Characters that parsing would corrupt or misread are encoded as this third sentinel plus four hex
# digits: unpaired surrogates, and the three sentinels themselves if a document contains them.
_ESCAPE_SENTINEL = chr(0xFDD2)
_SENTINELS = (_OPEN, _CLOSE, _ESCAPE_SENTINEL)
_UNSAFE_ESCAPE_PATTERN = r"u(?:fdd[0-2]|d[89a-f])"
_SURROGATE_PAIR_PATTERN = r"\\ud[89ab]..\\ud[c-f].."
_NEXT_UNSAFE_ESCAPE_PATTERN = rf"(?i)\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!{_UNSAFE_ESCAPE_PATTERN}).)*+)\\u(....)"
_DIRECT_CAST_TYPES = ["STRING", "BIGINT", "VOID"]


def is_valid(doc: Column) -> Column:
    """Return whether the entire string is exactly one JSON value. Never null."""
    return _is_single_value(doc, _sealed(doc))


def is_object(doc: Column) -> Column:
    """Return whether the entire string is one JSON object. Never null."""
    return _first_character(doc).eqNullSafe("{") & is_valid(doc)


def valid_or_null(doc: Column) -> Column:
    """Return the string if it is valid JSON, otherwise null."""
    return when(is_valid(doc), doc)


def value_kind(valid_doc: Column) -> Column:
    """Return the JSON type of a valid document.

    One of ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``.
    """
    first_char = _first_character(valid_doc)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )


def extract_text(doc: Column, *path: str) -> Column:
    """Extract the value at a key path. Strings are unescaped; other values are returned as JSON.

    Returns null if a key is missing or is JSON null, or if the document is not a valid object.
    """
    return _extract_parsed_text(doc, _sealed(doc), path)


def with_extracted_texts(
    rows: DataFrame, doc: Column, **paths: Sequence[str]
) -> DataFrame:
    """Add a column with the ``extract_text`` result for each path, sharing a single parse."""
    extracted_columns = {
        name: _extract_parsed_text(doc, col("_sealed"), path)
        for name, path in paths.items()
    }
    return (
        rows.withColumn("_sealed", _sealed(doc))
        .withColumns(extracted_columns)
        .drop("_sealed")
    )


def members(doc: Column) -> Column:
    """Parse a JSON object into a map. Returns null for any other input.

    Decode the keys with ``key_text`` and the values with ``to_compact_json``.
    """
    return when(
        is_valid(doc), try_variant_get(_parse_lossless(doc), "$", "map<string,variant>")
    )


def key_text(key: Column) -> Column:
    """Decode a key of a ``members`` map."""
    decoded_key = parse_json(to_compact_json(key.cast("variant"))).cast("string")
    return when(key.contains(_ESCAPE_SENTINEL), decoded_key).otherwise(key)


def to_compact_json(parsed: Column) -> Column:
    """Serialize a ``members`` map, or one of its values, to compact JSON."""
    return _unbox(to_json(parsed))


def normalized(doc: Column) -> Column:
    """Normalize to compact JSON with sorted keys and unescaped letters. Null if invalid."""
    return when(is_valid(doc), to_compact_json(_parse_lossless(doc)))


def json_object(**values: Column) -> Column:
    """Build a JSON object string from keyword arguments. Null values are kept as JSON null."""
    fields = [value.alias(key) for key, value in values.items()]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


@dataclass(frozen=True, eq=False)
class Edit:
    """A single edit to a top-level key.

    ``set`` adds or overwrites, ``replace`` only overwrites, ``insert`` only adds and ``remove``
    deletes. ``value`` is a Python scalar or a column, and null is written as JSON null. If
    ``only_if`` is given, the edit applies only to rows where that condition is true.
    """

    action: Literal["set", "replace", "insert", "remove"]
    key: str
    value: Column | str | int | float | bool | None = None
    only_if: Column | None = None

    def applied_to(self, old_value: Column) -> Column:
        """Return the key's value after this edit. SQL null represents a missing key."""
        new_value = _parse_lossless(
            coalesce(to_json(lit(self.value).cast("variant")), lit("null"))
        )
        match self.action:
            case "set":
                result = new_value
            case "replace":
                result = when(old_value.isNotNull(), new_value)
            case "insert":
                result = coalesce(old_value, new_value)
            case "remove":
                result = lit(None).cast("variant")
            case _:
                raise ValueError(f"Unknown JSON edit {self.action!r}")
        return (
            result
            if self.only_if is None
            else when(self.only_if, result).otherwise(old_value)
        )


def apply_edits(doc: Column, edits: Sequence[Edit]) -> Column:
    """Apply ``edits`` in order. Nulls and strings that are not JSON objects are left unchanged."""
    if not edits:
        return doc

    def apply_to_map(original_map: Column) -> Column:
        updates: dict[str, Column] = {}
        for edit in edits:
            key = edit.key.translate(
                {
                    ord(sentinel): f"{_ESCAPE_SENTINEL}{ord(sentinel):x}"
                    for sentinel in _SENTINELS
                }
            )
            updates[key] = edit.applied_to(updates.get(key, original_map[key]))
        updates_map = map_from_arrays(lit(list(updates)), array(*updates.values()))
        return map_concat(
            map_filter(original_map, lambda key, _: ~key.isin(*updates)),
            map_filter(updates_map, lambda _, value: value.isNotNull()),
        )

    # Transform a one-element array so the document is parsed once, however many keys are edited.
    return coalesce(
        to_compact_json(transform(array(members(doc)), apply_to_map)[0]), doc
    )


def _first_character(doc: Column) -> Column:
    return substring(ltrim(doc, lit(" \t\n\r")), 1, 1)


def _sealed(doc: Column) -> Column:
    """Parse the document wrapped in the JSON array ``[doc, hash of doc]``."""
    return try_parse_json(concat(lit("["), doc, lit(","), xxhash64(doc), lit("]")))


def _is_single_value(doc: Column, wrapped_doc: Column) -> Column:
    """Check that the hash is the second element, which means ``doc`` is exactly one value."""
    return try_variant_get(wrapped_doc, "$[1]", "bigint").eqNullSafe(xxhash64(doc))


def _extract_parsed_text(
    doc: Column, wrapped_doc: Column, path: Sequence[str]
) -> Column:
    json_path = "".join(f'["{key}"]' for key in path)
    value = try_variant_get(wrapped_doc, f"$[0]{json_path}", "variant")
    # Only the rare values whose numbers could be reformatted need the slower lossless parse.
    return (
        when(value.isNull() | ~_is_single_value(doc, wrapped_doc), None)
        .when(schema_of_variant(value).isin(_DIRECT_CAST_TYPES), value.cast("string"))
        .otherwise(
            _unbox(try_variant_get(_parse_lossless(doc), f"${json_path}", "string"))
        )
    )


def _parse_lossless(doc: Column) -> Column:
    for sentinel in _SENTINELS:
        doc = replace(doc, lit(sentinel), lit(rf"\u{ord(sentinel):x}"))
    escaped_doc = regexp_replace(
        doc, _NEXT_UNSAFE_ESCAPE_PATTERN, f"$1{_ESCAPE_SENTINEL}$2"
    )
    return try_parse_json(
        regexp_replace(escaped_doc, _NEXT_NUMBER_PATTERN, f'$1"{_OPEN}$2{_CLOSE}"')
    )


def _unbox(text: Column) -> Column:
    return regexp_replace(
        regexp_replace(text, _BOXED_NUMBER_PATTERN, "$1"), _ESCAPE_SENTINEL, r"\\u"
    )
