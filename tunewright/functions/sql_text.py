"""Render rows as single-line MySQL statements, escaping values to prevent SQL injection."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, replace, when

# Escape sequences for string literals. The backslash must come first to avoid double escaping.
ESCAPES = {"\\": "\\\\", "'": "\\'", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def text_literal(text: Column) -> Column:
    """Format text as an escaped, single-quoted SQL literal, or unquoted ``NULL`` if null."""
    for character, escape in ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return coalesce(concat(lit("'"), text, lit("'")), lit("NULL"))


def number_literal(number: Column) -> Column:
    """Format a number as a SQL literal or ``NULL``. NaN and infinity have no literal, so are null."""
    is_finite = F.abs(number.cast("double")) < float("inf")
    return when(is_finite, number.cast("string")).otherwise("NULL")


def fill(template: str, **fields: Column | str) -> Column:
    """Fill a template's ``{name}`` placeholders with SQL literals or ``str`` identifiers."""
    fragments = []
    for text, field_name, _, _ in Formatter().parse(template):
        fragments.append(lit(text))
        if field_name is not None:
            fragments.append(lit(fields[field_name]))
    return concat(*fragments)
