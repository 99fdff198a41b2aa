"""Helpers for parsing exported SQL scripts using MySQL's literal syntax."""

import re
from pathlib import Path

SQL_VALUE_PATTERN = re.compile(r"'(?:[^'\\]|\\.)*'|[^,']+")


def read_literal(literal: str) -> str | None:
    if literal == "NULL":
        return None
    assert SQL_VALUE_PATTERN.fullmatch(literal)
    if not literal.startswith("'"):
        return literal
    return re.sub(
        r"\\(.)",
        lambda match: {"n": "\n", "r": "\r"}.get(match[1], match[1]),
        literal[1:-1],
    )


def parse_insert(statement: str) -> dict[str, str | None]:
    """Parse a plain INSERT into a mapping of column name to string value (None for NULL)."""
    columns, values = re.fullmatch(
        r"INSERT INTO \w+ \((.*?)\) VALUES \((.*)\);", statement
    ).groups()
    return dict(
        zip(
            columns.split(","),
            map(read_literal, SQL_VALUE_PATTERN.findall(values)),
            strict=True,
        )
    )


def read_script_lines(out_dir: str, dataset: str) -> list[str]:
    """Return the lines of a dataset's first version, reading part files in name order."""
    files = sorted(Path(out_dir, dataset, "v000001").glob("part-*"))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]
