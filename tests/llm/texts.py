"""Small synthetic corpora for the tests."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import lit

VOCABULARY = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrst", "aeio")
]
# Column names the operators use internally. Input columns must not be confused with them.
CONFLICTING_COLUMN_NAMES = """doc row count fingerprint root score hits words lines length start end ids key label
kept stratum cuts others seed place rank piece carried sections fields""".split()


def prose(seed: object, length: int) -> list[str]:
    return random.Random(str(seed)).choices(VOCABULARY, k=length)


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "É é ΟΔΟΣ. 東京 🎵 a b   c\x00d é it's  <|endoftext|> 12,5!?\n\n"),
    (6, text_of(prose("twice", 70))),
    (6, text_of(prose("twice", 70))),
    (6, text_of(prose("same id", 60))),
    (None, text_of(prose("no id", 65))),
    (None, None),
    (-7, "la " * 400),
    (2**62, "x" * 3000),
    (8, text_of(prose("long", 30_000))),
]


def documents(spark, rows, langs=None):
    """Build a documents DataFrame from (doc_id, text) rows, adding ``CONFLICTING_COLUMN_NAMES``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(langs or [None] * len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    docs = spark.createDataFrame(pa.table(columns))
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def labels(spark, rows):
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "label": pa.array([row[1] for row in rows], pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))
