"""Per-field and per-section token counts that sum to the document's total.

Encoding sections separately would produce different tokens from those a model sees. Instead, each
document is encoded once and its token spans are interval-joined to its sections. Both sides of the
join are sorted and come from the same row, so it runs as a merge within the task, with no shuffle.
"""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
)

from tunewright.llm.batches import Columns, map_slices, resident
from tunewright.llm.corpus import doc_id, sanitized_text
from tunewright.llm.encoder import Encoder, read_tokenizer_file
from tunewright.llm.ragged import lengths_to_offsets, ranges

SENTENCE_END_PATTERN = r"[.!?] |\n"
CROSSING_RULES = ("majority", "first", "last", "proportional")
SECTION_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, tokens double, "
    "inner_tokens long, crossing_tokens long, doc_tokens long"
)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_file: str | Path,
    rule: str = "majority",
) -> DataFrame:
    """Return one row per section with the number of ``tokens`` allocated to it.

    ``sections`` is an array of (name, length in code points) describing consecutive sections from
    the start of the text. ``rule`` determines how a token spanning several sections is allocated:
    to the one with the ``majority`` of its characters (the earliest on a tie), to the ``first`` or
    ``last``, or ``proportional`` to each overlap. ``inner_tokens`` counts tokens fully inside the
    section, and ``crossing_tokens`` counts those partly inside. A document's ``tokens`` always sum
    to its ``doc_tokens``.

    Null or negative lengths are treated as 0, and sections are truncated at the end of the text.
    Any remaining text becomes an extra unnamed section. A document without sections also gets one,
    so a null or empty text produces a row with zero tokens. Duplicate rows and null ids are counted
    normally, other columns are ignored, and empty input returns no rows.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {CROSSING_RULES}")
    sections_col = coalesce(
        sections.cast("array<struct<name:string,length:long>>"), array()
    )
    input_df = docs.select(doc_id(), sanitized_text(), sections_col.alias("sections"))
    return map_slices(
        input_df,
        partial(_count_batch_tokens, read_tokenizer_file(tokenizer_file), rule),
        SECTION_COUNTS_SCHEMA,
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_file: str | Path,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate ``fields`` with ``separator`` and apply ``count_section_tokens`` per field.

    Each separator counts toward the preceding field. Null fields are treated as empty strings.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    parts = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    sections = [
        _section_struct(name, make_valid_utf8(part))
        for name, part in zip(fields, parts)
    ]
    docs = df.select(
        "doc_id", concat(*parts).alias("text"), array(*sections).alias("fields")
    )
    return count_section_tokens(docs, col("fields"), tokenizer_file, rule)


def split_into_sections(end_pattern: str, name: str) -> Column:
    """Split the text into sections after each match of ``end_pattern``, a bounded-length regex."""
    parts = array_remove(split(sanitized_text(), f"(?<={end_pattern})"), "")
    return transform(parts, lambda part: _section_struct(name, part))


def _section_struct(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), length(text).alias("length"))


def _count_batch_tokens(vocabulary: bytes, rule: str, docs: pa.RecordBatch) -> Columns:
    """Count tokens per section, using batch-wide offsets so one merge covers all documents."""
    text_lengths = pc.utf8_length(docs["text"]).to_numpy().astype(np.int64)
    doc_offsets = lengths_to_offsets(text_lengths)
    row_indices, names, section_ends = _compute_section_bounds(
        docs["sections"], text_lengths
    )
    boundaries = np.append(0, doc_offsets[row_indices] + section_ends)

    spans = resident(Encoder, vocabulary).spans(docs["text"])
    doc_starts = np.repeat(doc_offsets[:-1], spans.lengths)
    doc_ends = np.repeat(doc_offsets[1:], spans.lengths)
    # Treat a zero-width token as covering the character at its offset.
    token_starts = np.minimum(spans.values["start"] + doc_starts, doc_ends - 1)
    token_ends = np.maximum(spans.values["end"] + doc_starts, token_starts + 1)
    return {
        "doc_id": docs["doc_id"].take(row_indices),
        "section": ranges(0, np.bincount(row_indices)),
        "name": names,
        "start": boundaries[:-1] - doc_offsets[row_indices],
        "end": section_ends,
        "doc_tokens": spans.lengths[row_indices],
        **_allocate_tokens(token_starts, token_ends, boundaries, rule),
    }


def _compute_section_bounds(
    sections: pa.Array, text_lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each section's row index, name and end offset, adjusted to cover each text exactly."""
    section_counts = pc.list_value_length(sections).to_numpy()
    flat_sections = sections.flatten()
    row_indices = np.repeat(np.arange(len(text_lengths)), section_counts)
    lengths = pc.struct_field(flat_sections, "length").fill_null(0).to_numpy()
    char_offsets = lengths_to_offsets(np.clip(lengths, 0, text_lengths[row_indices]))
    list_offsets = lengths_to_offsets(section_counts)
    ends = np.minimum(
        char_offsets[1:] - char_offsets[list_offsets[row_indices]],
        text_lengths[row_indices],
    )

    uncovered_rows = np.flatnonzero(
        (np.diff(char_offsets[list_offsets]) < text_lengths) | (section_counts == 0)
    )
    insert_at = list_offsets[uncovered_rows + 1]
    name_indices = np.insert(np.arange(len(row_indices)), insert_at, -1)
    names = pc.struct_field(flat_sections, "name").take(
        pa.array(name_indices, mask=name_indices < 0)
    )
    return (
        np.insert(row_indices, insert_at, uncovered_rows),
        names,
        np.insert(ends, insert_at, text_lengths[uncovered_rows]),
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> Columns:
    """Interval-join tokens to the sections delimited by ``boundaries`` and count by section."""
    first_section = np.searchsorted(boundaries, starts, "right") - 1
    is_crossing = ends > boundaries[first_section + 1]
    inner_counts = np.bincount(
        first_section[~is_crossing], minlength=len(boundaries) - 1
    )

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    sections_spanned = np.searchsorted(boundaries, ends) - first_section
    token_idx = np.repeat(np.arange(len(sections_spanned)), sections_spanned)
    section_idx = ranges(first_section, sections_spanned)
    section_starts = boundaries[section_idx]
    section_ends = boundaries[section_idx + 1]
    overlap = np.minimum(ends[token_idx], section_ends) - np.maximum(
        starts[token_idx], section_starts
    )
    if rule == "proportional":
        weights = overlap / (ends - starts)[token_idx]
    else:
        sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        weights = np.zeros(len(token_idx))
        weights[
            np.lexsort((sort_key, token_idx))[lengths_to_offsets(sections_spanned)[:-1]]
        ] = 1
    return {
        "tokens": inner_counts + np.bincount(section_idx, weights, len(inner_counts)),
        "inner_tokens": inner_counts,
        "crossing_tokens": np.bincount(
            section_idx[overlap > 0], minlength=len(inner_counts)
        ),
    }
