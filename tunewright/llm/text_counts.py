"""Text statistics used by the quality rules, computed with built-in Spark functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tunewright.llm.corpus import WORD_PATTERN, sanitized_text
from tunewright.llm.scratch import stored

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return a materialized DataFrame with ``passthrough_cols`` and these counts for each text:

    * ``n_words`` and ``word_chars``, the total number of code points in those words;
    * ``n_symbols``, ``n_letters`` and ``n_capitals``;
    * ``n_lines``, the lines containing a word, and ``n_dup_lines``, those repeating an earlier one;
    * ``n_repeat_words``, the words covered by three-word windows that occur more than once.
    """
    text = col("text")
    tokenized_df = docs.select(
        struct(*passthrough_cols).alias("carried"), sanitized_text()
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_letters": length(text) - length(regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    return stored(
        tokenized_df.withColumn("windows", _sorted_windows(col("words")))
        .withColumn("repeats", _repeated_window_starts(col("windows")))
        .select(
            "carried.*",
            *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return each sliding window's words and start index, sorted so duplicates are adjacent."""
    num_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    shifted_words = [
        F.slice(words, i + 1, num_windows).alias(f"word{i}")
        for i in range(WINDOW_WORDS)
    ]
    starts = F.slice(sequence(lit(0), num_windows), 1, num_windows).alias("start")
    return sort_array(arrays_zip(*shifted_words, starts))


def _repeated_window_starts(windows: Column) -> Column:
    def words_match(left: Column, right: Column) -> Column:
        # Compare the last word first, since adjacent sorted windows most often differ there.
        return (
            (left.word2 == right.word2)
            & (left.word1 == right.word1)
            & (left.word0 == right.word0)
        )

    return F.filter(
        windows,
        lambda window, i: words_match(window, get(windows, i - 1))
        | words_match(window, get(windows, i + 1)),
    )["start"]


def _count_covered_words(starts: Column) -> Column:
    positions = transform(
        starts, lambda start: array(*[start + i for i in range(WINDOW_WORDS)])
    )
    return size(array_distinct(flatten(positions)))
