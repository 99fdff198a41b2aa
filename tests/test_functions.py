import math

from pyspark.sql.functions import col

from tests import brute_force
from tests.scripts import read_literal
from tests.tables import SQL_INJECTION_TEXT, make_df
from tunewright.functions.sql_text import fill, number_literal, text_literal
from tunewright.functions.text import fold, title_parts
from tunewright.functions.urls import url_host, video_key
from tunewright.functions.values import milliseconds, deterministic_id, whole_number


def evaluate_expression(spark, expression, values):
    df = make_df(spark, "no value", enumerate(values)).select(
        "no", expression(col("value"))
    )
    return [result for _, result in sorted(df.collect())]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_video_keys(spark):
    assert_expression_results(
        spark,
        video_key,
        {
            "uploads/abcdefghijk___t": "abcdefghijk",
            "uploads/___defghijk___t": "___defghijk",
            "uploads/____efghijk___t": "____efghijk",
            "uploads/______ghijk___t": "___",
            "uploads/___defghijk": "___defghijk",
            "uploads/abc___ghijk___t": "abc",
            "uploads/abcdefghij____t": "abcdefghij",
            "uploads/abcdefghijk": "abcdefghijk",
            "üplöads/abcdefghijk___é": "abcdefghijk",
            "short": "",
            None: None,
        },
    )


def test_url_hosts(spark):
    cases = {
        "https://A.example/x": "a.example",
        "http://b:80?q": "b",
        "HTTP://c": "",
        None: "",
    }
    assert_expression_results(spark, url_host, cases)


def test_milliseconds_rounds_half_up_and_returns_null_for_invalid_durations(spark):
    invalid_cases = dict.fromkeys([-0.0001, math.nan, math.inf, 2**63 / 1000, None])
    assert_expression_results(
        spark,
        milliseconds,
        {1.001: 1001, 0.0005: 1, 0.0025: 3, 0.0: 0, **invalid_cases},
    )


def test_whole_number_accepts_only_one_to_eighteen_digits(spark):
    invalid_cases = dict.fromkeys(["9" * 19, "-1", "1.0", " 1", "1\n", "", "٣", None])
    assert_expression_results(
        spark, whole_number, {"007": 7, "9" * 18: 10**18 - 1, **invalid_cases}
    )


def test_fold_matches_reference_case_and_accent_folding(spark):
    texts = [
        "Ärk ",
        "Ärk",
        "Đéjà Łuk",
        "ﬁ",
        "ソグ",
        "한글",
        "İ",
        "ΟΔΌΣ",
        "ệ 🎵!",
        "ASCII",
        "",
    ]
    assert_expression_results(
        spark,
        fold,
        {
            None: None,
            **{text: brute_force.fold_case_and_accents(text) for text in texts},
        },
    )


def test_title_parts_preserves_hyphenated_words(spark):
    cases = {'Jay-Jo - "Song" (Live) | HD': ["Jay-Jo", "Song", "Live", " HD"], None: []}
    assert_expression_results(spark, title_parts, cases)


def test_text_literal_is_single_line_and_round_trips(spark):
    texts = [SQL_INJECTION_TEXT, "\\", "\\'", "\\n", "", "NULL", "{key}", None]
    literals = evaluate_expression(spark, text_literal, texts)
    assert [read_literal(literal) for literal in literals] == texts
    assert not any("\n" in literal or "\r" in literal for literal in literals)


def test_number_literals(spark):
    null_cases = dict.fromkeys([math.nan, -math.inf, None], "NULL")
    assert_expression_results(spark, number_literal, {-9.5: "-9.5", **null_cases})


def test_fill_substitutes_columns_and_strings(spark):
    assert_expression_results(
        spark, lambda v: fill("{table}: {v}{v};", table="t", v=v), {"{v}": "t: {v}{v};"}
    )


def test_deterministic_ids_are_equal_only_for_equal_parts(spark):
    parts_df = make_df(
        spark, "a b", [("x", "1:y"), ("x:1", "y"), ("", "x1y"), ("x", "1:y")]
    )
    ids = [
        row[0]
        for row in parts_df.select(
            deterministic_id("test", parts_df.a, parts_df.b)
        ).collect()
    ]
    assert len(set(ids)) == 3 and ids[0] == ids[3]
