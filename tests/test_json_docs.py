"""Test the JSON expressions against Python's strict parser. Malformed documents are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, map_keys, struct, to_variant_object

from tests.tables import make_df
from tunewright.functions import json_docs
from tunewright.functions.json_docs import Edit, apply_edits, extract_text

VALID_DOCS = [
    ' { "a" : "x\\n\\"é\\u00e9\\ud83c\\udfb5" }\n',
    '{"a": 1, "a": 2, "b": {"c": 1, "c": [3]}}',
    '{"a": null}',
    '{"a": "null", "A": 1}',
    '{"a": 1.0, "b": 1e400, "c": -0, "d": 123456789012345678901234567890123456789012345}',
    '{"a": {"z": 1.50, "b": "say \\"12\\" \\\\", "c": [true, false, null]}, "9": -1E-7}',
    '{"\\u0061": "escaped key", "a.b": 1, "": 0}',
    '{"a": "' + 'long \\\\ \\" 7 ' * 20_000 + '"}',
    '{"a": [' + '1, "x", ' * 20_000 + "2]}",
    '{"a": "x\ufdd01\ufdd1", "b": "\ufdd012\ufdd1", "\ufdd2": ["\ufdd2d83d"]}',
    r'{"a": ["\ufdd01\uFDD1", "\\ufdd0", "\\\ufdd2"], "b": "\ufdd03\ufdd1", "c": 4}',
    r'{"b": "\ud83d", "c": "\udfb5\ud83c", "d": "\ud83c\ud83c\udfb5", "\uDC00": 1}',
    "{}",
    '[{"a": 1}]',
    '"text"',
    "\t-1.5e3",
    "true",
    "null",
]
INVALID_DOCS = [
    None,
    "",
    " ",
    "None",
    '{"a": "cut',
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    '{"a": 1},{"b": 2}',
    '{"a": 1}]',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    "{1: 2}",
    '{"a": "raw\ttab"}',
    "1 2",
]


class JsonNumber(str):
    """The source text of a JSON number. Never compares equal to a plain string."""

    def __eq__(self, other):
        return isinstance(other, JsonNumber) and str(self) == str(other)


def exact(text):
    return json.loads(text, parse_int=JsonNumber, parse_float=JsonNumber)


def evaluate(spark, documents, expression):
    df = make_df(spark, "no doc", enumerate(documents)).orderBy("no")
    return [row[0] for row in df.select(expression(col("doc"))).collect()]


def test_is_valid_accepts_only_a_single_strict_json_value(spark):
    results = evaluate(spark, VALID_DOCS + INVALID_DOCS, json_docs.is_valid)
    assert results == [True] * len(VALID_DOCS) + [False] * len(INVALID_DOCS)


def test_value_kinds(spark):
    kinds = evaluate(spark, VALID_DOCS[-6:], json_docs.value_kind)
    assert kinds == ["object", "array", "string", "number", "boolean", "null"]


def test_extract_text_unescapes_strings_and_uses_last_duplicate_key(spark):
    texts = evaluate(
        spark, VALID_DOCS + INVALID_DOCS, lambda doc: extract_text(doc, "a")
    )
    for document, text in zip(VALID_DOCS, texts):
        parsed = exact(document)
        expected = parsed.get("a") if isinstance(parsed, dict) else None
        assert (
            text if type(expected) in (str, type(None)) else exact(text)
        ) == expected
    assert texts[len(VALID_DOCS) :] == [None] * len(INVALID_DOCS)


def test_extract_text_does_not_parse_json_inside_strings(spark):
    documents = ['{"a": {"b": "deep"}}', '{"a": "{\\"b\\": 1}"}', '{"a.b": 1}']
    assert evaluate(spark, documents, lambda doc: extract_text(doc, "a", "b")) == [
        "deep",
        None,
        None,
    ]


def test_normalization_sorts_keys_and_preserves_values(spark):
    assert list(map(exact, evaluate(spark, VALID_DOCS, json_docs.normalized))) == list(
        map(exact, VALID_DOCS)
    )
    (text,) = evaluate(
        spark, ['{"b": [{"z": 1.0, "y": "\\u00e9"}], "a": null}'], json_docs.normalized
    )
    assert text == '{"a":null,"b":[{"y":"é","z":1.0}]}'


@pytest.mark.parametrize("action", ["set", "replace", "insert", "remove"])
def test_edit_modifies_only_target_key(spark, action):
    edit = Edit(action, "a", "new 1.0")
    results = evaluate(
        spark, VALID_DOCS + INVALID_DOCS, lambda doc: apply_edits(doc, [edit])
    )
    assert results[len(VALID_DOCS) :] == INVALID_DOCS
    for document, result in zip(VALID_DOCS, results):
        expected = exact(document)
        if not isinstance(expected, dict):
            assert result == document
            continue
        if action == "remove":
            expected.pop("a", None)
        elif action == "set" or ("a" in expected) == (action == "replace"):
            expected["a"] = "new 1.0"
        assert exact(result) == expected


def test_edits_apply_in_order_and_respect_conditions(spark):
    edits = [
        Edit("remove", "a"),
        Edit("replace", "a", 1),
        Edit("insert", "b", None),
        Edit("insert", "b", 2),
        Edit("set", "c", True, only_if=col("no") == 1),
    ]
    results = evaluate(spark, ['{"a": 0}', "{}"], lambda doc: apply_edits(doc, edits))
    assert list(map(json.loads, results)) == [{"b": None}, {"b": None, "c": True}]


def test_edits_support_unicode_noncharacters_in_keys_and_values(spark):
    nonchar_text = "\ufdd012\ufdd1\ufdd2"
    nested = to_variant_object(struct(lit(nonchar_text).alias("brief")))
    edits = [
        Edit("set", "a", nonchar_text[:4]),
        Edit("set", "b", nested),
        Edit("replace", nonchar_text, 2.0),
    ]
    document = json.dumps({nonchar_text: 1}, ensure_ascii=False)
    (result,) = evaluate(spark, [document], lambda doc: apply_edits(doc, edits))
    assert exact(result) == {
        "a": nonchar_text[:4],
        "b": {"brief": nonchar_text},
        nonchar_text: JsonNumber("2.0"),
    }

    def get_first_key(doc):
        return json_docs.key_text(map_keys(json_docs.members(doc))[0])

    assert evaluate(spark, [document], get_first_key) == [nonchar_text]


def test_rejects_unknown_edit_action(spark):
    with pytest.raises(ValueError, match="rename"):
        apply_edits(lit("{}"), [Edit("rename", "a")])
