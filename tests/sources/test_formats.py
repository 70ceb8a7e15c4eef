"""All malformed JSON and CSV in this module is synthetic test data."""

import json
import random
from skyledger.sources.csv_text import classify_csv_lines
from skyledger.sources.json_text import classify_json_lines, parse_objects
from tests.builders import lines, collect_rows

VALID_JSON_LINES = [
    "{}",
    ' {"a": [1, {"b": null}]} ',
    '{"a":1,"a":2}',
    '{"a":1}\r',
    '{"fault":1}',
]
INVALID_JSON_LINES = [
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1} trailing',
    '{"a":1}]}',
    '{"a":1}],"other":[{"a":2}',
    '{"a":1}],"pair":[{"a":2}',
    '{"a":1}],"sealed":[{"a":2}',
    '{"a":1}],"sealed":[{},{"a":2}',
    '{"a":1}}',
    '{"a":1},"b":{"a":2}',
    '{"a":1},"b":null}} rest',
    '{"a":1}},"members":{"b":{"a":2}',
    '{"a":1,}',
    '{"a":',
    '{"a":"cut',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"\\q"}',
    "{'a':1}",
    "{a:1}",
    '[{"a":1}]',
    "[]",
    "null",
    '"{}"',
    '""',
    "42",
    "\t",
]


def test_loads_only_lines_with_exactly_one_json_object(spark):
    expected = (
        dict.fromkeys(VALID_JSON_LINES, "loaded")
        | dict.fromkeys(INVALID_JSON_LINES, "rejected")
        | dict.fromkeys(["", "   "], "skipped")
    )
    result_df = classify_json_lines(lines(spark, expected))
    assert dict(collect_rows(result_df, "line_text", "outcome")) == expected


def is_one_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_validation_matches_python_parser_on_fuzzed_lines(spark):
    rng = random.Random(10)
    valid_json = (
        '{"list":[{"a":-1.5e3,"x":[true,{}]},null],"b":"q\\"\\u00e9","c":{"d":0.25}}'
    )
    fuzzed_lines = set()
    for _ in range(20_000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            token = rng.choice([*'{}[]",:\\0.e- \t', "", "", "null", "{}", '"b":'])
            text = text[:offset] + token + text[offset + rng.choice([0, 0, 1, 2, 9]) :]
        fuzzed_lines.add(text)

    schema = "list array<struct<a string>>, b string"
    result_df = parse_objects(lines(spark, fuzzed_lines).repartition(8), schema)
    loaded_lines = {
        text
        for (text,) in collect_rows(
            result_df.filter("document IS NOT NULL"), "line_text"
        )
    }
    assert loaded_lines == set(filter(is_one_object, fuzzed_lines))
    assert len(loaded_lines) > 500


def test_values_parse_as_lossless_strings_and_keys_are_case_sensitive(spark):
    cases = {
        '{"a": " x "}': " x ",
        '{"a": 12345678901234567890123}': "12345678901234567890123",
        '{"a": 2.4999999999999999999}': "2.4999999999999999999",
        '{"a": 9007199254740993.5}': "9007199254740993.5",
        '{"a": true}': "true",
        '{"a": {"b": [1]}}': '{"b":[1]}',
        '{"a": null}': None,
        '{"A": 1}': None,
    }
    result_df = parse_objects(lines(spark, cases), "a string")
    assert dict(collect_rows(result_df, "line_text", "document.a")) == cases


def test_schema_mismatch_nulls_only_affected_value(spark):
    documents = [
        {"list": [{"a": 1}, 7, None, '{"a": 2}', [{"a": 3}], {"a": 4}], "b": "after"},
        {"list": "none", "b": "after"},
        {"list": {"a": 1}, "b": "after"},
    ]
    result_df = parse_objects(
        lines(spark, documents), "list array<struct<a string>>, b string"
    )
    assert collect_rows(result_df, "document.list.a", "document.b") == [
        (["1", None, None, None, None, "4"], "after"),
        (None, "after"),
        (None, "after"),
    ]


def test_csv_fields_are_trimmed_padded_and_cast_by_position(spark):
    csv_lines = ["HEAD,ER", "00401 , 00401  ,20210317, extra", "  ", "x", "\ty, -2.5"]
    csv_lines += ['"a,b",1', "z,1e3"]
    result_df = classify_csv_lines(
        lines(spark, csv_lines), "code string, size bigint, day date"
    )
    assert collect_rows(result_df, "outcome", "code", "size", "line_text")[1:] == [
        ("loaded", "00401", 401, None),
        ("skipped", None, None, None),
        ("loaded", "x", None, None),
        ("loaded", "\ty", -3, None),
        ("rejected", '"a', None, '"a,b",1'),
        ("rejected", "z", None, "z,1e3"),
    ]
    assert result_df.first().outcome == "skipped"
