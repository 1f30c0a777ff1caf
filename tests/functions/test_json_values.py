"""Tests for strict JSON parsing, with Python's parser as the reference. The malformed inputs are synthetic."""

import json
import random

from sillon.functions.json_values import (
    is_json_object,
    json_type,
    with_json_members,
    with_parsed_message,
)
from sillon.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TEXT_LIST, schema_of
from tests.builders import frame
from tests.comparison import records, collect_tuples

SCHEMA = schema_of(x=DOUBLE, n=LONG, ok=BOOLEAN, name=TEXT, tags=TEXT_LIST)
EMPTY = dict.fromkeys(SCHEMA.names)

INVALID_JSON_OBJECTS = [
    *(None, "", " ", "null", "7", '"text"', "[]", '[{"x": 1}]', "<error/>"),
    *(
        '{"x": 1',
        '{"x": 1,}',
        "{'x': 1}",
        '{"x": NaN}',
        '{"x": 01}',
        '{"name": "\\u12"}',
        '{"other": "\t"}',
    ),
    *(
        '{"x": 1} x',
        '{"x": 1}{"x": 2}',
        '{"x": 1},{"x": 2}',
        '{"x": 1}]',
        '{"x": 1}]}',
        '{},{"_seal":"1"}]}',
    ),
]


def make_text_df(spark, values):
    return frame(spark, "text string", [(value,) for value in values])


def reference_parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_parse_message(fields):
    type_checks = {
        "x": lambda v: type(v) in (int, float),
        "n": lambda v: type(v) is int,
        "ok": lambda v: type(v) is bool,
        "name": lambda v: type(v) is str,
        "tags": lambda v: type(v) is list
        and all(item is None or type(item) is str for item in v),
    }
    message = {
        name: fields.get(name) if is_valid(fields.get(name)) else None
        for name, is_valid in type_checks.items()
    }
    return message, any(
        fields.get(name) is not None and message[name] is None for name in type_checks
    )


def test_rejects_input_that_is_not_a_single_json_object(spark):
    parsed_df = with_json_members(
        with_parsed_message(make_text_df(spark, INVALID_JSON_OBJECTS), "text", SCHEMA),
        "text",
    )
    result_df = parsed_df.select(
        is_json_object("text"),
        "message",
        "mistyped",
        parsed_df.members.isNull().alias("none"),
    )
    assert collect_tuples(result_df) == [(False, None, False, True)] * len(
        INVALID_JSON_OBJECTS
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped = [
        '"x": "41,5"',
        '"x": "41.5"',
        '"x": "NaN"',
        '"x": ""',
        '"x": true',
        '"x": [1]',
        '"x": {"n": 9}',
    ]
    mistyped += [
        '"ok": "true"',
        '"ok": 1',
        '"name": 5',
        '"name": ["a"]',
        '"tags": "a"',
        '"tags": ["a", 1]',
    ]
    parsed_df = with_parsed_message(
        make_text_df(spark, [f'{{{field}, "n": 3}}' for field in mistyped]),
        "text",
        SCHEMA,
    )
    assert collect_tuples(parsed_df.select("message", "mistyped")) == [
        (EMPTY | {"n": 3}, True)
    ] * len(mistyped)


def test_null_missing_and_unknown_fields_are_not_mistyped(spark):
    payloads = [
        "{}",
        ' \n{"x": null, "name": null, "tags": null}\t',
        '{"X": "a", "device": {"x": "b"}}',
    ]
    parsed_df = with_parsed_message(make_text_df(spark, payloads), "text", SCHEMA)
    assert (
        collect_tuples(parsed_df.select("message", "mistyped")) == [(EMPTY, False)] * 3
    )


def test_type_checks_apply_to_nested_objects(spark):
    payloads = [
        '{"inner": {"name": 1, "n": 2}}',
        '{"inner": {"n": 1.5, "name": "é"}}',
        '{"inner": 4}',
    ]
    parsed_df = with_parsed_message(
        make_text_df(spark, payloads),
        "text",
        schema_of(inner=schema_of(name=TEXT, n=LONG)),
    )
    assert collect_tuples(parsed_df.select("message.inner")) == [
        ({"name": None, "n": 2},),
        ({"name": "é", "n": None},),
        (None,),
    ]


def test_fuzzed_messages_match_python_json_parser(spark):
    rng = random.Random(1)
    valid_json = '{"x": 41.5, "n": 12, "ok": true, "name": "a\\"b", "tags": ["u", "v"], "more": {"k": [1, "z"]}}'
    fuzzed = []
    for _ in range(4000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 1a'])
                + text[pos + rng.choice([0, 1, 1, 5]) :]
            )
        fuzzed.append(text)
    parsed_df = with_parsed_message(
        make_text_df(spark, fuzzed), "text", SCHEMA
    ).withColumn("valid", is_json_object("text"))
    for row in records(parsed_df):
        fields = reference_parse_object(row["text"])
        assert row["valid"] == (fields is not None), row
        assert (row["message"], row["mistyped"]) == (
            (None, False) if fields is None else reference_parse_message(fields)
        ), row


def test_field_types_use_last_value_of_duplicate_key(spark):
    payload = '{"a": 1, "\\u0061": "1", "b": 1.5, "c": 1e3, "d": null, "e": [], "f": {}, "g": false, "h": 2}'
    fields_df = with_json_members(make_text_df(spark, [payload]), "text").selectExpr(
        "explode(members)"
    )
    expected_types = [
        "string",
        "number",
        "number",
        "null",
        "array",
        "object",
        "boolean",
        "number",
    ]
    assert dict(collect_tuples(fields_df.select("key", json_type("value")))) == dict(
        zip("abcdefgh", expected_types)
    )
