"""Tests for strict JSON parsing and editing. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, lit, to_json

from tenderlake import schemas
from tenderlake.functions import json_text
from tenderlake.functions import json_values as J
from tenderlake.operators.payloads import decode_json
from tests import brute_force
from tests.support import collect_rows

JSON_KEYS = st.sampled_from(["a", "b", "A", "", "a b", 'q"', "é"])
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**62), 2**62)
    | st.floats(-1e9, 1e9)
    | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_KEYS, inner, max_size=3),
    max_leaves=8,
)
LONG_DIGIT_STRING = "1234567890123456789012345678901234567890123"


def nest_in_arrays(depth, inner):
    return "[" * depth + inner + "]" * depth


def evaluate_json_expression(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row[0] for row in J.with_json(df, "text", "value").select(expression).collect()
    ]


def test_parsing_requires_exactly_one_valid_json_value(spark):
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "[1],[2]",
        "1 2",
        "1,2",
        "[1",
        '"a',
        "[1,]",
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '"line\nbreak"',
        "﻿{}",
        "{a:1}",
        "/**/1",
    ]
    valid = ["{}", " [ ]\n", "null", "0", '""', '{"a":[1,{"b":null}]}']
    assert evaluate_json_expression(spark, invalid + valid, isnotnull("value")) == [
        False
    ] * len(invalid) + [True] * len(valid)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (schemas.STRING, [None, None, None, None, None, "18", None, None, None, None]),
        (
            schemas.DOUBLE,
            [18.0, 18.0, 18.0, 18.5, 2.0**31, None, None, None, None, None],
        ),
        (schemas.INT, [18, 18, 18, None, None, None, None, None, None, None]),
        (schemas.LONG, [18, 18, 18, None, 2**31, None, None, None, None, None]),
        (schemas.BOOLEAN, [None, None, None, None, None, None, True, None, None, None]),
    ],
    ids=str,
)
def test_values_are_not_coerced_across_json_types(spark, kind, expected):
    values = [
        "18",
        "18.0",
        "1.8e1",
        "18.5",
        "2147483648",
        '"18"',
        "true",
        "null",
        "[18]",
        "{}",
    ]
    texts = [f'{{"a":{{"b":{value}}}}}' for value in values]
    assert (
        evaluate_json_expression(spark, texts, J.get_nested_field("value", "a.b", kind))
        == expected
    )


def test_missing_null_or_non_object_parent_returns_null(spark):
    texts = [
        "{}",
        '{"a":null}',
        '{"a":3}',
        '{"a":[{"b":"x"}]}',
        '{"A":{"b":"x"}}',
        '{"a.b":"x"}',
    ]
    assert (
        evaluate_json_expression(
            spark, texts, J.get_nested_field("value", "a.b", schemas.STRING)
        )
        == [None] * 6
    )


def test_get_path_supports_quotes_in_member_names(spark):
    text = json.dumps({"a\"'": {"": [{"]": "found"}]}})
    assert evaluate_json_expression(
        spark, [text], J.as_text(J.get_path("value", "a\"'", "", 0, "]"))
    ) == ["found"]


def test_json_types(spark):
    texts = ["{}", "[]", '"1"', "1", "1.5", "1e30", "false", "null"]
    expected = [
        "object",
        "array",
        "string",
        "number",
        "number",
        "number",
        "boolean",
        "null",
    ]
    assert evaluate_json_expression(spark, texts, J.json_type("value")) == expected


def test_unknown_members_preserve_nesting(spark):
    record = {
        "objetoCompra": 1,
        "x": None,
        "orgaoEntidade": {"cnpj": "1"},
        "unidadeOrgao": {"n": [1]},
    }
    unknown_members = json_text.extract_unknown_members(col("text"), schemas.NOTICE)
    [unknown_members] = evaluate_json_expression(
        spark, [json.dumps(record)], unknown_members
    )
    assert json.loads(unknown_members) == {"x": None, "unidadeOrgao": {"n": [1]}}


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            JSON_VALUES, st.lists(JSON_KEYS, min_size=1, max_size=4), JSON_VALUES
        ),
        min_size=30,
        max_size=30,
    )
)
def test_set_member_matches_reference_implementation(spark, cases):
    rows = [
        (json.dumps(original), path, json.dumps(value))
        for original, path, value in cases
    ]
    df = spark.createDataFrame(rows, "old string, steps array<string>, new string")
    edited = json_text.set_member(col("old"), col("steps"), col("new"))
    for (original, path, value), [text] in zip(cases, df.select(edited).collect()):
        expected = {"extra_json": json.dumps(original)}
        brute_force.set_untyped(expected, ".".join(path), value)
        assert json.loads(text) == json.loads(expected["extra_json"])


def test_set_member_preserves_sibling_literals_and_nesting(spark):
    nested_json = "[" * 50 + "]" * 50
    texts = [
        ' { "n" : 1e400, "\\u0061":{"b":1,"c":0.10,"b":2} } ',
        f'{{"deep":{nested_json},"a":null}}',
    ]
    edited = json_text.set_member(col("old"), lit(["a", "b"]), lit("[ ]"))
    df = spark.createDataFrame([(text,) for text in texts], "old string")
    assert [text for text, in df.select(edited).collect()] == [
        '{"n":1e400,"a":{"c":0.10,"b":[ ]}}',
        f'{{"deep":{nested_json},"a":{{"b":[ ]}}}}',
    ]


def test_unknown_members_preserve_raw_text_at_any_depth(spark):
    members = f'"n" : {LONG_DIGIT_STRING},"deep":{nest_in_arrays(60, "1e400")}'
    texts = [
        f'{{ "objeto\\u0043ompra": "x", {members} ,"orgaoEntidade":{{"cnpj":1,{members}}}}}',
        '{"objetoCompraX":"\\"objetoCompra\\":1","unidadeOrgao":"text"}',
        "{ }",
    ]
    assert evaluate_json_expression(
        spark, texts, json_text.extract_unknown_members(col("text"), schemas.NOTICE)
    ) == [
        f'{{{members},"orgaoEntidade":{{{members}}}}}',
        '{"objetoCompraX":"\\"objetoCompra\\":1"}',
        "{}",
    ]


@pytest.mark.parametrize("depth", [31, 32, 33, 40, 1500])
def test_set_member_preserves_deeply_nested_siblings(spark, depth):
    siblings = (
        f'"n":{LONG_DIGIT_STRING},"deep":{nest_in_arrays(depth, LONG_DIGIT_STRING)}'
    )
    df = spark.createDataFrame([(f'{{{siblings},"a":{{{siblings}}}}}',)], "old string")
    edited = json_text.set_member(col("old"), lit(["a", "b"]), lit("1"))
    assert df.select(edited).first()[0] == f'{{{siblings},"a":{{{siblings},"b":1}}}}'


def test_json_exceeding_parser_limits_is_parsed_iff_valid(spark):
    digits, long_name = "7" * 1001, "n" * 50_001
    valid = [
        digits,
        f"-0.{digits}e-{digits}",
        f'{{"{long_name}\\u00e9":1}}',
        f'"{digits}"',
        nest_in_arrays(1001, "1"),
        nest_in_arrays(3000, '{"s":"]}\\""}, ' + nest_in_arrays(40, "[]")),
    ]
    invalid = [
        f"0{digits}",
        f"{digits}x",
        f'{{"{long_name}\\x":1}}',
        f'{{"{long_name}\t":1}}',
        nest_in_arrays(1001, "tru"),
        nest_in_arrays(1001, "1 2"),
        nest_in_arrays(1001, "1,"),
        nest_in_arrays(1001, '"open'),
        nest_in_arrays(700, nest_in_arrays(700, "1") + nest_in_arrays(700, "1")),
        nest_in_arrays(700, "{" + nest_in_arrays(700, "1") + "}"),
        nest_in_arrays(700, nest_in_arrays(700, "1")[:-1] + "}"),
        nest_in_arrays(1001, "1")[:-1],
        nest_in_arrays(1001, "1") + "]",
    ]
    texts = [f'{{"x":{value},"a":"{digits}"}}' for value in valid + invalid]
    texts += [texts[0] + " 1", texts[4] + ",1"]
    actual = evaluate_json_expression(
        spark, texts, J.get_nested_field("value", "a", schemas.STRING)
    )
    assert actual == [digits] * len(valid) + [None] * (len(invalid) + 2)
    valid_flags = evaluate_json_expression(
        spark, valid + invalid[:-2] + ["{'a':1}"], json_text.is_valid(col("text"))
    )
    assert valid_flags == [True] * len(valid) + [False] * (len(invalid) - 1)


def test_decode_json_preserves_corrupt_text_and_nulls_only_mistyped_values(spark):
    schema = schemas.build_struct({"n": schemas.INT, "tags": schemas.STRING_ARRAY})
    df = spark.createDataFrame(
        [('{"n":"1","tags":["a",2]}',), ('{"n":1',), (None,)], "text string"
    )
    assert collect_rows(decode_json(df, "text", schema).drop("text")) == [
        {"corrupt_text": None, "n": None, "tags": ["a", None]},
        {"corrupt_text": '{"n":1', "n": None, "tags": None},
        {"corrupt_text": None, "n": None, "tags": None},
    ]


def test_extract_member_elements_returns_null_unless_single_pass_succeeds(spark):
    expected_by_input = {
        '{"data":[{"a":"]\\"}"}, 7 ,"",[]]}': ['{"a":"]\\"}"}', "7", '""', "[]"],
        ' { "x" : {"data":[1]} , "d\\u0061ta" : [ 2 ] , "y" : [3,4] }\n': ["2"],
        '{"data":[1,2],"data":[3]}': None,
        '{"data":null,"data":[3]}': None,
        f'{{"data":[1,{nest_in_arrays(40, "2")},3]}}': None,
        f'{{"data":[1],"x":{nest_in_arrays(40, "2")}}}': None,
        '{"data":{"a":1,"b":2}}': None,
        '{"x":[1,2]}': None,
    }
    elements = json_text.extract_member_elements(col("text"), "data")
    assert evaluate_json_expression(spark, list(expected_by_input), elements) == list(
        expected_by_input.values()
    )


def test_unknown_members_use_last_occurrence_of_duplicate_or_escaped_parent_key(spark):
    nested_json = nest_in_arrays(40, "1")
    expected_by_input = {
        '{"unidadeOrgao":{"a":1},"x":"}","unidade\\u004frgao" : {"b":2}}': (
            '{"x":"}","unidadeOrgao":{"b":2}}'
        ),
        '{"unidadeOrgao":{"a":1},"unidadeOrgao":null,"objetoCompra":"x"}': "{}",
        '{"unidadeOrgao\\"":{"ufSigla":1},"":0}': '{"unidadeOrgao\\"":{"ufSigla":1},"":0}',
        f'{{"a":1,"objetoCompra":{nested_json},"b":2}}': '{"a":1,"b":2}',
    }
    unknown_members = json_text.extract_unknown_members(col("text"), schemas.NOTICE)
    assert evaluate_json_expression(
        spark, list(expected_by_input), unknown_members
    ) == list(expected_by_input.values())


def test_valid_json_parses_identically_with_and_without_validation(spark):
    texts = [
        '{"a":1,"a":2}',
        " [1.50] ",
        f'{{"n":{"7" * 1001}}}',
        nest_in_arrays(1001, "1"),
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = J.with_valid_json(J.with_json(df, "text", "checked"), "text", "trusted")
    rows = parsed_df.select(to_json("checked"), to_json("trusted")).collect()
    assert [trusted for _, trusted in rows] == [checked for checked, _ in rows]
    assert [trusted is None for _, trusted in rows] == [False] * 4 + [True]
