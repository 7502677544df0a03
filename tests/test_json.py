"""Tests that parsing accepts only text holding exactly one JSON value. Payloads are synthetic, most deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.operators.payloads import explode_records
from keelwatch.operators.staging import create_literal_df
from tests.support import records, table

INJECTION_PAYLOADS = [
    '{"age":1},"x":2',
    '{"age":1}}] junk',
    '{"age":1},"v":{"age":99}',
    '{"age":1}]',
    '[{"age":1}],2',
]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return None


def test_parse_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    tokens = [*"{}[]\",:' \n\t\\01.-", "", ',"v":2', "}]", "null", "NaN", "/**/"]
    payloads = {*INJECTION_PAYLOADS, "", " "}
    for _ in range(20_000):
        text = rng.choice(
            ['{"a": 1.5, "b": [true, {"c": "d"}]}', '[{"a": 1}, 2]', '"a"', "12", "{}"]
        )
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([len(text), rng.randint(0, len(text))])
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.randint(0, 1) :]
        payloads.add(text)
    df = create_literal_df(spark, [(text,) for text in payloads], "text string")
    actual = records(df.withColumn("value", F.to_json(js.parse("text"))))
    assert {
        row["text"]: row["value"] and [json.loads(row["value"])] for row in actual
    } == {text: parse_strict_json(text) for text in payloads}


def test_flat_object_is_parsed_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        js,
        "_is_one_element",
        lambda document: F.raise_error("read again").cast("boolean"),
    )
    df = create_literal_df(
        spark, [('{"a": 1.5, "b": ["é"]}',), ("{}",), ('{"a": }',)], "text string"
    ).repartition(1)
    assert [row[0] for row in df.select(F.to_json(js.parse("text"))).collect()] == [
        '{"a":1.5,"b":["é"]}',
        "{}",
        None,
    ]


def test_flat_object_fast_path_matches_full_validation(spark, monkeypatch):
    original = '{"a": 1, "a": "é", "b": [2e999]}'
    tokens = [*'{}[]",: \n\\1', "", "}}", "}{", ',"v":2}', "NaN"]
    mutated = (
        original[:pos] + token + original[pos + num_deleted :]
        for pos in range(34)
        for token in tokens
        for num_deleted in (0, 1, 99)
    )
    payloads = [None, "", "1}", original, original, *INJECTION_PAYLOADS, *mutated]
    df = create_literal_df(
        spark, [(text,) for text in payloads], "text string"
    ).repartition(1)
    df = df.withColumn("once", F.to_json(js.parse("text")))
    monkeypatch.setattr(js, "_is_flat_object", lambda document: F.lit(False))
    results = records(df.withColumn("twice", F.to_json(js.parse("text"))))
    assert [row["once"] for row in results] == [row["twice"] for row in results]
    assert any(row["once"] for row in results)
