"""Column functions: stable ids, address text and the JSON codec."""

from __future__ import annotations

import json
import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.functions import encode_record, format_address, parse_record, strict_document

UUID_RE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_format_address_spacing_and_none(spark):
    df = spark.createDataFrame(
        [("12", "Main St", "Springfield", "Ohio", "Freedonia"), (None, " Lane ", None, None, "X")],
        "n string, s string, c string, st string, co string",
    )
    out = [r[0] for r in df.select(format_address(*[F.col(c) for c in df.columns])).collect()]
    assert out == ["12  Main St Springfield,  Ohio, Freedonia", "None   Lane  None,  None, X"]


def test_strict_document_accepts_exactly_one_value(spark):
    cases = {
        '{"a": 1}': True,
        '  {"a": [1, 2]}\n': True,
        '{"a":1} tail': False,
        '{"a":1}{"b":2}': False,
        '{"a":1}, {"b":2}': False,
        '{"a":1}] , [2': False,
        '{"a":': False,
        "<html></html>": False,
        "": False,
        "[1]": True,
        '"text"': True,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "body string")
    got = {r["body"]: r["ok"] for r in df.select("body", strict_document(F.col("body")).isNotNull().alias("ok")).collect()}
    assert got.pop(None) is False
    assert got == cases


def test_encode_writes_every_key_in_order_with_nulls(spark):
    df = spark.createDataFrame([("a", None)], "first_name string, last_name string")
    value = df.select(encode_record([F.col("first_name"), F.col("last_name")]).alias("v")).first()["v"]
    assert list(json.loads(bytes(value).decode("utf-8")).items()) == [("first_name", "a"), ("last_name", None)]


text = st.one_of(st.none(), st.text(max_size=40))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[text] * len(schemas.MESSAGE_FIELDS)), min_size=1, max_size=8))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, schemas.string_schema(schemas.MESSAGE_FIELDS))
    value = encode_record([F.col(c) for c in schemas.MESSAGE_FIELDS]).cast("string")
    back = df.select(parse_record(value, schemas.PARSED_SCHEMA).alias("d")).select(
        *[F.col("d")[c] for c in schemas.MESSAGE_FIELDS]
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
