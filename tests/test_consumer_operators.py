"""The consumer's permissive parse, id assignment and by-name conform step."""

from __future__ import annotations

import re
import uuid

from profileflow import schemas
from profileflow.operators import consumer as cons

# Message values made up for the test, many deliberately malformed, with the
# parse result the consumer stores for each: field -> text.
PARSE_CASES = [
    ('{"postcode":123}', {"postcode": "123"}),
    ('{"postcode":1.50}', {"postcode": "1.5"}),
    ('{"gender":true,"extra":1}', {"gender": "true"}),
    ('{"address":{"q": 1}}', {"address": '{"q":1}'}),
    ('{"email":"x","email":"y"}', {"email": "y"}),
    ("{'email':'x'}", {"email": "x"}),
    ('{"email":"x"} tail', {"email": "x"}),
    ('{"id":"abc"}', {"id": "abc"}),
    ('{"EMAIL":"x"}', {}),
    ('{"email":"x","phone":', {}),
    ('{"email":"x","postcode":01234}', {}),
    ('[{"email":"x"}]', {}),
    ("{}", {}),
    ("null", {}),
    ("junk", {}),
    ("", {}),
    (None, {}),
    ('{"first_name":"\\u660e","phone":null}', {"first_name": "明"}),
]

UUID_RE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def messages(spark, values):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "users_created", i % 3, i // 3, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)


def test_parse_is_permissive_and_never_rejects(spark):
    df = messages(spark, [v for v, _ in PARSE_CASES])
    keep = ("offset", "partition")
    parsed = cons.expand_record(cons.parse_json(cons.decode_value(df, keep), keep=keep), keep)
    got = {(r["partition"], r["offset"]): r.asDict() for r in parsed.collect()}
    assert len(got) == len(PARSE_CASES)
    for i, (_, expected) in enumerate(PARSE_CASES):
        row = got[(i % 3, i // 3)]
        fields = {k: v for k, v in row.items() if k not in ("offset", "partition") and v is not None}
        assert fields == expected, PARSE_CASES[i][0]


def test_invalid_utf8_still_gives_a_row(spark):
    # Bytes that are deliberately not valid UTF-8.
    rows = [(None, b'{"email":"\xff\xfe"}', "users_created", 0, 0, None, 0)]
    df = spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)
    assert cons.messages_to_rows(df).count() == 1


def test_stable_ids_ignore_value_and_follow_position(spark):
    df = messages(spark, ['{"id":"abc","email":"a"}', '{"email":"a"}'])
    rows = cons.messages_to_rows(df).collect()
    assert rows[0]["id"] != "abc"
    assert {r["id"] for r in rows} == {
        str(uuid.uuid5(uuid.NAMESPACE_URL, f"users_created:{i % 3}:{i // 3}")) for i in range(2)
    }
    assert rows[0]["email"] == rows[1]["email"] == "a"


def test_random_ids_are_v4_and_distinct(spark):
    df = messages(spark, ['{"email":"a"}'] * 50)
    ids = [r["id"] for r in cons.messages_to_rows(df.union(df), id_mode="random").collect()]
    assert len(ids) == len(set(ids)) == 100
    assert all(UUID_RE.match(i) for i in ids)


def test_rows_come_out_in_table_order(spark):
    df = messages(spark, ['{"dob":"D","email":"E"}'])
    out = cons.messages_to_rows(df)
    assert tuple(out.columns) == schemas.TABLE_COLUMNS
    row = out.first()
    assert row["dob"] == "D" and row["email"] == "E"


def test_conform_matches_by_name_and_fills_gaps(spark):
    df = spark.createDataFrame([("e", "d", "k", 3)], "email string, dob string, id string, version long")
    row = cons.conform_to_table(df).first()
    assert tuple(row.asDict()) == schemas.TABLE_COLUMNS
    assert (row["id"], row["dob"], row["email"], row["phone"]) == ("k", "d", "e", None)


def test_distinct_messages_keeps_one_copy(spark):
    df = messages(spark, ['{"email":"a"}', '{"email":"b"}'])
    assert cons.distinct_messages(df.union(df)).count() == 2


def test_decode_keeps_text_exactly(spark):
    df = messages(spark, ["  padded  ", "", None])
    assert sorted((r[0] for r in cons.decode_value(df).collect()), key=repr) == sorted(["  padded  ", "", None], key=repr)
    assert cons.decode_value(df).columns == ["value"]


def test_transforms_stay_on_the_jvm(spark):
    df = messages(spark, ['{"email":"a"}'])
    plan = cons.messages_to_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
