"""Reports over topic messages and producer runs, on hand-built rows."""

from __future__ import annotations

import datetime
import json

from profileflow import schemas
from profileflow.plans import reports


# Messages and responses below are made up for the tests.
def msg(p, o, value, topic="users_created"):
    return (None, None if value is None else value.encode(), topic, p, o, None, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)


def test_partition_offsets_count_gaps_and_copies(spark):
    rows = [msg(0, 3, "a"), msg(0, 3, "a"), msg(0, 5, "b"), msg(0, 9, "c"), msg(1, 0, "d")]
    got = {r["partition"]: tuple(r)[1:] for r in reports.topic_partition_offsets(frame(spark, rows)).collect()}
    assert got == {0: (3, 9, 3, 4), 1: (0, 0, 1, 0)}


def test_replayed_rows_count_copies_per_position(spark):
    rows = [msg(0, 1, "a")] * 3 + [msg(0, 2, "a"), msg(1, 1, "a")]
    got = [tuple(r) for r in reports.replayed_topic_rows(frame(spark, rows)).collect()]
    assert got == [("users_created", 0, 1, 3)]


def test_repeated_payloads_by_exact_bytes(spark):
    rows = [msg(0, 1, "x"), msg(0, 1, "x"), msg(1, 4, "x"), msg(0, 2, "x "), msg(2, 2, ""), msg(3, 3, ""), msg(0, 8, None), msg(1, 8, None)]
    got = {bytes(r["value"]): (r["messages"], r["partitions"]) for r in reports.repeated_payloads(frame(spark, rows)).collect()}
    assert got == {b"x": (2, 2), b"": (2, 2)}


def test_unparsed_messages_are_all_null_rows(spark):
    rows = [msg(0, 1, '{"email":"a"}'), msg(0, 2, '{"id":"only-id"}'), msg(0, 3, "junk"), msg(0, 4, None), msg(0, 5, "")]
    got = sorted(r["offset"] for r in reports.unparsed_messages(frame(spark, rows)).collect())
    assert got == [2, 3, 4, 5]


def test_approx_distinct_users_within_five_percent(spark):
    rows = [msg(i % 6, i, json.dumps({"username": f"user{i % 3000}"})) for i in range(9000)] + [msg(0, 99999, "junk")]
    users = reports.approx_distinct_users(frame(spark, rows)).first()["users"]
    assert abs(users - 3000) <= 150


def test_run_report_accounts_for_every_request(spark):
    start = datetime.datetime(2024, 1, 1)
    runs = spark.createDataFrame(
        [("r1", start), ("r2", None), ("idle", start)], "run_id string, started_at timestamp"
    )
    good = json.dumps({"results": [{}]})
    rows = [
        (1, "r1", start, None, None, 200, None, "ConnectionError", None),
        (2, "r1", start, None, None, 200, "nope", None, 1),
        (3, "r1", start + datetime.timedelta(seconds=61), None, None, 200, good, None, 1),
        (4, "r1", start, None, None, 200, good, None, 1),
        (4, "r1", start, None, None, 200, good, None, 1),
        (5, "r2", start, None, None, 200, "[]", None, 1),
        (6, "gone", start, None, None, 200, good, None, 1),
    ]
    responses = spark.createDataFrame(rows, schemas.RESPONSE_SCHEMA)
    got = {r["run_id"]: r.asDict() for r in reports.producer_run_report(responses, runs).collect()}
    assert set(got) == {"r1", "r2", "idle"}
    assert got["r1"] == dict(run_id="r1", requests=4, late=1, kept=0, fetch_error=1, not_json=1, no_results=0, missing_field=1)
    assert got["r2"]["requests"] == 1 and got["r2"]["no_results"] == 1
    assert all(v == 0 for k, v in got["idle"].items() if k != "run_id")
