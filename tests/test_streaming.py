"""Streams into the keyed table and the topic: restarts, replays and batch/stream agreement."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from profileflow import jobs, schemas
from profileflow.operators.consumer import messages_to_rows
from profileflow.streaming import state


def topic_rows(spark, start, n):
    # Messages made up for the test.
    rows = [
        (None, json.dumps({"email": f"u{i}", "dob": f"d{i}"}).encode(), "users_created", i % 2, i // 2, None, 0)
        for i in range(start, start + n)
    ]
    return spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)


class Boom(RuntimeError):
    pass


def _responses(spark, ids, start):
    # Landed responses with made-up bodies, one profile each.
    def body(i):
        profile = {
            "gender": "x",
            "name": {"first": f"F{i}", "last": "L"},
            "location": {"street": {"number": i, "name": "S"}, "city": "C", "state": None, "country": "K", "postcode": i},
            "email": f"e{i}",
            "login": {"username": f"u{i}"},
            "dob": {"date": "d"},
            "registered": {"date": "r"},
            "phone": None,
            "picture": {"medium": "m"},
        }
        return json.dumps({"results": [profile]})

    rows = [(i, "run", start + datetime.timedelta(seconds=i), None, None, 200, body(i), None, 1) for i in ids]
    return spark.createDataFrame(rows, schemas.RESPONSE_SCHEMA)


def test_live_runs_reach_the_table(spark, sf001):
    """Each stored user with its request, and the message it came from."""
    found = jobs.ingest_live_runs(spark, sf001)
    published = jobs.produce_users(spark, sf001)
    fields = ["request_id", *schemas.MESSAGE_FIELDS]
    assert sorted(map(repr, found.select(fields).collect())) == sorted(map(repr, published.select(fields).collect()))
    runs = jobs.load(spark, sf001, "api_responses").select("request_id", "run_id").distinct()
    assert found.join(runs, ["request_id", "run_id"]).count() == found.count()
