"""Producer checks, flattening and the 60-second bound on hand-built responses."""

from __future__ import annotations

import datetime
import json

from profileflow.operators import producer as prod

# A made-up profile in the shape the API returns; every value is invented for the test.
PROFILE = {
    "gender": "female",
    "name": {"title": "Ms", "first": " Ana ", "last": "Søren"},
    "location": {
        "street": {"number": 12, "name": "High St"},
        "city": "Lund",
        "state": "Skåne",
        "country": "Sweden",
        "postcode": "01234",
        "coordinates": {"latitude": "1", "longitude": "2"},
    },
    "email": "ana@example.invalid",
    "login": {"uuid": "x", "username": "ana12"},
    "dob": {"date": "1990-01-01T00:00:00.000Z", "age": 35},
    "registered": {"date": "2010-01-01T00:00:00.000Z", "age": 15},
    "phone": "555-0100",
    "picture": {"medium": "https://example.invalid/m.jpg"},
    "nat": "SE",
}


def _with(path, value=None, drop=False):
    doc = json.loads(json.dumps(PROFILE))
    node = doc
    for key in path[:-1]:
        node = node[key]
    if drop:
        del node[path[-1]]
    else:
        node[path[-1]] = value
    return doc


def envelope(*users, **extra):
    return json.dumps({"results": list(users), "info": {"seed": "s"}, **extra})


# Responses made up for the test, several deliberately broken: (request_id, body, error, expected reason).
CASES = [
    (1, envelope(PROFILE), None, None),
    (2, envelope(PROFILE, {"other": 1}, debug=True), None, None),
    (3, json.dumps({"results": [PROFILE]}, indent=2, ensure_ascii=True), None, None),
    (4, envelope(_with(["phone"], None)), None, None),
    (5, envelope(_with(["location", "state"], None)), None, None),
    (6, envelope(_with(["email"], drop=True)), None, "missing_field"),
    (7, envelope(_with(["name"], None)), None, "missing_field"),
    (8, envelope(_with(["location", "street"], "12 High St")), None, "missing_field"),
    (9, envelope(_with(["login", "username"], drop=True)), None, "missing_field"),
    (10, json.dumps({"results": []}), None, "no_results"),
    (11, json.dumps({"info": {}}), None, "no_results"),
    (12, json.dumps([PROFILE]), None, "no_results"),
    (13, json.dumps({"results": "x"}), None, "no_results"),
    (14, "<html><body>503</body></html>", None, "not_json"),
    (15, envelope(PROFILE)[:-5], None, "not_json"),
    (16, envelope(PROFILE) + " trailing", None, "not_json"),
    (17, None, "ReadTimeout: read timed out", "fetch_error"),
    (18, envelope(PROFILE), "ChunkedEncodingError", "fetch_error"),
    (19, json.dumps({"results": [7]}), None, "missing_field"),
    (20, json.dumps({"results": [None]}), None, "missing_field"),
    (21, None, None, "not_json"),
    (22, envelope(_with(["location", "postcode"], 98765)), None, None),
]


def responses(spark):
    return spark.createDataFrame(
        [(rid, "run", 200, body, err) for rid, body, err, _ in CASES],
        "request_id bigint, run_id string, http_status int, body string, error string",
    )


def test_reject_reasons(spark):
    checked = prod.check_responses(responses(spark))
    got = {r["request_id"]: r["reject_reason"] for r in checked.select("request_id", "reject_reason").collect()}
    assert got == {rid: reason for rid, _, _, reason in CASES}


def test_skip_and_quarantine_split_every_request(spark):
    checked = prod.check_responses(responses(spark))
    kept = {r[0] for r in prod.skip_bad_records(checked).select("request_id").collect()}
    rejected = {r[0]: r[4] for r in prod.quarantine_bad_records(checked).collect()}
    assert kept.isdisjoint(rejected)
    assert kept | set(rejected) == {c[0] for c in CASES}


def test_flatten_fields(spark):
    flat = prod.flatten_user(prod.skip_bad_records(prod.check_responses(responses(spark))))
    rows = {r["request_id"]: r.asDict() for r in flat.collect()}
    first = rows[1]
    assert first["first_name"] == " Ana " and first["last_name"] == "Søren"
    assert first["address"] == "12  High St Lund,  Skåne, Sweden"
    assert first["postcode"] == "01234" and first["username"] == "ana12"
    assert rows[3] == {**first, "request_id": 3}
    assert rows[4]["phone"] is None
    assert rows[5]["address"] == "12  High St Lund,  None, Sweden"
    assert rows[22]["postcode"] == "98765"
    assert rows[2] == {**first, "request_id": 2}


def test_unwrap_keeps_first_element_only(spark):
    out = {r["request_id"]: r for r in prod.unwrap_envelope(responses(spark)).collect()}
    assert json.loads(out[2]["user"]) == PROFILE and out[2]["n_results"] == 2
    assert json.loads(out[20]["user"]) is None
    assert 10 not in out and 14 not in out and 17 not in out and 18 not in out


def test_bounded_ingest_deadline_is_inclusive(spark):
    start = datetime.datetime(2024, 1, 1, 0, 0, 0)
    sec = datetime.timedelta(seconds=1)
    runs = spark.createDataFrame(
        [("r1", start), ("r2", None)], "run_id string, started_at timestamp"
    )
    reqs = spark.createDataFrame(
        [
            (1, "r1", start),
            (2, "r1", start + 60 * sec),
            (3, "r1", start + 60 * sec + datetime.timedelta(microseconds=1)),
            (4, "r2", start),
            (5, "missing", start),
            (6, "r1", start - sec),
        ],
        "request_id bigint, run_id string, requested_at timestamp",
    )
    kept = {r[0] for r in prod.bounded_ingest(reqs, runs).select("request_id").collect()}
    assert kept == {1, 2, 6}


def test_distinct_requests_drops_copies(spark):
    df = responses(spark)
    assert prod.distinct_requests(df.union(df)).count() == len(CASES)


def test_checks_stay_on_the_jvm(spark):
    plan = prod.check_responses(responses(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_check_counts_are_observed(spark):
    from pyspark.sql import Observation

    counts = Observation("checks")
    checked = prod.check_responses(responses(spark), observation=counts)
    checked.write.format("noop").mode("overwrite").save()
    got = counts.get
    expected = [reason for _, _, _, reason in CASES]
    assert got["responses"] == len(CASES) and got["kept"] == expected.count(None)
    assert all(got[r] == expected.count(r) for r in ("fetch_error", "not_json", "no_results", "missing_field"))
