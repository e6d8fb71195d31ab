"""The producer checks and flattening against a plain-Python statement of the same rules.

Profiles are made up for the test and mutated at random: keys dropped, leaves
set to JSON null, parents replaced by other types, extra or missing results,
bodies truncated or followed by text.
"""

from __future__ import annotations

import copy
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from profileflow import schemas
from profileflow.operators import producer as prod

BASE = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Żaneta", "last": " Ng "},
    "location": {
        "street": {"number": 7, "name": "Made-up Lane"},
        "city": "Testville",
        "state": "Nowhere",
        "country": "Exampleland",
        "postcode": "00420",
    },
    "email": "z@example.invalid",
    "login": {"username": "zng"},
    "dob": {"date": "1999-09-09T00:00:00.000Z"},
    "registered": {"date": "2019-09-09T00:00:00.000Z"},
    "phone": "(000)-000-0000",
    "picture": {"medium": "https://example.invalid/z.jpg"},
}

PATHS = [p[2:].split(".") for p in schemas.REQUIRED_PATHS]


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def brute_reason(body):
    """The first failing rule for a body, or None when the profile is kept."""
    if body is None:
        return "not_json"
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list) or not doc["results"]:
        return "no_results"
    node_root = doc["results"][0]
    for path in PATHS:
        node = node_root
        for key in path:
            if not isinstance(node, dict) or key not in node:
                return "missing_field"
            node = node[key]
    return None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def brute_fields(body):
    user = json.loads(body)["results"][0]
    loc = user["location"]

    def part(v):
        return "None" if v is None else as_text(v)

    address = (
        f"{part(loc['street']['number'])}  {part(loc['street']['name'])} {part(loc['city'])},  "
        f"{part(loc['state'])}, {part(loc['country'])}"
    )
    return {
        "first_name": as_text(user["name"]["first"]),
        "last_name": as_text(user["name"]["last"]),
        "gender": as_text(user["gender"]),
        "address": address,
        "postcode": as_text(loc["postcode"]),
        "email": as_text(user["email"]),
        "username": as_text(user["login"]["username"]),
        "dob": as_text(user["dob"]["date"]),
        "registered_date": as_text(user["registered"]["date"]),
        "phone": as_text(user["phone"]),
        "picture": as_text(user["picture"]["medium"]),
    }


mutation = st.tuples(
    st.sampled_from(range(len(PATHS))),
    st.integers(min_value=0, max_value=len(max(PATHS, key=len)) - 1),
    st.sampled_from(["drop", "null", "string", "list", "number"]),
)


@st.composite
def bodies(draw):
    profile = copy.deepcopy(BASE)
    for path_index, depth, kind in draw(st.lists(mutation, max_size=3)):
        path = PATHS[path_index][: depth + 1]
        node = profile
        for key in path[:-1]:
            if not isinstance(node, dict) or key not in node:
                node = None
                break
            node = node[key]
        if not isinstance(node, dict) or path[-1] not in node:
            continue
        if kind == "drop":
            del node[path[-1]]
        else:
            node[path[-1]] = {"null": None, "string": "x", "list": [1], "number": 12}[kind]
    results = draw(st.sampled_from(["one", "two", "empty", "missing", "object"]))
    envelope = {"info": {"seed": "s"}}
    if results == "one":
        envelope["results"] = [profile]
    elif results == "two":
        envelope["results"] = [profile, {"other": True}]
    elif results == "empty":
        envelope["results"] = []
    elif results == "object":
        envelope["results"] = profile
    body = json.dumps(envelope, indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "none", "truncate", "trail"]))
    if damage == "truncate":
        body = body[: max(1, len(body) // 2)]
    elif damage == "trail":
        body = body + ' {"more": 1}'
    return body


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies(), min_size=1, max_size=20))
def test_checks_and_fields_match_the_rules(spark, sample):
    rows = [(i, "run", 200, body, None) for i, body in enumerate(sample)]
    df = spark.createDataFrame(rows, "request_id bigint, run_id string, http_status int, body string, error string")
    checked = prod.check_responses(df)
    reasons = {r["request_id"]: r["reject_reason"] for r in checked.select("request_id", "reject_reason").collect()}
    assert reasons == {i: brute_reason(body) for i, body in enumerate(sample)}
    kept = prod.flatten_user(prod.skip_bad_records(checked)).collect()
    flat = {r["request_id"]: {k: v for k, v in r.asDict().items() if k != "request_id"} for r in kept}
    assert flat == {i: brute_fields(body) for i, body in enumerate(sample) if brute_reason(body) is None}
