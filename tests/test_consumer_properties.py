"""The consumer's parse of well-formed messages against a plain-Python reading.

Messages are made up for the test: objects with a random subset of the 11
fields (and sometimes `id` or unknown keys), holding strings in any script,
nulls, integers, booleans or small nested objects.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from profileflow import schemas
from profileflow.operators.consumer import messages_to_rows

value = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.booleans(),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2),
)
record = st.dictionaries(st.sampled_from(list(schemas.PARSED_FIELDS) + ["extra"]), value, max_size=13)


def expected_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=15))
def test_fields_are_the_values_of_their_keys(spark, records):
    rows = [
        (None, json.dumps(r, ensure_ascii=bool(i % 2)).encode("utf-8"), "users_created", 0, i, None, 0)
        for i, r in enumerate(records)
    ]
    df = spark.createDataFrame(rows, schemas.TOPIC_SCHEMA)
    got = sorted((tuple(r[c] for c in schemas.MESSAGE_FIELDS) for r in messages_to_rows(df).collect()), key=repr)
    want = sorted((tuple(expected_text(r.get(c)) for c in schemas.MESSAGE_FIELDS) for r in records), key=repr)
    assert got == want
