"""The keyed table and the records gain fields while in service."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import types as T

from profileflow import jobs, schemas
from profileflow.session import new_run_dir, unique_name
from profileflow.sources.table import ensure_table


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rows_stay_and_later_ones_have_the_new_fields(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = jobs.evolve_user_table(spark, tables_dir)
    assert found.columns == [*schemas.TABLE_COLUMNS, "cell", "nationality"]
    rows = found.collect()
    fields = schemas.MESSAGE_FIELDS
    starts = {r.run_id: r.started_at for r in jobs.load(spark, tables_dir, "producer_runs").collect()}
    requests = {r.request_id: r for r in jobs.load(spark, tables_dir, "api_responses").select("request_id", "run_id", "body").collect()}
    change, expected = datetime(2024, 4, 1, tzinfo=timezone.utc).timestamp(), Counter()
    for r in jobs.produce_users(spark, tables_dir).collect():
        sent = requests[r.request_id]
        user = json.loads(sent.body)["results"][0] if starts[sent.run_id].timestamp() >= change else {}
        expected[(*(r[f] for f in fields), user.get("cell"), user.get("nat"))] += 1
    assert Counter(tuple(r[f] for f in (*fields, "cell", "nationality")) for r in rows) == expected
    assert len({r.id for r in rows}) == len(rows) and any(k[-1] for k in expected)


def test_added_columns_keep_rows_and_can_be_added_again(spark):
    text = lambda name: T.StructField(name, T.StringType())
    root, database = new_run_dir(spark, "evolve-test"), unique_name("evolve")
    table = ensure_table(spark, root, database, "things", T.StructType([text("id"), text("a")]))
    table.write(spark.createDataFrame([("1", "old"), ("2", "old"), (None, "refused")], "id string, a string"), "first", 1)
    grown = table.add_columns([text("b")]).add_columns([text("b")])
    grown.write(spark.createDataFrame([("2", "new", "x")], "id string, a string, b string"), "second", 2)
    table.write(spark.createDataFrame([("3", "new")], "id string, a string"), "third", 3)
    expected = [("1", "old", None), ("2", "new", "x"), ("3", "new", None)]
    assert sorted(map(tuple, grown.read().collect())) == expected and grown.rejected().count() == 1
    grown.compact()
    assert sorted(map(tuple, grown.read().collect())) == expected
    again = ensure_table(spark, root, database, "things", grown.schema)
    assert sorted(map(tuple, again.read().collect())) == expected
