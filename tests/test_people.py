"""Growth, linked ids and merged profiles against their SQL and against plain statements of their rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from profileflow import jobs, people, schemas
from profileflow.functions.json_codec import decode_value, parse_record
from profileflow.plans.people import link_ids, user_growth
from profileflow.session import new_run_dir
from profileflow.streaming.profiles import FIELDS, read_profiles, run_profile_merger
from tests.compare import duckdb_rows, normalize, spark_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_growth_matches_its_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    columns, found = spark_rows(people.user_growth(spark, tables_dir))
    expected_columns, expected = duckdb_rows(tables_dir, people.USER_GROWTH_SQL)
    assert columns == list(expected_columns)
    assert normalize(found) == normalize(expected) and found


def made_up_users(spark, *rows: dict):
    """A user table of made-up rows; fields that are not given are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.TABLE_COLUMNS) for r in rows], schemas.TABLE_SCHEMA)


def test_growth_fills_months_and_knows_no_country(spark):
    users = made_up_users(
        spark,
        {"id": "1", "address": "1 A, B, Chile", "registered_date": "2019-11-02"},
        {"id": "2", "address": "1 A, B, Chile", "registered_date": "2019-11-02"},
        {"id": "3", "address": "nowhere", "registered_date": "2020-01-05"},
        {"id": "4", "registered_date": "2020-01-05"},
        {"id": "5", "address": "1 A, Peru", "registered_date": "soon"},
        {"id": "6", "address": "1 A, Peru"},
    )
    found = sorted(map(tuple, user_growth(users).collect()), key=repr)
    chile = [("Chile", "2019-11", 1, 1), ("Chile", "2019-12", 0, 1), ("Chile", "2020-01", 0, 1)]
    assert found == sorted(chile + [(None, "2019-11", 0, 0), (None, "2019-12", 0, 0), (None, "2020-01", 2, 2)], key=repr)
    assert user_growth(users.limit(0)).collect() == []


def groups_of(rows: list[tuple]) -> dict[str, tuple[str, int]]:
    """Person and group size of each id among (id, email, phone), by merging one tie after the other."""
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def root(x: str) -> str:
        while parent[x] != x:
            x = parent[x]
        return x

    holder: dict[tuple, str] = {}
    for key, *contacts in rows:
        for tie in enumerate(contacts):
            if key is not None and tie[1] is not None and tie[1].strip(" "):
                a, b = sorted((root(key), root(holder.setdefault(tie, key))))
                parent[b] = a
    sizes = Counter(map(root, parent))
    return {k: (root(k), sizes[root(k)]) for k in parent}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_linked_ids_equal_merging_one_by_one(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for name in ("created_users", "user_writes") for r in jobs.load(spark, tables_dir, name).select("id", "email", "phone").collect()]
    found = people.link_user_ids(spark, tables_dir).collect()
    assert {r.id: (r.person, r.ids) for r in found} == groups_of(rows) and len(found) == len({r[0] for r in rows} - {None})


def test_long_chains_and_common_contacts_are_one_person(spark):
    chain = [(f"c{k:03}", f"mail{k // 2}", f"phone{(k + 1) // 2}") for k in range(200)]
    rows = [*chain, *[(f"h{k:03}", "shared", None) for k in range(300)], ("alone", " ", ""), ("x", "same", None), ("y", None, "same"), (None, "shared", "phone1")]
    found = link_ids([spark.createDataFrame(rows, "id string, email string, phone string")]).collect()
    assert {r.id: (r.person, r.ids) for r in found} == groups_of(rows)
    assert ("c000", 200) in {(r.person, r.ids) for r in found} and ("h000", 300) in {(r.person, r.ids) for r in found}


def merged_one_by_one(spark, tables_dir: str) -> dict:
    """Profiles by username, writing all messages in their order, one after the other."""
    rows = jobs.load(spark, tables_dir, "live_messages").select(
        "timestamp", "topic", "partition", "offset", decode_value(F.col("key")).alias("key"),
        parse_record(decode_value(F.col("value")), schemas.string_schema([*schemas.MESSAGE_FIELDS, "field", "value"])).alias("v"),
    )
    profiles: dict[str, dict] = {}
    for r in sorted(rows.collect(), key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"])):
        if r["v"] is None:
            continue
        if r["topic"] == "users_created":
            name, new = r["v"]["username"], {f: r["v"][f] for f in FIELDS}
        else:
            name, new = r["key"], {r["v"]["field"]: r["v"]["value"]} if r["v"]["field"] in FIELDS else None
        if name is not None and new is not None:
            profiles.setdefault(name, dict.fromkeys(FIELDS)).update(new, updated_at=r["timestamp"])
    return profiles


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merged_profiles_equal_writing_in_order(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = people.merge_user_updates(spark, tables_dir).collect()
    profiles = {r["username"]: {c: r[c] for c in (*FIELDS, "updated_at")} for r in found}
    assert profiles == merged_one_by_one(spark, tables_dir) and len(found) == len(profiles) > 0


def test_profiles_do_not_depend_on_batches_or_restarts(spark, sf01):
    run = new_run_dir(spark, "profiles-test")
    rows = jobs.load(spark, sf01, "live_messages")
    for part in (2, 0, 1):
        # Every part repeats some rows of the others, and later parts hold earlier messages.
        rows.where(f"offset % 3 = {part} or offset % 10 = 0").coalesce(2).write.mode("append").parquet(f"{run}/topic")
        stream = spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/topic")
        run_profile_merger(stream, f"{run}/profiles", f"{run}/checkpoint")
    found = {r["username"]: {c: r[c] for c in (*FIELDS, "updated_at")} for r in read_profiles(spark, f"{run}/profiles").collect()}
    assert found == merged_one_by_one(spark, sf01)
