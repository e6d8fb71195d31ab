"""The monitoring jobs against their SQL, and against plain statements of their rules on made-up rows."""

from __future__ import annotations

import pytest

from profileflow import jobs, monitoring, schemas
from profileflow.plans import health
from profileflow.session import new_run_dir
from profileflow.streaming.traffic import read_traffic, run_traffic_counter
from tests.compare import duckdb_rows, normalize, spark_rows

CASES = {
    "consumer_lag": (monitoring.consumer_lag, monitoring.CONSUMER_LAG_SQL),
    "late_messages": (monitoring.late_messages, monitoring.LATE_MESSAGES_SQL),
    "hourly_topic_traffic": (monitoring.hourly_topic_traffic, monitoring.HOURLY_TRAFFIC_SQL),
    "user_changes": (monitoring.user_changes, monitoring.USER_CHANGES_SQL),
    "user_table_quality": (monitoring.user_table_quality, monitoring.USER_TABLE_QUALITY_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    columns, found = spark_rows(job(spark, tables_dir))
    expected_columns, expected = duckdb_rows(tables_dir, sql)
    assert columns == list(expected_columns)
    assert normalize(found) == normalize(expected)


def test_slices_hand_over_what_came_before(spark, sf01, monkeypatch):
    monkeypatch.setattr(health, "SLICE", 7)
    for name in ("late_messages", "user_changes"):
        job, sql = CASES[name]
        assert normalize(spark_rows(job(spark, sf01))[1]) == normalize(duckdb_rows(sf01, sql)[1])


def test_traffic_does_not_depend_on_batches_or_restarts(spark, sf01):
    run = new_run_dir(spark, "traffic-test")
    rows = jobs.load(spark, sf01, "live_messages")
    for part in range(3):
        # Every part repeats some rows of the one before it.
        rows.where(f"offset % 3 = {part} or offset % 10 = 0").write.mode("append").parquet(f"{run}/topic")
        stream = spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/topic")
        run_traffic_counter(stream, f"{run}/traffic", f"{run}/checkpoint")
    found = spark_rows(read_traffic(spark, f"{run}/traffic"))[1]
    assert normalize(found) == normalize(duckdb_rows(sf01, monitoring.HOURLY_TRAFFIC_SQL)[1])


def test_months_add_up(spark, sf01):
    rounds = sorted(monitoring.ingest_month_by_month(spark, sf01).collect())
    total = 0
    for row in rounds:
        total += row.published
        assert row.stored == total
    assert len(rounds) > 1 and total == jobs.produce_users(spark, sf01).count()


def test_document_shapes():
    """Made-up bodies, valid and not."""
    assert health.document_shape('{"a": [1, {"b c": null}], "a": [true, 2.5]}') == [("$", "object"), ("$.a", "array"), ("$.a[]", "boolean"), ("$.a[]", "number")]
    assert health.document_shape(' "x" ') == [("$", "string")]
    assert health.document_shape('{"\\ud800": {}}') == [("$", "object"), ("$.?", "object")]
    for body in (None, "", "{} {}", "NaN", "[1,]", "[" * 100_000):
        assert health.document_shape(body) is None


def test_response_shapes_count_requests(spark, sf01):
    bodies = {r.request_id: (r.body, r.requested_at) for r in jobs.load(spark, sf01, "api_responses").where("error is null").collect()}
    seen: dict[tuple[str, str], list] = {}
    for body, at in bodies.values():
        for key in health.document_shape(body) or []:
            seen.setdefault(key, []).append(at)
    found = {(r.path, r.type): (r.responses, r.first_seen, r.last_seen) for r in monitoring.response_shape_report(spark, sf01).collect()}
    assert found == {k: (len(v), min(v), max(v)) for k, v in seen.items()}


def test_empty_table_has_a_row_per_column(spark, sf01):
    rows = health.column_quality(jobs.load(spark, sf01, "created_users").limit(0)).collect()
    assert len(rows) == 12 and all(r.nulls == r.top_rows == 0 and r.top_value is None and r.max_length is None for r in rows)


def test_lag_without_ansi_mode(spark):
    """All four messages of a partition without commits wait, also where the size of a null list is not null."""
    commits = spark.createDataFrame([(1, "c", "t", 0, 5, None)], "commit_id int, consumer string, topic string, partition int, committed_offset bigint, committed_at timestamp")
    messages = spark.createDataFrame([("t", 1, k) for k in range(4)], "topic string, partition int, offset bigint")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert [r.waiting for r in health.consumer_lag(commits, messages).collect() if r.partition == 1] == [4]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
