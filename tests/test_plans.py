"""Physical plans of the jobs: no Python UDFs, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from profileflow import jobs
from profileflow.sources.topic import kafka_options

READ_ONLY_JOBS = [
    "read_topic_job",
    "decode_value",
    "parse_json",
    "expand_record",
    "assign_id_stable",
    "assign_id_random",
    "conform_to_table",
    "encode_json",
    "encode_parse_roundtrip",
    "replayed_topic_rows",
    "repeated_payloads",
    "unparsed_messages",
    "topic_partition_offsets",
    "approx_distinct_users",
    "count_rows",
    "duplicate_profiles",
    "bounded_ingest",
    "unwrap_envelope",
    "skip_bad_records",
    "flatten_user",
    "format_address",
    "producer_run_report",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udf_in_plan(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = physical(jobs.read_topic_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,users_created)]" in plan


def test_distinct_users_reads_only_two_columns(spark, sf001):
    plan = physical(jobs.approx_distinct_users(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_run_report_never_ships_bodies(spark, sf001):
    plan = physical(jobs.producer_run_report(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("body" not in line for line in exchanges)


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = physical(jobs.upsert_users(spark, sf001))
    assert plan.index("Exchange hashpartitioning(id") < plan.rindex("partial_max")


def test_kafka_options_subscribe_from_earliest_tolerating_loss():
    opts = kafka_options("broker:9092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "users_created",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
