"""Each job with checking SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from profileflow import jobs
from tests.compare import duckdb_rows, normalize, spark_rows

CASES = {
    "read_topic": (jobs.read_topic_job, jobs.DISTINCT_MESSAGES_SQL),
    "assign_id_stable": (jobs.assign_id_stable, jobs.STABLE_MESSAGE_IDS_SQL),
    "conform_to_table": (jobs.conform_to_table, jobs.WRITES_IN_TABLE_ORDER_SQL),
    "encode_parse_roundtrip": (jobs.encode_parse_roundtrip, jobs.STORED_RECORDS_SQL),
    "replayed_topic_rows": (jobs.replayed_topic_rows, jobs.REPLAYED_POSITIONS_SQL),
    "repeated_payloads": (jobs.repeated_payloads, jobs.REPEATED_PAYLOADS_SQL),
    "topic_partition_offsets": (jobs.topic_partition_offsets, jobs.PARTITION_OFFSETS_SQL),
    "count_rows": (jobs.count_rows, jobs.STORED_ROW_COUNT_SQL),
    "ensure_table": (jobs.ensure_table_job, jobs.STORED_RECORDS_SQL),
    "write_table_stream": (jobs.write_table_stream, jobs.STORED_RECORDS_SQL),
    "upsert_rows": (jobs.upsert_rows, jobs.NEWEST_WRITE_PER_ID_SQL),
    "upsert_users": (jobs.upsert_users, jobs.UPSERTED_USERS_SQL),
    "upsert_users_stream": (jobs.upsert_users_stream, jobs.UPSERTED_USERS_SQL),
    "count_landed_users": (jobs.count_landed_users, jobs.LANDED_USER_COUNT_SQL),
    "bounded_ingest": (jobs.bounded_ingest, jobs.IN_TIME_REQUEST_IDS_SQL),
    "skip_bad_records": (jobs.skip_bad_records, jobs.KEPT_REQUESTS_SQL),
    "quarantine_bad_records": (jobs.quarantine_bad_records, jobs.REJECTED_REQUESTS_SQL),
    "flatten_user": (jobs.flatten_user, jobs.FLAT_PROFILES_SQL),
    "format_address": (jobs.format_address, jobs.PROFILE_ADDRESSES_SQL),
    "producer_run_report": (jobs.producer_run_report, jobs.RUN_REPORT_SQL),
    "produce_users": (jobs.produce_users, jobs.PUBLISHED_PROFILES_SQL),
    "produce_users_stream": (jobs.produce_users_stream, jobs.PUBLISHED_PROFILES_SQL),
    "duplicate_profiles": (jobs.duplicate_profiles, jobs.DUPLICATE_PROFILES_SQL),
    "compact_user_table": (jobs.compact_user_table, jobs.UPSERTED_USERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_checking_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got_cols, got = spark_rows(job(spark, tables_dir))
    exp_cols, exp = duckdb_rows(tables_dir, sql)
    assert got_cols == list(exp_cols)
    assert len(got) == len(exp)
    assert normalize(got) == normalize(exp)
