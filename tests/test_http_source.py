"""The HTTP data source: one row per request, in parallel slices, batch and stream."""

from __future__ import annotations

import pytest
from profileflow.session import new_run_dir
from profileflow.sources.http import fetch_records, split_range

TRANSPORT = "tests.fake_transport:invented_profiles"
URL = "https://profiles.invalid/api/"


def test_split_range_covers_every_request_once():
    parts = split_range(10, 27, 4)
    assert [(p.start, p.end) for p in parts] == [(10, 14), (14, 18), (18, 22), (22, 27)]
    assert split_range(5, 5, 4) == []
    assert len(split_range(0, 2, 8)) == 2


def test_batch_fetch_yields_one_row_per_request(spark):
    df = fetch_records(spark, URL, 40, first=1, partitions=5, transport=TRANSPORT)
    rows = df.collect()
    assert sorted(r.request_id for r in rows) == list(range(1, 41))
    assert df.rdd.getNumPartitions() == 5
    errors = {r.request_id for r in rows if r.error is not None}
    assert errors == {i for i in range(1, 41) if i % 7 == 0}
    assert all(r.body is None for r in rows if r.error is not None)
    assert {r.http_status for r in rows if r.request_id == 11} == {503}


def test_threads_keep_one_row_per_request_in_order(spark):
    df = fetch_records(spark, URL, 57, first=3, partitions=2, transport=TRANSPORT, threads=4)
    rows = df.collect()
    assert [r.request_id for r in rows] == list(range(3, 60))


def test_produce_run_with_nothing_fetched_returns_an_empty_result(spark):
    from profileflow.plans.producer import ProducerOutputs
    from profileflow.streaming.fetch import produce_run

    run = new_run_dir(spark, "run")
    out = produce_run(spark, URL, "manual__idle", ProducerOutputs.under(run), run, per_batch=5, max_requests=0, transport=TRANSPORT)
    assert out.count() == 0
    assert out.columns[0] == "request_id" and len(out.columns) == 12


def test_unreadable_landing_is_an_error(spark):
    """Only a missing folder means that nothing has landed; a damaged file must not start the requests over."""
    from profileflow.session import write_small_file
    from profileflow.streaming.fetch import next_request

    landing = f"{new_run_dir(spark, 'landing')}/landed"
    assert next_request(spark, landing, 5) == 5
    write_small_file(spark, f"{landing}/batch=1/part-0.parquet", "not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        next_request(spark, landing, 5)
