"""The command-line runner lists the jobs and runs one over a table folder."""

from __future__ import annotations

import pytest

from profileflow.__main__ import available_jobs, main
from profileflow.session import new_run_dir


def test_every_public_job_is_listed():
    names = available_jobs()
    assert {"produce_users", "consume_users", "read_topic", "ensure_table", "count_rows"} <= set(names)
    assert "read_topic_job" not in names and "load" not in names and "landed_topic_stream" not in names


def test_refuses_a_location_that_the_job_does_not_take():
    with pytest.raises(SystemExit):
        main(["count_rows", "/nowhere", "--root", "/kept"])


def test_runs_a_job_and_writes_its_result(spark, sf001):
    out = new_run_dir(spark, "cli") + "/count"
    assert main(["count_rows", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).first()["count"] == spark.read.parquet(f"{sf001}/created_users.parquet").count()
