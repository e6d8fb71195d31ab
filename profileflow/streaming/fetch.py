"""The bounded HTTP ingest: fetch for a while, land every response once.

An endpoint that answers each request with a new random document cannot
replay a batch, so every micro-batch of the fetch stream is written to the
landing folder before anything else reads it; a replayed batch replaces its
own folder. The stream stops offering requests at its deadline or budget, and
:func:`run_fetch_stream` returns when everything offered has landed. A restart
resumes after the largest request number already landed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow.operators.producer import RUN_SECONDS
from profileflow.plans.producer import ProducerOutputs, produce_batch
from profileflow.session import path_exists
from profileflow.sources.batches import read_batches, write_batch
from profileflow.sources.http import FETCH_SCHEMA, fetch_stream
from profileflow.streaming.runner import start_stream


def next_request(spark: SparkSession, landing: str, first: int = 0) -> int:
    """The request number after the largest one landed at `landing`, or `first`."""
    top = None
    if path_exists(spark, landing):
        top = read_batches(spark, landing, FETCH_SCHEMA).agg(F.max("request_id")).first()[0]
    return first if top is None else max(first, int(top) + 1)


def run_fetch_stream(
    spark: SparkSession,
    url: str,
    landing: str,
    checkpoint: str,
    first: int = 0,
    partitions: int = 4,
    **options,
) -> StreamingQuery:
    """Fetch until the stream's deadline or budget, landing each micro-batch; then stop.

    `options` are passed to the ``profile_http`` stream source (``per_batch``,
    ``max_requests``, ``deadline_seconds``, ``transport``, ``timeout``...).
    """
    start = next_request(spark, landing, first)
    if "max_requests" in options and start > first:
        options["max_requests"] = max(0, int(options["max_requests"]) - (start - first))
    stream = fetch_stream(spark, url, first=start, partitions=partitions, **options)

    def land(batch: DataFrame, name: str) -> None:
        write_batch(batch, landing, name)

    query = start_stream(stream, land, checkpoint, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def produce_run(
    spark: SparkSession,
    url: str,
    run_id: str,
    outputs: ProducerOutputs,
    work_dir: str,
    seconds: int = RUN_SECONDS,
    partitions: int = 4,
    **options,
) -> DataFrame:
    """One producer run: fetch for `seconds`, land every response, then publish the kept records.

    The fetch stream stops offering requests `seconds` after the run starts;
    requests already offered finish and are landed. The landed responses then
    go through the batch producer with the run's own start as the bound, so a
    request is published when it started no later than `seconds` after the
    run did. Returns the published records.
    """
    started = datetime.datetime.now(datetime.timezone.utc)
    landing = f"{work_dir.rstrip('/')}/landing"
    run_fetch_stream(
        spark, url, landing, f"{work_dir.rstrip('/')}/checkpoints/fetch", partitions=partitions,
        deadline_seconds=seconds, **options,
    )
    landed = read_batches(spark, landing, FETCH_SCHEMA) if path_exists(spark, landing) else spark.createDataFrame([], FETCH_SCHEMA)
    responses = landed.withColumn("run_id", F.lit(run_id))
    runs = spark.createDataFrame([(run_id, started)], "run_id string, started_at timestamp")
    return produce_batch(responses, runs, outputs, run_id, seconds=seconds)
