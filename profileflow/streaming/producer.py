"""The producer run continuously over responses, and over producer runs, as they land.

Each response is checked and flattened as it streams in. A micro-batch then
looks up the run of every response among all runs known so far. Requests in
time are published, late ones dropped, and those of a run that is not known yet
wait for it, as small checked rows. The run table may itself be a stream: a new
run then publishes what has waited for it. Requests that an earlier batch landed
are dropped. What the producer remembers lies in a bounded number of files (see
:mod:`profileflow.streaming.state`); Spark keeps no streaming state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow import schemas
from profileflow.operators.producer import RUN_SECONDS, distinct_requests, late_flag
from profileflow.plans.producer import LEDGER_COLUMNS, ProducerOutputs, check_and_flatten, land_records
from profileflow.session import staged
from profileflow.sources.batches import read_batch
from profileflow.sources.topic import DEFAULT_PARTITIONS
from profileflow.streaming.runner import BatchSink, run_available, start_stream
from profileflow.streaming.state import SinkState

REQUESTS_SCHEMA = "request_id bigint"


def arrivals(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Checked responses and, where `runs` is a stream too, the runs among them, told apart by `is_run`."""
    records = check_and_flatten(responses).withColumns({"is_run": F.lit(False), "started_at": F.lit(None).cast("timestamp")})
    return records.unionByName(run_rows(runs), allowMissingColumns=True) if runs.isStreaming else records


def run_rows(runs: DataFrame) -> DataFrame:
    """The runs that have started, as rows of :func:`arrivals`."""
    return runs.where(F.col("started_at").isNotNull()).select("run_id", F.lit(True).alias("is_run"), "started_at")


def by_request(requests: DataFrame) -> DataFrame:
    """Request ids in order, so that a batch reads only the range it needs."""
    return requests.repartitionByRange("request_id").sortWithinPartitions("request_id")


def landed_before(rows: DataFrame, state: SinkState) -> DataFrame:
    """The requests that earlier batches have landed, as far as `rows` can hold copies of them."""
    earlier = state.earlier("requests", REQUESTS_SCHEMA, by_request)
    ids = rows.agg(F.min("request_id").alias("low"), F.max("request_id").alias("high")).first()
    return earlier.where(F.col("request_id").between(ids["low"], ids["high"]) if ids["low"] is not None else F.lit(False))


def producer_sink(
    outputs: ProducerOutputs,
    runs: DataFrame | None = None,
    topic: str = schemas.USERS_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    seconds: int = RUN_SECONDS,
) -> BatchSink:
    """Land micro-batches of :func:`arrivals` in `outputs`, each request once. `runs` are known from the start."""

    def sink(batch: DataFrame, name: str) -> None:
        session = batch.sparkSession
        state = SinkState(session, f"{outputs.ledger}_state", name)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema.fields)
        with staged(batch.unionByName(state.carried("open", schema)), "producer-batch") as rows:
            known = rows.where("is_run").select("run_id", "started_at")
            known = known if runs is None else known.union(runs.select("run_id", "started_at"))
            known = known.groupBy("run_id").agg(F.max("started_at").alias("started_at")).where(F.col("started_at").isNotNull())
            requests = distinct_requests(rows.where("not is_run")).drop("started_at")
            due = requests.join(known, "run_id").where(~late_flag(seconds)).select(*LEDGER_COLUMNS)
            land_records(due.join(landed_before(rows, state), "request_id", "left_anti"), outputs, name, topic, partitions)
            state.add("requests", read_batch(session, outputs.ledger, name).select("request_id"))
            waiting = requests.join(known, "run_id", "left_anti")
            state.carry("open", waiting.unionByName(run_rows(known), allowMissingColumns=True).select(*batch.columns))

    return sink


def run_stream_producer(
    responses: DataFrame,
    runs: DataFrame,
    outputs: ProducerOutputs,
    checkpoint: str,
    topic: str = schemas.USERS_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    seconds: int = RUN_SECONDS,
    after_write: Callable[[int], None] | None = None,
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Publish every landed response available now, resuming from `checkpoint`. `runs` may be a table or a stream."""
    sink = producer_sink(outputs, None if runs.isStreaming else runs, topic, partitions, seconds)
    return run_available(arrivals(responses, runs), sink, checkpoint, after_write=after_write, timeout_seconds=timeout_seconds)


def start_stream_producer(
    responses: DataFrame,
    runs: DataFrame,
    outputs: ProducerOutputs,
    checkpoint: str,
    topic: str = schemas.USERS_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    seconds: int = RUN_SECONDS,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish responses as they land until the returned query is stopped; the caller owns it.

    With `runs` as a stream, runs that appear later are taken up, whether their
    responses land before or after them. A table of runs is read as it is now.
    """
    sink = producer_sink(outputs, None if runs.isStreaming else runs, topic, partitions, seconds)
    return start_stream(arrivals(responses, runs), sink, checkpoint, available_now=False, processing_time=processing_time)
