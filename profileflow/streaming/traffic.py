"""Message counts per topic and hour, kept up to date from a stream.

Copies of a message have its timestamp, so a batch is compared only with
messages of the same hours that earlier batches brought. What is new is counted
and added to the counts so far. A late message simply adds to its own hour, and
a replayed batch replaces its own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow.session import staged
from profileflow.streaming.runner import run_available
from profileflow.streaming.state import SinkState, read_added

POSITION = ["topic", "partition", "offset"]
SEEN = "topic string, partition int, offset bigint, hour timestamp"
COUNTS = "topic string, hour timestamp, messages bigint, value_bytes bigint"


def by_hour(seen: DataFrame) -> DataFrame:
    """Messages in the order of their hours, so that a batch reads only those it needs."""
    return seen.repartitionByRange("hour", *POSITION).sortWithinPartitions("hour")


def first_deliveries(rows: DataFrame, state: SinkState, schema: str = SEEN) -> DataFrame:
    """Those `rows` (POSITION, hour and more) whose message no earlier batch brought. The sink adds their positions to the state as `seen`."""
    hours = rows.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    known = state.earlier("seen", schema, by_hour)
    if hours["first"] is not None:
        known = known.where(F.col("hour").between(F.lit(hours["first"]), F.lit(hours["last"])))
    return rows.join(known.select(*POSITION), POSITION, "left_anti")


def summed(counts: DataFrame) -> DataFrame:
    """One row per topic and hour."""
    return counts.groupBy("topic", "hour").agg(F.sum("messages").alias("messages"), F.sum("value_bytes").alias("value_bytes"))


def count_batch(messages: DataFrame, path: str, batch: str) -> None:
    """Add the counts of those `messages` that no earlier batch brought to the counts at `path`."""
    state = SinkState(messages.sparkSession, path, batch)
    seconds = F.unix_seconds("timestamp")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    rows = messages.select(*POSITION, hour.alias("hour"), size.alias("bytes")).dropDuplicates(POSITION)
    with staged(rows, "traffic") as rows:
        new = first_deliveries(rows, state)
        counts = new.groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("messages"), F.sum("bytes").alias("value_bytes"))
        state.earlier("counts", COUNTS, summed)
        state.add("counts", counts)
        state.add("seen", new.drop("bytes"))


def run_traffic_counter(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Count every message available now, resuming from `checkpoint`."""
    return run_available(messages, lambda batch, name: count_batch(batch, path, name), checkpoint)


def read_traffic(spark: SparkSession, path: str) -> DataFrame:
    """(topic, hour, messages, value_bytes) as counted so far; hours are UTC clock hours."""
    return summed(read_added(spark, path, "counts", COUNTS))
