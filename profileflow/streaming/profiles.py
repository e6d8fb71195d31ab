"""Current profiles, merged from a topic of whole records and a topic of changes to single fields.

Every field keeps its latest write with the time and place of the message that
wrote it. The later of two writes is the same whichever comes first, so late
messages, copies, replays and the size of batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow import schemas
from profileflow.functions.json_codec import decode_value, parse_record
from profileflow.streaming.runner import run_available
from profileflow.streaming.state import SinkState, read_added

UPDATES_TOPIC = "users_updated"
#: The fields that can change, in the order of the user table.
FIELDS = tuple(f for f in schemas.TABLE_COLUMNS if f not in ("id", "username"))
_WRITE = "struct<at: timestamp, topic: string, partition: int, offset: bigint, text: string>"
WRITES = ", ".join(["username string", "updated_at timestamp", *(f"{f} {_WRITE}" for f in FIELDS)])


def field_writes(messages: DataFrame, records_topic: str = schemas.USERS_TOPIC, updates_topic: str = UPDATES_TOPIC) -> DataFrame:
    """One row per message that writes to a username: for each field null, or what it writes, which may be a null text.

    A record writes all its fields, nulls included. A change names one field
    and its new text; its key is the username. Messages without a username and
    changes of other fields write nothing.
    """
    text = decode_value(F.col("value"))
    whole, change = F.col("topic") == records_topic, F.col("topic") == updates_topic
    parsed = messages.where(whole | change).select(
        "topic", "partition", "offset", "timestamp",
        decode_value(F.col("key")).alias("key"),
        F.when(whole, parse_record(text, schemas.PARSED_SCHEMA)).alias("record"),
        F.when(change, parse_record(text, schemas.string_schema(["field", "value"]))).alias("change"),
    )

    def write(field: str) -> Column:
        made = lambda text: F.struct(F.col("timestamp").alias("at"), "topic", "partition", "offset", text.alias("text"))
        return F.when(whole, made(F.col("record")[field])).when(F.col("change.field") == field, made(F.col("change.value")))

    username = F.when(whole, F.col("record.username")).when(F.col("change.field").isin(*FIELDS), F.col("key"))
    rows = parsed.select(username.alias("username"), F.col("timestamp").alias("updated_at"), *[write(f).alias(f) for f in FIELDS])
    return rows.where("username is not null")


def latest(writes: DataFrame) -> DataFrame:
    """One row per username with the latest write of each field: by time, then by topic, partition and offset."""
    return writes.groupBy("username").agg(*[F.max(c).alias(c) for c in ("updated_at", *FIELDS)])


def run_profile_merger(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Merge every message available now into the profiles at `path`, resuming from `checkpoint`."""

    def merge_batch(writes: DataFrame, batch: str) -> None:
        state = SinkState(writes.sparkSession, path, batch)
        state.earlier("writes", WRITES, latest)
        state.add("writes", latest(writes))

    return run_available(field_writes(messages), merge_batch, checkpoint)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profiles as merged so far: one row per username, with the time of its latest write."""
    found = latest(read_added(spark, path, "writes", WRITES))
    return found.select("username", *[F.col(f)["text"].alias(f) for f in FIELDS], "updated_at")
