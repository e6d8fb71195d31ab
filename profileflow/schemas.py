"""Shapes of a user profile on its way from the HTTP API to the keyed table.

Every shape is declared once here and passed to the transforms as data, so the
same functions work for any record that travels the same route (the ``events``
stream used by :func:`profileflow.streaming.consumer.run_topic_consumer` is one).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic and table names used by the user-profile pipeline.
USERS_TOPIC = "users_created"
USERS_NAMESPACE = "spark_streams"
USERS_TABLE = "created_users"

# The 11 fields of a flat record, in the order the producer writes its JSON keys.
MESSAGE_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
)

# The consumer's parse schema: `id` and the 11 fields, all strings, in parse order.
PARSED_FIELDS = ("id",) + MESSAGE_FIELDS
PARSED_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PARSED_FIELDS])

# The keyed table's columns in stored order: `dob` comes before `email` here,
# unlike the message, so every write goes through a by-name conform step.
TABLE_COLUMNS = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "dob",
    "email",
    "username",
    "registered_date",
    "phone",
    "picture",
)
TABLE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TABLE_COLUMNS])
TABLE_KEY = "id"

# Columns of a message as Spark's Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)

# One landed HTTP request of the producer.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("repeat_token", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("elapsed_ms", T.IntegerType(), True),
    ]
)

# One run of the producer; started_at is null until it starts.
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
    ]
)

# A versioned row write to the keyed table.
WRITE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
    + [T.StructField(name, T.StringType(), True) for name in TABLE_COLUMNS[1:]]
)

# JSON paths, relative to the first element of `results`, that the producer reads.
# Each flat field but `address` is one leaf; `address` joins five location leaves.
PROFILE_LEAVES = {
    "first_name": "$.name.first",
    "last_name": "$.name.last",
    "gender": "$.gender",
    "postcode": "$.location.postcode",
    "email": "$.email",
    "username": "$.login.username",
    "dob": "$.dob.date",
    "registered_date": "$.registered.date",
    "phone": "$.phone",
    "picture": "$.picture.medium",
}
ADDRESS_LEAVES = (
    "$.location.street.number",
    "$.location.street.name",
    "$.location.city",
    "$.location.state",
    "$.location.country",
)
# All 15 paths a profile must reach to be kept.
REQUIRED_PATHS = (
    "$.name.first",
    "$.name.last",
    "$.gender",
    "$.location.street.number",
    "$.location.street.name",
    "$.location.city",
    "$.location.state",
    "$.location.country",
    "$.location.postcode",
    "$.email",
    "$.login.username",
    "$.dob.date",
    "$.registered.date",
    "$.phone",
    "$.picture.medium",
)

# Why the producer sets a response aside, in the order the checks apply.
REJECT_REASONS = ("fetch_error", "not_json", "no_results", "missing_field")

# Schema of the `events` table, a second record type carried over a topic.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)


def string_schema(names) -> T.StructType:
    """A struct of nullable string fields with the given names, in order."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])
