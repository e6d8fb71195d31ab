"""Checks and reports over the topic, the keyed table and the producer's runs.

Each report is one declarative plan: a filter and projection pushed to the
Parquet scan, then an aggregation whose partial step runs before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.functions.json_codec import decode_value, parse_record
from profileflow.operators.consumer import distinct_messages
from profileflow.operators.producer import check_responses, distinct_requests, late_flag

# Relative standard deviation of the distinct-user estimate (HyperLogLog++).
DISTINCT_USERS_RSD = 0.01


def topic_partition_offsets(messages: DataFrame) -> DataFrame:
    """Per partition: first and last offset, distinct offsets held, and offsets missing between."""
    per_offset = messages.select("partition", "offset").dropDuplicates(["partition", "offset"])
    return (
        per_offset.groupBy("partition")
        .agg(
            F.min("offset").alias("earliest_offset"),
            F.max("offset").alias("latest_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
        .withColumn("missing_offsets", F.col("latest_offset") - F.col("earliest_offset") + 1 - F.col("messages"))
    )


def replayed_topic_rows(messages: DataFrame) -> DataFrame:
    """Message positions stored on more than one row, with how many rows hold each."""
    return (
        messages.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Exact value bytes carried by two or more messages, with message and partition counts."""
    distinct = distinct_messages(messages.where(F.col("value").isNotNull()))
    return (
        distinct.groupBy("value")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("partition").cast("int").alias("partitions"))
        .where(F.col("messages") > 1)
    )


def _all_null(columns) -> Column:
    """True when every one of `columns` is null."""
    out = F.lit(True)
    for c in columns:
        out = out & c.isNull()
    return out


def _all_fields_null(data: Column) -> Column:
    """True when all 11 profile fields of the struct `data` are null."""
    return _all_null([data[name] for name in schemas.MESSAGE_FIELDS])


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with the consumer's parse of each value as column `data`.

    The result ends in an observation of how many messages parse to all-null
    fields (``consumer_parse_<id>``), which also keeps the optimizer from
    copying the parse into later filters field by field.
    """
    parsed = distinct_messages(messages).select(
        "partition", "offset", "value", parse_record(decode_value(F.col("value")), schemas.PARSED_SCHEMA).alias("data")
    )
    return parsed.observe(
        f"consumer_parse_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(_all_fields_null(F.col("data")), 1)).alias("unparsed"),
    )


def unparsed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose 11 profile fields all parse to null, with their raw bytes."""
    return parsed_messages(messages).where(_all_fields_null(F.col("data"))).select("partition", "offset", "value")


def approx_distinct_users(messages: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    """Estimated number of distinct non-null usernames, as the consumer parses them.

    Copies of a message carry the same username, so the sketch needs no
    de-duplication first; it is merged from per-task partial sketches.
    """
    username = parse_record(decode_value(F.col("value")), schemas.PARSED_SCHEMA)["username"]
    return messages.agg(F.approx_count_distinct(username, rsd).alias("users"))


def producer_run_report(responses: DataFrame, runs: DataFrame, seconds: int = 60) -> DataFrame:
    """Per run: requests made, late, kept and rejected for each reason.

    Every run appears, with zeros when it made no request; a request falls in
    exactly one of late, fetch_error, not_json, no_results, missing_field, kept.
    Each response is checked where it is read; only (request, run, category)
    goes through the shuffle that removes copies, and requests are counted per
    run before the counts meet the run table.
    """
    started = runs.select("run_id", "started_at")
    requests = check_responses(responses.join(started, "run_id", "inner"))
    late = F.coalesce(late_flag(seconds), F.lit(False))
    category = F.when(late, F.lit("late")).otherwise(F.coalesce(F.col("reject_reason"), F.lit("kept")))
    names = ("late", "kept") + schemas.REJECT_REASONS
    categorized = distinct_requests(requests.select("request_id", "run_id", category.alias("category")))
    counts = (
        categorized.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            *[F.count(F.when(F.col("category") == n, 1)).alias(n) for n in names],
        )
    )
    report = runs.select("run_id").join(counts, "run_id", "left")
    cols = ("requests", "late", "kept") + schemas.REJECT_REASONS
    return report.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def duplicate_profiles(table: DataFrame) -> DataFrame:
    """Ids whose 11 stored fields equal those of at least one other id, with how many ids share them.

    Rows whose fields are all null (unparsable messages) describe nobody and
    are left out. Profiles are compared by a SHA-256 key of their fields as
    JSON (nulls written), counted per key with a partial aggregation, and the
    counts joined back, so a profile stored under very many ids is never
    gathered into one group or one task.
    """
    fields = [F.col(c) for c in schemas.MESSAGE_FIELDS]
    key = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    people = table.where(~_all_null(fields)).select("id", key.alias("profile_key"))
    shared = people.groupBy("profile_key").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return people.join(shared, "profile_key").select("id", "copies")
