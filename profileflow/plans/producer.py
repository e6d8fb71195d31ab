"""The producer job: landed API responses in, flat user records on a topic out.

Responses are bounded by their run's 60-second stop, checked and flattened
where they are read, and only then made distinct by request_id. The shuffle
that removes copies therefore carries the small checked rows, never the
bodies. :func:`land_records` then:

1. lands every checked request once in the producer ledger (kept records and
   rejects alike), so later steps never re-run the checks on a source that
   might not replay;
2. writes the rejects with their reason to the quarantine;
3. publishes one keyless UTF-8 JSON message per kept record to the topic.

Every output is written per batch and replaced when the batch is replayed, so
a retried run neither loses nor repeats a record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.functions.json_codec import encode_record
from profileflow.operators.producer import (
    RUN_SECONDS,
    bounded_ingest,
    check_responses,
    distinct_requests,
    leaf_text,
    profile_fields,
)
from profileflow.sources.batches import read_batch, write_batch
from profileflow.sources.topic import DEFAULT_PARTITIONS, publish

# Columns of the producer ledger: one row per distinct, in-time request.
LEDGER_COLUMNS = ("request_id", "run_id", "requested_at", "http_status", "error", "reason") + schemas.MESSAGE_FIELDS


@dataclass(frozen=True)
class ProducerOutputs:
    """Folders the producer writes: its ledger, its quarantine and the topic."""

    ledger: str
    quarantine: str
    topic: str

    @classmethod
    def under(cls, root: str) -> "ProducerOutputs":
        root = root.rstrip("/")
        return cls(f"{root}/producer_ledger", f"{root}/quarantine", f"{root}/topics/{schemas.USERS_TOPIC}")


def checked_records(responses: DataFrame, runs: DataFrame, seconds: int = RUN_SECONDS, extra: dict[str, str] | None = None) -> DataFrame:
    """In-time responses, checked and flattened.

    Copies of a request are not removed here; they give equal rows, which
    :func:`distinct_requests` then collapses.
    """
    return check_and_flatten(bounded_ingest(responses, runs, seconds), extra)


def check_and_flatten(responses: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Each response with its reject reason and, when kept, the 11 flat fields.

    `extra` adds text fields: names with their JSON paths in the profile. A
    profile without them is kept, with nulls.
    """
    extra = extra or {}
    checked = check_responses(responses)
    kept = F.col("reject_reason").isNull()
    fields = [F.when(kept, c) for c in (*profile_fields(F.col("user")), *(leaf_text(F.col("user"), path) for path in extra.values()))]
    return checked.select(
        "request_id",
        "run_id",
        "requested_at",
        "http_status",
        "error",
        F.col("reject_reason").alias("reason"),
        *[c.alias(name) for c, name in zip(fields, (*schemas.MESSAGE_FIELDS, *extra))],
    )


def encode_messages(records: DataFrame, headers: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """One keyless message value per flat record: its 11 fields as JSON, in message order, then those in `extra`. Columns in `headers` go along."""
    return records.select(
        *headers,
        F.lit(None).cast("binary").alias("key"),
        encode_record([F.col(c) for c in (*schemas.MESSAGE_FIELDS, *extra)]).alias("value"),
    )


def land_records(
    records: DataFrame,
    outputs: ProducerOutputs,
    batch: str,
    topic: str = schemas.USERS_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Write distinct checked records to the ledger, the quarantine and the topic.

    Returns request_id and the fields of each published message, read back
    from the ledger: the 11 of every record and those in `extra`.
    """
    spark = records.sparkSession
    write_batch(records.select(*LEDGER_COLUMNS, *extra), outputs.ledger, batch)
    landed = read_batch(spark, outputs.ledger, batch)
    write_batch(
        landed.where(F.col("reason").isNotNull()).select("request_id", "run_id", "http_status", "error", "reason"),
        outputs.quarantine,
        batch,
    )
    published = landed.where(F.col("reason").isNull())
    publish(encode_messages(published, ("request_id", "run_id"), extra), outputs.topic, batch, topic, partitions)
    return published.select("request_id", *schemas.MESSAGE_FIELDS, *extra)


def produce_batch(
    responses: DataFrame,
    runs: DataFrame,
    outputs: ProducerOutputs,
    batch: str,
    topic: str = schemas.USERS_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    seconds: int = RUN_SECONDS,
    parse_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Run the producer over landed `responses`; return the published records.

    Parsing is the expensive step. Where the responses lie in fewer files than
    there are cores, `parse_partitions` deals them out first, at the price of
    shuffling all bodies; by default each task parses what it reads. `extra`
    names more text fields to publish, with their JSON paths in the profile.
    """
    if parse_partitions:
        responses = responses.repartition(parse_partitions)
    records = distinct_requests(checked_records(responses, runs, seconds, extra))
    return land_records(records, outputs, batch, topic, partitions, tuple(extra or ()))
