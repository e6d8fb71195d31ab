"""Message topics: Parquet-backed for offline use, Kafka where its connector is installed.

A Parquet topic is a folder holding the columns of Spark's Kafka source (key,
value, topic, partition, offset, timestamp, timestampType). Each publish writes
its own ``batch=<name>`` sub-folder and replaces it when repeated, so a retried
publish neither loses nor repeats a message. Offsets are assigned per topic
partition, contiguous and rising across publishes. The messages are stored once
with the task and row they came from, then counted and numbered from that copy,
so both passes see the same rows whatever executors come or go.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.session import path_exists, read_small_file, staged, write_small_file
from profileflow.sources.batches import batch_path

# Partitions of a topic created by a publish, as a broker's default would give it.
DEFAULT_PARTITIONS = 6

# The Kafka source's record timestamp type for a producer-set create time.
CREATE_TIME = 0


def _topic_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TOPIC_SCHEMA.fields])


def read_topic(
    spark: SparkSession, path: str, topic: str = schemas.USERS_TOPIC, glob: str | None = None
) -> DataFrame:
    """All messages of `topic` stored at `path`, as a batch, copies included.

    `glob` restricts the files read (for a folder that holds other tables too).
    """
    reader = spark.read.schema(schemas.TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _topic_columns(reader.parquet(path)).where(F.col("topic") == topic)


def stream_topic(
    spark: SparkSession,
    path: str,
    topic: str = schemas.USERS_TOPIC,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The messages of `topic` at `path` as a stream.

    Without a checkpoint the stream starts with every message already stored
    (the earliest offset); with one it resumes where the checkpoint left off.
    Files removed before they were read are skipped, as a consumer that
    tolerates data loss skips offsets lost to retention.
    """
    reader = spark.readStream.schema(schemas.TOPIC_SCHEMA).option("ignoreMissingFiles", "true")
    reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _topic_columns(reader.parquet(path)).where(F.col("topic") == topic)


def kafka_options(
    bootstrap_servers: str,
    topic: str = schemas.USERS_TOPIC,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for subscribing to one topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = schemas.USERS_TOPIC, **kwargs) -> DataFrame:
    """`topic` from a Kafka cluster as a stream; needs the spark-sql-kafka connector."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **kwargs)).load()


def publish_kafka(values: DataFrame, bootstrap_servers: str, topic: str = schemas.USERS_TOPIC) -> None:
    """Append `values` (a `value` column, optional `key`) to a Kafka topic; send failures raise."""
    cols = [F.col("value")] + ([F.col("key")] if "key" in values.columns else [])
    values.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()


OFFSETS_DIR = "_offsets"

# One index row per published batch and partition: the offsets it holds.
INDEX_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint, batch string"


def _index_path(path: str) -> str:
    return f"{path.rstrip('/')}/{OFFSETS_DIR}"


def _ends(spark: SparkSession, path: str) -> dict:
    """The latest summary of the topic folder at `path`: its number, and by topic the next free offset of each partition.

    Two files take turns, so one is whole at any time. A folder without a
    summary is read once: its index where it has one, else all its messages.
    """
    found = [text for k in range(2) if (text := read_small_file(spark, f"{_index_path(path)}/ends-{k}.json")) and text.endswith("}")]
    if found:
        return max(map(json.loads, found), key=lambda x: x["number"])
    if path_exists(spark, _index_path(path)):
        stored = spark.read.schema(INDEX_SCHEMA).json(_index_path(path)).withColumnRenamed("last_offset", "offset")
    elif path_exists(spark, path):
        stored = spark.read.schema(schemas.TOPIC_SCHEMA).parquet(path)
    else:
        return {"number": 0, "next": {}}
    ends: dict[str, dict[str, int]] = {}
    for row in stored.where("topic is not null").groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next")).collect():
        ends.setdefault(row["topic"], {})[str(row["partition"])] = row["next"]
    return {"number": 0, "next": ends}


def _first_offsets(spark: SparkSession, path: str, topic: str, batch: str, counts: dict[int, int]) -> dict[int, int]:
    """Where `batch` starts in each partition of `topic`, given its number of messages per partition.

    A batch published before keeps its offsets if it still fits them. Any other
    batch continues after all offsets given out. Only the batch's own index file
    and the summary are read, however many batches there are. The offsets are
    taken in both before the messages are written: a crash in between leaves a
    gap, never two messages at one offset. A topic should be written either by
    :func:`publish` alone or not by it at all.
    """
    own = f"{batch_path(_index_path(path), batch)}/offsets.json"
    before = {r["partition"]: r for r in map(json.loads, (read_small_file(spark, own) or "").splitlines()) if r["topic"] == topic}
    if before and all(p in before and n <= before[p]["last_offset"] - before[p]["first_offset"] + 1 for p, n in counts.items()):
        return {p: before[p]["first_offset"] for p in counts}
    summary = _ends(spark, path)
    ends = summary["next"].setdefault(topic, {})
    first = {p: ends.get(str(p), 0) for p in counts}
    ends.update({str(p): first[p] + n for p, n in counts.items()})
    summary["number"] += 1
    write_small_file(spark, f"{_index_path(path)}/ends-{summary['number'] % 2}.json", json.dumps(summary))
    planned = [{"topic": topic, "partition": p, "first_offset": first[p], "last_offset": first[p] + n - 1} for p, n in sorted(counts.items())]
    write_small_file(spark, own, "".join(json.dumps(r) + "\n" for r in planned))
    return first


def publish(
    values: DataFrame,
    path: str,
    batch: str,
    topic: str = schemas.USERS_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    timestamp: Column | None = None,
) -> DataFrame:
    """Append one message per row of `values` to the Parquet topic at `path`.

    `values` has a binary `value` column and optionally a binary `key`. Rows
    are spread round-robin over `partitions` (the producer's messages carry no
    key; a key is stored as data and does not choose the partition). Messages get offsets that are
    unique and rising within each partition, continuing after those already
    stored (found in the topic's offset index). Publishing the same `batch`
    again replaces that batch, at the offsets it had, also after later batches;
    a batch that has grown gets new ones. A write failure raises. Other columns
    of `values` are stored beside the messages, as a broker stores headers;
    readers of the topic do not see them.

    Returns the published messages, read back from storage.
    """
    spark = values.sparkSession
    key = F.col("key").cast("binary") if "key" in values.columns else F.lit(None).cast("binary")
    kept = [c for c in values.columns if c not in schemas.TOPIC_SCHEMA.fieldNames()]
    task = F.spark_partition_id()
    row = F.monotonically_increasing_id() - F.shiftleft(task.cast("bigint"), 33)
    tagged = values.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        task.alias("_task"),
        row.alias("_row"),
        F.pmod(row + task, F.lit(partitions)).cast("int").alias("partition"),
        *kept,
    )
    target = batch_path(path, batch)
    with staged(tagged, "publish") as messages:
        taken = messages.groupBy("_task", "partition").agg(F.count(F.lit(1)).alias("n"))
        counts = {r["partition"]: r["n"] for r in taken.groupBy("partition").agg(F.sum("n").alias("n")).collect()}
        first = _first_offsets(spark, path, topic, batch, counts)
        firsts = spark.createDataFrame(list(first.items()), "partition int, _first bigint")
        earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            taken.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .join(firsts, "partition")
            .select("_task", "partition", (F.col("_first") + F.col("_before")).alias("_start"))
        )
        numbered = messages.join(starts, ["_task", "partition"]).select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            "partition",
            # A task's rows go to the partitions in turn.
            (F.col("_start") + F.floor(F.col("_row") / partitions)).cast("bigint").alias("offset"),
            (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
            F.lit(CREATE_TIME).alias("timestampType"),
            *kept,
        )
        numbered.write.mode("overwrite").parquet(target)
    return read_topic(spark, target, topic)
