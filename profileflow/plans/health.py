"""Checks on a running pipeline: lag, lateness, changes and quality of stored rows, and the shape of responses."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow import schemas

POSITION = ["topic", "partition", "offset"]
#: Neighbouring offsets, or writes, that one task puts in order.
SLICE = 1_000_000


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer and partition of the topics it reads: last commit, latest offset and messages waiting.

    The commit with the largest commit_id counts, as a checkpoint may start
    over. Messages are counted once for all consumers: between the offsets that
    any of them has committed, and these few counts are then added up.
    """
    partition = ["topic", "partition"]
    last = commits.groupBy("consumer", *partition).agg(F.max_by(F.struct("committed_offset", "committed_at"), "commit_id").alias("last"))
    last = last.select("consumer", *partition, "last.*")
    levels = last.groupBy(*partition).agg(F.sort_array(F.collect_set("committed_offset")).alias("levels"))
    held = messages.select(*POSITION).distinct().join(levels, partition, "left")
    passed = F.size(F.filter(F.coalesce("levels", F.array().cast("array<bigint>")), lambda x: x < F.col("offset")))
    held = held.groupBy(*partition, passed.alias("passed")).agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("latest"))
    readers = commits.select("consumer", "topic").distinct()
    found = held.join(readers, "topic").join(last, ["consumer", *partition], "left").join(levels, partition, "left")
    own = F.when(F.col("committed_offset").isNull(), 0).otherwise(F.array_position("levels", F.col("committed_offset")))
    return found.groupBy("consumer", *partition, "committed_offset", "committed_at").agg(
        F.max("latest").alias("latest_offset"), F.sum(F.when(F.col("passed") >= own, F.col("n")).otherwise(0)).alias("waiting")
    )


def late_messages(messages: DataFrame, seconds: int = 3600) -> DataFrame:
    """Messages created more than `seconds` before the latest timestamp at lower offsets of their partition.

    A partition is cut into slices of offsets. Each slice needs only the latest
    timestamp of those before it, so a busy partition is shared by many tasks.
    """
    messages = messages.select(*POSITION, "timestamp").dropDuplicates(POSITION).withColumn("slice", F.expr(f"offset div {SLICE}"))
    key = ["topic", "partition", "slice"]
    slices = messages.groupBy(*key).agg(F.max("timestamp").alias("latest"))
    earlier = lambda order: Window.partitionBy("topic", "partition").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*key, F.max("latest").over(earlier("slice")).alias("before"))
    inside = Window.partitionBy(*key).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = messages.withColumn("inside", F.max("timestamp").over(inside)).join(slices, key)
    seen = seen.select(*POSITION, "timestamp", F.greatest("before", "inside").alias("latest_seen"))
    behind = F.unix_micros("latest_seen") - F.unix_micros("timestamp")
    return seen.where(behind > seconds * 1_000_000).withColumn("seconds_behind", behind / 1e6)


def table_changes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """One row per versioned write that changes the keyed table: id, version, change and changed_columns.

    `stored` is the table before all writes. Writes without an id are refused
    by the table and change nothing. A key's writes are cut into slices of
    versions, which hand their last row on, so that a key with very many writes
    is shared by many tasks.
    """
    names = schemas.TABLE_COLUMNS[1:]
    writes = writes.where("id is not null").dropDuplicates(["version"]).select("id", "version", F.struct(*names).alias("row"))
    low, high, n = writes.agg(F.min("version"), F.max("version"), F.count(F.lit(1))).first()
    span = max(1, ((high or 0) - (low or 0) + 1) // (n // SLICE + 1))
    writes = writes.withColumn("slice", F.expr(f"(version - {low or 0}L) div {span}L"))
    ends = writes.groupBy("id", "slice").agg(F.max_by("row", "version").alias("row"))
    ends = ends.unionByName(stored.select("id", F.lit(-1).cast("bigint").alias("slice"), F.struct(*names).alias("row")))
    ends = ends.select("id", "slice", F.lag("row").over(Window.partitionBy("id").orderBy("slice")).alias("handed"))
    before = F.lag("row").over(Window.partitionBy("id", "slice").orderBy("version"))
    found = writes.withColumn("before", before).join(ends.where("slice >= 0"), ["id", "slice"])
    found = found.withColumn("before", F.coalesce("before", "handed"))
    changed = F.array_compact(F.array(*[F.when(~F.col("row")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in names]))
    change = F.when(F.col("before").isNull(), "insert").otherwise("update")
    found = found.select("id", "version", change.alias("change"), changed.alias("changed_columns"))
    return found.where("change = 'insert' or size(changed_columns) > 0")


def column_quality(table: DataFrame) -> DataFrame:
    """Per column of `table`: nulls, blanks, padded and distinct values, the longest length and the most frequent value.

    Only U+0020 counts as a space. Values are counted first, so a value on very
    many rows costs one row per task. An empty table gives a row of zeros per column.
    """
    names = F.explode(F.array(*map(F.lit, table.columns))).alias("column_name")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns]))
    values = table.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    bare = F.trim("value")
    rows = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counts = values.groupBy("column_name").agg(
        rows(F.col("value").isNull()).alias("nulls"),
        rows(bare == "").alias("blanks"),
        rows((bare != "") & (bare != F.col("value"))).alias("padded"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    found = table.sparkSession.range(1).select(names).join(counts, "column_name", "left")
    found = found.withColumns({"top_value": F.col("top.value"), "top_rows": -F.col("top.n")}).drop("top")
    return found.na.fill(0, ["nulls", "blanks", "padded", "distinct_values", "top_rows"])


def document_shape(body: str | None) -> list[tuple[str, str]] | None:
    """The distinct (path, type) of all values in a JSON text, sorted; None if it is not one valid JSON value.

    Of a repeated key the last value counts. Texts nested too deeply for
    Python's parser count as invalid.
    """

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        left = [("$", json.loads(body, parse_int=float, parse_constant=refuse))] if body is not None else []
    except (ValueError, RecursionError):
        return None
    found = set()
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            left += [(f"{path}.{key}", x) for key, x in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", x) for x in value]
        kind = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}[type(value)]
        # Half of a surrogate pair can be escaped in JSON but not be written as UTF-8.
        found.add((path.encode(errors="replace").decode(), kind))
    return sorted(found) or None


def response_shapes(responses: DataFrame) -> DataFrame:
    """Per path and JSON type in the bodies: the responses that have it, and when it was first and last seen.

    Responses with a fetch error or an invalid body are left out. Most
    responses have one of a few shapes, so shapes are counted before they are
    taken apart into paths.
    """

    def shapes(bodies: pa.Array) -> pa.Array:
        found = [document_shape(x.as_py()) for x in bodies]
        return pa.array([x and [{"path": p, "type": t} for p, t in x] for x in found], pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))

    shape = F.arrow_udf(shapes, "array<struct<path: string, type: string>>")(F.col("body"))
    found = responses.where("error is null").select("request_id", "requested_at", shape.alias("shape"))
    found = found.dropDuplicates(["request_id"]).where("shape is not null")
    seen = [F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen")]
    found = found.groupBy("shape").agg(F.count(F.lit(1)).alias("responses"), *seen)
    found = found.select(F.explode("shape").alias("at"), "responses", "first_seen", "last_seen")
    return found.groupBy("at.path", "at.type").agg(F.sum("responses").alias("responses"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
