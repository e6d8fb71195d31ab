"""Consumer transforms: from topic messages to rows of the keyed table.

The chain is four projections (cast the value to text, parse it against a
fixed schema, promote the fields, set the id) plus a by-name conform step.
The id inputs (topic, partition, offset) are taken before the value is
decoded, so a stable id survives the projection that drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow import schemas
from profileflow.functions.ids import random_id, stable_message_id
from profileflow.functions.json_codec import decode_value as decode_value_col
from profileflow.functions.json_codec import parse_record

# Message position columns, which name one message in a topic.
POSITION = ("topic", "partition", "offset")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); exact copies of a message row are one message."""
    return messages.dropDuplicates(list(POSITION))


def decode_value(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The value bytes as UTF-8 text; every other source column is dropped unless kept."""
    return messages.select(*keep, decode_value_col(F.col("value")).alias("value"))


def parse_json(
    decoded: DataFrame, schema: T.StructType = schemas.PARSED_SCHEMA, keep: tuple[str, ...] = (), options=None
) -> DataFrame:
    """Parse `value` permissively into a `data` struct; no message is ever rejected."""
    return decoded.select(*keep, parse_record(F.col("value"), schema, options).alias("data"))


def expand_record(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Promote the fields of `data` to top-level columns; metadata is not kept."""
    return parsed.select(*keep, "data.*")


def assign_id_stable(rows: DataFrame, topic_col: str = "topic") -> DataFrame:
    """Replace `id` with the version-5 UUID of the row's topic, partition and offset."""
    return rows.withColumn("id", stable_message_id(F.col(topic_col), F.col("partition"), F.col("offset")))


def assign_id_random(rows: DataFrame) -> DataFrame:
    """Replace `id` with a fresh random UUID per row; replays and copies then become new rows."""
    return rows.withColumn("id", random_id())


def conform_to_table(rows: DataFrame, schema: T.StructType = schemas.TABLE_SCHEMA) -> DataFrame:
    """Columns of `schema`, in its order, taken from `rows` by name.

    A table column missing from `rows` becomes a typed null; extra columns are
    dropped. Names decide, never positions, so columns of the same type cannot
    be swapped silently.
    """
    present = set(rows.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def messages_to_rows(
    messages: DataFrame,
    parse_schema: T.StructType = schemas.PARSED_SCHEMA,
    table_schema: T.StructType = schemas.TABLE_SCHEMA,
    id_mode: str = "stable",
    options: dict | None = None,
) -> DataFrame:
    """The whole consumer projection: decode, parse, expand, set the id, conform.

    ``id_mode="stable"`` derives the id from the message position, so a replay
    or a copy writes the same key; ``"random"`` gives every row a fresh UUID.
    Any `id` inside the value is ignored either way.
    """
    if id_mode not in ("stable", "random"):
        raise ValueError(f"id_mode must be 'stable' or 'random', not {id_mode!r}")
    keep = POSITION if id_mode == "stable" else ()
    rows = expand_record(parse_json(decode_value(messages, keep), parse_schema, keep, options), keep)
    rows = assign_id_stable(rows) if id_mode == "stable" else assign_id_random(rows)
    return conform_to_table(rows, table_schema)
