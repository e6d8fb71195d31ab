"""Hourly price bars per symbol, kept up to date from a topic of ticks.

A batch adds bars of its own ticks; bars of the same hour are combined when
read, so a late tick corrects the bar of its hour. Messages that arrive again
are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from profileflow.functions.json_codec import TIMESTAMP_OPTIONS, decode_value, encode_record, parse_record
from profileflow.session import staged
from profileflow.streaming.runner import run_available
from profileflow.streaming.state import SinkState, read_added
from profileflow.streaming.traffic import POSITION, first_deliveries

TICK_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
    ]
)
SEEN = "topic string, partition int, offset bigint, hour timestamp_ntz"
_TICK = "struct<ts: timestamp_ntz, tick_id: bigint, price: double>"
BARS = f"symbol string, hour timestamp_ntz, first {_TICK}, last {_TICK}, high double, low double, ticks bigint"


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Message values of `ticks` (tick_id, symbol, ts, price). Ticks without a symbol, time or price are left out."""
    whole = ticks.where("symbol is not null and ts is not null and price is not null and not isnan(price)")
    return whole.select(encode_record([F.col(f.name) for f in TICK_SCHEMA.fields], TIMESTAMP_OPTIONS).alias("value"))


def combined(bars: DataFrame) -> DataFrame:
    """One bar per symbol and hour, whatever number of parts it comes in."""
    return bars.groupBy("symbol", "hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("ticks").alias("ticks")
    )


def add_ticks(messages: DataFrame, path: str, batch: str) -> None:
    """Add the bars of those `messages` that no earlier batch brought to the bars at `path`."""
    state = SinkState(messages.sparkSession, path, batch)
    ticks = messages.select(*POSITION, parse_record(decode_value(F.col("value")), TICK_SCHEMA, TIMESTAMP_OPTIONS).alias("t")).select(*POSITION, "t.*")
    hour = F.expr("ts - make_dt_interval(0, 0, minute(ts), extract(second from ts))")
    ticks = ticks.where("symbol is not null and ts is not null and price is not null").withColumn("hour", hour).dropDuplicates(POSITION)
    with staged(ticks, "ticks") as ticks:
        new = first_deliveries(ticks, state, SEEN)
        tick = F.struct("ts", "tick_id", "price")
        parts = new.select("symbol", "hour", tick.alias("first"), tick.alias("last"), F.col("price").alias("high"), F.col("price").alias("low"), F.lit(1).cast("bigint").alias("ticks"))
        state.earlier("bars", BARS, combined)
        state.add("bars", combined(parts))
        state.add("seen", new.select(*POSITION, "hour"))


def run_price_bars(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Take every tick available now into the bars at `path`, resuming from `checkpoint`."""
    return run_available(messages, lambda batch, name: add_ticks(batch, path, name), checkpoint)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """The bars so far: open, high, low and close per symbol and hour, with the close of the symbol's bar before."""
    earlier = Window.partitionBy("symbol").orderBy("hour")
    bars = combined(read_added(spark, path, "bars", BARS)).select("symbol", "hour", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "ticks")
    return bars.withColumn("previous_close", F.lag("close").over(earlier))
