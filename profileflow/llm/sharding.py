"""Sharding by weighted rendezvous hashing.

Every record draws a number for every shard from a hash of its key and the
shard's number, and goes to the shard with the best draw. A draw does not
depend on the other shards, so one more shard takes records from all others and
moves none between them, and no table of places has to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profileflow.plans.graph import stored


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, of the record with this key. A shard gets a share of the keys in proportion to its weight.

    Keys are hashed as text, so an id has the same shard whatever integer type
    holds it. Null keys count as one key. Weights must be above 0.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    hashed = F.xxhash64(key.cast("string"))
    # -ln(u) / weight is the waiting time of an exponential clock; the first clock to ring wins in proportion to its rate.
    uniform = lambda shard: (F.shiftrightunsigned(F.xxhash64(hashed, shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
    draws = F.transform(F.array(*(F.lit(float(w)) for w in weights)), lambda weight, shard: F.struct((-F.ln(uniform(shard)) / weight).alias("wait"), shard.alias("shard")))
    return F.array_min(draws)["shard"]


def numbered(rows: DataFrame, group_col: str, order_cols: list[str], name: str = "slot") -> DataFrame:
    """`rows` with their place in their group, from 0 without gaps, in the order of `order_cols`.

    The rows are sorted as a whole and numbered by their place in the sorted
    files, so no task has to hold a group, however large it is. Rows that are
    equal in `order_cols` get neighbouring places in any order.
    """
    order = [group_col, *order_cols, "_row"]
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "unsorted")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
    rows = stored(rows.withColumn("_at", F.monotonically_increasing_id()), "sorted").withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy(F.col(group_col).alias("_group"), F.col("_part").alias("_of")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_group", "_of", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    rows = rows.join(starts, F.col(group_col).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return rows.withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_group", "_of", "_shift")


def write_shards(docs: DataFrame, path: str, weights: list[float], key_col: str = "doc_id") -> None:
    """Write `docs` as Parquet with one folder `shard=N` per shard that has rows, sorted by key.

    A large shard is written by many tasks. A column `shard` of `docs` is replaced.
    """
    docs = docs.withColumn("shard", shard_of(F.col(key_col), weights))
    docs.repartitionByRange("shard", key_col).sortWithinPartitions("shard", key_col).write.partitionBy("shard").parquet(path)
