"""What a streaming sink remembers from one micro-batch to the next.

The files stay bounded however long a stream runs. Rows that each batch adds
go to one of a fixed number of slots, and every `SLOTS` batches the older ones
are merged into one base. Rows that each batch hands on to the next replace
those of the batch before the last. Batches are numbered in the order in which
they first ran; a replayed batch gets its number again and reads and writes the
same places, so a failure at any point changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.session import path_exists, read_small_file, write_small_file

#: Batches whose rows are kept apart before they are merged.
SLOTS = 32


def _unmerged(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


class SinkState:
    """The state at `path` as micro-batch `batch` finds it. One sink writes it, one batch at a time."""

    def __init__(self, spark: SparkSession, path: str, batch: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        last = self._last_batch(spark, self.path)
        self.number = last["number"] + (last["batch"] != batch)
        if last["batch"] != batch:
            # The file of the batch before the last is replaced: one of the two is whole at any time.
            write_small_file(spark, f"{self.path}/batch-{self.number % 2}.json", json.dumps({"batch": batch, "number": self.number}))

    @staticmethod
    def _last_batch(spark: SparkSession, path: str) -> dict:
        found = [{"batch": None, "number": -1}]
        for name in ("batch-0.json", "batch-1.json"):
            text = read_small_file(spark, f"{path}/{name}")
            if text and text.endswith("}"):
                found.append(json.loads(text))
        return max(found, key=lambda x: x["number"])

    def carried(self, name: str, schema: str) -> DataFrame:
        """The rows that the batch before this one handed on."""
        path = f"{self.path}/{name}/carried-{(self.number - 1) % 2}"
        return self.spark.read.schema(schema).parquet(path) if self.number else self.spark.createDataFrame([], schema)

    def carry(self, name: str, rows: DataFrame) -> None:
        """Hand `rows` on to the next batch."""
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.path}/{name}/carried-{self.number % 2}")

    def earlier(self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame] = _unmerged) -> DataFrame:
        """All rows that earlier batches added. `merge` says how older ones are stored together: sorted for reading parts of them, or summed up."""
        if self.number and self.number % SLOTS == 0:
            # A replay merges the same slots: these are not used again before the next merge.
            merge(_rows(self.spark, self.path, name, schema, self.number - SLOTS, self.number)).write.mode("overwrite").parquet(_base(self.path, name, self.number))
        return _rows(self.spark, self.path, name, schema, self.number - self.number % SLOTS, self.number)

    def add(self, name: str, rows: DataFrame) -> None:
        """Keep `rows` for all later batches. Needs `earlier` to have been called by this batch."""
        rows = rows.withColumn("_number", F.lit(self.number)).hint("rebalance")
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/slot-{self.number % (2 * SLOTS)}")


def _base(path: str, name: str, number: int) -> str:
    return f"{path}/{name}/base-{number // SLOTS % 2}"


def _rows(spark: SparkSession, path: str, name: str, schema: str, start: int, end: int) -> DataFrame:
    """The base as of batch `start`, and what the batches from there to before `end` added."""
    found = spark.read.schema(schema).parquet(_base(path, name, start)) if start else spark.createDataFrame([], schema)
    slots = [slot for n in range(start, end) if path_exists(spark, slot := f"{path}/{name}/slot-{n % (2 * SLOTS)}")]
    if slots:
        # A batch that failed may have left a slot with rows of long ago.
        added = spark.read.schema(f"{schema}, _number int").parquet(*slots).where(F.col("_number").between(start, end - 1))
        found = found.union(added.drop("_number"))
    return found


def read_added(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """All rows that the batches of a state added so far."""
    path = path.rstrip("/")
    number = SinkState._last_batch(spark, path)["number"]
    # A batch that merges slots may not be done with it; the base before and all slots since are still there.
    start = max(0, number - (number % SLOTS or SLOTS))
    return _rows(spark, path, name, schema, start, number + 1)
