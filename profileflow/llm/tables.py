"""Helpers shared by the corpus operators: landed tables, stored intermediate ones, and work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from profileflow.session import ship_package


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_package(df: DataFrame) -> DataFrame:
    """`df` unchanged, once executors can import this package for the Python functions mapped over it."""
    ship_package(df.sparkSession, __name__.partition(".")[0])
    return df


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, for work that turns rows with long texts or lists into Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def runs_of_size(texts: pa.Array, most: int) -> list[tuple[int, int]]:
    """(start, end) of runs of rows whose texts have about `most` bytes together. A longer text is in a run with few others."""
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return list(zip(cuts, cuts[1:], strict=False)) if len(texts) else []
