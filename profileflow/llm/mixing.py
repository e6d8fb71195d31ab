"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each a block of equally many words. The slots'
van der Corput points, mapped through the sources' cumulative shares, say which
source fills which slot, so that every stretch of the mix keeps to the weights.
Each source's documents are shuffled, laid end to end and cut into blocks; its
r-th slot takes its r-th block, starting over when the source is used up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profileflow.llm.tables import small_batches, with_package
from profileflow.plans.graph import stored

#: Words in a slot.
BLOCK = 1000
#: Documents of a source that one task puts in order, and slots that one row of work stands for.
PILE = 20_000

#: The number of words of column `text`: what lies between ASCII white space.
WORDS = r"size(filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != ''))"


def row_key(source: Column, text: Column) -> Column:
    """Tells apart rows of `documents` that have one id, or none. Rows that are equal in all three need no telling apart."""
    return F.xxhash64(text, F.isnull(text), source, F.isnull(source))


def source_targets(sizes: DataFrame, weights: list[int], total_share: float, most_repeats: int) -> DataFrame:
    """`sizes` (source, source_size) with the words that the mix takes of each source.

    Sources in code point order, null last, take the weights in turn. Together
    the targets make `total_share` of all words. A target stops at
    `most_repeats` times its source; what is left over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    # Sources fill up in the order of limit / weight. Taking out full ones raises the level that the
    # others share, taking out one with room lowers it: the right level is the highest.
    sizes = sizes.withColumn("limit", F.col("source_size") * float(most_repeats))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sizes = sizes.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return sizes.select("source", "source_size", target.alias("target"))


def reversed_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest `bits` bits of each value in reverse order: van der Corput points, in units of 2^-bits."""
    found = np.zeros_like(values)
    for b in range(bits):
        found |= ((values >> b) & 1) << (bits - 1 - b)
    return found


def points_before(slots: np.ndarray, low: int, high: int, bits: int) -> np.ndarray:
    """For each slot, how many earlier slots have their point in [low, high).

    The slots before one fall into a run for every set bit of its number. The
    points of a run are evenly spaced, so they are counted without listing them.
    """
    found = np.zeros_like(slots)
    for b in range(bits):
        first = reversed_bits((slots >> (b + 1)) << (b + 1), bits)
        step = 1 << (bits - b)
        below = lambda end: np.maximum(0, -((first - end) // step))
        found += ((slots >> b) & 1) * (below(high) - below(low))
    return found


def schedule(targets: DataFrame) -> DataFrame:
    """(source, slot, block, limit): which block of which source fills each slot, and how many of its words at most.

    Slots are numbered in the order of the mix, with gaps. A source has as many
    slots as its target fills; the last one is cut to the words still missing.
    """
    sized = targets.where("source_size > 0").withColumn("words", F.round("target").cast("bigint"))
    sized = sized.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK)).withColumn("rounds", F.expr("words div source_size"))
    sized = sized.withColumn("slots", F.expr(f"rounds * blocks + ceil((words % source_size) / {BLOCK})"))
    upto = F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last()))
    sized = sized.select("*", upto.alias("high"), F.sum("slots").over(Window.partitionBy()).alias("all")).where("slots > 0")
    runs = sized.withColumn("run", F.explode(F.expr(f"sequence(0L, slots - 1, {PILE}L)")))
    runs = runs.repartition("source", "run")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, bits = row["slots"], int(row["all"] - 1).bit_length()
                points = row["high"] - n + np.arange(row["run"], min(row["run"] + PILE, n))
                slots = reversed_bits(points, bits)
                ranks = points_before(slots, row["high"] - n, row["high"], bits)
                block, last = ranks % row["blocks"], ranks // row["blocks"] == row["rounds"]
                limit = np.where(last, np.minimum(BLOCK, row["words"] % row["source_size"] - block * BLOCK), BLOCK)
                source = pa.array([row["source"]] * len(slots), pa.string())
                yield pa.record_batch([source, pa.array(slots), pa.array(block), pa.array(limit)], ["source", "slot", "block", "limit"])

    return with_package(runs).mapInArrow(work, "source string, slot bigint, block bigint, limit bigint")


def laid_out(docs: DataFrame, seed: int) -> DataFrame:
    """`docs` (id, source, key, size) with start: the words of the source before the document, in shuffled order.

    Documents are dealt into piles of bounded size, so a large source is put in
    order by many tasks.
    """
    piles = F.ceil(F.col("documents") / PILE)
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents")).withColumnRenamed("source", "of")
    docs = docs.join(counts, F.expr("source <=> of")).withColumn("at", F.xxhash64("id", F.lit(seed)))
    docs = docs.withColumn("pile", F.pmod("at", piles)).drop("of", "documents")
    heights = docs.groupBy("source", "pile").agg(F.sum("size").alias("height"))
    below = F.sum("height").over(Window.partitionBy("source").orderBy("pile")) - F.col("height")
    heights = heights.select(F.col("source").alias("of"), F.col("pile").alias("in"), below.alias("below"))
    inside = F.sum("size").over(Window.partitionBy("source", "pile").orderBy("at", "id", "size", "key").rowsBetween(Window.unboundedPreceding, 0))
    docs = docs.withColumn("inside", inside - F.col("size"))
    return docs.join(heights, F.expr("source <=> of and pile = in")).select("id", "source", "key", "size", (F.col("below") + F.col("inside")).alias("start"))


def mix(docs: DataFrame, weights: list[int], total_share: float = 1.5, most_repeats: int = 2, seed: int = 7, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the mix itself.

    The first table has a row for every row of `docs`: id, source, key (of its
    text), size (words), start (its place in the shuffled source), source_size and target. The
    second lists what each slot takes: slot, source, id, key, start, from_word and
    to_word, the words of the document that are used. Documents without words
    are in no slot. A null source is a source. Reruns give the same mix.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    docs = stored(docs.select("id", "source", row_key(F.col("source"), F.col("text")).alias("key"), F.greatest(F.expr(WORDS), F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = stored(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_repeats), "targets")
    placed = stored(laid_out(docs, seed), "placed")
    blocks = F.explode(F.expr(f"sequence(start div {BLOCK}, (start + size - 1) div {BLOCK})"))
    parts = placed.where("size > 0").select("id", "source", "key", "size", "start", blocks.alias("block"))
    # Stored, so that Spark knows the size of the schedule, which grows with the words, when it plans the join.
    slots = stored(schedule(targets), "slots").toDF("of", "slot", "filled", "limit")
    parts = parts.join(slots, F.expr("source <=> of and block = filled"))
    from_word = F.greatest(F.lit(0), F.col("block") * BLOCK - F.col("start"))
    to_word = F.least(F.col("size"), F.col("block") * BLOCK + F.col("limit") - F.col("start"))
    parts = parts.select("slot", "source", "id", "key", "start", from_word.alias("from_word"), to_word.alias("to_word")).where("from_word < to_word")
    sized = placed.join(targets.withColumnRenamed("source", "of"), F.expr("source <=> of")).drop("of")
    return sized, parts


def words_taken(sized: DataFrame, parts: DataFrame) -> DataFrame:
    """`sized` with taken: the words of each document in the mix, repeats counted."""
    taken = parts.groupBy("id", "source", "start").agg(F.sum(F.expr("to_word - from_word")).alias("taken"))
    taken = taken.toDF("_id", "_source", "_start", "taken")
    sized = sized.join(taken, F.expr("id <=> _id and source <=> _source and start = _start and size > 0"), "left")
    return sized.withColumn("taken", F.coalesce("taken", F.lit(0))).drop("_id", "_source", "_start")


def mixed_texts(docs: DataFrame, parts: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix with its texts: slot, id, source, from_word, and text, the words of `docs` that each of the `parts` takes.

    Rows of the mix are read in the order of slot, from_word and id. Ids may be
    null or repeated: every row of `docs` gives its own words.
    """
    known = F.coalesce("id", F.lit(0)).alias("known")
    parts = parts.groupBy(known, "key").agg(F.collect_list(F.struct("slot", "id", "source", "from_word", "to_word")).alias("parts"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), row_key(F.col(source_col), F.col(text_col)).alias("key"), F.col(text_col).cast("binary").alias("text"))
    # The parts of equal rows are together, so one of the rows stands for all.
    texts = texts.select(known, "key", "text").dropDuplicates(["known", "key"]).join(parts, ["known", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for row in batch.to_pylist():
                starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", row["text"])] + [len(row["text"])]
                for x in row["parts"]:
                    if x["to_word"] < len(starts):
                        text = row["text"][starts[x["from_word"]] : starts[x["to_word"]]].decode()
                        rows.append((x["slot"], x["id"], x["source"], x["from_word"], text))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string())
            yield pa.record_batch([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)], ["slot", "id", "source", "from_word", "text"])

    return with_package(texts).mapInArrow(cut, "slot bigint, id bigint, source string, from_word bigint, text string")
