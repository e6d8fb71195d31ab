"""Exact repeated passages by suffix arrays, and their removal.

A suffix array of a whole corpus fits no machine, so texts are first cut into
neighbourhoods of anchors. An anchor is the run of `ANCHOR` bytes with the
smallest hash within `least` bytes, so equal passages of that length have equal
anchors, at equal places. Neighbourhoods that are equal as a whole are settled
by their hash. Those that share an anchor but differ otherwise, as at the ends
of a repeated passage, meet in an enhanced suffix array, whose common-prefix
intervals are the repeats with all their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow.llm.minima import smallest_of_some_span
from profileflow.llm.simhash import group_starts, whole_groups
from profileflow.llm.tables import small_batches, with_package
from profileflow.plans.graph import stored

ANCHOR = 32
#: Neighbourhoods with one anchor that a single suffix array takes. Above that, each passage is compared by itself.
CROWD = 20_000
#: Bytes of a text worked on at once.
PIECE = 1 << 22


def anchors(text: bytes, least: int) -> np.ndarray:
    """Where the anchors of `text` start: for every `least` bytes, each smallest run of `ANCHOR` bytes inside."""
    if len(text) < least:
        return np.zeros(0, dtype=np.int64)
    found, span = [], least - ANCHOR + 1
    for at in range(0, len(text) - least + 1, PIECE):
        hashes = np.frombuffer(text[at : at + PIECE + least - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        step = 1
        while step < ANCHOR:
            hashes, step = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:], step * 2
            hashes ^= hashes >> np.uint64(31)
        found.append(at + np.flatnonzero(smallest_of_some_span(hashes, span)))
    return np.unique(np.concatenate(found))


def anchor_rows(docs: DataFrame, least: int) -> DataFrame:
    """(anchor, around, id, start, low, high, known) for every anchor of every text.

    `around` is the hash of the neighbourhood [low, high), which holds all
    passages of `least` bytes that the anchor stands for. Neighbourhoods that
    repeat within a batch are known to be repeats right away and are dealt out
    evenly.
    """
    reach = least - ANCHOR

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2000):
            rows = []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or b""
                for at in anchors(text, least).tolist():
                    low, high = max(0, at - reach), min(len(text), at + least)
                    rows.append((xxhash.xxh3_64_intdigest(text[at : at + ANCHOR]), xxhash.xxh3_64_intdigest(text[low:high], at - low), i, at, low, high))
            anchor, around = (np.array([x[k] for x in rows], dtype=np.uint64) for k in (0, 1))
            ids, at, low, high = (np.array([x[k] for x in rows], dtype=np.int64) for k in (2, 3, 4, 5))
            order = np.lexsort((at, ids, around))
            known = np.zeros(len(rows), dtype=bool)
            known[order[1:]] = around[order[1:]] == around[order[:-1]]
            anchor = np.where(known, around ^ (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), anchor)
            columns = [anchor.view(np.int64), around.view(np.int64), ids, at, low, high, known]
            yield pa.record_batch([pa.array(x) for x in columns], ["anchor", "around", "id", "start", "low", "high", "known"])

    return with_package(docs).mapInArrow(work, "anchor bigint, around bigint, id bigint, start bigint, low bigint, high bigint, known boolean")


def intervals(prefixes: np.ndarray, before: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Maximal repeats as (first, last, length) over a suffix array, by one scan with a stack.

    `prefixes[k]` is the length that suffixes k - 1 and k have in common. An
    interval whose suffixes all follow the same byte (`before`, negative for
    none) is part of a longer repeat and is left out.
    """
    found: list[tuple[int, int, int]] = []
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))])
    stack: list[tuple[int, int]] = []
    for k, shared in enumerate([*prefixes[1:].tolist(), 0], 1):
        first = k - 1
        while stack and stack[-1][1] > shared:
            first, length = stack.pop()
            if changes[k - 1] > changes[first]:
                found.append((first, k - 1, length))
        if shared >= least and (not stack or stack[-1][1] < shared):
            stack.append((first, shared))
    return found


def repeats_within(texts: list[bytes], owners: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """Rows (id, start, end): for each place that starts a maximal repeat of at least `least` bytes, the longest one that also starts earlier.

    `owners` and `starts` say which document each text is from and where it begins there.
    """
    sizes = np.array([len(x) for x in texts])
    width = int(sizes.max())
    table = np.zeros((len(texts), width + 1), dtype=np.uint8)
    for k, x in enumerate(texts):
        table[k, 1 : len(x) + 1] = np.frombuffer(x, np.uint8)
    # Only suffixes whose first bytes occur twice can be in an interval.
    hashes, step = table[:, 1:].astype(np.uint64) + np.uint64(1), 1
    while step * 2 <= least:
        hashes, step = hashes[:, :-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[:, step:], step * 2
        hashes ^= hashes >> np.uint64(31)
    rest = least - step
    if rest:
        hashes = hashes[:, : hashes.shape[1] - rest] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[:, rest:]
    row, at = np.nonzero(np.arange(hashes.shape[1])[None, :] + least <= sizes[:, None])
    _, which, counts = np.unique(hashes[row, at], return_inverse=True, return_counts=True)
    row, at = row[counts[which] > 1], at[counts[which] > 1]
    if not len(row):
        return np.zeros((0, 3), dtype=np.int64)
    padded = np.concatenate([table, np.zeros((len(texts), width), dtype=np.uint8)], axis=1)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)
    order = np.argsort(np.ascontiguousarray(suffixes[row, at + 1]).view(f"S{width}").ravel(), kind="stable")
    row, at = row[order], at[order]
    prefixes = np.zeros(len(row), dtype=np.int64)
    for lo in range(1, len(row), 50_000):
        hi = min(lo + 50_000, len(row))
        differ = suffixes[row[lo:hi], at[lo:hi] + 1] != suffixes[row[lo - 1 : hi - 1], at[lo - 1 : hi - 1] + 1]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        prefixes[lo:hi] = np.minimum(same, np.minimum(sizes[row[lo:hi]] - at[lo:hi], sizes[row[lo - 1 : hi - 1]] - at[lo - 1 : hi - 1]))
    before = np.where(at > 0, table[row, at].astype(np.int64), -1)
    ids, places = owners[row], starts[row] + at
    order = np.lexsort((places, ids))
    rank = np.zeros(len(row), dtype=np.int64)
    rank[order[1:]] = np.cumsum((ids[order[1:]] != ids[order[:-1]]) | (places[order[1:]] != places[order[:-1]]))
    longest = np.zeros(len(row), dtype=np.int64)
    # Intervals come from the inside out, so a longer repeat is there before a shorter one around it.
    for first, last, length in intervals(prefixes, before, least):
        inside, ranks = longest[first : last + 1], rank[first : last + 1]
        inside[(inside == 0) & (ranks != ranks.min())] = length
    again = longest > 0
    return np.stack([ids[again], places[again], places[again] + longest[again]], axis=1)


def merged(spans: np.ndarray) -> np.ndarray:
    """Rows (id, start, end) with overlapping and touching spans of an id joined, in order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    ids, starts, ends = spans.T
    new_id = np.concatenate([[True], ids[1:] != ids[:-1]])
    # Ids take their turn far apart from each other, so that one running maximum serves them all.
    shift = np.cumsum(new_id) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate([[True], (starts + shift)[1:] > reach[:-1]])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(spans)) - 1
    return np.stack([ids[firsts], starts[firsts], reach[lasts] - shift[lasts]], axis=1)


def packed(docs: DataFrame) -> DataFrame:
    """(id, packed) with compressed texts, for a shuffle."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.record_batch([batch.column("id"), pa.array([press.compress(x.as_py() or b"") for x in batch.column("text")], pa.binary())], ["id", "packed"])

    return with_package(docs).mapInArrow(work, "id bigint, packed binary")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """(id, packed, spans): the texts of the documents that have `spans`, with all of theirs."""
    columns = [c for c in spans.columns if c != "id"]
    return packed(docs).join(spans.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("spans")), "id")


def partly_equal(docs: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """Repeats (id, start, end) between neighbourhoods that share an anchor but are not equal as a whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for row in batch.to_pylist():
                text = zstandard.decompress(row["packed"]) if row["packed"] else b""
                rows += [(x["anchor"], row["id"], x["low"], text[x["low"] : x["high"]]) for x in row["spans"]]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)], ["anchor", "id", "start", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["anchor"]):
            found = [np.zeros((0, 3), dtype=np.int64)]
            ids, starts, texts = rows.column("id").to_numpy(), rows.column("start").to_numpy(), rows.column("text").to_pylist()
            edges = group_starts(rows, ["anchor"])
            for lo, hi in zip(edges, [*edges[1:], len(ids)], strict=True):
                if hi - lo > 1:
                    found.append(repeats_within(texts[lo:hi], ids[lo:hi], starts[lo:hi], least))
            yield pa.record_batch([pa.array(x) for x in merged(np.concatenate(found)).T], ["id", "start", "end"])

    rows = with_spans(docs, places).mapInArrow(cut, "anchor bigint, id bigint, start bigint, text binary")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id bigint, start bigint, end bigint")


def equal_strings(docs: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """Repeats (id, start, end) of exactly `least` bytes in neighbourhoods whose anchor is too common for one suffix array.

    However often a string occurs, no task holds all its places: the first one
    is an aggregate, and Spark can split the join that marks the others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = set()
            for row in batch.to_pylist():
                text = zstandard.decompress(row["packed"]) if row["packed"] else b""
                for at in {at for x in row["spans"] for at in range(x["low"], x["high"] - least + 1)}:
                    rows.add((xxhash.xxh3_64_intdigest(text[at : at + least]) - (1 << 63), row["id"], at))
            rows = list(rows)
            yield pa.record_batch([pa.array([x[k] for x in rows], pa.int64()) for k in range(3)], ["string", "id", "start"])

    rows = stored(with_spans(docs, places).mapInArrow(cut, "string bigint, id bigint, start bigint"), "strings")
    place = F.struct("id", "start")
    first = rows.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = rows.join(stored(first.select("string", "first"), "first"), "string").where(place != F.col("first"))
    return later.select("id", "start", (F.col("start") + least).alias("end"))


def repeated_passages(docs: DataFrame, least: int = 100) -> DataFrame:
    """(id, start, end): byte ranges of `docs` (id, text) made of passages of at least `least` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. Ranges may overlap; together they cover all such passages.
    """
    group = Window.partitionBy("anchor")
    rows = anchor_rows(docs, least).withColumn("before", F.lag("around").over(group.orderBy("around", "id", "start")))
    rows = rows.withColumn("again", F.col("known") | F.col("before").eqNullSafe(F.col("around")))
    kinds = F.sum(F.when(~F.col("again"), 1).otherwise(0)).over(group)
    rows = stored(rows.withColumn("kinds", kinds).where("again or kinds > 1").drop("before", "around"), "anchors")
    whole = rows.where("again").select("id", F.col("low").alias("start"), F.col("high").alias("end"))
    places = rows.where("not again").select("id", "anchor", "low", "high", "kinds")
    few = partly_equal(docs, places.where(F.col("kinds") <= CROWD).drop("kinds"), least)
    crowded = places.where(F.col("kinds") > CROWD).drop("kinds")
    return whole.unionByName(few) if crowded.isEmpty() else whole.unionByName(few).unionByName(equal_strings(docs, crowded, least))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 100) -> DataFrame:
    """For every row of `docs`: id, n_bytes, spans (the removed byte ranges, merged), kept_sha256 and kept.

    Every byte of the UTF-8 text goes that lies in a passage of `least` bytes
    which also starts earlier. kept holds the bytes that are left where
    something was removed, else null: the text stays as it is. Null texts are
    empty. Rows that repeat an id are one document with one text; rows without
    an id stay whole.
    """
    all_docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    docs = all_docs.where("id is not null")
    spans = stored(repeated_passages(docs, least), "repeats")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for row in batch.to_pylist():
                text = zstandard.decompress(row["packed"])
                spans = merged(np.array([(0, x["start"], x["end"]) for x in row["spans"]], dtype=np.int64))[:, 1:].tolist()
                edges = [0, *(e for x in spans for e in x), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"id": row["id"], "spans": [{"start": a, "end": b} for a, b in spans], "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, kept_type)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kept_type = pa.schema([("id", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary()), ("kept_sha256", pa.string())])
    cut = with_spans(docs, spans).mapInArrow(work, "id bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, kept_sha256 string")
    whole = all_docs.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    found = whole.join(cut, "id", "left")
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return found.select("id", "n_bytes", F.coalesce("spans", empty).alias("spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept")
