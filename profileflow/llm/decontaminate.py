"""Benchmark decontamination: find test questions and answers inside training documents.

The windows of all benchmark texts form one Aho-Corasick automaton. Each
document is normalised and scanned once, whatever the number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.tables import with_package
from profileflow.plans.graph import stored

#: Bytes to normalised bytes: A-Z to a-z; digits, letters and all of non-ASCII text stay; the rest is a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Benchmark items in one automaton, about 100 KB each. More items are worked off in several passes over the documents.
ITEMS_PER_PASS = 2_000

SPANS = "array<struct<start: bigint, end: bigint>>"
HITS = f"row bigint, id bigint, n_words bigint, items array<string>, hits {SPANS}, places {SPANS}"


def normal_words(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 `text`: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(NORMAL).split()


def window_automaton(items: list[tuple[str, bytes]], window: int) -> ahocorasick.Automaton:
    """All windows of `window` words of the items (id, text); an item of fewer words is one window."""
    owners: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k : k + window]
            owners.setdefault(b" %s " % b" ".join(part), (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for text, (n, names) in owners.items():
        found.add_word(text.decode("latin-1"), (len(text), n, tuple(names)))
    if owners:
        found.make_automaton()
    return found


def scan(text: bytes | None, windows: ahocorasick.Automaton) -> tuple[int, set[str], list[tuple[int, int]], list[tuple[int, int]]]:
    """Of one text: its number of words, the items found, and where: merged runs of words, and of bytes of the original."""
    words = normal_words(text)
    if not words or not len(windows):
        return len(words), set(), [], []
    line = b" %s " % b" ".join(words)
    items: set[str] = set()
    runs: list[list[int]] = []
    ends = None
    for end, (length, n, names) in windows.iter(line.decode("latin-1")):
        if ends is None:
            ends = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        first = int(np.searchsorted(ends, end - length + 1))
        items.update(names)
        runs.append([first, first + n])
    merged: list[list[int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    if not merged:
        return len(words), items, [], []
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, stops = edges[::2], edges[1::2]
    return len(words), items, [tuple(x) for x in merged], [(int(starts[a]), int(stops[b - 1])) for a, b in merged]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """For every document: id, n_words, items found, hits (runs of word numbers) and places (the same runs as byte offsets in the text).

    A document without words, or null, has no hits; benchmark items without
    words never match. Items that repeat an id count as one. The benchmark is
    read to the driver in passes of `ITEMS_PER_PASS` items, each of which
    becomes one automaton, so memory stays bounded for any benchmark. Each row
    of `docs` gives a row, also if its id is null or repeated.
    """
    docs = docs.select(F.lit(0).cast("bigint").alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("binary")).where(f"`{item_col}` is not null")

    def one_pass(some: list[tuple[str, bytes]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(some)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = window_automaton(shared.value, window)
            for batch in batches:
                found = [scan(x.as_py(), windows) for x in batch.column("text")]
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                as_spans = lambda k: pa.array([[{"start": a, "end": b} for a, b in x[k]] for x in found], spans)
                yield pa.record_batch(
                    [batch.column("row"), batch.column("id"), pa.array([x[0] for x in found], pa.int64()), pa.array([sorted(x[1]) for x in found], pa.list_(pa.string())), as_spans(2), as_spans(3)],
                    ["row", "id", "n_words", "items", "hits", "places"],
                )

        return with_package(docs).mapInArrow(work, HITS)

    passes = [[tuple(x) for x in some] for some in batched(items.toLocalIterator(), ITEMS_PER_PASS)] or [[]]
    if len(passes) == 1:
        return one_pass(passes[0]).drop("row")
    # Stored with their numbers, so that every pass knows the rows by the same ones.
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    found = one_pass(passes[0])
    for more in passes[1:]:
        found = found.unionByName(one_pass(more).where("size(items) > 0"))
    joined = lambda c: F.array_sort(F.flatten(F.collect_list(c)))
    found = found.groupBy("row", "id").agg(F.max("n_words").alias("n_words"), F.array_distinct(joined("items")).alias("items"), joined("hits").alias("hits"), joined("places").alias("places"))
    return stored(found, "hits").select("id", "n_words", "items", merged_spans("hits"), merged_spans("places"))


def merged_spans(name: str):
    """A sorted column of spans with overlapping and touching ones joined."""
    return F.expr(
        f"""aggregate({name}, cast(array() as {SPANS}), (done, x) ->
              if(size(done) > 0 and x.start <= element_at(done, -1).end,
                 concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
                 concat(done, array(x))))"""
    ).alias(name)


def contamination(hits: DataFrame, words_per_hit: int = 20) -> DataFrame:
    """`hits` with n_hit, the words inside benchmark windows, and contaminated: at least one hit in every `words_per_hit` words."""
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda done, x: done + x["end"] - x["start"])
    hits = hits.withColumn("n_hit", n_hit)
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
