"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits, and similar
documents differ in few of them. Pairs within `max_bits` are found by the
pigeonring principle: cut both fingerprints into max_bits + 1 segments, laid
out as a ring. If the whole differs in at most max_bits bits, some segment
starts a chain in which the first l segments differ in at most l - 1 bits, for
every l. So the first segment is equal and the next has at most one differing
bit, which gives the join keys; the rest of the chain is tested before the
full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.tables import with_package
from profileflow.plans.graph import connected_components, stored

BITS = 64
#: Parts of the second segment of a chain; one differing bit leaves all but one of them equal.
PARTS = 4
#: Fingerprints compared with each other in one piece of work.
BLOCK = 4096
#: Shingles hashed at once, which bounds the memory for a long text.
CHUNK = 100_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of UTF-8 `text`: A-Z lower-cased, words between ASCII white space, repeats counted.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed
    42). A text with fewer words than a shingle is one shingle; a text without
    words, or none, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, CHUNK):
        some = words[at : min(at + CHUNK, n) + shingle - 1]
        grams = zip(*(some[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) for every row of `docs`; the 64 bits are held in a signed BIGINT."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column("text")]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return with_package(docs).mapInArrow(work, "id bigint, fingerprint bigint")


def chain_holds(differing: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether some ring chain of the XORed fingerprints keeps to its budget at every length."""
    n = max_bits + 1
    cuts = segment_cuts(max_bits)
    counts = [np.bitwise_count((differing >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1)) for lo, hi in cuts]
    found = np.zeros(len(differing), dtype=bool)
    for first in range(n):
        total, holds = np.zeros(len(differing), dtype=np.int64), np.ones(len(differing), dtype=bool)
        for length in range(1, n):
            total += counts[(first + length - 1) % n]
            holds &= total * n <= length * max_bits
        found |= holds
    return found


def segment_cuts(max_bits: int) -> list[tuple[int, int]]:
    """The bit range of each of the max_bits + 1 segments."""
    n = max_bits + 1
    return [(BITS * k // n, BITS * (k + 1) // n) for k in range(n)]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions (i, j) of linked fingerprints, just enough to connect all that are linked directly or through others."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            differing = prints[left] ^ prints[at]
            near = chain_holds(differing, max_bits)
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            links += [(at, x) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (a, b) that connect the rows (id, fingerprint) within `max_bits` of each other; fingerprints must be distinct.

    A join key that many fingerprints share is worked off in pairs of blocks,
    and each pair yields a spanning forest instead of all its links.
    """
    if max_bits < 1:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    bits = lambda lo, hi: F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
    cuts, keys = segment_cuts(max_bits), []
    for k, (lo, hi) in enumerate(cuts):
        then, end = cuts[(k + 1) % len(cuts)]
        for part in range(PARTS):
            without = [then + (end - then) * x // PARTS for x in (part, part + 1)]
            keys.append(F.xxhash64(F.lit(k * PARTS + part), bits(lo, hi), bits(then, without[0]) if without[0] > then else F.lit(0), bits(without[1], end) if end > without[1] else F.lit(0)))
    keyed = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    crowded = keyed.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    keyed = keyed.join(crowded, "key").withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keyed = keyed.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "fingerprint")
    group = ["key", "low", "high"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, group):
            starts = group_starts(rows, group)
            ids, values = rows.column("id").to_numpy(), rows.column("fingerprint").to_numpy().view(np.uint64)
            links = []
            for lo, hi in zip(starts, [*starts[1:], len(ids)], strict=True):
                links += [(ids[lo + i], ids[lo + j]) for i, j in spanning_links(values[lo:hi], max_bits)]
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    dealt = with_package(keyed).repartition(*group).sortWithinPartitions(*group)
    return dealt.mapInArrow(work, "a bigint, b bigint")


def group_starts(rows: pa.Table, group: list[str]) -> list[int]:
    """Where each run of equal `group` values begins in sorted `rows`."""
    new = np.ones(rows.num_rows, dtype=bool)
    if rows.num_rows:
        new[1:] = False
        for name in group:
            values = rows.column(name).to_numpy()
            new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new).tolist()


def whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches, whose ends may cut a group."""
    rest: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = (pa.concat_tables([rest, rows]) if rest is not None else rows).combine_chunks()
        if not rows.num_rows:
            continue
        last = group_starts(rows, group)[-1]
        if last:
            yield rows.slice(0, last)
        rest = rows.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component) for every row: component is the smallest id linked directly or through others.

    Two rows are linked if their fingerprints differ in at most `max_bits`
    bits; equal fingerprints, that of empty texts too, are linked. Rows that
    repeat an id stay as they are. A null id is never a component: such a row
    takes the component of rows like it, or null if there are none.
    """
    found = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = stored(found.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null"), "distinct")
    links = connected_components(near_links(first, max_bits)).withColumnRenamed("node", "id")
    classes = first.join(links, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return found.join(classes, "fingerprint", "left").select("id", "fingerprint", "component")
