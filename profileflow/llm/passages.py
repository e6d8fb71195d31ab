"""Near-duplicate passages by compact windows over token min-hashes.

The tokens of a document are its shingles of five words. All runs of tokens
whose smallest hash is that of the same token form a compact window, which the
Cartesian tree over the hashes delimits. So a few windows stand for all runs of
a document. Passages that are alike have a long run in common, however their
differences lie, and so a window with the same key. The surroundings of each
window hold all passages around it: equal surroundings are settled as one, and
the different ones under a key are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow.llm.minima import slide
from profileflow.llm.simhash import group_starts, whole_groups
from profileflow.llm.tables import small_batches, with_package
from profileflow.plans.graph import connected_components, stored
from profileflow.session import staged

SHINGLE = 5
#: Hash functions that give windows. A run in common has the same windows under each, so one is enough.
HASHES = 1
SIMILARITY = 0.8
#: Different surroundings of one key that are compared with each other in one piece of work.
BLOCK = 4096

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


def shingles(text: bytes | None) -> np.ndarray:
    """A hash for every five neighbouring words of UTF-8 `text`; words lie between ASCII white space, A-Z lower-cased."""
    words = (text or b"").lower().split()
    if len(words) < SHINGLE:
        return np.zeros(0, dtype=np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found = single[: len(words) - SHINGLE + 1].copy()
    for k in range(1, SHINGLE):
        found = (found ^ (found >> np.uint64(29))) * ODD[0] + single[k : len(words) - SHINGLE + 1 + k]
    return found ^ (found >> np.uint64(32))


def least_common(width: int) -> int:
    """How many tokens two passages of `width` tokens that are alike have in common: with c, their similarity is c / (2 width - c)."""
    return int(np.ceil(2 * width * SIMILARITY / (1 + SIMILARITY) - 1e-9))


def common_run(width: int) -> int:
    """Length of a run of tokens that two passages of `width` tokens have in common if they are alike.

    Words changed, put in, left out or moved between two common runs cost a
    passage at least SHINGLE - 1 tokens, which bounds the number of runs.
    """
    least = least_common(width)
    return -(-least // ((width - least) // (SHINGLE - 1) + 1))


def compact_windows(tokens: np.ndarray, width: int) -> list[np.ndarray]:
    """Arrays (key, place, first, last) of the compact windows of `tokens`; key is the smallest hash with the number of the hash function.

    The runs of `width` tokens that start from first to last all have their
    smallest hash at that place, the leftmost of equal ones. These are the nodes
    of the Cartesian tree whose subtrees span `width` tokens or more. Sliding
    minima give them in order, without building the lower part of the tree.
    """
    if len(tokens) < width:
        return [np.zeros(0, dtype=np.int64)] * 4
    hashes = tokens[None, :] * ODD[:HASHES, None]
    hashes ^= hashes >> np.uint64(32)
    hashes *= ODD[::-1][:HASHES, None]
    # The place in the lowest bits tells equal hashes apart.
    bits = np.uint64((1 << max(24, len(tokens).bit_length())) - 1)
    smallest = slide((hashes & ~bits) | np.arange(len(tokens), dtype=np.uint64), width, np.minimum)
    new = np.ones(smallest.shape, dtype=bool)
    new[:, 1:] = smallest[:, 1:] != smallest[:, :-1]
    starts = np.flatnonzero(new)
    function, first = np.divmod(starts, smallest.shape[1])
    last = np.append(starts[1:], new.size) - 1 - function * smallest.shape[1]
    place = (smallest.ravel()[starts] & bits).astype(np.int64)
    key = (hashes[function, place] & ~np.uint64(HASHES - 1)) | function.astype(np.uint64)
    return [key.view(np.int64), place, first, last]


def thinned(key: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """Which windows to keep where a text repeats one phrase over and over: about one for `width` tokens, instead of one for each time."""
    again = np.concatenate([[False], key[1:] == key[:-1]])
    start = place[np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))]
    step = (place - start) // width
    inside = again & np.append(again[1:], False)
    return ~inside | np.concatenate([[True], step[1:] != step[:-1]])


def surroundings(tokens: np.ndarray, places: list[int], width: int) -> Iterator[tuple[int, bytes]]:
    """(digest, tokens) around each place: all passages of `width` tokens that hold it. The digest tells where the place is, too."""
    short = tokens.astype("<u4").tobytes()
    for place in places:
        low = max(0, place - width + 1)
        text = short[4 * low : 4 * (place + width)]
        yield xxhash.xxh3_64_intdigest(text, place - low) - (1 << 63), text


def window_rows(docs: DataFrame, width: int) -> DataFrame:
    """(key, same, id, place, last) for the compact windows of `docs` (id, text).

    Rows with equal `same` have equal surroundings. `last` is the start of the
    last passage of `width` tokens that holds the place.
    """
    kinds = {"key": pa.int64(), "same": pa.int64(), "id": pa.int64(), "place": pa.int32(), "last": pa.int32()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2000):
            parts = [[np.zeros(0, dtype=np.int64)] * len(kinds)]
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                tokens = shingles(text.as_py())
                if len(tokens) >= width:
                    key, place, *_ = compact_windows(tokens, common_run(width))
                    kept = thinned(key, place, common_run(width))
                    key, place = key[kept], place[kept]
                    same = np.fromiter((x for x, _ in surroundings(tokens, place.tolist(), width)), np.int64, len(place))
                    parts.append([key, same, np.full(len(key), i), place, np.minimum(place, len(tokens) - width)])
            yield pa.record_batch([pa.array(np.concatenate(x), kind) for x, kind in zip(zip(*parts, strict=True), kinds.values(), strict=True)], list(kinds))

    return with_package(docs).mapInArrow(work, "key bigint, same bigint, id bigint, place int, last int")


def numbered(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`tokens` in order, each with the number of equal ones before it, so that sets of them intersect as multisets do; and their places."""
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order].astype(np.int64)
    return tokens << 8 | np.minimum(np.arange(len(tokens)) - np.searchsorted(tokens, tokens), 255), order


def in_common(mine: np.ndarray, theirs: np.ndarray, offset: int, width: int) -> np.ndarray:
    """How many tokens each passage of `width` tokens of `mine` (rows) has in common with each of `theirs` (columns).

    Each token has one partner at most: the one at `offset`, or else an equal one anywhere.
    """
    low, high = max(0, -offset), min(len(mine), len(theirs) - offset)
    a = low + np.flatnonzero(mine[low:high] == theirs[low + offset : high + offset])
    b = a + offset
    left, right = np.ones(len(mine), dtype=bool), np.ones(len(theirs), dtype=bool)
    left[a], right[b] = False, False
    left, right = np.flatnonzero(left), np.flatnonzero(right)
    (x, at_x), (y, at_y) = numbered(mine[left]), numbered(theirs[right])
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    total = np.zeros((len(mine) + 1, len(theirs) + 1), dtype=np.int32)
    total[np.concatenate([a, left[at_x[i]]]) + 1, np.concatenate([b, right[at_y[j]]]) + 1] = 1
    total = total.cumsum(axis=0, dtype=np.int32).cumsum(axis=1, dtype=np.int32)
    total = total[width:] - total[:-width]
    return total[:, width:] - total[:, :-width]


def in_place(mine: np.ndarray, theirs: np.ndarray, offset: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which passages of `mine`, and which of `theirs`, are like those at the same place of the other, token by token at `offset`."""
    low, high = max(0, -offset), min(len(mine), len(theirs) - offset)
    ours, others = np.zeros(len(mine) - width + 1, dtype=bool), np.zeros(len(theirs) - width + 1, dtype=bool)
    if high - low >= width:
        total = np.concatenate([[0], np.cumsum(mine[low:high] == theirs[low + offset : high + offset])])
        alike = total[width:] - total[:-width] >= least_common(width)
        ours[low : low + len(alike)] = others[low + offset : low + offset + len(alike)] = alike
    return ours, others


def runs_like(common: np.ndarray, least: int, offset: int) -> list[tuple[int, int, int]]:
    """(first, last, start) for each run of passages (rows of `common`) that are like some others (columns); start is that of the one like the first."""
    alike = common >= least
    away = np.abs(np.arange(common.shape[1]) - np.arange(common.shape[0])[:, None] - offset)
    nearest = np.where(alike, away, away.max() + 1).argmin(axis=1)
    return [(first, last, int(nearest[first])) for first, last in runs_of(alike.any(axis=1))]


def runs_of(mask: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return [(a, b - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


def possible(groups: np.ndarray, ids: np.ndarray, other_ids: np.ndarray, texts: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each passage of each row, whether enough of its tokens occur in other documents of the row's group."""
    sizes = np.array([len(x) for x in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    codes = groups[row] << 32 | np.concatenate(texts).astype(np.int64)
    order = np.argsort(codes, kind="stable")
    new = np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]])
    firsts = np.flatnonzero(new)
    shared = np.zeros(len(codes) + 1, dtype=np.int64)
    several = np.minimum.reduceat(ids[row[order]], firsts) != np.maximum.reduceat(other_ids[row[order]], firsts)
    shared[order + 1] = several[np.cumsum(new) - 1]
    total = np.cumsum(shared)
    enough = total[width:] - total[:-width] >= least_common(width)
    ends = np.cumsum(sizes)
    return [enough[a : b - width + 1] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]


def matches(ids: np.ndarray, other_ids: np.ndarray, places: np.ndarray, texts: list[np.ndarray], wanted: list[np.ndarray], width: int) -> list[tuple[int, int, int, int, int]]:
    """(row, like row, first, last, start) for passages of different rows that are alike; start is that of the passage like the first.

    Every passage that is like one of another document gets a partner, and rows
    with passages that are alike are linked, directly or through others. Rows
    that are linked and have all their passages settled are not compared again.
    """
    least, n = least_common(width), len(texts)
    if n > 2:
        # Each token once for each row that has it.
        tokens = np.unique(np.concatenate(texts).astype(np.uint64) << np.uint64(32) | np.repeat(np.arange(n, dtype=np.uint64), [len(x) for x in texts]))
        tokens, owner = (tokens >> np.uint64(32)).astype(np.uint32), tokens.astype(np.uint32)
    # Rows of several documents are settled by their copies.
    left = [x & (a == b) for x, a, b in zip(wanted, ids, other_ids, strict=True)]
    linked, tried, found = np.arange(n), set(), []

    def near_rows(mine: np.ndarray) -> np.ndarray:
        """For each row, the passages of `mine` that have enough of their tokens anywhere in it."""
        starts, ends = np.searchsorted(tokens, mine), np.searchsorted(tokens, mine, "right")
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros((n, len(mine) + 1), dtype=np.int32)
        total[owner[at], np.repeat(np.arange(len(mine)), sizes) + 1] = 1
        total = total.cumsum(axis=1, dtype=np.int32)
        return total[:, width:] - total[:, :-width] >= least

    def compare(row: int, link: bool) -> None:
        mine = texts[row]
        near = near_rows(mine) if n > 2 else np.array([wanted[row]] * n)
        near[(ids == ids[row]) & (other_ids == ids[row]) | (ids == other_ids[row]) & (other_ids == other_ids[row])] = False
        near[row] = False
        useful = (near & left[row]).any(axis=1) | (link & near.any(axis=1) & (linked != linked[row]))
        rows = np.flatnonzero(useful)
        for like in rows[np.argsort(-near[rows].sum(axis=1), kind="stable")].tolist():
            if not link and not left[row].any():
                break
            pair = (min(row, like), max(row, like))
            if pair in tried or not ((near[like] & left[row]).any() or link and linked[like] != linked[row]):
                continue
            tried.add(pair)
            offset = int(places[like] - places[row])
            ours, theirs = in_place(mine, texts[like], offset, width)
            if ours.any() and not (near[like] & ~ours).any() and not (left[like] & ~theirs).any():
                # Nothing is left that words put in or moved could add.
                found.extend((a, b, first, last, first + by) for a, b, mask, by in ((row, like, ours, offset), (like, row, theirs, -offset)) for first, last in runs_of(mask))
                left[row] &= ~ours
                left[like] &= ~theirs
                linked[linked == linked[like]] = linked[row]
                continue
            common = in_common(mine, texts[like], offset, width)
            if common.max() < least:
                continue
            for a, b, counts, by in ((row, like, common, offset), (like, row, common.T, -offset)):
                found.extend((a, b, *x) for x in runs_like(counts, least, by))
                left[a] &= (counts < least).all(axis=1)
            linked[linked == linked[like]] = linked[row]

    for row in range(n):
        if left[row].any():
            compare(row, link=False)
    # Of two rows that are not linked, one at least is outside the largest set.
    for row in np.flatnonzero(linked != np.bincount(linked).argmax()).tolist():
        if wanted[row].any():
            compare(row, link=True)
    return found


def different_passages(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """(id, like_id, first, last, start) for passages that are alike in different surroundings of one key.

    `classes` (key, same, least, most) has one row for equal surroundings, with
    the (id, place) of two documents that have them, or twice that of one.
    """
    group = ["key", "one", "other"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                around = surroundings(shingles(text.as_py()), [x["least"]["place"] for x in wanted], width)
                # Another row with this id may have another text.
                rows += [x | {"text": found} for x, (same, found) in zip(wanted, around, strict=True) if same == x["same"]]
            columns = [[x["key"] for x in rows], [x["same"] for x in rows], [x["n"] for x in rows], *([x[end][c] for x in rows] for end in ("least", "most") for c in ("id", "place"))]
            yield pa.record_batch([*(pa.array(x, pa.int64()) for x in columns), pa.array([x["text"] for x in rows], pa.binary())], ["key", "same", "n", "id", "place", "other_id", "other_place", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            edges, rows = [*group_starts(table, group), table.num_rows], []
            ids, places, other_ids, other_places = (table.column(x).to_numpy() for x in ("id", "place", "other_id", "other_place"))
            texts = [np.frombuffer(x, "<u4") for x in table.column("text").to_pylist()]
            wanted = possible(np.repeat(np.arange(len(edges) - 1), np.diff(edges)), ids, other_ids, texts, width)
            some = np.array([x.any() for x in wanted])
            for lo, hi in zip(edges, edges[1:], strict=False):
                at = lo + np.flatnonzero(some[lo:hi])
                if len(at) < 2:
                    continue
                inside = np.minimum(places[at], width - 1)
                for i, j, first, last, start in matches(ids[at], other_ids[at], inside, [texts[k] for k in at], [wanted[k] for k in at], width):
                    a, b = at[i], at[j]
                    like, place = (ids[b], places[b]) if ids[b] != ids[a] else (other_ids[b], other_places[b])
                    if like != ids[a]:
                        low = places[a] - inside[i]
                        rows.append((ids[a], like, low + first, low + last, place - inside[j] + start))
            yield pa.record_batch([pa.array([x[k] for x in rows], pa.int64()) for k in range(5)], ["id", "like_id", "first", "last", "start"])

    several = classes.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("least.id").alias("a"), F.max("most.id").alias("b")).where("n > 1 and a != b").select("key", "n")
    wanted = classes.join(several, "key").groupBy(F.col("least.id").alias("id")).agg(F.collect_list(F.struct("key", "same", "n", "least", "most")).alias("wanted"))
    rows = with_package(docs.join(wanted, "id")).mapInArrow(cut, "key bigint, same bigint, n bigint, id bigint, place bigint, other_id bigint, other_place bigint, text binary")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = rows.withColumn("own", F.pmod("same", blocks).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumns({"one": F.least("own", "with"), "other": F.greatest("own", "with")}).drop("own", "with", "same", "n")
    return rows.repartition(*group).sortWithinPartitions(*group, "id").mapInArrow(compare, "id bigint, like_id bigint, first bigint, last bigint, start bigint")


def near_duplicate_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """Passages that other documents have too: id, start, end, like_id, like_start and class_id, in words from 0, end not included.

    A passage is a run of `least_words` words or more; two are alike if their
    five-word shingles have a similarity of 0.8 or more. Each passage is given
    with one document like it or a few, not with all. `class_id` stands for all
    of them: it is the smallest id that passages which are alike lead to,
    directly or through other documents, and no such link is left out. Only
    passages that repeat their own phrases of four words can be missed. Shorter
    and null texts, and rows without an id, have no passages. Rows that repeat
    an id count as one document.
    """
    width = least_words - SHINGLE + 1
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    # Most windows are in one document only. Those that are not are kept, and the others go.
    with staged(window_rows(docs, width), "windows") as windows:
        keys = windows.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("key")
        # Both sides of the join are read from files, so that Spark can split a key that many documents share.
        shared = stored(windows.join(stored(keys, "keys"), "key"), "shared")
    at = F.struct("id", "place")
    classes = stored(shared.groupBy("key", "same").agg(F.min(at).alias("least"), F.max(at).alias("most")), "classes")
    like = F.when(F.col("id") == F.col("least.id"), F.col("most")).otherwise(F.col("least"))
    first = F.greatest(F.lit(0), F.col("place") - (width - 1))
    equal = shared.join(classes.where("least.id != most.id"), ["key", "same"]).withColumn("like", like)
    equal = equal.select("id", F.col("like.id").alias("like_id"), first.alias("first"), "last", (first + F.col("like.place") - F.col("place")).alias("start"))
    pieces = equal.union(different_passages(docs, classes, width))

    # Pieces that overlap or touch are one passage.
    before = Window.partitionBy("id", "like_id").orderBy("first", "last", "start")
    new = F.col("first") > F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)) + 1
    runs = pieces.withColumn("new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("id", "like_id", "run").agg(F.min(F.struct("first", "start")).alias("at"), F.max("last").alias("last"))
    found = stored(runs.select("id", F.col("at.first").alias("start"), (F.col("last") + least_words).alias("end"), "like_id", F.col("at.start").alias("like_start")), "passages")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("like_id").alias("b")))
    return found.join(classes.toDF("id", "class_id"), "id")
