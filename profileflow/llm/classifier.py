"""A text quality classifier on supervised subword embeddings.

Words, pairs of words and character n-grams are hashed into buckets, each with
a learned vector. A document is the average of its vectors, and a softmax layer
turns that into a probability. Averages and the layer are linear, so a trained
model boils down to one number per bucket, and scoring is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.tables import small_batches, with_package

BUCKET_BITS = 17
DIMENSIONS = 8
CHARACTERS = (3, 5)
#: Bytes of a text worked on at once.
PIECE = 1 << 20
#: Different buckets that one text brings into training, which bounds the memory for the examples. All texts are scored by all of theirs.
MOST_BUCKETS = 1 << 14

ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def buckets(text: bytes) -> np.ndarray:
    """The bucket of every word, pair of neighbouring words and character n-gram of UTF-8 `text`."""
    codes = np.frombuffer(text, np.uint8)
    values = codes.astype(np.uint64) + np.uint64(1)
    hashes = []
    for n in CHARACTERS:
        if len(values) >= n:
            gram = values[: len(values) - n + 1].copy()
            for k in range(1, n):
                gram *= np.uint64(1009)
                gram += values[k : len(values) - n + 1 + k]
            hashes.append(gram * np.uint64(2 * n + 1))
    inside = ~SPACE[codes]
    first = inside & ~np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(first)
    if len(starts):
        at = np.arange(len(codes))
        place = at - np.maximum.accumulate(np.where(first, at, 0))
        powers = np.cumprod(np.full(int(place.max()) + 1, 1_000_003, dtype=np.uint64))
        words = np.add.reduceat(np.where(inside, values * powers[place], np.uint64(0)), starts)
        words ^= words >> np.uint64(29)
        hashes += [words, words[:-1] * np.uint64(31) + words[1:]]
    if not hashes:
        return np.zeros(0, dtype=np.int64)
    return ((np.concatenate(hashes) * ODD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def pieces(text: bytes) -> Iterator[bytes]:
    """`text` in pieces of bounded size, cut at white space where there is some."""
    at = 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            end = max(text.rfind(b" ", at, end), text.rfind(b"\n", at, end)) + 1 or end
        yield text[at:end]
        at = end


def bucket_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of the whole `text` and how often it has them; of a very varied text, `MOST_BUCKETS` drawn at random."""
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for piece in pieces(text or b""):
        counts += np.bincount(buckets(piece), minlength=len(counts))
    found = np.flatnonzero(counts)
    if len(found) > MOST_BUCKETS:
        found = np.sort(np.random.default_rng(len(found)).choice(found, MOST_BUCKETS, replace=False))
    return found.astype(np.int32), counts[found].astype(np.float32)


def train(hashed: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 6, rate: float = 2.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """The model trained on the bucket counts of texts, as a number per bucket and an offset: the log-odds of label 1 are their average plus the offset.

    Plain stochastic gradient descent, one document at a time, with a rate that
    falls to zero. Without examples of both labels the model is their share.
    """
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1)
    offset = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return np.zeros(1 << BUCKET_BITS, dtype=np.float32), offset
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = random.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    offsets = np.array([0, offset], dtype=np.float32)
    steps = passes * len(hashed)
    order = np.concatenate([random.permutation(len(hashed)) for _ in range(passes)])
    for step, k in enumerate(order):
        rows, counts = hashed[k]
        if not len(rows):
            continue
        mean = counts @ vectors[rows] / counts.sum()
        power = np.exp((scores := mean @ layer + offsets) - scores.max())
        slope = power / power.sum()
        slope[int(labels[k])] -= 1
        now = rate * (1 - step / steps)
        back = layer @ slope
        layer -= now * 0.1 * np.outer(mean, slope)
        offsets -= now * 0.01 * slope
        vectors[rows] -= (now * counts / counts.max())[:, None].astype(np.float32) * back
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    return weights.astype(np.float32), float(offsets[1] - offsets[0])


def score(text: bytes | None, weights: np.ndarray, offset: float) -> float:
    """The probability of label 1; a text without words has that of the offset alone."""
    total, n = 0.0, 0
    for piece in pieces(text or b""):
        found = buckets(piece)
        total, n = total + float(weights[found].sum(dtype=np.float64)), n + len(found)
    return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + offset, -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_examples: int = 6000) -> tuple[np.ndarray, float]:
    """Train on at most `most_examples` labelled documents, chosen by a hash of their id.

    The texts are hashed where they lie; only bucket counts come to the driver,
    at most 128 KB a text. Rows of `labels` with null id or label are not used.
    A document labelled twice, or a label whose id has several documents, gives
    an example for each pair. Null texts are examples of empty ones.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label is not null")
    chosen = labels.orderBy(F.xxhash64("id"), "id", "label").limit(most_examples)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), "id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for few in small_batches([batch]):
                found = [bucket_counts(x.as_py()) for x in few.column("text")]
                counts = [pa.array([x[k].tobytes() for x in found], pa.binary()) for k in range(2)]
                yield pa.record_batch([few.column("id"), few.column("label"), *counts], ["id", "label", "buckets", "counts"])

    texts = with_package(texts.select(F.col("id").cast("string").alias("id"), F.col("label").cast("bigint").alias("label"), "text"))
    rows = texts.mapInArrow(work, "id string, label bigint, buckets binary, counts binary").toArrow()
    rows = rows.sort_by([(c, "ascending") for c in ("id", "label", "buckets")])
    hashed = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(*(rows.column(c).to_pylist() for c in ("buckets", "counts")), strict=True)]
    return train(hashed, rows.column("label").to_numpy())


def with_scores(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", name: str = "score") -> DataFrame:
    """`docs` with the model's probability of label 1 in column `name`; every text is scored whole, null as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, offset = shared.value
        for texts in batches:
            yield pa.array([score(x.as_py(), weights, offset) for x in texts], pa.float64())

    scored = F.arrow_udf(work, "double", F.ArrowUDFType.SCALAR_ITER)
    return with_package(docs).withColumn(name, scored(F.col(text_col).cast("binary")))
