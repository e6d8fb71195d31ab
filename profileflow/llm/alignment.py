"""Aligning the tokens of two tokenizers on the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, a group of aligned tokens ends. To find the groups, every token
points to the farthest-right token of the other tokenizer that it overlaps;
following pointers leads to the last token of the group. All pointers of many
texts are followed at once, each pass doubling how far they reach.

How often two tokens overlap in the whole corpus tells which token of one
vocabulary stands for which of the other. These counts are joined back to the
texts by way of each batch's own list of pairs, not pair by pair for every text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow.llm.tables import runs_of_size, with_package
from profileflow.plans.graph import stored

#: Bytes of text that are aligned at once; a longer text is aligned by itself.
CHUNK = 300_000
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Tokenizer:
    """`encode` gives the ids of texts that are read with a space before them; `surfaces` has the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    surfaces: list[bytes]


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


@functools.lru_cache(maxsize=4)
def load_tokenizer(kind: str, data: bytes) -> Tokenizer:
    """A tokenizer from the content of its file: `json` (byte-level BPE), `tiktoken` (the same as ranks) or `model` (pieces with byte fallback)."""
    if kind == "model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        names = [pieces.id_to_piece(k) for k in range(len(pieces))]
        surfaces = [bytes([int(x[3:5], 16)]) if pieces.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
        return Tokenizer(lambda texts: pieces.encode(texts, num_threads=1), surfaces)
    if kind == "tiktoken":
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return Tokenizer(lambda texts: [encoding.encode_ordinary(f" {x}") for x in texts], sorted(ranks, key=ranks.get))
    if kind == "json":
        import tokenizers

        found = tokenizers.Tokenizer.from_str(data.decode())
        found.encode_special_tokens = True
        special = {x["id"] for x in json.loads(data)["added_tokens"]}
        letters = byte_letters()
        names = [found.id_to_token(k) for k in range(found.get_vocab_size())]
        surfaces = [x.encode() if k in special else bytes(letters[c] for c in x) for k, x in enumerate(names)]
        return Tokenizer(lambda texts: [found.encode(f" {x}", add_special_tokens=False).ids for x in texts], surfaces)
    raise ValueError(f"no tokenizer is read from a .{kind} file")


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(to_b, to_a, last, group): for tokens that end at these bytes, in order, up to the same last byte.

    `to_b` and `to_a` are the farthest-right tokens of the other side that each
    token overlaps, `last` says which tokens of B end a group, and `group` has
    the number of the group of every token, A's before B's.
    """
    n = len(ends_a)
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = ends_a[to_a] == ends_b
    successor = np.concatenate([n + to_b, np.where(last, n + np.arange(len(ends_b)), to_a)])
    while not np.array_equal(further := successor[successor], successor):
        successor = further
    return to_b, to_a, last, (np.cumsum(last) - 1)[successor - n]


@functools.lru_cache(maxsize=4)
def written_ids(size_a: int, size_b: int) -> np.ndarray:
    """Every id as it is written inside a group (A's, then B's), and then again as it is written at the end of one."""
    return np.array([f"{k}{sign}" for size, sign in ((size_a, ","), (size_b, ","), (size_a, "|"), (size_b, ";")) for k in range(size)], dtype=object)


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, all items) of lists."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return lengths, np.fromiter(itertools.chain.from_iterable(ids), np.int64, int(lengths.sum()))


def align_texts(texts: list[str | None], a: Tokenizer, b: Tokenizer, digest: bool) -> dict:
    """The alignment of some texts: a column each for what `token_alignment` returns of a text, its links, and the pairs (`codes`, `counts`) they refer to."""
    known = [x or "" for x in texts]
    ids_a, ids_b = a.encode(known), b.encode(known)
    for k, text in enumerate(known):
        raw = f" {text}".encode()
        if not text or any(b"".join(map(t.surfaces.__getitem__, ids)) != raw for t, ids in ((a, ids_a[k]), (b, ids_b[k]))):
            ids_a[k] = ids_b[k] = []
    (n_a, ids_a), (n_b, ids_b) = flat(ids_a), flat(ids_b)
    ends_a, ends_b = (np.cumsum(np.fromiter(map(len, t.surfaces), np.int64, len(t.surfaces))[ids]) for t, ids in ((a, ids_a), (b, ids_b)))
    to_b, to_a, last, group = align(ends_a, ends_b) if len(ids_a) else (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64))
    row_a, row_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)

    # Within a group, A's tokens come before B's.
    side = group * 2 + (np.arange(len(group)) >= len(ids_a))
    order = np.argsort(side, kind="stable")
    closes = np.diff(side[order], append=-1) != 0
    sizes = len(a.surfaces), len(b.surfaces)
    written = written_ids(*sizes)[np.concatenate([ids_a, ids_b + sizes[0]])[order] + closes * sum(sizes)]
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    groups = ["".join(written[x:y].tolist())[:-1] for x, y in zip(edges, edges[1:], strict=False)]
    if digest:
        groups = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]

    # A pointer is a link, but for those of the last tokens of B, which end their group.
    codes = np.concatenate([ids_a * sizes[1] + ids_b[to_b], (ids_a[to_a] * sizes[1] + ids_b)[~last]])
    pairs, counts = np.unique(codes, return_counts=True)
    own, times = np.unique(np.concatenate([row_a, row_b[~last]]) * max(1, len(pairs)) + np.searchsorted(pairs, codes), return_counts=True)
    row, pair = np.divmod(own, max(1, len(pairs)))
    cuts = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
    n_groups = np.bincount(row_b[last], minlength=len(texts))
    links = [(pair[x:y].astype("<u4").tobytes(), times[x:y].astype("<u4").tobytes()) for x, y in zip(cuts, cuts[1:], strict=False)]
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": groups, "linked": [x for x, _ in links], "times": [x for _, x in links], "codes": pairs, "counts": counts}


TEXTS = "array<struct<id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, groups: string, linked: binary, times: binary>>"
ROW = pa.struct([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.large_string()), ("linked", pa.binary()), ("times", pa.binary())])
NAMES = ["id", "n_a", "n_b", "n_groups", "groups"]


def aligned_chunks(docs: DataFrame, file_a: str, file_b: str, digest: bool) -> DataFrame:
    """(chunk, texts, codes, counts): aligned `docs` (id, text), some to a row, with the pairs of ids that are linked in them."""
    files = []
    for path in (file_a, file_b):
        with open(path, "rb") as file:
            files.append((path.rpartition(".")[2], file.read()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (load_tokenizer(*x) for x in files)
        for batch in batches:
            for lo, hi in runs_of_size(batch.column("text"), CHUNK):
                found = align_texts(batch.column("text")[lo:hi].to_pylist(), a, b, digest)
                rows = pa.StructArray.from_arrays([batch.column("id")[lo:hi].cast(pa.int64()), *(pa.array(found[x.name], x.type) for x in list(ROW)[1:])], fields=list(ROW))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (rows, pa.array(found["codes"]), pa.array(found["counts"]))]
                yield pa.record_batch(lists, ["texts", "codes", "counts"])

    rows = with_package(docs).mapInArrow(work, f"texts {TEXTS}, codes array<bigint>, counts array<bigint>")
    return stored(rows.withColumn("chunk", F.monotonically_increasing_id()), "aligned")


def token_alignment(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """The tokens of two tokenizers on each text, in groups that cover the same bytes, and how the ids of the two correspond.

    The first table has a row for every row of `docs`: id, n_a and n_b (tokens),
    n_groups, groups (``a1,a2|b1;a3|b2,b3``: ids of A and B, in order; with
    `digest` its SHA-256), n_links (overlapping pairs of tokens), count_sum
    (over the links, how often the corpus links their ids) and n_best (links
    whose ids are linked as often as any other with the same id of B). The second has
    every linked pair of ids: id_a, id_b, count and best.

    Texts are tokenized whole, with a space before them and without special
    tokens. Null and empty texts, and texts that a tokenizer does not give back
    byte by byte, have no tokens. Ids may be null or repeated. The files are read
    here and sent to the executors.
    """
    chunks = aligned_chunks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), file_a, file_b, digest)
    with open(file_b, "rb") as file:
        size_b = len(load_tokenizer(file_b.rpartition(".")[2], file.read()).surfaces)
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("codes", "counts")).alias("at", "pair")).select("chunk", "at", F.col("pair.codes").alias("code"), F.col("pair.counts").alias("count"))
    pairs = entries.groupBy("code").agg(F.sum("count").alias("count")).withColumn("id_b", F.col("code") % size_b)
    # An id of B is linked with no more ids than A has.
    pairs = stored(pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("id_b"))), "pairs")
    known = entries.drop("count").join(pairs, "code").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("known"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, known = batch.column("texts")[k].values, batch.column("known")[k].values
                count, best = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)) if known is None else (known.field(x).to_numpy(zero_copy_only=False) for x in ("count", "best"))
                links = [[np.frombuffer(x, "<u4") for x in rows.field(name).to_pylist()] for name in ("linked", "times")]
                sums = [(int(times.sum()), int(times[best[at]].sum()), int((times * count[at]).sum())) for at, times in zip(*links, strict=True)]
                yield pa.record_batch([*(rows.field(x) for x in NAMES), *(pa.array([x[j] for x in sums], pa.int64()) for j in range(3))], [*NAMES, "n_links", "n_best", "count_sum"])

    found = chunks.select("chunk", "texts").join(known, "chunk", "left")
    found = with_package(found).mapInArrow(score, "id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, n_links bigint, n_best bigint, count_sum bigint")
    return found, pairs.select(F.expr(f"code div {size_b}").alias("id_a"), "id_b", "count", "best")
