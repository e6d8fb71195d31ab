"""Aligned tokens against a plain statement of the rules, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from profileflow.llm import alignment, queries

#: Made up: scripts that one vocabulary splits into bytes, runs of blanks, special tokens as plain text, and a character that pieces use for a space.
TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  blanks \n\n\t end ", "naïve café – ñandú ß", "日本語のテキスト 🙂🙂 ‍", "<|endoftext|> </s> <unk> <0x0A>",
         "a▁b", "x" * 3000, "\r\n1234567 !!??", "é   　", "word " * 500, "\x00\x01"]


def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def load(path: str) -> alignment.Tokenizer:
    with open(path, "rb") as file:
        return alignment.load_tokenizer(path.rpartition(".")[2], file.read())


def expected(texts: list[str | None]) -> list[dict]:
    """Groups and links by comparing the byte range of every token with every other."""
    a, b = map(load, files())
    rows, links = [], []
    for text in texts:
        found = [t.encode([text])[0] if text else [] for t in (a, b)]
        if any(b"".join(t.surfaces[k] for k in ids) != f" {text}".encode() for t, ids in zip((a, b), found, strict=True)):
            found = [[], []]
        ranges = []
        for t, ids in zip((a, b), found, strict=True):
            ends = np.cumsum([len(t.surfaces[k]) for k in ids]).tolist()
            ranges.append([(k, end - len(t.surfaces[k]), end) for k, end in zip(ids, ends, strict=True)])
        cuts = sorted({end for *_, end in ranges[0]} & {end for *_, end in ranges[1]})
        groups = [[[str(k) for k, _, end in side if low < end <= high] for side in ranges] for low, high in zip([0, *cuts], cuts, strict=False)]
        links.append([(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e])
        rows.append({"n_a": len(ranges[0]), "n_b": len(ranges[1]), "n_groups": len(cuts), "n_links": len(links[-1]), "groups": ";".join("|".join(map(",".join, x)) for x in groups)})
    counts = Counter(x for own in links for x in own)
    best: dict[int, int] = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    for row, own in zip(rows, links, strict=True):
        row |= {"n_best": sum(counts[x] == best[x[1]] for x in own), "count_sum": sum(counts[x] for x in own)}
    return rows


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 40])
def test_alignment_matches_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    texts = [x if x is None or len(x) < 1500 else x[:1500] for x in TEXTS]
    docs = spark.createDataFrame([(k, x, "y") for k, x in enumerate(texts)], "doc_id int, text string, groups string").repartition(3)
    found, pairs = alignment.token_alignment(docs, *files())
    found = {r["id"]: r.asDict() for r in found.collect()}
    assert [{k: v for k, v in found[i].items() if k != "id"} for i in range(len(texts))] == expected(texts)
    assert found[10]["n_a"] == 0 and found[9]["n_a"] > 10
    rows = pairs.collect()
    assert sum(r["count"] for r in rows) == sum(x["n_links"] for x in found.values())
    assert {r.id_b for r in rows if r.best} == {r.id_b for r in rows}


def test_rank_files_give_the_ids_of_the_vocabulary(spark, sf001):
    texts = [x for x in TEXTS if x] + [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    ranks = load(files()[0].replace(".json", ".tiktoken"))
    full = load(files()[0])
    assert ranks.encode(texts) == full.encode(texts)
    assert ranks.surfaces == full.surfaces[: len(ranks.surfaces)]


def test_long_groups_are_followed_to_their_end():
    """Tokens that never end together but at the last byte."""
    ends_a, ends_b = np.append(np.arange(2, 2001, 2), 2001), np.append(np.arange(1, 2001, 2), 2001)
    to_b, to_a, last, group = alignment.align(ends_a, ends_b)
    assert last.sum() == 1 and (group == 0).all() and len(group) == len(ends_a) + len(ends_b)


def test_aligned_tokens_of_documents(spark, odd):
    """Row by row on the odd tables; an empty table gives no rows."""
    rows = queries.aligned_tokens(spark, odd).collect()
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in texts)
    blank = {r.doc_id for r in texts if not r.text}
    assert all((r.n_a, r.groups_sha256) == (0, "") for r in rows if r.doc_id in blank)
    some = sorted((r for r in texts if r.text), key=lambda r: (len(r.text), r.text))[:60]
    digests = {(r.doc_id, r.groups_sha256) for r in rows}
    for row, want in zip(some, expected([r.text for r in some]), strict=True):
        assert (row.doc_id, hashlib.sha256(want["groups"].encode()).hexdigest() if want["groups"] else "") in digests
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert all(x.count() == 0 for x in alignment.token_alignment(none, *files()))
