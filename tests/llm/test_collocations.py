"""Phrases and their scores against a count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from profileflow.llm import collocations, queries


def expected(rows: list[tuple[str | None, str | None]], least: int, most: int) -> dict[str, list[tuple]]:
    """(phrase, a, l, r, n, score) of each language in order, from the counts of all runs of one to three words."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    found = {}
    for lang, f in counts.items():
        total, own = sum(n for x, n in f.items() if len(x) == 1), []
        common = {x: n for x, n in f.items() if len(x) > 1 and n >= least}
        longer: dict[tuple, int] = {}
        for x, n in common.items():
            if len(x) == 3:
                longer |= {y: max(longer.get(y, 0), n) for y in (x[:2], x[1:])}
        for x, a in common.items():
            score, _, k = min((10**6 * a * a // (f[x[:k]] * f[x[k:]]), k, k) for k in range(1, len(x)))
            if 100 * longer.get(x, 0) < 50 * a:
                own.append((" ".join(x), a, f[x[:k]], f[x[k:]], total, score))
        found[lang] = sorted(own, key=lambda r: (-r[5], -r[1], r[0].encode()))[:most]
    return found


def ranked(df) -> dict[str, list[tuple]]:
    found = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.lang, r["rank"])):
        found[r.lang].append((r.phrase, r.a, r.l, r.r, r.n, r.score))
        assert r["rank"] == len(found[r.lang])
    return found


@pytest.mark.parametrize("span", [collocations.SPAN, 7])
def test_phrases_match_a_count_of_all_runs(spark, monkeypatch, span):
    """Made-up texts over few words, so that phrases tie, overlap themselves and lie inside others."""
    monkeypatch.setattr(collocations, "SPAN", span)
    rng = random.Random(7)
    words = ["new", "York", "CITY", "é", "É", "a", "b\x0b", "c.", "d,", "e\n", "\t", "  ", "f　g", "x!?"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("es", "..."), ("es", "one"), ("de", "ho ho ho ho " * 30), ("de", "Ab cd. " * 20), (None, "new york city " * 40)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    found = ranked(collocations.best_of_each(collocations.collocations(docs, least_count=3), 12))
    assert found == {k: v for k, v in expected(rows, 3, 12).items() if v}


def test_counts_do_not_depend_on_how_much_text_is_split_at_once(spark, monkeypatch):
    """Made-up texts in one task, split a few at a time."""
    monkeypatch.setattr(collocations, "CHUNK", 100)
    rng = random.Random(3)
    rows = [("en", " ".join(rng.choices(["New", "York", "É", "city.", "a"], k=rng.randint(0, 30)))) for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert ranked(collocations.best_of_each(collocations.collocations(docs, least_count=3), 50)) == expected(rows, 3, 50)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """Counts of a very large corpus, whose products have 33 digits."""
    a, left, right = 10**13 + 7, 3 * 10**13 + 1, 2 * 10**13 + 9
    counts = spark.createDataFrame([("en", 0, "", 10**14), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)], "lang string, size int, phrase string, n bigint")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).first().score == 10**6 * a * a // (left * right)


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_common_phrases_of_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert ranked(queries.common_phrases(spark, folder)) == {k: v for k, v in expected(rows, 10, 2000).items() if v}


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_windows_are_shuffled_once(spark, monkeypatch):
    """Counting windows and the pairs they begin with takes one exchange; the sums over them take the other."""
    monkeypatch.setattr(collocations, "stored", lambda df, _: df)
    counts = collocations.phrase_counts(spark.createDataFrame([("en", "one two three")], "lang string, text string"), 10)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
