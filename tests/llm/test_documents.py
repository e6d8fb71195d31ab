"""The document operators against plain statements of their rules, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from profileflow.llm import classifier, decontaminate, lines, mixing, passages, quality_rules, repeats, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, id int, count string, key string"


def prose(seed: int, n: int) -> str:
    """`n` made-up words, from a vocabulary large enough that runs of five words do not repeat by chance."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeéilnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the tests: copies, near copies, a shared passage, nulls, blanks, ties and a long text; some columns have clashing names."""
    shared = prose(1, 60)
    near = prose(2, 200).split()
    near[100] = "changed"
    texts = [None, "", " \n\t ", "one", "one", prose(2, 200), " ".join(near), prose(2, 200), f"{prose(3, 30)} {shared} {prose(4, 80)}",
             f"{prose(5, 90)}\n{shared}", "same line\n" * 40, "same line\n" * 40, prose(6, 20_000), prose(7, 300), f"Menu\n{prose(8, 70)}", f"Menu \n{prose(9, 70)}"]
    rows = [(i, t, "xy"[i % 2], [None, "a", "b"][i % 3], 7, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_repeated_passages_are_found_whole(docs):
    found = {(r["id"], r.like_id): (r.start, r.end, r.like_start) for r in passages.near_duplicate_passages(docs).collect()}
    # Passages that reach five words past the common 60 still have a similarity of 0.8.
    assert found[(8, 9)] == (25, 95, 85)
    assert found[(9, 8)] == (85, 150, 25)
    assert found[(7, 5)] == (0, 200, 0)
    assert found[(6, 5)][0] == 0 and found[(6, 5)][1] == 200
    assert {i for i, _ in found} == {5, 6, 7, 8, 9, 10, 11}


@pytest.mark.parametrize("block", [passages.BLOCK, 2])
def test_passages_are_found_past_a_changed_copy(spark, monkeypatch, block):
    """Documents 2 to 5 share passages word for word; document 1, with the smallest id, has them with two words changed."""
    monkeypatch.setattr(passages, "BLOCK", block)
    rows = []
    for k in range(0, 200, 10):
        shared = prose(k, 50).split()
        changed = [*shared[:16], "changed", *shared[17:33], "changed", *shared[34:]]
        rows += [(k + i, f"{prose(1000 + k + i, 30)} {' '.join(changed if i == 1 else shared)} {prose(2000 + k + i, 30)}") for i in range(1, 6)]
    found = {r["id"] for r in passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.start <= 30 and r.end >= 80}
    assert {i for i, _ in rows if i % 10 != 1} <= found


def test_all_alike_passages_are_linked(spark):
    """Each passage stands in nine documents made up for the test: as it is, and with words changed, put in, left out or moved."""
    texts = {}
    for k in range(0, 40, 10):
        words = prose(50 + k, 54).split()
        edits = [words, [*words[:27], "new", *words[28:]], [*words[:27], "new", *words[27:]], [*words[:27], *words[28:]], [*words[27:], *words[:27]],
                 [*words[:17], "new", *words[18:35], "new", *words[36:]], [*words[:9], "new", *words[10:]], [*words[:44], "new", *words[45:]], [*words[:27], "two", "new", *words[27:]]]
        # Some documents have nothing but edited passages to be linked through.
        texts |= {k + i: f"{prose(100 + k + i, 15)} {' '.join(x)} {prose(200 + k + i, 15)}" for i, x in enumerate(edits) if k or i % 2}
    found = passages.near_duplicate_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()

    def sets(text: str) -> list[set[str]]:
        words = text.split()
        grams = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        return [set(grams[i : i + 46]) for i in range(len(grams) - 45)]

    tokens = {i: sets(x) for i, x in texts.items()}
    alike, least = set(), {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        pairs = [(x, y) for x, one in enumerate(tokens[a]) for y, other in enumerate(tokens[b]) if len(one & other) >= 0.8 * len(one | other)]
        alike |= {(a, x) for x, _ in pairs} | {(b, y) for _, y in pairs}
        if pairs:
            ends = {least[a], least[b]}
            least = {i: min(ends) if x in ends else x for i, x in least.items()}
    assert {(r["id"], x) for r in found for x in range(r.start, r.end - 49)} == alike
    assert {(r["id"], r.class_id) for r in found} == {(i, least[i]) for i, _ in alike}


def test_text_that_repeats_one_phrase_is_linked(spark):
    """One phrase over and over, made up for the test, at different places and lengths."""
    rows = [(i, f"{prose(i, 7 * i)} {'so it goes on ' * (20 + i)} {prose(90 + i, 30)}") for i in range(1, 9)]
    found = passages.near_duplicate_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["id"], r.class_id) for r in found} == {(i, 1) for i, _ in rows}


def test_compact_windows_hold_every_passage():
    tokens = passages.shingles((prose(1, 150) + " " + "so it goes on " * 20).encode())
    key, place, first, last = passages.compact_windows(tokens, 46)
    for function in range(passages.HASHES):
        mine = [(a, b) for k, a, b in zip(key.tolist(), first.tolist(), last.tolist(), strict=True) if k % passages.HASHES == function]
        assert [x for a, b in mine for x in range(a, b + 1)] == list(range(len(tokens) - 45))
    assert all(a <= p < a + 46 and b <= p < b + 46 for p, a, b in zip(place, first, last, strict=True))


def fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", text.lower() if text.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(docs, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r["id"]: r.fingerprint % 2**64 for r in found} == prints
    assert {r["id"]: r.component for r in found} == group


def test_quality_statistics(docs, texts):
    for row in quality_rules.text_statistics(docs.select("doc_id", "text")).collect():
        text = texts[row.doc_id]
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {run for run in runs if row.doc_id < 12 and runs.count(run) > 1}
        written = [x for x in text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_dup_lines == len(written) - len(set(written))
        if row.doc_id < 12:
            assert row.n_repeat_words == len({k + d for k, run in enumerate(runs) if run in again for d in range(3)})


def test_cutoffs_need_enough_good_documents(spark):
    """With 2000 good documents of which none is above any cutoff, the lowest is safe; 20 documents prove nothing."""
    columns = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, stratum string"
    rows = [(100, 500, 0, 0, 0, "large")] * 4000 + [(100, 500, 0, 0, 0, None)] * 20
    found = {r.stratum: r.cutoffs for r in quality_rules.choose_cutoffs(spark.createDataFrame(rows, columns), "stratum").collect()}
    assert found["large"].symbol_share == 0.02
    assert found[None].symbol_share is None


def test_cutoffs_hold_for_all_rules_together(spark):
    """300 good documents that no rule rejects are enough for the lowest cutoffs. Where two rules reject 1.5% each, only one of them may."""
    columns = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, stratum string"
    clean, symbols, repeats_words = (100, 500, 0, 0, 0), (100, 500, 60, 0, 0), (100, 500, 0, 0, 45)
    rows = [(*clean, "clean")] * 300 + [(*clean, "mixed")] * 3880 + [(*symbols, "mixed")] * 60 + [(*repeats_words, "mixed")] * 60
    found = {r.stratum: r.cutoffs for r in quality_rules.choose_cutoffs(spark.createDataFrame(rows, columns), "stratum").collect()}
    assert found["clean"].asDict() == {name: min(cuts) for name, (_, cuts) in quality_rules.RULES.items()}
    assert found["mixed"].symbol_share == 0.5 and found["mixed"].repeated_share is None


def test_boilerplate_goes_where_it_is_common(docs, texts):
    found = {r.doc_id: r for r in lines.drop_boilerplate(docs, site_col="count", most_pages=0.1, least_pages=2).collect()}
    assert found[14].text == texts[14].split("\n", 1)[1] and found[14].n_dropped == 1
    assert found[10].n_dropped == 40
    assert found[0].text is None and found[2].text == " \n\t " and found[12].text == texts[12]
    rare = lines.drop_boilerplate(docs, site_col="source", most_pages=0.5, least_pages=2).where("doc_id = 14").first()
    assert rare.n_dropped == 0


def test_boilerplate_goes_on_small_sites(spark):
    """A menu on all nine pages of a site goes; a line on one page stays, though that is over 8% of them."""
    pages = spark.createDataFrame([(f"Home | About\n{prose(i, 20)}", "small") for i in range(9)], "text string, source string")
    found = lines.drop_boilerplate(pages).collect()
    assert sorted(r.text for r in found) == sorted(prose(i, 20) for i in range(9))


def test_boilerplate_goes_whatever_ends_its_line(spark):
    """A menu whose line ends in nothing, a tab or a carriage return is one line; lines of white space alone stay."""
    pages = spark.createDataFrame([(f"Home | About{end}\n\t\r\n{prose(i, 20)}", "s") for i, end in enumerate(["", "\r", "\t", " \r"] * 2)], "text string, source string")
    assert sorted(r.text for r in lines.drop_boilerplate(pages, most_pages=0.6).collect()) == sorted(f"\t\r\n{prose(i, 20)}" for i in range(8))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeated_bytes_are_removed(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    seen: set[bytes] = set()
    found = {r["id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i in sorted(texts):
        raw = texts[i].encode()
        covered = bytearray(len(raw))
        for k in range(len(raw) - 99):
            part = raw[k : k + 100]
            if part in seen:
                covered[k : k + 100] = b"x" * 100
            seen.add(part)
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert sum(x.end - x.start for x in found[i].spans) == sum(map(bool, covered))


def test_no_task_holds_all_places_of_a_common_passage(spark, monkeypatch):
    """A passage between different texts in 30 documents, where groups of over 5 count as crowded."""
    whole_groups, group_starts = repeats.whole_groups, repeats.group_starts

    def small_groups(batches, group):
        for rows in whole_groups(batches, group):
            edges = [*group_starts(rows, group), rows.num_rows]
            assert all(b - a <= 5 for a, b in zip(edges, edges[1:], strict=False))
            yield rows

    monkeypatch.setattr(repeats, "CROWD", 5)
    monkeypatch.setattr(repeats, "whole_groups", small_groups)
    shared = prose(1, 60)
    docs = spark.createDataFrame([(i, f"{prose(100 + i, 30)} {shared} {prose(200 + i, 30)}") for i in range(30)], "doc_id bigint, text string")
    found = {r["id"]: sum(x.end - x.start for x in r.spans) for r in repeats.remove_repeats(docs).collect()}
    assert found[0] == 0 and all(found[i] >= len(shared.encode()) for i in range(1, 30))


def test_benchmark_text_is_found(spark, docs, texts):
    question = " ".join(texts[13].split()[50:80])
    items = spark.createDataFrame([(1, question.upper() if question.isascii() else question), (2, "One!"), (3, None), (4, "absent words")], "item_id int, text string")
    found = {r["id"]: r for r in decontaminate.contamination(decontaminate.benchmark_hits(docs, items)).collect()}
    assert found[13]["items"] == ["1"] and found[13].n_hit == 30 and found[13].contaminated
    place = found[13].places[0]
    assert texts[13].encode()[place.start : place.end].decode() == question
    assert found[3]["items"] == ["2"] and found[0].n_words == 0 and not found[12].contaminated


def test_every_row_stays_however_large_the_benchmark(spark, monkeypatch):
    """Rows with repeated and null ids, and items that take several passes over the documents."""
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 1)
    items = spark.createDataFrame([(k, prose(k, 15)) for k in range(3)], "item_id int, text string")
    rows = [(None, f"{prose(0, 15)} {prose(2, 15)}"), (None, "clean words"), (1, prose(1, 15)), (1, None)]
    found = decontaminate.contamination(decontaminate.benchmark_hits(spark.createDataFrame(rows, "doc_id int, text string"), items)).collect()
    assert sorted((r["id"] or 0, r.n_words, r.n_hit, r["items"]) for r in found) == [(0, 2, 0, []), (0, 30, 30, ["0", "2"]), (1, 0, 0, []), (1, 15, 15, ["1"])]


def test_mix_takes_the_words_of_each_row(spark):
    """Rows that repeat an id, have none, or are equal as a whole, each with words of its own."""
    rows = [(1, "x", prose(1, 400)), (1, "x", prose(2, 300)), (1, "y", prose(3, 200)), (None, "x", prose(4, 100)), (None, "x", prose(5, 50)), (None, None, prose(6, 40)), (2, "y", prose(7, 30)), (2, "y", prose(7, 30)), (3, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    sized, parts = mixing.mix(docs, [3, 1, 2])
    taken = sum(r.taken for r in mixing.words_taken(sized, parts).collect())
    mixed = mixing.mixed_texts(docs, parts).collect()
    assert sum(len(r.text.split()) for r in mixed) == taken > 1500
    wanted = sized.join(parts.groupBy("key").agg(F.sum(F.expr("to_word - from_word")).alias("taken")), "key").select("key", "taken").distinct()
    by_key = {r.key: r.taken for r in wanted.collect()}
    keys = {r.text: r.key for r in docs.select("text", mixing.row_key(F.col("source"), F.col("text")).alias("key")).collect() if r.text}
    for text, key in keys.items():
        words = set(text.split())
        assert sum(len(r.text.split()) for r in mixed if set(r.text.split()) <= words) >= by_key.get(key, 0) > 0


def test_mix_reaches_its_targets(docs, texts):
    sized, parts = mixing.mix(docs, [3, 1, 2])
    rows = mixing.words_taken(sized, parts).collect()
    assert all(r.size == len(texts[r["id"]].split()) and r.taken <= 2 * r.size for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    taken = {r["id"]: r.taken for r in rows}
    mixed = mixing.mixed_texts(docs, parts).groupBy("id").agg(F.collect_list("text").alias("texts")).collect()
    assert all(sum(len(x.split()) for x in r.texts) == taken[r["id"]] for r in mixed)


def test_classifier_tells_made_up_junk_from_prose(spark):
    rows = [(i, prose(i, 60) if i % 2 else "buy now!!! " * 20 + prose(i, 20), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = classifier.fit(docs.drop("quality"), docs.where("doc_id < 120").drop("text"))
    scored = classifier.with_scores(docs.where("doc_id >= 120"), model).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored)
    odd = classifier.with_scores(spark.createDataFrame([(None,), ("",), ("  ",)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_classifier_learns_from_long_texts(spark):
    """All examples of junk are long; ids are repeated in one table or the other."""
    rows = [(i, prose(i, 60) if i % 2 else "buy now!!! " * 1800 + prose(i, 20), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = docs.where("doc_id < 80").select("doc_id", "quality")
    model = classifier.fit(docs.select("doc_id", "text").union(docs.where("doc_id < 3").select("doc_id", "text")), labels.union(labels.limit(2)))
    assert all((r.score > 0.5) == (r.quality == 1) for r in classifier.with_scores(docs.where("doc_id >= 80"), model).collect())
    buckets, counts = classifier.bucket_counts(prose(1, 40_000).encode())
    assert len(buckets) == len(counts) == classifier.MOST_BUCKETS


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id int, text string")
    assert passages.near_duplicate_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality_rules.judge_quality(none, labels).count() == 0
    assert quality_rules.judge_quality(docs, labels).count() == docs.count()
    assert lines.drop_boilerplate(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontaminate.benchmark_hits(docs, items).where("size(items) > 0").count() == 0
    assert mixing.words_taken(*mixing.mix(none, [1])).count() == 0
    assert classifier.with_scores(none, classifier.fit(none, labels)).count() == 0
