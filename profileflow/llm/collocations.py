"""Phrases whose words stand together more often than chance explains.

Only the longest windows are counted: every word with the two that follow it,
padded where the piece of text ends. A phrase of fewer words is the start of
such windows, so its count is the sum over what follows it, by ROLLUP. Windows
too rare to be phrases are shortened on the way, which changes no sum. Windows
are dealt out by their first two words, so that the text is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow.llm.tables import runs_of_size, with_package
from profileflow.plans.graph import stored

#: Bytes of text that are split into words at once.
CHUNK = 4_000_000
#: Words whose windows are counted at once. Numbers of three of them fit into 63 bits.
SPAN = 1 << 20
#: What ends a piece of text, and what stands in for a missing word.
ENDS, PAD = r"[.,;:!?\n-\r]", ""


def count_windows(words: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """(pairs, thirds, counts): the windows of three words in `words`, the first two with a blank between them, where "." ends a piece. The last two words only follow others."""
    words = words.dictionary_encode()
    names = pa.concat_arrays([words.dictionary, pa.array([PAD], words.dictionary.type)])
    codes, end, pad = words.indices.to_numpy().astype(np.int64), pc.index(words.dictionary, ".").as_py(), len(names) - 1
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    second = np.where(second == end, pad, second)
    third = np.where((third == end) | (second == pad), pad, third)
    found, counts = np.unique(((first * len(names) + second) * len(names) + third)[first != end], return_counts=True)
    rest, third = np.divmod(found, len(names))
    first, second, third = (names.take(pa.array(x)) for x in (*np.divmod(rest, len(names)), third))
    return pc.binary_join_element_wise(first, second, pa.scalar(" ", names.type)), third, counts


def word_windows(docs: DataFrame) -> DataFrame:
    """(lang, pair, third, n): counts of the windows of `docs` (lang, text), added up over parts of each task only."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                own = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                for lo, hi in runs_of_size(own, CHUNK):
                    yield from windows_of(own[lo:hi], lang.as_py())

    def windows_of(texts: pa.Array, lang: str) -> Iterator[pa.RecordBatch]:
        texts = texts.cast(pa.large_string())
        # Joining copies the texts: ascii_lower gives wrong text for a slice that was cast.
        ended = pc.ascii_lower(pc.binary_join_element_wise(texts, *(pa.scalar(x, texts.type) for x in (".", ""))))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(ended, ENDS, " . ")).flatten()
        words = pa.concat_arrays([words.filter(pc.not_equal(words, "")), pa.array([".", "."], words.type)])
        for at in range(0, len(words) - 2, SPAN):
            pairs, thirds, counts = count_windows(words[at : at + SPAN + 2])
            yield pa.record_batch([pa.array([lang] * len(counts), pa.string()), pairs.cast(pa.string()), thirds.cast(pa.string()), pa.array(counts)], ["lang", "pair", "third", "n"])

    return with_package(docs).mapInArrow(work, "lang string, pair string, third string, n bigint")


def phrase_counts(docs: DataFrame, least_count: int) -> DataFrame:
    """(lang, size, phrase, n): phrases of one to three words that occur `least_count` times or more, and with size 0 all words of the language."""
    windows = word_windows(docs).repartition("lang", "pair").groupBy("lang", "pair", "third").agg(F.sum("n").alias("n"))
    # Every window counts for the pair it begins with, and is kept whole only if it is frequent.
    common, alone = (F.col("n") >= least_count) & (F.col("third") != PAD), F.lit(None).cast("string")
    windows = windows.select("lang", "pair", F.explode(F.when(common, F.array(alone, "third")).otherwise(F.array(alone))).alias("third"), "n")
    windows = windows.groupBy("lang", "pair", "third").agg(F.sum("n").alias("n"))
    counts = docs.sparkSession.sql(
        """
        SELECT lang, 3 - CAST(bit_count(grouping_id()) AS INT) AS size, concat_ws(' ', w1, w2, w3) AS phrase, if(grouping(w3) = 0, sum(n), sum(begun)) AS n
        FROM (
            SELECT lang, split_part(pair, ' ', 1) AS w1, if(n >= {least}, split_part(pair, ' ', 2), '') AS w2, coalesce(third, '') AS w3, n, if(third IS NULL, n, 0) AS begun
            FROM {windows}
        ) GROUP BY lang, ROLLUP (w1, w2, w3)
        """,
        windows=windows,
        least=least_count,
    )
    # A phrase that ends in a blank is a window that ended, or became rare, before its last words.
    return stored(counts.where(f"(n >= {least_count} or size = 0) and not endswith(phrase, ' ')"), "phrases")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_count: int = 10, most_inside: int = 50) -> DataFrame:
    """Phrases of two and three words by how closely their words belong together: lang, phrase, a, l, r, n and score.

    Pieces of text end at line ends and at any of ``.,;:!?``; words lie between
    blanks and tabs, A-Z lower-cased. A phrase that occurs a times, cut into
    parts that occur l and r times, scores a * a / (l * r) in millionths, rounded
    down; the worst cut counts, the first of equal ones. n is the number of
    words of the language. Phrases that occur fewer than `least_count` times are
    left out, and so are those that lie inside a longer one which occurs at least
    `most_inside` percent as often. Languages are apart; no language is `und`.
    Null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = phrase_counts(texts, least_count)
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    exact = lambda c: F.col(c).cast("decimal(15, 0)")
    cuts = cuts.withColumn("millionths", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7, 0)")).withColumn("chance", exact("l") * exact("r"))
    worst = F.min(F.struct(F.expr("millionths div chance").alias("score"), "k", "l", "r")).alias("worst")
    scored = cuts.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {most_inside} * a")
    return scored.join(counts.where("size = 0").select("lang", "n"), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_of_each(phrases: DataFrame, most: int) -> DataFrame:
    """The first `most` phrases of each language, with their rank from 1: by score and count, equal ones by their UTF-8 bytes."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
