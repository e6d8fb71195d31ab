"""Quality rules with risk-controlled thresholds.

Each rule rejects documents whose statistic is above a cutoff. The cutoffs are
chosen on documents that people labelled good. They are tightened step by step,
in an order fixed beforehand, as long as an exact binomial test shows that all
rules together reject at most a stated share of good documents in that stratum
(such as a language). Testing in a fixed order up to the first failure keeps
the error level without dividing it among the steps, only among the strata. A
stratum with too few labels to show this gets no cutoff, and its documents are
kept.
"""

from __future__ import annotations

from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.plans.graph import stored

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Statistics of a document, each higher for worse text, with the cutoffs that may be chosen.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbol_share": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.5]),
    "repeated_share": ("n_repeat_words / n_words", [0.1, 0.15, 0.2, 0.3, 0.4]),
    "duplicate_lines": ("n_dup_lines / n_words", [0.002, 0.005, 0.01, 0.02, 0.05]),
    "long_words": ("word_chars / n_words", [7.0, 8.0, 9.0, 10.0, 12.0, 15.0]),
    "short_words": ("-word_chars / n_words", [-4.5, -4.0, -3.5, -3.0, -2.0]),
}

#: (rule, cutoff) in the order in which the cutoffs are tightened: the loosest of every rule, then the next of every rule, and so on.
STEPS = [x for level in zip_longest(*([(name, cut) for cut in sorted(cuts, reverse=True)] for name, (_, cuts) in RULES.items())) for x in level if x]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words lie between ASCII white space. n_dup_lines counts lines with a word
    that equal an earlier line; n_repeat_words counts words inside any run of
    three words that occurs twice or more. A null text counts as empty.
    """
    long = lambda c: c.cast("bigint")
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, SPACES, "")) > 0
    docs = docs.withColumn("_words", F.filter(F.split(body, SPACE), lambda w: w != ""))
    docs = docs.withColumn("_lines", F.filter(F.split(body, "\n"), has_word))
    docs = docs.select(
        *[c for c in docs.columns if c not in (text, "_lines")],
        long(F.size("_words")).alias("n_words"),
        long(F.length(F.translate(body, SPACES, ""))).alias("word_chars"),
        long(F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).alias("n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
    )
    # Runs of three words by hash and position: sorted, equal runs are neighbours.
    runs = F.expr(
        """if(n_words < 3, array(), transform(sequence(0, size(_words) - 3),
             i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as i)))"""
    )
    docs = docs.withColumn("_runs", F.sort_array(runs)).drop("_words")
    repeated = F.expr(
        """filter(transform(_runs, (x, k) -> if(x.h <=> get(_runs, k - 1).h or x.h <=> get(_runs, k + 1).h, x.i, -1)), i -> i >= 0)"""
    )
    docs = docs.withColumn("_at", F.sort_array(repeated)).drop("_runs")
    covered = F.expr("aggregate(transform(_at, (i, k) -> least(3, coalesce(get(_at, k + 1) - i, 3))), 0L, (n, x) -> n + x)")
    return docs.withColumn("n_repeat_words", covered).drop("_at")


def base_failed() -> Column:
    """Documents too short to judge, or mostly made of repeated runs of words."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def rejects_few(n: str, k: str, share: float, level: float) -> Column:
    """Whether `k` rejections among `n` good documents show, at error `level`, that at most `share` of good ones are rejected.

    That is P(X <= k) <= level for X binomial with n draws of `share`, summed
    downwards from its largest term, which is taken as a logarithm.
    """
    return F.expr(
        f"""{k} < {n} * {share}D and
        aggregate(if({k} < 1, array(), sequence(1L, {k})), {n} * ln(1 - {share}D), (s, j) -> s + ln(({n} - j + 1) / j) + ln({share}D / (1 - {share}D)))
        + ln(aggregate(if({k} < 1, array(), sequence({k}, 1L, -1L)), struct(1D as term, 1D as total),
            (s, j) -> struct(s.term * j * (1 - {share}D) / (({n} - j + 1) * {share}D) as term, s.total + s.term * j * (1 - {share}D) / (({n} - j + 1) * {share}D) as total),
            s -> s.total))
        <= ln({level}D)"""
    )


def choose_cutoffs(good: DataFrame, stratum: str, false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): per stratum the lowest safe cutoff of each rule, or null where none is shown to be safe.

    `good` holds the statistics of labelled good documents. With probability
    1 - `error`, the rules together reject at most `false_rejections` of the
    good documents of every stratum.
    """
    strata = max(1, good.select(stratum).distinct().count())
    # The first step that rejects a document. Later steps reject it too, so those shown to be safe come before all others.
    first = F.least(*[F.when(F.expr(f"{RULES[name][0]} > {cut}D"), F.lit(k)) for k, (name, cut) in enumerate(STEPS)])
    rejected = [F.count_if(F.col("_first") <= k).alias(f"rejected_{k}") for k in range(len(STEPS))]
    counts = good.withColumn("_first", first).groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *rejected)
    safe = [F.when(rejects_few("n", f"rejected_{k}", false_rejections, error / strata), F.lit(cut)) for k, (_, cut) in enumerate(STEPS)]
    lowest = [F.coalesce(*[safe[k] for k in reversed(range(len(STEPS))) if STEPS[k][0] == name]).alias(name) for name in RULES]
    return counts.select(stratum, F.struct(*lowest).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """For every row of `docs`: id, stratum, the text statistics, base_failed, cutoffs, and kept.

    `labels` (id, label) marks good documents with 1; those that pass the base
    rules are the holdout that fixes the cutoffs. Null strata form a stratum of
    their own. Repeated rows are judged alike and stay.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text"))
    found = stored(text_statistics(docs).withColumn("base_failed", base_failed()), "statistics")
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct()
    cutoffs = stored(choose_cutoffs(found.where("not base_failed").join(good, "id", "left_semi"), "stratum"), "cutoffs")
    found = found.join(cutoffs.withColumnRenamed("stratum", "_stratum"), F.expr("stratum <=> _stratum"), "left").drop("_stratum")
    above = reduce(lambda a, b: a | b, [F.coalesce(F.expr(f"{stat} > cutoffs.{name}"), F.lit(False)) for name, (stat, _) in RULES.items()])
    return found.withColumn("kept", ~F.col("base_failed") & ~above)
