"""Boilerplate lines: text that a site repeats on many of its pages.

A line is boilerplate on a site if the share of the site's pages that contain
it is above a limit. The same line stays on sites where it is rare.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.plans.graph import stored


def bare(line: Column) -> Column:
    """A line without ASCII white space at its ends; lines may end in a carriage return."""
    # Trimming anything but blanks is slow, and few lines need it.
    rare = reduce(or_, (F.contains(line, F.lit(c)) for c in "\t\r\x0b\x0c"))
    return F.when(rare, F.trim(line, F.lit(" \t\r\x0b\x0c"))).otherwise(F.trim(line))


def line_key(line: Column) -> Column:
    """Lines are compared without white space at their ends."""
    return F.xxhash64(bare(line))


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str, most_pages: float, least_pages: int) -> DataFrame:
    """(site, lines): per site the keys of its boilerplate lines.

    A site has at most (lines of its average page) / `most_pages` of them, so
    each list is short however large the site is.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: bare(x) != "")
    keys = F.array_distinct(F.transform(lines, line_key))
    pages = docs.select(F.col(site_col).alias("site"), keys.alias("keys"))
    # The null key counts the pages, in the same pass as the lines.
    counted = pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), F.coalesce("keys", F.array().cast("array<bigint>")))).alias("key"))
    counts = stored(counted.groupBy("site", "key").count().where(f"key is null or count >= {least_pages}"), "lines")
    totals = counts.where("key is null").select(F.col("site").alias("of"), F.col("count").alias("total"))
    often = counts.where("key is not null").join(totals, F.expr("site <=> of")).where(F.col("count") > F.col("total") * most_pages)
    return stored(often.groupBy("site").agg(F.collect_list("key").alias("lines")), "boilerplate")


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", most_pages: float = 0.08, least_pages: int = 3) -> DataFrame:
    """`docs` with boilerplate lines taken out of the text, all other columns as they are, and n_dropped, the lines taken out.

    A line goes if it is on more than `most_pages` of its site's pages. The
    share decides for small sites too; `least_pages` only tells a repeated line
    from one that a page or a copy of it has by itself. A page counts once
    however often it repeats the line; repeated rows count as pages. Null sites
    form one site. Blank lines and null texts stay.
    """
    found = boilerplate_lines(docs, site_col, text_col, most_pages, least_pages).toDF("_site", "_lines")
    docs = docs.join(found, F.col(site_col).eqNullSafe(F.col("_site")), "left")
    keep = lambda line: (bare(line) == "") | ~F.array_contains("_lines", line_key(line))
    kept = F.when(F.col("_lines").isNotNull(), F.filter(F.split(F.col(text_col), "\n"), keep))
    docs = docs.withColumn("_kept", kept)
    text = F.coalesce(F.array_join("_kept", "\n"), F.col(text_col))
    dropped = F.coalesce(F.size(F.split(F.col(text_col), "\n")) - F.when(F.col("_kept").isNotNull(), F.size("_kept")), F.lit(0))
    return docs.withColumns({text_col: text, "n_dropped": dropped.cast("bigint")}).drop("_site", "_lines", "_kept")
