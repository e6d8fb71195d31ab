"""The corpus operators applied to folders of landed tables, with production parameters.

Each function takes (spark, tables_dir), where the folder holds `documents`,
`labels`, `benchmark` and `pages` as ``<table>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm import alignment, classifier, collocations, decontaminate, lines, mixing, passages, quality_rules, repeats, sharding, simhash, warc
from profileflow.llm.tables import load
from profileflow.session import new_run_dir

#: One document in this many, by a checksum of its id, is held out from training.
HOLD_OUT = 5
SOURCE_WEIGHTS = [3, 1, 2]
SHARDS = 40


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common, word for word or nearly."""
    found = passages.near_duplicate_passages(load(spark, tables_dir, "documents"), least_words=50)
    return found.withColumnsRenamed({"id": "doc_id", "like_id": "like_doc_id"})


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 3-word shingles within 3 bits, directly or through others."""
    found = simhash.near_duplicates(load(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the statistics they look at."""
    found = quality_rules.judge_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of its pages."""
    return lines.drop_boilerplate(load(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read the archives back and list the records."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(load(spark, tables_dir, "pages"), path, compression="gzip")
    found = warc.read_archives(spark, path, with_payload=False)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    again = F.col("type") == "revisit"
    return found.select(
        page("record_id").alias("page_id"),
        F.when(again, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(again, F.regexp_replace("stated_digest", "^sha256:", "")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix takes that weighs the sources 3, 1, 2 in turn."""
    sized, parts = mixing.mix(load(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    found = mixing.words_taken(sized, parts)
    return found.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality classifier's score of every document; it learns from four fifths of the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0
    model = classifier.fit(docs, load(spark, tables_dir, "labels").where(~held_out))
    found = classifier.with_scores(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain 13-word windows of benchmark items, and how much of them is benchmark text."""
    hits = decontaminate.benchmark_hits(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), window=13)
    found = decontaminate.contamination(hits)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes from earlier ones, and a digest of what is left."""
    found = repeats.remove_repeats(load(spark, tables_dir, "documents"), least=100)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document out of 40 equal ones, its place there, and its shard if there were one more."""
    docs = load(spark, tables_dir, "documents")
    text, shard = F.coalesce(F.col("text"), F.lit("")).cast("binary"), lambda n: sharding.shard_of(F.col("doc_id"), [1.0] * n)
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard(SHARDS).alias("shard"), shard(SHARDS + 1).alias("grown_shard"),
    )
    found = sharding.numbered(rows, "shard", ["doc_id", "text_crc32", "size"])
    return found.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document; `tokenizer_dir` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    found, _ = alignment.token_alignment(load(spark, tables_dir, "documents"), *files, digest=True)
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language, among those that occur ten times or more."""
    found = collocations.best_of_each(collocations.collocations(load(spark, tables_dir, "documents"), least_count=10), 2000)
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
