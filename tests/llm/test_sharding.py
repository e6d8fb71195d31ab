"""Shards and places in them, against their rules, on made-up rows with odd keys."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from profileflow.llm import queries, sharding
from profileflow.session import new_run_dir


def test_records_move_only_to_a_new_shard(spark):
    weights = [1.0, 2.0, 1.0]
    keys = spark.range(20_000).select("id", *(sharding.shard_of(F.col("id"), w).alias(n) for n, w in (("old", weights), ("new", [*weights, 4.0]))), sharding.shard_of(F.col("id").cast("int"), weights).alias("narrow"))
    rows = keys.collect()
    assert all(r.new in (r.old, 3) and r.narrow == r.old for r in rows)
    for name, shares in (("old", weights), ("new", [*weights, 4.0])):
        found = Counter(r[name] for r in rows)
        assert all(abs(found[k] / len(rows) - w / sum(shares)) < 0.015 for k, w in enumerate(shares))


def test_weights_must_be_positive():
    for weights in ([], [1.0, 0.0]):
        with pytest.raises(ValueError, match="weight"):
            sharding.shard_of(F.lit(1), weights)


def test_places_have_no_gaps_in_large_groups(spark):
    """Two thirds of the rows are in one group, and a third are equal."""
    rows = [("big", 7, "x")] * 300 + [("big", k, "y") for k in range(300)] + [(None, None, None)] * 30 + [(f"g{k % 9}", k, "z") for k in range(270)]
    df = spark.createDataFrame(rows, "group string, key int, slot string").withColumnRenamed("slot", "label").repartition(5)
    found = sharding.numbered(df, "group", ["key", "label"]).collect()
    assert Counter((r.group, r.key, r.label) for r in found) == Counter(rows)
    for group in {r[0] for r in rows}:
        own = sorted((r.slot, r.key or 0) for r in found if r.group == group)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [key for _, key in own] == sorted(key for _, key in own)
    assert sharding.numbered(df.limit(0), "group", ["key"]).count() == 0


def test_written_shards_hold_all_rows(spark):
    docs = spark.createDataFrame([(k if k % 50 else None, f"text {k}", "old") for k in range(500)], "doc_id int, text string, shard string")
    path = new_run_dir(spark, "shards")
    sharding.write_shards(docs, path, [1.0] * 7)
    rows = spark.read.parquet(path)
    assert sorted(r.text for r in rows.collect()) == sorted(r.text for r in docs.collect())
    assert rows.where(F.col("shard") != sharding.shard_of(F.col("doc_id"), [1.0] * 7)).count() == 0
    assert rows.where("doc_id is null").select("shard").distinct().count() == 1


def test_sharded_documents(spark, odd):
    """Sizes and checksums are those of the whole texts, on the odd tables with nulls and repeated rows."""
    found = queries.sharded_documents(spark, odd).collect()
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    own = lambda doc_id, text: (doc_id, len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(own(*r) for r in texts)
    shards = {r.doc_id: (r.shard, r.grown_shard) for r in found}
    assert all(shards[r.doc_id] == (r.shard, r.grown_shard) and r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40 for r in found)
    for shard in range(40):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
