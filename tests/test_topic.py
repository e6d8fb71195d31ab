"""The Parquet topic: offsets per partition, idempotent publishes and reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.session import new_run_dir
from profileflow.sources.topic import publish, read_topic


def values(spark, n, parts=3):
    return spark.range(n).repartition(parts).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))


def offsets_by_partition(df):
    out = {}
    for r in df.select("partition", "offset").collect():
        out.setdefault(r["partition"], []).append(r["offset"])
    return {p: sorted(o) for p, o in out.items()}


def test_offsets_are_contiguous_and_continue(spark):
    path = new_run_dir(spark, "topic")
    first = publish(values(spark, 100), path, "b1", partitions=4)
    second = publish(values(spark, 50), path, "b2", partitions=4)
    everything = read_topic(spark, path)
    assert everything.count() == 150
    per_part = offsets_by_partition(everything)
    for offs in per_part.values():
        assert offs == list(range(len(offs)))
    assert min(offsets_by_partition(second)[0]) > max(offsets_by_partition(first)[0])
    assert everything.where(F.col("key").isNotNull()).count() == 0
    assert {r[0] for r in everything.select("topic").distinct().collect()} == {"users_created"}


def test_republishing_a_batch_gives_the_same_messages(spark):
    path = new_run_dir(spark, "topic")
    src = spark.createDataFrame([(f"v{i}".encode(),) for i in range(30)], "value binary")
    src.write.parquet(path + "_src")
    stable = spark.read.parquet(path + "_src")
    one = sorted(map(tuple, publish(stable, path, "b", partitions=3).select("value", "partition", "offset").collect()))
    two = sorted(map(tuple, publish(stable, path, "b", partitions=3).select("value", "partition", "offset").collect()))
    assert one == two
    assert read_topic(spark, path).count() == 30


def test_values_survive_publishing(spark):
    path = new_run_dir(spark, "topic")
    published = publish(values(spark, 20), path, "b", partitions=2)
    assert sorted(bytes(r[0]).decode() for r in published.select("value").collect()) == sorted(str(i) for i in range(20))


def test_kafka_writes_fail_loudly_without_a_connector(spark):
    import pytest

    from profileflow.sources.topic import publish_kafka, read_kafka

    values = spark.createDataFrame([(b"v",)], "value binary")
    with pytest.raises(Exception, match="(?i)kafka"):
        publish_kafka(values, "broker.invalid:9092")
    with pytest.raises(Exception, match="(?i)kafka"):
        read_kafka(spark, "broker.invalid:9092")


def test_batches_keep_their_offsets_whatever_their_names(spark):
    path = new_run_dir(spark, "topic")
    names = ["007", "7", "1", "b2", "2024-01-01", "all"]
    for name in names:
        publish(values(spark, 12), path, name, partitions=3)
    before = sorted(map(tuple, read_topic(spark, path).select("partition", "offset").collect()))
    assert len(set(before)) == len(before) == 12 * len(names)
    publish(values(spark, 12), path, "007", partitions=3)
    assert sorted(map(tuple, read_topic(spark, path).select("partition", "offset").collect())) == before
    grown = publish(values(spark, 30), path, "7", partitions=3)
    assert grown.agg(F.min("offset")).first()[0] == 24
    assert read_topic(spark, path).select("partition", "offset").distinct().count() == 5 * 12 + 30


def test_publishing_loses_nothing_when_the_input_is_split_anew(spark):
    """The input's rows move to other tasks each time that it is read, as when executors join or leave."""
    shifting = spark.range(1000).repartition(5, F.rand()).select(F.col("id").cast("string").cast("binary").alias("value"))
    published = publish(shifting, new_run_dir(spark, "topic"), "b", partitions=4)
    assert published.select("value").distinct().count() == 1000
    assert published.select("partition", "offset").distinct().count() == 1000


def test_publish_stores_headers_and_odd_batch_names(spark):
    """Columns besides key and value go along, and a batch may be named after a run with colons in its time."""
    path, name = new_run_dir(spark, "headers"), "manual__2024-01-01T00:00:00+00:00"
    values = spark.createDataFrame([(bytes([k]), k) for k in range(5)], "value binary, request_id int")
    for batch in (name, "later", name):
        publish(values, path, batch, partitions=2)
    assert read_topic(spark, path).columns == list(schemas.TOPIC_COLUMNS)
    rows = spark.read.parquet(path).collect()
    assert sorted((r.batch, r.value[0]) for r in rows) == sorted((b, k) for b in (name, "later") for k in range(5))
    assert all(r.value[0] == r.request_id for r in rows)
    for partition in range(2):
        offsets = sorted(r.offset for r in rows if r.partition == partition)
        assert offsets == list(range(len(offsets)))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = [x.getPath().getName() for x in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    assert not any(":" in x for x in names)
