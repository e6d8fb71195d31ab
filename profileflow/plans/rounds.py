"""The pipeline run again and again on the same topic, keyed table and checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow import schemas
from profileflow.plans.producer import ProducerOutputs, produce_batch
from profileflow.session import unique_name
from profileflow.sources.table import ensure_table
from profileflow.sources.topic import stream_topic
from profileflow.streaming.consumer import run_users_consumer


def utc_month(time: str):
    """The calendar month of a timestamp column in UTC, such as 2024-01, whatever the session's time zone."""
    return F.expr(f"date_format(date_from_unix_date(cast(floor(unix_seconds({time}) / 86400) as int)), 'yyyy-MM')")


def ingest_rounds(responses: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Publish and load the responses month by month under `root`; (month, published, stored) after each round.

    A round takes the runs that started in its month. The responses are laid
    out by month first, so that a round reads only its own.
    """
    spark = responses.sparkSession
    runs = runs.where("started_at is not null").withColumn("month", utc_month("started_at"))
    responses.join(runs.select("run_id", "month"), "run_id").write.partitionBy("month").parquet(f"{root}/arrived")
    schema = T.StructType([*responses.schema.fields, T.StructField("month", T.StringType())])
    arrived = spark.read.schema(schema).parquet(f"{root}/arrived")
    outputs = ProducerOutputs.under(root)
    table = ensure_table(spark, root, database=unique_name(schemas.USERS_NAMESPACE))
    rounds = []
    for (month,) in runs.select("month").distinct().orderBy("month").collect():
        this_month = F.col("month") == month
        published = produce_batch(arrived.where(this_month).drop("month"), runs.where(this_month).drop("month"), outputs, month)
        run_users_consumer(stream_topic(spark, outputs.topic), table, f"{root}/checkpoints/consumer")
        rounds.append((month, published.count(), table.read().count()))
    return spark.createDataFrame(rounds, "month string, published bigint, stored bigint")
