"""Jobs that watch the pipeline: consumers' lag, late messages, traffic, changes and quality of stored users.

Each job takes a session and a folder of landed tables, like those of
:mod:`profileflow.jobs`. The SQL constants (DuckDB dialect) state what a job
returns; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow import schemas
from profileflow.jobs import load, stream_path
from profileflow.plans import health
from profileflow.plans.rounds import ingest_rounds
from profileflow.session import new_run_dir
from profileflow.streaming.traffic import read_traffic, run_traffic_counter

CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM live_messages),
readers AS (SELECT DISTINCT consumer, topic FROM consumer_commits),
c AS (
  SELECT consumer, topic, "partition", committed_offset, committed_at FROM consumer_commits
  QUALIFY row_number() OVER (PARTITION BY consumer, topic, "partition" ORDER BY commit_id DESC) = 1
)
SELECT r.consumer, m.topic, m."partition", any_value(c.committed_offset) AS committed_offset,
       any_value(c.committed_at) AS committed_at, max(m."offset") AS latest_offset,
       count(*) FILTER (WHERE c.committed_offset IS NULL OR m."offset" > c.committed_offset) AS waiting
FROM m JOIN readers r ON m.topic = r.topic
LEFT JOIN c ON c.consumer = r.consumer AND c.topic = m.topic AND c."partition" = m."partition"
GROUP BY r.consumer, m.topic, m."partition"
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages each consumer still has to load, per topic partition."""
    return health.consumer_lag(load(spark, tables_dir, "consumer_commits"), load(spark, tables_dir, "live_messages"))


LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM live_messages),
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", latest_seen,
       (epoch_us(latest_seen) - epoch_us("timestamp")) / 1e6 AS seconds_behind
FROM s WHERE latest_seen - "timestamp" > INTERVAL 1 HOUR
"""


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages created more than an hour before one that already stood in their partition."""
    return health.late_messages(load(spark, tables_dir, "live_messages"))


HOURLY_TRAFFIC_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM live_messages)
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM m GROUP BY ALL
"""


def hourly_topic_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per topic and hour, counted from the running stream."""
    run = new_run_dir(spark, "traffic")
    messages = spark.readStream.schema(schemas.TOPIC_SCHEMA).parquet(stream_path(tables_dir, "live_messages"))
    run_traffic_counter(messages, f"{run}/traffic", f"{run}/checkpoints/traffic")
    return read_traffic(spark, f"{run}/traffic")


_CHANGED_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in schemas.TABLE_COLUMNS[1:])
_FIELDS_SQL = ", ".join(schemas.TABLE_COLUMNS[1:])

USER_CHANGES_SQL = f"""
WITH rows AS (
  SELECT id, NULL::BIGINT AS version, {_FIELDS_SQL} FROM created_users
  UNION ALL
  SELECT DISTINCT id, version, {_FIELDS_SQL} FROM user_writes WHERE id IS NOT NULL
), compared AS (
  SELECT id, version, CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS change,
         list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) AS changed_columns
  FROM rows WINDOW w AS (PARTITION BY id ORDER BY version NULLS FIRST)
)
SELECT * FROM compared WHERE version IS NOT NULL AND (change = 'insert' OR len(changed_columns) > 0)
"""


def user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each write changed in the keyed user table."""
    return health.table_changes(load(spark, tables_dir, "created_users"), load(spark, tables_dir, "user_writes"))


def _column_quality_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls,
       count(*) FILTER (WHERE trim({name}, ' ') = '') AS blanks,
       count(*) FILTER (WHERE trim({name}, ' ') NOT IN ('', {name})) AS padded,
       count(DISTINCT {name}) AS distinct_values, CAST(max(length({name})) AS INTEGER) AS max_length,
       (SELECT {name} FROM created_users WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM created_users WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY 1 DESC LIMIT 1), 0) AS top_rows
FROM created_users"""


USER_TABLE_QUALITY_SQL = " UNION ALL ".join(map(_column_quality_sql, schemas.TABLE_COLUMNS))


def user_table_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank, padded and repeated values per column of the keyed user table."""
    return health.column_quality(load(spark, tables_dir, "created_users"))


def response_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and JSON type in the API's responses, to notice when the endpoint changes its format."""
    return health.response_shapes(load(spark, tables_dir, "api_responses"))


def ingest_month_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer and consumer run once for every month of producer runs, on the same topic, table and checkpoint."""
    responses, runs = load(spark, tables_dir, "api_responses"), load(spark, tables_dir, "producer_runs")
    return ingest_rounds(responses, runs, new_run_dir(spark, "rounds"))
