"""Jobs about the people in the user table: their number by country, who they are, and their current profiles.

Each job takes a session and a folder of landed tables, like those of
:mod:`profileflow.jobs`. The SQL constants (DuckDB dialect) state what a job
returns; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow import schemas
from profileflow.jobs import load, stream_path
from profileflow.plans import people
from profileflow.session import new_run_dir
from profileflow.streaming.profiles import read_profiles, run_profile_merger

USER_GROWTH_SQL = f"""
WITH users AS (SELECT DISTINCT {", ".join(schemas.TABLE_COLUMNS[1:])} FROM created_users),
dated AS (
  SELECT CASE WHEN contains(address, ', ') THEN string_split(address, ', ')[-1] END AS country, registered_date[:7] AS month
  FROM users WHERE regexp_matches(registered_date, '^[0-9]{{4}}-(0[1-9]|1[0-2])')
), months AS (
  SELECT strftime(unnest(generate_series(min(month || '-01')::DATE, max(month || '-01')::DATE, INTERVAL 1 MONTH)), '%Y-%m') AS month FROM dated
)
SELECT c.country, m.month, count(*) FILTER (WHERE d.month = m.month) AS new_users, count(*) FILTER (WHERE d.month <= m.month) AS total_users
FROM (SELECT DISTINCT country FROM dated) c CROSS JOIN months m JOIN dated d ON d.country IS NOT DISTINCT FROM c.country
GROUP BY c.country, m.month
"""


def user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and total users per country and month."""
    return people.user_growth(load(spark, tables_dir, "created_users"))


def link_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ids of the user table and its writes belong to one person."""
    return people.link_ids([load(spark, tables_dir, "created_users"), load(spark, tables_dir, "user_writes")])


def merge_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current profile of every username, from the streams of new users and of changes to single fields."""
    run = new_run_dir(spark, "profiles")
    messages = spark.readStream.schema(schemas.TOPIC_SCHEMA).parquet(stream_path(tables_dir, "live_messages"))
    run_profile_merger(messages, f"{run}/profiles", f"{run}/checkpoints/profiles")
    return read_profiles(spark, f"{run}/profiles")
