"""The keyed table: a primary-key table on Parquet with upsert semantics.

Parquet has no primary key and no MERGE, so the table is kept as an append log
of versioned row writes and read as the newest write per key:

* ``{name}_writes`` holds every write with its ``_version`` and the ``_batch``
  it came in. It is partitioned by ``_batch`` and each batch replaces its own
  partition, so replaying a batch after a failure writes nothing twice.
* ``{name}`` is a view with one row per key: the whole row of the write with
  the largest version, so a newer null overwrites an older value. Ties (only
  possible between equal writes) are broken on the values, deterministically.
* ``{name}_rejects`` is a view of refused writes, those whose key is null.

Reading the view is one aggregation with a map-side partial step, so a key that
holds a large share of the writes collapses to one row per task before the
shuffle. :meth:`KeyedTable.compact` folds the log into a single snapshot batch.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow import schemas
from profileflow.operators.consumer import conform_to_table
from profileflow.session import path_exists

log = logging.getLogger(__name__)

VERSION_COL = "_version"
BATCH_COL = "_batch"

# Version given to rows that already existed when a table was taken over: older than any write.
EXISTING_VERSION = -(2**63)

# Added to the time of writes that carry no version, which makes them older than all that do.
UNVERSIONED = -(2**62)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_time_version() -> Column:
    """A version for writes that carry none: later ones win among themselves, and any write with a version wins over them.

    So a replayed or repeated load never undoes an upsert.
    """
    return F.unix_micros(F.current_timestamp()) + F.lit(UNVERSIONED)


@dataclass(frozen=True)
class KeyedTable:
    """Handle on a keyed table created by :func:`ensure_table`."""

    spark: SparkSession
    database: str
    name: str
    schema: T.StructType
    key: str

    @property
    def qualified(self) -> str:
        return f"{_q(self.database)}.{_q(self.name)}"

    @property
    def writes_table(self) -> str:
        return f"{_q(self.database)}.{_q(self.name + '_writes')}"

    @property
    def rejects_view(self) -> str:
        return f"{_q(self.database)}.{_q(self.name + '_rejects')}"

    def read(self) -> DataFrame:
        """The table as it stands: one row per key, columns in table order."""
        return self.spark.table(self.qualified)

    def rejected(self) -> DataFrame:
        """Writes that were refused because their key is null."""
        return self.spark.table(self.rejects_view)

    def count(self) -> DataFrame:
        """One row, `count`: the number of keys stored."""
        return count_rows(self.read())

    def describe(self) -> DataFrame:
        """One row per column: position (from 1), col_name and data_type."""
        fields = self.read().schema.fields
        rows = [(i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(fields)]
        return self.spark.createDataFrame(rows, "position int, col_name string, data_type string")

    def write(self, rows: DataFrame, batch: str, version: Column | str | int | None = None) -> None:
        """Write `rows` as one batch of whole-row writes.

        Columns are matched by name and missing ones written as null. `version`
        orders writes to the same key: a column name, a Column, a number, or
        None for the write time. Writing the same `batch` again replaces it, so
        a replayed batch is idempotent. Rows with a null key are kept out of the
        table and reported by :meth:`rejected`. Write errors are raised.
        """
        if isinstance(version, str):
            version_col = F.col(version)
        elif isinstance(version, Column):
            version_col = version
        elif version is None:
            version_col = write_time_version()
        else:
            version_col = F.lit(int(version))
        # The log may have gained columns since this handle was made, and the insert goes by position.
        log_schema = T.StructType([f for f in self.spark.table(self.writes_table).schema if f.name != BATCH_COL])
        staged = conform_to_table(rows.withColumn(VERSION_COL, version_col.cast("bigint")), log_schema)
        # The rows may belong to another session (a streaming micro-batch does),
        # so the temporary view and the insert both run in that session.
        session = staged.sparkSession
        view = f"profileflow_write_{uuid.uuid4().hex}"
        staged.createOrReplaceTempView(view)
        cols = ", ".join(_q(c) for c in staged.columns)
        try:
            session.sql(
                f"INSERT OVERWRITE TABLE {self.writes_table} PARTITION ({_q(BATCH_COL)} = {_sql_text(batch)}) "
                f"SELECT {cols} FROM {_q(view)}"
            )
        finally:
            session.catalog.dropTempView(view)

    def load_existing(self, rows: DataFrame, batch: str = "existing") -> None:
        """Take over rows stored before this table existed, older than any later write."""
        self.write(rows, batch, EXISTING_VERSION)

    def compact(self, batch: str | None = None) -> None:
        """Rewrite the log as one snapshot batch holding only the newest write per key.

        The snapshot covers the batches found at the start; one written meanwhile
        stays as it is. Refused writes are carried over. The snapshot is written
        first and the batches it covers are dropped from the catalog after, so a
        failure in between leaves a readable table with the same contents. The
        table is external: the dropped batches' files stay on storage for a
        retention job to remove, and recovering them later changes no row, since
        the snapshot holds the newest versions.
        """
        batch = batch or f"snapshot-{uuid.uuid4().hex}"
        if not self.spark.sparkContext.getCheckpointDir():
            raise ValueError("compact needs spark.checkpoint.dir to cut the snapshot's lineage")
        old = self.batches()
        writes = self.spark.table(self.writes_table).where(F.col(BATCH_COL).isin(old))
        latest = self._latest_writes(writes)
        refused = writes.where(F.col(self.key).isNull()).select(latest.columns)
        self.write(latest.unionByName(refused).checkpoint(), batch, VERSION_COL)
        for name in old:
            if name != batch:
                self.spark.sql(
                    f"ALTER TABLE {self.writes_table} DROP IF EXISTS PARTITION ({_q(BATCH_COL)} = {_sql_text(name)})"
                )

    def add_columns(self, fields: list[T.StructField]) -> KeyedTable:
        """The table with more columns. Stored rows stay and are null there; columns it has already are left alone.

        Consumers started with the returned table fill the new columns; those
        that still run with this one can go on and leave them null.
        """
        present = set(self.spark.table(self.writes_table).columns)
        missing = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in fields if f.name not in present)
        if missing:
            self.spark.sql(f"ALTER TABLE {self.writes_table} ADD COLUMNS ({missing})")
        known = set(self.schema.fieldNames())
        grown = replace(self, schema=T.StructType([*self.schema.fields, *(f for f in fields if f.name not in known)]))
        grown._define_views("CREATE OR REPLACE VIEW")
        return grown

    def _define_views(self, create: str) -> None:
        """Define the view of the newest rows and that of refused writes; `create` says what happens to existing ones."""
        others = [f.name for f in self.schema.fields if f.name != self.key]
        newest = ", ".join(_q(n) for n in [VERSION_COL] + others)
        picked = ", ".join(f"w.{_q(n)} AS {_q(n)}" for n in others)
        order = ", ".join(_q(f.name) for f in self.schema.fields)
        self.spark.sql(
            f"{create} {self.qualified} AS "
            f"SELECT {order} FROM (SELECT {_q(self.key)}, {picked} FROM "
            f"(SELECT {_q(self.key)}, max(struct({newest})) AS w FROM {self.writes_table} "
            f"WHERE {_q(self.key)} IS NOT NULL GROUP BY {_q(self.key)}))"
        )
        self.spark.sql(
            f"{create} {self.rejects_view} AS "
            f"SELECT {order}, {_q(VERSION_COL)}, {_q(BATCH_COL)} FROM {self.writes_table} WHERE {_q(self.key)} IS NULL"
        )

    def batches(self) -> list[str]:
        """The names of the batches in the log."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.writes_table}").collect()
        return [unquote(r[0].split("=", 1)[1]) for r in rows]

    def _log_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(VERSION_COL, T.LongType(), True)])

    def _latest_writes(self, writes: DataFrame) -> DataFrame:
        names = [f.name for f in self.schema.fields if f.name != self.key]
        newest = F.max(F.struct(F.col(VERSION_COL), *[F.col(n) for n in names])).alias("w")
        return (
            writes.where(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(newest)
            .select(self.key, *[F.col("w")[n].alias(n) for n in names], F.col("w")[VERSION_COL].alias(VERSION_COL))
        )


def ensure_table(
    spark: SparkSession,
    location: str,
    database: str = schemas.USERS_NAMESPACE,
    name: str = schemas.USERS_TABLE,
    schema: T.StructType = schemas.TABLE_SCHEMA,
    key: str = schemas.TABLE_KEY,
) -> KeyedTable:
    """Create the namespace and the keyed table if absent; keep any rows already stored.

    `location` is the namespace's folder on shared storage. Running it again,
    in this session or a later one, changes nothing: a table found on storage
    but not yet in the catalog is registered and its batches recovered.
    """
    if key not in schema.fieldNames():
        raise ValueError(f"key column {key!r} is not in the schema")
    base = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)} LOCATION {_sql_text(base + '/' + database + '.db')}")
    table = KeyedTable(spark, database, name, schema, key)
    writes_name = name + "_writes"
    if not spark.catalog.tableExists(f"{_q(database)}.{_q(writes_name)}"):
        cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in table._log_schema().fields)
        path = f"{base}/{database}.db/{writes_name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.writes_table} ({cols}, {_q(BATCH_COL)} string) "
            f"USING parquet PARTITIONED BY ({_q(BATCH_COL)}) LOCATION {_sql_text(path)}"
        )
        if path_exists(spark, path):
            log.info("taking over the keyed table stored at %s", path)
            spark.sql(f"ALTER TABLE {table.writes_table} RECOVER PARTITIONS")
    table._define_views("CREATE VIEW IF NOT EXISTS")
    return table


def count_rows(table: DataFrame) -> DataFrame:
    """One row, `count`: the number of rows of a keyed table, which is its number of keys."""
    return table.agg(F.count(F.lit(1)).alias("count"))


# Data source name of the Cassandra connector for Spark.
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def cassandra_options(keyspace: str = schemas.USERS_NAMESPACE, table: str = schemas.USERS_TABLE) -> dict[str, str]:
    """Options naming one Cassandra table for the connector's source and sink."""
    return {"keyspace": keyspace, "table": table}


def write_cassandra(rows: DataFrame, keyspace: str = schemas.USERS_NAMESPACE, table: str = schemas.USERS_TABLE) -> None:
    """Append table-shaped rows to a Cassandra table, which upserts by primary key.

    Needs the Cassandra connector on the classpath. Rows are conformed by name
    first; a null key is refused by Cassandra itself and raises.
    """
    conform_to_table(rows).write.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table)).mode(
        "append"
    ).save()
