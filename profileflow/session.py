"""Where jobs keep their checkpoints, tables and staging data.

Streaming checkpoints and written tables must live on storage every executor
and a restarted driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` in this session."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError(
            f"{CHECKPOINT_DIR_CONF} is not set: name a folder on shared storage for checkpoints and tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/profileflow/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """`df` written once under the shared root and read back; the copy goes at the end of the block."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses, for isolated namespaces and views."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_small_file(spark: SparkSession, path: str, data: str | bytes) -> None:
    """Write a small file (text or bytes) to `path` from the driver, replacing any earlier file.

    For metadata of a handful of rows, where a Spark job would cost more than
    the write. On object stores the file appears whole or not at all.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(data.encode("utf-8") if isinstance(data, str) else data))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file at `path`, or None if there is no such file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


_SHIPPED: dict[str, set[str]] = {}


def ship_package(spark: SparkSession, package: str) -> None:
    """Make the top-level Python package `package` importable by executors, as ``--py-files`` would.

    The package's ``.py`` files are zipped in memory, written under the shared
    root and added to the session with ``addPyFile``, once per application.
    Packages that executors can already import (installed on the cluster) lose
    nothing by being shipped as well.
    """
    import importlib
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    done = _SHIPPED.setdefault(app, set())
    if package in done:
        return
    module = importlib.import_module(package)
    folder = os.path.dirname(os.path.abspath(module.__file__))
    base = os.path.dirname(folder)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, _, files in os.walk(folder):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, base))
    target = f"{new_run_dir(spark, 'pyfiles')}/{package}.zip"
    write_small_file(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    done.add(package)
