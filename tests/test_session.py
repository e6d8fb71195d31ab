"""Where jobs write: the shared folder named by the session, never a local fallback."""

from __future__ import annotations

import pytest

from profileflow.session import new_run_dir, path_exists, shared_root, unique_name, write_small_file


def test_runs_get_fresh_folders_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_unique_names_are_catalog_safe():
    name = unique_name("spark_streams")
    assert name.startswith("spark_streams_") and name.replace("_", "").isalnum()


def test_small_files_are_written_and_found(spark):
    path = new_run_dir(spark, "small") + "/note.txt"
    assert not path_exists(spark, path)
    write_small_file(spark, path, "one line\n")
    assert path_exists(spark, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["one line"]


class _NoCheckpointConf:
    """A stand-in session whose configuration names no checkpoint folder."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default

    class sparkContext:
        @staticmethod
        def getCheckpointDir():
            return None


def test_a_session_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_NoCheckpointConf())
