"""The keyed table: create-if-absent, by-name writes, upserts, refused keys and replays."""

from __future__ import annotations

from profileflow import schemas
from profileflow.session import new_run_dir, unique_name
from profileflow.sources.table import ensure_table


def users(spark, rows):
    return spark.createDataFrame(rows, schemas.TABLE_SCHEMA)


def row(i, email="e", phone="p"):
    return (f"id{i}", "f", "l", "g", "a", "pc", "d", email, "u", "r", phone, "pic")


def new_table(spark):
    return ensure_table(spark, new_run_dir(spark, "t"), database=unique_name("t"))


def test_ensure_twice_keeps_rows_and_layout(spark):
    loc, db = new_run_dir(spark, "t"), unique_name("t")
    table = ensure_table(spark, loc, database=db)
    assert table.read().count() == 0
    table.load_existing(users(spark, [row(1), row(2)]))
    again = ensure_table(spark, loc, database=db)
    assert again.read().count() == 2
    assert tuple(again.read().columns) == schemas.TABLE_COLUMNS
    described = [(r.position, r.col_name, r.data_type) for r in again.describe().collect()]
    assert described == [(i + 1, c, "string") for i, c in enumerate(schemas.TABLE_COLUMNS)]


def test_table_found_on_storage_is_taken_over(spark):
    loc, db = new_run_dir(spark, "t"), unique_name("t")
    table = ensure_table(spark, loc, database=db)
    table.load_existing(users(spark, [row(1), row(2)]))
    table.write(users(spark, [row(1, email="newer")]), "b1")
    # Forget the catalog entries, as a new metastore would; the files stay (the table is external).
    spark.sql(f"DROP VIEW {table.qualified}")
    spark.sql(f"DROP VIEW {table.rejects_view}")
    spark.sql(f"DROP TABLE {table.writes_table}")
    again = ensure_table(spark, loc, database=db)
    got = {r["id"]: r["email"] for r in again.read().collect()}
    assert got == {"id1": "newer", "id2": "e"}


def test_newer_write_wins_whole_row_including_nulls(spark):
    table = new_table(spark)
    table.load_existing(users(spark, [row(1), row(2)]))
    writes = spark.createDataFrame(
        [("id1", 5, "new@x"), ("id1", 3, "old@x"), ("id3", 1, "n@x")], "id string, version long, email string"
    )
    table.write(writes, "w1", version="version")
    got = {r["id"]: r for r in table.read().collect()}
    assert set(got) == {"id1", "id2", "id3"}
    assert got["id1"]["email"] == "new@x" and got["id1"]["phone"] is None and got["id1"]["first_name"] is None
    assert got["id2"]["email"] == "e"


def test_older_write_arriving_later_does_not_replace(spark):
    table = new_table(spark)
    table.write(spark.createDataFrame([("k", 9, "late-but-new")], "id string, version long, email string"), "a", "version")
    table.write(spark.createDataFrame([("k", 2, "stale")], "id string, version long, email string"), "b", "version")
    assert table.read().first()["email"] == "late-but-new"


def test_null_keys_are_refused_and_reported(spark):
    table = new_table(spark)
    table.write(users(spark, [row(1), (None,) + row(2)[1:]]), "b")
    assert [r["id"] for r in table.read().collect()] == ["id1"]
    assert table.rejected().count() == 1


def test_replaying_a_batch_writes_nothing_twice(spark):
    table = new_table(spark)
    for _ in range(3):
        table.write(users(spark, [row(1), row(2)]), "same-batch")
    assert spark.table(table.writes_table).count() == 2
    assert table.read().count() == 2


def test_compact_keeps_contents(spark):
    table = new_table(spark)
    table.load_existing(users(spark, [row(1), row(2)]))
    table.write(users(spark, [row(1, email="z")]), "b1")
    before = sorted(map(tuple, table.read().collect()))
    table.compact()
    assert sorted(map(tuple, table.read().collect())) == before
    assert spark.table(table.writes_table).count() == 2


def test_write_errors_surface(spark):
    import pytest

    table = new_table(spark)
    bad = spark.createDataFrame([("k", "not-a-number")], "id string, version string")
    with pytest.raises(Exception):
        table.write(bad, "bad", version="version")
    assert table.read().count() == 0


def test_compaction_keeps_what_is_written_meanwhile(spark, monkeypatch):
    table = new_table(spark)
    table.write(users(spark, [row(1), (None, *row(2)[1:])]), "a")
    table.write(users(spark, [row(1, email="new")]), "b:1 %")
    latest = type(table)._latest_writes

    def and_a_write(self, writes):
        self.write(users(spark, [row(3)]), "meanwhile")
        return latest(self, writes)

    monkeypatch.setattr(type(table), "_latest_writes", and_a_write)
    table.compact("snapshot")
    assert sorted(table.batches()) == ["meanwhile", "snapshot"]
    assert {r.id: r.email for r in table.read().collect()} == {"id1": "new", "id3": "e"}
    assert table.rejected().count() == 1


def test_versioned_writes_win_over_loads_without_versions(spark):
    table = new_table(spark)
    table.load_existing(users(spark, [row(1, email="old")]))
    table.write(users(spark, [row(1, email="loaded")]), "load")
    table.write(users(spark, [row(1, email="upserted")]), "upsert", version=1_700_000_000_000)
    table.write(users(spark, [row(1, email="loaded again")]), "again")
    assert table.read().first().email == "upserted"
