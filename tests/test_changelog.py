"""The per-batch change log and its snapshots."""

import pytest

from offerlens.streaming.changelog import ChangelogTable

SCHEMA = "k string, v int"


def test_latest_row_wins_with_and_without_snapshots(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["k"], SCHEMA, snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5), ("d", 5)]]
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, SCHEMA), i)
    # replaying a batch writes the same rows again instead of adding copies
    table.write_batch(spark.createDataFrame(batches[3], SCHEMA), 3)
    got = {r.k: r.v for r in table.current().collect()}
    assert got == {"a": 5, "b": 4, "c": 3, "d": 5}
    assert table._latest_snapshot() == 4
    # the snapshot alone already holds the whole table as of its batch
    snap = spark.read.parquet(f"{scratch}/t/_snapshot_000000000004")
    assert {r.k: r.v for r in snap.collect()} == got


def test_the_lowest_row_stands_whatever_its_batch(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["k"], SCHEMA, snapshot_every=2, lowest="v")
    for i, rows in enumerate([[("a", 3), ("a", 2)], [("b", 1)], [("a", 5)], [("a", 1), ("b", 4)]]):
        table.write_batch(spark.createDataFrame(rows, SCHEMA), i)
    assert sorted(table.current().collect()) == [("a", 1), ("b", 1)]


def test_half_written_batches_are_left_out(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/t", ["k"], SCHEMA)
    table.write_batch(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    part = spark.createDataFrame([("a", 2)], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    part.parquet(f"{scratch}/t/batch=000000000001")
    assert table.current().collect() == [("a", 1)]
    table.write_batch(spark.createDataFrame([("a", 2), ("b", 2)], SCHEMA), 1)
    assert sorted(table.current().collect()) == [("a", 2), ("b", 2)]


def test_empty_table_reads_as_empty(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/none", ["k"], SCHEMA)
    assert table.current().count() == 0


def test_failed_read_is_an_error_and_loses_nothing(spark, scratch, monkeypatch):
    table = ChangelogTable(spark, f"{scratch}/t", ["k"], SCHEMA, snapshot_every=1)
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)

    def fails(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as away:
        away.setattr(type(spark.read), "parquet", fails)
        with pytest.raises(OSError):
            table.write_batch(spark.createDataFrame([("c", 2)], SCHEMA), 1)
    table.write_batch(spark.createDataFrame([("c", 2)], SCHEMA), 1)
    assert {r.k: r.v for r in table.current().collect()} == {"a": 1, "b": 1, "c": 2}
