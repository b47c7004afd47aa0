"""Named tables and CSV folders."""

from pyspark.sql import functions as F

from offerlens.plans import jobs
from offerlens.sources import schemas, store


def test_save_replaces_and_reads_by_name(spark, scratch):
    s = store.TableStore(spark, scratch)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    s.save(df, "t")
    s.save(df.withColumn("x", F.col("x") * 10), "t")
    assert sorted(r.x for r in spark.table("t").collect()) == [10, 20]
    assert sorted(r.x for r in s.load("t").collect()) == [10, 20]


def test_save_can_replace_the_table_it_reads(spark, scratch):
    s = store.TableStore(spark, scratch)
    s.save(spark.createDataFrame([(1,)], "x int"), "t")
    s.save(s.load("t").withColumn("x", F.col("x") + 1), "t")
    assert [r.x for r in s.load("t").collect()] == [2]


def test_old_versions_go_but_held_ones_stay(spark, scratch):
    s = store.TableStore(spark, scratch, keep=2)
    s.save(spark.range(3), "t")
    with s.reading("t") as first:
        for i in range(10):
            s.save(spark.range(i), "t")
        assert first.count() == 3
    last = s.load("t")
    s.save(spark.range(4), "t")
    assert last.count() == 9 and s.load("t").count() == 4
    assert len([n for n in s._files.list_names(f"{scratch}/t") if n.startswith("v-")]) == 3


def test_versions_of_others_are_never_removed(spark, scratch, monkeypatch):
    store.TableStore(spark, scratch).save(spark.range(3), "t")
    old = store.TableStore(spark, scratch).current_path("t")
    monkeypatch.setattr(store, "_WRITTEN", {})  # as in another process
    for i in range(5):
        store.TableStore(spark, scratch, keep=1).save(spark.range(i), "t")
    assert spark.read.parquet(old).count() == 3


def test_a_later_session_queries_saved_tables(spark, sf0001, scratch):
    first = jobs.sql_over_tables_job(spark, sf0001, root=scratch).collect()
    assert {r.offer_type for r in first} == {"bogo", "discount", "informational"}
    later = spark.newSession()
    saved = store.TableStore(later, scratch)
    assert {"clean_offers", "clean_events", "examples_split", "cutoffs"} <= set(saved.names())
    assert sorted(saved.sql(jobs.DEFAULT_TABLE_SQL).collect()) == sorted(first)


def test_csv_keeps_empty_text_and_null_apart(spark, scratch):
    rows = spark.createDataFrame([("", 1), (None, 2), ("x", None)], "text string, n int")
    store.write_headed_csv(rows, f"{scratch}/csv")
    back = store.read_headed_csv(spark, f"{scratch}/csv", rows.schema, drop_blank_header=False)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_csv_round_trip_with_nulls_and_dates(spark, scratch):
    import datetime as dt
    rows = [("a", None, 40.0, None, dt.date(2017, 2, 12)), ("b", "F", None, 1000.0, None)]
    df = spark.createDataFrame(rows, schemas.CLEAN_CUSTOMERS)
    folder = f"{scratch}/csv"
    store.write_headed_csv(df, folder)
    store.write_headed_csv(df, folder)
    back = store.read_headed_csv(spark, folder, schemas.CLEAN_CUSTOMERS, drop_blank_header=False)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_lines_with_nested_values_read_with_declared_schema(spark, scratch):
    import json

    from offerlens.sources import tables
    rows = [{"id": "a", "offer_type": "bogo", "reward": 5, "difficulty": 5, "duration": 7.0,
             "channels": ["web", "email"]},
            {"id": "b", "offer_type": "informational", "reward": 0, "difficulty": 0, "duration": 3.0,
             "channels": None}]
    with open(f"{scratch}/portfolio.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    back = {r.id: r for r in tables.read_portfolio(spark, scratch, fmt="json").collect()}
    assert back["a"].duration == 7.0 and back["a"].channels == ["web", "email"]
    assert back["b"].channels is None and back["b"].reward == 0
    log = [{"person": "p", "event": "transaction", "time": 3, "value": {"amount": "1.50"}}]
    with open(f"{scratch}/transcript.json", "w") as fh:
        fh.write(json.dumps(log[0]))
    [row] = tables.read_transcript(spark, scratch, fmt="json").collect()
    assert row.value == {"amount": "1.50"} and row.time == 3 and row.ingested_at is None
