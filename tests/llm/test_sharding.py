"""Virtual slots: even shards, few moves, and layouts that can be read again."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from offerlens.llm import sharding


def held(layout, sizes) -> dict[int, int]:
    rows = layout.join(sizes, "slot").groupBy("shard").agg(F.sum("bytes").alias("b")).collect()
    return {r.shard: r.b for r in rows}


def test_rebalancing_moves_little_and_keeps_old_versions(spark, scratch):
    sizes = spark.range(512).select(F.col("id").cast("int").alias("slot"), (F.lit(100) + F.col("id") % 37 * 9).alias("bytes"))
    slots = sharding.ShardMap(spark, f"{scratch}/map")
    slots.create(8, 512)
    first = {r.slot: r.shard for r in slots.layout().collect()}
    slots.rebalance(sizes, 9)
    second = {r.slot: r.shard for r in slots.layout().collect()}
    loads = held(slots.layout(), sizes)
    assert set(loads) == set(range(9)) and max(loads.values()) - min(loads.values()) < 450
    moved = sum(r.bytes for r in sizes.collect() if first[r.slot] != second[r.slot])
    assert moved < 1.1 * sum(loads.values()) / 9  # little more than the new shard needs
    assert {r.slot: r.shard for r in slots.layout(1).collect()} == first
    slots.rebalance(sizes, 4)
    assert set(held(slots.layout(), sizes)) == set(range(4))
    assert {r.slot: r.shard for r in slots.layout(2).collect()} == second


def test_every_row_gets_a_place_of_its_own(spark, scratch):
    rows = [(i, "x" * (i * 37 % 500)) for i in range(3000)] + [(7, None), (7, "é"), (7, "é"), (None, None), (None, "a"), (9, "y" * 40000)]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("other")) \
        .write.parquet(f"{scratch}/documents.parquet")
    got = sharding.sharded_documents(spark, scratch, shards=6).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").encode()) + 16) for i, t in rows)
    places, size = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(size) == 6 and max(size.values()) - min(size.values()) < 100
    again = {(r.doc_id, r.size, r.shard) for r in sharding.sharded_documents(spark, scratch, shards=6).collect()}
    assert again == {(r.doc_id, r.size, r.shard) for r in got}


def test_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sharding.sharded_documents(spark, scratch).count() == 0
