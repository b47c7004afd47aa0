"""Near-duplicate documents by MinHash with tensored bands.

Two collections of sketches are computed for each document; a table's key is a
pair of one sketch from either.  So 2 x 12 sketches of three hashes each serve
144 tables of six.  Candidates form clusters, in which every link is confirmed
on full shingle sets.  Documents with equal sets are one class throughout.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from offerlens.llm.components import components
from offerlens.llm.storage import saved
from offerlens.llm.words import free_name, hashes, map_texts, mixed, windows

#: Sketches in a collection, and minimum hashes in a sketch.
SKETCHES, ROWS = 12, 3
FACTORS = np.random.default_rng(20240229).integers(0, 1 << 63, 2 * SKETCHES * ROWS, dtype=np.uint64) * np.uint64(2) + \
    np.uint64(1)
#: Pairs whose sketches agree on fewer of their minimum hashes can't be linked, but for a chance below 1e-4.
LEAST_AGREEMENT = 0.55
#: Shingles of a cluster that are compared in one task, against as many others.
BLOCK = 500_000


def shingles(text: bytes, width: int) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words, sorted; a shorter text is one run."""
    found = hashes(text.lower())
    return np.unique(windows(found, min(width, len(found)))) if len(found) else found


def signature(values: np.ndarray) -> np.ndarray:
    """The minimum of the values under each of the hash functions."""
    out = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 4096):
        np.minimum(out, np.multiply.outer(FACTORS, values[at:at + 4096]).min(axis=1), out=out)
    return out


def profile(width: int, texts: list[bytes]) -> dict:
    sets = [shingles(t, width) for t in texts]
    minima = np.array([signature(s) for s in sets], np.uint64).reshape(-1, 2 * SKETCHES, ROWS)
    sketches = mixed(minima[:, :, 0] + mixed(minima[:, :, 1] + mixed(minima[:, :, 2]))).view(np.int64)
    return {"n_shingles": np.array([len(s) for s in sets], np.int64), "set_id": set_ids(sets),
            "sketches": pa.array(list(sketches), pa.list_(pa.int64())),
            "minima": pa.array([m.astype(np.uint8).tobytes() for m in minima], pa.binary())}


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that share a table's key.

    A key's classes are linked to its first one and in a row, not all with all.
    A pair of sketches can only be shared if both are, so the others make no keys.
    """
    each = classes.select("set_id", F.posexplode("sketches").alias("place", "sketch"))
    shared = each.groupBy("place", "sketch").count().where("count > 1").drop("count")
    parts = each.join(shared, ["place", "sketch"]).groupBy("set_id").agg(
        F.collect_list(F.when(F.col("place") < SKETCHES, F.struct("place", "sketch"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= SKETCHES, F.struct("place", "sketch"))).alias("second"))
    keys = parts.select("set_id", F.explode(F.flatten(F.transform("first", lambda x: F.transform(
        "second", lambda y: F.xxhash64(x["place"], x["sketch"], y["place"], y["sketch"]))))).alias("key"))
    in_key = Window.partitionBy("key").orderBy("set_id")
    near = keys.select(F.col("set_id").alias("a"), F.array(
        F.first("set_id").over(in_key), F.lag("set_id").over(in_key)).alias("b"))
    return near.select("a", F.explode("b").alias("b")).where("a != b").distinct()


def agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose minimum hashes agree often enough."""
    def check(batches):
        for batch in batches:
            both = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, len(FACTORS))
                    for c in ("minima_a", "minima_b")]
            yield batch.select(["a", "b"]).filter(pa.array((both[0] == both[1]).mean(axis=1) >= LEAST_AGREEMENT))

    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set_id").alias(end), F.col("minima").alias(f"minima_{end}")), end)
    return pairs.select("a", "b", "minima_a", "minima_b").mapInArrow(check, "a bigint, b bigint")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that a chain of links reaches.

    A set is counted against all others at once, through the places of its
    shingles.  Once every set outside the largest group has been, no link
    between groups is left, so that group's sets needn't all be.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    names, number = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(number, kind="stable")]
    until = np.cumsum(np.bincount(number, minlength=len(names)))
    begin = np.concatenate([[0], until[:-1]])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    group, waiting, i = np.arange(len(sets)), np.ones(len(sets), bool), 0
    while True:
        waiting[i] = False
        own = number[edges[i]:edges[i + 1]]
        width = until[own] - begin[own]
        places = np.arange(width.sum()) + np.repeat(begin[own] - (np.cumsum(width) - width), width)
        common = np.bincount(holders[places], minlength=len(sets))
        near = np.unique(group[100 * common >= percent * (sizes + sizes[i] - common)])
        if len(near) > 1:
            group[np.isin(group, near)] = near[0]
        left = np.flatnonzero(waiting & (group != np.bincount(group).argmax()))
        if not len(left):
            return group
        i = left[0]


def confirmed(docs: DataFrame, classes: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the classes of each cluster as its true links do.

    A large cluster is dealt into blocks, and each pair of blocks is compared
    in a task of its own.
    """
    total = clusters.join(classes.select(F.col("set_id").alias("node"), "doc_id", "n_shingles"), "node")
    blocks = total.groupBy("component").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK)).cast("long").alias("blocks"))
    members = total.join(blocks, "component").select("doc_id", "node", "component", "blocks")
    # A doc_id that several texts share brings all of them; only those with the class's set stay.
    texts = docs.select("doc_id", "text").join(members, "doc_id")

    def sets(batch: list[bytes]) -> dict:
        made = [shingles(t, width) for t in batch]
        return {"set_id": set_ids(made), "shingles": pa.array([s.tobytes() for s in made], pa.binary())}

    found = map_texts(texts, {c: F.col(c) for c in ("node", "component", "blocks")}, F.col("text"),
                      "set_id bigint, shingles binary", sets).where("set_id = node")
    own = F.pmod("node", "blocks")
    dealt = found.select("component", "node", "shingles", own.alias("own"), F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    paired = dealt.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                          "node", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        rows = table["shingles"].take(pa.array(first)).to_pylist()
        group = linked_groups([np.frombuffer(r, np.uint64) for r in rows], percent)
        joined = group != np.arange(len(node))
        return pa.table({"a": node[joined], "b": node[group[joined]]})

    return paired.groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``, and its columns ``keep``.

    Documents are linked when their sets of ``width``-word shingles share
    ``percent`` of their union; the component's id is the smallest doc_id that
    links reach.  A null, empty or blank text has no shingles and no links, so
    its component is its own id.  Repeated rows fall into one component, and
    each gets its row.
    """
    profiles = saved(map_texts(docs, {c: F.col(c) for c in ("doc_id", *keep)}, F.col("text"), "n_shingles bigint, set_id bigint, "
                               "sketches array<bigint>, minima binary", partial(profile, width)), "profiles")
    classes = saved(profiles.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketches").alias("sketches"), F.first("minima").alias("minima")), "classes")
    clusters = components(agreeing(candidates(classes), classes))
    groups = components(confirmed(docs, classes, clusters, width, percent))
    placed = classes.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("set_id", "component_id")
    return profiles.select("doc_id", "n_shingles", "set_id", *keep).join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *keep)


def first_of_groups(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Repeated rows leave one.  Documents without words stay, each id once.
    """
    text_id, own, own_text = (free_name(c, docs.columns) for c in ("text_id", "first_id", "first_text"))
    marked = docs.withColumn(text_id, F.xxhash64(F.coalesce("text", F.lit(""))))
    first = near_duplicates(marked, keep=(text_id,), **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = first.select(F.col("doc_id").alias(own), F.col(text_id).alias(own_text)).distinct()
    return marked.join(ids, F.col("doc_id").eqNullSafe(F.col(own)) & (F.col(text_id) == F.col(own_text)),
                       "left_semi").dropDuplicates(["doc_id", text_id]).select(docs.columns)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
