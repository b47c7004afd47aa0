"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each end of ``links`` (columns ``a`` and ``b``, long).

    Each round every node joins its smallest neighbour, links are redrawn
    between those, and links within a node vanish.  With ids in random order
    (hashes) a round removes a fixed share of the nodes, and a star takes one.
    Without links there are no rows.
    """
    links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                  "links")
    labels = None
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("next")).union(links.select("b", "a"))
        # A neighbour's own choice may be smaller still; a later round finds it.
        joined = saved(ends.groupBy("node").agg(F.min("next").alias("next")).select(
            "node", F.least("node", "next").alias("joined")), "joined")
        labels = joined.withColumnRenamed("joined", "component") if labels is None else saved(
            labels.join(joined.withColumnRenamed("node", "component"), "component", "left").select(
                labels["node"], F.coalesce("joined", "component").alias("component")), "labels")
        drawn = links.join(joined.select(F.col("node").alias("a"), F.col("joined").alias("a2")), "a") \
            .join(joined.select(F.col("node").alias("b"), F.col("joined").alias("b2")), "b")
        links = saved(drawn.where("a2 != b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                      .distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) if labels is None else labels
