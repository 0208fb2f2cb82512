"""Connected components of an edge table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiondex.llm.storage import cut

#: Rows that a task of a step handles at least; small tables then need few tasks and files.
TASK_ROWS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of each node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour. Long chains
    shrink by half or more a step, and no node's neighbours are ever collected.
    """
    links = cut(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                .where("hi > lo").distinct())
    state, tasks = None, 1 + links.count() // TASK_ROWS
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        large = (both.where("lo > hi").join(least, both.hi == least.node)
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        large = large.unionByName(least.where("m < node").select(F.col("node").alias("hi"), F.col("m").alias("lo")))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
        small = (large.join(least, large.hi == least.node).where("lo > m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        small = small.unionByName(least.select(F.col("node").alias("hi"), F.col("m").alias("lo")))
        links = cut(small.coalesce(tasks).distinct().coalesce(tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.groupBy("lo").count().select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
