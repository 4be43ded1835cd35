"""Connected components of a large graph, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for every node of an edge (a, b).

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components, and end in one star around each component's smallest node. No
    step has more links than the one before, and every step is written to the
    shared folder. Links with a missing end are ignored.
    """
    links = kept(edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u <> v").distinct(), "links")
    state = None
    while True:
        links = kept(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(links.select("v", "v").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
    return moved.union(least).distinct()
