"""Connected components of a link table, without ever gathering a component in one place.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows (large star), then links its smaller
neighbours and itself to the smallest of them (small star). The result is one
star per component with its smallest node in the middle. Each round is stored
in the shared folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``) except the roots themselves.

    Self-links, repeated links and both directions are allowed.
    """
    links = stored(links.where("a <> b").distinct(), "component_links")
    state = None
    while True:
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "component_links")
        now = tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
