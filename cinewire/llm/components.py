"""Connected components of a graph whose links are rows of a DataFrame.

Every round turns the links into flatter stars around the smallest node they
know ("large star" and "small star"), so the rounds needed grow with the
logarithm of a component's size.  Nodes and links stay distributed; each
round is written to the checkpoint folder.  So is the smallest neighbour of every
node before it is joined to the links: both sides then come straight from their
shuffle, and Spark can split the links of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.corpus import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = saved(both.groupBy("node").agg(F.min("other").alias("least")))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = saved(links.groupBy("high").agg(F.min("low").alias("least")))
    moved = links.join(least, "high").where("low > least").select("low", "least")
    return least.union(moved).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of node ids (long); direction, repeats and links
    from a node to itself don't matter, links with a null end are ignored.
    Returns ``node``, ``component``; nodes without links and the smallest node
    of each component are absent.
    """
    a, b = links.columns
    links = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now
        links = saved(_small_star(_large_star(links)))
