"""Connected components of a large graph of linked ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.frames import stored


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Each linked id (``node``) with the smallest id that it reaches (``component``).

    Links have no direction; repeated ones, loops and links with a null end change nothing.  Every
    step ties the neighbours of each id to the smallest among them, first those above the id, then
    those below it.  The number of links never grows, and steps grow with the logarithm of the longest
    chain.  Each step is written to the shared folder.
    """
    a, b = F.col(first), F.col(second)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    before, edges = None, stored(edges, "links")
    while (now := _summary(edges)) != before:
        before, edges = now, stored(_tie_lower(_tie_upper(edges)), "links")
    return edges


def _summary(edges: DataFrame) -> tuple:
    """A count and a checksum, which stay the same once every component is a star."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def _tie_upper(edges: DataFrame) -> DataFrame:
    """Tie each id's larger neighbours to the smallest of the id and its neighbours."""
    both = edges.select("node", "component").union(edges.select("component", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    tied = both.filter("other > node").join(least, "node")
    return tied.select(F.col("other").alias("node"), F.least("node", "least").alias("component")).distinct()


def _tie_lower(edges: DataFrame) -> DataFrame:
    """Tie each id and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    others = edges.join(least, "node").filter("component > least").select(F.col("component").alias("node"), "least")
    return others.union(least).toDF("node", "component").distinct()
