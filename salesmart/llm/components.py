"""Connected components of a large graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Relink each node's neighbours (and, for small stars, the node) to its smallest neighbour.

    links: pairs u > v.  keep="larger" relinks the neighbours above a node; keep="smaller" those
    below it.  Every step keeps the graph's components.
    """
    if keep == "larger":
        near = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = links
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(least, "u")
    if keep == "larger":
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node that has a link; component is its smallest node.

    Links are pairs of comparable ids; null ends and self-links are ignored, repeated links
    count once.  Each round writes the links to the shared scratch folder, so a lost executor
    costs one round at most.  The smallest neighbour of a node is found by a partial aggregate,
    so a node with very many links is combined before the shuffle.  The number of rounds grows
    with the logarithm of the longest chain; nothing is gathered on the driver but two totals.
    """
    ends = (F.col(left), F.col(right))
    links = materialize(links.where(ends[0].isNotNull() & ends[1].isNotNull() & (ends[0] != ends[1]))
                        .select(F.greatest(*ends).alias("u"), F.least(*ends).alias("v")).distinct())
    mark = None
    while True:
        total = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not total[0] or total == mark:
            break
        mark = total
        links = materialize(_to_smallest(_to_smallest(links, "larger"), "smaller"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
