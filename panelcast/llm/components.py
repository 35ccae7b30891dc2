"""Connected components by alternating large-star and small-star steps.

Each step is one grouped minimum and one join over the list of links, so no
component is ever gathered in one task. A large-star step ties every larger
neighbour of a node to the smallest node around it, a small-star step does
the same for the smaller ones; alternating them turns every component into a
star around its smallest node in a number of steps that grows with the
logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Links run from the larger node u to the smaller node v."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has a link to another node;
    the component is the smallest node reachable from it.

    Repeated links, both directions of a link and links of a node to itself
    are allowed; a link with a null end is ignored. Every step is written to
    the session's checkpoint folder, so a lost executor costs one step.
    """
    checkpoint_dir(links.sparkSession)
    current = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
               .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
               .distinct())
    seen = None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct())
        seen = state
