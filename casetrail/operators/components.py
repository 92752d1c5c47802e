"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another: its smallest reachable node.

    ``edges`` has two columns of one comparable type, in any direction. Each round links every
    node's larger neighbours to its smallest one, then every node and its smaller neighbours to
    the smallest of these, until all components are stars. Long chains halve in each round, and
    no row holds a node's neighbours. Rounds are checkpointed to the shared checkpoint folder.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    state = None
    while True:
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.join(smallest, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        links = (small.select("high", F.col("least").alias("low"))
                 .union(small.where("low > least").select("low", "least")).distinct().checkpoint())
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    stars = links.withColumnRenamed("high", "node").withColumnRenamed("low", "component")
    return stars.union(stars.select("component", "component").distinct())
