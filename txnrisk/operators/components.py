"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node that has a link.

    ``links`` has the long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node reachable.  Each pass takes the smallest
    label among a node's neighbours and then that label's own label, so long
    chains shrink quickly; only small rows are shuffled, and nothing is collected.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).select(both["a"].alias("node"), "component")
                .union(labels).groupBy("node").agg(F.min("component").alias("component")))
        near = saved(near)
        up = near.select(F.col("node").alias("component"), F.col("component").alias("top"))
        old = labels.select("node", F.col("component").alias("old"))
        stepped = saved(near.join(up, "component").select("node", F.col("top").alias("component")))
        moved = stepped.join(old, "node").where("component <> old").limit(1).count()
        labels = stepped
        if not moved:
            return labels
