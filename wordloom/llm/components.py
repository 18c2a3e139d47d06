"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom import session


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for edges (one, two); the component is its smallest node.

    Every round gives each node the smallest component among its neighbours'
    and then that component's own, so long chains shrink by half at least.
    Each round is written to the shared work folder.
    """
    both = edges.select(F.col("one").alias("node"), F.col("two").alias("other"))
    both = both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
    both = session.materialize(both.distinct(), "edges")
    labels = session.materialize(
        both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components"
    )
    while True:
        heard = both.join(labels.select(F.col("node").alias("other"), "component"), "other")
        heard = heard.groupBy("node").agg(F.min("component").alias("heard"))
        near = labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component")
        )
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("up"))
        following = session.materialize(
            near.join(up, "component").select("node", F.least("component", "up").alias("component"), "before"),
            "components",
        )
        labels = following.select("node", "component")
        if following.where("component < before").isEmpty():
            return labels
