"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts with its own id as label. Each round a node takes the
smallest label among itself and its neighbours, then jumps to its label's
label (pointer jumping, which shortens long chains in few rounds). Labels
only decrease and always name a node of the same component, so the fixed
point gives every node the smallest node id of its component.

Each round is one join of the edges with the labels and one grouped minimum
(partial aggregation folds a high-degree node inside each task); the labels
are checkpointed to the shared checkpoint folder every round, which cuts the
lineage and makes a lost executor cost one round, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is the smallest node id."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both_ways = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both_ways = both_ways.checkpoint(eager=True)
    labels = (
        both_ways.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    ).checkpoint(eager=True)

    while True:
        neighbour_labels = both_ways.join(
            labels.select(F.col("node").alias("b"), F.col("component").alias("nl")), "b"
        ).select(F.col("a").alias("node"), "nl")
        proposed = (
            labels.select("node", F.col("component").alias("nl"))
            .unionByName(neighbour_labels)
            .groupBy("node")
            .agg(F.min("nl").alias("component"))
        )
        jumped = (
            proposed.alias("p")
            .join(
                proposed.select(F.col("node").alias("component"), F.col("component").alias("hop")),
                "component",
                "left",
            )
            .select("node", F.least(F.col("component"), F.coalesce("hop", "component")).alias("component"))
        ).checkpoint(eager=True)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.component") != F.col("o.component"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
