"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every node starts with its own
id as label, takes the smallest label among itself and its neighbours, then
replaces its label by its label's label. Each round is two joins and an
aggregation with map-side combine; the label table is checkpointed to the
session's checkpoint folder so lineage stays short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id reachable from it.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type. Returns ``node, component``; an isolated node is its own
    component.
    """
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = links.checkpoint()
    everyone = nodes.select("node").distinct()
    if links.limit(1).count() == 0:
        return everyone.withColumn("component", F.col("node"))
    # Only linked nodes take part in the rounds; every other node is its own component.
    linked = links.select(F.col("src").alias("node")).distinct()
    labels = linked.withColumn("component", F.col("node")).checkpoint()
    while True:  # labels only get smaller, so the rounds end
        reach = (
            links.join(labels.select(F.col("node").alias("src"), F.col("component").alias("c")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("c").alias("reach"))
        )
        step = labels.join(reach, "node", "left").select(
            "node",
            F.col("component").alias("old"),
            F.least("component", F.coalesce("reach", "component")).alias("mid"),
        )
        jump = step.select(F.col("node").alias("mid"), F.col("mid").alias("hop"))
        step = (
            step.join(jump, "mid", "left")
            .select("node", "old", F.least("mid", F.coalesce("hop", "mid")).alias("component"))
            .checkpoint()
        )
        changed = step.where(F.col("old") != F.col("component")).limit(1).count()
        labels = step.select("node", "component")
        if changed == 0:
            return everyone.join(labels, "node", "left").select(
                "node", F.coalesce("component", "node").alias("component")
            )
