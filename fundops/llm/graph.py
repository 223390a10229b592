"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (two integer columns ``a``, ``b``).

    Returns ``node`` and ``component``, the smallest node id reachable. Each round
    takes the smallest label among the neighbours and then the label of that label,
    so a long chain needs about log2 of its length in rounds. Labels are checkpointed
    each round; only whether any label changed reaches the driver.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = edges.where("a != b").select(ways.alias("way")).select("way.a", "way.b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        moved = lower.join(jump, "low").select("node", F.least("low", "beyond").alias("next"), "component").checkpoint()
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next != component").isEmpty():
            return labels
