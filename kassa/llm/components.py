"""Connected components of a graph given by its edges, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), the root being the component's smallest node.

    Each round a node takes the smallest label among itself and its neighbours, then its
    label's own label, which halves the way to the root; it ends when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("root")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near"))
        nearest = stored(labels.join(seen, "node").select("node", F.col("root").alias("old"),
                                                          F.least("root", "near").alias("root")), "nearest")
        onward = nearest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = stored(nearest.join(onward, "root").select("node", "old", F.col("next").alias("root")), "labels")
        if not labels.filter("root <> old").limit(1).count():
            return labels.select("node", "root")
        labels = labels.drop("old")
