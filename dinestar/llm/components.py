"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dinestar.sources.tables import materialize


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label`` (the smallest node reachable) for every
    node of ``edges`` (columns ``a`` and ``b``, one type, not null).

    Each round a node takes the smallest label around it, then its label's own
    label, so chains of labels halve and the rounds grow with the logarithm of
    the longest path.  Every round is written to the shared checkpoint folder;
    nothing is collected."""
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        around = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("around")))
        stepped = (labels.join(around, labels.node == around.a)
                   .select("node", F.col("label").alias("before"), F.least("label", "around").alias("label")))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        rounded = materialize(
            stepped.join(onward, "label").select("node", "before", F.least("label", "onward").alias("label")), "labels")
        labels = rounded.select("node", "label")
        if rounded.where("label < before").isEmpty():
            return labels
