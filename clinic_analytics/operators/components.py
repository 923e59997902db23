"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts labelled with its own id.  Each round

1. sends the labels across edges and keeps the smallest label per node (an
   aggregate, so a hub node with millions of edges is a sum of partial
   minima, not one group of rows);
2. jumps pointers: a node takes the label of its label, which halves the
   remaining distance on long chains.

The loop ends when no label changes.  The labels are checkpointed to the
shared checkpoint folder each round, so the plan does not grow with the
number of rounds and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest node id of each node's component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst``.  Edge
    ends missing from ``nodes`` are added as nodes.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    ids = (
        nodes.select("id")
        .unionByName(links.select(F.col("src").alias("id")))
        .unionByName(links.select(F.col("dst").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    labels = ids.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offered = (
            both.join(labels.select(F.col("id").alias("dst"), "label"), "dst", "inner")
            .groupBy(F.col("src").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        step = labels.join(offered, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = (
            step.alias("s")
            .join(step.select(F.col("id").alias("l"), F.col("label").alias("ll")), F.col("s.label") == F.col("l"), "left")
            .select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))
        )
        new_labels = jumped.checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        )
        if changed.limit(1).count() == 0:
            return new_labels.withColumnRenamed("label", "component")
        labels = new_labels


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component", "inner")
