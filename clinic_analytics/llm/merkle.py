"""Merkle manifests of data sets: one hash for all rows, and a short proof for each.

Every row is hashed into a leaf.  Up to ``FANOUT`` neighbouring nodes are hashed
into one above them until a single node is left for each group of rows; these
nodes in turn give the root of the whole data set.  Only every third level is
kept.  Both the next kept level and the proofs come from subtrees of 512 nodes,
whose levels in between are computed again when needed and then forgotten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.llm.graph import stored
from clinic_analytics.operators.keys import bounded_broadcast

# Nodes hashed into one, and levels between two that are kept.
FANOUT = 8
STRIDE = 3
_BLOCK = FANOUT**STRIDE
_STEPS = "array<struct<left: string, right: string>>"


def row_digest(values: Iterable[str | Column]) -> Column:
    """SHA-256 of some columns in hex: each value as its length in bytes, a colon and its text, null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf leads to: at each step it is hashed together with its siblings."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` within each ``tree`` and ``nodes``, their number in that tree.

    Rows are sorted over all partitions, so that a tree with most of the rows
    is spread like any other; only a count for each partition is added up.
    """
    keys = ["tree", *order, "digest"]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("own"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("zero"), F.sum("own").over(tree).alias("nodes"))
    placed = rows.join(bounded_broadcast(counts), ["tree", "part"])
    return placed.withColumn("position", F.col("at") - F.col("zero")).drop("part", "at", "zero")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add ``steps`` from every node to the one ``STRIDE`` levels above, and that node as ``above``.

    The rows of a subtree meet in one task; each level inside it is a window
    over the at most ``FANOUT`` nodes that share a parent.
    """
    rows = nodes.withColumn("block", F.expr(f"position div {_BLOCK}")).repartition("tree", "block")
    rows = rows.select("*", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("above"), F.col("nodes").alias("left_over"))
    for k in range(STRIDE):
        span = FANOUT**k
        run = Window.partitionBy("tree", "block", F.expr(f"position div {span * FANOUT}")).orderBy("position")
        run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        # A node of this level is known to all leaves below it; the first of them speaks for it.
        rows = rows.withColumn("run", F.collect_list(F.when(F.col("position") % span == 0, F.col("above"))).over(run))
        place = F.expr(f"cast(position div {span} % {FANOUT} as int)")
        step = F.struct(
            F.array_join(F.slice("run", F.lit(1), place), "").alias("left"),
            F.array_join(F.slice("run", place + 2, F.lit(FANOUT)), "").alias("right"),
        )
        many = F.col("left_over") > 1
        rows = rows.withColumns(
            {
                "steps": F.when(many, F.concat("steps", F.array(step))).otherwise(F.col("steps")),
                "above": F.when(many, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("above")),
                "left_over": F.ceil(F.col("left_over") / FANOUT),
            }
        )
    return rows.drop("run")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The kept levels of all trees, from the leaves to one node for each tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        tops = _climbed(levels[-1]).where(F.col("position") % _BLOCK == 0)
        tops = tops.select("tree", F.col("block").alias("position"), F.col("left_over").alias("nodes"), F.col("above").alias("digest"))
        levels.append(stored(tops, "manifest-level"))
    return levels


def _proofs(levels: list[DataFrame], known: DataFrame | None = None) -> DataFrame:
    """Every leaf with the ``steps`` of its proof, worked out from the top kept level down.

    ``known``, one row for each tree, holds the steps from its root onwards and
    any other columns that all leaves of the tree are to have.
    """
    above = known
    for nodes in reversed(levels):
        rows = _climbed(nodes).drop("above", "left_over", "nodes")
        if above is not None:
            rows = rows.join(above.withColumnRenamed("steps", "further"), ["tree", "block"])
            rows = rows.withColumn("steps", F.concat("steps", "further")).drop("further")
        rows, leaves = rows.drop("block"), rows
        above = rows.drop("digest").withColumnRenamed("position", "block")
    return leaves.drop("block", "position")


def dataset_proofs(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Roots and inclusion proofs of all rows of a data set.

    ``leaves``: tree (the group of a row, may be null), digest (the hash of the
    row), the columns in ``order``, which sort the rows of a group, and any
    others, which are kept.  Adds subroot, root and steps: for each level from
    the leaf to the root, its siblings to the left and to the right.

    A null group is one of its own and comes first.  Repeated rows are leaves
    side by side.  A single leaf is its own root and has no steps.  An empty
    table gives an empty one.
    """
    # Names without nulls, in the same order.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")))
    levels = _levels(_numbered(stored(named, "manifest-digests"), order))
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _levels(_numbered(roots, ["name"]))
    root = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    tops = _proofs(upper, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "steps", "root", F.col("digest").alias("subroot"))
    found = _proofs(levels, tops)
    return found.withColumn("tree", F.when(F.col("tree") != "", F.substr("tree", F.lit(2))))
