"""Connected components of large edge lists, and tables written to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor never repeats what
    came before, and each reads only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``edges`` (a, b), both long.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step
    is a minimum per node and one join, so a node with very many edges is a
    sum of partial minima and a join side that adaptive execution can split.
    The number of rounds is logarithmic; there is no cap on it.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, label), None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = (
            both.where("b > a").join(low, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        ).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        small = large.join(root, F.col("a") == F.col("k")).select("a", "b", "m")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        links = stored(small, label)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def only_likely(rows: DataFrame, ids: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``, so that a join with them shuffles less.

    The ids are marked in a table of 2**``bits`` bits, broadcast as at most
    2**(``bits`` - 6) rows whatever their number.  All rows with a marked key pass.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(1 << bits))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    marks = ids.select(slot.alias("slot")).select(F.shiftright("slot", 6).alias("word"), bit.alias("bit"))
    marks = marks.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = rows.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6)).join(F.broadcast(marks), "word")
    return marked.where(F.expr("bits & shiftleft(1L, cast(slot & 63 as int)) <> 0")).select(rows.columns)
