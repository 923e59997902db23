"""Dense row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are sorted (range-partitioned, so each partition holds a
contiguous slice of the order), materialised once, counted per partition, and
each row's number is its partition's offset plus its position inside the
partition.  Only one row per partition ever reaches a single task.

Rows of whole files need no sort: their place in the file is known, so only the
files are counted and put in order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _numbered(df: DataFrame) -> DataFrame:
    """Add ``_row``: 0-based position in the current partition order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    marked = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    counts = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    return (
        marked.join(F.broadcast(offsets), part == F.col("_part"), "inner")
        .withColumn("_row", F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid", "_part", "_offset")
    )


def _placed(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))


def file_sizes(df: DataFrame) -> DataFrame | None:
    """For each file of ``df`` its rows ``_n`` and the place of the last one; None if the rows do not come straight from files."""
    try:
        placed = _placed(df)
        placed.schema
    except AnalysisException:
        return None
    checkpoint_root(df.sparkSession)
    return placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.max("_at").alias("_last")).checkpoint()


def file_order_index(df: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Add ``_row``: the 0-based position of each row, files by name and rows as they stand in them.

    Rows that do not come straight from files are numbered as they are read.
    ``sizes`` are the :func:`file_sizes` of ``df``, if they are known already.
    """
    sizes = file_sizes(df) if sizes is None else sizes
    if sizes is None:
        return _numbered(df)
    placed = _placed(df)
    if not sizes.where("_n <> _last + 1").isEmpty():  # some rows were filtered out, or files share a name
        return _numbered(placed.orderBy("_file", "_at")).drop("_file", "_at")
    order = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    placed = placed.join(F.broadcast(offsets), "_file").withColumn("_row", F.col("_offset") + F.col("_at"))
    return placed.drop("_file", "_at", "_offset")


def dense_index(df: DataFrame, order: list[Column], start: int = 0) -> DataFrame:
    """Add ``_row``: ``start``, ``start + 1``, ... following ``order`` (a total order)."""
    ranked = _numbered(df.orderBy(*order))
    return ranked.withColumn("_row", F.col("_row") + F.lit(start))


def cut_in_batches(df: DataFrame, batches: int) -> DataFrame:
    """Add ``_row`` (file order) and ``_batch``: ``batches`` runs of consecutive rows."""
    indexed = file_order_index(df)
    total = indexed.count()
    size = max(1, -(-total // batches))
    return indexed.withColumn("_batch", (F.col("_row") / size).cast("int"))
