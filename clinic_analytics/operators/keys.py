"""Key-set operators: size-checked broadcast, orphan detection and row flags.

Orphan detection aggregates the child's values before any join: a value that
a third of all rows share becomes a single row with its count, so the join
against the parent key set sees distinct values only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinic_analytics.operators.core import role_ids
from clinic_analytics.schema import ROLE_PARENTS, TABLES
from clinic_analytics.session import checkpoint_root

# Largest table broadcast on a measured row count.
BROADCAST_ROW_LIMIT = 2_000_000

# Largest table broadcast on the measured size of its values.
BROADCAST_BYTES = 64 << 20

# Join keys over which the rows sharing one reference value are spread.
SPREAD = 32

# Different numbers that unknown values hash to: a broadcast of them has at most so many rows at any data size.
HASH_NUMBERS = 1 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The count runs once, on a table known to be small (a price list, a key
    set); beyond the limit the frame is returned unchanged and Spark plans a
    shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_within(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, computed once, and marked for broadcast if its values take at most ``max_bytes``.

    Beyond the limit Spark plans a shuffle join and splits its skewed partitions.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    # Eight bytes for each value or reference and as many for the row.
    size = df.agg(F.sum(reduce(lambda a, b: a + b, texts, F.lit(8 * len(df.columns) + 8)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def parent_keys(tables, parent: str) -> DataFrame:
    """Distinct key values of a parent table (or of a staff role) as column ``key``."""
    if parent in ROLE_PARENTS:
        return role_ids(tables["staff"], parent, alias="key")
    key = TABLES[parent].key[0]
    return tables[parent].select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()


def orphan_values(child: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Non-null values of ``child.column`` absent from ``parents.key``, with their row counts."""
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return values.join(parents, "key", "left_anti")


def flag_membership(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df.column`` is one of ``keys.key``."""
    marked = keys.select(F.col("key").alias(column), F.lit(True).alias(flag))
    return df.join(marked, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_orphans(df: DataFrame, column: str, parents: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df.column`` is non-null and absent from ``parents``.

    The join key set holds only the orphan values found by an aggregate, not
    the whole parent table.
    """
    bad = orphan_values(df, column, parents).select("key")
    return flag_membership(df, column, bad, flag)


def flag_orphan_references(df: DataFrame, row: str, parents: Mapping[str, DataFrame], flag: str) -> DataFrame:
    """Add array ``flag``: the columns of ``parents`` whose non-null value is absent from their parent's ``key``.

    References become narrow (row, column, value) rows without the nulls.
    Their distinct values meet all parents in one anti-join.  The few numbers
    that the values left over hash to go to every task and drop most other
    references where they are read; those that stay find their values, each
    value spread over ``SPREAD`` join keys.  What is found joins ``df`` once, on
    ``row``: a column without nulls, which many rows must not share.  Whole rows
    are thus never shuffled on a reference.
    """
    if not parents:
        return df.withColumn(flag, F.array().cast("array<string>"))
    pairs = {c: F.struct(F.lit(c).alias("column"), F.col(c).alias("key")) for c in parents}
    references = df.select(row, F.explode(F.array(*pairs.values())).alias("r")).select(row, "r.column", "r.key").where(F.col("key").isNotNull())
    known = reduce(DataFrame.unionByName, [p.select(F.lit(c).alias("column"), "key") for c, p in parents.items()])
    checkpoint_root(df.sparkSession)
    orphans = references.select("column", "key").distinct().join(known, ["column", "key"], "left_anti").checkpoint()
    number = F.pmod(F.xxhash64("column", "key"), F.lit(HASH_NUMBERS)).alias("_number")
    found = (
        references.select("*", number)
        .join(F.broadcast(orphans.select(number).distinct()), "_number", "left_semi")
        .withColumn("_part", F.pmod(F.xxhash64(row), F.lit(SPREAD)).cast("int"))
        .join(orphans.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), ["column", "key", "_part"])
        .groupBy(row)
        .agg(F.collect_set(F.struct("column", "key")).alias("_unknown"))
    )
    # Rows that share ``row`` may differ in their references.
    own = [F.when(F.array_contains("_unknown", pair), F.lit(c)) for c, pair in pairs.items()]
    return df.join(found, row, "left").withColumn(flag, F.array_compact(F.array(*own))).drop("_unknown")
