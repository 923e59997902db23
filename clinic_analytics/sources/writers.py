"""Writing tables: typed Parquet, versioned upsert targets and all-or-nothing appends.

Parquet has no transactions, so two patterns stand in for them:

* an upsert target is a folder of parts plus a ``_CURRENT`` marker naming the
  live ones in order; a merge writes its own rows as a new part and then
  advances the marker, so a reader sees the table before or after a merge,
  never half of it; of rows that share a key the one of the latest part counts;
* an append is checked in full before anything is written, so a rejected
  batch leaves the table untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER, TABLES
from clinic_analytics.sources import files
from clinic_analytics.sources.tables import table_path


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path``; Spark commits the files only when all tasks succeed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_app_month(appointment: DataFrame) -> DataFrame:
    """Add the ``app_month`` partition column (first day of the visit's month)."""
    return appointment.withColumn("app_month", F.trunc(F.to_date("app_time"), "month"))


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write every table under ``root``, parents first; appointment is partitioned by month."""
    for name in LOAD_ORDER + EXTENDED_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        spec = TABLES[name]
        if spec.partition_by and "app_month" in spec.partition_by and "app_month" not in df.columns:
            df = with_app_month(df)
        write_table(df, table_path(root, name), spec.partition_by)


# A table of more parts is written anew as one.
MOST_PARTS = 32


def _latest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Add ``_place``: 1 for the last row of each key by ``order_col``."""
    return df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_col).desc())))


class VersionedTable:
    """A Parquet table with unique keys, changed part by part behind a ``_CURRENT`` marker."""

    def __init__(self, spark: SparkSession, path: str, schema, key: str | list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = [key] if isinstance(key, str) else list(key)

    @property
    def marker(self) -> str:
        return f"{self.path}/_CURRENT"

    def parts(self) -> list[str]:
        """The live parts, oldest first."""
        return (files.read_marker(self.spark, self.marker) or "").split()

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = [self.spark.read.schema(self.schema).parquet(f"{self.path}/{part}") for part in parts]
        if len(rows) == 1:
            return rows[0]
        rows = reduce(DataFrame.unionByName, [df.withColumn("_part", F.lit(i)) for i, df in enumerate(rows)])
        unknown = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in self.keys])
        return _latest(rows, self.keys, "_part").where((F.col("_place") == 1) | unknown).drop("_place", "_part")

    def _write(self, df: DataFrame, before: list[str]) -> None:
        part = f"v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{part}")
        files.write_marker(self.spark, self.marker, "\n".join([*before, part]))

    def add(self, df: DataFrame) -> None:
        """Write ``df``, unique by key, as the latest part."""
        self._write(df, self.parts())
        if len(self.parts()) > MOST_PARTS:
            self._write(self.read(), [])


def upsert(target: VersionedTable, batch: DataFrame, order_col: str | None = None) -> None:
    """Insert rows with new keys and replace rows with known keys.

    Within the batch the last row per key (by ``order_col``) wins.  Only the batch
    is read and written; merging it again gives the same content.
    """
    cols = [f.name for f in target.schema.fields]
    if order_col is not None:
        latest = _latest(batch, target.keys, order_col).where("_place = 1")
    else:
        latest = batch.dropDuplicates(target.keys)
    target.add(latest.select(*cols))
