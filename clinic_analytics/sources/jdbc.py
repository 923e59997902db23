"""Reading and writing the hospital tables in a relational database over JDBC.

Reads are split by ranges of the table's numeric key, so each task pulls one
slice with its own query.  Writes go parents first, so foreign keys declared
in the database are satisfied at every step, with batched inserts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER, TABLES
from clinic_analytics.sources.export import quote_name


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    partitions: int = 8,
    properties: Mapping[str, str] | None = None,
    dialect: str = "postgresql",
) -> DataFrame:
    """One table, split into ``partitions`` key ranges, cast to its declared types."""
    spec = TABLES[name]
    key = spec.key[0]
    table = quote_name(name, dialect)
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT min({key}) AS lo, max({key}) AS hi FROM {table}")
        .options(**props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is not None and bounds["lo"] is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(int(bounds["lo"])))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[n.lower()]).cast(t).alias(n) for n, t in spec.columns])


def read_jdbc_tables(spark: SparkSession, url: str, partitions: int = 8, properties=None, dialect="postgresql"):
    return {name: read_jdbc(spark, url, name, partitions, properties, dialect) for name in LOAD_ORDER}


def write_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    dialect: str = "postgresql",
) -> None:
    """Write tables parents first with batched inserts."""
    for name in LOAD_ORDER + EXTENDED_ORDER:
        if name not in tables:
            continue
        df = tables[name].select(*TABLES[name].column_names)
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", quote_name(name, dialect))
            .option("batchsize", str(batch_size))
            .options(**dict(properties or {}))
            .mode(mode)
            .save()
        )
