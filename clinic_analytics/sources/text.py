"""Reading hospital tables from delimited text (CSV and similar exports).

Every field is read as text and then conformed to the declared types; rows
with a value that does not convert are returned separately, so a load can
quarantine them instead of failing or silently writing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinic_analytics.plans.quality import conform_types
from clinic_analytics.schema import TABLES


def read_delimited(
    spark: SparkSession, path: str, name: str, sep: str = ",", header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the declared schema, rejected rows as text with failed columns)."""
    text_schema = ", ".join(f"`{c}` string" for c in TABLES[name].column_names)
    raw = (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    return conform_types(raw, name)
