"""Reading the hospital tables with their declared schemas.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files,
possibly partitioned).  The reader compares the stored schema with the
declared one and fails on any difference, so a report never runs silently on
a column of the wrong type.  Columns come back in declared order; Catalyst
prunes the ones a query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinic_analytics.schema import LOAD_ORDER, TABLES, TYPED_ALTERNATIVES, TableSpec


class SchemaMismatchError(ValueError):
    """A stored table's columns or types differ from its declaration."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _type_ok(table: str, column: str, found: T.DataType, declared: T.DataType) -> bool:
    return found == declared or TYPED_ALTERNATIVES.get((table, column)) == found


def check_schema(df: DataFrame, spec: TableSpec, extra_ok: Iterable[str] = ()) -> None:
    """Raise SchemaMismatchError unless ``df`` has exactly the declared columns."""
    found = {f.name: f.dataType for f in df.schema.fields}
    allowed_extra = set(extra_ok)
    problems = []
    for name, dtype in spec.columns:
        if name not in found:
            problems.append(f"missing column {name}")
        elif not _type_ok(spec.name, name, found[name], dtype):
            problems.append(f"column {name} is {found[name].simpleString()}, declared {dtype.simpleString()}")
    for name in found:
        if name not in spec.column_names and name not in allowed_extra:
            problems.append(f"unexpected column {name}")
    if problems:
        raise SchemaMismatchError(f"table {spec.name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and check it against its declared schema."""
    spec = TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, spec, extra_ok=spec.partition_by)
    return df.select(*spec.column_names, *[c for c in spec.partition_by if c in df.columns])


class Tables(Mapping[str, DataFrame]):
    """Lazily opened tables under one root folder, by name.

    Iteration covers the twelve tables of the records extract; the extended
    tables can still be opened by name when they exist.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(LOAD_ORDER)

    def __len__(self) -> int:
        return len(LOAD_ORDER)


def open_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def register_views(spark: SparkSession, root: str, names=LOAD_ORDER) -> list[str]:
    """Register each table under ``root`` as a temporary view of the same name.

    Analysts can then query with ``spark.sql``; every view is read through
    :func:`read_table`, so schemas are checked first.  Returns the names
    registered.
    """
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
