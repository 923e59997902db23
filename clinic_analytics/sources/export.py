"""Exporting tables as SQL ``INSERT`` statements a relational database can replay.

Values are rendered by column type: numbers bare, strings in single quotes
with inner quotes doubled (and backslashes doubled for MySQL, where they
escape), dates as 'YYYY-MM-DD', timestamps as 'YYYY-MM-DD HH:MM:SS[.ffffff]',
nulls as the bare word NULL.  Every statement is built by column expressions
on the executors and written as text, one statement per line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER, ROLE_PARENTS, TABLES

# Table names that are reserved words and must be quoted.
RESERVED = {"order", "user", "group", "table", "select", "where"}


def quote_name(name: str, dialect: str = "postgresql") -> str:
    if name.lower() not in RESERVED:
        return name
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def sql_literal(col: Column, dtype: T.DataType, dialect: str = "postgresql") -> Column:
    """The SQL literal of a value, NULL for null."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)):
        text = col.cast("string")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = col.cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd HH:mm:ss[.SSSSSS]"), F.lit("'"))
    else:
        escaped = F.replace(col.cast("string"), F.lit("'"), F.lit("''"))
        if dialect == "mysql":
            escaped = F.replace(F.replace(col.cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str, dialect: str = "postgresql") -> DataFrame:
    """One ``INSERT INTO table (cols) VALUES (...);`` statement per row, in column ``statement``."""
    names = [f.name for f in df.schema.fields]
    head = f"INSERT INTO {quote_name(table, dialect)} ({', '.join(names)}) VALUES ("
    values = [sql_literal(F.col(f.name), f.dataType, dialect) for f in df.schema.fields]
    return df.select(F.concat(F.lit(head), F.concat_ws(", ", *values), F.lit(");")).alias("statement"))


def write_insert_statements(statements: DataFrame, path: str, dialect: str = "postgresql", compression: str = "none") -> None:
    """Write statements as text files, one per line (replacing the folder), plain or compressed.

    Line breaks inside values are written as SQL that yields them, so the file
    keeps its lines and the database gets the same text.
    """
    line = F.col("statement")
    for char, code, escape in (("\n", 10, "\\n"), ("\r", 13, "\\r")):
        line = F.replace(line, F.lit(char), F.lit(escape if dialect == "mysql" else f"'||chr({code})||'"))
    statements.select(line.alias("statement")).write.mode("overwrite").text(path, compression=compression)


SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "string": "TEXT"}


def create_statement(name: str, types: Mapping[str, T.DataType], dialect: str = "postgresql", constraints: bool = True) -> str:
    """``CREATE TABLE`` for a declared table, on one line.

    With ``constraints`` it carries the declared lengths, required columns, key
    and references.  A reference to a staff role points to the person, because
    staff rows are keyed by person and role together.
    """
    spec = TABLES[name]
    # MySQL takes no unbounded text as a key, and its TIMESTAMP ends in 2038.
    kinds = SQL_TYPES | ({"timestamp_ntz": "DATETIME(6)", "string": "LONGTEXT"} if dialect == "mysql" else {})
    lengths = dict(spec.lengths) if constraints else {}
    parts = []
    for column in spec.column_names:
        kind = kinds[types[column].simpleString()]
        if constraints and kind == kinds["string"] and (column in lengths or column in spec.key):
            kind = f"VARCHAR({lengths.get(column, 255)})"
        required = " NOT NULL" if constraints and column in spec.required else ""
        parts.append(f"{quote_name(column, dialect)} {kind}{required}")
    if constraints:
        parts.append(f"PRIMARY KEY ({', '.join(quote_name(k, dialect) for k in spec.key)})")
        for ref in spec.references:
            parent = "person" if ref.parent in ROLE_PARENTS else ref.parent
            target = f"{quote_name(parent, dialect)} ({TABLES[parent].key[0]})"
            parts.append(f"FOREIGN KEY ({quote_name(ref.column, dialect)}) REFERENCES {target}")
    return f"CREATE TABLE {quote_name(name, dialect)} ({', '.join(parts)});"


def write_database_script(
    tables: Mapping[str, DataFrame], path: str, dialect: str = "postgresql", constraints: bool = True, compression: str = "none"
) -> list[str]:
    """Write tables as SQL that rebuilds them in an empty database; returns the folders in order of replay.

    The first folder creates all tables; one folder per table follows with its
    rows, parents before children.  Raw extracts break the declared rules
    (see the audits), so give ``constraints=False`` for tables that were not
    cleaned.  Statements repeat the names of all columns, so with ``compression``
    (such as gzip) the script takes a fraction of the space.
    """
    given = set(tables)
    names = [n for n in LOAD_ORDER + EXTENDED_ORDER if n in given]
    kinds = {n: {f.name: f.dataType for f in tables[n].schema.fields} for n in names}
    create = [(create_statement(n, kinds[n], dialect, constraints),) for n in names]
    folders = [f"{path}/00-schema"]
    spark = tables[names[0]].sparkSession
    write_insert_statements(spark.createDataFrame(create, "statement string").coalesce(1), folders[0], dialect, compression)
    for i, name in enumerate(names, 1):
        folders.append(f"{path}/{i:02d}-{name}")
        rows = tables[name].select(*TABLES[name].column_names)
        write_insert_statements(insert_statements(rows, name, dialect), folders[-1], dialect, compression)
    return folders
