"""Small DataFrame operators shared by the reports.

``unique_appointments``
    The appointment feed repeats some rows as exact copies.  Every report
    counts one visit per ``app_id``; copies are removed after projecting to
    the columns a report needs, so the shuffle on ``app_id`` carries only
    those columns.  ``app_id`` is nearly unique, so that shuffle is even
    whatever the distribution of doctors or patients.

``role_ids``
    Staff ``person_id`` values holding a role.  Reports aggregate first and
    semi-join this small key set afterwards, so the hot keys of the fact
    table (one on-call doctor carries a large share of all visits) never meet
    a join; adaptive execution broadcasts the key set when its measured size
    allows and otherwise plans a shuffle join.

``time_window``
    A half-open timestamp range.  When the table is stored partitioned by
    ``app_month`` the same range is also applied to that column, so the scan
    prunes whole partitions (Parquet row-group statistics are not used for
    ``timestamp_ntz`` predicates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import month_start, ts_literal


# Rows of a large table that one task holds in the hash table of an aggregate.
TASK_ROWS = 1_000_000


def pieces_of(df: DataFrame) -> int:
    """Partitions of at most about ``TASK_ROWS`` rows for ``df``, or 0 if that makes no more than there are cores."""
    pieces = -(-df.count() // TASK_ROWS)
    return pieces if pieces > df.sparkSession.sparkContext.defaultParallelism else 0


def in_pieces(df: DataFrame, pieces: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into ``pieces`` partitions; unchanged if that is 0.

    An aggregate by the same keys then needs memory for one piece, however many
    rows the table has; partitions of a fixed number would grow with it.
    """
    return df.repartition(pieces, *keys) if pieces else df


def unique_rows(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``, keeping ``columns`` of an arbitrary copy.

    Meant for feeds where rows sharing a key are identical copies.
    """
    cols = [key] + [c for c in (columns or []) if c != key]
    return df.select(*cols).where(F.col(key).isNotNull()).dropDuplicates([key])


def unique_appointments(appointment: DataFrame, *columns: str) -> DataFrame:
    """Appointments with re-sent copies removed, projected to ``columns``."""
    return unique_rows(appointment, "app_id", list(columns))


def role_ids(staff: DataFrame, role: str, alias: str = "person_id") -> DataFrame:
    """Distinct staff ``person_id`` values holding ``role``."""
    return (
        staff.where((F.col("role") == role) & F.col("person_id").isNotNull())
        .select(F.col("person_id").alias(alias))
        .distinct()
    )


def time_window(
    df: DataFrame,
    ts: str,
    start: dt.date | dt.datetime | None = None,
    end: dt.date | dt.datetime | None = None,
    partition_column: str = "app_month",
) -> DataFrame:
    """Rows with ``start <= ts < end``; either bound may be None."""
    cond: Column = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= _ts(start))
    if end is not None:
        cond = cond & (F.col(ts) < _ts(end))
    if partition_column in df.columns:
        if start is not None:
            cond = cond & (F.col(partition_column) >= F.lit(month_start(_d(start))))
        if end is not None:
            cond = cond & (F.col(partition_column) <= F.lit(month_start(_d(end))))
    return df.where(cond)


def _d(value: dt.date | dt.datetime) -> dt.date:
    return value.date() if isinstance(value, dt.datetime) else value


def _ts(value: dt.date | dt.datetime) -> Column:
    return ts_literal(value)


def care_giver_ids(appointment: DataFrame) -> DataFrame:
    """Distinct non-null doctor_id and nurse_id values of appointments, as ``person_id``.

    A two-column scan with partial aggregation; the result is about as large
    as the staff, so joins against it are broadcast when its measured size
    allows.
    """
    return (
        appointment.select(F.explode(F.array("doctor_id", "nurse_id")).alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
    )


def people_among(person: DataFrame, ids: DataFrame) -> DataFrame:
    """``person`` rows whose ``person_id`` is in ``ids``: a small dimension for the
    fact rows that reference staff, so the hot ids of the fact side never
    meet a shuffle join."""
    return person.join(ids.select("person_id"), "person_id", "left_semi")


def with_people(df: DataFrame, person: DataFrame, key: str = "person_id") -> DataFrame:
    """Attach name and surname of the person whose id is in ``key`` (inner)."""
    people = person.select(F.col("person_id").alias(key), "name", "surname")
    return df.join(people, key, "inner")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A small file with one row group is read by a single task; when a scan
    gives fewer partitions than the session has cores, the rows are dealt out
    round-robin.  Large inputs already have more splits than cores and are
    returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
