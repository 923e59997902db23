"""Order-dependent operators that keep every window group bounded.

A window partitioned by patient puts the whole history of one patient into
one task.  When a single patient (or any key) holds a large share of the
rows, that task becomes the job.  These operators split the work:

1. rows are handled inside (key, day) groups, which hold one key's visits of
   one day;
2. one summary row per (key, day) carries the day's last row; a window over
   the summaries of a key is bounded by the number of calendar days, not by
   the number of rows;
3. the summary of the previous day is joined back to the first row of each
   day.

Most keys have few rows and need none of this.  ``mark_pieces`` names the days
of those with many rows only; all others stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.session import checkpoint_root

# Rows of one key that may lie in one window group.
GROUP_ROWS = 100_000

# Numbers that keys hash to when their rows are counted.
KEY_NUMBERS = 1 << 16


def mark_pieces(df: DataFrame, key: str, ts: str, counted: DataFrame) -> DataFrame:
    """Add ``_piece`` for :func:`previous_row`: the day of ``ts`` for keys with many rows in ``counted``, else null.

    Rows are counted by a hash of the key, so however many keys there are, at
    most ``KEY_NUMBERS`` counts come together.
    """
    checkpoint_root(df.sparkSession)
    number = F.pmod(F.xxhash64(key), F.lit(KEY_NUMBERS)).alias("_number")
    many = counted.where(F.col(key).isNotNull()).groupBy(number).agg(F.count(F.lit(1)).alias("_rows"))
    many = many.where(F.col("_rows") > GROUP_ROWS).select("_number", F.lit(True).alias("_many")).checkpoint()
    if many.isEmpty():
        return df.withColumn("_piece", F.lit(None).cast("date"))
    marked = df.select("*", number).join(F.broadcast(many), "_number", "left")
    return marked.withColumn("_piece", F.when(F.col("_many"), F.to_date(ts))).drop("_number", "_many")


def previous_row(df: DataFrame, key: str, ts: str, tie: str, piece: str | None = None) -> DataFrame:
    """Add ``prev_{ts}`` and ``prev_{tie}``: the row before, per ``key``, in (ts, tie) order.

    Rows must be unique on ``tie``; rows with a null ``key`` or ``ts`` are
    dropped.  The rows of a key are cut by day, or by the column ``piece``: days
    for the keys to cut, null for those to leave whole.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_day", F.col(piece) if piece else F.to_date(ts))
    in_day = Window.partitionBy(key, "_day").orderBy(F.col(ts), F.col(tie))
    rows = (
        rows.withColumn("_prev_ts", F.lag(ts).over(in_day))
        .withColumn("_prev_tie", F.lag(tie).over(in_day))
        .withColumn("_is_last", F.lead(tie).over(in_day).isNull())
    )
    days = rows.where(F.col("_is_last") & F.col("_day").isNotNull()).select(key, "_day", F.struct(F.col(ts).alias("t"), F.col(tie).alias("k")).alias("_last"))
    day_order = Window.partitionBy(key).orderBy("_day")
    days = days.select(key, "_day", F.lag("_last").over(day_order).alias("_before"))
    return (
        rows.join(days, [key, "_day"], "left")
        .withColumn(f"prev_{ts}", F.coalesce(F.col("_prev_ts"), F.col("_before.t")))
        .withColumn(f"prev_{tie}", F.coalesce(F.col("_prev_tie"), F.col("_before.k")))
        .drop("_day", "_prev_ts", "_prev_tie", "_is_last", "_before")
    )


def gap_episodes(days: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Number the episodes of each key: a new one starts after a pause longer than the gap.

    ``days`` holds one row per (key, _day) with the day's first and last time
    in ``_first`` and ``_last``.  Visits of one day are never more than a day
    apart, so for any gap of a day or more an episode is a run of days, and
    the window runs over day summaries, at most one row per calendar day of a
    key.  Returns (key, _day, episode).
    """
    if gap_seconds < 86400:
        raise ValueError("gap_episodes needs a gap of at least one day")
    order = Window.partitionBy(key).orderBy("_day")
    pause = seconds_between(F.col("_first"), F.lag("_last").over(order))
    starts = days.withColumn("_start", F.when(pause.isNull() | (pause > gap_seconds), 1).otherwise(0))
    running = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return starts.select(key, "_day", F.sum("_start").over(running).cast("int").alias("episode"))


def _second_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("double") + F.date_part(F.lit("SECOND"), ts).cast("double")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double.

    Computed from calendar fields of the wall-clock values, so the result
    does not depend on the session time zone or its daylight-saving shifts.
    """
    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("double")
    return days * 86400.0 + _second_of_day(later) - _second_of_day(earlier)


def running_max_before(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``mark``: the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique.  Range partitioning cuts the rows into runs of
    about equal numbers of rows, and a checkpoint keeps the cut.  The maximum of
    the earlier runs comes from a window over one summary row per run, the
    rest from a window inside the run, so no task holds more than one run.
    """
    checkpoint_root(df.sparkSession)
    rows = df.repartitionByRange(order_col).withColumn("_run", F.spark_partition_id()).checkpoint()
    summary = rows.groupBy("_run").agg(F.max(value_col).alias("_top"))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_run", F.max("_top").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_run").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.max(value_col).over(inside))
        .join(F.broadcast(carry), "_run", "inner")
        .withColumn("mark", F.greatest("_inside", "_carry"))
        .drop("_run", "_inside", "_carry")
    )
