"""Loading the raw extract: typed ingest, checked appends, upserts, resumable loads.

These jobs write.  Each one either replaces its output as a whole (Spark's
commit protocol publishes files only when every task succeeded) or records
its progress in an append-only marker, so a job stopped at any point
can be run again without losing or doubling rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinic_analytics.functions.text import rtrim_spaces
from clinic_analytics.operators.keys import flag_orphan_references, parent_keys
from clinic_analytics.operators.indexing import cut_in_batches, dense_index, file_order_index, file_sizes
from clinic_analytics.plans.quality import conform_chart_start_dates, conform_types
from clinic_analytics.schema import LOAD_ORDER, TABLES
from clinic_analytics.session import scratch_path
from clinic_analytics.sources import files
from clinic_analytics.sources.tables import read_table, table_path
from clinic_analytics.sources.writers import VersionedTable, upsert, with_app_month, write_table

INGEST_COUNTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_duplicate", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def ingest_hospital_tables(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Read the raw tables with their declared schemas and write typed tables.

    * a table whose columns or types differ from the declaration fails the job;
    * chart start dates become dates; rows whose value cannot be converted go
      to ``quarantine/medical_chart`` with the raw value;
    * re-sent appointment copies are written once, and the table is stored
      partitioned by ``app_month``;
    * every output is replaced as a whole, so a re-run gives the same tables.

    Returns one row per table with rows read, duplicates dropped, rows
    rejected and rows written.
    """
    tables = {name: read_table(spark, source_root, name) for name in LOAD_ORDER}
    counts = []
    for name in LOAD_ORDER:
        df = tables[name]
        rows_read = df.count()
        duplicates = rejected = 0
        partition_by: tuple[str, ...] = ()
        if name == "medical_chart":
            conformed = conform_chart_start_dates(df)
            write_table(
                conformed.where(F.col("rejected")).select("chart_id", "start_date_raw"),
                f"{target_root}/quarantine/medical_chart",
            )
            df = conformed.where(~F.col("rejected")).select("chart_id", "start_date")
        elif name == "appointment":
            df = with_app_month(df.dropDuplicates(["app_id"]))
            partition_by = ("app_month",)
        out = table_path(target_root, name)
        write_table(df, out, partition_by)
        written = spark.read.parquet(out).count()
        if name == "medical_chart":
            rejected = rows_read - written
        if name == "appointment":
            duplicates = rows_read - written
        counts.append((name, rows_read, duplicates, rejected, written))
    return spark.createDataFrame(counts, INGEST_COUNTS)


def batch_violations(batch: DataFrame, name: str, stored_keys: DataFrame | None, tables) -> DataFrame:
    """Batch rows of table ``name`` with ``violates``: true when a rule of its declaration fails.

    Rules: a required column is null; the key occurs twice in the batch or is
    already stored; a non-null reference has no parent row (parents come from
    ``tables``; doctor, nurse and the other roles from ``staff``); a string
    exceeds its length limit after removing trailing spaces.
    """
    spec = TABLES[name]
    key = list(spec.key)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    repeated = batch.where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    bad_keys = repeated
    if stored_keys is not None:
        bad_keys = bad_keys.unionByName(stored_keys.select(*key).join(batch.select(*key).distinct(), key, "left_semi"))
    parents = {ref.column: parent_keys(tables, ref.parent) for ref in spec.references}
    # Structs compare equal field by field, nulls included.
    rows = batch.withColumn("_row", F.struct(*dict.fromkeys([*key, *parents])))
    df = flag_orphan_references(rows, "_row", parents, "_orphans").join(
        bad_keys.distinct().withColumn("_bad_key", F.lit(True)), key, "left"
    )
    flags = [F.coalesce(F.col("_bad_key"), F.lit(False)), F.size("_orphans") > 0]
    flags += [F.col(c).isNull() for c in spec.required]
    flags += [F.coalesce(F.length(rtrim_spaces(F.col(c))) > n, F.lit(False)) for c, n in spec.lengths]
    violates = reduce(lambda a, b: a | b, flags)
    return df.select(*spec.column_names, violates.alias("violates"))


APPEND_RESULT = T.StructType(
    [
        T.StructField("batch_rows", T.LongType()),
        T.StructField("violating_rows", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def append_rows(spark: SparkSession, batch: DataFrame, table_path_: str, name: str, tables) -> DataFrame:
    """Append ``batch`` to the stored table ``name`` only if every row passes.

    Values are first conformed to the declared types (a value that does not
    convert is a violation), then every rule of :func:`batch_violations` is
    checked against the batch and the stored keys before any file is
    written; one violating row rejects the whole batch and leaves the table
    unchanged.  Appending an accepted batch a second time is rejected,
    because its keys are then stored.  Returns one row: batch_rows,
    violating_rows, accepted.
    """
    spec = TABLES[name]
    typed, unconvertible = conform_types(batch, name)
    stored = spark.read.parquet(table_path_) if files.exists(spark, table_path_) else None
    misfits = 0
    if stored is not None:  # an ingested table may hold stricter types than the declared ones
        kinds = {c: stored.schema[c].dataType for c in spec.column_names if stored.schema[c].dataType != typed.schema[c].dataType}
        fits = typed.select("*", *[F.col(c).try_cast(kind).alias(f"_{c}") for c, kind in kinds.items()])
        misfit = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & F.col(f"_{c}").isNull() for c in kinds], F.lit(False))
        misfits = fits.where(misfit).count() if kinds else 0
    stored_keys = stored.select(*spec.key) if stored is not None else None
    checked = batch_violations(typed, name, stored_keys, tables)
    summary = checked.agg(F.count(F.lit(1)).alias("rows"), F.count_if("violates").alias("bad")).first()
    failed = unconvertible.count()
    # Misfits are counted among the batch's rows already.
    rows, bad = int(summary["rows"]) + failed, min(int(summary["rows"]), int(summary["bad"]) + misfits) + failed
    accepted = bad == 0
    if accepted:
        out = typed.select(*spec.column_names)
        if stored is not None:
            out = out.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in spec.column_names])
        if stored is not None and "app_month" in stored.columns:
            with_app_month(out).write.mode("append").partitionBy("app_month").parquet(table_path_)
        else:
            out.write.mode("append").parquet(table_path_)
    return spark.createDataFrame([(rows, bad, accepted)], APPEND_RESULT)


def append_appointment_batch(
    spark: SparkSession, batch: DataFrame, stored_path: str, patient: DataFrame, staff: DataFrame
) -> DataFrame:
    """Append appointments only if every row passes type, key, null, reference and length checks."""
    return append_rows(spark, batch, stored_path, "appointment", {"patient": patient, "staff": staff})


def assign_surrogate_ids(new_rows: DataFrame, stored: DataFrame, key: str = "app_id") -> DataFrame:
    """New dense keys after the stored maximum: (original key, new_id).

    New rows are de-duplicated on ``key`` and numbered in (app_time, key)
    order from max(stored key) + 1 without gaps.
    """
    top = stored.agg(F.max(key).alias("m")).first()["m"]
    start = (int(top) if top is not None else 0) + 1
    unique = new_rows.select(key, "app_time").dropDuplicates([key])
    numbered = dense_index(unique, [F.col("app_time").asc(), F.col(key).asc()], start)
    return numbered.select(key, F.col("_row").alias("new_id"))


def merge_appointment_feed(spark: SparkSession, feed: DataFrame, target_path: str, batches: int = 10) -> DataFrame:
    """Upsert the feed into the target in ``batches`` runs of consecutive rows.

    A row whose key is absent is inserted; a present one is replaced by the
    incoming row, the last one in feed order winning within a batch.
    Returns the target after the last batch.
    """
    cols = TABLES["appointment"].column_names
    staged = cut_in_batches(feed.select(*cols), batches)
    target = VersionedTable(spark, target_path, feed.select(*cols).schema, "app_id")
    for b in range(batches):
        upsert(target, staged.where(F.col("_batch") == b), order_col="_row")
    return target.read()


def rows_to_load(feed: DataFrame, last: int, loaded: DataFrame | None) -> DataFrame:
    """The rows of ``feed`` whose ``app_id`` is not among ``loaded``, each key once, in the first ``_batch`` that has it.

    Rows without a key are never known to be loaded: every batch that has some
    takes one, and so does the ``last`` if there are any.
    """
    keyless = F.col("app_id").isNull()
    batches = F.when(keyless, F.array_distinct(F.array("_batch", F.lit(last)))).otherwise(F.array("_batch"))
    rows = feed.withColumn("_batch", F.explode(batches))
    if loaded is not None:  # as a batch before all others
        rows = rows.unionByName(loaded.select("app_id", F.lit(-1).alias("_batch")), allowMissingColumns=True)
    copies = Window.partitionBy("app_id", F.when(keyless, F.col("_batch"))).orderBy("_batch", "_row")
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1 AND _batch >= 0").drop("_copy", "_row")


def resume_appointment_load(
    spark: SparkSession,
    feed: DataFrame,
    table_path_: str,
    progress_path: str,
    batches: int = 10,
    after_write: Callable[[int], None] | None = None,
) -> DataFrame:
    """Append the feed batch by batch, skipping keys already loaded, resuming from recorded progress.

    The rows to load are picked once, by :func:`rows_to_load`, and kept apart by
    batch, so neither the feed nor the table is read again for each batch.  The
    number of feed rows done is recorded in ``progress_path`` after each batch,
    so a feed that has grown since goes on where the last run stopped.  A run
    stopped after writing a batch but before recording it repeats that batch on
    restart; its keys are then already loaded and are skipped.  Rows that a new
    or changed file brought in before the recorded position are found by their
    keys and loaded with the last batch, so no row is doubled or lost.
    ``after_write`` is called with the batch number between the write and the
    progress record.
    """
    cols = TABLES["appointment"].column_names
    feed = feed.select(*cols)
    sizes = file_sizes(feed)
    staged = file_order_index(feed, sizes)
    recorded = files.read_marker(spark, progress_path)
    done = json.loads(recorded)["rows"] if recorded else 0
    total = staged.count() if sizes is None else sizes.agg(F.sum("_n")).first()[0] or 0
    size = max(1, -(-total // batches))
    first = done // size
    last = max(first, -(-total // size) - 1)
    batch = F.when(F.col("_row") < done, last).otherwise((F.col("_row") / size).cast("int"))
    loaded = spark.read.parquet(table_path_).select("app_id") if files.exists(spark, table_path_) else None
    picked = scratch_path(spark, "rows-to-load")
    rows_to_load(staged.withColumn("_batch", batch), last, loaded).write.partitionBy("_batch").parquet(picked)
    rows = spark.read.schema(T.StructType([*feed.schema, T.StructField("_batch", T.IntegerType())])).parquet(picked)
    for b in range(first, last + 1):
        rows.where(F.col("_batch") == b).select(*cols).write.mode("append").parquet(table_path_)
        if after_write is not None:
            after_write(b)
        done = min((b + 1) * size, total)
        files.write_marker(spark, progress_path, json.dumps({"rows": done}))
    return spark.read.parquet(table_path_)

