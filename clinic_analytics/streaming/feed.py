"""Structured Streaming jobs over the appointment feed.

The feed is a folder of Parquet files that grows over time.  Every job keeps
its progress in a checkpoint folder, so a restarted query continues where it
stopped and its sink receives each row exactly once:

* ``start_appointment_ingest`` drops re-sent copies however far apart they
  arrive (streaming de-duplication keyed by ``app_id``; its state holds one
  entry per id) and appends the first copy to a Parquet table through the exactly-once file
  sink;
* ``start_doctor_daily_counts`` keeps running counts per doctor and day; late
  entries update their day because there is no watermark, and the changed
  counts of each micro-batch are upserted into a versioned table;
* ``start_late_entry_log`` appends all appointments to one table, from which
  ``read_late_entries`` and ``read_on_time`` derive those entered long after
  later visits and the others, exactly for any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinic_analytics.operators.ordered import running_max_before, seconds_between
from clinic_analytics.schema import TABLES
from clinic_analytics.session import DEFAULT_CONF
from clinic_analytics.sources.writers import VersionedTable, upsert

APPOINTMENT_COLUMNS = TABLES["appointment"].column_names
STATE_STORE = "spark.sql.streaming.stateStore"
PARTITIONS = "spark.sql.shuffle.partitions"
# Partitions of the state for each core.
PER_CORE = 2


def read_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The appointment feed folder as a stream, with the declared schema."""
    return (
        spark.readStream.schema(TABLES["appointment"].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings of a query whose state grows with the feed.

    The state lies on local disk instead of the heap.  A micro-batch saves every
    partition of it, however few rows it brings, so there are no more of them than
    keep all cores busy, and only the changes are saved, not whole files of state.
    """
    most = PER_CORE * spark.sparkContext.defaultParallelism
    return {
        f"{STATE_STORE}.providerClass": DEFAULT_CONF[f"{STATE_STORE}.providerClass"],
        f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        PARTITIONS: str(min(int(spark.conf.get(PARTITIONS)), most)),
    }


def _start(spark: SparkSession, writer, once: bool) -> StreamingQuery:
    """Start a query with :func:`state_settings`; it keeps them, the session does not."""
    if once:
        writer = writer.trigger(availableNow=True)
    settings = state_settings(spark)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_appointment_ingest(feed: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the first copy of every appointment to ``table_path``."""
    writer = (
        feed.select(*APPOINTMENT_COLUMNS)
        .dropDuplicates(["app_id"])
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(feed.sparkSession, writer, once)


DAILY_COUNTS = T.StructType(
    [
        T.StructField("doctor_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("appointments", T.LongType()),
        T.StructField("last_time", T.TimestampNTZType()),
    ]
)
DAILY_KEY = ["doctor_id", "day"]


def start_doctor_daily_counts(feed: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep (doctor_id, day, appointments, last_time) up to date in a versioned table."""
    spark = feed.sparkSession
    target = VersionedTable(spark, table_path, DAILY_COUNTS, DAILY_KEY)
    counts = (
        feed.dropDuplicates(["app_id"])
        .where(F.col("doctor_id").isNotNull() & F.col("app_time").isNotNull())
        .groupBy("doctor_id", F.to_date("app_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("appointments"), F.max("app_time").alias("last_time"))
    )

    def apply(changed: DataFrame, batch_id: int) -> None:
        upsert(target, changed.select(*[f.name for f in DAILY_COUNTS.fields]))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _start(feed.sparkSession, writer, once)


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return VersionedTable(spark, table_path, DAILY_COUNTS, DAILY_KEY).read()


def start_late_entry_log(feed: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every appointment to ``table_path``, from which late and on-time rows are told apart when read.

    Whether a row is late depends on all rows entered before it, and the feed may
    deliver those afterwards, so no row is judged while it streams in.  Rows without an
    app_id have no place in the order of entry and are left out.
    """
    rows = feed.select(*APPOINTMENT_COLUMNS).where(F.col("app_id").isNotNull())
    return _start(feed.sparkSession, rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint), once)


def with_lateness(appointment: DataFrame, lateness_days: float = 45) -> DataFrame:
    """Appointments, each once, with ``mark``, ``lag_days`` and ``late``; only app_id and app_time are needed.

    ``mark`` is the latest app_time of all rows with a smaller app_id (the order
    of entry); a row is late when it lies more than ``lateness_days`` before it.
    """
    marked = running_max_before(appointment.dropDuplicates(["app_id"]), "app_id", "app_time")
    lag = seconds_between(F.col("mark"), F.col("app_time")) / 86400.0
    return marked.withColumn("lag_days", lag).withColumn("late", F.coalesce(F.col("lag_days") > F.lit(float(lateness_days)), F.lit(False)))


def _entered(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TABLES["appointment"].schema).parquet(table_path)


def read_late_entries(spark: SparkSession, table_path: str, lateness_days: float = 45) -> DataFrame:
    """The late appointments of everything seen so far, with their mark and lag."""
    times = _entered(spark, table_path).select("app_id", "app_time")
    return with_lateness(times, lateness_days).where("late").select("app_id", "app_time", "mark", "lag_days")


def read_on_time(spark: SparkSession, table_path: str, lateness_days: float = 45) -> DataFrame:
    """The appointments seen so far that are not late."""
    return with_lateness(_entered(spark, table_path), lateness_days).where("NOT late").select(*APPOINTMENT_COLUMNS)
