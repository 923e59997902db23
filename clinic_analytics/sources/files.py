"""Small durable markers (progress, live table version) on any Hadoop file system.

A marker is a folder of numbered files; writing adds the next number and
reading returns the highest.  Each file is written under a temporary name and
renamed into place, which is atomic on HDFS and local disks, so a reader sees
the previous or the new value, never a torn write.  Nothing is overwritten or
deleted, and the folder keeps the history of values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_DIGITS = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(n) for n in names if len(n) == _DIGITS and n.isdigit())


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_marker(spark: SparkSession, folder: str) -> str | None:
    """The latest value written to a marker, or None if there is none."""
    numbers = _numbers(spark, folder)
    if not numbers:
        return None
    return _read_text(spark, f"{folder.rstrip('/')}/{numbers[-1]:0{_DIGITS}d}")


def write_marker(spark: SparkSession, folder: str, text: str) -> None:
    """Add a new value to a marker atomically."""
    numbers = _numbers(spark, folder)
    following = (numbers[-1] + 1) if numbers else 0
    fs, final = _fs(spark, f"{folder.rstrip('/')}/{following:0{_DIGITS}d}")
    jvm = spark.sparkContext._jvm
    fs.mkdirs(final.getParent())
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"marker {folder} was advanced by another writer")
