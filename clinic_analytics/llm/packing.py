"""Packing of documents into training sequences of a fixed length.

Best fit, longest first: a document goes to the sequence it leaves the least
room in, unless that already holds a document of the same duplicate cluster or
its fill of documents from one source.  Each sequence carries both as bitmaps;
the search goes on from the tightest sequence to the next until one fits.

Documents are dealt into shards by a hash of their id and each shard is packed
by one task.  A shard has a bounded number of documents, so what is lost is a
few sequences per shard that are not full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import text_chunks, word_spans
from clinic_analytics.llm.graph import stored

CAPACITY = 4096
PER_SOURCE = 8
SHARD_DOCUMENTS = 20_000


def pack(lengths, sources, clusters, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> list[int]:
    """The bin of each item; no length may exceed ``capacity``.

    Items whose source or cluster is None are free of that constraint.
    """
    bins: list[int] = [0] * len(lengths)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for r more
    used_sources: list[int] = []
    used_clusters: list[int] = []
    full = (1 << per_source) - 1
    numbers: dict = {}
    source_at = [None if s is None else per_source * numbers.setdefault(s, len(numbers)) for s in sources]
    seen, repeated = set(), {}
    for c in clusters:
        if c is not None and c in seen:
            repeated.setdefault(c, 1 << len(repeated))
        seen.add(c)
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size, at, cluster = lengths[item], source_at[item], repeated.get(clusters[item], 0)
        left, chosen, place = rooms >> size, None, 0
        room = size - 1
        while left and chosen is None:
            step = (left & -left).bit_length()
            room, left = room + step, left >> step
            for place, b in enumerate(by_room[room]):
                if not used_clusters[b] & cluster and (at is None or (used_sources[b] >> at) & full != full):
                    chosen = b
                    break
        if chosen is None:
            chosen, room = len(used_sources), capacity
            used_sources.append(0)
            used_clusters.append(0)
        else:
            same = by_room[room]
            same[place] = same[-1]
            same.pop()
            if not same:
                rooms &= ~(1 << room)
        bins[item] = chosen
        used_clusters[chosen] |= cluster
        if at is not None:
            taken = (used_sources[chosen] >> at) & full
            used_sources[chosen] |= (taken + 1 & ~taken) << at
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def _measured(batches):
    for batch in batches:
        counts = [np.diff(word_spans(data, offsets)[2]) for _, data, offsets in text_chunks(batch.column("text"))]
        lengths = pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], lengths], ["doc_id", "source", "cluster", "n"])


def _packed(table: pa.Table, capacity: int, per_source: int) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    columns = [table.column(c).to_pylist() for c in ("length", "source", "cluster")]
    shard = table.column("shard")[0].as_py()
    bins = np.array(pack(*columns, capacity, per_source), np.int64) + (shard << 32)
    return pa.table({"sequence_id": bins, **{c: table.column(c) for c in ("doc_id", "start", "length")}})


def pack_documents(
    documents: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, clusters: DataFrame | None = None
) -> DataFrame:
    """(sequence_id, doc_id, start, length): which words of which document fill each sequence.

    A document longer than ``capacity`` words is cut into pieces that long and
    a rest.  No two documents of a cluster share a sequence.  ``clusters``
    (doc_id, cluster) names them, and documents it lacks are in none; without
    it, documents with equal texts form a cluster.  At most ``per_source`` pieces of one source share one.  Rows with
    a null source are free of the second rule.  Texts without words take no
    room and come back with length 0 in a sequence of their shard.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("cluster"),
        F.col("text").cast("string").alias("text"),
    )
    rows = stored(rows.mapInArrow(_measured, "doc_id long, source string, cluster long, n long"), "packing-lengths")
    if clusters is not None:
        named = clusters.groupBy("doc_id").agg(F.min("cluster").alias("cluster"))
        rows = rows.drop("cluster").join(named, "doc_id", "left").select("doc_id", "source", "cluster", "n")
    shards = max(1, -(-rows.count() // SHARD_DOCUMENTS))
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(capacity))).alias("start")
    pieces = rows.select("doc_id", "source", F.when(F.col("n") > 0, F.col("cluster")).alias("cluster"), "n", start)
    pieces = pieces.select(
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).alias("shard"),
        "doc_id", F.when(F.col("n") > 0, F.col("source")).alias("source"), "cluster", "start",
        F.least(F.col("n") - F.col("start"), F.lit(capacity)).alias("length"),
    )
    return pieces.groupBy("shard").applyInArrow(
        lambda x: _packed(x, capacity, per_source), "sequence_id long, doc_id long, start long, length long"
    )
