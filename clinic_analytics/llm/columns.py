"""Vectorised work on columns of text: words, hashes and packed arrays.

Words are the maximal runs of characters other than space and the control
characters 9-13; A-Z is lower-cased and nothing else is changed.  All of that
is plain on UTF-8 bytes, so a whole batch of documents is cut into words and
hashed with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text handled at once; temporary arrays take about 50 bytes for each.
CHUNK_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_code = np.arange(256)
# A random number for each byte as it is, and with A-Z in lower case.
BYTES = mix((_code + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
LOWERED = BYTES[np.where((_code >= 65) & (_code <= 90), _code + 32, _code)]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1]


def drawn(key: str, share: float) -> Column:
    """Whether a row belongs to a sample of about ``share`` of all rows, however small, by a hash of ``key``."""
    h = F.xxhash64(key)
    place = F.pmod(h, F.lit(1 << 20)) + F.pmod(F.shiftright(h, 20), F.lit(1 << 32)) / float(1 << 32)
    return place < F.lit(share * (1 << 20))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and in all)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWERED) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, and the number of words before each text (and in all)."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives one hash of all of them, one without words
    an empty array.
    """
    words, bounds = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    powers = _power_tables(width)[0]
    for k in range(width):
        rolled += words[k : k + len(rolled)] * powers[k]
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            found = np.sort(rolled[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix(np.array([(words[a:b] * powers[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield rolled[:0]


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over the edges (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while True:
            further = label[label]
            if np.array_equal(further, label):
                break
            label = further
        open_edges = label[a] != label[b]
        a, b = a[open_edges], b[open_edges]
    return label


def by_part(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows (part, entries) with the entries of each part packed: one column after the other."""
    order = np.argsort(part, kind="stable")
    part = part[order].astype(np.int32)
    cuts = np.flatnonzero(np.concatenate(([len(part) > 0], part[1:] != part[:-1])))
    split = [np.split(column[order], cuts[1:]) for column in columns]
    blobs = [b"".join(x.tobytes() for x in own) for own in zip(*split)] if len(cuts) else []
    return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(blobs, pa.binary())], ["part", "entries"])


def unpacked(blobs: pa.Array, *kinds) -> list[np.ndarray]:
    """The columns of all blobs made by ``by_part``."""
    kinds = [np.dtype(k) for k in kinds]
    size, found = sum(k.itemsize for k in kinds), [[np.zeros(0, k)] for k in kinds]
    for blob in blobs:
        data, at = blob.as_buffer(), 0
        for k, column in zip(kinds, found):
            column.append(np.frombuffer(data, k, len(data) // size, at))
            at += len(data) // size * k.itemsize
    return [np.concatenate(x) for x in found]


def counter_rows(counts: np.ndarray, size: int = 16384) -> pa.RecordBatch:
    """A task's counters as rows (slice, hits) of a fixed size."""
    parts = [x.astype("<i8").tobytes() for x in np.split(counts, range(size, len(counts), size))]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["slice", "hits"])


def _add_counters(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, hits in zip(batch.column("slice").to_pylist(), batch.column("hits")):
            found = np.frombuffer(hits.as_buffer(), "<i8")
            sums[k] = sums[k] + found if k in sums else found
    rows = [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(rows, ["slice", "hits"])


def summed_counters(rows: DataFrame, length: int) -> np.ndarray:
    """The counters of all tasks added up, slice by slice as they stream in; ``length`` is fixed and small."""
    slices = -(-length // 16384)
    parts = rows.select("slice", "hits").repartition(slices, "slice").mapInArrow(_add_counters, "slice int, hits binary")
    found = {k: np.frombuffer(hits, "<i8") for k, hits in parts.collect()}
    return np.concatenate([found[k] for k in range(slices)]) if found else np.zeros(length, np.int64)
