"""Passages that repeat the same words again and again.

A run is a stretch of words that repeats with a period and cannot be made longer
on either side.  The root of a run is a Lyndon word, smaller than all that
follows in it, in one of two opposite orders of the words.  So the longest Lyndon
word at every place, which the first phase of Baier's suffix sorting gives by
grouping, names all periods worth trying; how far each reaches is the longest
common extension of a place and the same place one period later.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import mix

# A run repeats its period at least so many times, and has at least so many words.
REPEATS = 4
WORDS = 6
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of ``values`` (0, 1, ... without gaps).

    Places are grouped by the word they are known to start with, at first one
    value.  Groups are taken from the highest to the lowest.  Each place of a
    group belongs to the nearest place before it that is in a lower group; that
    place's word grows by the group's word as many times as places point to it.
    """
    values = values.tolist()
    groups = max(values, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, value in enumerate(values, 1):
        members[value].append(place)
    size, group, found = [1] * groups, [-1, *values], [0] * (len(values) + 1)
    lower, higher = list(range(-1, groups - 1)), list(range(1, groups + 1))
    # ``open_at[k]`` leads to the nearest place up to k that is in a lower group; 0 stands for none.
    open_at = list(range(len(values) + 1))
    current = groups - 1
    while current >= 0:
        own = [k for k in members[current] if group[k] == current]
        members[current], length = [], size[current]
        for k in own:
            found[k], open_at[k] = length, k - 1
        hits: dict[int, int] = {}
        for k in own:
            while open_at[k] != k:
                open_at[k] = open_at[open_at[k]]
                k = open_at[k]
            if k:
                hits[k] = hits.get(k, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for k, times in hits.items():
            moves.setdefault((times, group[k]), []).append(k)
        for times, old in sorted(moves, reverse=True):
            new, top = len(size), higher[old]
            size.append(size[old] + times * length)
            members.append(moves[times, old])
            lower.append(old)
            higher.append(top)
            higher[old] = lower[top] = new
            for k in members[new]:
                group[k] = new
        current = lower[current]
    return np.array(found[1:], np.int64)


def _block_names(values: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the block of so many values at each place; equal blocks have equal numbers."""
    names = [values.astype(np.int64)]
    while (half := 1 << len(names) - 1) * 2 <= len(values):
        last = names[-1]
        pairs = last[:-half] * len(values) + last[half:]
        names.append(np.unique(pairs, return_inverse=True)[1])
    return names


def _extension(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many values are the same from ``a`` and from ``b`` > ``a`` on, or up to them when going ``back``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(names) - 1, -1, -1):
        at, other = (a - length - (1 << k) + 1, b - length - (1 << k) + 1) if back else (a + length, b + length)
        inside = np.flatnonzero((at >= 0) & (other < len(names[k])))
        same = names[k][at[inside]] == names[k][other[inside]]
        length[inside[same]] += 1 << k
    return length


def runs_of(values: np.ndarray, repeats: int = REPEATS, least: int = 1) -> np.ndarray:
    """Rows (start, length, period) of the runs in ``values``, sorted.

    ``repeats`` is at least 2.  Takes about 200 bytes a value.
    """
    values = np.unique(values, return_inverse=True)[1]
    roots = [lyndon_lengths(x) for x in (values, values.max(initial=0) - values)]
    place = np.tile(np.arange(len(values)), 2)
    period = np.concatenate(roots)
    inside = place + period < len(values)
    place, period = place[inside], period[inside]
    names = _block_names(values)
    start = place - _extension(names, place - 1, place + period - 1, back=True)
    length = place + period + _extension(names, place, place + period) - start
    found = np.stack([start, length, period], 1)[length >= np.maximum(least, repeats * period)]
    return np.unique(found, axis=0)


def _repetitive(values: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Stretches in which every value lies in some ``width`` neighbours that occur twice or more."""
    if len(values) <= width:
        return []
    mixed, rolled = mix(values), np.zeros(len(values) - width + 1, np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + mixed[k : k + len(rolled)]
    order = np.sort(rolled)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return []
    at = np.flatnonzero(np.isin(rolled, twice))
    cuts = np.flatnonzero(np.diff(at) > width)
    return [(int(at[a]), int(at[b]) + width) for a, b in zip([0, *(cuts + 1)], [*cuts, len(at) - 1])]


def text_runs(words: list[bytes], repeats: int = REPEATS, least: int = WORDS) -> np.ndarray:
    """Rows (start, length, period) of the runs in a text.

    Any ``width`` neighbours in a long enough run come again one period on, so
    only stretches of such neighbours are searched, each as a whole.
    """
    first: dict[bytes, int] = {}
    values = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
    width = max(1, min(max(least, repeats * q) - 2 * q + 1 for q in range(1, least + 1)))
    found = [runs_of(values[a:b], repeats, least) + [a, 0, 0] for a, b in _repetitive(values, width)]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by a space, of each run only its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, repeated in zip(words, np.cumsum(edges)) if not repeated]
    return b" ".join(words)


def find_runs(documents: DataFrame, repeats: int = REPEATS, least: int = WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents`` (doc_id, text).

    Words are what stands between spaces and the control characters 9-13.  A run
    has at least ``least`` words and ``repeats`` (2 or more) times its period;
    ``runs`` holds start, length and period in words, sorted by start and
    period.  ``collapsed`` is the text with only the first period of each run.
    A null or empty text has no runs and an empty text.  Repeated rows and null
    doc_ids are kept, an empty table gives an empty one, and other columns are
    ignored.
    """
    if repeats < 2:
        raise ValueError("a run repeats at least twice")

    def found(batches):
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                own = text_runs(words, repeats, least)
                own = own[np.lexsort((own[:, 2], own[:, 0]))]
                runs.append([dict(zip(("start", "length", "period"), x)) for x in own.tolist()])
                texts.append(collapsed(words, own))
            columns = [batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(found, f"doc_id {kind}, runs {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equals; null without runs."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_summary(documents: DataFrame) -> DataFrame:
    """One line on the runs of every document, to compare corpora by.

    doc_id; n_runs; start, length, period and exponent_milli (thousandths of
    length / period) of the strongest run, null without runs; runs_sha256 over a
    line ``start,length,period`` for each run; collapsed_sha256 of the text with
    only the first period of each run.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    rows = find_runs(documents).select("*", strongest(F.col("runs")).alias("best"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
