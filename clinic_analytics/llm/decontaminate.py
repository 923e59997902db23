"""Benchmark passages in documents, found by the q-gram lemma.

A passage of m characters that occurs with at most k edits shares at least
m + 1 - q * (k + 1) of its q-grams with the text, all near one diagonal.
Shared q-grams are counted in overlapping bands of diagonals; the regions that
reach the bound are verified by an alignment within the band.

A passage may start anywhere in an item: the shared q-grams of a band are
counted in every stretch as long as a passage.  Benchmark texts are read in
blocks of a fixed size; each block is one pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
PASSAGE = 120
# Shorter items are matched without edits, and those with fewer than Q characters only as whole words.
SHORTEST = 40
EDITS = 0.05
# Characters of benchmark text searched for in one pass, and of documents compared at once.
BLOCK_CHARS = 4_000_000
CHUNK_CHARS = 1 << 20
BAND = 16
TABLE_BITS = 22
# Longest run of one character that is compared, and q-gram hits counted at once.
RUN = 400
HITS = 2_000_000
_GAP = 0x110000


def normal(text: str) -> np.ndarray:
    """Code points in lower case, with every control character read as a space."""
    lowered = text.lower()
    codes = np.frombuffer((lowered if len(lowered) == len(text) else text).encode("utf-32-le", "replace"), np.uint32)
    return np.maximum(codes, 32)


def shortened(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """``codes`` with runs of one character cut to ``RUN``, and where the rest was; None if nothing is cut.

    A passage reaches over less than half of such a run, so it occurs in the
    shorter text with as many edits as in the whole one.
    """
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    lengths = np.diff(np.append(starts, len(codes)))
    if not len(codes) or lengths.max() <= RUN:
        return codes, None
    kept = np.flatnonzero(np.arange(len(codes)) - np.repeat(starts, lengths) < RUN)
    return codes[kept], kept


def as_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "replace")


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` characters from each place on."""
    if len(codes) < Q:
        return np.zeros(0, np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    one ^= one >> np.uint32(15)
    two = one[:-1] * np.uint32(0x85EBCA6B) + one[1:]
    four = two[:-2] * np.uint32(0xC2B2AE35) + two[2:]
    found = (four[:-8] * np.uint32(0x27D4EB2F) + four[4:-4]) * np.uint32(0x165667B1) + four[8:]
    return found ^ (found >> np.uint32(16))


@dataclass
class Passages:
    """Benchmark items, where each of their q-grams occurs, and the passages looked for in each."""

    items: np.ndarray
    codes: list[np.ndarray]
    grams: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    table: np.ndarray
    edits: np.ndarray
    bound: np.ndarray
    length: np.ndarray
    whole: np.ndarray
    longest: int
    words: list[tuple[int, str]]

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        items, codes, words = [], [], []
        for item, text in rows:
            own = normal(text)
            if len(own) >= Q:
                items.append(item)
                codes.append(own)
            elif as_text(own).strip():
                words.append((item, as_text(own).strip()))
        found = [gram_hashes(x) for x in codes]
        lengths = np.array([min(len(x), PASSAGE) for x in codes], np.int64)
        grams = np.concatenate([np.zeros(0, np.uint32), *found])
        order = np.argsort(grams, kind="stable")
        table = np.zeros(1 << TABLE_BITS, bool)
        table[grams >> np.uint32(32 - TABLE_BITS)] = True
        passage = np.repeat(np.arange(len(codes)), [len(x) for x in found])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in found]])
        edits = np.where(lengths < SHORTEST, 0, np.minimum((lengths * EDITS).astype(np.int64), (lengths + 1) // Q - 2))
        bound, longest = lengths + 1 - Q * (edits + 1), max(map(len, codes), default=0)
        whole = np.array([len(x) for x in codes], np.int64)
        return cls(np.array(items, np.int64), codes, grams[order], passage[order], place[order], table, edits, bound, lengths, whole, longest, words)

    def regions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(item, first diagonal, first start, last start) of the passages that share enough q-grams in a band.

        The text is read in pieces of about ``HITS`` hits that overlap by more than a passage.
        """
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.table[grams >> np.uint32(32 - TABLE_BITS)])
        first, last = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], "right")
        hits, a, b = np.cumsum(last - first), 0, 0
        while b < len(at):
            before = hits[a - 1] if a else 0
            least = max(b + 1, int(np.searchsorted(at, at[a] + 2 * (PASSAGE + BAND))))
            b = max(least, int(np.searchsorted(hits, before + HITS, "right")))
            yield self._within(at[a:b], first[a:b], last[a:b])
            a = int(np.searchsorted(at, at[b - 1] + 1 - PASSAGE - BAND))

    def _within(self, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        n = last - first
        hit = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        passage, diagonal = self.passage[hit], np.repeat(at, n) - self.place[hit] + self.longest + BAND
        half = diagonal // (BAND // 2)
        keys = np.concatenate([(passage << 32) + half, (passage << 32) + half - 1])
        places = np.tile(self.place[hit], 2)
        found, counts = np.unique(keys, return_counts=True)
        enough = np.isin(keys, found[counts >= self.bound[found >> 32]])
        keys, places = keys[enough], places[enough]
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        # The hits from one to the last of the ``bound`` that follow it must fit into a passage.
        last = np.arange(len(keys)) + self.bound[keys >> 32] - 1
        one = np.flatnonzero(last < len(keys))
        one = one[keys[last[one]] == keys[one]]
        item = keys[one] >> 32
        length = self.length[item]
        low = np.maximum(places[last[one]] + Q - length, 0)
        high = np.minimum(places[one], self.whole[item] - length)
        keep = low <= high
        key, low, high = keys[one][keep], low[keep], high[keep]
        # Starts of one band that follow or overlap each other are one stretch.
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (low[1:] > high[:-1] + 1))[: len(key)])
        high = high[np.append(new[1:], len(key))[: len(new)] - 1]
        return key[new] >> 32, (key[new] & 0xFFFFFFFF) * (BAND // 2) - self.longest - BAND, low[new], high


def alignment(passage: np.ndarray, text: np.ndarray, first: int, edits: int) -> int:
    """Fewest edits that turn ``passage`` into a part of ``text`` that starts in the band from ``first`` on.

    The path may leave the band by ``edits`` diagonals.
    """
    low, width = first - edits, BAND + 2 * edits
    padded = np.full(len(passage) + width, _GAP, np.uint32)
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low : b - low] = text[a:b]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for k, code in enumerate(passage):
        kept = row + (padded[k : k + width] != code)
        kept[:-1] = np.minimum(kept[:-1], row[1:] + 1)
        row = np.minimum.accumulate(kept - steps) + steps
        if row.min() > edits:
            break
    return int(row.min())


def _search(batches, shared):
    passages: Passages = shared.value

    def found(docs: list, parts: list, kept: list):
        codes = np.concatenate(parts)
        starts = np.cumsum([0, *map(len, parts)])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        band, at = None, 0
        for item, first, low, high in chain.from_iterable(zip(*(x.tolist() for x in piece)) for piece in passages.regions(codes)):
            if band != (item, first):
                band, at = (item, first), 0
            edits, length = int(passages.edits[item]), int(passages.length[item])
            at = max(at, low)
            while at <= high:
                place = first + at
                k = int(np.searchsorted(starts, min(max(place + BAND // 2 + length // 2, 0), len(codes) - 1), "right")) - 1
                key = (k, int(passages.items[item]))
                least = best[key][0] if key in best else edits + 1
                if not least:  # on to the next document
                    at = max(at + 1, int(starts[k + 1]) - first - BAND // 2 - length // 2)
                    continue
                distance = alignment(passages.codes[item][at : at + length], parts[k], int(place - starts[k]), edits)
                if distance < least:
                    best[key] = distance, max(0, int(place - starts[k]))
                    least = distance
                # A passage that starts one character later has at most one edit less.
                at += max(1, distance - least + 1)
        for k, part in enumerate(parts) if passages.words else ():
            text = as_text(part[: len(part) - len(gap)])
            for item, word in passages.words:
                if word in text and (match := re.search(rf"(?<!\w){re.escape(word)}(?!\w)", text)):
                    best[k, item] = min(best.get((k, item), (0, 1 << 60)), (0, match.start()))
        place = lambda k, x: x if kept[k] is None else int(kept[k][min(x, len(kept[k]) - 1)])
        rows = [(docs[k], item, edits, place(k, near)) for (k, item), (edits, near) in best.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ((), (), (), ()))], ["doc_id", "item_id", "edits", "near"]
        )

    gap = np.full(PASSAGE + 2 * BAND, _GAP, np.uint32)
    docs, parts, kept, waiting = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            codes, places = shortened(normal(text.as_py() or ""))
            codes = np.concatenate((codes, gap))
            docs.append(doc)
            parts.append(codes)
            kept.append(places)
            waiting += len(codes)
            if waiting > CHUNK_CHARS:
                yield found(docs, parts, kept)
                docs, parts, kept, waiting = [], [], [], 0
    if docs:
        yield found(docs, parts, kept)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, near): benchmark items of which a document holds a passage.

    A passage is any 120 characters of an item, or the whole of a shorter one, with
    at most one edit in twenty characters; case and line breaks do not matter.
    ``edits`` is that of the best passage and ``near`` roughly where it starts.
    Items under 40 characters must occur unchanged, and those under 12 as whole
    words.  Null texts hold nothing, repeated rows are reported as often as they occur, and
    a benchmark without usable items gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = []
    for k in range(max(1, blocks)):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == k).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Passages.of([tuple(x) for x in block]))
        found.append(rows.mapInArrow(lambda x, s=shared: _search(x, s), "doc_id long, item_id long, edits long, near long"))
    return reduce(DataFrame.union, found)
