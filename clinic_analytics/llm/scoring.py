"""Likelihood of documents under a language model of the corpus itself.

Frequent words are symbols of a gated recurrent network (``gru``) that reads a
document from start to end.  Every other word is one symbol there, told apart
by its frequency among them.  Beside this score stands that of plain word
frequencies; in both, all words never seen in training are one event.

Word counts are exact and cover all training documents.  The few thousand most
frequent words are counted in a fixed table; each occurrence of any other word
goes to the part of its hash, which counts it and sends the documents' sums
back, so no word is too frequent for a task.

The network learns from all training documents as well.  They are dealt into a
few rounds; in each, tasks train copies of the network side by side on their
own documents, and the next round starts from the mean of the copies.
"""

from __future__ import annotations

import copy
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import by_part, counter_rows, summed_counters, text_chunks, unpacked, word_hashes
from clinic_analytics.llm.graph import stored
from clinic_analytics.llm.gru import RecurrentModel

# Rounds of training, and words that a task reads in one at least, if there are as many.
ROUNDS = 4
TASK_WORDS = 2_000_000
# Words in the fixed table at most; each makes up at least this share of all words.
FREQUENT = 8_192
LEAST_SHARE = 1e-5
# Distinct words a task gathers before it passes their counts on.
GATHERED = 1_000_000
# Weights are added up as whole multiples of 1 / UNIT, so that their order does not matter.
UNIT = 1 << 16
CLASSES = 32


class Words:
    """Finds hashes among a few thousand known ones with two table look-ups."""

    BITS = 18

    def __init__(self, hashes: np.ndarray):
        self.first = np.zeros(1 << self.BITS, np.int32)
        self.second = np.zeros(1 << self.BITS, np.int32)
        kept = []
        for h in hashes:
            a, b = self._slots(h)
            table, slot = (self.first, a) if not self.first[a] else (self.second, b)
            if not table[slot]:
                kept.append(h)
                table[slot] = len(kept)
        self.hashes = np.array([0, *kept], np.uint64)

    def _slots(self, h):
        return h >> np.uint64(64 - self.BITS), (h >> np.uint64(20)) & np.uint64((1 << self.BITS) - 1)

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of each hash from 1 on, 0 for an unknown one."""
        a, b = self._slots(h)
        found = self.first[a]
        other = np.flatnonzero(self.hashes[found] != h)
        again = self.second[b[other]]
        found[other] = np.where(self.hashes[again] == h[other], again, 0)
        return found


def _tally(batches, parts: int):
    """How often a task's texts hold each word, packed by the part of its hash."""
    held, waiting = [], 0

    def packed():
        hashes, counts = (np.concatenate([x[k] for x in held]) for k in (0, 1))
        return by_part(hashes % np.uint64(parts), hashes, counts)

    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            held.append(np.unique(word_hashes(data, offsets)[0], return_counts=True))
            waiting += len(held[-1][0])
            if waiting > GATHERED:
                yield packed()
                held, waiting = [], 0
    if held:
        yield packed()


def _most_frequent(batches, most: int):
    """The sum of a part's counts, and its most frequent words with theirs."""
    held = [unpacked(batch.column("entries"), "<u8", "<i8") for batch in batches]
    if held:
        names, word = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
        counts = np.zeros(len(names), np.int64)
        np.add.at(counts, word, np.concatenate([x[1] for x in held]))
        top = np.argsort(-counts, kind="stable")[:most]
        packed = names[top].tobytes() + counts[top].tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([int(counts.sum())]), pa.array([packed], pa.binary())], ["n", "entries"])


def _at_least(batches, least: float):
    for batch in batches:
        names, counts = unpacked(batch.column("entries"), "<u8", "<i8")
        keep = counts >= least
        yield pa.RecordBatch.from_arrays([pa.array([names[keep].tobytes() + counts[keep].tobytes()], pa.binary())], ["entries"])


def frequent_words(texts: DataFrame, parts: int) -> tuple[np.ndarray, int]:
    """Hashes of the most frequent words of all texts, in that order, and the number of all words."""
    most = FREQUENT
    counts = texts.select("text").mapInArrow(lambda x: _tally(x, parts), "part int, entries binary").repartition(parts, "part")
    counts = stored(counts.mapInArrow(lambda x: _most_frequent(x, most), "n long, entries binary"), "frequent-words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.select("entries").mapInArrow(lambda x: _at_least(x, total * LEAST_SHARE), "entries binary").collect()
    names, n = unpacked(pa.array([bytes(x[0]) for x in found], pa.large_binary()), "<u8", "<i8")
    return names[np.lexsort((names, -n))[:most]], total


def _symbols(batches, shared, inside: int):
    """Each text as the network reads it."""
    words: Words = shared.value
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            hashes, bounds = word_hashes(data, offsets)
            found = words.find(hashes)
            found = np.where(found < inside, found, 0).astype("<u2")
            texts = pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([texts], ["symbols"])


def _taught(batches, shared, rate: float):
    """The weights after training on a task's texts, times their length, and that length."""
    texts = sorted(x for batch in batches for x in batch.column("symbols").to_pylist())
    if texts:
        model = copy.deepcopy(shared.value)
        model.train([np.frombuffer(x, "<u2") for x in texts], rate=rate)
        length = sum(len(x) // 2 + 1 for x in texts)
        yield counter_rows(np.append(np.rint(model.flat().astype(np.float64) * (length * UNIT)).astype(np.int64), length))


def taught_model(texts: DataFrame, shared, n_words: int) -> RecurrentModel:
    """The network after training on all ``texts`` (doc_id, text) with ``n_words`` words."""
    model = RecurrentModel(CLASSES)
    tasks = max(1, n_words // (ROUNDS * TASK_WORDS))
    for k in range(ROUNDS):
        own = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k).select("text")
        start, rate = texts.sparkSession.sparkContext.broadcast(model), 0.01 * (1 - k / ROUNDS)
        symbols = own.mapInArrow(lambda x: _symbols(x, shared, model.end), "symbols binary").repartition(tasks)
        weights = symbols.mapInArrow(lambda x, s=start, r=rate: _taught(x, s, r), "slice int, hits binary")
        sums = summed_counters(weights, len(model.flat()) + 1)
        if sums[-1]:
            model = copy.deepcopy(model)
            model.load(sums[:-1] / (float(sums[-1]) * UNIT))
    return model


def _count(batches, shared, parts: int):
    """Occurrences of the words that are not frequent, packed by part; at the end the task's counters."""
    words: Words = shared.value
    size = len(words.hashes)
    frequent, tokens = np.zeros(size, np.int64), np.zeros(2, np.int64)
    none = lambda n, *kinds: [pa.nulls(n, k) for k in kinds]
    for batch in batches:
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
        learns = batch.column("learns").to_numpy(zero_copy_only=False).astype(bool)
        for first, data, offsets in text_chunks(batch.column("text")):
            hashes, bounds = word_hashes(data, offsets)
            n = len(offsets) - 1
            own = np.repeat(np.arange(first, first + n), np.diff(bounds))
            known = words.find(hashes)
            teaches = learns[own]
            frequent += np.bincount(known[teaches], minlength=size)
            tokens += int(teaches.sum()), int(learns[first : first + n].sum())
            rare = known == 0
            for label in (False, True):
                pick = rare & (teaches == label)
                packed = by_part(hashes[pick] % np.uint64(parts), hashes[pick], docs[own[pick]])
                yield pa.RecordBatch.from_arrays(
                    [*packed.columns, pa.array([label] * len(packed), pa.bool_()), *none(len(packed), pa.int32(), pa.binary())],
                    ["part", "entries", "learns", "slice", "hits"],
                )
    rows = counter_rows(np.concatenate((frequent, tokens)))
    yield pa.RecordBatch.from_arrays(
        [*none(len(rows), pa.int32(), pa.binary(), pa.bool_()), *rows.columns], ["part", "entries", "learns", "slice", "hits"]
    )


def _weigh(batches, parts: int):
    """Counts of the words of a part; sums of log10(count + 1) and known words for each document, packed by document."""
    held: dict[bool, list] = {False: [], True: []}
    for batch in batches:
        labels = np.array(batch.column("learns").to_pylist(), bool)
        for label in (False, True):
            held[label].append(unpacked(batch.column("entries").filter(pa.array(labels == label)), "<u8", "<i8"))
    taught = sum(len(x[0]) for x in held[True])
    both = [*held[True], *held[False]]
    if not both:
        return
    hashes, docs = (np.concatenate([x[k] for x in both]) for k in (0, 1))
    names, word = np.unique(hashes, return_inverse=True)
    counts = np.bincount(word[:taught], minlength=len(names))
    ids, own = np.unique(docs, return_inverse=True)
    sums = np.bincount(own, np.log10(counts + 1.0)[word], len(ids))
    known = np.bincount(own, (counts > 0)[word], len(ids)).astype(np.int32)
    packed = by_part(ids % parts, ids, sums, known)
    yield pa.RecordBatch.from_arrays([*packed.columns, pa.nulls(len(packed), pa.int64())], ["part", "entries", "distinct"])
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()), pa.array([int((counts > 0).sum())])], ["part", "entries", "distinct"])


def _merged(batches):
    held = [unpacked(batch.column("entries"), "<i8", "<f8", "<i4") for batch in batches]
    if held:
        docs, sums, known = (np.concatenate([x[k] for x in held]) for k in range(3))
        ids, own = np.unique(docs, return_inverse=True)
        columns = [ids, np.bincount(own, sums, len(ids)), np.bincount(own, known, len(ids)).astype(np.int64)]
        for at in range(0, len(ids), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[at : at + 10_000]) for x in columns], ["id", "rare_log", "rare_known"])


def _read(batches, shared):
    """Network score of each text, and what its frequent words add to both scores."""
    words, model, logs = shared.value
    inside = model.end
    for batch in batches:
        n, texts = len(batch), []
        lengths, known, others = (np.zeros(n, np.int64) for _ in range(3))
        plain, outside = np.zeros(n), np.zeros(n)
        for first, data, offsets in text_chunks(batch.column("text")):
            hashes, bounds = word_hashes(data, offsets)
            found, count = words.find(hashes), len(offsets) - 1
            own, rows = np.repeat(np.arange(count), np.diff(bounds)), slice(first, first + count)
            symbols = np.where(found < inside, found, 0).astype(np.uint16)
            weights = logs[found]
            lengths[rows], others[rows] = np.diff(bounds), np.bincount(own, symbols == 0, count)
            known[rows] = np.bincount(own, weights > 0, count)
            plain[rows] = np.bincount(own, weights, count)
            outside[rows] = np.bincount(own, weights * (symbols == 0), count)
            texts += np.split(symbols, bounds[1:-1])
        scores = model.score(texts) / math.log(10)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], *map(pa.array, (lengths + 1, known, others, plain, scores + outside))],
            ["doc_id", "learns", "n_tokens", "known", "others", "plain", "score"],
        )


def score_documents(documents: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, learns, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``learns`` marks the documents the model may learn from.  Tokens are the
    lower-cased words and one end for each document.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) with c the token's count, N all tokens and V
    the distinct ones in those documents; ``score`` is the log10 probability by
    the recurrent model.  A null text has only its end.  A doc_id names one
    text: repeated rows of it are scored alike, but their words count again.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col("text").cast("string").alias("text")
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    teaching = rows.where("learns").select("doc_id", "text")
    hashes, n_words = frequent_words(teaching, parts)
    words = Words(hashes)
    shared = spark.sparkContext.broadcast(words)

    counted = stored(
        rows.mapInArrow(lambda x: _count(x, shared, parts), "part int, entries binary, learns boolean, slice int, hits binary"), "word-counts"
    )
    totals = summed_counters(counted.where("slice is not null"), len(words.hashes) + 2)
    frequent, (tokens, ends) = totals[:-2].copy(), totals[-2:]
    frequent[0] = 0
    weighed = counted.where("part is not null").select("part", "entries", "learns").repartition(parts, "part")
    weighed = stored(weighed.mapInArrow(lambda x: _weigh(x, parts), "part int, entries binary, distinct long"), "word-weights")
    rare = weighed.where("part is not null").select("part", "entries").repartition(parts, "part")
    rare = rare.mapInArrow(_merged, "id long, rare_log double, rare_known long")
    distinct = (weighed.agg(F.sum("distinct")).first()[0] or 0) + int((frequent > 0).sum()) + int(ends > 0)
    all_tokens = int(tokens + ends)

    model = taught_model(teaching, shared, n_words)
    inside = model.end
    tables = spark.sparkContext.broadcast((words, model, np.log10(frequent + 1.0)))
    kind = "doc_id long, learns boolean, n_tokens long, known long, others long, plain double, score double"
    read = rows.mapInArrow(lambda x: _read(x, tables), kind)
    end_log, norm = math.log10(int(ends) + 1), math.log10(all_tokens + distinct + 1)
    symbol = frequent[:inside]
    other_norm = math.log10(int(tokens - symbol.sum()) + distinct - int((symbol > 0).sum()) + 1)
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return read.join(rare, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "learns", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + rare_log + end_log - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + rare_log - F.col("others") * other_norm).alias("score"),
    )
