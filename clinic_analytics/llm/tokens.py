"""Token ids of a corpus in packed binary records.

A record holds the ids of a run of documents one after the other, two or four
bytes each, and two Elias-Fano sequences: where each document ends, and which
document it is.  Such a sequence keeps n increasing numbers below u in about
2 + log2(u / n) bits each; its select structure, one sampled position for
every 256 numbers, finds any of them without decoding the rest.  Records are
rows of a Parquet table in ascending order of doc_id, so Spark's commit
protocol makes the files whole or absent.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import BYTES, LOWERED, span_hashes, text_chunks, word_spans

# Ids gathered in one record, and distinct pieces of text a Python worker remembers the ids of.
RECORD_IDS = 2_000_000
KNOWN_PIECES = 1_000_000
SAMPLE = 256
RECORD = "record long, first_doc long, n_docs long, n_ids long, width int, docs binary, ends binary, ids binary"


@dataclass
class EliasFano:
    """An increasing sequence of non-negative integers."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, bool)
        high[places] = True
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        pack = lambda x: np.packbits(x.astype(bool).ravel(), bitorder="little")
        return cls(n, low_bits, pack(low), pack(high), places[::SAMPLE].astype(np.uint32))

    def to_bytes(self) -> bytes:
        head = struct.pack("<QBQQ", self.n, self.low_bits, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = struct.unpack_from("<QBQQ", data)
        at = struct.calcsize("<QBQQ")
        bits = np.frombuffer(data, np.uint8)[at : at + low + high]
        return cls(n, low_bits, bits[:low], bits[low:], np.frombuffer(data, np.uint32, offset=at + low + high))

    def _low(self, first: int, count: int) -> np.ndarray:
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
        return (bits.reshape(count, self.low_bits).astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, k: int) -> int:
        """The number at place ``k``."""
        place, left = int(self.samples[k // SAMPLE]), k % SAMPLE
        byte, size = place // 8, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + size], bitorder="little")) + 8 * byte
            ones = ones[ones >= place]
            if len(ones) > left:
                return (int(ones[left]) - k << self.low_bits) + int(self._low(k, 1)[0])
            size *= 2

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.n) << self.low_bits) + self._low(0, self.n)


class Encoder:
    """Ids of whole texts; each distinct piece of text is tokenized once and remembered.

    Pieces are words between white space and the punctuation that ends them.
    That is right for tokenizers that never join those; others are refused.
    """

    SLOTS = 1 << 21

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        plain, parts, capitals = self._ids(["some words, and more", "some", "words", ",", "and", "more"]), [], self._ids(["Some WORDS", "some words"])
        for part in plain[1:]:
            parts += part
        if plain[0] != parts:
            raise ValueError("this tokenizer joins words with white space or punctuation")
        self.values = LOWERED if capitals[0] == capitals[1] else BYTES
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.names, self.codes = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32)
        # Piece 0 is the end of a document.
        self.ids, self.starts, self.lengths = np.array([self.end_id], self.dtype), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _find(self, names: np.ndarray) -> np.ndarray:
        """The number of each piece, 0 for unknown ones."""
        slot = (names >> np.uint64(43)).astype(np.int64)
        codes = self.codes[slot]
        other = np.flatnonzero((codes > 0) & (self.names[slot] != names))
        while len(other):
            slot[other] = (slot[other] + 1) % self.SLOTS
            codes[other] = self.codes[slot[other]]
            other = other[(codes[other] > 0) & (self.names[slot[other]] != names[other])]
        return codes

    def _learn(self, names: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = [self.ids], [self.lengths]
        for k in range(0, len(pieces), 2000):
            found = self._ids(pieces[k : k + 2000])
            lengths.append(np.array([len(x) for x in found], np.int64))
            ids.append(np.fromiter((i for x in found for i in x), self.dtype))
        codes = np.arange(len(self.lengths), len(self.lengths) + len(pieces), dtype=np.int32)
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        slot = (names >> np.uint64(43)).astype(np.int64)
        while len(names):
            free = self.codes[slot] == 0
            self.names[slot[free]], self.codes[slot[free]] = names[free], codes[free]
            left = self.names[slot] != names
            names, codes, slot = names[left], codes[left], (slot[left] + 1) % self.SLOTS

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and the number of ids of each."""
        starts, ends, bounds = word_spans(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        if b"<|" not in data.tobytes():  # which may begin a token of its own
            last = np.maximum.accumulate(np.where(_PUNCTUATION[data], -1, np.arange(len(data)))) if len(data) else data
            cut = np.maximum(last[ends - 1] + 1, starts)
            before, two = data[np.maximum(cut - 1, 0)], data[np.maximum(cut - 2, 0)]
            letter = _LETTER[before] | (two == 0xC3) & (before != 0x97) & (before != 0xB7)
            split = np.flatnonzero((cut > starts) & (cut < ends) & letter)
            at = split + 1
            starts, text = np.insert(starts, at, cut[split]), np.insert(text, at, text[split])
            ends = np.insert(ends, split, cut[split])
        names = span_hashes(data, starts, ends, self.values)
        codes = self._find(names)
        if len(new := np.flatnonzero(codes == 0)):
            if len(self.lengths) + len(new) > KNOWN_PIECES:
                self._forget()
                new = np.arange(len(names))
            fresh, first = np.unique(names[new], return_index=True)
            first = new[first]
            self._learn(fresh, [data[a:b].tobytes().decode() for a, b in zip(starts[first], ends[first])])
            codes[new] = self._find(names[new])
        close = np.searchsorted(text, np.arange(len(offsets) - 1), "right")
        codes = np.insert(codes, close, 0)
        lengths = self.lengths[codes]
        upto = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[codes] - (upto - lengths), lengths) + np.arange(upto[-1] if len(upto) else 0)]
        return ids, np.diff(upto[close + np.arange(len(close))], prepend=0)


_code = np.arange(128, dtype=np.uint8).tobytes().decode()
_LETTER = np.array([c.isalnum() for c in _code] + [False] * 128)
_PUNCTUATION = np.array([c.isprintable() and not c.isalnum() and c != " " for c in _code] + [False] * 128)
# Encoders of this Python worker, which serves many tasks.
_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(tokenizer: str, end_id: int) -> Encoder:
    key = (zlib.crc32(tokenizer.encode()), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer, end_id)
    return _encoders[key]


def _record(number: int, docs: list, sizes: list, ids: list) -> pa.RecordBatch:
    docs, sizes, ids = np.concatenate(docs), np.concatenate(sizes), np.concatenate(ids)
    row = (
        number, int(docs[0]), len(docs), len(ids), ids.dtype.itemsize,
        EliasFano.encode(docs - docs[0]).to_bytes(), EliasFano.encode(np.cumsum(sizes)).to_bytes(), ids.tobytes(),
    )
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)


def _records(batches, tokenizer, end_id: int):
    encoder, docs, sizes, ids, waiting = _encoder(tokenizer.value, end_id), [], [], [], 0
    # Partitions hold ascending ranges of documents, so these numbers ascend as well.
    numbers_of_records = count(TaskContext.get().partitionId() << 33)
    for batch in batches:
        numbers = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_chunks(batch.column("text")):
            found, lengths = encoder.encode(data, offsets)
            docs.append(numbers[first : first + len(lengths)])
            sizes.append(lengths)
            ids.append(found)
            waiting += len(found)
            if waiting >= RECORD_IDS:
                yield _record(next(numbers_of_records), docs, sizes, ids)
                docs, sizes, ids, waiting = [], [], [], 0
    if docs:
        yield _record(next(numbers_of_records), docs, sizes, ids)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text of ``documents`` (doc_id, text) to ``path``.

    ``tokenizer`` is the JSON text of a tokenizer of the tokenizers library;
    ``end_id`` closes each document.  A null text counts as an empty one.  Rows
    without a doc_id cannot be addressed and are left out; rows that share one
    keep their own places.  An empty table gives an empty folder of files.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.where("doc_id is not null")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lambda x: _records(x, shared, end_id), RECORD)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], f"<u{row['width']}")
            ends = EliasFano.from_bytes(row["ends"]).decode()
            docs = (EliasFano.from_bytes(row["docs"]).decode() + row["first_doc"]).astype(np.int64)
            starts = np.concatenate(([0], ends[:-1]))
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["record"]] * len(docs), pa.int64()), pa.array(docs), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                ["record", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(records: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a table of records.

    ``start`` counts the ids of all documents before it.  The running total is
    taken over one small row for each record.
    """
    before = Window.orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    base = records.select("record", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    found = records.mapInArrow(_documents, "record long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(base, "record").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
