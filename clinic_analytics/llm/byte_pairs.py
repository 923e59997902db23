"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by a pattern, and each piece starts as single bytes.
Neighbours whose joined bytes have a rank are merged, lowest rank first.  The
places waiting to be merged lie in buckets, one for each rank, and a hierarchy
of bitmaps finds the lowest bucket in use in a few steps.  All new pieces of a
batch share the buckets, so that a rank is merged in all of them at once; a very
long piece has buckets of its own and takes about as long a byte as a short one.
"""

from __future__ import annotations

import base64
import zlib
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from clinic_analytics.llm.columns import BYTES, SPACE, span_hashes, text_chunks

# How texts are cut into pieces before byte pairs are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Chunks of text whose ids a Python worker remembers, bytes from which a piece is merged alone, and bytes of text encoded at once.
KNOWN_CHUNKS = 500_000
LONG_PIECE = 100
BATCH_BYTES = 1 << 22


def parse_ranks(text: str) -> dict[bytes, int]:
    """Ranks from lines of a token in base 64 and its rank."""
    pairs = (line.split() for line in text.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class RankSet:
    """Numbers below a limit, of which the lowest is found by find-first-set from the top bitmap down.

    Bit r of the lowest level stands for r, each bit above for a word of 64 bits
    below that is not empty.
    """

    def __init__(self, limit: int):
        self.levels = [[0] * (-(-limit // 64) or 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * -(-len(self.levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def add(self, rank: int) -> None:
        for level in self.levels:
            used = level[rank >> 6]
            level[rank >> 6] = used | 1 << (rank & 63)
            if used:
                return
            rank >>= 6

    def remove(self, rank: int) -> None:
        for level in self.levels:
            level[rank >> 6] &= ~(1 << (rank & 63))
            if level[rank >> 6]:
                return
            rank >>= 6

    def lowest(self) -> int:
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        return rank


class Merger:
    """Merges the bytes of pieces into tokens by their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([k]) not in ranks for k in range(256)):
            raise ValueError("the ranks must cover every single byte")
        self.ranks, self.used = ranks, RankSet(max(ranks.values()) + 1)
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)], np.int64)
        # The rank of two tokens joined, by the ranks of both.
        joined = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    joined[left << 32 | right] = rank
        self.pairs = np.array(sorted(joined) or [-1], np.int64)
        self.joined = np.array([joined.get(k, -1) for k in self.pairs.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 for those that never join."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], -1)

    def merge_long(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        ranks, used, size = self.ranks, self.used, len(data)
        buckets: dict[int, list[int]] = {}
        # A linked list of tokens by their first byte; ``joint`` is the rank of a token joined with the next.
        after, before, joint = list(range(1, size + 1)), list(range(-1, size - 1)), [None] * size

        def push(place: int) -> None:
            end = after[place]
            rank = joint[place] = ranks.get(data[place : after[end]]) if end < size else None
            if rank is not None:
                if rank not in buckets:
                    buckets[rank] = []
                    used.add(rank)
                heappush(buckets[rank], place)

        for k in range(size - 1):
            push(k)
        while used:
            rank = used.lowest()
            k = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                used.remove(rank)
            if joint[k] != rank:
                continue  # one of the two has been merged since
            gone = after[k]
            joint[gone], after[k] = None, after[gone]
            if after[k] < size:
                before[after[k]] = k
            push(k)
            if k:
                push(before[k])
        ids, k = [], 0
        while k < size:
            ids.append(ranks[data[k : after[k]]])
            k = after[k]
        return ids

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many pieces in a row, none of them empty, and the number of ids of each.

        Of each piece only the first place in a bucket is merged at a time,
        since that may give a lower rank, which then comes first.
        """
        used, buckets = self.used, {}
        sizes = np.array([len(x) for x in pieces], np.int64)
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece, size = np.repeat(np.arange(len(pieces)), sizes), len(token)
        # One place more at the end, in no piece, so that every token has a next one.
        token, piece = np.append(token, 0), np.append(piece, -1)
        after, before, joint = np.arange(1, size + 2), np.arange(-1, size), np.full(size + 1, -1)
        alive = np.ones(size, bool)

        def push(places: np.ndarray) -> None:
            end = after[places]
            ranks = joint[places] = np.where(piece[end] == piece[places], self._rank(token[places], token[end]), -1)
            order = np.argsort(ranks, kind="stable")
            ranks = ranks[order]
            cuts = [*np.flatnonzero(ranks[1:] != ranks[:-1]) + 1, len(ranks)]
            start = 0
            for cut, rank in zip(cuts, ranks[[0, *cuts[:-1]]].tolist()):
                if rank >= 0:
                    if rank not in buckets:
                        buckets[rank] = []
                        used.add(rank)
                    buckets[rank].append(places[order[start:cut]])
                start = cut

        if size:
            push(np.arange(size))
        while used:
            rank = used.lowest()
            waiting = buckets[rank]
            places = waiting[0] if len(waiting) == 1 else np.unique(np.concatenate(waiting))
            places = places[joint[places] == rank]
            own = piece[places]
            first = np.ones(len(places), bool)
            first[1:] = own[1:] != own[:-1]
            if first.all():
                del buckets[rank]
                used.remove(rank)
                if not len(places):
                    continue  # merged with others since
            else:
                buckets[rank] = [places[~first]]
                places = places[first]
            gone = after[places]
            end = after[gone]
            token[places], joint[gone], alive[gone] = rank, -1, False
            after[places], before[end] = end, places
            left = before[places]
            left = left[piece[left] == piece[places]]
            push(np.sort(np.concatenate([places, left])))
        return token[:-1][alive], np.bincount(piece[:-1][alive], minlength=len(pieces))


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts in UTF-8 can be cut without changing their pieces, and the number of cuts before each text (and in all).

    No piece crosses from a character to white space after it, nor keeps the
    last white space before a character together with more in front.  Next to
    characters that may be white space outside ASCII there is no cut.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    before, byte, after = padded[2:-2], padded[3:-1], padded[4:]
    closed = (before < 0x80) | (padded[1:-3] >= 0xC3) & (padded[1:-3] < 0xE0)
    open_to = (after != 0xC2) & (after < 0xE1) | (after > 0xE3)
    cut = SPACE[byte] & np.where(SPACE[before], ~SPACE[after] & open_to, closed)
    # White space at the end of a text is one piece.
    ends = offsets[1:][np.diff(offsets) > 0]
    cut[ends - 1] &= ~SPACE[before[ends - 1]]
    cut[ends[:-1]] = True
    cut[:1] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


def _spread(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with the given starts and lengths, one after the other."""
    upto = np.cumsum(lengths)
    return ids[np.repeat(starts - (upto - lengths), lengths) + np.arange(upto[-1] if len(upto) else 0)]


class Encoder:
    """Encodes texts; each distinct chunk of text between spaces is encoded once and remembered by its hash."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks, self.pattern, self.merger = ranks, regex.compile(pattern), Merger(ranks)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[int, int] = {}
        self.new: list[str] = []
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Find the ids of all new chunks."""
        cut = [self.pattern.findall(x) for x in self.new]
        number: dict[str, int] = {}
        pieces = np.fromiter((number.setdefault(x, len(number)) for own in cut for x in own), np.int64)
        data = [x.encode() for x in number]
        # Pieces that are a token as a whole need no merging.
        ranks = np.fromiter((self.ranks.get(x, -1) for x in data), np.int64, len(data))
        long = [k for k in np.flatnonzero(ranks < 0).tolist() if len(data[k]) >= LONG_PIECE]
        short = [k for k in np.flatnonzero(ranks < 0).tolist() if len(data[k]) < LONG_PIECE]
        apart = [self.merger.merge_long(data[k]) for k in long]
        merged, sizes = self.merger.merge([data[k] for k in short])
        lengths = np.ones(len(data), np.int64)
        lengths[short], lengths[long] = sizes, [len(x) for x in apart]
        order = np.concatenate([np.flatnonzero(ranks >= 0), short, long]).astype(np.int64)
        starts = np.zeros(len(data), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        ids = np.concatenate([ranks[ranks >= 0], merged, *apart]).astype(np.int32)

        upto = np.concatenate([[0], np.cumsum(lengths[pieces])])
        upto = upto[np.cumsum([0] + [len(own) for own in cut])]
        self.starts = np.concatenate([self.starts, upto[:-1] + len(self.ids)])
        self.lengths = np.concatenate([self.lengths, np.diff(upto)])
        self.ids = np.concatenate([self.ids, _spread(ids, starts[pieces], lengths[pieces])])
        self.new = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; nulls are empty."""
        if len(self.numbers) > KNOWN_CHUNKS:
            self._forget()
        found, counts = [], []
        for _, data, offsets in text_chunks(texts):
            starts, bounds = chunks(data, offsets)
            ends = np.append(starts[1:], len(data))
            names, at, which = np.unique(span_hashes(data, starts, ends, BYTES), return_index=True, return_inverse=True)
            own = np.fromiter((self.numbers.get(x, -1) for x in names.tolist()), np.int64, len(names))
            fresh = np.flatnonzero(own < 0)
            own[fresh] = np.arange(len(self.numbers), len(self.numbers) + len(fresh))
            self.numbers.update(zip(names[fresh].tolist(), own[fresh].tolist()))
            raw = data.tobytes()
            self.new += [raw[a:b].decode() for a, b in zip(starts[at[fresh]].tolist(), ends[at[fresh]].tolist())]
            found.append(own[which].astype(np.int32))
            counts.append(np.diff(bounds))
        self._learn()
        numbers = np.concatenate([np.zeros(0, np.int32), *found])
        upto = np.concatenate([[0], np.cumsum(self.lengths[numbers])])
        counts = np.concatenate([np.zeros(0, np.int64), *counts])
        return _spread(self.ids, self.starts[numbers], self.lengths[numbers]), np.diff(upto[np.cumsum([0, *counts])])


# The encoder and the tokens by rank of this Python worker, which serves many tasks.
_known: dict[tuple, object] = {}


def _remembered(kind, text: str, *options):
    key = (kind, zlib.crc32(text.encode()), len(text), *options)
    if key not in _known:
        for other in [k for k in _known if k[0] is kind]:
            del _known[other]
        _known[key] = kind(parse_ranks(text), *options)
    return _known[key]


def _encoded(batches, ranks, pattern: str):
    encoder = _remembered(Encoder, ranks.value, pattern)
    for batch in batches:
        texts = batch.column("text")
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            ids, counts = encoder.encode(texts.slice(a, b - a))
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), ids], ["doc_id", "ids"])


def encode_documents(documents: DataFrame, ranks: str, pattern: str = PIECES) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text).

    ``ranks`` is the content of a file of tokens and ranks.  Special tokens
    have no meaning; their names are ordinary text.  A null or empty text has no
    ids.  Repeated rows and null doc_ids are kept, an empty table gives an
    empty one, and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda x: _encoded(x, shared, pattern), f"doc_id {kind}, ids array<int>")


def _tokens(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def decode_ids(rows: DataFrame, ranks: str) -> DataFrame:
    """``rows`` with ``data``: the bytes that their ``ids`` stand for.

    Null ids give null; an id without a token is an error.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches):
        token = _remembered(_tokens, shared.value).__getitem__
        for batch in batches:
            data = [None if ids.as_py() is None else b"".join(map(token, ids.values.to_numpy())) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return rows.mapInArrow(decoded, StructType([*rows.schema, StructField("data", BinaryType())]))
