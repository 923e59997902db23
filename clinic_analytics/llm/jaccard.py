"""Exact Jaccard join of documents on their word n-grams.

The join finds every pair of documents whose sets of five-word shingles have a
Jaccard similarity of at least 0.8, and returns the groups those links form.
It works on index lists and saves work by what sets have in common:

* Documents with equal sets are one set from the start.
* Shingles have one global order by the number of sets that hold them, rare
  ones first.  The sets are counted exactly, where each shingle is dealt to,
  and a shingle of one set alone never leaves that place.
* Two linked sets share one of the first fifth of their shingles, so only those
  are put in index lists.  A list is sorted by set size and cut into blocks
  wherever no earlier entry's position leaves it enough shingles to be linked
  with a later entry; blocks of a single set are skipped.
* Sets that meet in a block form a family.  Inside a family a set's overlaps
  with all others are derived from those already computed for a highly similar
  set: only the lists of the shingles in which the two differ are read.

Shingles that a large part of the corpus holds, by a table of counters, come
last in the order without an exact count, so that no task holds all their sets.

A family of very many sets is dealt out as pairs of blocks with a bounded
number of shingles, so that no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import (
    by_part,
    counter_rows,
    local_components,
    shingle_sets,
    summed_counters,
    text_chunks,
    unpacked,
)
from clinic_analytics.llm.graph import components, only_likely, stored

WIDTH = 5
# Counters that find the most common shingles: a table of fixed size, whatever the corpus.
COUNTER_BITS = 20
# Sets that may hold a shingle beyond the usual load of a counter until it counts as common.
COMMON = 1 << 20
# Shingles that a task counts, those of one block of a family, and those it gathers before it counts or deals them.
PART_SHINGLES = 8_000_000
BLOCK_SHINGLES = 400_000
GATHERED = 1_000_000
DEALT = 250_000
# Computed overlaps kept at a time for deriving others.
ANSWERS = 8
ENTRY = np.dtype([("shingle", "<u8"), ("name", "<i8"), ("n", "<i4"), ("reach", "<i4")])
# What a packed row holds: shingles with their sets, sizes of sets, shared shingles with their ranks, or index entries.
HELD, SIZES, RANKED, LISTED = range(4)
PACKED = "kind int, part int, entries binary"


def set_name(shingles: np.ndarray) -> int:
    """A positive 63-bit name of a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little") >> 1


def _sets(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, np.ndarray]]:
    for first, data, offsets in text_chunks(batch.column(column)):
        yield from enumerate(shingle_sets(data, offsets, WIDTH), first)


def _describe(batches):
    """Size and name of each document's set; after the last, how often the task hit each counter."""
    counts, seen, held = np.zeros(1 << COUNTER_BITS, np.int64), set(), []

    def count():
        if held:
            hits = np.concatenate(held) >> np.uint64(64 - COUNTER_BITS)
            np.add(counts, np.bincount(hits.astype(np.int64), minlength=len(counts)), out=counts)
            held.clear()

    for batch in batches:
        sizes, names, waiting = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), 0
        for row, shingles in _sets(batch):
            if len(shingles):
                sizes[row], names[row] = len(shingles), set_name(shingles)
                if names[row] not in seen:
                    seen.add(names[row])
                    held.append(shingles)
                    waiting += len(shingles)
                    if waiting > GATHERED:
                        count()
                        waiting = 0
        count()
        rest = [pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(names), *rest], ["doc_id", "n", "name", "slice", "hits"]
        )
    if seen:
        rows = counter_rows(counts)
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, *rows.columns], ["doc_id", "n", "name", "slice", "hits"])


def common_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each counter whose shingles are common, rare ones first; 0 for all others (2 MB)."""
    common = counts > 1.25 * counts.mean() + COMMON
    return np.where(common, np.log2(counts + 1.0) * 1000, 0).astype(np.uint16)


def _tagged(kind: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), kind, np.int32)), *rows.columns], ["kind", "part", "entries"])


def index_entries(lists: np.ndarray, names: np.ndarray, n: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """Entries for those places that come early enough in their sets of ``n`` shingles.

    ``reach`` is the size of the largest set that can still be linked when the
    shingle at this place is the first one both sets hold.
    """
    early = np.flatnonzero(place < n - -(-percent * n // 100) + 1)
    entries = np.zeros(len(early), ENTRY)
    n, left = n[early], n[early] - place[early]
    entries["shingle"], entries["name"], entries["n"] = lists[early], names[early], n
    entries["reach"] = np.minimum(n * 100 // percent, left * (100 + percent) // percent - n)
    return entries


def _listed(entries: np.ndarray) -> pa.RecordBatch:
    return _tagged(LISTED, by_part(entries["shingle"] >> np.uint64(32), entries))


def dealt_shingles(names: np.ndarray, sets: list[np.ndarray], ranks: np.ndarray, parts: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The shingles of some sets, packed by the part that counts them, and the sizes of the sets.

    An index list is named by its part and 32 bits of the shingle.  Should two
    shingles of a set share a list, the set is in it once, at the earlier place.
    """
    n = np.array([len(x) for x in sets])
    own, shingles = np.repeat(np.arange(len(sets)), n), np.concatenate(sets)
    part = (shingles & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
    lists = (part << np.uint64(32)) | (shingles >> np.uint64(32))
    rank = ranks[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    rare, common = np.flatnonzero(rank == 0), np.flatnonzero(rank)
    rare = rare[np.argsort(part[rare].astype(np.uint16 if parts <= 1 << 16 else np.uint32), kind="stable")]
    if len(rare):
        again = (lists[rare[1:]] == lists[rare[:-1]]) & (own[rare[1:]] == own[rare[:-1]])
        rare = rare[np.append(True, ~again)]
    counted = np.bincount(own[rare], minlength=len(sets))
    yield _tagged(HELD, by_part(part[rare], lists[rare].astype("<u4"), names[own[rare]]))
    yield _tagged(SIZES, by_part(names % parts, names, n.astype("<i4"), counted.astype("<i4")))
    if len(common):
        common = common[np.lexsort((lists[common], rank[common], own[common]))]
        many = np.bincount(own[common], minlength=len(sets))
        place = counted[own[common]] + np.arange(len(common)) - (np.cumsum(many) - many)[own[common]]
        yield _listed(index_entries(lists[common], names[own[common]], n[own[common]], place, percent))


def _deal(batches, ranks, parts: int, percent: int):
    seen, names, sets, waiting = set(), [], [], 0
    for batch in batches:
        for _, shingles in _sets(batch):
            if len(shingles) and (name := set_name(shingles)) not in seen:
                seen.add(name)
                names.append(name)
                sets.append(shingles)
                waiting += len(shingles)
                if waiting > DEALT:
                    yield from dealt_shingles(np.array(names), sets, ranks.value, parts, percent)
                    names, sets, waiting = [], [], 0
    if sets:
        yield from dealt_shingles(np.array(names), sets, ranks.value, parts, percent)


def _of_kind(batch: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    return batch.filter(pc.equal(batch.column("kind"), kind))


def shared_shingles(lists: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(list, set, number of sets) of the shingles that several different sets hold."""
    order = np.argsort(lists)
    same = np.diff(lists[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    order = order[np.lexsort((names[order], lists[order]))]
    lists, names = lists[order], names[order]
    once = np.append(True, (np.diff(lists) != 0) | (np.diff(names) != 0))[: len(lists)]
    lists, names = lists[once], names[once]
    _, row, count = np.unique(lists, return_inverse=True, return_counts=True)
    count = count[row]
    return lists[count > 1], names[count > 1], count[count > 1]


def _count(batches, parts: int):
    """Shared shingles with a rank by their number of sets, packed by the part that holds the set."""
    lists, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        held = _of_kind(batch, HELD)
        for part, blob in zip(held.column("part").to_pylist(), held.column("entries")):
            low, own = unpacked([blob], "<u4", "<i8")
            lists.append(low.astype(np.uint64) | np.uint64(part << 32))
            names.append(own)
        yield batch.filter(pc.not_equal(batch.column("kind"), HELD))
    lists, names = np.concatenate(lists), np.concatenate(names)
    lists, names, count = shared_shingles(lists, names)
    rank = (np.log2(count) * 1000).astype("<u2")
    yield _tagged(RANKED, by_part(names % parts, lists.astype("<u4"), (lists >> np.uint64(32)).astype("<u4"), rank, names))


def _index(batches, percent: int):
    """Index entries of the sets dealt to a task: their rarest shingles, as far as other sets hold them."""
    sizes, ranked = [], []
    for batch in batches:
        sizes += _of_kind(batch, SIZES).column("entries")
        ranked += _of_kind(batch, RANKED).column("entries")
        yield _of_kind(batch, LISTED)
    names, n, counted = unpacked(sizes, "<i8", "<i4", "<i4")
    names, first = np.unique(names, return_index=True)
    n, counted = n[first].astype(np.int64), counted[first].astype(np.int64)
    low, part, rank, own = unpacked(ranked, "<u4", "<u4", "<u2", "<i8")
    lists = (part.astype(np.uint64) << np.uint64(32)) | low
    order = np.lexsort((lists, rank, own))
    row = np.searchsorted(names, own[order])
    shared = np.bincount(row, minlength=len(names))
    # Shingles that no other set holds come first.
    place = (counted - shared - (np.cumsum(shared) - shared))[row] + np.arange(len(row))
    yield _listed(index_entries(lists[order], own[order], n[row], place, percent))


def meeting(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours in the blocks of the index lists; the pairs join all sets that may be linked."""
    entries = entries[np.argsort(entries["n"], kind="stable")]
    entries = entries[np.argsort(entries["shingle"], kind="stable")]
    same = entries["shingle"][1:] == entries["shingle"][:-1]
    number = np.concatenate(([0], np.cumsum(~same)))
    reach = np.maximum.accumulate((number << 32) + np.maximum(entries["reach"], 0)) - (number << 32)
    near = np.flatnonzero(same & (entries["n"][1:] <= reach[:-1]))
    a, b = entries["name"][near], entries["name"][near + 1]
    return a[a != b], b[a != b]


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The components of named nodes as edges from each node to the smallest."""
    names, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    root = local_components(len(names), ends[: len(a)], ends[len(a) :])
    far = np.flatnonzero(root != np.arange(len(names)))
    return pa.RecordBatch.from_arrays([pa.array(names[far]), pa.array(names[root[far]])], ["a", "b"])


def _meet(batches):
    held = [unpacked(batch.column("entries"), ENTRY)[0] for batch in batches]
    if held:
        yield _stars(*meeting(np.concatenate(held)))


def family_links(sets: list[np.ndarray], copies: np.ndarray, blocks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a family the smallest index it is linked with, directly or through others, and its links.

    A link counts for as many documents as the other set has ``copies``.  Of
    sets in two ``blocks`` only the links from one to the other are counted.
    """
    by_size = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in by_size])
    copies, blocks = copies[by_size], blocks[by_size]
    split = (blocks != blocks[0]).any()
    count, bounds = len(sets), np.concatenate(([0], np.cumsum(sizes)))
    _, ids = np.unique(np.concatenate([sets[k] for k in by_size]), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)[np.argsort(ids, kind="stable")]
    lengths = np.bincount(ids)
    starts = np.cumsum(lengths) - lengths
    shared = lengths > 1
    own = [x[shared[x]] for x in np.split(ids, bounds[1:-1])]
    mark = np.zeros(len(lengths), bool)

    def overlaps(shingles: np.ndarray) -> np.ndarray:
        n = lengths[shingles]
        at = np.repeat(starts[shingles] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(owners[at], minlength=count)

    label, links, answers = np.arange(count), np.zeros(count, np.int64), []
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for y in range(count - 1):
        end = last[y]
        if end <= y + 1:
            continue
        mark[own[y]] = True
        like = max(answers, key=lambda x: 2 * x[1][y] - len(x[0]), default=None)
        if like is not None and len(like[0]) < 2 * like[1][y]:
            known, found = like
            gone = known[~mark[known]]
            mark[known] = False
            new = own[y][mark[own[y]]]
            found = found - overlaps(gone) + overlaps(new)
        else:
            found = overlaps(own[y])
        mark[own[y]] = False
        answers = [(own[y], found), *answers[: ANSWERS - 1]]
        common = found[y + 1 : end]
        linked = y + 1 + np.flatnonzero(common * 100 >= percent * (sizes[y] + sizes[y + 1 : end] - common))
        if len(linked):
            joined = np.unique(np.append(label[linked], label[y]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
            linked = linked[blocks[linked] != blocks[y]] if split else linked
            links[y] += copies[linked].sum()
            links[linked] += copies[y]
    smallest = np.full(count, count)
    np.minimum.at(smallest, label, by_size)
    roots, counts = np.empty(count, np.int64), np.empty(count, np.int64)
    roots[by_size], counts[by_size] = smallest[label], links
    return roots, counts


def _verify(batches, percent: int):
    """Links inside each family (or between two of its blocks); its rows follow one another."""

    def links(chosen: dict):
        names, (sets, copies, blocks) = np.array(list(chosen)), zip(*chosen.values())
        root, count = family_links(list(sets), np.array(copies), np.array(blocks), percent)
        if blocks.count(blocks[0]) == len(blocks) and at[1] != at[2]:
            count[:] = 0
        some = np.flatnonzero((root != np.arange(len(names))) | (count > 0))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (names[some], names[root[some]], count[some])], ["a", "b", "links"])

    at, chosen = None, {}
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in ("family", "i", "j"))))
        rows = list(zip(*(batch.column(k).to_pylist() for k in ("name", "copies", "own"))))
        for row, shingles in _sets(batch):
            if keys[row] != at:
                if len(chosen) > 1:
                    yield links(chosen)
                at, chosen = keys[row], {}
            name, copies, own = rows[row]
            if set_name(shingles) == name:  # another text under the same doc_id has a row of its own
                chosen[name] = shingles, copies, own
    if len(chosen) > 1:
        yield links(chosen)


def jaccard_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``documents`` (doc_id, text).

    Two documents are linked when 100 * |A and B| >= ``percent`` * |A or B| for
    their sets of five-word shingles; ``component_id`` is the smallest doc_id
    reachable over links, the document's own included, and ``n_links`` the number
    of other rows linked directly.  A text of fewer than five words is one
    shingle.  A null text or one without words has an empty set, n_shingles 0 and
    no links.  Repeated rows are linked like any equal texts; other columns are
    ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(
        texts.mapInArrow(_describe, "doc_id long, n long, name long, slice int, hits binary"), "jaccard-sets"
    )
    counts = summed_counters(described.where("slice is not null"), 1 << COUNTER_BITS)
    ranks = spark.sparkContext.broadcast(common_ranks(counts))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(counts.sum()) // PART_SHINGLES))
    meetings = (
        texts.select("text")
        .mapInArrow(lambda x: _deal(x, ranks, parts, percent), PACKED)
        .repartition(parts, "part")
        .mapInArrow(lambda x: _count(x, parts), PACKED)
        .repartition(parts, "part")
        .mapInArrow(lambda x: _index(x, percent), PACKED)
        .repartition(parts, "part")
        .mapInArrow(_meet, "a long, b long")
    )
    families = components(meetings, "jaccard-families")

    rows = described.where("slice is null").select("doc_id", "n", "name")
    one_each = rows.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.count("*").alias("copies"))
    one_each = stored(one_each, "jaccard-distinct")
    roots = families.select("root").distinct()
    members = families.union(roots.select("root", "root")).join(one_each.withColumnRenamed("name", "node"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    members = members.join(blocks, "root").select("doc_id", F.col("node").alias("name"), "copies", "root", own.alias("own"), "blocks")
    members = stored(members, "jaccard-members")
    dealt = (
        members.join(only_likely(texts, members, "doc_id"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("root").alias("family"), F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "own", "name", "copies", "text")
    )
    links = (
        dealt.repartition(parts, "family", "i", "j")
        .sortWithinPartitions("family", "i", "j")
        .mapInArrow(lambda x: _verify(x, percent), "a long, b long, links long")
    )
    links = stored(links, "jaccard-links")
    groups = components(links.select("a", "b"), "jaccard-groups").withColumnRenamed("node", "name")

    counted = links.groupBy(F.col("a").alias("name")).agg(F.sum("links").alias("links"))
    named = one_each.join(groups, "name", "left").join(counted, "name", "left")
    named = named.select("name", "doc_id", F.coalesce("root", "name").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "root").select("name", "component_id", "n_links")
    return (
        rows.where("n > 0")
        .join(named, "name")
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id", "n_links")
        .union(rows.where("n = 0").select("doc_id", "n", "doc_id", F.lit(0).cast("long")))
    )
