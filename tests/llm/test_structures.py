"""Token ids of byte pairs, runs of repeated words and Merkle proofs against plain versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinic_analytics.llm import byte_pairs, merkle, runs

DOCS = "doc_id long, text string, ids string, lang string"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def test_ids_equal_those_of_tiktoken(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    known = byte_pairs.parse_ranks(ranks)
    want = tiktoken.Encoding("test", pat_str=byte_pairs.PIECES, mergeable_ranks=known, special_tokens={})
    dice = random.Random(5)
    letters = ["ab", "aa-", "the ing", "abcdefgh", "a \n\xa0é", "a  　\n\t1漢'", "é \x85!", "don't 'Re 12½ 😀"]
    texts = ["", " ", "\n\n", " \n x", "a" * 5000, " " * 5000 + "x", "<|endoftext|>", "\x00\x1c\x1f"]
    texts += ["".join(dice.choices(dice.choice(letters), k=dice.randrange(300))) for _ in range(3000)]
    encoder = byte_pairs.Encoder(known)
    for part in (texts, texts[::-1]):
        ids, counts = encoder.encode(pa.array(part))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [want.encode_ordinary(x) for x in part]


def test_lowest_rank_and_place_come_first():
    # A made-up vocabulary in which a longer token comes before the parts it is joined from.
    known = {bytes([k]): k + 10 for k in range(256)} | {b"aa": 5, b"aaa": 2, b"ab": 3, b"aab": 0}
    merger = byte_pairs.Merger(known)

    def plain(data):
        parts = [data[k : k + 1] for k in range(len(data))]
        while True:
            joined = [(known[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in known]
            if not joined:
                return [known[x] for x in parts]
            k = min(joined)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    dice = random.Random(2)
    pieces = [bytes(dice.choices(b"aab", k=dice.randrange(1, 14))) for _ in range(500)]
    ids, counts = merger.merge(pieces)
    want = [plain(x) for x in pieces]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want == [merger.merge_long(x) for x in pieces]
    with pytest.raises(ValueError):
        byte_pairs.Merger({b"a": 0})


def test_texts_come_back_from_their_ids(spark, ranks):
    rows = [(1, "Émile said:  'no'\n", "x", None), (1, "Émile said:  'no'\n", "x", None), (None, None, None, None), (2, "", "y", "en"), (3, "漢" * 9000, "", "")]
    frame = spark.createDataFrame(rows, DOCS)
    found = byte_pairs.decode_ids(byte_pairs.encode_documents(frame, ranks), ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.data).decode()) for r in found) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert byte_pairs.encode_documents(frame.where("false"), ranks).count() == 0


def _plain_runs(values, repeats, least):
    found = []
    for period in range(1, len(values) // repeats + 1):
        start = 0
        while start + period < len(values):
            end = start
            while end + period < len(values) and values[end] == values[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(values[start + k] == values[start + k + q] for k in range(length - q)) for q in range(1, period))
            if end > start and length >= max(least, repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_equal_those_of_a_plain_search():
    dice = random.Random(4)
    for _ in range(1500):
        size, period = dice.randrange(45), dice.randrange(1, 7)
        words = [b"%d" % dice.randrange(dice.choice((1, 2, 4))) for _ in range(size)]
        start = dice.randrange(size + 1)
        words = [w if k < start + period else words[start + (k - start) % period] for k, w in enumerate(words)]
        for repeats, least in ((2, 1), (3, 5), (4, 6)):
            assert sorted(map(tuple, runs.text_runs(words, repeats, least).tolist())) == _plain_runs(words, repeats, least)
        order = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
        longest = [next((j for j in range(i + 1, size) if order[j:].tolist() < order[i:].tolist()), size) - i for i in range(size)]
        assert runs.lyndon_lengths(order).tolist() == longest


def test_runs_of_documents(spark):
    text = "so  we go and go and go and go and\tgo home home home home home home now"
    rows = [(1, text, "x", None), (1, text, "x", None), (None, None, None, None), (2, "", "y", "en"), (3, "la " * 50_000, "", "")]
    frame = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in runs.find_runs(frame).collect()}
    assert found == {(1, "so we go and home now"): [(2, 9, 2), (11, 6, 1)], (None, ""): [], (2, ""): [], (3, "la"): [(0, 50_000, 1)]}
    lines = sorted(map(tuple, runs.run_summary(frame.where("doc_id < 3")).collect()))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    first = (1, 2, 11, 6, 1, 6000, digest("2,9,2\n11,6,1\n"), digest("so we go and home now"))
    assert lines == [first, first, (2, 0, None, None, None, None, digest(""), digest(""))]
    assert runs.find_runs(frame.where("false")).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes):
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, own in enumerate(at):
            run = nodes[own // 8 * 8 :][:8]
            siblings[k] += run[: own % 8] + run[own % 8 + 1 :]
            at[k] = own // 8
        nodes = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0] if nodes else None, siblings


def test_proofs_equal_those_of_plain_trees(spark):
    langs = [None] * 3 + ["en"] * 1100 + ["é"] * 9 + ["de"] * 8 + ["a"]
    rows = [(k, f"text {k}", None if k % 5 else "ü", lang) for k, lang in enumerate(langs)]
    rows += [(5, "text 5", "ü", "en")] * 2
    frame = spark.createDataFrame(rows, DOCS).repartition(7)
    leaves = frame.select("doc_id", F.col("lang").alias("tree"), merkle.row_digest(["doc_id", "text", "ids"]).alias("digest"))
    proofs = merkle.dataset_proofs(leaves, ["doc_id"])
    found = proofs.select("tree", "doc_id", "digest", "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof"), merkle.fold(F.col("digest"), F.col("steps")).alias("top"))

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    names = sorted(set(langs), key=lambda x: (x is not None, (x or "").encode()))
    trees = {n: sorted((r[0], _hash(*map(field, r[:3]))) for r in rows if r[3] == n) for n in names}
    plain = {n: _plain_tree([x for _, x in own]) for n, own in trees.items()}
    root, above = _plain_tree([plain[n][0] for n in names])
    want = [
        (n, doc, leaf, plain[n][0], root, _hash(*own, *upper), root)
        for n, upper in zip(names, above) for (doc, leaf), own in zip(trees[n], plain[n][1])
    ]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    changed = proofs.where(merkle.fold(F.sha2("digest", 256), F.col("steps")) == F.col("root"))
    assert changed.count() == 0


def test_manifests_of_no_row_and_of_one(spark):
    frame = spark.createDataFrame([("x", None)], "digest string, tree string")
    (row,) = merkle.dataset_proofs(frame, []).collect()
    assert (row.tree, row.subroot, row.root, row.steps) == (None, "x", "x", [])
    assert merkle.dataset_proofs(frame.where("false"), []).count() == 0
