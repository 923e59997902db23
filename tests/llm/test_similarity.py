"""Links and groups against brute force over small tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from clinic_analytics.llm import decontaminate, jaccard, vectors
from clinic_analytics.llm.graph import components


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact copies, edited copies, short ones and nulls, made up for the test."""
    dice = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    rows = [" ".join(dice.choices(words, k=dice.choice((3, 5, 30, 60)))) for _ in range(60)]
    for _ in range(120):
        copy = dice.choice(rows).split(" ")
        for _ in range(dice.randrange(4)):
            copy[dice.randrange(len(copy))] = dice.choice(words)
        rows.append(dice.choice((" ", "\n", "\x0b")).join(copy).upper())
    rows += [None, "", " \t", "w1", "W1", "a\x1cb c", "a\x1cb\tc", "word " * 3000]
    return list(enumerate(rows, 7))


def test_jaccard_groups_match_brute_force(spark, texts):
    got = {r[0]: r[1:] for r in jaccard.jaccard_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    sets = {d: shingles(x) for d, x in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want, count = groups(sets, links), Counter(d for link in links for d in link)
    assert len(links) > 50
    assert got == {d: (len(s), want[d], count[d]) for d, s in sets.items()}


def test_large_families_are_dealt_in_blocks(spark, texts, monkeypatch):
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(jaccard.jaccard_groups(rows).collect())
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 100)
    assert sorted(jaccard.jaccard_groups(rows).collect()) == whole


def test_common_shingles_come_last_without_a_count(spark, texts, monkeypatch):
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(jaccard.jaccard_groups(rows).collect())
    monkeypatch.setattr(jaccard, "COMMON", 3)
    assert (jaccard.common_ranks(np.array([0, 0, 9, 3, 0, 0, 0, 0])) > 0).tolist() == [k == 2 for k in range(8)]
    assert sorted(jaccard.jaccard_groups(rows).collect()) == whole


def test_texts_with_some_words_in_common_do_not_meet():
    # Every text shares a fifth of its shingles with each of two others, which chains all of them.
    dice = np.random.default_rng(8)
    passages = dice.integers(0, 1 << 63, (3000, 20)).astype(np.uint64)
    sets = [np.unique(np.concatenate((passages[k], passages[k - 1], dice.integers(0, 1 << 63, 60).astype(np.uint64)))) for k in range(3000)]
    names, none = np.arange(3000), np.zeros(1 << jaccard.COUNTER_BITS, np.uint16)
    rows = list(jaccard.dealt_shingles(names, sets, none, 8, 80))
    rows = list(jaccard._index(jaccard._count(rows, 8), 80))
    assert sum(len(jaccard.unpacked(x.column("entries"), jaccard.ENTRY)[0]) for x in rows) == 0


def test_jaccard_of_an_empty_table(spark):
    assert jaccard.jaccard_groups(spark.createDataFrame([], "doc_id long, text string, n long")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{k: 100 for k in range(101, 161)}, **{k: 1 for k in range(2, 40)}}


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 150)
    monkeypatch.setattr(vectors, "QUERIES", 200)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 16))
    x[200:] = x[rng.integers(0, 60, 200)] * rng.uniform(0.1, 9, (200, 1)) + rng.normal(size=(200, 16)) * 0.15
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(500, None), (501, []), (502, [0.0] * 16), (503, [None, 1.0]), (504, [float("nan")] * 16), (505, [float("inf")] * 16), (506, [1.0, 0.0]), (507, [2.0, 0.0])]
    got = {r[0]: tuple(r[1:]) for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    links = [*zip(a.tolist(), b.tolist()), (506, 507)]
    root, count = groups(got, links), np.bincount(np.ravel(links), minlength=508)
    assert len(links) > 100 and len(got) == len(rows)
    right = sum(got[d] == (count[d], root[d], root[d] == d) for d in got)
    assert right >= 0.99 * len(rows)


def test_many_near_vectors_are_followed_once(monkeypatch):
    """Each vector of a large group meets about the whole group, not the group again for every wider beam."""
    dice = np.random.default_rng(7)
    x = dice.normal(size=(4000, 64))
    x[:600] = x[0] + 0.1 * x[:600]
    x = vectors.unit(dice.permutation(x))
    compared, like = [], vectors.SmallWorld._like
    monkeypatch.setattr(vectors.SmallWorld, "_like", lambda self, q, own, nodes: compared.append(len(nodes)) or like(self, q, own, nodes))
    near = x @ x.T >= 0.95
    group = np.flatnonzero(near.sum(1) > 500)
    query, node = vectors.SmallWorld(x).matches(x[group], 0.95)
    assert len(group) == 600
    assert set(zip(query.tolist(), node.tolist())) == set(zip(*np.nonzero(near[group])))
    assert sum(compared) < 2 * len(group) ** 2


def test_benchmark_passages_from_any_place(spark):
    dice = random.Random(12)
    text = lambda n: "".join(dice.choices("abcdefghij klmnop", k=n))
    item, short = text(700), text(30)
    docs = [(k, text(200) + item[k : k + 125] + text(200)) for k in range(0, 570, 7)]
    docs += [(1000, text(90) + short + text(90)), (1001, text(90) + short[:15] + "#" + short[16:]), (1002, "so: Yes!"), (1003, "yesterday")]
    items = spark.createDataFrame([(1, item), (2, short), (3, "yes")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    want = {(k, 1): 0 for k in range(0, 570, 7)} | {(1000, 2): 0, (1002, 3): 0}
    assert {(r.doc_id, r.item_id): r.edits for r in found} == want


def test_benchmark_passages_with_edits(spark):
    dice = random.Random(2)
    text = lambda n: "".join(dice.choices("abcdefghij klmnop", k=n))
    item, long, other = text(110), text(400), text(110)
    changed = item[:30] + "#" + item[31:60] + item[61:]
    broken = "".join(c if k % 6 else "#" for k, c in enumerate(item))
    docs = [
        (1, text(500) + item.upper() + text(300)), (2, text(50) + changed), (3, text(900)), (4, broken), (5, None), (6, ""),
        (7, long[150:330].replace(" ", "\n")), (8, item + long),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, long), (12, other), (13, None), (14, "too short"), (10, item)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == {(1, 10): 0, (2, 10): 2, (7, 11): 0, (8, 10): 0, (8, 11): 0}
    assert decontaminate.find_leaks(docs, items.where("item_id > 12")).count() == 0


def test_benchmark_passages_beside_long_runs_of_one_character(monkeypatch):
    # Made-up texts; small pieces so that passages lie across their borders.
    monkeypatch.setattr(decontaminate, "HITS", 500)
    dice = random.Random(5)
    text = lambda n: "".join(dice.choices("abcdefghij klmnop", k=n))
    head, tail = text(80), text(150)
    passages = decontaminate.Passages.of([(1, head + " " * 200 + tail), (2, "-=" * 100)])
    docs = [" " * 1_000_000, text(50) + head + " " * 5000 + tail, "-=" * 3000, "x" * 900, text(400)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(docs)], ["doc_id", "text"])
    found = pa.Table.from_batches(decontaminate._search([batch], SimpleNamespace(value=passages))).to_pylist()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found} == {(0, 1): 0, (1, 1): 0, (2, 2): 0}
