"""Toxicity scores from a weighted lexicon.

Texts and lexicon are folded alike, character by character: accents and
look-alike letters become plain letters, digits and signs the letters they
stand for.  One Aho-Corasick automaton finds all entries in a pass over the
folded text.  An entry is a word or the beginning of words; each word counts
with its longest entry only, and not at all inside an exception phrase.  The
sum of weights and the same sum per word give the score.

The lexicon, the exception phrases and the coefficients are learned from a
sample of labelled documents with a stated size; everything is scored.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import drawn
from clinic_analytics.llm.graph import stored

# About so many labelled documents are used for learning.
SAMPLE_ROWS = 20_000
# An entry must occur in so many toxic documents, and in this share of them, and be e**LEAST_WEIGHT times as frequent there.
LEAST_TOXIC = 3
LEAST_SHARE = 0.01
LEAST_WEIGHT = 2.0
STEM_LENGTHS = range(4, 11)
# A phrase is an exception if so many clean documents and no toxic ones hold it.
LEAST_CLEAN = 3

# Characters read as another letter: other scripts, digits and signs.  "1" stands for "i" and "l", so "l" folds too.
LOOK_ALIKES = {
    char: letter
    for letter, chars in {
        "a": "аα4@", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еєε3", "h": "нһ", "i": "іιї1!|lӏ", "j": "ј", "k": "кκ",
        "m": "м", "n": "пη", "o": "оοσ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уγ",
    }.items()
    for char in chars
}
WORD = re.compile(r"[^\W_]+")


class _Folding(dict):
    """The plain form of each code point, worked out when first met."""

    def __missing__(self, code: int) -> str:
        lowered = chr(code).lower()[:1]
        plain = unicodedata.normalize("NFKD", lowered)[:1] or lowered
        self[code] = LOOK_ALIKES.get(lowered, LOOK_ALIKES.get(plain, plain))
        return self[code]


_folding = _Folding()


def fold(text: str) -> str:
    """``text`` with each character in its plain form; its length stays the same."""
    return text.translate(_folding)


@dataclass
class Lexicon:
    """Weights of folded words and of folded beginnings of words, phrases that excuse them, and the score's coefficients."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-2.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in {*self.words, *self.stems, *self.exceptions}:
            found.add_word(entry, (len(entry), self.words.get(entry), self.stems.get(entry), entry in self.exceptions))
        found.make_automaton()
        return found


def matches(text: str, folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, float]]:
    """(start, end, weight) of the entries in a text, at most one for each word."""
    best: dict[int, tuple[int, float]] = {}
    excused = []
    if automaton.kind != ahocorasick.AHOCORASICK:
        return []
    for end, (size, word, stem, exception) in automaton.iter(folded):
        start, end = end - size + 1, end + 1
        if start and text[start - 1].isalnum():
            continue
        closed = end == len(text) or not text[end].isalnum()
        if exception and closed:
            excused.append((start, end))
        weight = word if closed and word is not None else stem
        if weight is not None:
            best[start] = (end, weight)
    return [(a, b, w) for a, (b, w) in best.items() if not any(x <= a and b <= y for x, y in excused)]


def measure(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """The log of a text's summed weights, and of the same sum per thousand words."""
    found = matches(text, fold(text), automaton)
    total = sum(w for _, _, w in found)
    return float(np.log1p(total)), float(np.log1p(1000 * total / (20 + len(text.split())))) if total else 0.0


def _text(value) -> str:
    return value.as_py() or ""


def _terms(text: str) -> tuple[set[str], set[str]]:
    """The folded words of a text and their beginnings."""
    words = set(WORD.findall(text))
    words = {fold(w) for w in words if len(w) > 2}
    return words, {w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)}


def _count(batches, known: tuple[set, set] | None):
    """Toxic or clean documents of a task that hold each word (kind 0) and stem (kind 1)."""
    counts: Counter = Counter()
    for batch in batches:
        for value in batch.column("text"):
            for kind, terms in enumerate(_terms(_text(value))):
                counts.update((kind, x) for x in (terms if known is None else terms & known[kind]))
    kinds, terms = zip(*counts) if counts else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.int32()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())],
        ["kind", "term", "n"],
    )


def _phrases(batches, automaton_of: Lexicon):
    """Two-word phrases around the matches, with the label of the document."""
    automaton, found = automaton_of.automaton(), Counter()
    for batch in batches:
        for value, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            text = _text(value)
            folded, own = fold(text), set()
            for start, end, _ in matches(text, folded, automaton):
                before = re.search(r"[^\W_]+ $", text[max(0, start - 40) : start])
                after = re.match(r"[^\W_]* [^\W_]+", text[end : end + 60])
                rest = re.match(r"[^\W_]*", text[end:end + 40]).end()
                if before:
                    own.add(folded[start - len(before[0]) : end + rest])
                if after:
                    own.add(folded[start : end + after.end()])
            found.update((x, toxic) for x in own)
    phrases, labels = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(phrases, pa.string()), pa.array(labels, pa.int32()), pa.array(found.values(), pa.int64())],
        ["phrase", "toxic", "n"],
    )


def _measures(batches, lexicon: Lexicon):
    automaton = lexicon.automaton()
    for batch in batches:
        rows = np.array([measure(_text(x), automaton) for x in batch.column("text")]).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), batch.column("toxic")], ["a", "b", "toxic"])


def _chosen(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    weights = {x: np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)) for x, (t, c) in counts.items()}
    return {x: float(w) for x, w in weights.items() if w >= LEAST_WEIGHT}


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon from rows of (text, toxic); rows without a label are left out.

    About ``sample_rows`` rows, drawn by a hash of the text, are used.  Equal
    texts count once, and not at all where their labels differ.  With no
    toxic or no clean row the lexicon is empty and every text gets a low score.
    """
    rows = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labelled.select("toxic").count()))
    rows = rows.where(drawn("text", share)).groupBy("text").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    rows = stored(rows.where("toxic = most").drop("most"), "toxicity-sample")
    totals = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon()

    def counted(label: int, known=None) -> dict[tuple[int, str], int]:
        found = rows.where(F.col("toxic") == label).mapInArrow(lambda x: _count(x, known), "kind int, term string, n long")
        found = found.groupBy("kind", "term").agg(F.sum("n").alias("n"))
        least = max(LEAST_TOXIC, LEAST_SHARE * toxic) if label else 1
        return {(k, x): n for k, x, n in found.where(F.col("n") >= least).collect()}

    often = counted(1)
    known = tuple({x for k, x in often if k == kind} for kind in (0, 1))
    other = counted(0, known)
    words, stems = (
        _chosen({x: (n, other.get((k, x), 0)) for (k, x), n in often.items() if k == kind}, toxic, clean) for kind in (0, 1)
    )
    # A longer stem stays only where it says clearly more than its own beginning.
    stems = {x: w for x, w in stems.items() if w > stems.get(x[:-1], 0.0) + 0.3}
    lexicon = Lexicon(words, stems)

    around = rows.mapInArrow(lambda x: _phrases(x, lexicon), "phrase string, toxic int, n long").groupBy("phrase")
    around = around.agg(F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"), F.sum(F.col("n") * F.col("toxic")).alias("bad"))
    lexicon.exceptions = tuple(x.phrase for x in around.where((F.col("clean") >= LEAST_CLEAN) & (F.col("bad") == 0)).collect())

    found = rows.mapInArrow(lambda x: _measures(x, lexicon), "a double, b double, toxic int").collect()
    lexicon.coefficients = _logistic(np.array([(1, a, b) for a, b, _ in found]), np.array([y for *_, y in found]))
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(float(v) for v in w)


def _scores(texts: pa.Array, automaton: ahocorasick.Automaton, coefficients: tuple[float, float, float]) -> np.ndarray:
    rows = np.array([(1.0, *measure(_text(x), automaton)) for x in texts]).reshape(-1, 3)
    return 1 / (1 + np.exp(-(rows @ np.array(coefficients))))


def _score(batches, lexicon: Lexicon):
    automaton = lexicon.automaton()
    for batch in batches:
        scores = _scores(batch.column("text"), automaton, lexicon.coefficients)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def _keep(batches, lexicon: Lexicon, limit: float):
    automaton = lexicon.automaton()
    for batch in batches:
        yield batch.filter(pa.array(_scores(batch.column("text"), automaton, lexicon.coefficients) < limit))


def score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) with a score from 0 to 1 for every row; a null text scores like an empty one."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda x: _score(x, lexicon), "doc_id long, score double")


def without_toxic(documents: DataFrame, lexicon: Lexicon, limit: float) -> DataFrame:
    """The rows of ``documents``, all columns as they are, whose score is below ``limit``."""
    return documents.mapInArrow(lambda x: _keep(x, lexicon, limit), documents.schema)
