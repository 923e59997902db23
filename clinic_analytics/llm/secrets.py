"""Secret scan: fixed patterns, and a small convolutional network for what they miss.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings; those findings always stay.  Every other long run of key-like
characters is a candidate: a character convolutional network, written in
numpy, reads it with the text around it.  The network learns from all documents:
the patterns' findings are positive examples, also with their characters drawn
anew and without their surroundings, and the other long runs are negative ones.
Where there are few of either, generated keys and paths join them.  In each of a
few rounds, tasks train copies of the network side by side on their own examples,
and the next round starts from the mean of the copies.  The threshold is set on
examples held out from training: the highest one that still finds the demanded
share of secrets.
"""

from __future__ import annotations

import copy
import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import counter_rows, summed_counters
from clinic_analytics.llm.graph import stored

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_RUN = 16
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_RUN)

# The network reads this many characters before a place and from there on.  It slides
# over a candidate by STEP characters until it has seen as many behind the end.
BEFORE, INSIDE, STEP = 24, 48, 12
FILTERS, FIELD = 24, 5
# With fewer examples than FEWEST of a kind, as many as GENERATED are made up.
FEWEST, GENERATED = 10, 500
# Rounds of training, examples that a task learns from in each at least, if there are as many, and its steps at least.
ROUNDS, TASK_EXAMPLES, LEAST_STEPS = 4, 10_000, 250
# One example in HELD_OUT sets the threshold, which is a multiple of 1 / LEVELS.
HELD_OUT, LEVELS = 5, 1 << 14
# Weights are added up as whole multiples of 1 / UNIT, so that their order does not matter.
UNIT = 1 << 16
LEAST_RECALL = 0.98
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
    "0123456789abcdefghijklmnopqrstuvwxyz_-",
)
ORDINARY = "the report index main docs guide user data config source module release notes version image page article news about".split()

Span = tuple[int, int, int]


def pattern_spans(text: str, runs: list[tuple[int, int]]) -> list[Span]:
    """(start, end, kind) of the patterns' findings; ``runs`` are the long key-like runs of the text."""
    found = []
    lowered = text.lower()
    if any(x in lowered for x in KEYWORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for a, b in runs:
        run = text[a:b]
        if "AKIA" in run:
            found += [(a + m.start(), a + m.end(), 1) for m in ACCESS.finditer(run) if m.end() - m.start() >= 16]
        if b - a >= 32:
            found += [(a + m.start(), a + m.end(), 2) for m in HEX.finditer(run)]
    return sorted(found, key=lambda x: (x[0], x[2]))


def long_runs(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in RUN.finditer(text)]


def unexplained(runs: list[tuple[int, int]], found: list[Span]) -> list[tuple[int, int]]:
    """What the findings leave of the runs, in stretches that are long enough to be runs themselves."""
    left, k = [], 0
    found = sorted(found)
    for a, b in runs:
        while k < len(found) and found[k][1] <= a:
            k += 1
        for x, y, _ in found[k:]:
            if x >= b:
                break
            if x - a >= LEAST_RUN:
                left.append((a, x))
            a = max(a, y)
        if b - a >= LEAST_RUN:
            left.append((a, b))
    return left


def window(text: str, start: int) -> bytes:
    """The characters the network sees, as one byte each."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE)
    return (before + text[start : start + INSIDE].ljust(INSIDE)).encode("latin-1", "replace")


def windows_over(text: str, start: int, end: int) -> list[bytes]:
    """Overlapping windows from the start of a candidate to the text behind it."""
    return [window(text, k) for k in range(start, max(start, end + STEP - INSIDE) + STEP, STEP)]


def _features() -> np.ndarray:
    """Per byte: small letter, capital, digit, vowel, a-f, quote, assignment sign, other sign, space, and place in the alphabet."""
    table = np.zeros((256, 11), np.float32)
    for code in range(256):
        c = chr(code)
        signs = (c.islower(), c.isupper(), c.isdigit(), c.lower() in "aeiou", c.lower() in "abcdef", c in "\"'", c in ":=", c in "+/_.-", c.isspace())
        table[code, :9] = signs
        if c.isascii() and c.isalnum():
            table[code, 9:] = np.sin(int(c, 36) / 6), np.cos(int(c, 36) / 6)
    return table


_FEATURES = _features()


@dataclass
class Network:
    """One convolution, its maximum and mean over the candidate and its maximum before it, one output."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float = 1.0
    examples: int = 0

    @classmethod
    def new(cls, rng: np.random.Generator) -> Network:
        size = FIELD * _FEATURES.shape[1]
        return cls(
            rng.normal(0, size**-0.5, (size, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.1, 3 * FILTERS).astype(np.float32), 0.0,
        )

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate((self.filters.ravel(), self.offsets, self.weights, [self.bias]))

    def load(self, flat: np.ndarray) -> None:
        """Take over weights as ``flat`` gives them."""
        filters, self.offsets, self.weights, bias = np.split(flat.astype(np.float32), np.cumsum([self.filters.size, FILTERS, 3 * FILTERS]))
        self.filters, self.bias = filters.reshape(self.filters.shape), float(bias[0])

    def forward(self, windows: np.ndarray):
        seen = _FEATURES[windows]
        fields = np.lib.stride_tricks.sliding_window_view(seen, FIELD, axis=1).transpose(0, 1, 3, 2)
        fields = fields.reshape(*fields.shape[:2], -1)
        active = np.maximum(fields @ self.filters + self.offsets, 0)
        outer, inner = active[:, : BEFORE - FIELD + 1], active[:, BEFORE:]
        pooled = np.concatenate((inner.max(1), inner.mean(1), outer.max(1)), axis=1)
        return fields, active, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))

    def score(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.forward(windows[k : k + 1024])[-1] for k in range(0, len(windows), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def step(self, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent."""
        fields, active, pooled, p = self.forward(windows)
        error = ((p - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights
        grad, rows, n = np.zeros_like(active), np.arange(len(labels))[:, None], np.arange(FILTERS)
        inner = active[:, BEFORE:]
        grad[:, BEFORE:] = back[:, None, FILTERS : 2 * FILTERS] / inner.shape[1]
        grad[rows, BEFORE + inner.argmax(1), n] += back[:, :FILTERS]
        grad[rows, active[:, : BEFORE - FIELD + 1].argmax(1), n] += back[:, 2 * FILTERS :]
        grad *= active > 0
        self.weights -= rate * (pooled.T @ error)
        self.bias -= rate * float(error.sum())
        self.filters -= rate * np.tensordot(fields, grad, ((0, 1), (0, 1)))
        self.offsets -= rate * grad.sum((0, 1))


def _ordinary(rng: np.random.Generator) -> list[bytes]:
    """Windows over generated paths and names."""
    found = []
    for _ in range(GENERATED):
        run = rng.choice(list("/_-.")).join(rng.choice(ORDINARY, rng.integers(4, 12)))
        text = " ".join([*rng.choice(ORDINARY, 5), run, *rng.choice(ORDINARY, 9)])
        start = text.index(run)
        found += windows_over(text, start, start + len(run))
    return found


def _keys(rng: np.random.Generator) -> list[bytes]:
    """Windows over generated keys with a name before them."""
    return [b'token = "'.rjust(BEFORE) + bytes(rng.choice(list(ALPHABETS[0].encode()), INSIDE).tolist()) for _ in range(FEWEST)]


def _lesson(batches, seed: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Windows and labels of a task's examples and of secrets drawn anew like them, and the number of examples."""
    rows = sorted(x for batch in batches for x in zip(batch.column("window").to_pylist(), batch.column("secret").to_pylist()))
    rng = np.random.default_rng(seed)
    secret, other = ([x for x, kind in rows if kind == k] for k in (1, 0))
    if len(other) < FEWEST:
        other += _ordinary(rng)
    if len(secret) < FEWEST:
        secret += _keys(rng)
    known = np.frombuffer(b"".join(secret), np.uint8).reshape(-1, BEFORE + INSIDE)
    drawn = known[rng.integers(0, len(known), 2 * max(len(known), len(other)))].copy()
    for row in drawn:
        length = int(rng.integers(20, INSIDE + 1))
        letters = np.frombuffer(ALPHABETS[rng.integers(len(ALPHABETS))].encode(), np.uint8)
        row[BEFORE:] = 32
        row[BEFORE : BEFORE + length] = rng.choice(letters, length)
        if rng.random() < 0.5:  # without the words that name it
            row[:BEFORE] = np.frombuffer(other[rng.integers(len(other))][:BEFORE], np.uint8)
        if rng.random() < 0.5:  # with other text behind it
            rest = INSIDE - length - 1
            if rest > 0:
                row[BEFORE + length + 1 :] = np.resize(np.frombuffer(other[rng.integers(len(other))][:BEFORE], np.uint8), rest)
    x = np.concatenate((known, drawn, np.frombuffer(b"".join(other), np.uint8).reshape(-1, BEFORE + INSIDE)))
    return x, np.repeat([1.0, 0.0], [len(known) + len(drawn), len(other)]), len(rows)


def _taught(batches, shared, turn: int):
    """The weights after training on a task's examples, times their number, that number, and the examples without drawn ones."""
    x, y, given = _lesson(batches, turn)
    if given:
        network, rng = copy.deepcopy(shared.value), np.random.default_rng(turn)
        steps = -(-len(y) // 64)
        for _ in range(-(-LEAST_STEPS // steps)):
            for part in np.array_split(rng.permutation(len(y)), steps):
                network.step(x[part], y[part], 0.5 / (1 + 3 * turn / 4))
        weights = np.rint(network.flat().astype(np.float64) * (len(y) * UNIT)).astype(np.int64)
        yield counter_rows(np.append(weights, (len(y), given)))


def _graded(batches, shared):
    """How many ordinary windows, then how many secrets, of a task have each score; at the end the number of its examples."""
    x, y, given = _lesson(batches, ROUNDS)
    if given:
        level = np.minimum(shared.value.score(x) * LEVELS, LEVELS - 1).astype(np.int64)
        yield counter_rows(np.append(np.bincount(level + LEVELS * y.astype(np.int64), minlength=2 * LEVELS), given))


def _threshold(ordinary: np.ndarray, secrets: np.ndarray) -> float:
    """The highest score that finds LEAST_RECALL of the secrets, from the numbers of windows by score."""
    missed = np.cumsum(secrets)
    recall = int(np.searchsorted(missed, int((1 - LEAST_RECALL) * missed[-1]), "right")) if missed[-1] else LEVELS
    # Where even the lowest of these is above all ordinary text, the threshold lies halfway between them.
    highest = int(np.flatnonzero(ordinary)[-1]) if ordinary.any() else 0
    return (recall if highest >= recall else max(LEVELS / 2, (highest + recall) / 2)) / LEVELS


def _examples(batches):
    for batch in batches:
        windows, labels = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            runs = long_runs(text)
            found = pattern_spans(text, runs)
            for a, b, kind in found:
                start = b - len(RUN.findall(text[a:b])[-1]) if kind == 0 and RUN.search(text[a:b]) else a
                windows.append(window(text, start))
                labels.append(1)
            whole = set(runs)
            for a, b in unexplained(runs, found):
                # What is left of a run with a secret may be one too.
                own = windows_over(text, a, b) if (a, b) in whole else []
                windows += own
                labels += [0] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.int32())], ["window", "secret"])


def learn(documents: DataFrame) -> Network:
    """Train on the findings and the other long runs of all documents; equal windows count once."""
    spark = documents.sparkSession
    rows = documents.select(F.col("text").cast("string").alias("text"))
    found = stored(rows.mapInArrow(_examples, "window binary, secret int").distinct(), "secret-examples")
    n = found.count()
    if n < FEWEST:
        made = [(x, 0) for x in _ordinary(np.random.default_rng(0))]
        found = found.union(spark.createDataFrame(made, found.schema))
    tasks = max(1, n // TASK_EXAMPLES)
    place = F.pmod(F.xxhash64("window"), F.lit(HELD_OUT))
    used, held = (found.where(x).repartition(tasks, "window") for x in (place > 0, place == 0))
    network = Network.new(np.random.default_rng(7))
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(network)
        weights = used.mapInArrow(lambda x, s=start, t=turn: _taught(x, s, t), "slice int, hits binary")
        *sums, size, given = summed_counters(weights, len(network.flat()) + 2)
        network = copy.deepcopy(network)
        network.load(np.array(sums) / (float(size) * UNIT))
    final = spark.sparkContext.broadcast(network)
    counts = summed_counters(held.mapInArrow(lambda x: _graded(x, final), "slice int, hits binary"), 2 * LEVELS + 1)
    network = copy.deepcopy(network)
    network.threshold = _threshold(counts[:LEVELS], counts[LEVELS:-1])
    network.examples = int(given + counts[-1])
    return network


def spans(texts: list[str], network: Network | None):
    """The findings of each text in order of start and kind."""
    rows, windows, starts = [], [], []
    for text in texts:
        runs = long_runs(text)
        found = pattern_spans(text, runs)
        more = unexplained(runs, found) if network else []
        for a, b in more:
            starts.append(len(windows))
            windows += windows_over(text, a, b)
        rows.append((found, more))
    if windows:
        scores = network.score(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, BEFORE + INSIDE))
        passed = np.maximum.reduceat(scores, starts) > network.threshold
    at = 0
    for found, more in rows:
        found = found + [(a, b, 3) for k, (a, b) in enumerate(more, at) if passed[k]]
        at += len(more)
        yield sorted(found, key=lambda x: (x[0], x[2]))


def digest(found: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in found)


def _scan(batches, network: Network | None):
    for batch in batches:
        rows = list(spans([x.as_py() or "" for x in batch.column("text")], network))
        counts = [pa.array([sum(s[2] == k for s in row) for row in rows], pa.int64()) for k in range(3)]
        base = [hashlib.sha256(digest([s for s in row if s[2] < 3]).encode()).hexdigest() for row in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, pa.array(base), pa.array([digest(row) for row in rows])],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def scan(documents: DataFrame, network: Network | None) -> DataFrame:
    """Findings of every document (doc_id, text); a null text has none.

    ``spans`` lists them as kind:start:end in code points; ``base_sha256`` is
    the hash of the same list without the network's own findings.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        lambda x: _scan(x, network),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )


def mask(text: str, found: list[Span], mark: str = "[secret]") -> str:
    """``text`` with every finding replaced by ``mark``; overlapping ones by a single mark."""
    parts, at = [], 0
    for a, b, _ in sorted(found):
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def _redact(batches, network: Network | None):
    for batch in batches:
        texts = batch.column("text").to_pylist()
        masked = [x if x is None else mask(x, own) for x, own in zip(texts, spans([x or "" for x in texts], network))]
        columns = dict(zip(batch.schema.names, batch.columns))
        columns["text"] = pa.array(masked, batch.schema.field("text").type)
        if "n_chars" in columns:
            lengths = [n if a == b else len(b) for n, a, b in zip(columns["n_chars"].to_pylist(), texts, masked)]
            columns["n_chars"] = pa.array(lengths, batch.schema.field("n_chars").type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)


def redact(documents: DataFrame, network: Network | None) -> DataFrame:
    """``documents`` with every finding in ``text`` masked and ``n_chars``, if there is one, brought up to date.

    Other columns, null texts and texts without findings stay as they are.
    """
    return documents.mapInArrow(lambda x: _redact(x, network), documents.schema)
