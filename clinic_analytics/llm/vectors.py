"""Near-duplicate embeddings through navigable small-world graphs.

Vectors are dealt into shards by a hash of their id.  Each shard gets a layered
navigable small-world graph: vectors enter in random order and link to a diverse
choice of their nearest predecessors; the first sixteenth of the order is the
upper layer.  Every vector is then looked up in every shard of vectors of its
length: it enters at the nearest nodes of the upper layer and follows links with
a beam.  Where matches fill the beam, their links are followed as far as they
lead to near nodes.  All beams are widened while a comparison of some queries
with the whole shard finds a match missed.

A lookup takes about as long in a large graph as in a small one, so shards are as
large as one task can build and hold.

Matches are verified by their cosine in double precision.  Pairs are never
written out: a task returns how many links each vector has and one edge from
each vector to the smallest id of its component there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.llm.columns import local_components, mix
from clinic_analytics.llm.graph import components, stored

# Most vectors, and most numbers in them, of one graph on average.
SHARD, NUMBERS = 65_536, 1 << 24
# Vectors looked up by one task, or more once that makes as many tasks as here.
QUERIES, TASKS = 8_192, 64
LAYER = 16
RUN = 16
CANDIDATES, LINKS = 24, 12
BEAM = 32
AUDIT = 24
# Rounding of single precision; and how far below the limit a full beam must reach to be wide enough.
_SLACK, _MARGIN = 1e-4, 0.1

Adjacency = tuple[np.ndarray, np.ndarray]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision with length one."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest values in each row; they lie in the ``k`` runs of columns with the largest maxima."""
    rows, n = values.shape
    runs = n // RUN
    if runs <= 2 * k:
        return np.argpartition(values, n - k, axis=1)[:, n - k :]
    top = values[:, : runs * RUN].reshape(rows, RUN, runs).max(1)
    top = np.argpartition(top, runs - k, axis=1)[:, runs - k :]
    columns = (top[:, :, None] + np.arange(RUN) * runs).reshape(rows, -1)
    columns = np.concatenate((columns, np.broadcast_to(np.arange(runs * RUN, n), (rows, n - runs * RUN))), axis=1)
    near = np.take_along_axis(values, columns, 1)
    return np.take_along_axis(columns, np.argpartition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k :], 1)


def _links(x: np.ndarray) -> Adjacency:
    """Links of the graph, as the start of each node's neighbours and the neighbours."""
    n, pairs = len(x), []
    for a in range(1, n, 512):
        b = min(n, a + 512)
        near = x[a:b] @ x[:b].T
        near[np.arange(b) >= np.arange(a, b)[:, None]] = -2
        k = min(CANDIDATES, b - 1)
        best = _largest(near, k)
        like = np.take_along_axis(near, best, 1)
        order = np.argsort(-like, axis=1)
        best, like = np.take_along_axis(best, order, 1), np.take_along_axis(like, order, 1)
        among = x[best] @ x[best].transpose(0, 2, 1)
        chosen = np.zeros(best.shape, bool)
        for t in range(k):  # nearer to the new node than to any neighbour chosen before
            apart = ~(chosen & (among[:, t] > like[:, t, None])).any(1)
            chosen[:, t] = apart & (like[:, t] > -1.5) & (chosen.sum(1) < LINKS)
        row, column = np.nonzero(chosen)
        pairs.append((row + a, best[row, column]))
    one, two = (np.concatenate([np.zeros(0, np.int64), *[p[k] for p in pairs]]) for k in (0, 1))
    source, target = np.concatenate((one, two)), np.concatenate((two, one))
    return np.searchsorted(np.sort(source), np.arange(n + 1)), target[np.argsort(source, kind="stable")].astype(np.int32)


class SmallWorld:
    """A graph over unit vectors in random order, the first of which are its upper layer."""

    def __init__(self, x: np.ndarray, links: Adjacency | None = None):
        self.x = x.astype(np.float32)
        self.links = links or _links(self.x)

    def _around(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours of each node in a row, and which node each belongs to."""
        starts, ends = self.links
        first, n = starts[nodes], starts[nodes + 1] - starts[nodes]
        own = np.repeat(np.arange(len(nodes)), n)
        return ends[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(len(own))], own

    def _like(self, queries: np.ndarray, own: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", np.take(queries, own, axis=0), np.take(self.x, nodes, axis=0))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nodes found nearest to each query, nearest first, and their cosines; -1 where there are fewer."""
        count, n = len(queries), len(self.x)
        seen = np.zeros((count, n), bool)
        nodes = np.full((count, beam), -1)
        like = np.full((count, beam), -2, np.float32)
        upper = queries @ self.x[: max(1, n // LAYER)].T
        start = _largest(upper, min(beam, upper.shape[1]))
        start_like = np.take_along_axis(upper, start, 1)
        order = np.argsort(-start_like, axis=1)
        nodes[:, : start.shape[1]] = np.take_along_axis(start, order, 1)
        like[:, : start.shape[1]] = np.take_along_axis(start_like, order, 1)
        open_ = nodes >= 0
        np.put_along_axis(seen, start, True, 1)
        going = np.arange(count)
        while len(going):
            at = open_[going].argmax(1)
            open_[going, at] = False
            found, own = self._around(nodes[going, at])
            query = going[own]
            new = ~seen[query, found]
            found, own, query = found[new], own[new], query[new]
            seen[query, found] = True
            near = self._like(queries, query, found)
            keep = near > like[query, -1]
            found, own, near = found[keep], own[keep], near[keep]
            n_new = np.bincount(own, minlength=len(going))
            changed = np.flatnonzero(n_new)
            if len(changed):
                width = int(n_new.max())
                place = np.arange(len(own)) - np.repeat(np.cumsum(n_new) - n_new, n_new)
                row = np.cumsum(n_new > 0)[own] - 1
                rows = going[changed]
                all_nodes = np.concatenate((nodes[rows], np.full((len(rows), width), -1)), axis=1)
                all_like = np.concatenate((like[rows], np.full((len(rows), width), -2, np.float32)), axis=1)
                all_open = np.concatenate((open_[rows], np.zeros((len(rows), width), bool)), axis=1)
                all_nodes[row, beam + place], all_like[row, beam + place], all_open[row, beam + place] = found, near, True
                order = np.argsort(-all_like, axis=1, kind="stable")[:, :beam]
                for old, new_ in ((nodes, all_nodes), (like, all_like), (open_, all_open)):
                    old[rows] = np.take_along_axis(new_, order, 1)
            going = going[open_[going].any(1)]
        return nodes, like

    def around(self, queries: np.ndarray, nodes: np.ndarray, like: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, node, cosine) of the given nodes, and of all linked to them through nodes whose cosine is ``least`` or more."""
        seen = np.zeros((len(queries), len(self.x)), bool)
        query, column = np.nonzero(like >= least)
        node, near = nodes[query, column], like[query, column]
        seen[query, node] = True
        found = [(query, node, near)]
        while len(query):
            parts = []
            for k in range(0, len(query), 8192):
                to, own = self._around(node[k : k + 8192])
                own = query[k : k + 8192][own]
                new = np.flatnonzero(~seen[own, to])
                own, to = np.divmod(np.unique(own[new] * len(self.x) + to[new]), len(self.x))
                seen[own, to] = True
                near = self._like(queries, own, to)
                keep = near >= least
                parts.append((own[keep], to[keep], near[keep]))
            query, node, near = (np.concatenate([p[k] for p in parts]) for k in range(3))
            found.append((query, node, near))
        return tuple(np.concatenate([f[k] for f in found]) for k in range(3))

    def matches(self, queries: np.ndarray, least: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) of all pairs whose cosine is ``least`` or more, nearly; beams widen until the audit passes."""
        queries, n = queries.astype(np.float32), len(self.x)
        while True:
            found, nearest, width = [], np.full(len(queries), -2.0), min(beam, n)
            step = max(16, (1 << 25) // max(n, 64 * width))
            for k in range(0, len(queries), step):
                part = queries[k : k + step]
                nodes, like = self.search(part, width)
                nearest[k : k + step] = like[:, 0]
                full = (like[:, -1] >= least - _MARGIN) & (width < n)
                row, column = np.nonzero((like >= least - _SLACK) & ~full[:, None])
                found.append((row + k, nodes[row, column]))
                full = np.flatnonzero(full)
                if len(full):
                    row, node, near = self.around(part[full], nodes[full], like[full], least - _MARGIN)
                    sure = near >= least - _SLACK
                    found.append((full[row[sure]] + k, node[sure]))
            query, node = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
            audited = np.unique(np.concatenate((np.argsort(-nearest)[: AUDIT // 2], np.linspace(0, len(queries) - 1, AUDIT // 2).astype(int))))
            exact = (queries[audited] @ self.x.T >= least + _SLACK).sum(1)
            if beam >= n or (np.bincount(query, minlength=len(queries))[audited] >= exact).all():
                return query, node
            beam *= 4


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, unit(flat.reshape(len(ids), -1).astype(np.float64))


def _build(table: pa.Table) -> pa.Table:
    ids, x = _vectors(table)
    order = np.argsort(mix(ids), kind="stable")
    ids, x = ids[order], x[order]
    starts, ends = (y.astype("<i4").tobytes() for y in SmallWorld(x).links)
    return pa.table(
        {
            "dim": table.column("dim")[:1], "shard": table.column("shard")[:1], "ids": pa.array([ids.tobytes()], pa.binary()),
            "x": pa.array([x.tobytes()], pa.binary()), "starts": pa.array([starts], pa.binary()), "ends": pa.array([ends], pa.binary()),
        }
    )


def _look_up(graphs: pa.Table, queries: pa.Table, least: float) -> pa.Table:
    empty = {"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())}
    if not len(graphs) or not len(queries):
        return pa.table(empty)
    graph = graphs.slice(0, 1).to_pylist()[0]
    nodes = np.frombuffer(graph["ids"], np.int64)
    x = np.frombuffer(graph["x"]).reshape(len(nodes), -1)
    links = tuple(np.frombuffer(graph[y], "<i4") for y in ("starts", "ends"))
    ids, q = _vectors(queries)
    a, b = SmallWorld(x, links).matches(q, least)
    sure = np.concatenate([np.zeros(0, bool), *[np.einsum("ij,ij->i", q[a[k : k + 65536]], x[b[k : k + 65536]]) >= least for k in range(0, len(a), 65536)]])
    a, b = ids[a[sure]], nodes[b[sure]]
    a, b = a[a != b], b[a != b]
    if not len(a):
        return pa.table(empty)
    names, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    links = np.bincount(ends[: len(a)], minlength=len(names))
    root = local_components(len(names), ends[: len(a)], ends[len(a) :])
    return pa.table({"id": names, "links": links, "root": names[root]})


def link_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    Vectors are linked when their cosine is ``least`` or more; ``component_id``
    is the smallest vec_id reachable over links and ``kept`` marks that one.
    Vectors that are null, empty, zero or hold a null or non-finite number have
    no links, and vectors of different lengths are not compared.  A vec_id names
    one vector; an empty table gives an empty result.
    """
    value = F.col("embedding").cast("array<double>")
    wrong = F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~wrong & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"), usable.alias("usable"))
    good = rows.where("usable and vec_id is not null").select("vec_id", "vector", F.size("vector").alias("dim"))
    count, numbers = good.agg(F.count("*"), F.coalesce(F.sum("dim"), F.lit(0))).first()
    shards = max(1, -(-count // SHARD), -(-numbers // NUMBERS))
    groups = max(shards, min(-(-count // QUERIES), TASKS // shards))
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    graphs = good.withColumn("shard", dealt(shards, 1)).groupBy("dim", "shard").applyInArrow(
        _build, "dim int, shard int, ids binary, x binary, starts binary, ends binary"
    )
    graphs = stored(graphs, "vector-graphs").withColumn("part", every(groups))
    queries = good.withColumn("part", dealt(groups, 2)).withColumn("shard", every(shards))
    keys = ("dim", "shard", "part")
    found = graphs.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda g, q: _look_up(g, q, least), "id long, links long, root long"
    )
    found = stored(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups_of = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
    result = rows.select("vec_id").join(links, F.col("vec_id") == F.col("id"), "left").join(groups_of, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("root", "vec_id")
    return result.select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
