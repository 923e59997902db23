"""A gated recurrent network over word symbols, in numpy.

Symbols have equal classes; the output is one softmax over the classes and one
inside the class.  Training uses truncated back-propagation: documents run
side by side in streams that are cut into windows, and each window starts from
the state the last one ended with.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _log_total(x: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials of each row; the network's outputs are far from overflow."""
    return np.log(np.exp(x) @ np.ones(x.shape[1], x.dtype))


class RecurrentModel:
    """Log-probabilities of sequences of symbols below ``classes * classes``; the last symbol ends a document."""

    def __init__(self, classes: int = 32, size: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.classes, self.size, self.end = classes, size, classes * classes - 1
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "x": draw(0.1, classes * classes, 3 * size), "u": draw(size**-0.5, size, 3 * size), "g": np.zeros(size, np.float32),
            "c": draw(0.1, size, classes), "cb": np.zeros(classes, np.float32),
            "w": draw(0.1, classes, size, classes), "wb": np.zeros((classes, classes), np.float32),
        }

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([x.ravel() for x in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        """Take over weights as ``flat`` gives them."""
        at = 0
        for k, x in self.weights.items():
            self.weights[k] = flat[at : at + x.size].reshape(x.shape).astype(x.dtype)
            at += x.size

    def _step(self, symbols: np.ndarray, h: np.ndarray):
        p, n = self.weights, self.size
        x, u = p["x"][symbols], h @ p["u"]
        gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
        z, r, g = gates[:, :n], gates[:, n:], u[:, 2 * n :] + p["g"]
        new = np.tanh(x[:, 2 * n :] + r * g)
        return new + z * (h - new), z, r, g, new

    def _output(self, states: np.ndarray, targets: np.ndarray, learn: bool = False):
        """Log-probability of each target; with ``learn`` also the slopes of their sum."""
        p, which, place = self.weights, targets // self.classes, targets % self.classes
        rows = np.arange(len(targets))
        by_class = states @ p["c"] + p["cb"]
        totals = _log_total(by_class)
        found = (by_class[rows, which] - totals).astype(np.float64)
        order = np.argsort(which.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(which[order], np.arange(self.classes + 1))
        slopes = {k: np.zeros_like(p[k]) for k in ("c", "cb", "w", "wb")} if learn else {}
        if learn:
            error = -np.exp(by_class - totals[:, None])
            error[rows, which] += 1
            slopes["c"], slopes["cb"], back = states.T @ error, error.sum(0), error @ p["c"].T
        for k in range(self.classes):
            own = order[bounds[k] : bounds[k + 1]]
            if len(own):
                h = states[own]
                inside = h @ p["w"][k] + p["wb"][k]
                totals = _log_total(inside)
                found[own] += inside[np.arange(len(own)), place[own]] - totals
                if learn:
                    error = -np.exp(inside - totals[:, None])
                    error[np.arange(len(own)), place[own]] += 1
                    slopes["w"][k], slopes["wb"][k] = h.T @ error, error.sum(0)
                    back[own] += error @ p["w"][k].T
        return (found, slopes, back) if learn else found

    def score(self, texts: list[np.ndarray], gathered: int = 100_000) -> np.ndarray:
        """Natural log-probability of each whole text, its end included.

        All texts advance together, longest first, each with its own state.
        """
        lengths = np.array([len(x) for x in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64)
        starts = (np.cumsum(lengths) - lengths)[order]
        ends, total = lengths[order], np.zeros(len(texts))
        active, h = len(texts), np.zeros((len(texts), self.size), np.float32)
        symbols, held, waiting, t = np.full(len(texts), self.end), [], 0, 0

        def settle():
            states, targets = (np.concatenate([x[k] for x in held]) for k in (0, 1))
            found, at = self._output(states, targets), 0
            for _, x in held:
                total[: len(x)] += found[at : at + len(x)]
                at += len(x)
            held.clear()

        while active:
            h = self._step(symbols[:active], h[:active])[0]
            going = int(np.searchsorted(-ends[:active], -t, "left"))  # those longer than t
            targets = np.full(active, self.end)
            targets[:going] = flat[starts[:going] + t]
            held.append((h, targets))
            waiting += active
            if waiting > gathered:
                settle()
                waiting = 0
            symbols, active, t = targets, going, t + 1
        if held:
            settle()
        result = np.empty(len(texts))
        result[order] = total
        return result

    def train(self, texts: list[np.ndarray], streams: int = 128, window: int = 24, rate: float = 0.01, updates: int = 500) -> None:
        """Adam over windows of parallel streams; the state goes on from window to window.

        The texts are read once, or as often as it takes for ``updates`` steps.
        """
        symbols = np.concatenate([np.array([self.end]), *[np.append(x, self.end) for x in texts]]).astype(np.int64)
        length = (len(symbols) - 1) // streams
        if length < 1:
            return
        inputs = symbols[: streams * length].reshape(streams, length)
        targets = symbols[1 : streams * length + 1].reshape(streams, length)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        windows = -(-length // window)
        passes = max(1, -(-updates // windows))
        steps, total = 0, passes * windows
        for _ in range(passes):
            h = np.zeros((streams, self.size), np.float32)
            for at in range(0, length, window):
                steps += 1
                slopes, h = self._slopes(inputs[:, at : at + window], targets[:, at : at + window], h)
                speed = rate * (1 - 0.9 * steps / total)
                for k, slope in slopes.items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope * slope - square[k])
                    self.weights[k] += speed * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-6)

    def _slopes(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray):
        p, n, steps = self.weights, self.size, []
        for t in range(inputs.shape[1]):
            h = h * (inputs[:, t] != self.end)[:, None]  # a new document starts from nothing
            before, (h, *inner) = h, self._step(inputs[:, t], h)
            steps.append((before, h, *inner))
        _, slopes, back = self._output(np.concatenate([s[1] for s in steps]), targets.T.ravel(), learn=True)
        back = back.reshape(len(steps), len(inputs), n)
        slopes |= {"x": np.zeros_like(p["x"]), "u": np.zeros_like(p["u"]), "g": np.zeros_like(p["g"])}
        later, all_a = np.zeros_like(h), np.zeros((len(steps), len(inputs), 3 * n), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            before, _, z, r, g, new = steps[t]
            d = back[t] + later
            d_new = d * (1 - z) * (1 - new * new)
            a = np.concatenate((d * (before - new) * z * (1 - z), d_new * g * r * (1 - r), d_new * r), axis=1)
            slopes["u"] += before.T @ a
            slopes["g"] += a[:, 2 * n :].sum(0)
            later = (d * z + a @ p["u"].T) * (inputs[:, t] != self.end)[:, None]
            all_a[t, :, : 2 * n], all_a[t, :, 2 * n :] = a[:, : 2 * n], d_new
        symbols = inputs.T.ravel()
        order = np.argsort(symbols, kind="stable")
        own, first = np.unique(symbols[order], return_index=True)
        slopes["x"][own] = np.add.reduceat(all_a.reshape(-1, 3 * n)[order], first)
        return {k: v / inputs.size for k, v in slopes.items()}, h
