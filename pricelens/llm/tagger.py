"""A character tagger: a bidirectional LSTM whose labels are tied by CRF transitions, in numpy.

Arrays run over time first, then over the texts of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class Tagger:
    """Weights by name; ``units`` is the size of the state in each direction."""

    weights: dict[str, np.ndarray]
    units: int

    @classmethod
    def new(cls, symbols: int, labels: int, units: int, seed: int) -> Tagger:
        """An untrained tagger."""
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) * 0.2).astype(np.float32)

        weights = {"out": draw(2 * units, labels), "bias": draw(labels), "next": draw(labels, labels)}
        for way in ("forth", "back"):
            weights |= {f"{way}_in": draw(symbols, 4 * units), f"{way}_state": draw(units, 4 * units)}
            weights[f"{way}_in"][:, units : 2 * units] += 1  # remember by default
        return cls(weights, units)

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over time, and what the backward pass needs."""
        n, state_in = self.units, self.weights[f"{way}_state"]
        given = self.weights[f"{way}_in"][x]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.empty((len(x), x.shape[1], n), np.float32), []
        for t in range(len(x)):
            z = given[t] + h @ state_in
            gates, fresh = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before = c
            c = gates[:, n : 2 * n] * c + gates[:, :n] * fresh
            seen = np.tanh(c)
            kept.append((gates, fresh, before, seen, h))
            h = gates[:, 2 * n :] * seen
            states[t] = h
        return states, kept

    def _learn(self, way: str, x: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights, given those of its states."""
        n, state_in = self.units, self.weights[f"{way}_state"]
        changes = np.empty((*x.shape, 4 * n), np.float32)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            gates, fresh, before, seen, _ = kept[t]
            dh = dh + slope[t]
            dc = dc + dh * gates[:, 2 * n :] * (1 - seen**2)
            dgates = np.concatenate([dc * fresh, dc * before, dh * seen], 1) * gates * (1 - gates)
            dz = np.concatenate([dgates, dc * gates[:, :n] * (1 - fresh**2)], 1)
            changes[t] = dz
            dh, dc = dz @ state_in.T, dc * gates[:, n : 2 * n]
        before = np.concatenate([step[4] for step in kept])
        flat, given = changes.reshape(-1, 4 * n), np.eye(len(self.weights[f"{way}_in"]), dtype=np.float32)[x.ravel()]
        return {f"{way}_in": given.T @ flat, f"{way}_state": before.T @ flat}

    def _states(self, way: str, x: np.ndarray, running: np.ndarray) -> np.ndarray:
        """States of one direction; of the columns, longest first, only ``running[t]`` go on at step t."""
        n = self.units
        scale = np.repeat(np.array([0.5, 1], np.float32), [3 * n, n])  # sigmoid(z) is (1 + tanh(z / 2)) / 2
        given, state_in = self.weights[f"{way}_in"] * scale, self.weights[f"{way}_state"] * scale
        h, c = np.zeros((2, x.shape[1], n), np.float32)
        states = np.zeros((*x.shape, n), np.float32)
        for t, k in enumerate(running):
            z = h[:k] @ state_in
            z += given[x[t, :k]]
            np.tanh(z, out=z)
            gates, memory = z[:, : 3 * n], c[:k]
            gates *= 0.5
            gates += 0.5
            memory *= gates[:, n : 2 * n]
            memory += gates[:, :n] * z[:, 3 * n :]
            np.tanh(memory, out=h[:k])
            h[:k] *= gates[:, 2 * n :]
            states[t, :k] = h[:k]
        return states

    def emissions(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """How well each label fits each character by itself, for lines of any lengths."""
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        sizes = np.array([len(lines[i]) for i in order])
        x = np.zeros((2, sizes[0], len(lines)), np.int64)
        for column, i in enumerate(order):
            x[0, : len(lines[i]), column] = lines[i]
            x[1, : len(lines[i]), column] = lines[i][::-1]
        running = np.searchsorted(-sizes, -np.arange(sizes[0]))
        forth = self._states("forth", x[0], running) @ self.weights["out"][: self.units] + self.weights["bias"]
        back = self._states("back", x[1], running) @ self.weights["out"][self.units :]
        found = [np.zeros(0)] * len(lines)
        for column, (i, size) in enumerate(zip(order, sizes, strict=True)):
            found[i] = forth[:size, column] + back[:size, column][::-1]
        return found

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of the labels, and its gradients."""
        forth, kept = self._run("forth", x)
        back, kept_back = self._run("back", x[::-1])
        states = np.concatenate([forth, back[::-1]], 2)
        fit, step = states @ self.weights["out"] + self.weights["bias"], self.weights["next"]
        size, batch = len(x), x.shape[1]
        ahead, behind = np.zeros_like(fit), np.zeros_like(fit)
        ahead[0] = fit[0]
        for t in range(1, size):
            ahead[t] = fit[t] + _log_sum(ahead[t - 1][:, :, None] + step, 1)
            behind[-t - 1] = _log_sum((fit[-t] + behind[-t])[:, None, :] + step, 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(
            ahead[:-1, :, :, None] + step + (fit[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
        ).sum((0, 1))
        np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
        at = np.ogrid[:size, :batch]
        truth = fit[at[0], at[1], labels].sum(0) + step[labels[:-1], labels[1:]].sum(0)
        slope[at[0], at[1], labels] -= 1
        slope = (slope / (batch * size)).astype(np.float32)
        found = {
            "out": np.einsum("tbs,tbl->sl", states, slope),
            "bias": slope.sum((0, 1)),
            "next": pairs / (batch * size),
        }
        under = slope @ self.weights["out"].T
        found |= self._learn("forth", x, kept, under[:, :, : self.units])
        found |= self._learn("back", x[::-1], kept_back, under[::-1, :, self.units :])
        return float((total - truth).mean() / size), found

    def train(self, x: np.ndarray, labels: np.ndarray, steps: int, batch: int, rate: float, seed: int) -> None:
        """Fits the weights to labelled texts of one length (texts in rows)."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            _, slopes = self.gradients(x[rows].T, labels[rows].T)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - now * change).astype(np.float32)

    def decode(self, fit: np.ndarray) -> np.ndarray:
        """The most likely labels as a whole, for the emissions of one text."""
        step, score = self.weights["next"], fit[0]
        came = np.empty((len(fit), fit.shape[1]), np.int8)
        for t in range(1, len(fit)):
            ways = score[:, None] + step
            came[t] = ways.argmax(0)
            score = ways.max(0) + fit[t]
        labels = np.empty(len(fit), np.int64)
        labels[-1] = score.argmax()
        for t in range(len(fit) - 1, 0, -1):
            labels[t - 1] = came[t, labels[t]]
        return labels
