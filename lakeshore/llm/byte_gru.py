"""A bidirectional gated recurrent network over bytes, trained by backpropagation through time in numpy."""

from __future__ import annotations

import numpy as np

PAD = 32


def windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``length`` bytes, the last one padded with spaces, and the bytes used of each row."""
    counts = np.array([-(-len(t) // length) for t in texts], np.int64)
    data = np.frombuffer(b"".join(t.ljust(n * length, b" ") for t, n in zip(texts, counts.tolist(), strict=True)), np.uint8)
    used = np.full(int(counts.sum()), length, np.int64)
    full = counts > 0
    used[np.cumsum(counts)[full] - 1] = np.array([len(t) for t in texts], np.int64)[full] - (counts[full] - 1) * length
    return data.reshape(-1, length), used


class ByteGru:
    """Labels every byte of a window with one of ``n_labels``, from the bytes on both sides.

    Each direction has a table with every byte's input to the gates and a
    recurrent matrix; gates are stored as update, reset, candidate.
    """

    def __init__(self, n_labels: int, hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden = hidden
        self.weights = {name: rng.normal(0, scale, shape).astype(np.float32) for name, shape in {
            "in0": (256, 3 * hidden), "in1": (256, 3 * hidden), "re0": (hidden, 3 * hidden), "re1": (hidden, 3 * hidden),
            "out": (2 * hidden, n_labels), "bias": (n_labels,)}.items()}

    def _run(self, side: int, rows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden state at every position of ``rows`` (position first), and what training needs of each step."""
        h, table, recurrent = self.hidden, self.weights[f"in{side}"], self.weights[f"re{side}"]
        states, steps = np.empty((*rows.shape, h), np.float32), []
        state = np.zeros((rows.shape[1], h), np.float32)
        for t in self._positions(side, len(rows)):
            own, past = table[rows[t]], state @ recurrent
            gates = 0.5 + 0.5 * np.tanh(0.5 * (own[:, :2 * h] + past[:, :2 * h]))
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(own[:, 2 * h:] + reset * past[:, 2 * h:])
            steps.append((t, state, update, reset, candidate, past[:, 2 * h:]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states, steps

    @staticmethod
    def _positions(side: int, length: int) -> range:
        return range(length) if side == 0 else range(length - 1, -1, -1)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def label(self, rows: np.ndarray) -> np.ndarray:
        """Label probabilities at every position: an array (label, position, window).

        Computes what training computes, gate by gate in place, without keeping the steps.
        """
        h, turned = self.hidden, np.ascontiguousarray(rows.T)
        scores = np.zeros((len(self.weights["bias"]), *turned.shape), np.float32) + self.weights["bias"][:, None, None]
        for side in (0, 1):
            # half the argument of a tanh gives the gates' logistic function
            parts = [(np.ascontiguousarray(self.weights[f"in{side}"][:, k * h:(k + 1) * h]) * s,
                      np.ascontiguousarray(self.weights[f"re{side}"][:, k * h:(k + 1) * h]) * s) for k, s in enumerate(np.float32([0.5, 0.5, 1]))]
            out = np.ascontiguousarray(self.weights["out"][side * h:(side + 1) * h].T)
            state = np.zeros((turned.shape[1], h), np.float32)
            for t in self._positions(side, len(turned)):
                update, reset, candidate = (table.take(turned[t], 0) for table, _ in parts)
                for gate, (_, recurrent) in zip((update, reset), parts[:2], strict=True):
                    gate += state @ recurrent
                    np.tanh(gate, out=gate)
                    gate += 1
                    gate *= 0.5
                reset *= state @ parts[2][1]
                candidate += reset
                np.tanh(candidate, out=candidate)
                state -= candidate
                state *= update
                state += candidate
                scores[:, t] += out @ state.T
        np.exp(np.clip(scores, -30, 30, out=scores), out=scores)
        scores /= sum(scores)
        return scores

    def gradients(self, rows: np.ndarray, used: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over the used positions, and its gradient by backpropagation through time."""
        h, turned = self.hidden, np.ascontiguousarray(rows.T)
        runs = [self._run(side, turned) for side in (0, 1)]
        states = np.concatenate([r[0] for r in runs], 2)
        probabilities = self._probabilities(states)
        weight = (np.arange(len(turned))[:, None] < used) / used.sum()
        truth = np.arange(len(rows)), labels
        loss = -float((np.log(probabilities[:, truth[0], truth[1]] + 1e-9) * weight).sum())
        error = probabilities.copy()
        error[:, truth[0], truth[1]] -= 1
        error = (error * weight[..., None]).astype(np.float32)
        found = {"out": np.tensordot(states, error, ([0, 1], [0, 1])), "bias": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        for side, (_, steps) in enumerate(runs):
            recurrent = self.weights[f"re{side}"]
            own, to_table = np.zeros_like(recurrent), []
            carried = np.zeros((len(rows), h), np.float32)
            for t, state, update, reset, candidate, past in reversed(steps):
                d = back[t, :, side * h:(side + 1) * h] + carried
                d_candidate = d * (1 - update) * (1 - candidate ** 2)
                d_update = d * (state - candidate) * update * (1 - update)
                d_reset = d_candidate * past * reset * (1 - reset)
                to_table.append(np.concatenate([d_update, d_reset, d_candidate], 1))
                to_past = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
                own += state.T @ to_past
                carried = d * update + to_past @ recurrent.T
            seen = np.concatenate([turned[s[0]] for s in reversed(steps)])
            order = np.argsort(seen, kind="stable")
            present, first = np.unique(seen[order], return_index=True)
            inputs = np.zeros_like(self.weights[f"in{side}"])
            inputs[present] = np.add.reduceat(np.concatenate(to_table)[order], first)
            found[f"in{side}"], found[f"re{side}"] = inputs, own
        return loss, found

    def train(self, rows: np.ndarray, used: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 192, rate: float = 0.02,
              seed: int = 11) -> None:
        """Adam over random batches, each label drawn equally often."""
        rng = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in np.unique(labels)]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(own, batch // len(by_label) + 1) for own in by_label])
            _, gradient = self.gradients(rows[pick], used[pick], labels[pick])
            for k, g in gradient.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                self.weights[k] -= (pace * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
