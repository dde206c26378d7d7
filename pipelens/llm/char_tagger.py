"""A small bidirectional LSTM with CRF transitions over characters, in numpy.

It tags fixed-size windows of text. Characters are read as classes (digit,
letters, single punctuation marks), so one model serves all languages.
"""

from __future__ import annotations

import numpy as np

MARKS = "@.-_+()[]:/,;!?#*$%&|<>=\"'"
CLASSES = 6 + len(MARKS)


def char_classes(text: str) -> np.ndarray:
    """Class of each character: 0 padding, then other, space, digit, small letter, capital letter, and each mark."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(code, 128)]


_TABLE = np.ones(129, np.int64)
_TABLE[[9, 10, 11, 12, 13, 32]] = 2
_TABLE[48:58], _TABLE[97:123], _TABLE[65:91] = 3, 4, 5
_TABLE[[ord(m) for m in MARKS]] = np.arange(6, CLASSES)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharTagger:
    """Tags characters with one of ``tags`` classes."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        # "read" and "keep" hold the weights of both directions, the forward one first.
        self.p = {
            "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": draw(tags, tags),
            "read": draw(2 * CLASSES, 4 * hidden), "keep": draw(2, hidden, 4 * hidden),
        }
        self.p["read"][:, hidden : 2 * hidden] += 1  # open forget gates

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Hidden states (window, character, both directions), the inputs of both directions, and what learning needs."""
        h, (n, length) = self.hidden, x.shape
        both = np.stack([x.T, x[:, ::-1].T + CLASSES], axis=1)
        ready = self.p["read"][both]
        state = cell = np.zeros((2, n, h), np.float32)
        out, kept = np.empty((length, 2, n, h), np.float32), []
        for t in range(length):
            z = ready[t] + state @ self.p["keep"]
            z[:, :, : 3 * h] *= 0.5
            np.tanh(z, out=z)
            gate, new = 0.5 + 0.5 * z[:, :, : 3 * h], z[:, :, 3 * h :]
            before, last = cell, state
            cell = gate[:, :, h : 2 * h] * before + gate[:, :, :h] * new
            bent = np.tanh(cell)
            state = gate[:, :, 2 * h :] * bent
            out[t] = state
            kept.append((gate, new, before, last, bent))
        return np.concatenate([out[:, 0], out[::-1, 1]], axis=2).swapaxes(0, 1), both, kept

    def _learn_states(self, both: np.ndarray, kept: list, d_out: np.ndarray, grad: dict) -> None:
        h = self.hidden
        d_out = d_out.swapaxes(0, 1)
        d_out = np.stack([d_out[:, :, :h], d_out[::-1, :, h:]], axis=1)
        d_state = d_cell = np.zeros_like(d_out[0])
        changes = np.empty((*both.shape, 4 * h), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            gate, new, before, last, bent = kept[t]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * gate[:, :, 2 * h :] * (1 - bent * bent)
            dz = changes[t]
            dz[:, :, :h], dz[:, :, h : 2 * h], dz[:, :, 2 * h : 3 * h] = d_cell * new, d_cell * before, d_state * bent
            dz[:, :, : 3 * h] *= gate * (1 - gate)
            dz[:, :, 3 * h :] = d_cell * gate[:, :, :h] * (1 - new * new)
            grad["keep"] += last.swapaxes(1, 2) @ dz
            d_state, d_cell = dz @ self.p["keep"].swapaxes(1, 2), d_cell * gate[:, :, h : 2 * h]
        one_hot = (both.reshape(-1, 1) == np.arange(2 * CLASSES)).astype(np.float32)
        grad["read"] += one_hot.T @ changes.reshape(-1, 4 * h)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag for each character of the windows ``x``."""
        return self._states(x)[0] @ self.p["out"] + self.p["bias"]

    def _learn(self, x: np.ndarray, y: np.ndarray) -> dict:
        """Gradient of the mean negative log likelihood of the tag sequences ``y``."""
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        state, both, kept = self._states(x)
        score, step = state @ self.p["out"] + self.p["bias"], self.p["next"]
        n, length = x.shape
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + _sum_exp(ahead[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = _sum_exp(step + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        whole = _sum_exp(ahead[:, -1], 1)
        d_score = np.exp(ahead + back - whole[:, None, None])
        rows = np.arange(n)[:, None]
        d_score[rows, np.arange(length), y] -= 1
        pair = ahead[:, :-1, :, None] + step + (score[:, 1:] + back[:, 1:])[:, :, None, :] - whole[:, None, None, None]
        grad["next"] = np.exp(pair).sum((0, 1))
        np.subtract.at(grad["next"], (y[:, :-1], y[:, 1:]), 1)
        grad["out"] = state.reshape(-1, state.shape[2]).T @ d_score.reshape(-1, self.tags)
        grad["bias"] = d_score.sum((0, 1))
        self._learn_states(both, kept, d_score @ self.p["out"].T, grad)
        return {k: v / n for k, v in grad.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02, seed: int = 0) -> CharTagger:
        """Train on windows of character classes ``x`` and tags ``y`` with Adam; two thirds of each batch have spans."""
        rng = np.random.default_rng(seed)
        tagged = np.flatnonzero(y.any(axis=1))
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for k in range(1, steps + 1):
            pick = np.append(rng.choice(tagged, 2 * batch // 3), rng.integers(0, len(x), batch - 2 * batch // 3))
            grad = self._learn(x[pick], y[pick])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
            for name, g in grad.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                now = rate * (1 - k / (steps + 1)) / (1 - 0.9**k)
                self.p[name] = (self.p[name] - now * mean[name] / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-8)).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Most likely tag sequence of each window."""
        score = self.scores(x)
        best, back = score[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.p["next"]
            back.append(ways.argmax(1))
            best = ways.max(1) + score[:, t]
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
