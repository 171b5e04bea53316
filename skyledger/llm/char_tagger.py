"""A character-level bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

CHARS = 98  # padding, printable ASCII, other letters, everything else


def encode(text: str) -> np.ndarray:
    """Characters as small numbers; padding is 0 and never made here."""
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.where((code >= 32) & (code < 127), code - 31, np.where(code >= 192, 96, 97))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class CharTagger:
    """Labels every character of equally long windows (arrays of :func:`encode`, padded)."""

    def __init__(self, labels: int, size: int = 24, width: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        init = lambda *s: rng.normal(0, (1 / s[0]) ** 0.5, s)
        self.size, self.labels = size, labels
        self.p = {"embed": rng.normal(0, 0.3, (CHARS, width)), "out": init(2 * size, labels),
                  "bias": np.zeros(labels), "move": np.zeros((labels, labels))}
        for way in "fb":  # forwards and backwards
            self.p |= {f"{way}x": init(width, 4 * size), f"{way}h": init(size, 4 * size),
                       f"{way}c": np.repeat([0.0, 1.0, 0.0, 0.0], size)}
        self.p = {name: value.astype(np.float32) for name, value in self.p.items()}

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, k = len(x), x.shape[1], self.size
        given = x @ self.p[f"{way}x"] + self.p[f"{way}c"]
        h, c, kept = np.zeros((n, k), np.float32), np.zeros((n, k), np.float32), []
        out = np.empty((n, steps, k), np.float32)
        for t in range(steps):
            z = given[:, t] + h @ self.p[f"{way}h"]
            gates, new = _sigmoid(z[:, :3 * k]), np.tanh(z[:, 3 * k:])
            i, f, o = gates[:, :k], gates[:, k:2 * k], gates[:, 2 * k:]
            before, last = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = out[:, t] = o * squashed
            kept.append((i, f, o, new, before, last, squashed))
        return out, kept

    def _back(self, way: str, x: np.ndarray, kept: list, d_out: np.ndarray, grad: dict) -> np.ndarray:
        dh, dc, dz = 0.0, 0.0, np.empty((*x.shape[:2], 4 * self.size), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, new, before, last, squashed = kept[t]
            dh = dh + d_out[:, t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz[:, t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f),
                                       dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 1)
            dh, dc = dz[:, t] @ self.p[f"{way}h"].T, dc * f
        before_each = np.stack([step[5] for step in kept], 1)
        grad[f"{way}h"] = np.tensordot(before_each, dz, ((0, 1), (0, 1)))
        grad[f"{way}x"] = np.tensordot(x, dz, ((0, 1), (0, 1)))
        grad[f"{way}c"] = dz.sum((0, 1))
        return dz @ self.p[f"{way}x"].T

    def _scores(self, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
        x = self.p["embed"][chars]
        ahead, kept_f = self._run("f", x)
        behind, kept_b = self._run("b", x[:, ::-1])
        both = np.concatenate([ahead, behind[:, ::-1]], 2)
        return both @ self.p["out"] + self.p["bias"], (x, both, kept_f, kept_b)

    def _gradients(self, chars: np.ndarray, truth: np.ndarray) -> dict:
        score, (x, both, kept_f, kept_b) = self._scores(chars)
        n, steps, rows = len(chars), chars.shape[1], np.arange(len(chars))[:, None]
        # Sums over all label sequences, scaled to 1 at every character.
        fit = np.exp(score - score.max(2, keepdims=True))
        move, a, b = np.exp(self.p["move"]), np.empty_like(fit), np.ones_like(fit)
        for t in range(steps):
            a[:, t] = (a[:, t - 1] @ move if t else 1.0) * fit[:, t]
            a[:, t] /= a[:, t].sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            b[:, t] = (fit[:, t + 1] * b[:, t + 1]) @ move.T
            b[:, t] /= b[:, t].sum(1, keepdims=True)
        # The likelihood's gradient is what the model expects less what is true.
        d = a * b
        d /= d.sum(2, keepdims=True)
        after = fit[:, 1:] * b[:, 1:]
        weight = 1 / np.einsum("ntj,ntj->nt", a[:, :-1] @ move, after)
        d_move = move * np.tensordot(a[:, :-1] * weight[..., None], after, ((0, 1), (0, 1)))
        d[rows, np.arange(steps), truth] -= 1
        np.add.at(d_move, (truth[:, :-1], truth[:, 1:]), -1)
        d, grad = d / n, {"move": d_move / n}
        grad["out"], grad["bias"] = np.tensordot(both, d, ((0, 1), (0, 1))), d.sum((0, 1))
        d_both = d @ self.p["out"].T
        dx = self._back("f", x, kept_f, d_both[:, :, :self.size], grad)
        dx += self._back("b", x[:, ::-1], kept_b, d_both[:, ::-1, self.size:], grad)[:, ::-1]
        grad["embed"] = np.zeros_like(self.p["embed"])
        np.add.at(grad["embed"], chars, dx)
        return grad

    def fit(self, chars: np.ndarray, truth: np.ndarray, steps: int = 600, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        m = {k: 0 * v for k, v in self.p.items()}
        v = {k: 0 * v for k, v in self.p.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, len(chars), batch)
            grad = self._gradients(chars[at], truth[at])
            norm = sum((g ** 2).sum() for g in grad.values()) ** 0.5
            for k, g in grad.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                self.p[k] = self.p[k] - rate * (1 - step / (steps + 1)) * (
                    m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each window."""
        score, _ = self._scores(chars)
        best, back = score[:, 0], []
        for t in range(1, chars.shape[1]):
            ways = best[:, :, None] + self.p["move"]
            back.append(ways.argmax(1))
            best = ways.max(1) + score[:, t]
        labels = [best.argmax(1)]
        for ways in reversed(back):
            labels.append(ways[np.arange(len(chars)), labels[-1]])
        return np.stack(labels[::-1], 1)
