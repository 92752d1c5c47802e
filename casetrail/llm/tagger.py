"""A character tagger in numpy: a bidirectional LSTM below a linear-chain CRF."""

from __future__ import annotations

import numpy as np

CHARS = 130  # padding, ASCII, everything else


def codes(text: str) -> np.ndarray:
    """A number for each character: ASCII as itself plus one, all others alike."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, CHARS - 2).astype(np.int64) + 1


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _lse(x, axis):
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Arrays are (time, window, ...); parameters of the backward direction end in 1."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        new = lambda *shape: random.normal(0, 1 / np.sqrt(hidden), shape)
        self.hidden, self.tags = hidden, tags
        self.p = {"out": new(2 * hidden, tags), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for d in "01":
            self.p |= {f"in{d}": new(CHARS, 4 * hidden), f"own{d}": new(hidden, 4 * hidden), f"gate{d}": np.zeros(4 * hidden)}

    def _lstm(self, x: np.ndarray, d: str) -> tuple:
        H = self.hidden
        given, own = self.p[f"in{d}"][x] + self.p[f"gate{d}"], self.p[f"own{d}"]
        h = c = np.zeros((x.shape[1], H))
        states = []
        for t in range(len(x)):
            z = given[t] + h @ own
            s, g = _sigmoid(z[:, :3 * H]), np.tanh(z[:, 3 * H:])
            before, c = (h, c), s[:, H:2 * H] * c + s[:, :H] * g
            h = s[:, 2 * H:] * np.tanh(c)
            states.append((*before, s, g, c, h))
        return np.stack([s[-1] for s in states]), states

    def _back(self, x: np.ndarray, d: str, states: list, grad: np.ndarray, to: dict) -> None:
        H, own = self.hidden, self.p[f"own{d}"]
        dh = dc = np.zeros_like(grad[0])
        gates = np.empty((*x.shape, 4 * H))
        for t in reversed(range(len(x))):
            h0, c0, s, g, c, _ = states[t]
            i, f, o, tc = s[:, :H], s[:, H:2 * H], s[:, 2 * H:], np.tanh(c)
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.hstack([dc * g, dc * c0, dh * tc]) * s * (1 - s)
            dz = np.hstack([dz, dc * i * (1 - g * g)])
            gates[t] = dz
            to[f"own{d}"] += h0.T @ dz
            to[f"gate{d}"] += dz.sum(0)
            dh, dc = dz @ own.T, dc * f
        to[f"in{d}"] += np.eye(CHARS)[x.ravel()].T @ gates.reshape(-1, 4 * H)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag at each place, without the CRF's moves."""
        both = np.concatenate([self._lstm(x, "0")[0], self._lstm(x[::-1], "1")[0][::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Most likely tags."""
        e, moves = self.scores(x), self.p["moves"]
        best, come = e[0], []
        for t in range(1, len(e)):
            ways = best[:, :, None] + moves
            come.append(ways.argmax(1))
            best = ways.max(1) + e[t]
        tags = [best.argmax(1)]
        for back in reversed(come):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.stack(tags[::-1])

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of tags y, and its gradient."""
        T, N = x.shape
        a, sa = self._lstm(x, "0")
        b, sb = self._lstm(x[::-1], "1")
        both, moves = np.concatenate([a, b[::-1]], axis=2), self.p["moves"]
        e = both @ self.p["out"] + self.p["bias"]
        forward, backward = [e[0]], [np.zeros_like(e[0])]
        for t in range(1, T):
            forward.append(_lse(forward[-1][:, :, None] + moves, 1) + e[t])
            backward.append(_lse(moves + (e[T - t] + backward[-1])[:, None, :], 2))
        backward.reverse()
        total = _lse(forward[-1], 1)
        to = {k: np.zeros_like(v) for k, v in self.p.items()}
        de = np.exp(np.stack(forward) + np.stack(backward) - total[:, None])
        place = np.ogrid[:T, :N]
        gold = e[place[0], place[1], y].sum(0) + moves[y[:-1], y[1:]].sum(0)
        de[place[0], place[1], y] -= 1
        for t in range(1, T):
            to["moves"] += np.exp(forward[t - 1][:, :, None] + moves + (e[t] + backward[t])[:, None, :] - total[:, None, None]).sum(0)
        np.add.at(to["moves"], (y[:-1], y[1:]), -1)
        to["out"] = np.einsum("tnh,tnk->hk", both, de)
        to["bias"] = de.sum((0, 1))
        dh = de @ self.p["out"].T
        self._back(x, "0", sa, dh[:, :, :self.hidden], to)
        self._back(x[::-1], "1", sb, dh[::-1, :, self.hidden:], to)
        return float((total - gold).mean()), {k: v / N for k, v in to.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 16, batch: int = 128, rate: float = 0.03, seed: int = 0) -> float:
        """Adam steps over windows in random order; gives the last epoch's mean loss."""
        random, step, losses = np.random.default_rng(seed), 0, [0.0]
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for _ in range(epochs):
            order, losses = random.permutation(x.shape[1]), []
            for i in range(0, len(order), batch):
                loss, grad = self.gradient(x[:, order[i:i + batch]], y[:, order[i:i + batch]])
                losses.append(loss)
                step += 1
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return float(np.mean(losses))
