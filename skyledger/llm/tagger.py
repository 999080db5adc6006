"""A character tagger: bidirectional LSTM with a conditional random field over the tags, trained in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CHARACTERS = 97


def character_codes(windows: list[str]) -> np.ndarray:
    """A code for each character of equally long windows: printable ASCII as it is, line ends and others as one each."""
    points = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(windows), -1)
    return np.where((points >= 32) & (points < 127), points.astype(np.int64) - 32, np.where(points < 32, 95, 96))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights of the model; `fit` trains them and `decode` gives the best tags of windows."""

    def __init__(self, tags: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        shape = {"input": (2, CHARACTERS, 4 * HIDDEN), "state": (2, HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, tags), "bias": (tags,), "next": (tags, tags)}
        self.w = {k: (draw.normal(size=s) * (0.25 if k in ("input", "state", "out") else 0)).astype(np.float32) for k, s in shape.items()}
        self.w["input"][:, :, HIDDEN:2 * HIDDEN] += 1  # a gate that starts open lets memory last

    def _run(self, codes: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """States of one direction, in order of steps (steps x windows x HIDDEN)."""
        h = c = np.zeros((len(codes), HIDDEN), np.float32)
        states = np.empty((codes.shape[1], len(codes), HIDDEN), np.float32)
        for step in range(codes.shape[1]):
            gates = self.w["input"][side][codes[:, step]] + h @ self.w["state"][side]
            open_, new = _sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            before, memory = h, c
            c = open_[:, HIDDEN:2 * HIDDEN] * memory + open_[:, :HIDDEN] * new
            seen = np.tanh(c)
            h = open_[:, 2 * HIDDEN:] * seen
            states[step] = h
            if keep is not None:
                keep.append((before, memory, open_, new, seen))
        return states

    def _emissions(self, codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        forward = self._run(codes, 0, keep and keep[0])
        backward = self._run(codes[:, ::-1], 1, keep and keep[1])[::-1]
        states = np.concatenate([forward, backward], axis=2)
        return states, states @ self.w["out"] + self.w["bias"]

    def decode(self, windows: list[str]) -> np.ndarray:
        """The most likely tags of each window."""
        if not windows:
            return np.zeros((0, 0), np.int64)
        scores = self._emissions(character_codes(windows))[1]
        best, back = scores[0], []
        for step in scores[1:]:
            paths = best[:, :, None] + self.w["next"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for pointers in reversed(back):
            tags.append(pointers[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of a batch and its gradients."""
        keep: tuple[list, list] = ([], [])
        states, scores = self._emissions(codes, keep)
        steps, rows = len(scores), np.arange(len(codes))
        change = self.w["next"]
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            alpha.append(_log_sum(alpha[-1][:, :, None] + change, 1) + scores[t])
            beta.append(_log_sum(change + (scores[steps - t] + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha), np.stack(beta[::-1])
        total = _log_sum(alpha[-1], 1)
        gold = scores[np.arange(steps)[:, None], rows, tags.T].sum(axis=0) + change[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        slope = np.exp(alpha + beta - total[:, None])
        slope[np.arange(steps)[:, None], rows, tags.T] -= 1
        slope /= len(codes)
        pair = np.exp(alpha[:-1][:, :, :, None] + change + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        out = {k: np.zeros_like(v) for k, v in self.w.items()}
        out["next"] = pair.sum(axis=(0, 1)) / len(codes)
        np.add.at(out["next"], (tags[:, :-1], tags[:, 1:]), -1 / len(codes))
        out["bias"] = slope.sum(axis=(0, 1))
        out["out"] = states.reshape(-1, 2 * HIDDEN).T @ slope.reshape(-1, slope.shape[2])
        into = slope @ self.w["out"].T
        for side, order in ((0, codes), (1, codes[:, ::-1])):
            signal = into[:, :, :HIDDEN] if side == 0 else into[::-1, :, HIDDEN:]
            dh = dc = np.zeros((len(codes), HIDDEN), np.float32)
            slopes = np.empty((steps, len(codes), 4 * HIDDEN), np.float32)
            for step in range(steps - 1, -1, -1):
                _, memory, open_, new, seen = keep[side][step]
                i, f, o = open_[:, :HIDDEN], open_[:, HIDDEN:2 * HIDDEN], open_[:, 2 * HIDDEN:]
                dh = dh + signal[step]
                dc = dc + dh * o * (1 - seen ** 2)
                gates = np.concatenate([dc * new * i * (1 - i), dc * memory * f * (1 - f), dh * seen * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
                slopes[step] = gates
                dh, dc = gates @ self.w["state"][side].T, dc * f
            slopes = slopes.reshape(-1, 4 * HIDDEN)
            out["input"][side] = (order.T.reshape(-1, 1) == np.arange(CHARACTERS)).astype(np.float32).T @ slopes
            out["state"][side] = np.concatenate([kept[0] for kept in keep[side]]).T @ slopes
        return float((total - gold).mean()), out

    def fit(self, windows: list[str], tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 11) -> Tagger:
        """Adam over random batches."""
        codes, draw = character_codes(windows), np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(codes), batch)
            self.loss, slopes = self._gradients(codes[chosen], tags[chosen])
            size = max(1.0, np.sqrt(sum(float((g ** 2).sum()) for g in slopes.values())) / 5)
            for k, g in slopes.items():
                g = g / size
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                self.w[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self
