"""A character tagger in numpy: bidirectional LSTM with conditional-random-field transitions.

A text is cut into windows of one length.  Every character gets one of the tags outside, begin and inside of each
kind of span; the transitions between tags are learned with the rest, and a window is decoded by Viterbi search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WINDOW = 64
_OTHER, _LETTER, _CHARACTERS = 96, 97, 98


def encode(text: str) -> np.ndarray:
    """A small number for each character: ASCII signs apart, other letters and other signs together, 0 for none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points > 191, _LETTER, _OTHER)).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name, and the kinds of spans; tags are 0 outside, 2k+1 at the begin of kind k and 2k+2 inside it."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, dict]:
        """Scores (character, window, tag) of windows (window, character), and what training needs of the way there."""
        w = self.weights
        there = windows.T
        ids = np.stack([there, there[::-1]])
        seen = (ids > 0)[..., None].astype(np.float32)
        inputs = w["embed"][ids]
        gates = inputs @ w["input"][:, None] + w["bias"][:, None, None]
        length, count, size = there.shape[0], there.shape[1], w["hidden"].shape[1]
        h = np.zeros((length + 1, 2, count, size), np.float32)
        c, acts, squashed = np.zeros_like(h), np.empty((length, 2, count, 4 * size), np.float32), np.empty_like(h[1:])
        for t in range(length):
            z = gates[:, t] + h[t] @ w["hidden"]
            z[..., :3 * size] = _sigmoid(z[..., :3 * size])
            z[..., 3 * size:] = np.tanh(z[..., 3 * size:])
            i, f, o, g = np.split(z, 4, axis=-1)
            c[t + 1] = (f * c[t] + i * g) * seen[:, t]
            squashed[t] = np.tanh(c[t + 1])
            h[t + 1] = o * squashed[t]
            acts[t] = z
        both = np.concatenate([h[1:, 0], h[:0:-1, 1]], axis=-1)
        return both @ w["out"] + w["out_bias"], {"ids": ids, "seen": seen, "inputs": inputs, "h": h, "c": c, "acts": acts,
                                                 "squashed": squashed, "both": both}

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of each window, and by how much each character's tag scores above outside."""
        scores, _ = self._run(windows)
        best, back = scores[0] + self.weights["first"], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.weights["next"]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + step
        tags, row = [best.argmax(axis=1)], np.arange(len(windows))
        for ways in reversed(back):
            tags.append(ways[row, tags[-1]])
        tags = np.stack(tags[::-1], axis=1)
        by_window = scores.transpose(1, 0, 2)
        return tags, np.take_along_axis(by_window, tags[..., None], 2)[..., 0] - by_window[..., 0]

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags, and its gradient for every weight."""
        w, (scores, past) = self.weights, self._run(windows)
        length, count, _ = scores.shape
        row, want = np.arange(count), tags.T
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0] + w["first"]
        for t in range(1, length):
            forward[t] = _log_sum(forward[t - 1][:, :, None] + w["next"], 1) + scores[t]
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(w["next"] + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        share = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + w["next"] + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        reached = w["first"][want[0]].sum() + w["next"][want[:-1], want[1:]].sum() + np.take_along_axis(scores, want[..., None], 2).sum()
        np.subtract.at(pairs, (want[:-1], want[1:]), 1)
        share[np.arange(length)[:, None], row, want] -= 1
        share /= count
        out = {"next": pairs / count, "first": share[0].sum(axis=0), "out_bias": share.sum(axis=(0, 1)),
               "out": np.tensordot(past["both"], share, ((0, 1), (0, 1)))}

        size = w["hidden"].shape[1]
        above = share @ w["out"].T
        above = np.stack([above[..., :size], above[::-1, :, size:]], axis=1)
        d_h, d_c, d_gates = np.zeros_like(above[0]), np.zeros_like(above[0]), np.empty_like(past["acts"])
        turned = w["hidden"].transpose(0, 2, 1)
        for t in range(length - 1, -1, -1):
            i, f, o, g = np.split(past["acts"][t], 4, axis=-1)
            d_h = d_h + above[t]
            d_c = (d_c + d_h * o * (1 - past["squashed"][t] ** 2)) * past["seen"][:, t]
            d_gates[t] = np.concatenate([d_c * g * i * (1 - i), d_c * past["c"][t] * f * (1 - f),
                                         d_h * past["squashed"][t] * o * (1 - o), d_c * i * (1 - g * g)], axis=-1)
            d_c, d_h = d_c * f, d_gates[t] @ turned
        sides = [(past["h"][:-1, k].reshape(-1, size), d_gates[:, k].reshape(-1, 4 * size)) for k in (0, 1)]
        out["hidden"] = np.stack([h.T @ d for h, d in sides])
        out["bias"] = np.stack([d.sum(axis=0) for _, d in sides])
        out["input"] = np.stack([past["inputs"][k].reshape(len(d), -1).T @ d for k, (_, d) in enumerate(sides)])
        out["embed"] = np.zeros_like(w["embed"])
        for k, (_, d) in enumerate(sides):
            np.add.at(out["embed"], past["ids"][k].ravel(), d @ w["input"][k].T)
        return float((total.sum() - reached) / count), out


def fit_tagger(texts: Sequence[str], spans: Sequence[Sequence[tuple[str, int, int]]], kinds: tuple[str, ...], steps: int = 400,
               hidden: int = 20, embedding: int = 12, rate: float = 0.01, batch: int = 64, seed: int = 7) -> Tagger:
    """Learn from texts of at most ``WINDOW`` characters with their spans (kind, start, end)."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
    labels = 1 + 2 * len(kinds)
    weights = {"embed": draw(_CHARACTERS, embedding) * 5, "input": draw(2, embedding, 4 * hidden), "hidden": draw(2, hidden, 4 * hidden),
               "bias": np.zeros((2, 4 * hidden), np.float32), "out": draw(2 * hidden, labels), "out_bias": np.zeros(labels, np.float32),
               "first": np.zeros(labels, np.float32), "next": np.zeros((labels, labels), np.float32)}
    weights["bias"][:, hidden:2 * hidden] = 1
    for k in range(len(kinds)):  # the inside of a kind follows only its begin or inside
        weights["next"][[t for t in range(labels) if t not in (2 * k + 1, 2 * k + 2)], 2 * k + 2] = weights["first"][2 * k + 2] = -1e4
    windows, tags = np.zeros((len(texts), WINDOW), np.int16), np.zeros((len(texts), WINDOW), np.int64)
    for row, (text, found) in enumerate(zip(texts, spans)):
        windows[row, :len(text)] = encode(text)
        for kind, start, end in found:
            tags[row, start:end] = 2 * kinds.index(kind) + 2
            tags[row, start] -= 1
    model, mean, spread = Tagger(kinds, weights), {}, {}
    for step in range(1, steps + 1):
        part = rng.integers(0, len(texts), batch)
        _, slopes = model.gradients(windows[part], tags[part])
        norm = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
        for name, slope in slopes.items():
            slope = slope * min(1.0, 5 / max(norm, 1e-9))
            mean[name] = 0.9 * mean.get(name, 0) + 0.1 * slope
            spread[name] = 0.99 * spread.get(name, 0) + 0.01 * slope * slope
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return model
