"""A small convolutional text classifier in numpy: embeddings, several filter widths, max pooling, softmax.

Texts are sequences of symbol numbers (bytes, hashed words) laid end to end in one
array, each followed by padding, so that no filter sees two of them. A filter of
width w adds one looked-up row per symbol it covers: the product of embedding and
filter weights is tabulated once per model, which leaves additions for each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: Symbols that one step of a prediction covers, if no sequence is longer.
BLOCK = 4096


@dataclass
class Sequences:
    """Sequences end to end: sequence i begins at ``starts[i]`` and includes its padding."""

    symbols: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def some(self, which: np.ndarray) -> "Sequences":
        first, last = self.starts[which], np.append(self.starts[1:], len(self.symbols))[which]
        sizes = last - first
        parts = [self.symbols[:0], *(self.symbols[a:b] for a, b in zip(first, last))]
        return Sequences(np.concatenate(parts), np.cumsum(sizes) - sizes)


class ConvNet:
    """``symbols`` numbers 0 .. symbols - 1; number ``symbols`` is the padding. Widths are sorted, widest first."""

    def __init__(self, symbols: int, dim: int, widths: tuple[int, ...], filters: int, classes: int, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.padding, self.filters, self.space = symbols, filters, None
        self.widths = sorted(widths, reverse=True)
        self.params = {"embedding": draw(symbols + 1, dim, scale=0.3)}
        self.params["embedding"][symbols] = 0
        for w in self.widths:
            self.params[f"filter{w}"] = draw(w, dim, filters, scale=(w * dim) ** -0.5)
        total = filters * len(widths)
        self.params |= {"bias": np.zeros(total, np.float32), "dense": draw(total, classes, scale=total**-0.5), "offset": np.zeros(classes, np.float32)}
        self.tabulate()

    def tabulate(self) -> None:
        """Row s of table k: what symbol s adds to every filter that covers it at place k."""
        p = self.params
        self.tables = [
            np.concatenate([p["embedding"] @ p[f"filter{w}"][k] for w in self.widths if w > k], axis=1)
            for k in range(self.widths[0])
        ]

    def respond(self, symbols: np.ndarray) -> np.ndarray:
        """Each filter's response at each place; the array is used again by the next call."""
        size = len(symbols)
        if self.space is None or len(self.space[0]) < size:
            self.space = [np.empty((size, t.shape[1]), np.float32) for t in self.tables]
        out = np.take(self.tables[0], symbols, axis=0, out=self.space[0][:size], mode="clip")
        for k, table in enumerate(self.tables[1:], 1):
            if size > k:
                out[:-k, : table.shape[1]] += np.take(table, symbols[k:], axis=0, out=self.space[k][: size - k], mode="clip")
        return out

    def pool(self, texts: Sequences) -> np.ndarray:
        """Each sequence's largest response of each filter, cut off at 0."""
        return np.maximum(np.maximum.reduceat(self.respond(texts.symbols), texts.starts, axis=0) + self.params["bias"], 0)

    def logits(self, texts: Sequences) -> np.ndarray:
        """Class scores of each sequence, computed in blocks that stay in the processor's cache."""
        ends = np.append(texts.starts[1:], len(texts.symbols))
        parts, i = [], 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(ends, texts.starts[i] + BLOCK, side="right")))
            start, end = texts.starts[i], ends[j - 1]
            parts.append(self.pool(Sequences(texts.symbols[start:end], texts.starts[i:j] - start)))
            i = j
        return np.concatenate(parts) @ self.params["dense"] + self.params["offset"]

    def gradients(self, texts: Sequences, targets: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        response = self.respond(texts.symbols)
        best = np.maximum.reduceat(response, texts.starts, axis=0)
        sizes = np.diff(np.append(texts.starts, len(texts.symbols)))
        places = np.where(response == np.repeat(best, sizes, axis=0), np.arange(len(response))[:, None], len(response))
        at = np.minimum.reduceat(places, texts.starts, axis=0)
        pooled = np.maximum(best + p["bias"], 0)
        error = softmax(pooled @ p["dense"] + p["offset"])
        error[np.arange(len(targets)), targets] -= 1
        error *= (weights / weights.sum())[:, None]
        back = (error @ p["dense"].T) * (pooled > 0)
        grads = {"dense": pooled.T @ error, "offset": error.sum(0), "bias": back.sum(0)}
        grads["embedding"] = np.zeros_like(p["embedding"])
        for i, w in enumerate(self.widths):
            part = slice(i * self.filters, (i + 1) * self.filters)
            grads[f"filter{w}"] = np.zeros_like(p[f"filter{w}"])
            for k in range(w):
                symbol = texts.symbols[np.minimum(at[:, part] + k, len(texts.symbols) - 1)]
                grads[f"filter{w}"][k] = np.einsum("sf,sfd->df", back[:, part], p["embedding"][symbol])
                np.add.at(grads["embedding"], symbol, back[:, part, None] * p[f"filter{w}"][k].T[None])
        grads["embedding"][self.padding] = 0
        return grads

    def __getstate__(self) -> dict:
        return self.__dict__ | {"space": None}

    def train(
        self, texts: Sequences, targets: np.ndarray, weights: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01
    ) -> "ConvNet":
        """Adam on batches drawn without replacement, with a rate that falls to 0."""
        random = np.random.default_rng(7)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        order = np.zeros(0, np.int64)
        for step in range(1, steps + 1):
            if len(order) < min(batch, len(texts)):
                order = random.permutation(len(texts))
            now, order = order[:batch], order[batch:]
            for k, g in self.gradients(texts.some(now), targets[now], weights[now]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.params[k] -= rate * (1 - step / (steps + 1)) * (move + 1e-4 * self.params[k])
            self.tabulate()
        return self


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
