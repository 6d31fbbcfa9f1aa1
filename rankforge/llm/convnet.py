"""A small convolutional network over bytes, trained and applied in numpy.

Filters of several widths slide over a window of bytes, each keeps its largest
response, and a softmax layer reads these. A filter's response is a sum of table
entries, one for each byte it covers, so no convolution is ever multiplied out.
"""

from __future__ import annotations

import numpy as np

#: Windows evaluated at once; their responses stay in the processor's cache.
_CHUNK = 64


class ByteConvNet:
    """Classifier of byte windows with equal lengths, shape (n, length)."""

    def __init__(self, classes: int, widths: tuple[int, ...] = (2, 3, 4), filters: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.widths = np.repeat(sorted(widths, reverse=True), filters)
        scale = 1 / np.sqrt(self.widths)
        #: tables[k] has the weight of byte k of each filter that is wide enough.
        self.tables = [
            (rng.normal(size=(256, n)) * scale[:n]).astype(np.float32)
            for k in range(max(widths))
            if (n := int((self.widths > k).sum()))
        ]
        self.bias = np.zeros(len(self.widths), np.float32)
        self.out = (rng.normal(size=(len(self.widths), classes)) * 0.1).astype(np.float32)
        self.out_bias = np.zeros(classes, np.float32)

    def weights(self) -> list[np.ndarray]:
        """All weights, as the arrays that the network itself uses."""
        return [*self.tables, self.bias, self.out, self.out_bias]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        count = windows.shape[1] - len(self.tables) + 1
        total = self.tables[0][windows[:, :count]]
        for k, table in enumerate(self.tables[1:], 1):
            total[:, :, : table.shape[1]] += table[windows[:, k : k + count]]
        return total

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [
            np.maximum(self._responses(windows[at : at + _CHUNK]).max(axis=1) + self.bias, 0) @ self.out + self.out_bias
            for at in range(0, len(windows), _CHUNK)
        ]
        return np.concatenate(parts) if parts else np.empty((0, len(self.out_bias)), np.float32)

    def moments(self) -> list[np.ndarray]:
        """What Adam remembers of the gradients, before the first step: both moments, then the number of steps."""
        return [*(np.zeros_like(w) for w in self.weights() * 2), np.zeros(1)]

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0,
        moments: list[np.ndarray] | None = None,
    ) -> ByteConvNet:
        """Minimise the cross entropy by Adam over shuffled batches. Given moments are continued in place."""
        rng = np.random.default_rng(seed)
        weights = self.weights()
        *both, step = moments or self.moments()
        first, second = both[: len(weights)], both[len(weights) :]
        for epoch in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), _CHUNK):
                own = order[at : at + _CHUNK]
                grads = self._gradients(windows[own], labels[own])
                step += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step[0]) / (1 - 0.9 ** step[0])
                for w, g, m, v in zip(weights, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= pace * m / (np.sqrt(v) + 1e-7)
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        responses = self._responses(windows)
        at = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + self.bias
        active = np.maximum(pooled, 0)
        error = softmax(active @ self.out + self.out_bias)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.out.T) * (pooled > 0)
        tables = []
        rows = np.arange(len(windows))[:, None]
        for k, table in enumerate(self.tables):
            n = table.shape[1]
            grad = np.zeros_like(table)
            np.add.at(grad, (windows[rows, at[:, :n] + k], np.arange(n)[None, :]), back[:, :n])
            tables.append(grad)
        return [*tables, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)
