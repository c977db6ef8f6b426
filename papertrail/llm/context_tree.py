"""Context-tree weighting over bytes.

Every byte is eight binary choices. For each context (the bytes before it, none
up to a full depth) and each choice, a Krichevsky-Trofimov estimate predicts the
next bit; the weighting mixes the estimates of all depths by how well each has
coded the training text. The tree has every context of the training text. Its
parts hang together only through the contexts of up to one byte, so each group
of contexts that end in the same two bytes is weighted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

DEPTH = 5
END = 255  # No byte of a UTF-8 text; it ends a text and fills the context before its start.
LOG_HALF = np.log(0.5)
MANY_GRAMS = 1 << 16


def gram_pieces(text: bytes, depth: int, piece: int) -> Iterator[np.ndarray]:
    """The byte grams of a text, at most ``piece`` at a time."""
    codes = np.frombuffer(bytes([END]) * depth + text + bytes([END]), np.uint8)
    for start in range(0, len(text) + 1, piece):
        part = codes[start : start + depth + piece].astype(np.int64)
        grams = part[depth:].copy()
        for k in range(1, depth + 1):
            grams |= part[depth - k : len(part) - k] << 8 * k
        yield grams


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, for positive numbers."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def bit_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each of the 255 binary choices of a byte went to 0 and to 1, from counts of bytes.

    Choice ``k`` has the choices ``2k`` and ``2k + 1`` below it; column 0 is unused.
    """
    sums = np.zeros((len(counts), 512))
    sums[:, 256:] = counts
    for level in range(7, -1, -1):
        below = sums[:, 2 << level : 4 << level]
        sums[:, 1 << level : 2 << level] = below[:, ::2] + below[:, 1::2]
    return sums[:, 0::2].copy()[:, :256], sums[:, 1::2].copy()[:, :256]


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov estimate: log probability of all choices made at a node, from how often each way was taken."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def code_length(counts: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov estimate of all 255 choices, from counts of bytes."""
    zeros, ones = bit_counts(counts)
    zeros[:, 0] = ones[:, 0] = 0
    return estimate(zeros, ones)


@dataclass
class Weights:
    """How contexts of one depth predict a 1 at each choice.

    ``stop`` is the chance of a 1 where training goes no deeper. Deeper contexts
    add to ``mixed``, and share out the weight ``left``.
    """

    stop: np.ndarray
    mixed: np.ndarray
    left: np.ndarray

    def take(self, rows: np.ndarray) -> Weights:
        return Weights(self.stop[rows], self.mixed[rows], self.left[rows])

    def descend(self, zeros: np.ndarray, ones: np.ndarray, odds: np.ndarray | float) -> Weights:
        """Weights of the next deeper contexts; ``odds`` tell how much better their own estimate codes than those below."""
        one = (ones + 0.5) / (zeros + ones + 1)
        share = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        # A context that training never saw adds nothing, so the longest one it saw decides.
        stop = np.where(zeros + ones > 0, self.mixed + self.left * one, self.stop)
        return Weights(stop, self.mixed + self.left * share * one, self.left * (1 - share))


def top_weights(counts: np.ndarray, below: np.ndarray) -> Weights:
    """Weights of the contexts of one byte, in one row per context and choice.

    ``counts`` has the counts of next bytes after each byte, ``below`` the log
    weights of the contexts of two bytes, summed over those that end in it.
    """
    own, root = code_length(counts), counts.sum(axis=0, keepdims=True)
    split = (np.logaddexp(own, below) + LOG_HALF).sum(axis=0)
    start = Weights(np.full((1, 256), 0.5), np.zeros((1, 256)), np.ones((1, 256)))
    weights = start.descend(*bit_counts(root), code_length(root) - split).descend(*bit_counts(counts), own - below)
    return Weights(weights.stop.ravel(), weights.mixed.ravel(), weights.left.ravel())


class Subtree:
    """The contexts of two and more bytes in some grams, for a few of a byte's eight choices.

    A node is a context with a choice in its lowest byte. Grams must come with
    all others whose contexts end in the same two bytes.
    """

    def __init__(self, gram: np.ndarray, n: np.ndarray, depth: int, choices: range):
        byte = gram & 255
        nodes = np.concatenate([gram - byte + (1 << k | byte >> 8 - k) for k in choices])
        self.bit = np.concatenate([byte >> 7 - k & 1 for k in choices])
        ones = np.tile(n, len(choices)) * self.bit
        zeros = np.tile(n, len(choices)) - ones
        self.levels, odds = [], 0.0
        for d in range(depth, 1, -1):
            # Nodes of one level up, and the place of each node's parent among them.
            nodes, parent = np.unique(nodes & ((1 << 8 * (d + 1)) - 1), return_inverse=True)
            zeros, ones = np.bincount(parent, zeros), np.bincount(parent, ones)
            own = estimate(zeros, ones)
            if d < depth:
                split = np.bincount(parent, weight)
                odds, weight = own - split, np.logaddexp(own, split) + LOG_HALF
            else:
                weight = own
            self.levels.append((parent, zeros, ones, odds))
        self.nodes, self.weight = nodes, weight

    def log_probabilities(self, top: Weights) -> np.ndarray:
        """Log10 probability of every gram's last byte, as far as these choices go."""
        weights = top.take(self.nodes & 0xFFFF)
        for parent, zeros, ones, odds in reversed(self.levels):
            weights = weights.descend(zeros, ones, odds).take(parent)
        return np.log10(np.where(self.bit, weights.stop, 1 - weights.stop))


def subtrees(gram: np.ndarray, n: np.ndarray, depth: int) -> Iterator[Subtree]:
    """All choices of some grams: together if the grams are few, else one by one, which bounds the memory."""
    step = 8 if len(gram) < MANY_GRAMS else 1
    for k in range(0, 8, step):
        yield Subtree(gram, n, depth, range(k, k + step))
