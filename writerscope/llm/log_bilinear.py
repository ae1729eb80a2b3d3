"""A log-bilinear language model over a bounded set of symbols, in numpy.

Frequent words are symbols of their own; all other words share symbols by
their last two bytes.  The vectors of the two symbols before a word add up to
a prediction, whose product with each symbol's own vector gives the scores.
Noise-contrastive estimation trains the vectors without summing over symbols;
afterwards a few matrix products normalise all predictions at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from writerscope.functions.shipping import ship_with_tasks

#: The token that ends every text; no word holds a space.
END = b" "
DIMENSIONS = 16
#: Positions trained together, and noise symbols drawn for them.
BATCH, NOISE = 1024, 64
RATE = 0.1
#: Positions held in memory and shuffled before training.
CHUNK = 1 << 20
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def token_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text without the case of A-Z, then ``END``, in lists of bounded size."""
    start = 0
    while len(text) - start > BLOCK_BYTES and (space := _SPACE.search(text, start + BLOCK_BYTES)):
        yield text[start:space.start()].lower().split()
        start = space.end()
    yield text[start:].lower().split() + [END]


@dataclass(frozen=True)
class Vocabulary:
    """Common words with their ``counts`` and ``symbols``, and the symbols of all other words by ending.

    ``log_share`` is the part of a symbol's probability that a word with count
    c takes, without the factor c + 0.1 (0 and no factor for words that have a
    symbol to themselves).
    """

    index: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    endings: dict[bytes, int]
    masses: np.ndarray
    log_share: np.ndarray
    alone: int

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places among the common words (-1 for others) and symbols."""
        find = self.index.get
        at = np.array([find(w, -1) for w in words], np.int32)
        symbols = self.symbols.take(at)
        other, last = self.endings.get, len(self.masses) - 1
        rare = np.flatnonzero(at < 0)
        symbols[rare] = [other(words[i][-2:], last) for i in rare.tolist()]
        return at, symbols

    @property
    def end(self) -> int:
        return int(self.symbols[self.index[END]])


def contexts(symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; texts begin as if after ``end``."""
    one = np.concatenate([[end], symbols[:-1]]).astype(np.int16)
    two = np.concatenate([[end, end], symbols[:-2]])[:len(symbols)].astype(np.int16)
    return one, np.where(one == end, np.int16(end), two)


def initial_parameters(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the symbols as contexts at each distance, and as predictions with a constant term."""
    size = len(vocabulary.masses)
    values = np.random.default_rng(0).standard_normal((3 * size, DIMENSIONS)) * 0.1
    log_p = np.log(vocabulary.masses / vocabulary.masses.sum())
    return values[:2 * size].astype(np.float32), np.column_stack([values[2 * size:], log_p]).astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _descend(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradients: np.ndarray) -> None:
    """Add up the gradients of each row and move it, more slowly the more it has moved."""
    order = np.argsort(rows, kind="stable")
    rows = rows.take(order)
    starts = np.concatenate([[0], np.flatnonzero(rows[1:] != rows[:-1]) + 1])
    at = rows.take(starts)
    step = np.add.reduceat(gradients.take(order, 0), starts, axis=0)
    squares[at] += np.einsum("ij,ij->i", step, step) / step.shape[1]
    step *= (RATE / np.sqrt(squares.take(at)))[:, None]
    table[at] -= step


class Trainer:
    """Noise-contrastive training on a stream of texts."""

    def __init__(self, vocabulary: Vocabulary, seed: int):
        self.vocabulary, self.positions = vocabulary, 0
        self.before, self.after = initial_parameters(vocabulary)
        self._squares = np.ones(len(self.before), np.float32), np.ones(len(self.after), np.float32)
        share = vocabulary.masses / vocabulary.masses.sum()
        self._cumulative = np.cumsum(share)
        self._offset = np.log(share * NOISE).astype(np.float32)
        self._rng = np.random.default_rng(seed)
        self._held, self._size = [], 0

    def add(self, symbols: np.ndarray) -> None:
        self._held.append(np.stack([*contexts(symbols, self.vocabulary.end), symbols.astype(np.int16)]))
        self._size += len(symbols)
        if self._size >= CHUNK:
            self.flush()

    def flush(self) -> None:
        """Train on all positions held, in random order."""
        if self._size:
            examples = np.concatenate(self._held, axis=1)
            examples = examples[:, self._rng.permutation(self._size)]
            for start in range(0, self._size, BATCH):
                self._step(*examples[:, start:start + BATCH])
            self.positions += self._size
            self._held, self._size = [], 0

    def _step(self, one: np.ndarray, two: np.ndarray, word: np.ndarray) -> None:
        # Evenly spread draws: every batch sees frequent symbols in proportion.
        draws = (np.arange(NOISE) + self._rng.random()) / NOISE
        noise = np.minimum(np.searchsorted(self._cumulative, draws), len(self._cumulative) - 1).astype(np.int16)
        two = two + np.int16(len(self.after))
        guess = np.ones((len(word), DIMENSIONS + 1), np.float32)
        guess[:, :-1] = self.before.take(one, 0) + self.before.take(two, 0)
        real, false = self.after.take(word, 0), self.after.take(noise, 0)
        miss = _logistic(np.einsum("ij,ij->i", guess, real) - self._offset.take(word)) - 1
        hit = _logistic(guess @ false.T - self._offset.take(noise))
        pull = (hit @ false + miss[:, None] * real)[:, :-1]
        push = np.concatenate([miss[:, None] * guess, hit.T @ guess])
        _descend(self.before, self._squares[0], np.concatenate([one, two]), np.concatenate([pull, pull]))
        _descend(self.after, self._squares[1], np.concatenate([word, noise]), push)


class Predictions:
    """Natural log-probabilities of every symbol after every pair of symbols."""

    def __init__(self, before: np.ndarray, after: np.ndarray):
        size = len(after)
        vectors, constant = after[:, :-1], after[:, -1]
        self._one = before[:size] @ vectors.T
        self._two = before[size:] @ vectors.T + constant
        # The sum over symbols of exp(one + two) is itself a product of two matrices.
        top_one, top_two = self._one.max(1, keepdims=True), self._two.max(1, keepdims=True)
        self._norm = np.log(np.exp(self._one - top_one) @ np.exp(self._two - top_two).T) + top_one + top_two.T

    def log_probability(self, one: np.ndarray, two: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._one[one, symbols] + self._two[two, symbols] - self._norm[one, two]


ship_with_tasks(__name__)
