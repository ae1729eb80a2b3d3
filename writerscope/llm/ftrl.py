"""Logistic regression over hashed n-grams, trained with follow-the-regularised-leader updates.

Every coordinate has its own learning rate, and the L1 term leaves only
n-grams that carry evidence with a weight: a model is a few thousand numbers,
small enough to travel with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.ngrams import HASH_BITS
from writerscope.llm.texts import keyed_texts, slices

#: The index of the constant term.
BIAS = (1 << HASH_BITS) - 1


@dataclass(frozen=True)
class Ftrl:
    """Training settings: per-coordinate rate ``alpha`` and ``beta``, penalties ``l1`` and ``l2``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    epochs: int = 5


@dataclass(frozen=True)
class SparseModel:
    """The non-zero weights of a trained model and the n-grams they belong to."""

    indices: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[self.indices] = self.weights
        return table


def _weights(z, root_n, s: Ftrl):
    return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + root_n) / s.alpha + s.l2))


def fit(examples: list[tuple[int, np.ndarray]], settings: Ftrl) -> SparseModel:
    """Weights after ``epochs`` passes over (label, distinct indices) examples in a fixed shuffled order."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    for epoch in range(settings.epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            label, at = examples[i]
            root = np.sqrt(n[at])
            w = _weights(z[at], root, settings)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / settings.alpha * w
    w = _weights(z, np.sqrt(n), settings)
    kept = np.flatnonzero(w)
    return SparseModel(kept, w[kept])


def train(docs: DataFrame, labels: DataFrame, grams: Callable[[str], np.ndarray], max_examples: int,
          settings: Ftrl = Ftrl()) -> SparseModel:
    """Fit a model on documents with a 0/1 ``label``.

    ``labels`` has ``doc_id`` and ``label``; rows with a NULL label are left
    out.  At most about ``max_examples`` labelled documents are used, chosen
    by a hash of their id, so the labels can be broadcast and one task holds
    all examples.  Without any example every weight is 0.
    """
    labels = labels.where(F.col("label").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    share = max_examples / max(labels.count(), max_examples)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = keyed_texts(docs).join(F.broadcast(chosen), "doc_id")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, strings in slices(batches):
            found = [np.unique(np.append(grams(t), np.int32(BIAS))).astype("<i4").tobytes() for t in strings]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "grams"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(label, np.frombuffer(g, "<i4")) for b in batches
                    for label, g in zip(b.column("label").to_pylist(), b.column("grams").to_pylist())]
        model = fit(examples, settings)
        yield pa.RecordBatch.from_arrays([pa.array(model.indices, pa.int64()), pa.array(model.weights, pa.float64())],
                                         ["index", "weight"])

    examples = texts.mapInArrow(featurise, "doc_id long, label int, grams binary")
    rows = (examples.repartition(1).sortWithinPartitions("doc_id", "label", "grams")
            .mapInArrow(learn, "index long, weight double").collect())
    return SparseModel(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.float64))


def score(docs: DataFrame, model: SparseModel, grams: Callable[[str], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document: each distinct weighted n-gram of its text counts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for part, strings in slices(batches):
            sums = np.zeros(len(strings))
            for i, text in enumerate(strings):
                at = grams(text)
                sums[i] = weights[np.unique(at[weights[at] != 0])].sum(dtype=np.float64)
            p = 1.0 / (1.0 + np.exp(-np.clip(sums + weights[BIAS], -35, 35)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, score double")


ship_with_tasks(__name__)
