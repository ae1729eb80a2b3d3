"""Documents that contain benchmark passages, found by greedy string tiling.

A seed is a run of ``MIN_MATCH`` words that a document shares with a benchmark
item.  For every pair with a seed, the longest shared runs are marked one
after the other without overlap, so a passage is found in whatever order its
parts stand.  The share of the item's words that is marked decides, or one long run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.texts import keyed_texts, read_table, slices

#: Shortest shared run that counts, in words; items with fewer words must occur whole.
MIN_MATCH = 5
#: Share of an item's words that must be found in a document for the item to count as leaked.
MIN_COVERAGE = 0.5
#: A shared run of so many words is a leak, however small its share of the item.
LONG_RUN = 13
#: Benchmark characters that travel to the tasks at once; larger benchmarks take several passes.
BLOCK_CHARS = 8_000_000

_WORDS = re.compile(r"\w+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class RunningHashes:
    """Karp-Rabin hashes of all runs of one token sequence, at any length."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
        inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE, np.uint64)])
        mixed = tokens.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(31)
        self.sums = np.r_[np.uint64(0), np.cumsum(mixed * inverse[1:])]
        # Powers grow to the right; scaling by the run's end makes equal runs equal anywhere.

    def of(self, length: int) -> np.ndarray:
        if length >= len(self.sums):
            return np.empty(0, np.uint64)
        return (self.sums[length:] - self.sums[:-length]) * self.powers[length:]


def _shared_runs(item, text, hashes, free, length: int) -> list[tuple[int, int]]:
    """Starts of equal unmarked runs: for each start in ``item``, the first in ``text``."""
    starts = []
    for open_ in free:
        marked = np.r_[0, np.cumsum(~open_)]
        starts.append(np.flatnonzero(marked[length:] == marked[:-length]))
    a, b = starts
    if not len(a) or not len(b):
        return []
    in_item, in_text = hashes[0].of(length)[a], hashes[1].of(length)[b]
    order = np.argsort(in_text, kind="stable")
    at = np.minimum(np.searchsorted(in_text[order], in_item), len(b) - 1)
    same = in_text[order[at]] == in_item
    return [(i, j) for i, j in zip(a[same].tolist(), b[order[at[same]]].tolist())
            if (item[i:i + length] == text[j:j + length]).all()]


def tiled_words(item: np.ndarray, text: np.ndarray, shortest: int) -> tuple[int, int]:
    """How many tokens of ``item`` greedy string tiling covers with runs from ``text``, and the longest run."""
    free = np.ones(len(item), bool), np.ones(len(text), bool)
    hashes = RunningHashes(item), RunningHashes(text)
    longest, first = min(len(item), len(text)), 0
    while longest >= shortest:
        # If a run is shared, so are all shorter parts of it: the greatest length is found by halving.
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if _shared_runs(item, text, hashes, free, middle):
                low = middle
            else:
                high = middle - 1
        longest = low
        if low >= shortest:
            first = first or low
        for i, j in _shared_runs(item, text, hashes, free, low) if low >= shortest else []:
            if free[0][i:i + low].all() and free[1][j:j + low].all():
                free[0][i:i + low] = free[1][j:j + low] = False
    return int(np.count_nonzero(~free[0])), first


class Benchmark:
    """Items as word numbers, with the hashes of their seeds."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        seeds: dict[int, dict[int, set[int]]] = {}
        for item_id, text in rows:
            words = _WORDS.findall((text or "").lower())
            tokens = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
            length = min(MIN_MATCH, len(tokens))
            if length:
                for h in RunningHashes(tokens).of(length).tolist():
                    seeds.setdefault(length, {}).setdefault(h, set()).add(len(self.items))
                self.items.append((item_id, tokens))
        self.owners = seeds
        self.seeds = {length: np.array(sorted(s), np.uint64) for length, s in seeds.items()}

    def near(self, tokens: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs that share a seed; ``bounds`` are the ends of the joined texts."""
        pairs = set()
        for length, seeds in self.seeds.items():
            known = np.r_[0, np.cumsum(tokens == 0)]
            starts = np.flatnonzero(known[length:] == known[:-length])
            h = RunningHashes(tokens).of(length)[starts] if len(starts) else np.empty(0, np.uint64)
            hit = seeds[np.minimum(np.searchsorted(seeds, h), len(seeds) - 1)] == h
            texts = np.searchsorted(bounds, starts[hit], side="right")
            for text, seed in set(zip(texts.tolist(), h[hit].tolist())):
                pairs.update((text, item) for item in self.owners[length][seed])
        return pairs


def _leaks(benchmark: Benchmark, min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = benchmark.vocabulary.get
        for part, strings in slices(batches):
            # Words that no item has are 0, as is the gap after each text: no shared run crosses one.
            texts = [[number(w, 0) for w in _WORDS.findall(t.lower())] + [0] for t in strings]
            tokens = np.array([t for text in texts for t in text], np.int64)
            bounds = np.cumsum([len(t) for t in texts])
            ids, found = part.column("doc_id").to_pylist(), []
            for text, k in sorted(benchmark.near(tokens, bounds)):
                item_id, item = benchmark.items[k]
                own = np.array(texts[text], np.int64)
                covered, run_length = tiled_words(item, own, min(MIN_MATCH, len(item)))
                if covered >= min_coverage * len(item) or run_length >= LONG_RUN:
                    found.append((ids[text], item_id, covered / len(item)))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "coverage"])

    return run


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` of every benchmark item found in a document.

    An item counts as found from ``min_coverage`` of its words or a run of ``LONG_RUN`` words.
    Case, punctuation and spacing don't matter.  Texts and items that are NULL
    or have no words match nothing.  ``benchmark`` (``item_id``, ``text``) is sent to the
    tasks in blocks of bounded size, and each block is held against all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    texts = keyed_texts(docs)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(texts.mapInArrow(_leaks(Benchmark([tuple(r) for r in rows]), min_coverage),
                                      "doc_id long, item_id long, coverage double"))
    return reduce(DataFrame.union, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    leaked = leaked_items(docs, benchmark).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id").cast("long") == F.col("_leaked_id"), "left_anti")


ship_with_tasks(__name__)
