"""Pack documents into training sequences of a fixed number of tokens.

Only the histogram of lengths decides how documents are combined, so the plan
is made from at most one count per length, however many documents there are.
Patterns of two or three lengths that fill a sequence exactly get repeat
counts fitted to the histogram by non-negative least squares; what rounding
leaves over is packed best fit first.  Documents then take the places planned
for their length in order.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.texts import keyed_texts, slices
from writerscope.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Three-document patterns considered per length.
TRIPLES_PER_LENGTH = 6
FIT_STEPS = 300

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Text that is one token of its own, with the id after the last rank.
END_OF_TEXT = "<|endoftext|>"

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


#: Runs of white space as long as this exceed the stack of the tokenizer's pattern matching.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


class Encoder:
    """Token ids of texts of any length and content."""

    def __init__(self, path: str):
        self._path, self._encoding, self._unsplit = path, load_encoding(path), None

    def encode(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            # White space is merged as a whole, but for the last character before a word.
            end = run.end() - (run.end() < len(text))
            self._unsplit = self._unsplit or load_encoding(self._path, r"(?s).+")
            ids += self._encoding.encode(text[start:run.start()], allowed_special="all")
            ids += self._unsplit.encode(text[run.start():end])
            start = end
        return ids + self._encoding.encode(text[start:], allowed_special="all")


def piece_bounds(n: int, size: int) -> list[tuple[int, int]]:
    """Starts and ends of a document's pieces; only the first may be shorter than ``size``."""
    first = n % size or size
    return [(max(0, end - size), end) for end in range(first, n + 1, size)]


def token_pieces(docs: DataFrame, vocabulary: str, size: int, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document's token ids, ended by ``END_ID``.

    ``nth`` counts the pieces of equal length within the task that made them.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = Encoder(SparkFiles.get(name)), Counter(), TaskContext.get().partitionId()
        for part, strings in slices(batches):
            rows, pieces = [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), strings):
                ids = np.array([*encoder.encode(text), END_ID], "<u4")
                for i, (a, b) in enumerate(piece_bounds(len(ids), size)):
                    rows.append((doc_id, i, a, b - a, zlib.crc32(ids[a:b]), task, seen[b - a]))
                    seen[b - a] += 1
                    if with_ids:
                        pieces.append(ids[a:b].astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return keyed_texts(docs).mapInArrow(run, PIECE_COLUMNS + (", ids array<int>" if with_ids else ""))


def _candidate_patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths (0: unused) that fill a sequence exactly and occur in the histogram."""
    lengths = np.flatnonzero(counts)
    pairs = np.stack([lengths, size - lengths, np.zeros_like(lengths)], axis=1)
    rng = np.random.default_rng(0)
    weight = counts[lengths] / max(counts[lengths].sum(), 1)
    a = np.repeat(lengths, TRIPLES_PER_LENGTH * 4)
    b = rng.choice(lengths, len(a), p=weight) if len(lengths) else a
    triples = np.stack([a, b, size - a - b], axis=1)
    rows = np.sort(np.concatenate([pairs, triples[triples[:, 2] > 0]]), axis=1)
    used = np.where(rows > 0, counts[np.clip(rows, 0, size)], 1)
    return np.unique(rows[(used > 0).all(axis=1) & (rows[:, 2] < size)], axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats >= 0 per pattern that bring the lengths used closest to ``counts`` (accelerated projected gradient)."""
    x = y = np.zeros(len(patterns))
    # Columns and rows of the sparse pattern matrix bound its largest singular value.
    uses = np.bincount(patterns.ravel(), minlength=len(counts))[1:]
    step, t = 1.0 / max(3.0 * uses.max(initial=1), 1.0), 1.0
    for _ in range(FIT_STEPS):
        left = counts - np.bincount(patterns.ravel(), np.repeat(y, 3), minlength=len(counts))
        left[0] = 0
        new = np.maximum(0.0, y + step * left[patterns].sum(axis=1))
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = new + (t - 1) / after * (new - x), new, after
    return x


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each length into the fullest sequences with room; equal sequences move together."""
    spaces: list[int] = []
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def put(content, n, space):
        if not open_at[space]:
            insort(spaces, space)
        open_at[space].append((content, n))

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                fill = min(size // length, left)
                put((length,) * fill, left // fill, size - length * fill)
                left %= fill
                continue
            space = spaces[at]
            content, n = open_at[space].pop()
            if not open_at[space]:
                spaces.pop(at)
            fill = min(space // length, left)
            used = min(n, left // fill)
            if used < n:
                put(content, n - used, space)
            put(content + (length,) * fill, used, space - length * fill)
            left -= used * fill
    return [group for groups in open_at.values() for group in groups]


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents and number of sequences that hold ``counts[n]`` pieces of every length n up to ``size``."""
    left, plan = counts.astype(np.int64).copy(), []
    patterns = _candidate_patterns(left, size)
    repeats = np.floor(_fit(patterns, left.astype(float))).astype(np.int64) if len(patterns) else np.empty(0, np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        content = Counter(int(n) for n in patterns[i] if n)
        times = min(int(repeats[i]), *(int(left[n]) // k for n, k in content.items()))
        if times:
            plan.append((tuple(content.elements()), times))
            for n, k in content.items():
                left[n] -= times * k
    return plan + _best_fit(left, size)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of a length go in order."""
    rows, taken, sequence = [], Counter(), 0
    for content, times in plan:
        offset = 0
        for length in content:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length``
    in the document's tokens, ``ids_crc32`` of the piece's little-endian
    32-bit ids, ``sequence_id`` and ``offset``, and with ``with_ids`` the ids
    themselves.  NULL and empty texts are one end token.  Documents longer than a
    sequence are cut into pieces, all others stay whole.  ``vocabulary`` is
    the path of a rank file that the driver can read.
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary, size, with_ids))
    per_task = pieces.groupBy("length", "task").count()
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    places = _places(plan_sequences(counts, size))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for b in batches:
            rank = b.column("rank").to_numpy()
            at = np.searchsorted(keys, b.column("length").to_numpy() << 48 | rank, side="right") - 1
            found = places[at]
            kept = [c for c in b.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in kept), pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                [*kept, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    ranked = pieces.join(first, ["length", "task"]).select(*kept, (F.col("first") + F.col("nth")).alias("rank"))
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return ranked.mapInArrow(locate, columns + ", sequence_id long, offset long")


ship_with_tasks(__name__)
