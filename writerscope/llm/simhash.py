"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints are embedded as counts of set bits per two-bit segment.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints within ``MAX_BITS`` differ in at most that many of the
groups that the segments are dealt into.  They therefore share a grid cell, a
combination of groups with equal counts, and only fingerprints that share a
cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.components import connected_components
from writerscope.llm.texts import keyed_texts, read_table, slices
from writerscope.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
#: Groups that the 32 segments are dealt into; a cell fixes all but MAX_BITS of them.
GROUPS = 6
#: Cells up to this many fingerprints are compared by shifting the whole batch against itself.
SMALL_CELL = 16


def fingerprint(text: str) -> bytes:
    """Eight bytes, highest bit first; a bit is set if it is in over half the shingle hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased.
    Repeated shingles count again.  A text of fewer words than a shingle is
    one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return bytes(8)
    k = min(SHINGLE_WORDS, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, HASH_SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(k))))])
    n = len(hashes) // 8
    # One byte per bit, added up eight bytes at a time; 255 rows cannot overflow a byte.
    lanes = np.unpackbits(np.frombuffer(hashes, np.uint8)).view(np.uint64).reshape(n, 8)
    sums = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64)
    return np.packbits(sums.sum(0, dtype=np.int64) * 2 > n).tobytes()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and 64-bit ``bits`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, strings in slices(batches):
            bits = np.frombuffer(b"".join(map(fingerprint, strings)), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, bits long")


def _cells() -> list[int]:
    """Masks of the segment groups that each kind of cell fixes."""
    groups = [sum(3 << 2 * s for s in range(32) if s % GROUPS == g) for g in range(GROUPS)]
    masks = [sum(c) for c in combinations(groups, GROUPS - MAX_BITS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def _spanning_links(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints reachable from each other.

    Every fingerprint reached is taken out of the ones left to compare with,
    so a dense group costs little more than its size.
    """
    left = np.arange(1, len(bits))
    queue, a, b = [0], [], []
    while queue or len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        near = _near(bits[left], bits[at])
        found = left[near]
        if len(found):
            a.append(np.full(len(found), at))
            b.append(found)
            queue.extend(found)
            left = left[~near]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links_in_cells(kind: np.ndarray, cell: np.ndarray, bits: np.ndarray, rep: np.ndarray):
    """Links between representatives whose rows, sorted by cell, lie in one cell."""
    new = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (kind[1:] != kind[:-1])])
    size = np.diff(np.r_[new, len(cell)])
    run = np.repeat(np.where(size <= SMALL_CELL, np.arange(len(new)), -1 - np.arange(len(new))), size)
    a, b = [], []
    for shift in range(1, min(SMALL_CELL, len(cell))):
        same = np.flatnonzero((run[shift:] == run[:-shift]) & (run[shift:] >= 0))
        if not len(same):
            break
        near = same[_near(bits[same], bits[same + shift])]
        a.append(rep[near])
        b.append(rep[near + shift])
    for start, n in zip(new[size > SMALL_CELL], size[size > SMALL_CELL]):
        i, j = _spanning_links(bits[start:start + n])
        a.append(rep[start + i])
        b.append(rep[start + j])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each cell; the last cell of a batch waits for the next one."""
    def linked(rows):
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links_in_cells(*rows.T)], ["a", "b"])

    held = []
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("kind", "cell", "bits", "rep")], axis=1)
        if not len(rows):
            continue
        ends = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        if held and (held[-1][-1, :2] != rows[0, :2]).any():
            ends = np.r_[0, ends]
        if len(ends):
            yield from linked(np.concatenate([*held, rows[:ends[-1]]]))
            held = []
            rows = rows[ends[-1]:]
        held.append(rows)
    if held:
        yield from linked(np.concatenate(held))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``MAX_BITS``
    bits; a component is everything reachable over links and is named by its
    smallest ``doc_id``.  NULL, empty and blank texts share fingerprint zero.
    """
    marked = cut_lineage(fingerprints(docs))
    # One representative per distinct fingerprint: copies never meet in a cell.
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("rep")))
    # Per two-bit segment, the number of set bits, packed into one long.
    odd = F.lit(0x5555555555555555)
    low, high = F.col("bits").bitwiseAND(odd), F.shiftrightunsigned("bits", 1).bitwiseAND(odd)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = F.array(*[F.struct(F.lit(i).alias("kind"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(_cells())])
    placed = (distinct.withColumn("counts", counts).select(F.explode(cells).alias("c"), "bits", "rep")
              .select("c.kind", "c.cell", "bits", "rep"))
    links = (placed.repartition("kind", "cell").sortWithinPartitions("kind", "cell")
             .mapInArrow(_compare_cells, "a long, b long"))
    components = connected_components(links)
    grouped = distinct.join(components, F.col("rep") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "rep").alias("component_id"))
    return marked.join(grouped, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into near-duplicate components."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its near-duplicate component."""
    dropped = near_duplicates(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_copy_id"))
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col("_copy_id"), "left_anti")


ship_with_tasks(__name__)
