"""Remove passages that already occur in an earlier document.

Suffixes that start at anchors are range-partitioned by their leading bytes
between sampled splitters and sorted in each range.  A range never ends
between equal leading bytes, so all occurrences of a string meet in one range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.suffixes import GRAM_BYTES, MATCH_BYTES, SPAN, PrefixGroups, find_anchors
from writerscope.llm.texts import keyed_texts, packed, read_table, slices


#: Sampled documents per range of suffixes, and suffixes looked at in each.
TEXTS_PER_RANGE = 20
LEADS_PER_TEXT = 8


def _by_text(values: np.ndarray, **ids: np.ndarray) -> pa.RecordBatch:
    """The values of each combination of ``ids`` together, in the column ``found``."""
    columns = list(ids.values())
    order = np.lexsort(columns)
    changed = np.zeros(len(order), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[order[1:]] != column[order[:-1]]
    starts = np.flatnonzero(changed)
    found = packed(values[order].ravel(), starts * (values.size // max(len(values), 1)))
    return pa.RecordBatch.from_arrays([*[pa.array(c[order[starts]]) for c in columns], found], [*ids, "found"])


def _anchor_lists(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchor hashes of each document, dealt into buckets of hashes."""
        for part, texts in slices(batches):
            anchors = find_anchors(texts)[2]
            bucket = ((anchors.hash >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else int)
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order].astype(np.int32)
            ids = part.column("doc_id").to_numpy()[anchors.text[order]]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), packed(ids, starts),
                                              packed(anchors.hash[order].astype(np.uint32), starts)],
                                             ["bucket", "ids", "hashes"])

    return run


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the anchor hashes that another document has as well."""
    ids, hashes = [], []
    for b in batches:
        for bucket, i, h in zip(*(b.column(c).to_pylist() for c in ("bucket", "ids", "hashes"))):
            ids.append(np.frombuffer(i, np.int64))
            hashes.append(np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(bucket << 32))
    if not sum(map(len, ids)):
        return
    ids, hashes = np.concatenate(ids), np.concatenate(hashes)
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    several = np.repeat(np.minimum.reduceat(ids, new) != np.maximum.reduceat(ids, new), np.diff(np.append(new, len(ids))))
    yield _by_text(hashes[several].astype(np.uint32), doc_id=ids[several])


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leading bytes of a few suffixes of each document."""
    for _, texts in slices(batches):
        joined, _, anchors = find_anchors(texts)
        chosen = anchors.at[::max(1, len(anchors.at) // (LEADS_PER_TEXT * len(texts)))].tolist()
        yield pa.RecordBatch.from_arrays([pa.array([joined[a:a + GRAM_BYTES] for a in chosen], pa.binary())], ["lead"])


def _splitters(texts: DataFrame, rows: int, ranges: int) -> np.ndarray:
    """Leading bytes at which ``ranges`` ranges of suffixes begin, from a sample of fixed size per range."""
    share = min(1.0, TEXTS_PER_RANGE * ranges / max(rows, 1))
    leads = np.sort(np.array([bytes(r[0]) for r in texts.sample(share, seed=1).mapInArrow(_leads, "lead binary").collect()],
                             f"S{GRAM_BYTES}"))
    return np.unique(leads[len(leads) * np.arange(1, ranges) // ranges]) if len(leads) else leads


SUFFIX_COLUMNS = "range int, doc_id long, text_hash int, passage binary, anchor int, places binary"


def _suffixes(splitters: np.ndarray, ranges: int):
    return lambda batches: _ranged_suffixes(batches, splitters, ranges)


def _ranged_suffixes(batches: Iterator[pa.RecordBatch], splitters: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Suffixes at shared anchors, each with the bytes before it that matching strings can reach.

    Passages that repeat inside a slice are settled there: a later document's
    copy is reported as found (``passage`` is NULL and ``places`` holds string
    starts), and only the first document's copy goes on.  A passage with very
    many copies thus arrives once per slice.  Texts with the same id never
    settle each other.
    """
    for part, texts in slices(batches):
        order = np.argsort(part.column("doc_id").to_numpy(), kind="stable")
        ids, text_hashes = (part.column(c).to_numpy()[order] for c in ("doc_id", "text_hash"))
        shared = part.column("found").to_pylist()
        joined, starts, anchors = find_anchors([texts[i] for i in order])
        low = anchors.hash.astype(np.uint32)
        listed = [np.frombuffer(b"".join(shared[i]), np.uint32) for i in order]
        keys = np.concatenate(listed).astype(np.int64) | np.repeat(np.arange(len(listed)), list(map(len, listed))) << 32
        wanted = np.isin(anchors.text << 32 | low, keys)
        first_seen: dict = {}
        settled: dict = {}
        rows = []
        columns = (anchors.text, anchors.first, anchors.last, anchors.at)
        for text, first, last, at in zip(*(c[wanted].tolist() for c in columns)):
            passage, start = joined[first:last + MATCH_BYTES], int(starts[text])
            seen = first_seen.get((passage, at - first))
            if seen is not None and seen[0] == text:
                seen[3].append(at - start)
            elif seen is not None and ids[seen[0]] < ids[text]:
                settled.setdefault(text, []).extend((first - start, last - start))
            else:
                row = (text, passage, at - first, [at - start])
                first_seen[passage, at - first] = row
                rows.append(row)
        leads = np.array([p[a:a + GRAM_BYTES] for _, p, a, _ in rows], f"S{GRAM_BYTES}")
        at = np.append(np.searchsorted(splitters, leads, side="right"), [ids[t] % ranges for t in settled])
        texts_of = np.array([*(r[0] for r in rows), *settled], np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(at.astype(np.int32)), pa.array(ids[texts_of]), pa.array(text_hashes[texts_of]),
            pa.array([r[1] for r in rows] + [None] * len(settled), pa.binary()),
            pa.array([r[2] for r in rows] + [0] * len(settled), pa.int32()),
            pa.array([np.array(v, np.int32).tobytes() for v in [*(r[3] for r in rows), *settled.values()]], pa.binary()),
        ], ["range", "doc_id", "text_hash", "passage", "anchor", "places"])


def _seen_earlier(doc_ids: np.ndarray, passages: list[bytes], anchor: np.ndarray) -> np.ndarray:
    """Per passage, bit o is set if its string with the anchor at offset o occurs in a smaller document.

    Passages come in the order of their documents.
    """
    size = np.array([len(p) for p in passages])
    data = np.frombuffer(b"".join(passages), np.uint8)
    start = np.cumsum(size) - size

    def matrix(width: int, step: int, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        columns = np.arange(width)
        inside = columns < length[:, None]
        return np.where(inside, data[np.where(inside, begin[:, None] + step * columns, 0)], 0).astype(np.uint8)

    after = PrefixGroups(matrix(56, 1, start + anchor, np.minimum(size - anchor, 56)))
    before = PrefixGroups(matrix(32, -1, start + anchor - 1, anchor))
    least_offset = anchor - (size - MATCH_BYTES)
    mask = np.zeros(len(passages), np.int64)
    for offset in range(SPAN):
        rows = np.flatnonzero((least_offset <= offset) & (offset <= anchor))
        if not len(rows):
            continue
        key = after.of(MATCH_BYTES - offset)[rows] << 32 | before.of(offset)[rows]
        order = np.argsort(key, kind="stable")
        new = np.flatnonzero(np.diff(key[order], prepend=-1))
        smallest = np.repeat(doc_ids[rows[order[new]]], np.diff(np.append(new, len(order))))
        found = rows[order[doc_ids[rows[order]] > smallest]]
        mask[found] |= 1 << offset
    return mask


def _runs(mask: np.ndarray, places: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Passages and (first, last) string starts of the runs of set bits, for every place of a passage."""
    of, runs = [np.empty(0, np.int64)], [np.empty((0, 2), np.int32)]
    counts = np.array([len(p) // 4 for p in places], np.int64)
    at = np.frombuffer(b"".join(places), np.int32)
    passage, bits = np.repeat(np.arange(len(mask)), counts), np.repeat(mask, counts)
    while len(open_ := np.flatnonzero(bits)):
        passage, bits, at = passage[open_], bits[open_], at[open_]
        low = bits & -bits
        end = (bits + low) & ~bits  # the first clear bit above the lowest run
        end &= -end
        o1, o2 = np.bitwise_count(low - 1), np.bitwise_count(end - 1) - 1
        of.append(passage)
        runs.append(np.stack([at - o2, at - o1], axis=1).astype(np.int32))
        bits = bits & ~(end - 1)
    return np.concatenate(of), np.concatenate(runs)


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, (first, last) starts of strings that a smaller document has."""
    kept = []
    for b in batches:
        known = b.column("passage").is_null()
        done = b.filter(known)
        if len(done):
            yield pa.RecordBatch.from_arrays([done.column(c) for c in ("doc_id", "text_hash", "places")], ["doc_id", "text_hash", "found"])
        kept.append(b.filter(b.column("passage").is_valid()))
    table = pa.Table.from_batches(kept) if kept else []
    if len(table):
        table = table.sort_by("doc_id")
        doc_ids = table.column("doc_id").to_numpy()
        mask = _seen_earlier(doc_ids, table.column("passage").to_pylist(),
                             table.column("anchor").to_numpy().astype(np.int64))
        found = np.flatnonzero(mask)
        passage, runs = _runs(mask[found], table.column("places").take(found).to_pylist())
        at = found[passage]
        yield _by_text(runs, doc_id=doc_ids[at], text_hash=table.column("text_hash").to_numpy()[at])


def _cut(text: bytes, found: list[bytes]) -> tuple[bytes, int]:
    """What is left of a text without the strings that start in the given runs, and the number of removed runs."""
    runs = np.frombuffer(b"".join(found), np.int32).reshape(-1, 2)
    if not len(runs):
        return text, 0
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, runs[:, 0], 1)
    np.add.at(edges, runs[:, 1] + MATCH_BYTES, -1)
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), spans


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        cut = [(b"", 1) if copy and len(t) >= MATCH_BYTES else _cut(t, found or []) for t, copy, found in zip(
            texts, part.column("copy").to_pylist(), part.column("found").to_pylist())]
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([c[0] for c in cut], pa.binary()), pa.array([c[1] for c in cut], pa.int64())],
            ["doc_id", "n_bytes", "kept", "n_spans"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes`` of the input,
    ``kept`` (the remaining bytes, which may end inside a character) and
    ``n_spans`` removed.  NULL texts count as empty; texts under 50 bytes stay;
    rows without an id are left out.  Rows with the same id, equal or not,
    never take anything from each other.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Texts that share an id are told apart by their hash.
    texts = keyed_texts(docs).where("doc_id IS NOT NULL").select(
        "doc_id", F.hash("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    splitters = _splitters(texts, docs.count(), ranges)
    # Every join below reads the same shuffled texts.
    placed = texts.repartition(ranges, "doc_id")
    # Later copies of a whole text hold nothing that the first one lacks.
    originals = (placed.groupBy(F.sha2("text", 256)).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
                 .groupBy("first.doc_id").agg(F.collect_set("first.text_hash").alias("originals")))
    is_original = F.coalesce(F.array_contains("originals", F.col("text_hash")), F.lit(False))
    # (A semi join would be pushed below the shuffle, which then runs twice.)
    shared = (placed.join(originals, "doc_id").where(is_original)
              .mapInArrow(_anchor_lists(ranges), "bucket int, ids binary, hashes binary")
              .repartitionById(ranges, F.col("bucket")).mapInArrow(_shared_anchors, "doc_id long, found binary"))
    suffixes = (placed.join(shared.groupBy("doc_id").agg(F.collect_list("found").alias("found")), "doc_id")
                .mapInArrow(_suffixes(splitters, ranges), SUFFIX_COLUMNS))
    found = (suffixes.repartitionById(ranges, F.col("range"))
             .mapInArrow(_compare_suffixes, "doc_id long, text_hash int, found binary")
             .groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "found")).alias("found")))
    own = F.transform(F.filter("found", lambda f: f["text_hash"] == F.col("text_hash")), lambda f: f["found"])
    return (placed.join(originals, "doc_id", "left").join(found, "doc_id", "left")
            .select("doc_id", "text", (~is_original).alias("copy"), own.alias("found"))
            .mapInArrow(_without_repeats, "doc_id long, n_bytes long, kept binary, n_spans long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


ship_with_tasks(__name__)
