"""Keep one of all lines that are the same or nearly the same, across a corpus.

Lines of every length are compared as sets of ``SHINGLE`` characters.  MinHash
bands over longer shingles, which unrelated lines seldom share, find
candidates, the Jaccard similarity of whole lines decides, and union-find over
the links that remain names the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.components import connected_components
from writerscope.llm.texts import keyed_texts, packed, read_table, slices
from writerscope.session import cut_lineage

#: Characters of a shingle that similarity counts: a line of 40 characters with one other inside is still similar.
SHINGLE = 4
#: Characters of a shingle that bands are made of.  Both widths are powers of two.
BAND_SHINGLE = 8
SIMILARITY = 0.8
#: A line's minima are dealt into bands this often, each time in another order.
DEALS = 2
BANDS_PER_DEAL = 10
ROWS_PER_BAND = 4
BANDS = DEALS * BANDS_PER_DEAL
#: Bytes of lines that one task compares with each other; larger groups are dealt into blocks.
BLOCK_BYTES = 4_000_000
#: Lines of a large group that every one of its blocks holds, so that near copies in different blocks are connected.
PIVOTS = 20


def normal_line(line: str) -> str:
    return " ".join(line.lower().split())


def line_hash(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _shingles(text: str, width: int) -> np.ndarray:
    """A 64-bit value for each run of ``width`` characters."""
    values = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    done, factor = 1, 0x9E3779B97F4A7C15
    while done < width:
        values = values[:-done] * np.uint64(factor) + values[done:]
        done, factor = 2 * done, factor * factor % 2**64
    return values


def band_keys(lines: list[str]) -> np.ndarray:
    """A row of ``BANDS`` keys per line of at least ``BAND_SHINGLE`` characters."""
    ends = np.cumsum([len(x) for x in lines])
    starts = ends - [len(x) for x in lines]
    shingles = _shingles("".join(lines) + " ", BAND_SHINGLE)
    shingles = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    value = (shingles >> np.uint64(32)).astype(np.uint32)
    step = ((shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    # Every other segment is what reaches over the end of a line.
    cuts = np.stack([starts, ends - BAND_SHINGLE + 1], axis=1).ravel()
    minima = np.empty((BANDS_PER_DEAL * ROWS_PER_BAND, len(lines)), np.uint64)
    for row in minima:
        value += step
        row[:] = np.minimum.reduceat(value, cuts)[::2]
    keys = np.zeros((BANDS, len(lines)), np.uint64)
    for deal in range(DEALS):
        order = np.random.default_rng(deal).permutation(len(minima)).reshape(BANDS_PER_DEAL, ROWS_PER_BAND)
        for band, rows in enumerate(order, deal * BANDS_PER_DEAL):
            for row in rows:
                keys[band] = (keys[band] ^ minima[row]) * np.uint64(0x165667B19E3779F9)
                keys[band] ^= keys[band] >> np.uint64(32)
            keys[band] += np.uint64(band)
    return keys.T


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that is not blank: its document, that text's hash, its place and its own hash."""
    for part, strings in slices(batches):
        rows = [(d, h, i, line_hash(x)) for d, h, t in zip(
            part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist(), strings)
                for i, x in enumerate(map(normal_line, t.split("\n"))) if x]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([], [], [], []), (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
            ["doc_id", "text_hash", "line", "hash"])


def _banded(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Band keys of the lines that this task has not seen yet, dealt into buckets of keys."""
        seen: set[int] = set()
        for _, strings in slices(batches):
            lines = {}
            for x in (normal_line(x) for t in strings for x in t.split("\n")):
                if len(x) >= BAND_SHINGLE and (h := line_hash(x)) not in seen:
                    seen.add(h)
                    lines[h] = x
            if not lines:
                continue
            keys = band_keys(list(lines.values())).ravel()
            hashes = np.repeat(np.array(list(lines), np.int64), BANDS)
            scales = np.repeat(np.array([len(x).bit_length() for x in lines.values()], np.uint8), BANDS)
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[order][starts]), packed(keys[order].astype(np.uint32), starts),
                 packed(hashes[order], starts), packed(scales[order], starts)], ["bucket", "bands", "hashes", "scales"])

    return run


def _candidate_groups(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of different lines that share a band; a group found in several bands has one name.

        ``blocks`` is the number of blocks that a group needs, from the lines' lengths rounded up to powers of two.
        """
        keys, hashes, scales = [], [], []
        for b in batches:
            for k, band, h, scale in zip(*(b.column(c).to_pylist() for c in ("bucket", "bands", "hashes", "scales"))):
                keys.append(np.frombuffer(band, np.uint32).astype(np.uint64) | np.uint64(k << 32))
                hashes.append(np.frombuffer(h, np.int64))
                scales.append(np.frombuffer(scale, np.uint8))
        if not keys:
            return
        keys, hashes, scales = np.concatenate(keys), np.concatenate(hashes), np.concatenate(scales)
        order = np.lexsort((hashes, keys))
        keys, hashes, scales = keys[order], hashes[order], scales[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1])
        keys, hashes, scales = keys[new], hashes[new], scales[new]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        size = np.diff(np.append(starts, len(keys)))
        mixed = (hashes.view(np.uint64) ^ (hashes.view(np.uint64) >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        name = np.repeat(np.add.reduceat(mixed, starts).view(np.int64), size)
        blocks = np.repeat(-(-np.add.reduceat(np.int64(1) << scales.astype(np.int64), starts) // block_bytes), size)
        pivot = np.arange(len(keys)) - np.repeat(starts, size) < PIVOTS
        several = np.repeat(size > 1, size)
        yield pa.RecordBatch.from_arrays([pa.array(c[several]) for c in (name, hashes, blocks, pivot)],
                                         ["name", "hash", "blocks", "pivot"])

    return run


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, strings in slices(batches):
        rows = [(w["hash"], normal_line(lines[w["line"]])) for t, wanted in zip(strings, part.column("wanted").to_pylist())
                for lines in [t.split("\n")] for w in wanted]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                          pa.array([r[1] for r in rows], pa.string())], ["hash", "content"])


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets have the similarity ``SIMILARITY``."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)) - 1e-9:
        return False
    every = np.concatenate((a, b))
    every.sort()
    both = np.count_nonzero(every[1:] == every[:-1])
    return both >= SIMILARITY * (len(every) - both) - 1e-9


def similar_links(hashes: np.ndarray, lines: list[str]) -> list[tuple[int, int]]:
    """Links that connect exactly the lines reachable over pairs of similarity ``SIMILARITY`` or more.

    Similar lines share one of their rarest shingles: of n, all but the
    commonest ``SIMILARITY * n``, and one more.  Only lines that do are
    compared, and a line that has been reached is not compared again, so
    neither many near copies nor many unrelated lines take all pairs.  Most
    groups are done once all lines have been held against the first.
    """
    sets = [_distinct(_shingles(x, SHINGLE)) for x in lines]
    links = [(int(hashes[0]), int(h)) for h, s in zip(hashes[1:], sets[1:]) if _similar(sets[0], s)]
    if len(lines) <= 2 or len(links) == len(lines) - 1:
        return links
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(lines)), size)
    _, word, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Words are numbered from the rarest, and each line's come in that order.
    number = np.empty(len(count), np.int64)
    number[np.argsort(count, kind="stable")] = np.arange(len(count))
    words = number[word]
    words = words[np.lexsort((words, owner))]
    rare = size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1
    leading = np.arange(len(words)) - np.repeat(starts, size) < np.repeat(rare, size)
    by_word = np.argsort(words[leading], kind="stable")
    holders = owner[leading][by_word]
    bounds = np.searchsorted(words[leading][by_word], np.arange(len(count) + 1))
    held, waiting = np.diff(bounds), {}
    left, marked, links = np.ones(len(lines), bool), np.zeros(len(count), bool), []
    for first in range(len(lines)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            own = words[starts[at]:starts[at] + size[at]]
            for w in (shared := own[:rare[at]][held[own[:rare[at]]] > 1].tolist()):
                some = waiting.get(w, holders[bounds[w]:bounds[w + 1]])
                waiting[w] = some[left[some]]
            near = np.unique(np.concatenate([waiting[w] for w in shared])) if shared else holders[:0]
            if not len(near):
                continue
            marked[own] = True
            ends = np.cumsum(size[near])
            places = np.arange(ends[-1]) + np.repeat(starts[near] - ends + size[near], size[near])
            both = np.add.reduceat(marked[words[places]].astype(np.int64), ends - size[near])
            marked[own] = False
            near = near[both >= SIMILARITY * (size[near] + size[at] - both) - 1e-9]
            left[near] = False
            links.extend((int(hashes[at]), int(hashes[i])) for i in near)
            queue.extend(near.tolist())
    return links


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each block of a group; rows come sorted by group and block."""
    def linked(group, hashes, lines):
        links = similar_links(np.array(hashes, np.int64), lines) if lines else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    group, hashes, lines = None, [], []
    for b in batches:
        for name, block, h, content in zip(*(b.column(c).to_pylist() for c in ("name", "block", "hash", "content"))):
            if (name, block) != group:
                yield from linked(group, hashes, lines)
                group, hashes, lines = (name, block), [], []
            hashes.append(h)
            lines.append(content)
    yield from linked(group, hashes, lines)


def _block_links(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Links among the lines of each ``block`` of a group; ``members`` holds ``name``, ``block`` and ``hash``."""
    return (members.join(contents, "hash").repartition("name", "block").sortWithinPartitions("name", "block", "hash")
            .mapInArrow(_verified, "a long, b long"))


def _similar_lines(groups: DataFrame, contents: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every line that is similar to another one of its group.

    The blocks of a large group are compared each by itself first.  Most near
    copies are then connected through the pivots, and only lines outside the
    group's largest component are held against all of its blocks.
    """
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.pmod("hash", "blocks")
    first = groups.select("name", "hash", F.explode(F.when(F.col("pivot"), every).otherwise(F.array(own))).alias("block"))
    components = connected_components(_block_links(first, contents))
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return components
    parts = cut_lineage(large.join(components, F.col("hash") == F.col("node"), "left").select(
        "name", "hash", "blocks", F.coalesce("component", "hash").alias("part")))
    main = cut_lineage(parts.groupBy("name", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("name")
            .agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("lines"), F.max("n").alias("most"))
            .where("lines > most"))
    if main.isEmpty():
        return components
    # The lines outside the largest part fill ``others`` blocks; each of these meets each block of the group.
    others = F.ceil(F.col("blocks") * (F.col("lines") - F.col("most")) / F.col("lines"))
    dealt = parts.join(main, "name").withColumn("others", others)
    facing = F.transform(F.sequence(F.lit(0).cast("long"), F.col("others") - 1), lambda i: own * F.col("others") + i)
    outside = F.transform(every, lambda i: i * F.col("others") + F.pmod(F.xxhash64("hash"), F.col("others")))
    second = dealt.select("name", "hash", F.explode(F.when(F.col("part") == F.col("main"), facing).otherwise(
        F.array_union(facing, outside))).alias("block"))
    return connected_components(_block_links(second, contents).union(components.select("node", "component")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``line`` (from 0) of every line that repeats an earlier one, exactly or nearly.

    Case and spacing don't matter.  Of each group of lines, the one in the
    smallest document, and there the first, is not listed.  Blank lines are
    never repeats; lines under ``BAND_SHINGLE`` characters only repeat exactly.
    Repeated rows count as one document; ``text_hash`` (Spark's ``xxhash64``,
    NULL as empty) tells different texts under one id apart.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = keyed_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    occurrences = cut_lineage(texts.mapInArrow(_occurrences, "doc_id long, text_hash long, line int, hash long"))
    groups = cut_lineage(
        texts.mapInArrow(_banded(buckets), "bucket int, bands binary, hashes binary, scales binary")
        .repartitionById(buckets, F.col("bucket"))
        .mapInArrow(_candidate_groups(BLOCK_BYTES), "name long, hash long, blocks long, pivot boolean").distinct())
    place = F.struct("doc_id", "text_hash", "line")
    wanted = (groups.select("hash").distinct().join(occurrences.groupBy("hash").agg(F.min(place).alias("at")), "hash")
              .groupBy("at.doc_id", "at.text_hash").agg(F.collect_list(F.struct("at.line", "hash")).alias("wanted")))
    contents = texts.join(wanted, ["doc_id", "text_hash"]).mapInArrow(_wanted_lines, "hash long, content string")
    components = _similar_lines(groups, contents)
    named = occurrences.join(components, F.col("hash") == F.col("node"), "left").select(
        "doc_id", "text_hash", "line", F.coalesce("component", "hash").alias("group"))
    first = named.groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    return named.join(first.where("n > 1"), "group").where(place != F.col("first")).select("doc_id", "text_hash", "line")


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its ``repeated`` lines: NULL if it has none."""
    repeats = repeated_lines(docs).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("repeated"))
    doc_id, text = F.col("doc").getField("doc_id"), F.col("doc").getField("text")
    return docs.select(F.struct(*docs.columns).alias("doc")).join(
        repeats, (doc_id.cast("long") == F.col("doc_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_hash")),
        "left").select("doc", "repeated")


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the places of its lines that repeat earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _with_repeats(docs).select(
        "doc.doc_id", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and ``n_chars``, if there is one, set to what is left.

    Documents of which nothing is left stay, with an empty text.
    """
    text = F.col("doc").getField("text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("repeated", i)), "\n")
    changed = {"text": kept, "n_chars": F.length(kept).cast("long")}
    return _with_repeats(docs).select(*[
        F.when(F.col("repeated").isNotNull(), changed[c]).otherwise(F.col("doc").getField(c)).alias(c)
        if c in changed else F.col("doc").getField(c).alias(c) for c in docs.columns])


ship_with_tasks(__name__)
