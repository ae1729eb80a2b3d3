"""How document filters interact: what each one removes, whichever order they run in.

A byte transducer reads every text once.  Its table gives each byte a class,
and the change between space and other classes opens and closes words, whose
spans go into a hash table that compares them in full.  The filters are
conditions on the resulting counts.  Documents are then counted by the set of
filters they fail, so all orders are worked out from a few rows for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.texts import read_table, slices
from writerscope.session import cut_lineage

#: Filters on the counts of :func:`text_counts`; a document that meets the condition fails.
CONDITIONS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
#: The filter that fails every document whose text a smaller ``doc_id`` has.
COPIES = "E"

_SPACE, _CAPITAL, _SYMBOL, _CONTINUATION, _OTHER = range(5)
_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[[*range(0x09, 0x0E), 0x20]] = _SPACE
_CLASSES[65:91] = _CAPITAL
_CLASSES[list(b"#$%&*|")] = _SYMBOL
_CLASSES[0x80:0xC0] = _CONTINUATION

#: A long text is read in blocks of this many bytes.
BLOCK_BYTES = 1 << 20
_COUNTS = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]


def count_text(text: bytes) -> tuple[int, ...]:
    """Words, distinct words, capitals A-Z, code points and symbols of one UTF-8 text."""
    totals, words, seen = np.zeros(5, np.int64), 0, set()
    opened = -1
    for at in range(0, len(text), BLOCK_BYTES):
        classes = _CLASSES[np.frombuffer(text, np.uint8, min(BLOCK_BYTES, len(text) - at), at)]
        totals += np.bincount(classes, minlength=5)
        inside = np.concatenate([[opened >= 0], classes != _SPACE])
        edges = (np.flatnonzero(inside[1:] != inside[:-1]) + at).tolist()
        if opened >= 0:
            edges.insert(0, opened)
        opened = edges.pop() if len(edges) % 2 else -1
        words += len(edges) // 2
        seen.update([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
    if opened >= 0:
        words += 1
        seen.add(text[opened:])
    return words, len(seen), int(totals[_CAPITAL]), len(text) - int(totals[_CONTINUATION]), int(totals[_SYMBOL])


def text_counts(docs: DataFrame, part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part``, ``text_sha256`` and the counts of every row; NULL texts and parts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("text_sha256"), text.cast("binary").alias("text"))
    keys = ["doc_id", "part", "text_sha256"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            counts = np.array([count_text(t) for t in texts], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([part.column(k) for k in keys] + [pa.array(c) for c in counts.T],
                                             keys + _COUNTS)

    schema = "doc_id long, part string, text_sha256 binary, " + ", ".join(f"{c} long" for c in _COUNTS)
    return rows.mapInArrow(read, schema)


def failure_sets(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Documents counted by ``part`` and ``failed``, the letters of all filters they fail.

    ``good`` and ``toxic`` count the documents labelled so; a document with
    several labels is good or toxic if any of them says so.  A repeated row
    counts as often as it occurs, and none of the rows with the smallest
    ``doc_id`` of a text is a copy; neither is a row without an id.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    failed = F.concat(*[F.when(F.expr(rule), name).otherwise("") for name, rule in CONDITIONS.items()])
    judged = cut_lineage(text_counts(docs, part_col).select("doc_id", "part", "text_sha256", failed.alias("failed"))
                         .join(marks, "doc_id", "left"))

    def tally(rows: DataFrame, suffix: str, sign: int) -> DataFrame:
        return rows.groupBy("part", F.concat("failed", F.lit(suffix)).alias("failed")).agg(
            *[(sign * F.coalesce(F.sum(c), F.lit(0))).alias(n) for c, n in ((F.lit(1), "n"), ("good", "good"), ("toxic", "toxic"))])

    # Everything counts as a copy at first, then the first document of each text is moved: no join meets all copies of a text.
    first = judged.groupBy("text_sha256").agg(F.min("doc_id").alias("doc_id"))
    originals = (judged.join(first, ["text_sha256", "doc_id"], "left_semi").select("part", "failed", "good", "toxic")
                 .union(judged.where("doc_id IS NULL").select("part", "failed", "good", "toxic")))
    moved = tally(judged, COPIES, 1).union(tally(originals, COPIES, -1)).union(tally(originals, "", 1))
    return moved.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def filter_orders(failures: DataFrame) -> DataFrame:
    """What every filter does at each step of every order, for each part.

    ``kept`` documents remain after the step and ``removed`` ones go in it;
    ``redundant`` ones fail the filter but went earlier, and ``unique_fails``
    fail no other.  ``shapley`` sums what the filter removes over all orders.
    """
    letters = [*CONDITIONS, COPIES]
    orders = F.explode(F.lit(["".join(p) for p in permutations(letters)])).alias("filter_order")
    steps = (failures.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("here", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') = failed"))
             .withColumn("fails", F.expr("contains(failed, filter)")))
    total = lambda what, when: F.sum(F.when(F.expr(when), F.col(what)).otherwise(0))
    out = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", "here AND NOT fails").alias("kept"), total("n", "here AND fails").alias("removed"),
        total("n", "NOT here AND fails").alias("redundant"), total("n", "failed = filter").alias("unique_fails"),
        total("good", "here AND fails").alias("good_lost"), total("toxic", "here AND fails").alias("toxic_lost"))
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the five filters over all documents, for each language."""
    return filter_orders(failure_sets(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w
    FROM documents),
marks AS (SELECT doc_id, max((quality = 1)::INT) AS good, max((toxic = 1)::INT) AS toxic FROM labels GROUP BY doc_id),
firsts AS (SELECT text, min(doc_id) AS first_id FROM words GROUP BY text),
failures AS (
    SELECT part, coalesce(good, 0) AS good, coalesce(toxic, 0) AS toxic, [
        len(w) < 100,
        100 * len(list_distinct(w)) < 80 * len(w),
        100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(words.doc_id > first_id, false)] AS fails
    FROM words JOIN firsts USING (text) LEFT JOIN marks ON words.doc_id = marks.doc_id),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS c),
orders AS (
    SELECT a.c || b.c || c.c || d.c || e.c AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.c, b.c, c.c, d.c, e.c])) = 5),
counted AS (SELECT part, fails, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM failures GROUP BY ALL),
steps AS (
    SELECT *, fails[ascii(filter_order[step]) - 64] AS here,
           len(list_filter(range(1, step), lambda i: fails[ascii(filter_order[i]) - 64])) > 0 AS earlier
    FROM counted, orders, (SELECT unnest(range(1, 6)) AS step)),
audit AS (
    SELECT part, filter_order, step,
           sum(CASE WHEN NOT here AND NOT earlier THEN n ELSE 0 END) AS kept,
           sum(CASE WHEN here AND NOT earlier THEN n ELSE 0 END) AS removed,
           sum(CASE WHEN here AND earlier THEN n ELSE 0 END) AS redundant,
           sum(CASE WHEN here AND len(list_filter(fails, lambda f: f)) = 1 THEN n ELSE 0 END) AS unique_fails,
           sum(CASE WHEN here AND NOT earlier THEN good ELSE 0 END) AS good_lost,
           sum(CASE WHEN here AND NOT earlier THEN toxic ELSE 0 END) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step]) AS shapley FROM audit
"""

ship_with_tasks(__name__)
