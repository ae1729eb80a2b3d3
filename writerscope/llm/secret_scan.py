"""Find credentials in texts: patterns propose candidates, a random forest removes false positives.

Reviewed findings train the forest.  Where there are none, rules label the
clear cases among the candidates, and the forest decides about the rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm.texts import read_table, slices
from writerscope.session import cut_lineage

#: Whatever is assigned to a password, secret, token or key.
ASSIGNED = re.compile(r"""(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|key|credential)s?["']?[ \t]*(?::=|=>|=|:)[ \t]*"""
                      r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""")
#: Runs of 12 or more key characters with a digit among them, and the first lines of private keys.
RUN = re.compile(r"(?<![A-Za-z0-9_/+\-])(?=[A-Za-z_/+\-]*[0-9])[A-Za-z0-9_/+\-]{12,}"
                 r"|-----BEGIN [A-Z ]*PRIVATE KEY-----")
#: Forms that only credentials have: access keys, tokens of code hosts, chat and payment services, private keys.
KEY_FORMAT = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
                        r"|-----BEGIN [A-Z ]*PRIVATE KEY-----")
#: Assigned values that stand for a credential: placeholders, variables, calls and constants.
PLACEHOLDER = re.compile(r"(?i)<.*>|[$%{].*|.*\(.*|(.)\1*|your.*|change.?me.*|.*example.*|none|null|true|false|undefined")
#: Runs that are no credentials unless something assigns them: numbers and dates, and words joined by signs.
PLAIN = re.compile(r"[0-9_/+\-]+|[A-Za-z]+([_/+\-]+([A-Za-z]+|[0-9]{1,4}))+")
#: Words that show that a value is a name or a placeholder and not a key.
DICTIONARY = ("account", "change", "client", "code", "config", "data", "default", "demo", "docs", "dummy", "example",
              "file", "guide", "http", "image", "index", "local", "name", "number", "page", "password", "public",
              "release", "sample", "secret", "server", "test", "token", "user", "value", "version", "your")
WORD_BUCKETS = 16
PATH_BUCKETS = 8
#: Labelled findings used for training, at most.
MAX_FINDINGS = 20_000

_SHAPE = ["size", "digits", "upper", "transitions", "distinct", "dictionary"]
_CLASSES = bytes(1 if 48 <= b <= 57 else 2 if 65 <= b <= 90 else 3 if 97 <= b <= 122 else 4 for b in range(256))
FEATURES = (_SHAPE + [f"path_{i}" for i in range(PATH_BUCKETS)] + [f"before_{i}" for i in range(WORD_BUCKETS)]
            + [f"after_{i}" for i in range(WORD_BUCKETS)])


def shape(value: str) -> list[float]:
    """Length, shares of digits and capitals, changes of character class, distinct characters, known words."""
    classes = value.encode("utf-8", "replace").translate(_CLASSES)
    n = len(classes)
    covered, lower = 0, value.lower()
    for word in DICTIONARY:
        covered += lower.count(word) * len(word)
    return [float(n), classes.count(1) / n, classes.count(2) / n,
            sum(a != b for a, b in zip(classes, classes[1:])) / n, len(set(value)) / n, min(1.0, covered / n)]


def _bucket(word: str, buckets: int) -> list[float]:
    out = [0.0] * buckets
    if word:
        out[zlib.crc32(word.lower().encode("utf-8", "replace")) % buckets] = 1.0
    return out


def _words_around(text: str, start: int, end: int) -> tuple[str, str]:
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 40):start])
    after = re.findall(r"[^\W\d_]+", text[end:end + 40])
    return before[-1] if before else "", after[0] if after else ""


def spans(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of every candidate, and whether it is assigned to something that holds credentials."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    free, at = [], 0
    for m in RUN.finditer(text):
        while at < len(assigned) and assigned[at][1] <= m.start():
            at += 1
        if at == len(assigned) or m.end() <= assigned[at][0]:
            free.append((*m.span(), False))
    return sorted([(start, end, True) for start, end in assigned] + free)


def clear_label(value: str, assigned: bool) -> int | None:
    """1 for what is surely a credential, 0 for what surely isn't, None for the rest."""
    if KEY_FORMAT.fullmatch(value):
        return 1
    if assigned:
        return int(not PLACEHOLDER.fullmatch(value))
    return 0 if PLAIN.fullmatch(value) else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, strings in slices(batches):
        rows = []
        for doc_id, path, text in zip(part.column("doc_id").to_pylist(), part.column("path").to_pylist(), strings):
            for start, end, assigned in spans(text):
                before, after = _words_around(text, start, end)
                value = text[start:end]
                rows.append((doc_id, start, end - start, clear_label(value, assigned), shape(value)
                             + _bucket(path, PATH_BUCKETS) + _bucket(before, WORD_BUCKETS) + _bucket(after, WORD_BUCKETS)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([], [], [], [], []),
            (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.float64())))],
            ["doc_id", "start", "length", "label", "values"])


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Everything that looks like a credential: ``doc_id``, ``start``, ``length``, ``label`` and feature ``values``.

    Places count characters.  ``label`` is set in clear cases only.  Repeated
    rows count once; without the column ``path_col``, paths count as empty.
    """
    path = F.col(path_col).cast("string") if path_col in docs.columns else F.lit("")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(path, F.lit("")).alias("path"))
    return texts.mapInArrow(_candidates, "doc_id long, start long, length long, label int, values array<double>").distinct()


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate of ``docs`` with its ``score`` and whether it is a ``secret``.

    ``findings`` are reviewed candidates: ``doc_id``, ``start`` and ``label``
    (1: a secret, 0: a false alarm); by default, the candidates' own clear
    labels.  About ``MAX_FINDINGS`` of them, chosen
    by a hash, train the forest.  With labels of one kind only, every candidate gets that label.
    """
    found = cut_lineage(candidates(docs))
    known = (found if findings is None else findings).where("label IS NOT NULL").groupBy("doc_id", "start").agg(
        F.max(F.col("label").cast("double")).alias("label"))
    found = found.drop("label")
    share = MAX_FINDINGS / max(known.count(), MAX_FINDINGS)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1_000_000)) < int(share * 1_000_000))
    columns = [F.col("values")[i].alias(name) for i, name in enumerate(FEATURES)]
    examples = found.join(F.broadcast(chosen), ["doc_id", "start"]).select("label", *columns).persist()
    labels = [r[0] for r in examples.select("label").distinct().collect()]
    if len(labels) < 2:
        score = F.lit(labels[0] if labels else 0.0)
        return found.select("doc_id", "start", "length", score.alias("score"), (score >= threshold).alias("secret"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(examples)
    examples.unpersist()
    scored = model.transform(found.select("doc_id", "start", "length", *columns))
    return scored.select("doc_id", "start", "length",
                         vector_to_array("probability")[1].alias("score")).withColumn("secret", F.col("score") >= threshold)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents with its score, from a forest trained on the clear cases."""
    return find_secrets(read_table(spark, data_dir, "documents"))


ship_with_tasks(__name__)
