"""How likely a language model trained on the corpus finds each document.

Words are counted over all training documents.  Every task trains the model
on its own documents, and the results are averaged.  Scoring looks common
words up in memory; rarer ones are joined with the table of counts, which
grows with the corpus and never leaves Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.llm import log_bilinear
from writerscope.llm.log_bilinear import END, Predictions, Trainer, Vocabulary, contexts, token_blocks
from writerscope.llm.texts import keyed_texts, read_table, slices
from writerscope.session import cut_lineage

#: Words held in memory by every task, at most.
MAX_COMMON = 200_000
#: The most frequent words have a symbol of their own, and so have the most frequent endings of other words.
WORD_SYMBOLS, ENDING_SYMBOLS = 1000, 250
#: What every count is raised by; one unseen word is allowed for.
SMOOTHING = 0.1
#: A task passes its counts on when it holds this many words.
FLUSH_WORDS = 500_000


def held_out(doc_id="doc_id"):
    """True for the tenth of all documents that the model never sees; a NULL id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0


def _texts(docs: DataFrame) -> DataFrame:
    return keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` of every token, ``END`` included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def table():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])

        for _, texts in slices(batches):
            for text in texts:
                for words in token_blocks(text):
                    counts.update(words)
            if len(counts) > FLUSH_WORDS:
                yield table()
                counts.clear()
        yield table()

    return _texts(docs).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The vocabulary of a table of word counts, and the count below which words are not in its memory."""
    level = F.floor(8 * F.log2("count"))
    least, types = 1 << 62, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("n"), F.min("count").alias("least")).orderBy(
            F.desc("level")).collect():
        types += row.n
        if types > MAX_COMMON:
            break
        least = row.least
    common = sorted(((r["count"], r["word"]) for r in counts.where(F.col("count") >= least).collect()),
                    key=lambda r: (-r[0], bytes(r[1])))
    words = [bytes(w) for _, w in common]
    if END not in words:
        common.append((counts.where(F.col("word") == F.lit(END)).agg(F.sum("count")).first()[0] or 0, END))
        words.append(END)
    totals = np.array([c for c, _ in common], np.float64)

    alone = words[:WORD_SYMBOLS] if END in words[:WORD_SYMBOLS] else [*words[:WORD_SYMBOLS - 1], END]
    symbol = {w: i for i, w in enumerate(alone)}
    # At most 256 * 256 + 256 endings.
    rest = {bytes(r.ending): [r.mass, r.types] for r in counts.groupBy(F.expr("substring(word, -2, 2)").alias("ending")).agg(
        F.sum("count").alias("mass"), F.count("*").alias("types")).collect()}
    for word, total in zip(words, totals):
        if word in symbol and word[-2:] in rest:
            rest[word[-2:]][0] -= total
            rest[word[-2:]][1] -= 1
    frequent = sorted((e for e in rest if rest[e][0] > 0), key=lambda e: (-rest[e][0], e))[:ENDING_SYMBOLS]
    endings = {e: len(alone) + i for i, e in enumerate(frequent)}

    size = len(alone) + len(endings) + 1
    masses, shares = np.zeros(size), np.zeros(size)
    masses[:len(alone)] = [totals[i] for i, w in enumerate(words) if w in symbol]
    for ending, (mass, kinds) in rest.items():
        at = endings.get(ending, size - 1)
        masses[at] += mass
        shares[at] += mass + SMOOTHING * kinds
    symbols = np.array([symbol.get(w, endings.get(w[-2:], size - 1)) for w in words], np.int16)
    log_share = np.where(np.arange(size) < len(alone), 0.0, -np.log10(shares + SMOOTHING))
    return Vocabulary({w: i for i, w in enumerate(words)}, totals, symbols, endings, masses + SMOOTHING, log_share,
                      len(alone)), least


def train(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The vectors after one pass over ``docs``: each task trains a copy of the model, and the copies are averaged by their positions."""
    start = np.concatenate([p.ravel() for p in log_bilinear.initial_parameters(vocabulary)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(vocabulary, seed=TaskContext.get().partitionId())
        for _, texts in slices(batches):
            for text in texts:
                trainer.add(np.concatenate([vocabulary.read(words)[1] for words in token_blocks(text)]))
        trainer.flush()
        values = np.concatenate([trainer.before.ravel(), trainer.after.ravel()]).astype(np.float64)
        if trainer.positions:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values))), pa.array(values * trainer.positions),
                 pa.array(np.full(len(values), trainer.positions))], ["parameter", "value", "positions"])

    learned = (_texts(docs).mapInArrow(run, "parameter long, value double, positions long").groupBy("parameter")
               .agg((F.sum("value") / F.sum("positions")).alias("value")).collect())
    for row in learned:
        start[row.parameter] = row.value
    width = log_bilinear.DIMENSIONS
    split = 2 * len(vocabulary.masses) * width
    return start[:split].reshape(-1, width), start[split:].reshape(-1, width + 1)


def _score_text(text: bytes, vocabulary: Vocabulary, predictions: Predictions) -> tuple[int, int, float, float, Counter]:
    """Tokens and known tokens, the sum of log10(count + 0.1), the model's log10 probability, and the rarer words.

    The two sums lack what the counts of the rarer words add to both.
    """
    symbols, known, counted, shared, rare = [], 0, 0.0, 0.0, Counter()
    for words in token_blocks(text):
        at, found = vocabulary.read(words)
        logs = np.where(at >= 0, np.log10(vocabulary.counts.take(at) + SMOOTHING), 0.0)
        known += int(np.count_nonzero(vocabulary.counts.take(at[at >= 0])))
        counted += logs.sum()
        shared += logs[found >= vocabulary.alone].sum() + vocabulary.log_share.take(found).sum()
        rare.update([words[i] for i in np.flatnonzero(at < 0).tolist()])
        symbols.append(found)
    symbols = np.concatenate(symbols)
    one, two = contexts(symbols, vocabulary.end)
    model = predictions.log_probability(one, two, symbols).sum(dtype=np.float64) / np.log(10)
    return len(symbols), known, counted, model + shared, rare


def lm_scores(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Score whole texts with a log-bilinear model trained on ``training_docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and
    the end of the text), ``n_known`` (those that training has seen),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts alone) and ``score`` (by the model).  Words differ by case only
    outside A-Z.  NULL texts count as empty, and repeated rows are each scored
    and, in training, each counted.  Without training documents every word is
    unseen.
    """
    counts = cut_lineage(count_words(training_docs))
    total, types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    vocabulary, least = build_vocabulary(counts)
    # Tasks carry at most MAX_COMMON words and one vector for each symbol.
    vectors = train(training_docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictions = Predictions(*vectors)
        for part, texts in slices(batches):
            rows = []
            for doc_id, digest, text in zip(part.column("doc_id").to_pylist(), part.column("digest").to_pylist(), texts):
                *sums, rare = _score_text(text, vocabulary, predictions)
                # The row with the sums has a word of its own too, one with a space, so that the join spreads these rows.
                rows.append((doc_id, digest, b" %d" % digest, 0, 1, *sums))
                rows += [(doc_id, digest, word, n, 0, 0, 0, 0.0, 0.0) for word, n in rare.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types_out)], names)

    names = ["doc_id", "digest", "word", "n", "copies", "n_tokens", "n_known", "counted", "model"]
    types_out = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, *[pa.float64()] * 2]
    schema = "doc_id long, digest long, word binary, n long, copies long, n_tokens long, n_known long, counted double, model double"
    scored = _texts(docs).withColumn("digest", F.xxhash64("text")).mapInArrow(run, schema)

    rare = counts.where(F.col("count") < least)
    met = scored.join(rare, "word", "left")
    added = F.coalesce(F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)), F.lit(0.0))
    sums = met.groupBy("doc_id", "digest").agg(
        F.sum("copies").alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.sum("counted") + added).alias("counted"), (F.sum("model") + added).alias("model"))
    each = lambda c: F.col(c) / F.col("copies")
    smoothed = float(np.log10(total + SMOOTHING * (types + 1)))
    return sums.select(
        "doc_id", F.explode(F.expr("sequence(1L, copies)")).alias("copy"), each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (each("counted") - each("n_tokens") * smoothed).alias("base_score"), each("model").alias("score")).drop("copy")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = lm_scores(docs, docs.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_with_tasks(__name__)
