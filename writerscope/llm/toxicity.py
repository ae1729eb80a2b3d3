"""Toxic documents: logistic regression over hashed words, word pairs and skip-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.llm.ftrl import score, train
from writerscope.llm.ngrams import word_and_skip_grams
from writerscope.llm.texts import read_table

#: Labelled documents used for training, at most.
MAX_EXAMPLES = 30_000
#: Documents that score this much or more are toxic.
THRESHOLD = 0.7


def held_out(doc_id="doc_id"):
    """True for the third of all documents whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                    threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document.

    ``labels`` holds ``doc_id`` and ``toxic`` (0/1) of the documents to learn
    from.  Only the text is scored.  NULL and empty texts get the score of a
    text without evidence; without labels every score is 0.5.
    """
    model = train(docs, labels.select("doc_id", F.col("toxic").alias("label")), word_and_skip_grams, max_examples)
    scored = score(docs, model, word_and_skip_grams)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents after learning from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    toxic = toxicity_scores(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("_toxic_id"))
    return docs.join(toxic, F.col("doc_id").cast("long") == F.col("_toxic_id"), "left_anti")
