"""Text quality: logistic regression over hashed word n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.llm.ftrl import Ftrl, score, train
from writerscope.llm.ngrams import style_grams
from writerscope.llm.texts import read_table

#: Labelled documents used for training, at most.
MAX_EXAMPLES = 20_000
#: Documents that score this much or more are good.
THRESHOLD = 0.3


def held_out(doc_id="doc_id"):
    """True for the fifth of all documents whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                   threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every document.

    ``labels`` holds ``doc_id`` and ``quality`` (0/1) of the documents to
    learn from.  Only the text is scored.  NULL and empty texts get the score
    of a text without evidence; without labels every score is 0.5.
    """
    settings = Ftrl(alpha=0.1, l2=1.0, epochs=3)
    model = train(docs, labels.select("doc_id", F.col("quality").alias("label")), style_grams, max_examples, settings)
    scored = score(docs, model, style_grams)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents after learning from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
