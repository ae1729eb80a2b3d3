"""Exact duplicates by sorting whole texts.

Texts are range-partitioned by their normalised bytes between sampled
splitters and sorted, so equal texts lie next to each other and are found by
comparing each text with its neighbour in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from writerscope.llm.texts import ascii_lower, keyed_texts, read_table
from writerscope.session import cut_lineage

#: Sampled documents per range; a text that fills a quarter of a range or more shows up about 50 times.
SAMPLE_PER_RANGE = 200
CROWD = 50
#: Characters that texts are ranged by before their digest decides.
LEAD_CHARS = 32


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts differ at most in the case of A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest
    or, with ``keep="largest"``, the largest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  NULL
    texts count as empty.

    A text with so many copies that they would fill a large part of one range
    is recognised in the sample and dealt over several ranges, which are
    merged afterwards.  The sample only affects how evenly the work is spread.
    """
    best = F.max if keep == "largest" else F.min
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(docs.count(), 1))
    texts = keyed_texts(docs)
    # At most SAMPLE_PER_RANGE / CROWD rows per range: small enough to broadcast.
    crowds = (texts.sample(share, seed=1).groupBy(F.xxhash64(ascii_lower(F.col("text"))).alias("digest")).count()
              .where(F.col("count") >= CROWD).select("digest", F.ceil(F.col("count") / CROWD).alias("parts")))

    normal = texts.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    dealt = normal.join(F.broadcast(crowds), F.xxhash64("text") == F.col("digest"), "left").select(
        "doc_id", "text", F.substring("text", 1, LEAD_CHARS).alias("lead"), F.xxhash64("text").alias("digest"),
        F.coalesce(F.pmod("doc_id", "parts"), F.lit(-1)).alias("part"))
    # The splitters travel through the driver, so they hold the first characters and a digest, not whole texts.
    place = ["lead", "digest", "part"]
    equal = Window.partitionBy(*place, "text")
    sorted_texts = dealt.repartitionByRange(ranges, *place)
    found = cut_lineage(sorted_texts.select(
        "doc_id", "part", best("doc_id").over(equal).alias("keep_id"), F.count(F.lit(1)).over(equal).alias("group_size"),
        F.sha2("text", 256).alias("text_sha256")))

    # One row per part of a crowded text, bounded like the sample.
    merged = (found.where("part >= 0").groupBy("text_sha256", "part")
              .agg(best("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
              .groupBy("text_sha256").agg(best("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size")))
    out = found.join(F.broadcast(merged), "text_sha256", "left")
    keep_id = F.coalesce("all_keep", "keep_id")
    return out.select("doc_id", keep_id.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
                      (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")


def latest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by text; the copy with the largest id stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
