"""Versioned Parquet tables: upsert by key without rewriting in place.

A table is a Parquet dataset partitioned by an integer ``version``.  An
upsert reads the latest version, merges the new rows, and appends the
result as the next version only when something changed, so a failed write
never damages the current version and readers always see a whole one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the table at ``path`` (without the version
    column), or None when the table does not exist yet."""
    try:
        all_versions = spark.read.parquet(path)
        all_versions.schema
    except AnalysisException:
        return None
    latest = all_versions.select(F.max(VERSION)).scalar()
    return all_versions.where(F.col(VERSION) == latest).drop(VERSION)


def _latest_number(spark: SparkSession, path: str) -> int:
    try:
        row = spark.read.parquet(path).agg(F.max(VERSION)).collect()[0][0]
    except AnalysisException:
        return 0
    return int(row or 0)


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, key: str,
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``.

    Per ``key`` the row with the greatest ``order`` tuple wins (NULL fields
    lose), whether it was already stored or is new; so applying the same
    rows again, or in any order, gives the same table.  Returns the current
    table as stored.
    """
    columns = [c for c in updates.columns]
    existing = read_latest(spark, path)
    combined = updates if existing is None else existing.select(*columns).unionByName(updates)
    rest = [c for c in columns if c != key and c not in order]
    merged = (combined.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_w"))
              .select(key, *[F.col("_w")[c].alias(c) for c in columns if c != key]))
    merged = merged.select(*columns)
    if existing is not None:
        changed = merged.exceptAll(existing.select(*columns)).limit(1).count()
        if changed == 0:
            return existing.select(*columns)
    version = _latest_number(spark, path) + 1
    merged.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(VERSION).parquet(path)
    return read_latest(spark, path).select(*columns)
