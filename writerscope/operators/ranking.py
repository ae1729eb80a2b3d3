"""Distributed ranks, positions and running totals.

Spark's ranking window functions need one partition when the window has no
PARTITION BY, which funnels every row through a single task.  These helpers
instead split the ordered key space into ranges with sampled split points,
take running totals inside each range in parallel, and add each range's
offset from a table with one row per range.  The split points only affect
balance; the results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from writerscope.session import cut_lineage


def with_running_totals(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                        buckets: int | None = None) -> DataFrame:
    """Add ``before_<c>`` (sum of ``c`` over all rows strictly earlier in
    ``order_cols`` order) and ``total_<c>`` (sum over all rows) for each
    ``c`` in ``sum_cols``.

    ``order_cols`` must be a unique, non-null key.  Rows are range-partitioned
    into ``buckets`` ranges (default: the shuffle partition count) and written
    once with the number of their range, so the ranges stay fixed however
    often the result is read.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cut_lineage(df.repartitionByRange(buckets, *order_cols).withColumn("_bucket", F.spark_partition_id()))
    per_bucket = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    # One row per bucket: bounded by ``buckets``, so a single-partition
    # window and a broadcast of the result are safe.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "_bucket",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sum_cols],
        *[F.coalesce(F.sum(c).over(everything), F.lit(0)).alias(f"total_{c}") for c in sum_cols])
    inside = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumns({f"_inside_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sum_cols})
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumns({f"before_{c}": F.col(f"_offset_{c}") + F.col(f"_inside_{c}") for c in sum_cols})
    return out.drop("_bucket", *[f"_offset_{c}" for c in sum_cols], *[f"_inside_{c}" for c in sum_cols])


def value_rank_table(df: DataFrame, value_col: str, buckets: int | None = None) -> DataFrame:
    """One row per distinct non-null value with its average-tie ranks.

    Columns: the value, ``below`` (rows with a smaller value), ``ties``,
    ``above``, ``n`` (non-null rows), ``avg_rank`` = below + (ties + 1) / 2,
    ``pct_rank`` = avg_rank / n (pandas ``rank(pct=True)``) and
    ``desc_rank`` (the same counted from the largest value).
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(value_col).agg(F.count(F.lit(1)).alias("ties")))
    ranked = with_running_totals(counts, [value_col], ["ties"], buckets)
    return ranked.select(
        value_col,
        F.col("before_ties").alias("below"), "ties",
        (F.col("total_ties") - F.col("before_ties") - F.col("ties")).alias("above"),
        F.col("total_ties").alias("n"),
    ).withColumns({
        "avg_rank": F.col("below") + (F.col("ties") + 1) / 2.0,
        "desc_rank": F.col("above") + (F.col("ties") + 1) / 2.0,
    }).withColumn("pct_rank", F.col("avg_rank") / F.col("n"))


def value_rank_tables(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Average-tie rank tables of several columns in one pass.

    One row per (``measure``, distinct non-null ``value``) with ``below``,
    ``ties``, ``n``, ``avg_rank`` and ``pct_rank`` computed within each
    measure.  All columns share a single value-count aggregate and a single
    set of running totals ordered by (measure, value); per-measure offsets
    come from a table with one row per measure.
    """
    items = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in columns])
    long = df.select(F.inline(items)).where(F.col("value").isNotNull())
    counts = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("ties"))
    ranked = with_running_totals(counts, ["measure", "value"], ["ties"], buckets)
    # One row per measure: a bounded broadcast.
    per = ranked.groupBy("measure").agg(F.sum("ties").alias("n"), F.min("before_ties").alias("_start"))
    out = ranked.join(F.broadcast(per), "measure")
    below = F.col("before_ties") - F.col("_start")
    # Written once: one row per (measure, value), joined back once per measure.
    return cut_lineage(out.select("measure", "value", below.alias("below"), "ties", "n").withColumns({
        "avg_rank": F.col("below") + (F.col("ties") + 1) / 2.0}).withColumn(
        "pct_rank", F.col("avg_rank") / F.col("n")))


#: Ranks in the sketches that bracket medians are off by at most one part in this many.
SKETCH_ACCURACY = 10_000


def exact_medians(df: DataFrame, columns: Sequence[str], margin: float = 2 / SKETCH_ACCURACY) -> dict:
    """The median of each column's non-null values (None without any).

    A sketch brackets the middle of every column, ``margin`` of its rows to
    either side, and only the values inside the bracket are then counted one
    by one.  No column is sorted or shuffled as a whole.
    """
    items = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])
    values = df.select(F.inline(items)).where("value IS NOT NULL")
    # One row per column.
    brackets = values.groupBy("measure").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)], SKETCH_ACCURACY).alias("bracket"))
    # Everything below the bracket counts as one value, NULL.
    counts = (values.join(F.broadcast(brackets), "measure").where(F.col("value") <= F.col("bracket")[1])
              .groupBy("measure", "n", F.when(F.col("value") >= F.col("bracket")[0], F.col("value")).alias("value"))
              .agg(F.count("*").alias("ties")))
    upto = F.sum("ties").over(Window.partitionBy("measure").orderBy(F.col("value").asc_nulls_first()))
    middle = [F.max(F.when((k <= F.col("upto")) & (k > F.col("upto") - F.col("ties")), F.col("value")))
              for k in (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)]
    found = dict(counts.withColumn("upto", upto).groupBy("measure").agg((middle[0] + middle[1]) / 2).collect())
    missed = [c for c, median in found.items() if median is None]
    return dict.fromkeys(columns) | found | (exact_medians(df, missed, margin * 100) if missed else {})


def grouped_percentiles(df: DataFrame, group: str, value_col: str, fractions: Sequence[float]) -> DataFrame:
    """``group`` and ``percentiles``: the exact percentiles of each group's
    values, linearly interpolated, from distributed value counts.

    Rows without a group or value are left out.  No task holds all values of
    a group.
    """
    counts = (df.select(F.col(group).alias("_group"), F.col(value_col).cast("double").alias("_value")).dropna()
              .groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_ties")))
    return _percentiles_of_counts(counts, fractions).withColumnRenamed("_group", group)


def weighted_medians(df: DataFrame, columns: Sequence[str], weight: str) -> dict:
    """The median of each column's non-null values (None without any), where
    every row counts ``weight`` times."""
    items = F.array(*[F.struct(F.lit(c).alias("_group"), F.col(f"`{c}`").cast("double").alias("_value")) for c in columns])
    counts = (df.select(F.col(weight).alias("_weight"), F.inline(items)).where("_value IS NOT NULL")
              .groupBy("_group", "_value").agg(F.sum("_weight").alias("_ties")))
    # One row per column.
    return dict.fromkeys(columns) | {r[0]: r[1][0] for r in _percentiles_of_counts(counts, [0.5]).collect()}


def _percentiles_of_counts(counts: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """``_group`` and ``percentiles`` from rows of ``_group``, ``_value`` and
    how often it occurs, ``_ties``."""
    ranked = with_running_totals(counts, ["_group", "_value"], ["_ties"])
    # One row per group.
    per = ranked.groupBy("_group").agg(F.sum("_ties").alias("_n"), F.min("before__ties").alias("_start"))
    below = F.col("before__ties") - F.col("_start")

    def at(position):
        return F.max(F.when((below <= position) & (position < below + F.col("_ties")), F.col("_value")))

    found = []
    for fraction in fractions:
        place = F.lit(fraction) * (F.col("_n") - 1)
        share = F.max(place - F.floor(place))
        found.append(at(F.floor(place)) * (1 - share) + at(F.ceil(place)) * share)
    return ranked.join(per, "_group").groupBy("_group").agg(F.array(*found).alias("percentiles"))


def with_percentile_ranks(df: DataFrame, columns: dict, key: str = "hcp_id", buckets: int | None = None) -> DataFrame:
    """Add, for each ``target: source`` pair, the average-tie percentile
    rank of ``source`` over the rows of ``df``.

    ``key`` is unique in ``df``.  One ranking pass serves all pairs, and the
    ranks are gathered per key first, so the wide rows are joined once.
    """
    sources = list(dict.fromkeys(columns.values()))
    tables = value_rank_tables(df, sources, buckets).select("measure", "value", "pct_rank")
    items = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in sources])
    ranks = (df.select(F.col(key).alias("_rank_key"), F.inline(items)).join(tables, ["measure", "value"]).groupBy("_rank_key")
             .agg(*[F.max(F.when(F.col("measure") == source, F.col("pct_rank"))).alias(target)
                    for target, source in columns.items()]))
    return df.join(ranks, F.col(key).eqNullSafe(F.col("_rank_key")), "left").drop("_rank_key")


def with_percentile_rank(df: DataFrame, value_col: str, out_col: str,
                         buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = average-tie percentile rank of ``value_col`` over the
    rows of ``df`` (NULL stays NULL)."""
    table = value_rank_table(df, value_col, buckets).select(
        F.col(value_col).alias("_rank_value"), F.col("pct_rank").alias(out_col))
    return (df.join(table, F.col(value_col) == F.col("_rank_value"), "left")
            .drop("_rank_value"))


def with_positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "position",
                   buckets: int | None = None) -> DataFrame:
    """Add a 1-based row position in ``order_cols`` order (a unique key) and
    the row count ``n``."""
    ones = df.withColumn("_one", F.lit(1))
    out = with_running_totals(ones, order_cols, ["_one"], buckets)
    return (out.withColumn(out_col, F.col("before__one") + 1)
            .withColumnRenamed("total__one", "n")
            .drop("_one", "before__one"))
