"""Descriptive statistics over providers (one row per distinct provider)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from writerscope.functions.labels import writer_label
from writerscope.functions.numeric import bias_corrected_skew, r2, r4, ratio
from writerscope.operators.providers import FLAG_COLUMNS, PROVIDER_MEASURES, distinct_providers
from writerscope.operators.ranking import exact_medians, grouped_percentiles, value_rank_table, with_positions

#: Measures profiled per segment.
SEGMENT_PROFILE_MEASURES = ("power_score", "target_trx", "total_calls", "specialty_score",
                            "tenure_years", "referral_score", "switch_flag", "early_stop_flag")


def _long(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure") -> DataFrame:
    """Unpivot ``measures`` (cast to double) into (name, value) rows."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), name, "value")


def segment_distribution(hcp: DataFrame) -> DataFrame:
    """Count and share of providers per segment and per region (as given)."""
    providers = distinct_providers(hcp)
    total = providers.select(F.count(F.lit(1))).scalar()
    parts = []
    for dimension, col in (("segment", "hcp_segment"), ("region", "region_name")):
        parts.append(providers.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
                     .agg(F.count(F.lit(1)).alias("providers"))
                     .select(F.lit(dimension).alias("dimension"), "value", "providers"))
    both = parts[0].unionByName(parts[1])
    return both.withColumn("pct", r2(F.col("providers") / total * 100))


def segment_profile(hcp: DataFrame, measures=SEGMENT_PROFILE_MEASURES) -> DataFrame:
    """Mean, sample std and count of key measures per segment."""
    providers = distinct_providers(hcp).where(F.col("hcp_segment").isNotNull())
    long = _long(providers, ["hcp_segment"], measures)
    v = F.col("value")
    return long.groupBy("hcp_segment", "measure").agg(
        r2(F.avg(v)).alias("mean"), r2(F.stddev_samp(v)).alias("std"), F.count(v).alias("n"))


def region_segment_crosstab(hcp: DataFrame) -> DataFrame:
    """Provider counts for every (region, segment) pair seen, zero-filled."""
    providers = (distinct_providers(hcp)
                 .where(F.col("region_name").isNotNull() & F.col("hcp_segment").isNotNull()))
    cells = providers.groupBy("region_name", "hcp_segment").agg(F.count(F.lit(1)).alias("providers"))
    segments = cells.select(F.collect_set("hcp_segment")).scalar()
    grid = cells.select("region_name").distinct().select("region_name", F.explode(segments).alias("hcp_segment"))
    return (grid.join(cells, ["region_name", "hcp_segment"], "left")
            .select("region_name", "hcp_segment", F.coalesce("providers", F.lit(0)).alias("providers")))


def box_summary(hcp: DataFrame, value_col: str = "power_score", group_col: str = "hcp_segment") -> DataFrame:
    """Quartiles (linear interpolation), whisker ends and outlier count per group."""
    rows = (distinct_providers(hcp).where(F.col(value_col).isNotNull() & F.col(group_col).isNotNull())
            .select(group_col, F.col(value_col).cast("double").alias("_v")))
    q = (rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"))
         .join(grouped_percentiles(rows, group_col, "_v", [0.25, 0.5, 0.75]), group_col))
    q = q.select(group_col, "n", F.col("percentiles")[0].alias("q1"), F.col("percentiles")[1].alias("median"),
                 F.col("percentiles")[2].alias("q3"))
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # One row per group: joined back to the values of each group.
    w = rows.join(q.select(group_col, "_lo", "_hi"), group_col).groupBy(group_col).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"))
    return q.join(w, group_col).select(group_col, "n", "q1", "median", "q3", "whisker_low",
                                       "whisker_high", "outliers")


def correlation_matrix(hcp: DataFrame, measures=PROVIDER_MEASURES, fill_zero: bool = False,
                       deduplicate: bool = True) -> DataFrame:
    """Pairwise-complete Pearson correlation for every pair (a before b).

    Each row contributes one (a, b, x, y) item per pair of measures where
    both are present (a fixed number per row, set by the schema); a grouped
    aggregate of co-moments then gives r.  Partial aggregation runs in the
    same stage as the expansion, so only one small row per pair and
    partition is shuffled.  r is NULL when fewer than two pairs exist or
    either side is constant over them.
    """
    providers = distinct_providers(hcp) if deduplicate else hcp
    cols = {m: (F.coalesce(F.col(m).cast("double"), F.lit(0.0)) if fill_zero else F.col(m).cast("double"))
            for m in measures}
    data = providers.select(*[c.alias(m) for m, c in cols.items()])
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    items = F.array(*[F.struct(F.lit(k).alias("k"), F.col(a).alias("x"), F.col(b).alias("y"))
                      for k, (a, b) in enumerate(pairs)])
    long = data.select(F.inline(items)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("k").agg(F.count(F.lit(1)).alias("pairs"), F.regr_sxy("y", "x").alias("sxy"),
                                  F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = providers.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "k int, measure_a string, measure_b string")
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return names.join(stats, "k", "left").select(
        "measure_a", "measure_b", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        # Rounding can carry a perfect correlation just past 1.
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def flag_stats(hcp: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Mean, total, percentage and count of each behaviour count column."""
    long = _long(distinct_providers(hcp), [], flags, "flag")
    v = F.col("value")
    return long.groupBy("flag").agg(
        r4(F.avg(v)).alias("mean"), F.sum(v).cast("bigint").alias("total"),
        r2(F.avg(v) * 100).alias("pct"), F.count(v).alias("n"))


def flags_by_segment(hcp: DataFrame, flags=FLAG_COLUMNS) -> DataFrame:
    """Mean of each behaviour count per segment, and the mean times 100."""
    providers = distinct_providers(hcp).where(F.col("hcp_segment").isNotNull())
    long = _long(providers, ["hcp_segment"], flags, "flag")
    v = F.col("value")
    return long.groupBy("hcp_segment", "flag").agg(r4(F.avg(v)).alias("mean"), r2(F.avg(v) * 100).alias("pct"))


def power_distribution(hcp: DataFrame, value_col: str = "power_score") -> DataFrame:
    """Centre, spread, range, corrected skew and shares above 0 and 0.5."""
    v = F.col(value_col).cast("double")
    providers = distinct_providers(hcp)
    median = exact_medians(providers, [value_col])[value_col]
    one = providers.agg(
        F.count(v).alias("n"), F.avg(v).alias("_mean"), F.lit(median).cast("double").alias("_median"),
        F.stddev_samp(v).alias("_std"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.skewness(v).alias("_g1"), F.count(F.lit(1)).alias("_all"),
        F.count_if(v > 0).alias("_pos"), F.count_if(v > 0.5).alias("_half"))
    skew = F.when((F.col("n") >= 3) & (F.col("_std") > 0), r4(bias_corrected_skew(F.col("_g1"), F.col("n"))))
    return one.select("n", r4("_mean").alias("mean"), r4("_median").alias("median"), r4("_std").alias("std"),
                      "min", "max", skew.alias("skew"),
                      r2(ratio(F.col("_pos"), F.col("_all")) * 100).alias("pct_positive"),
                      r2(ratio(F.col("_half"), F.col("_all")) * 100).alias("pct_above_half"))


def power_by_segment(hcp: DataFrame, value_col: str = "power_score") -> DataFrame:
    v = F.col(value_col).cast("double")
    providers = distinct_providers(hcp).where(F.col("hcp_segment").isNotNull())
    medians = grouped_percentiles(providers, "hcp_segment", value_col, [0.5])
    stats = providers.groupBy("hcp_segment").agg(
        r4(F.avg(v)).alias("mean"), r4(F.stddev_samp(v)).alias("std"), F.count(v).alias("n"))
    return stats.join(medians, "hcp_segment", "left").select(
        "hcp_segment", "mean", r4(F.col("percentiles")[0]).alias("median"), "std", "n")


def percentile_rank(hcp: DataFrame, value_col: str = "power_score") -> DataFrame:
    """Average-tie ranks of every provider's value (NULL stays NULL)."""
    providers = distinct_providers(hcp).select("hcp_id", value_col)
    table = value_rank_table(providers, value_col).select(
        F.col(value_col).alias("_rv"), "avg_rank", "pct_rank", "desc_rank")
    return (providers.join(table, F.col(value_col) == F.col("_rv"), "left")
            .select("hcp_id", value_col, "avg_rank", "pct_rank", "desc_rank"))


def rank_quartiles(hcp: DataFrame, value_col: str = "power_score") -> DataFrame:
    """Quartile of each provider's position in (value, id) order.

    quartile = max(1, ceil(4 (r - 1) / (n - 1))), the quartile of ranks
    1..n cut at equal widths.
    """
    providers = distinct_providers(hcp).select("hcp_id", value_col)
    present = providers.where(F.col(value_col).isNotNull())
    placed = with_positions(present, [value_col, "hcp_id"])
    qn = F.when(F.col("n") == 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(4.0 * (F.col("position") - 1) / (F.col("n") - 1)).cast("int")))
    ranked = placed.select("hcp_id", value_col, F.col("position").cast("bigint").alias("position"),
                           qn.cast("int").alias("quartile_no"))
    ranked = ranked.withColumn("quartile", F.concat(F.lit("Q"), F.col("quartile_no").cast("string")))
    missing = providers.where(F.col(value_col).isNull()).select(
        "hcp_id", value_col, F.lit(None).cast("bigint").alias("position"),
        F.lit(None).cast("int").alias("quartile_no"), F.lit(None).cast("string").alias("quartile"))
    return ranked.unionByName(missing)


def segment_targets(hcp: DataFrame) -> DataFrame:
    """Binary, multiclass and regression targets from segment and power (or,
    without a power score, the prescription volume)."""
    seg = F.col("hcp_segment")
    value = "power_score" if "power_score" in hcp.columns else "target_trx"
    return distinct_providers(hcp).select(
        "hcp_id", writer_label().alias("target_binary"),
        F.when(seg == "Potential Writer", 0).when(seg == "Lapsed Writer", 1).when(seg == "Writer", 2)
         .otherwise(0).alias("target_multiclass"),
        F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("target_regression"))


def potential_target(hcp: DataFrame) -> DataFrame:
    """Potential score mixing segment, power, responsiveness and calls; label
    for scores at or above their median.

    Without a power score column its term counts half, without suggested calls
    they count as 50 %, and without call totals as none.
    """
    providers = distinct_providers(hcp)
    present = set(providers.columns)
    providers = providers.withColumns({c: F.lit(value) for c, value in (
        ("called_when_suggested_pct", 50.0), ("total_calls", 0.0), ("power_score", 0.0)) if c not in present})
    seg = F.col("hcp_segment")
    seg_points = (F.when(seg == "Writer", 3).when(seg == "Potential Writer", 2)
                  .when(seg == "Lapsed Writer", 1).otherwise(0))
    ranges = providers.select(F.struct(F.min("power_score").alias("pmin"), F.max("power_score").alias("pmax"),
                                       F.max("total_calls").alias("cmax"))).scalar()
    providers = providers.withColumn("_r", ranges)
    pmin, pmax, cmax = F.col("_r.pmin"), F.col("_r.pmax"), F.col("_r.cmax")
    power = (F.col("power_score") - pmin) / (pmax - pmin + 0.001) if "power_score" in present else F.lit(0.5)
    score = (0.4 * seg_points + 0.3 * power
             + 0.15 * F.col("called_when_suggested_pct") / 100
             + 0.15 * F.col("total_calls") / (cmax + 1))
    scored = providers.select("hcp_id", score.cast("double").alias("potential_score"))
    median = exact_medians(scored, ["potential_score"])["potential_score"]
    return scored.withColumn(
        "target", F.when(F.col("potential_score") >= F.lit(median).cast("double"), 1).otherwise(0))


def class_counts(hcp: DataFrame) -> DataFrame:
    """Providers per writer label (1 = Writer)."""
    return (distinct_providers(hcp).select(writer_label().alias("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("count")))


def class_weights(hcp: DataFrame) -> DataFrame:
    """Balanced weights n / (k * count) per label."""
    counts = class_counts(hcp)
    # At most one row per label value: a global window is trivially small.
    n = F.sum("count").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select("label", "count", (n / (k * F.col("count"))).alias("weight"))


def class_balance(hcp: DataFrame, threshold: float = 0.3) -> DataFrame:
    counts = class_counts(hcp)
    everything = Window.partitionBy()
    smallest = F.min("count").over(everything)
    first_minority = F.min(F.when(F.col("count") == smallest, F.col("label"))).over(everything)
    return counts.select(
        "label", "count",
        r2(F.col("count") / F.sum("count").over(everything) * 100).alias("pct"),
        (F.col("label") == first_minority).alias("minority"),
        (smallest / F.max("count").over(everything) < threshold).alias("imbalanced"))


def impute_missing(hcp: DataFrame) -> DataFrame:
    """Counts and flags get 0; other numeric measures get their median.

    A column whose lower-cased name contains ``sum``, ``count``, ``flag`` or
    ``enrollment_channel`` is a count.  The medians are exact
    and come from distributed value counts of the distinct providers.
    """
    providers = distinct_providers(hcp)
    numeric = [f.name for f in providers.schema.fields
               if f.dataType.typeName() in ("double", "float", "long", "integer", "short")
               and f.name != "hcp_id"]
    zero_fill = [c for c in numeric if any(t in c.lower() for t in ("sum", "count", "flag", "enrollment_channel"))]
    median_fill = [c for c in numeric if c not in zero_fill]
    exprs = {c: F.coalesce(F.col(c), F.lit(0)) for c in zero_fill}
    if median_fill:
        medians = exact_medians(providers, median_fill)
        exprs.update({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in median_fill})
    return providers.select("hcp_id", *[exprs[c].alias(c) for c in numeric])


def provider_summary(hcp: DataFrame) -> DataFrame:
    """One-row provider headline counts and means (part of domain insights)."""
    providers = distinct_providers(hcp)
    seg = F.col("hcp_segment")
    return providers.agg(
        F.count(F.lit(1)).alias("providers"),
        F.count_if(seg == "Writer").alias("writers"),
        F.count_if(seg == "Potential Writer").alias("potential_writers"),
        F.count_if(seg == "Lapsed Writer").alias("lapsed_writers"),
        F.count_distinct("region_name").alias("regions"),
        F.count_distinct("territory_name").alias("territories"),
        r2(F.avg("power_score")).alias("mean_power_score"),
        r2(F.avg("total_calls")).alias("mean_total_calls"))

