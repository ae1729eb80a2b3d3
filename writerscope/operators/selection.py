"""Feature selection: constant, correlated and unimportant features.

Statistics are aggregates over the examples; only per-feature results
(bounded by the number of features) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.operators import modeling
from writerscope.operators.modeling import Preset

#: Name fragments that mark domain-priority features in the final choice.
PRIORITY_TERMS = ("enrollment", "power_score", "writer", "prescriber", "call", "meeting", "segment",
                  "behavioral", "retention", "goal", "trend")

#: Quantiles come from summaries of so many rows, which keep at most so many values per feature.
SUMMARY_ROWS = 100_000
SUMMARY_VALUES = 10_000


def _filled(col: str) -> F.Column:
    return F.coalesce(F.col(f"`{col}`").cast("double"), F.lit(0.0))


def variance_filter(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature (NULL read as 0): position, kept = it is not constant,
    and the population variance of the raw values."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.min(_filled(f)).alias(f"lo{i}"), F.max(_filled(f)).alias(f"hi{i}"),
                 F.var_pop(_filled(f)).alias(f"v{i}")]
    one = df.agg(*aggs)
    items = [F.struct(F.lit(f).alias("measure"), F.lit(i + 1).alias("position"),
                      F.coalesce(F.col(f"lo{i}") != F.col(f"hi{i}"), F.lit(False)).alias("kept"),
                      F.col(f"v{i}").alias("variance")) for i, f in enumerate(features)]
    return one.select(F.inline(F.array(*items)))


def constant_features(df: DataFrame, features: Sequence[str]) -> list:
    rows = variance_filter(df, features).collect()
    return [r.measure for r in rows if not r.kept]


def correlation_filter(df: DataFrame, features: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Per feature: the greatest |r| with any earlier feature (NULL read as
    0; NULL when either side is constant) and whether it is kept."""
    from writerscope.operators.provider_stats import correlation_matrix
    pairs = correlation_matrix(df, tuple(features), fill_zero=True, deduplicate=False)
    worst = pairs.groupBy(F.col("measure_b").alias("measure")).agg(F.max(F.abs("r")).alias("max_abs_r"))
    order = df.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "measure string, position int")
    return (order.join(worst, "measure", "left")
            .select("measure", "position", "max_abs_r",
                    (F.col("max_abs_r").isNull() | (F.col("max_abs_r") <= threshold)).alias("kept")))


def correlated_features(df: DataFrame, features: Sequence[str], threshold: float = 0.7) -> list:
    """Features to drop: |r| above ``threshold`` with any earlier feature.

    Uses one distributed correlation over the assembled vector, which scales
    to many features (the k x k matrix is the only thing collected).
    """
    if len(features) < 2:
        return []
    names = [f"_c{i}" for i in range(len(features))]
    filled = df.select(*[_filled(f).alias(n) for f, n in zip(features, names)])
    vec = VectorAssembler(inputCols=names, outputCol="_v").transform(filled).select("_v")
    matrix = Correlation.corr(vec, "_v").collect()[0][0].toArray()
    drop = []
    for j in range(1, len(features)):
        for i in range(j):
            r = matrix[i][j]
            if r is not None and not math.isnan(r) and abs(r) > threshold:
                drop.append(features[j])
                break
    return drop


def importance_table(spark: SparkSession, model_stage, features: Sequence[str], top: int | None = None,
                     places: int | None = None) -> DataFrame:
    """Feature importances of a fitted tree ensemble, ranked (ties by name)."""
    if not hasattr(model_stage, "featureImportances"):
        raise ValueError(f"{type(model_stage).__name__} has no feature importances")
    values = model_stage.featureImportances.toArray()
    ranked = sorted(zip(features, (float(v) for v in values)), key=lambda fv: (-fv[1], fv[0]))
    if top is not None:
        ranked = ranked[:top]
    rows = [(f, round(v, places) if places is not None else v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def forest_importance(examples: DataFrame, features: Sequence[str], top: int = 30,
                      spec: Preset | None = None) -> DataFrame:
    """Impurity importances of a class-balanced forest (100 trees, depth 10)."""
    spec = spec or Preset("importance_forest", "forest", {"numTrees": 100, "maxDepth": 10}, "balanced")
    model = modeling.fit_classifier(examples, features, spec)
    return importance_table(examples.sparkSession, model.stages[-1], features, top)


def value_counts(columns: int):
    """Per column its values and how often each occurs, for up to ``SUMMARY_ROWS`` rows at a time.

    Of more than ``SUMMARY_VALUES`` different values, every value stands for
    those just below it as well, so that all stand for about equally many rows."""
    def summary(frames):
        block = np.concatenate(frames)
        for i in range(columns):
            values, n = np.unique(block[:, i], return_counts=True)
            if len(values) > SUMMARY_VALUES:
                upto = n.cumsum()
                share = np.ceil(np.arange(1, SUMMARY_VALUES + 1) * (upto[-1] / SUMMARY_VALUES))
                last = np.unique(np.searchsorted(upto, np.minimum(share, upto[-1])))
                values, n = values[last], np.diff(upto[last], prepend=0)
            yield pd.DataFrame({"_i": np.full(len(values), i, np.int32), "_v": values, "_n": n})

    def run(batches):
        frames, rows = [], 0
        for pdf in batches:
            frames.append(pdf.to_numpy(dtype=np.float64))
            rows += len(pdf)
            if rows >= SUMMARY_ROWS:
                yield from summary(frames)
                frames, rows = [], 0
        if rows:
            yield from summary(frames)

    return run


def quantile_edges(values: DataFrame, probabilities: Sequence[float]) -> list:
    """Per column of ``values`` (doubles without NULL), its different quantiles in order."""
    counts = (values.mapInPandas(value_counts(len(values.columns)), "_i int, _v double, _n long")
              .groupBy("_i", "_v").agg(F.sum("_n").alias("_n")))
    one = Window.partitionBy("_i")
    placed = counts.select("_i", "_v", F.sum("_n").over(one.orderBy("_v")).alias("_upto"), F.sum("_n").over(one).alias("_all"))
    quantiles = placed.groupBy("_i").agg(F.array(*[
        F.min(F.when(F.col("_upto") >= F.ceil(F.lit(p) * F.col("_all")), F.col("_v"))) for p in probabilities]).alias("q"))
    # A few numbers per column reach the driver.
    edges = {r["_i"]: sorted(set(r["q"])) for r in quantiles.collect()}
    return [edges.get(i, []) for i in range(len(values.columns))]


def _cell_counts(edges: list):
    """Rows per (column, bin, class) of a task; the class comes first, and a value's bin is the number of edges below it."""
    def run(batches):
        cells = {}
        for pdf in batches:
            codes, classes = pd.factorize(pdf.iloc[:, 0], use_na_sentinel=False)
            x = pdf.iloc[:, 1:].to_numpy(dtype=np.float64)
            for i, e in enumerate(edges):
                found = np.bincount(np.searchsorted(e, x[:, i]) * len(classes) + codes, minlength=(len(e) + 1) * len(classes))
                for at in np.flatnonzero(found):
                    cell = i, int(at) // len(classes), classes[at % len(classes)]
                    cells[cell] = cells.get(cell, 0) + int(found[at])
        if cells:
            yield pd.DataFrame([(*cell, n) for cell, n in cells.items()], columns=["_i", "bin", "_y", "_n"])

    return run


def mutual_information(examples: DataFrame, features: Sequence[str], bins: int = 10, top: int = 30,
                       label: str = "label") -> DataFrame:
    """Mutual information (nats) between each feature and the label.

    Each feature (NULL read as 0) is cut into ``bins`` quantile bins from
    approximate split points; MI is computed from the (feature, bin, label)
    counts.  Tasks count their own rows for all features at once, so only
    counts are shuffled.
    """
    columns = [_filled(f).alias(f"_x{i}") for i, f in enumerate(features)]
    edges = quantile_edges(examples.select(*columns), [i / bins for i in range(1, bins)])
    counted = examples.select(F.col(label).cast("string").alias("_y"), *columns).mapInPandas(
        _cell_counts(edges), "_i int, bin int, _y string, _n long")
    names = F.array(*[F.lit(f) for f in features])
    cells = counted.groupBy(F.element_at(names, F.col("_i") + 1).alias("feature"), "bin", "_y").agg(F.sum("_n").alias("_nxy"))
    # Rows per feature are bins x classes: small windows.
    cells = cells.select(
        "feature", "_nxy", F.sum("_nxy").over(Window.partitionBy("feature")).alias("_total"),
        F.sum("_nxy").over(Window.partitionBy("feature", "bin")).alias("_nx"),
        F.sum("_nxy").over(Window.partitionBy("feature", "_y")).alias("_ny"))
    mi = cells.groupBy("feature").agg(
        F.sum(F.col("_nxy") / F.col("_total")
              * F.log(F.col("_nxy") * F.col("_total") / (F.col("_nx") * F.col("_ny")))).alias("mi"))
    ranked = mi.select("feature", F.greatest(F.col("mi"), F.lit(0.0)).alias("mutual_information"))
    out = ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mutual_information").desc(), "feature")))
    return out.where(F.col("rank") <= top)


RFE_PRESET = Preset("rfe_boosted", "boosted", {"maxIter": 50, "maxDepth": 5}, "none")


def recursive_elimination(examples: DataFrame, features: Sequence[str], keep: int = 20, step: int = 5,
                          spec: Preset = RFE_PRESET) -> DataFrame:
    """Fit, drop up to ``step`` least important features, repeat until
    ``keep`` remain.  Survivors rank 1; earlier drops rank higher."""
    current = list(features)
    dropped_rounds = []
    data = examples.select("hcp_id", "label", *[_filled(f).alias(f) for f in features]).persist()
    while len(current) > keep:
        model = modeling.fit_classifier(data, current, spec)
        imps = model.stages[-1].featureImportances.toArray()
        order = sorted(zip(current, imps), key=lambda fv: (fv[1], fv[0]))
        n_drop = min(step, len(current) - keep)
        out = [f for f, _ in order[:n_drop]]
        dropped_rounds.append(out)
        current = [f for f in current if f not in out]
    data.unpersist()
    rows = [(f, 1, None) for f in current]
    for i, out in enumerate(reversed(dropped_rounds)):
        rows += [(f, i + 2, len(dropped_rounds) - i) for f in out]
    return examples.sparkSession.createDataFrame(rows, "feature string, ranking int, dropped_in_round int")


def is_priority(name: str) -> bool:
    lowered = name.lower()
    return any(term in lowered for term in PRIORITY_TERMS)


def select_features(train: DataFrame, features: Sequence[str], final: int = 25, importance_top: int = 40,
                    threshold: float = 0.7) -> DataFrame:
    """Drop constant, then correlated (in the given order), then keep the
    ``importance_top`` most important; choose ``final`` with domain-priority
    names first, then by importance.  One row per input feature."""
    spark = train.sparkSession
    constant = set(constant_features(train, features))
    after_variance = [f for f in features if f not in constant]
    correlated = set(correlated_features(train, after_variance, threshold))
    after_corr = [f for f in after_variance if f not in correlated]
    imps = {}
    if after_corr:
        model = modeling.fit_classifier(train, after_corr, Preset("select_forest", "forest",
                                                                  {"numTrees": 100, "maxDepth": 10}, "balanced"))
        imps = dict(zip(after_corr, (float(v) for v in model.stages[-1].featureImportances.toArray())))
    by_importance = sorted(after_corr, key=lambda f: (-imps[f], f))[:importance_top]
    chosen = sorted(by_importance, key=lambda f: (not is_priority(f), -imps[f], f))[:final]
    order = {f: i + 1 for i, f in enumerate(chosen)}
    rows = []
    for f in features:
        stage = ("constant" if f in constant else "correlated" if f in correlated
                 else "unimportant" if f not in by_importance else "kept" if f in order else "beyond_final")
        rows.append((f, stage, imps.get(f), f in order, order.get(f), is_priority(f)))
    return spark.createDataFrame(rows, "feature string, stage string, importance double, selected boolean, "
                                       "selected_order int, priority boolean")


ship_with_tasks(__name__)
