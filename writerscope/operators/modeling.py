"""Writer classifiers with MLlib: splitting, scaling, class weights,
presets, fitting and holdout evaluation.

Randomness comes from hashes of the provider key with a seed, never from
partition-dependent random streams, so splits and folds are repeatable and
independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.functions.numeric import r4
from writerscope.operators import evaluation
from writerscope.operators.ranking import with_positions

SEED = 42
WEIGHT = "_weight"
#: Training rows that boosting watches to stop early, if a preset names this column.
VALIDATION = "_validation"
VALIDATION_SHARE = 0.1


def hash_order(key: str = "hcp_id", seed: int = SEED) -> F.Column:
    """A repeatable pseudo-random order key derived from the row key."""
    return F.xxhash64(F.lit(seed), F.col(key).cast("string"))


def class_sizes(examples: DataFrame, label: str = "label") -> dict:
    """Rows per label value (one small aggregate brought to the driver)."""
    return {r[0]: r[1] for r in examples.groupBy(label).count().collect()}


def proportional_quotas(sizes: dict, total: int) -> dict:
    """Largest-remainder split of ``total`` seats across classes in
    proportion to their sizes (ties go to the smaller label)."""
    n = sum(sizes.values())
    exact = {c: total * s / n for c, s in sizes.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(sizes, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def with_class_positions(examples: DataFrame, label: str = "label", key: str = "hcp_id",
                         seed: int = SEED) -> DataFrame:
    """Add ``_pos``: 0-based position of each row within its class in hash
    order (distributed; no per-class window)."""
    ordered = examples.withColumn("_h", hash_order(key, seed))
    placed = with_positions(ordered, [label, "_h", key], "_gpos")
    starts = placed.groupBy(label).agg(F.min("_gpos").alias("_start"))
    # One row per class: a bounded broadcast.
    return (placed.join(F.broadcast(starts), label)
            .withColumn("_pos", F.col("_gpos") - F.col("_start"))
            .drop("_h", "_gpos", "_start", "n"))


def stratified_split(examples: DataFrame, test_fraction: float = 0.2, label: str = "label",
                     key: str = "hcp_id", seed: int = SEED) -> DataFrame:
    """Mark ``ceil(test_fraction * n)`` rows as test, shared among classes
    in proportion (largest remainder), chosen by seeded hash order."""
    sizes = class_sizes(examples, label)
    total = math.ceil(test_fraction * sum(sizes.values()))
    quotas = proportional_quotas(sizes, total)
    place = F.struct(hash_order(key, seed).alias("_h"), F.col(key).alias("_k"))
    # Only keys are put in order; the last test row of each class then tells test from training rows.
    placed = with_class_positions(examples.select(label, key), label, key, seed)
    last = [(F.col(label) == F.lit(c)) & (F.col("_pos") == q - 1) for c, q in quotas.items() if q]
    is_test = F.lit(False)
    if last:
        for r in placed.where(reduce(or_, last)).select(label, place.alias("_last")).collect():
            until = F.struct(F.lit(r["_last"]["_h"]).alias("_h"), F.lit(r["_last"]["_k"]).alias("_k"))
            is_test = is_test | ((F.col(label) == F.lit(r[label])) & (place <= until))
    return examples.withColumn("is_test", is_test)


def assign_folds(examples: DataFrame, k: int = 5, label: str = "label", key: str = "hcp_id",
                 seed: int = SEED) -> DataFrame:
    """Fold 1..k per row: within each class, hash order dealt round-robin,
    so per class the fold sizes differ by at most one."""
    placed = with_class_positions(examples, label, key, seed)
    return placed.withColumn("fold", (F.col("_pos") % k + 1).cast("int")).drop("_pos")


def with_balanced_weights(df: DataFrame, label: str = "label", positive_weight: float | None = None) -> DataFrame:
    """Add a weight column: n / (classes * class count) ('balanced'), or a
    fixed weight for positives when ``positive_weight`` is given."""
    if positive_weight is not None:
        return df.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))
    sizes = class_sizes(df, label)
    n, k = sum(sizes.values()), len(sizes)
    expr = None
    for c, s in sizes.items():
        cond = F.col(label) == F.lit(c)
        w = F.lit(n / (k * s))
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return df.withColumn(WEIGHT, expr.otherwise(F.lit(1.0)))


def with_ratio_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Positives weighted by negatives / positives (an 'unbalanced' preset)."""
    sizes = class_sizes(df, label)
    ratio = sizes.get(0, 1) / max(sizes.get(1, 1), 1)
    return with_balanced_weights(df, label, positive_weight=ratio)


def model_input_names(features: Sequence[str]) -> list:
    """Names of the filled (and scaled) copies the assembler reads."""
    return [f"_in_{i}" for i in range(len(features))]


def fill_and_scale_statement(features: Sequence[str], stats: dict | None) -> str:
    """SQL for the input stage: NULL -> 0, then (x - mean) / std with the
    training rows' mean and population std (std 0 read as 1) when ``stats``
    is given.  Results go to new columns so the inputs stay intact."""
    exprs = []
    for f, out in zip(features, model_input_names(features)):
        base = f"coalesce(CAST(`{f}` AS DOUBLE), 0D)"
        if stats is not None:
            mean, std = stats[f]
            base = f"({base} - ({float(mean)!r}D)) / ({float(std if std else 1.0)!r}D)"
        exprs.append(f"{base} AS {out}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def scaling_stats(train: DataFrame, features: Sequence[str]) -> dict:
    """Training mean and population std per feature (NULL read as 0)."""
    aggs = []
    for i, f in enumerate(features):
        x = F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    return {f: (float(row[f"m{i}"] or 0.0), float(row[f"s{i}"] or 0.0)) for i, f in enumerate(features)}


def standardize(df: DataFrame, stats: dict) -> DataFrame:
    return df.withColumns({
        f: (F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s if s else 1.0)
        for f, (m, s) in stats.items()})


@dataclass
class Preset:
    """A named classifier configuration."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    weighting: str = "balanced"
    positive_weight: float | None = None
    scale: bool = False


#: The four compared classifiers: logistic regression (L2, 1,000
#: iterations, balanced), a random forest (200 trees, depth 10, balanced)
#: and two boosted presets (200 rounds, depth 5, rate 0.1) weighting
#: positives by 5 or by the class ratio.
PRESETS = (
    Preset("logistic", "logistic", {"maxIter": 1000, "C": 1.0}, "balanced", scale=True),
    Preset("forest", "forest", {"numTrees": 200, "maxDepth": 10}, "balanced"),
    Preset("boosted_a", "boosted", {"maxIter": 200, "maxDepth": 5, "stepSize": 0.1}, "fixed", positive_weight=5.0),
    Preset("boosted_b", "boosted", {"maxIter": 200, "maxDepth": 5, "stepSize": 0.1}, "ratio"),
)


def preset(name: str) -> Preset:
    for p in PRESETS:
        if p.name == name:
            return p
    raise KeyError(name)


def weighted(df: DataFrame, spec: Preset, label: str = "label") -> DataFrame:
    if spec.weighting == "fixed":
        return with_balanced_weights(df, label, spec.positive_weight)
    if spec.weighting == "ratio":
        return with_ratio_weights(df, label)
    if spec.weighting == "none":
        return df.withColumn(WEIGHT, F.lit(1.0))
    return with_balanced_weights(df, label)


def estimator(spec: Preset, label: str = "label", total_weight: float | None = None):
    p = dict(spec.params)
    common = {"featuresCol": "features", "labelCol": label, "weightCol": WEIGHT}
    if spec.kind == "logistic":
        c = p.pop("C", 1.0)
        # scikit-learn minimises 0.5|w|^2 + C * sum(w_i loss_i); MLlib
        # minimises sum(w_i loss_i) / sum(w_i) + regParam / 2 |w|^2.
        reg = 1.0 / (c * total_weight) if total_weight else 0.0
        return LogisticRegression(regParam=reg, elasticNetParam=p.pop("elasticNetParam", 0.0),
                                  standardization=False, maxIter=p.pop("maxIter", 1000), tol=1e-6, **p, **common)
    if spec.kind == "forest":
        return RandomForestClassifier(seed=SEED, **p, **common)
    if spec.kind == "boosted":
        return GBTClassifier(seed=SEED, **p, **common)
    raise ValueError(spec.kind)


def fit_classifier(train: DataFrame, features: Sequence[str], spec: Preset, label: str = "label") -> PipelineModel:
    """Fit fill/scale -> assemble -> classifier on ``train``.

    The fill values, scaling constants and feature order live inside the
    fitted pipeline, so a saved model scores new rows the same way.
    """
    stats = scaling_stats(train, features) if spec.scale else None
    data = weighted(train, spec, label)
    if spec.params.get("validationIndicatorCol") == VALIDATION:
        # Synthetic rows, which have no id, only ever train.
        watched = F.pmod(hash_order(), F.lit(1000)) < int(1000 * VALIDATION_SHARE)
        data = data.withColumn(VALIDATION, F.col("hcp_id").isNotNull() & watched)
    total = data.select(F.sum(WEIGHT)).collect()[0][0] if spec.kind == "logistic" else None
    inputs = [SQLTransformer(statement=fill_and_scale_statement(features, stats)),
              VectorAssembler(inputCols=model_input_names(features), outputCol="features", handleInvalid="keep")]
    classifier = estimator(spec, label, total)
    if spec.kind != "forest":
        return Pipeline(stages=[*inputs, classifier]).fit(data)
    from writerscope.operators.trees import fit_forest
    return PipelineModel([*inputs, fit_forest(inputs[0].transform(data), model_input_names(features), classifier)])


def fit_all(train: DataFrame, features: Sequence[str], specs: Sequence[Preset], label: str = "label",
            parallelism: int = 4) -> dict:
    """Fit several presets at once from separate threads (MLlib boosting
    runs many small jobs per round, so concurrent fits overlap their
    scheduling latency).  Returns name -> model or the exception raised."""
    from concurrent.futures import ThreadPoolExecutor

    def fit(spec):
        try:
            return spec.name, fit_classifier(train, features, spec, label)
        except Exception as exc:  # reported per preset by the caller
            return spec.name, exc

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(specs)))) as pool:
        return dict(pool.map(fit, specs))


def positive_probability(predictions: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def holdout_predictions(model: PipelineModel, test: DataFrame, label: str = "label") -> DataFrame:
    scored = model.transform(test)
    p = positive_probability(scored)
    return scored.select("hcp_id", F.col(label).alias("label"), p.alias("probability"),
                         F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Confusion counts, rounded metrics and ROC AUC (one row)."""
    base = evaluation.metrics_from_confusion(evaluation.confusion(predictions))
    auc = evaluation.ranking_metrics(predictions).select("roc_auc").scalar()
    return base.withColumn("roc_auc", r4(auc))
