"""Model training and evaluation jobs on the provider measures.

Examples are distinct providers labelled 1 for writers, with the thirteen
numeric provider measures (NULL read as 0) as features.  Fitted models are
kept in the model store keyed by preset and a fingerprint of the examples,
so later jobs (importances, explanations) reuse them instead of refitting.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope import __version__
from writerscope.functions.numeric import r4
from writerscope.operators import evaluation, modeling, resampling, selection
from writerscope.operators.modeling import PRESETS, Preset
from writerscope.operators.providers import PROVIDER_MEASURES, distinct_providers, labelled_examples
from writerscope.session import cut_lineage
from writerscope.sources import models as store
from writerscope.sources.catalog import read_table

MEASURES = list(PROVIDER_MEASURES)
_METRIC_SCHEMA = ("model string, accuracy double, precision double, recall double, f1 double, roc_auc double, "
                  "best boolean, error string")


def measure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_examples(read_table(spark, data_dir, "hcp_universe"))


def fingerprint(df: DataFrame) -> str:
    """Row count and an order-independent hash sum of ``df``."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns) % 1000000007)).collect()[0]
    return f"{row[0]}:{row[1]}"


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared stratified 80/20 split, materialised once."""
    return cut_lineage(modeling.stratified_split(measure_examples(spark, data_dir)))


def fitted_entry(spark: SparkSession, data_dir: str, spec: Preset, split: DataFrame,
                 features: Sequence[str] = MEASURES):
    """The model of ``spec`` fitted on the split's training rows (stored),
    with its model-store entry."""
    key = _model_key(spec, split)
    train = split.where(~F.col("is_test"))
    return store.fit_or_load(spark, key, "measures", data_dir,
                             lambda: modeling.fit_classifier(train, features, spec),
                             {"features": list(features), "preset": spec.name})


def fitted(spark: SparkSession, data_dir: str, spec: Preset, split: DataFrame, features: Sequence[str] = MEASURES):
    """The model of ``spec`` fitted on the split's training rows (stored)."""
    return fitted_entry(spark, data_dir, spec, split, features)[0]


def _metric_row(spark, data_dir, spec, split):
    model = fitted(spark, data_dir, spec, split)
    preds = modeling.holdout_predictions(model, split.where(F.col("is_test")))
    return modeling.holdout_metrics(preds).collect()[0]


def _model_key(spec: Preset, split: DataFrame) -> str:
    return (f"measures|{__version__}|{spec.name}|{spec.params}|{spec.weighting}|{spec.positive_weight}|"
            f"{fingerprint(split)}")


def compare_models(spark: SparkSession, data_dir: str, presets: Sequence[Preset] = PRESETS) -> DataFrame:
    """Fit every preset on one split and report holdout metrics; the best
    F1 (earliest on ties) is marked.  A failing model gets an error row.

    Presets without a stored fit are fitted concurrently, then stored one
    after another."""
    split = split_examples(spark, data_dir)
    keys = {spec.name: _model_key(spec, split) for spec in presets}
    missing = [spec for spec in presets if store.latest(spark, key=keys[spec.name]) is None]
    if missing:
        new = modeling.fit_all(split.where(~F.col("is_test")), MEASURES, missing)
        for spec in missing:
            if not isinstance(new[spec.name], Exception):
                store.register(spark, new[spec.name], keys[spec.name], "measures", data_dir, store.new_run_id(),
                               {"features": MEASURES, "preset": spec.name})
    else:
        new = {}
    rows = []
    for spec in presets:
        try:
            if isinstance(new.get(spec.name), Exception):
                raise new[spec.name]
            m = _metric_row(spark, data_dir, spec, split)
            rows.append([spec.name, m.accuracy, m.precision, m.recall, m.f1, m.roc_auc, False, None])
        except Exception as exc:  # a failed fit is reported, the comparison goes on
            rows.append([spec.name, None, None, None, None, None, False, f"{type(exc).__name__}: {exc}"])
    scored = [r for r in rows if r[4] is not None]
    if scored:
        best = max(scored, key=lambda r: r[4])
        best[6] = True
    return spark.createDataFrame([tuple(r) for r in rows], _METRIC_SCHEMA)


_TRAIN_SCHEMA = ("model string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double, "
                 "recall double, f1 double, roc_auc double")


def _train_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    split = split_examples(spark, data_dir)
    model = fitted(spark, data_dir, modeling.preset(name), split)
    preds = modeling.holdout_predictions(model, split.where(F.col("is_test")))
    return modeling.holdout_metrics(preds).select(F.lit(name).alias("model"), "*")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression on standardised measures."""
    return _train_one(spark, data_dir, "logistic")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest, 200 trees of depth 10."""
    return _train_one(spark, data_dir, "forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, 200 rounds of depth 5 at rate 0.1, positives weighted 5."""
    return _train_one(spark, data_dir, "boosted_a")


CV_PRESET = Preset("cv_forest", "forest", {"numTrees": 100, "maxDepth": 10}, "balanced")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, spec: Preset = CV_PRESET) -> DataFrame:
    """Stratified k-fold F1 of a class-balanced forest.

    Synthetic writers balance the classes inside each training fold; folds
    are scored on real providers only."""
    folds = cut_lineage(modeling.assign_folds(measure_examples(spark, data_dir), k))
    per_fold = []
    for i in range(1, k + 1):
        train, held = folds.where(F.col("fold") != i), folds.where(F.col("fold") == i)
        model = modeling.fit_classifier(resampling.with_synthetic_rows(train, MEASURES), MEASURES, spec)
        preds = modeling.holdout_predictions(model, held)
        m = evaluation.metrics_from_confusion(evaluation.confusion(preds), rounded=False).collect()[0]
        size = held.agg(F.count(F.lit(1)), F.sum("label")).collect()[0]
        per_fold.append((i, size[0], size[1] or 0, float(m.f1)))
    f1s = [r[3] for r in per_fold]
    mean = sum(f1s) / len(f1s)
    std = (sum((x - mean) ** 2 for x in f1s) / len(f1s)) ** 0.5
    df = spark.createDataFrame(per_fold, "fold int, rows bigint, positives bigint, f1 double")
    return df.select("*", r4(F.lit(mean)).alias("mean_f1"), r4(F.lit(std)).alias("std_f1"))


#: What to search for each kind of classifier.  Boosting stops as soon as more
#: rounds no longer help on rows set aside for that.
SEARCH_SPACES = {
    "logistic": {"C": [0.001, 0.01, 0.1, 1.0, 10.0], "elasticNetParam": [0.0, 1.0]},
    "forest": {"numTrees": [100, 200, 300], "maxDepth": [5, 10, 15], "minInstancesPerNode": [1, 2, 4]},
    "boosted": {"maxIter": [100, 200, 300], "maxDepth": [3, 5, 7], "stepSize": [0.01, 0.05, 0.1],
                "validationIndicatorCol": [modeling.VALIDATION]},
}


def tune_model(spark: SparkSession, data_dir: str, settings: int = 10, folds: int = 3,
               presets: Sequence[Preset] = PRESETS, spaces: dict = SEARCH_SPACES) -> DataFrame:
    """Random search around the best of the compared models.

    ``settings`` combinations from the search space of its kind are scored by
    ``folds``-fold F1 on the training split, each fold balanced with synthetic
    writers.  The winner is refitted on all training rows, scored on the
    holdout and saved (kind ``tuned``)."""
    best_preset = compare_models(spark, data_dir, presets).where("best").first()["model"]
    base = next(p for p in presets if p.name == best_preset)
    space = spaces[base.kind]
    combos = [dict(zip(space, values)) for values in _product(list(space.values()))]
    chosen = random.Random(modeling.SEED).sample(combos, min(settings, len(combos)))
    specs = [replace(base, name=str(i), params=base.params | combo) for i, combo in enumerate(chosen)]

    split = split_examples(spark, data_dir)
    training = split.where(~F.col("is_test")).drop("is_test")
    dealt = cut_lineage(modeling.assign_folds(training, folds))
    scores = dict.fromkeys([s.name for s in specs], 0.0)
    for fold in range(1, folds + 1):
        rows = resampling.with_synthetic_rows(dealt.where(F.col("fold") != fold), MEASURES)
        for name, model in modeling.fit_all(rows, MEASURES, specs).items():
            if isinstance(model, Exception):
                raise model
            held = modeling.holdout_predictions(model, dealt.where(F.col("fold") == fold))
            scores[name] += evaluation.metrics_from_confusion(evaluation.confusion(held), rounded=False).first().f1 / folds
    winner = max(specs, key=lambda s: scores[s.name])
    model = modeling.fit_classifier(resampling.with_synthetic_rows(training, MEASURES), MEASURES, winner)
    holdout = modeling.holdout_metrics(modeling.holdout_predictions(model, split.where(F.col("is_test")))).first()
    store.register(spark, model, f"tuned|{_model_key(winner, split)}", "tuned", data_dir, store.new_run_id(),
                   {"features": MEASURES, "preset": base.name, "parameters": winner.params, "metrics": holdout.asDict()})
    rows = [(i + 1, base.name, json.dumps(combo), scores[s.name], s is winner, float(holdout.f1) if s is winner else None)
            for i, (combo, s) in enumerate(zip(chosen, specs))]
    return spark.createDataFrame(rows, "setting int, model string, parameters string, cv_f1 double, best boolean, "
                                       "holdout_f1 double")


def _product(lists):
    if not lists:
        return [()]
    return [(x,) + rest for x in lists[0] for rest in _product(lists[1:])]


IMPORTANCE_PRESET = Preset("importance_forest", "forest", {"numTrees": 100, "maxDepth": 10}, "balanced")


def forest_importance(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """Impurity importances of a class-balanced forest over all providers."""
    examples = measure_examples(spark, data_dir)
    return selection.forest_importance(examples, MEASURES, top=top, spec=IMPORTANCE_PRESET)


def model_importance(spark: SparkSession, data_dir: str, model_name: str = "forest", top: int = 20) -> DataFrame:
    """Top feature importances (6 places) of a stored compared model; an
    error for a model without importances."""
    split = split_examples(spark, data_dir)
    model = fitted(spark, data_dir, modeling.preset(model_name), split)
    return selection.importance_table(spark, model.stages[-1], MEASURES, top, places=6)


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep measures that vary at all (after standardising, a 0.01 variance
    threshold removes exactly the constant ones)."""
    return selection.variance_filter(distinct_providers(read_table(spark, data_dir, "hcp_universe")), MEASURES)


def correlation_filter(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Drop measures correlating above ``threshold`` with any earlier one."""
    return selection.correlation_filter(distinct_providers(read_table(spark, data_dir, "hcp_universe")), MEASURES,
                                        threshold)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment with 20% test in proportion per class."""
    return modeling.stratified_split(measure_examples(spark, data_dir)).select("hcp_id", "label", "is_test")


#: Measures standardised by the standardisation job.
STANDARDIZE_MEASURES = ("power_score", "target_trx", "shared_trx", "called_when_suggested_pct", "total_calls",
                        "tenure_years", "refill_flag", "switch_flag")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise measures with the training rows' mean and population std.

    The train/test assignment here is a fixed rule on the id (last digit 8
    or 9 is test), so the result is reproducible without a split job.
    """
    providers = distinct_providers(read_table(spark, data_dir, "hcp_universe"))
    rows = providers.select("hcp_id", F.substring("hcp_id", -1, 1).isin("8", "9").alias("is_test"),
                            *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in STANDARDIZE_MEASURES])
    stats = modeling.scaling_stats(rows.where(~F.col("is_test")), STANDARDIZE_MEASURES)
    scaled = modeling.standardize(rows, stats)
    return scaled.unpivot(["hcp_id", "is_test"], list(STANDARDIZE_MEASURES), "measure", "value").select(
        "hcp_id", "measure", "is_test", "value")


STANDARDIZE_SQL = """
WITH p AS (SELECT DISTINCT * FROM hcp_universe),
r AS (SELECT hcp_id, right(hcp_id, 1) IN ('8', '9') AS is_test, m.measure,
             CASE m.measure WHEN 'power_score' THEN coalesce(power_score, 0) WHEN 'target_trx' THEN coalesce(target_trx, 0)
                  WHEN 'shared_trx' THEN coalesce(shared_trx, 0)
                  WHEN 'called_when_suggested_pct' THEN coalesce(called_when_suggested_pct, 0)
                  WHEN 'total_calls' THEN coalesce(total_calls, 0) WHEN 'tenure_years' THEN coalesce(tenure_years, 0)
                  WHEN 'refill_flag' THEN coalesce(refill_flag, 0) ELSE coalesce(switch_flag, 0) END::DOUBLE AS x
      FROM p, (VALUES ('power_score'), ('target_trx'), ('shared_trx'), ('called_when_suggested_pct'), ('total_calls'),
                      ('tenure_years'), ('refill_flag'), ('switch_flag')) m(measure)),
s AS (SELECT measure, avg(x) AS mu, stddev_pop(x) AS sd FROM r WHERE NOT is_test GROUP BY 1)
SELECT hcp_id, r.measure, is_test, (x - mu) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS value
FROM r JOIN s ON r.measure = s.measure
"""


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class cut to the smallest class size, by seeded hash order."""
    return resampling.undersample(measure_examples(spark, data_dir)).select("hcp_id", "label")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic writer rows interpolated toward same-class neighbours."""
    examples = measure_examples(spark, data_dir)
    return resampling.smote(examples, list(resampling.SMOTE_FEATURES))


def adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive synthetic writer rows, more for seeds surrounded by the other class."""
    examples = measure_examples(spark, data_dir)
    return resampling.adasyn(examples, list(resampling.SMOTE_FEATURES))


def _filled_sql(m: str) -> str:
    return f"coalesce(CAST({m} AS DOUBLE), 0)"


VARIANCE_FILTER_SQL = "WITH p AS (SELECT DISTINCT * FROM hcp_universe)\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {i + 1} AS position, min({_filled_sql(m)}) <> max({_filled_sql(m)}) AS kept, "
    f"var_pop({_filled_sql(m)}) AS variance FROM p" for i, m in enumerate(MEASURES))


def _correlation_filter_sql() -> str:
    pairs = []
    for j, b in enumerate(MEASURES):
        for a in MEASURES[:j]:
            x, y = _filled_sql(a), _filled_sql(b)
            pairs.append(f"SELECT '{b}' AS measure, CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
                         f"abs(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))) END AS r FROM p")
    positions = ", ".join(f"('{m}', {i + 1})" for i, m in enumerate(MEASURES))
    return (f"WITH p AS (SELECT DISTINCT * FROM hcp_universe), c AS ({' UNION ALL '.join(pairs)}),\n"
            f"o(measure, position) AS (VALUES {positions}),\n"
            "w AS (SELECT measure, max(r) AS max_abs_r FROM c GROUP BY 1)\n"
            "SELECT o.measure, CAST(o.position AS INT) AS position, w.max_abs_r, "
            "(w.max_abs_r IS NULL OR w.max_abs_r <= 0.7) AS kept FROM o LEFT JOIN w ON o.measure = w.measure")


CORRELATION_FILTER_SQL = _correlation_filter_sql()
