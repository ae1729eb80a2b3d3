"""Modeling jobs: splits, scaling, filters and classifier laws."""

import json
import math

import pytest
from pyspark.sql import functions as F

from writerscope.operators import modeling
from writerscope.operators.modeling import Preset
from writerscope.plans import model_jobs as jobs

LIGHT = (
    Preset("logistic", "logistic", {"maxIter": 100, "C": 1.0}, "balanced", scale=True),
    Preset("forest", "forest", {"numTrees": 20, "maxDepth": 6}, "balanced"),
    Preset("boosted_a", "boosted", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.1}, "fixed", positive_weight=5.0),
)


def test_filters_and_scaling_match_reference_sql(spark, data_dir, same_rows):
    same_rows(jobs.variance_filter(spark, data_dir), jobs.VARIANCE_FILTER_SQL, ["measure"])
    same_rows(jobs.correlation_filter(spark, data_dir), jobs.CORRELATION_FILTER_SQL, ["measure"])
    same_rows(jobs.standardize(spark, data_dir), jobs.STANDARDIZE_SQL, ["hcp_id", "measure"])


def test_stratified_split_laws(spark, data_dir):
    rows = jobs.stratified_split(spark, data_dir).collect()
    n = len(rows)
    assert n == len({r.hcp_id for r in rows})
    total = math.ceil(0.2 * n)
    sizes = {}
    for r in rows:
        sizes[r.label] = sizes.get(r.label, 0) + 1
    quotas = modeling.proportional_quotas(sizes, total)
    for label, q in quotas.items():
        assert sum(1 for r in rows if r.is_test and r.label == label) == q
    again = {r.hcp_id: r.is_test for r in modeling.stratified_split(
        jobs.measure_examples(spark, data_dir).repartition(7)).collect()}
    assert again == {r.hcp_id: r.is_test for r in rows}


def test_largest_remainder_quotas():
    assert modeling.proportional_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert modeling.proportional_quotas({0: 90, 1: 10}, 20) == {0: 18, 1: 2}


def test_folds_are_stratified_and_cover_everyone(spark, data_dir):
    folds = modeling.assign_folds(jobs.measure_examples(spark, data_dir), 5).collect()
    per = {}
    for r in folds:
        per.setdefault(r.label, {}).setdefault(r.fold, 0)
        per[r.label][r.fold] += 1
    for counts in per.values():
        assert set(counts) == {1, 2, 3, 4, 5} and max(counts.values()) - min(counts.values()) <= 1


def test_compare_models_marks_one_best(spark, data_dir):
    out = jobs.compare_models(spark, data_dir, presets=LIGHT).collect()
    assert [r.model for r in out] == ["logistic", "forest", "boosted_a"]
    assert sum(r.best for r in out) == 1
    best = [r for r in out if r.best][0]
    assert best.f1 == max(r.f1 for r in out if r.f1 is not None)
    assert best.roc_auc >= 0.75 and best.f1 >= 0.4


def test_forest_importance_laws(spark, data_dir):
    out = jobs.forest_importance(spark, data_dir).collect()
    assert len(out) == 13 and sum(r.importance for r in out) == pytest.approx(1.0)
    assert [r.rank for r in out] == list(range(1, 14))
    top4 = {r.feature for r in out if r.rank <= 4}
    assert len(top4 & {"power_score", "target_trx", "shared_trx"}) >= 2


def test_cross_validate_laws(spark, data_dir):
    spec = Preset("cv_light", "forest", {"numTrees": 20, "maxDepth": 6}, "balanced")
    out = jobs.cross_validate(spark, data_dir, 5, spec).collect()
    n = jobs.measure_examples(spark, data_dir).count()
    assert [r.fold for r in out] == [1, 2, 3, 4, 5] and sum(r.rows for r in out) == n
    f1 = [r.f1 for r in out]
    assert out[0].mean_f1 == pytest.approx(round(sum(f1) / 5, 4), abs=1e-9) and out[0].mean_f1 >= 0.4


def test_importance_of_logistic_is_an_error(spark, data_dir):
    from writerscope.operators import selection
    split = jobs.split_examples(spark, data_dir)
    model = modeling.fit_classifier(split.where(~F.col("is_test")), jobs.MEASURES, LIGHT[0])
    with pytest.raises(ValueError):
        selection.importance_table(spark, model.stages[-1], jobs.MEASURES)


def test_mutual_information_finds_a_planted_signal(spark):
    import numpy as np
    from writerscope.operators import selection
    rng = np.random.default_rng(4)
    rows = []
    for i in range(3000):
        label = int(i % 4 == 0)
        # Made-up features: one carries the label, one is noise.
        rows.append((label, float(label * 2 + rng.normal()), float(rng.normal())))
    df = spark.createDataFrame(rows, "label int, signal double, noise double")
    out = {r.feature: r for r in selection.mutual_information(df, ["signal", "noise"]).collect()}
    assert out["signal"].rank == 1 and out["signal"].mutual_information > 5 * out["noise"].mutual_information
    assert out["noise"].mutual_information >= 0


def test_quantile_edges_are_exact_for_few_values_and_close_for_many(spark, monkeypatch):
    import numpy as np
    from writerscope.operators import selection
    monkeypatch.setattr(selection, "SUMMARY_VALUES", 500)
    n, probabilities = 20_000, [i / 10 for i in range(1, 10)]
    df = spark.range(n).select((F.col("id") % 7).cast("double").alias("few"), F.lit(0.0).alias("one"),
                               (F.col("id") * 7919 % n).cast("double").alias("many"))
    few, one, many = selection.quantile_edges(df, probabilities)
    values = np.sort(np.arange(n) % 7)
    assert few == sorted({float(values[int(np.ceil(p * n)) - 1]) for p in probabilities})
    assert one == [0.0]
    assert np.allclose(many, [p * n for p in probabilities], atol=n / 500)


def test_mutual_information_equals_a_count_by_hand(spark):
    import numpy as np
    from writerscope.operators import selection
    # Made-up rows: NULL counts as 0, and each value of the feature falls into its own bin.
    rows = [(int(i % 5 == 0 or i % 3 == 0), None if i % 3 == 0 else float(i % 3)) for i in range(900)]
    got = selection.mutual_information(spark.createDataFrame(rows, "label int, x double"), ["x"]).first()
    joint = np.zeros((2, 3))
    for y, x in rows:
        joint[y, int(x or 0)] += 1 / len(rows)
    apart = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0, keepdims=True)
    want = (joint[joint > 0] * np.log(joint[joint > 0] / apart[joint > 0])).sum()
    assert got["rank"] == 1 and got.mutual_information == pytest.approx(want, abs=1e-12)


def test_attach_segment_fetches_or_fails(spark):
    from writerscope.operators.providers import attach_segment
    feats = spark.createDataFrame([("H1", 1.0), ("H2", 2.0)], "hcp_id string, x double")
    hcp = spark.createDataFrame([("H1", "Writer"), ("H1", "Writer")], "hcp_id string, hcp_segment string")
    got = {r.hcp_id: r.hcp_segment for r in attach_segment(feats, hcp).collect()}
    assert got == {"H1": "Writer", "H2": None}
    with pytest.raises(ValueError):
        attach_segment(feats, hcp.drop("hcp_segment"))


def test_synthetic_rows_train_but_are_never_scored(spark, data_dir, monkeypatch):
    fitted, scored = [], []
    fit, predict = modeling.fit_classifier, modeling.holdout_predictions
    monkeypatch.setattr(modeling, "fit_classifier", lambda rows, *args: fitted.append(rows) or fit(rows, *args))
    monkeypatch.setattr(modeling, "holdout_predictions", lambda model, rows: scored.append(rows) or predict(model, rows))
    jobs.cross_validate(spark, data_dir, 3, Preset("tiny", "forest", {"numTrees": 3, "maxDepth": 3}, "balanced"))
    everyone = {r.hcp_id: r for r in jobs.measure_examples(spark, data_dir).collect()}
    held = [r.hcp_id for rows in scored for r in rows.collect()]
    assert sorted(held) == sorted(everyone)
    for train, test in zip(fitted, scored):
        sizes = modeling.class_sizes(train)
        assert abs(sizes[0] - sizes[1]) <= 1 and train.where("hcp_id IS NULL AND label = 1").count() > 0
        assert train.join(test, "hcp_id").count() == 0
        # Interpolated values stay between those of real writers.
        top = max(r.target_trx or 0 for r in everyone.values() if r.label == 1)
        assert train.where("hcp_id IS NULL").agg(F.max("target_trx")).first()[0] <= top + 1e-6
