"""Explanation jobs: per-provider contributions of a boosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.numeric import r4
from writerscope.operators import explain, modeling
from writerscope.plans import model_jobs


def provider_contributions(spark: SparkSession, data_dir: str, preset: str = "boosted_b") -> DataFrame:
    """Contributions of each measure to every provider's margin under the
    stored boosted model (trained as in the model comparison)."""
    spec = modeling.preset(preset)
    split = model_jobs.split_examples(spark, data_dir)
    model, entry = model_jobs.fitted_entry(spark, data_dir, spec, split)
    stages = model.stages
    stage = stages[-1]
    kind = "boosted" if spec.kind == "boosted" else "forest"
    trees = explain.load_trees(spark, explain.stage_path(entry["path"], stages, len(stages) - 1), kind)
    weights = list(stage.treeWeights) if kind == "boosted" else [1.0 / len(trees)] * len(trees)
    rows = model_jobs.measure_examples(spark, data_dir)
    return explain.contributions(rows, model_jobs.MEASURES, trees, weights)


def top_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features contributing most to each provider's prediction."""
    return explain.top_contributions(provider_contributions(spark, data_dir), model_jobs.MEASURES, 3)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, confidence band and the five strongest positive and
    negative factors of every provider's prediction."""
    factors = explain.directional_factors(provider_contributions(spark, data_dir), model_jobs.MEASURES, 5)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-2 * F.col("margin")))
    d = F.abs(p - 0.5)
    return factors.select(
        "hcp_id", r4(p).alias("probability"),
        F.when(d > 0.3, "High").when(d > 0.15, "Medium").otherwise("Low").alias("confidence_band"),
        "top_positive", "top_negative")


def contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty features by mean absolute contribution across providers."""
    return explain.contribution_summary(provider_contributions(spark, data_dir), model_jobs.MEASURES, 20)
