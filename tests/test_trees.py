"""Forests: bins, splits and the statistics of their nodes."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from writerscope.operators import modeling, trees


def test_few_values_get_their_own_bins_and_frequent_ones_leave_room(spark):
    # Made-up values: three different ones, one value only, and nine zeros for each other value.
    df = spark.range(20_000).select((F.col("id") % 3).cast("double").alias("few"), F.lit(1.0).alias("one"),
                                    F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).cast("double").alias("mostly"))
    few, one, mostly = trees.thresholds(df, 32)
    assert list(few) == [0.5, 1.5] and len(one) == 0
    assert 24 <= len(mostly) <= 31 and mostly[0] > 0 and mostly[-1] > 18_000


def test_a_forest_finds_the_best_split_and_its_nodes_add_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 500)
    monkeypatch.setattr(trees, "PASS_BYTES", 1)
    # Made-up rows: the label is set above 6 with few exceptions.
    rows = [(i, int((i * 7 % 10 > 6) != (i % 97 == 0)), float(i * 7 % 10)) for i in range(5000)]
    data = spark.createDataFrame(rows, "hcp_id long, label int, x double").withColumn(modeling.WEIGHT, F.col("label") + 1.0)
    settings = RandomForestClassifier(numTrees=5, maxDepth=3, seed=1, weightCol=modeling.WEIGHT)
    model = trees.fit_forest(data, ["x"], settings)
    model.write().save(f"{scratch}/forest_of_one_feature")
    nodes = {(r.treeID, r.nodeData.id): r.nodeData for r in spark.read.parquet(f"{scratch}/forest_of_one_feature/data").collect()}
    assert model.getNumTrees == 5 and {t for t, _ in nodes} == set(range(5))
    for (tree, node), r in nodes.items():
        if node == 0:
            assert r.split.leftCategoriesOrThreshold == [6.5] and abs(r.rawCount - 5000) < 400
        if r.leftChild >= 0:
            below = [nodes[tree, r.leftChild], nodes[tree, r.rightChild]]
            assert r.rawCount == sum(b.rawCount for b in below)
            assert np.allclose(r.impurityStats, np.sum([b.impurityStats for b in below], axis=0))
    assert sum(model.featureImportances.toArray()) == pytest.approx(1.0)


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_one_class_is_predicted_for_certain(spark, arrow):
    usual = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    data = spark.range(50).select("id", F.lit(0).alias("label"), F.col("id").cast("double").alias("x"), F.lit(1.0).alias(modeling.WEIGHT))
    try:
        model = trees.fit_forest(data, ["x"], RandomForestClassifier(numTrees=2, maxDepth=2, seed=1, weightCol=modeling.WEIGHT))
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", usual)
    assert list(model.predictProbability(Vectors.dense([3.0]))) == [1.0, 0.0]
