"""Distributed running totals and ranks, forced onto many ranges."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from writerscope.operators import modeling, ranking
from writerscope.plans import provider_jobs as jobs


def test_running_totals_over_many_ranges_with_a_hot_value(spark):
    # Made-up rows: a third share one value, the rest are spread out.
    rows = [(i, 0.0 if i % 3 == 0 else float(i % 97), i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v double, w int").repartition(11)
    out = ranking.with_running_totals(df, ["v", "id"], ["w"], buckets=7).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    before, expect = 0, {}
    for r in ordered:
        expect[r[0]] = before
        before += r[2]
    assert {r.id: r.before_w for r in out} == expect
    assert {r.total_w for r in out} == {sum(r[2] for r in rows)}


def test_ranks_match_reference_sql_when_split_into_ranges(spark, data_dir, same_rows):
    same_rows(jobs.percentile_rank(spark, data_dir), jobs.PERCENTILE_RANK_SQL, ["hcp_id"])
    same_rows(jobs.rank_quartiles(spark, data_dir), jobs.RANK_QUARTILES_SQL, ["hcp_id"])


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(f"K{i:05d}", float((i * 7919) % 101)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v double")
    a = {r.k: r.position for r in ranking.with_positions(df.repartition(1), ["v", "k"], buckets=5).collect()}
    b = {r.k: r.position for r in ranking.with_positions(df.repartition(17), ["v", "k"], buckets=5).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 2001))


def test_percentile_rank_example(spark):
    values = [0, 1, 2, 2, 3, 4, 4, 7, 9, 15]
    df = spark.createDataFrame([(f"H{i}", float(v)) for i, v in enumerate(values)], "hcp_id string, power_score double")
    table = {r.power_score: r.pct_rank for r in ranking.value_rank_table(df, "power_score").collect()}
    assert [table[float(v)] for v in values] == pytest.approx([.1, .2, .35, .35, .5, .65, .65, .8, .9, 1])


@pytest.mark.parametrize("job_name", ["percentile_rank", "rank_quartiles", "kruskal_wallis"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir, job_name):
    job = getattr(jobs, job_name)
    results = []
    for parts in ("1", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(map(tuple, job(spark, data_dir).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_split_and_curve_do_not_depend_on_shuffle_partitions(spark, data_dir):
    from writerscope.plans import model_jobs, score_jobs
    outs = []
    for parts in ("1", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            outs.append((sorted(map(tuple, model_jobs.stratified_split(spark, data_dir).collect())),
                         sorted(map(tuple, score_jobs.roc_curve(spark, data_dir).collect()), key=str)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1]


def test_ranks_are_the_same_with_very_many_partitions(spark):
    df = spark.range(3000).select(F.col("id"), (F.col("id") * 7919 % 1009).cast("double").alias("v"))
    one = {r.id: r.before_one for r in ranking.with_running_totals(df.withColumn("one", F.lit(1)), ["v", "id"], ["one"], 1).collect()}
    many = {r.id: r.before_one for r in ranking.with_running_totals(df.withColumn("one", F.lit(1)), ["v", "id"], ["one"], 2000).collect()}
    assert one == many


def test_exact_medians_of_odd_even_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, 4.0, None), (2.0, 1.0, None), (9.0, None, None)], "a double, b double, c double")
    assert ranking.exact_medians(df, ["a", "b", "c"]) == {"a": 2.0, "b": 2.5, "c": None}


def test_grouped_percentiles_match_linear_interpolation(spark):
    rows = [("a", float(i * 37 % 23)) for i in range(50)] + [("b", 2.0)] * 40 + [("c", 1.5), ("c", None), ("d", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.percentiles for r in ranking.grouped_percentiles(df, "g", "v", [0.25, 0.5, 0.9]).collect()}
    assert set(got) == {"a", "b", "c"}
    for g, found in got.items():
        assert found == pytest.approx(np.quantile([v for k, v in rows if k == g and v is not None], [0.25, 0.5, 0.9]))


def test_percentile_ranks_of_several_columns_keep_every_row(spark):
    # A NULL key, a NULL value and ties.
    df = spark.createDataFrame([("A", 1.0, 5), ("B", 1.0, None), ("C", 4.0, 7), (None, 9.0, 6)], "hcp_id string, x double, y int")
    out = ranking.with_percentile_ranks(df, {"px": "x", "py": "y"})
    assert out.columns == ["hcp_id", "x", "y", "px", "py"]
    got = {r.hcp_id: (r.px, r.py) for r in out.collect()}
    assert got == {"A": (0.375, pytest.approx(1 / 3)), "B": (0.375, None), "C": (0.75, 1.0), None: (1.0, pytest.approx(2 / 3))}


def test_exact_medians_do_not_depend_on_the_sketch(spark, monkeypatch):
    """Ties, gaps and negative values; a coarse sketch misses the middle, and its bracket has to be widened."""
    rng = random.Random(4)
    columns = {"even": [rng.gauss(0, 1) for _ in range(3000)], "ties": [rng.choice([0.0, 1.0, 5.0]) for _ in range(3000)],
               "gaps": [rng.choice([None, None, rng.random()]) for _ in range(3000)], "two": [-1.0, 1.0] * 1500}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(3)
    want = {c: statistics.median(v for v in values if v is not None) for c, values in columns.items()}
    assert ranking.exact_medians(df, list(columns)) == want
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", 20)
    assert ranking.exact_medians(df, list(columns), margin=1e-6) == want


def test_weighted_medians_count_rows_by_weight(spark):
    rows = spark.createDataFrame([(1.0, None, None, 3), (5.0, 2.0, None, 1), (7.0, None, None, 2)],
                                 "a double, b double, c double, times bigint")
    assert ranking.weighted_medians(rows, ["a", "b", "c"], "times") == {"a": 3.0, "b": 2.0, "c": None}


def test_split_leaves_wide_rows_in_place(spark, capsys):
    examples = spark.range(50).selectExpr("CAST(id AS STRING) AS hcp_id", "CAST(id % 5 = 0 AS INT) AS label", "id AS measure")
    split = modeling.stratified_split(examples)
    assert split.where("is_test").groupBy("label").count().orderBy("label").collect() == [(0, 8), (1, 2)]
    capsys.readouterr()
    split.explain()
    assert "Exchange" not in capsys.readouterr().out
