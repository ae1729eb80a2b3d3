"""Boundaries, ties, NULLs and degenerate inputs on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from writerscope.functions.labels import bin_labels, risk_tier
from writerscope.functions.numeric import r2
from writerscope.operators import enrollments, provider_stats, snapshots, territory

KPI_SCHEMA = ("territory_name__c string, kpi_name__c string, kpi_value_for__c string, month_begin_date__c date, "
              "month_ending_date__c date, kpi_value__c double")


def _kpis(spark, rows):
    import datetime as dt
    full = [(t, "Enrollments", ch, dt.date.fromisoformat(m), dt.date.fromisoformat(m), v) for t, ch, m, v in rows]
    return spark.createDataFrame(full, KPI_SCHEMA)


def test_pandas_style_rounding(spark):
    vals = [0.125, 0.135, 2.675, -0.125, 1.005, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got == [round(v * 100) / 100 if v is not None else None for v in vals]


def test_right_closed_bins_and_risk_tier_edges(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.25, 0.2500001, 1.0, 1.5, None, -0.1)], "x double")
    got = [r[0] for r in df.select(bin_labels(F.col("x"), (0, .25, .5, .75, 1), ("L", "M", "H", "E"))).collect()]
    assert got == [None, "L", "M", "E", None, None, None]
    tiers = [r[0] for r in spark.createDataFrame([(v,) for v in (0.0, 0.3, 0.30001, 0.5, 0.7, 0.7001)], "p double")
             .select(risk_tier(F.col("p"))).collect()]
    assert tiers == ["Low", "Low", "Medium", "Medium", "High", "Very High"]


def test_histogram_of_a_single_repeated_value_and_of_nothing(spark):
    flat = _kpis(spark, [("T1", "HUB", "2024-01-01", 3.0)] * 4)
    rows = enrollments.enrollment_histogram(flat).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r.rows for r in rows) == 4
    assert rows[0].bin_start == pytest.approx(2.5) and rows[-1].bin_end == pytest.approx(3.5)
    empty = _kpis(spark, [("T1", "HUB", "2024-01-01", None)])
    assert enrollments.enrollment_histogram(empty).count() == 0


def test_histogram_maximum_lands_in_last_bin(spark):
    vals = [0.0, 1.0, 2.0, 29.0, 30.0]
    rows = {r.bin: r.rows for r in enrollments.enrollment_histogram(
        _kpis(spark, [("T", "HUB", "2024-01-01", v) for v in vals])).collect()}
    assert rows[1] == 1 and rows[2] == 1 and rows[3] == 1 and rows[30] == 2


def test_trailing_window_counts_n_plus_one_month_starts(spark):
    months = ["2024-01-01", "2024-06-01", "2024-07-01", "2024-12-01", "2025-01-01"]
    kpis = _kpis(spark, [("T1", "HUB", m, 1.0) for m in months] + [(None, "HUB", "2025-01-01", 5.0)])
    row = enrollments.trailing_months(kpis).collect()
    assert len(row) == 1 and row[0].rows_6m == 3 and row[0].rows_12m == 5 and row[0].sum_12m == 5.0


def test_latest_goal_tie_breaks(spark):
    import datetime as dt
    t1 = dt.datetime(2024, 1, 1)
    rows = [("T1", t1, 1.0, 1.0, 5.0, 0.0, 10.0), ("T1", t1, 1.0, 1.0, 6.0, 0.0, 10.0),
            ("T1", None, 9.0, 9.0, 9.0, 9.0, 99.0), ("T2", None, 1.0, 1.0, 1.0, 1.0, None),
            ("T2", None, 2.0, 2.0, 2.0, 2.0, 3.0), (None, t1, 0.0, 0.0, 0.0, 0.0, 0.0)]
    goals = spark.createDataFrame(rows, "territory_name__c string, file_load_time__v timestamp_ntz, "
                                        "total_units_baseline1__c double, total_units_baseline2__c double, "
                                        "initial_goals__c double, rbd_adjustments__c double, final_goals__c double")
    got = {r.territory_name: r for r in territory.latest_goals(goals).collect()}
    assert set(got) == {"T1", "T2"}
    assert got["T1"].initial_goal == 6.0 and got["T1"].final_goal == 10.0
    assert got["T2"].final_goal == 3.0


def test_score_tiers_confidence(spark):
    hist = spark.createDataFrame([("r1", "H1", 0.0), ("r1", "H2", 0.5), ("r1", "H3", 0.85), ("r1", "H3", 0.85),
                                  ("r0", "H9", 0.99)], "run_id string, hcp_id string, probability double")
    snap = snapshots.latest_snapshot(hist)
    rows = {r.hcp_id: r for r in snapshots.score_tiers(snap).collect()}
    assert set(rows) == {"H1", "H2", "H3"}
    assert rows["H1"].risk_tier == "Low" and rows["H1"].confidence == 100.0 and rows["H1"].confidence_band == "High"
    assert rows["H2"].prediction == 0 and rows["H2"].confidence == 0.0 and rows["H2"].confidence_band == "Low"
    assert rows["H3"].risk_tier == "Very High" and rows["H3"].confidence == 70.0


def test_search_is_literal_and_case_insensitive(spark):
    snap = spark.createDataFrame([("H1", 0.5), ("H2", 0.4), ("H3", 0.1)], "hcp_id string, probability double")
    hcp = spark.createDataFrame([("H1", "Red Ridge", None), ("H2", None, "a.b"), ("H3", "x", "ab")],
                                "hcp_id string, territory_name string, region_name string")
    assert {r.hcp_id for r in snapshots.search_scores(snap, hcp, "RIDGE").collect()} == {"H1"}
    assert {r.hcp_id for r in snapshots.search_scores(snap, hcp, "a.b").collect()} == {"H2"}


def test_current_goals_of_two_data_folders_stay_apart(spark, data_dir, small_dir):
    from writerscope.plans import feature_jobs
    large = feature_jobs.refresh_goals(spark, data_dir).count()
    small = {r.territory_name for r in feature_jobs.refresh_goals(spark, small_dir).collect()}
    own = {r.territory_name for r in feature_jobs.goal_features(spark, small_dir).collect()}
    assert small == own and large > len(small)


def test_proportional_measures_correlate_at_most_perfectly(spark):
    from writerscope.operators.provider_stats import correlation_matrix
    df = spark.createDataFrame([(i * 0.1, i * 0.3) for i in range(1, 60)], "a double, b double")
    r = correlation_matrix(df, ("a", "b"), deduplicate=False).first().r
    assert r <= 1.0 and abs(r - 1.0) < 1e-9


def test_targets_without_a_power_score_use_the_volume(spark):
    hcp = spark.createDataFrame([("H1", "Writer", 7.0)], "hcp_id string, hcp_segment string, target_trx double")
    assert provider_stats.segment_targets(hcp).first().target_regression == 7


def test_ids_keep_their_leading_zeros(spark, tmp_path):
    from writerscope.sources.records import read_records
    (tmp_path / "records.csv").write_text("id,calls,share\n00123,7,0.5\n00456,0,0\n")
    rows = read_records(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("00123", 7.0, 0.5), ("00456", 0.0, 0.0)]
