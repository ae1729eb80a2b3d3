"""Forecast examples, calibration, call plans and extract checks on hand-made rows."""

import datetime as dt

import pytest

from writerscope.operators import enrollments, next_period, reconciliation, snapshots
from writerscope.plans import forecast_jobs
from writerscope.sources.catalog import read_table

KPIS = "territory_name__c string, kpi_name__c string, month_begin_date__c date, kpi_value__c double"


def _month(n: int) -> dt.date:
    return dt.date(2024 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def test_training_set_matches_reference_sql(spark, data_dir, same_rows):
    same_rows(forecast_jobs.next_period_training_set(spark, data_dir), forecast_jobs.NEXT_PERIOD_TRAINING_SET_SQL, ["hcp_id"])


def test_later_months_change_only_the_label(spark, data_dir):
    tables = {n: read_table(spark, data_dir, n) for n in ("hcp_universe", "monthly_kpis", *next_period.ACTIVITY)}
    cutoff = next_period.months_before_latest(tables["monthly_kpis"], 3)
    earlier = dict(tables, monthly_kpis=tables["monthly_kpis"].where(f"month_begin_date__c < '{cutoff}'"))
    known = ["hcp_id", *next_period.ENROLLMENT_FEATURES, *next_period.ACTIVITY_FEATURES]
    whole, cut = (sorted(map(tuple, next_period.examples(t, cutoff).select(*known).collect())) for t in (tables, earlier))
    assert whole == cut
    assert next_period.examples(tables, None).count() == 0


def test_forecast_ranks_many_territories_well(spark, data_root):
    assert forecast_jobs.train_next_period_model(spark, f"{data_root}/sf0.1").first().roc_auc >= 0.85


def test_series_fills_gaps_up_to_the_latest_month_of_all(spark):
    rows = [("A", "Enrollments", _month(1), 4.0), ("A", "Enrollments", _month(3), None), ("A", "Enrollments", _month(4), 2.0),
            (None, "Enrollments", _month(5), 9.0), ("B", "Enrollments", _month(5), 1.0), ("A", "Referrals", _month(9), 7.0)]
    got = enrollments.territory_series(spark.createDataFrame(rows, KPIS)).orderBy("territory_name", "month").collect()
    assert [(r.territory_name, r.month, r.total, r.lag_1, r.mean_3m, r.cumulative) for r in got] == [
        ("A", _month(1), 4.0, None, None, 4.0), ("A", _month(2), 0.0, 4.0, None, 4.0), ("A", _month(3), 0.0, 0.0, 4 / 3, 4.0),
        ("A", _month(4), 2.0, 0.0, 2 / 3, 6.0), ("A", _month(5), 0.0, 2.0, 2 / 3, 6.0), ("B", _month(5), 1.0, None, None, 1.0)]


@pytest.mark.parametrize("values, filled", [([0.0, 1.0, 2.0, 10.0], {1: 2, 2: 1, 5: 1}), ([3.0, 3.0], {3: 2}), ([None], {})])
def test_histogram_bins(spark, values, filled):
    got = enrollments.spread_histogram(spark.createDataFrame([(v,) for v in values], "value double"), "m", 5).collect()
    assert {r.bin: r["count"] for r in got if r["count"]} == filled
    assert len(got) == (5 if filled else 0)


def test_call_plan_numbers_each_territory_from_one(spark):
    scores = spark.createDataFrame([("a", 0.2), ("b", 0.9), ("c", 0.9), ("d", 0.6), ("e", 0.7), ("f", 0.8)],
                                   "hcp_id string, probability double")
    segment = "Potential Writer"
    hcp = spark.createDataFrame(
        [("a", segment, "T1", None, 1), ("b", segment, "T1", 1.0, 2), ("b", segment, "T1", 1.0, 2), ("c", segment, "T1", 1.0, None),
         ("d", segment, "T2", 1.0, 3), ("e", "Writer", "T2", 1.0, 3), ("f", segment, None, 1.0, 3)],
        "hcp_id string, hcp_segment string, territory_name string, power_score double, total_calls long")
    got = {(r.territory_name, r.priority): (r.hcp_id, r.risk_tier) for r in snapshots.territory_call_plan(scores, hcp).collect()}
    assert got == {("T1", 1): ("b", "Very High"), ("T1", 2): ("c", "Very High"), ("T1", 3): ("a", "Low"), ("T2", 1): ("d", "High")}


def test_calibration_pools_reversed_levels(spark):
    levels = [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.6, 1), (0.8, 0), (0.8, 1), (0.9, 1)]
    scores = spark.createDataFrame([(str(i), p) for i, (p, _) in enumerate(levels)], "hcp_id string, probability double")
    hcp = spark.createDataFrame([(str(i), "Writer" if y else None) for i, (_, y) in enumerate(levels)],
                                "hcp_id string, hcp_segment string")
    got = {r.probability: r.calibrated_probability for r in snapshots.calibrated(scores, hcp).collect()}
    assert got == pytest.approx({0.1: 0.0, 0.2: 1 / 3, 0.3: 1 / 3, 0.6: 2 / 3, 0.8: 2 / 3, 0.9: 1.0})


def test_repeated_and_missing_days_are_told_apart(spark):
    day = "territory_name__c string, date__c date, number_of_meetings__c long"
    month = "territory_name__c string, month_start_date__c date, number_of_meetings__c long"
    daily = [("T", dt.date(2024, 1, 5), 2), ("T", dt.date(2024, 1, 5), 2), ("T", dt.date(2024, 2, 1), 1), (None, dt.date(2024, 4, 1), 1)]
    monthly = [("T", _month(1), 2), ("T", _month(2), 4), ("U", _month(2), None), ("T", _month(3), 5)]
    tables = {"daily_meetings": spark.createDataFrame(daily, day), "monthly_meetings": spark.createDataFrame(monthly, month)}
    meetings = {"meetings": reconciliation.MEASURES["meetings"]}
    got = {(r.territory_name, r.month): (r.difference, r.status)
           for r in reconciliation.reconcile_daily_facts(tables, meetings).collect()}
    assert got == {("T", _month(1)): (0.0, "match"), ("T", _month(2)): (-3.0, "differs"), ("U", _month(2)): (0.0, "match")}
