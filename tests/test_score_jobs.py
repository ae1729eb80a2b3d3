"""Score snapshot views and evaluation compared with reference SQL."""

import glob

import pytest
from writerscope.plans import score_jobs as jobs

CASES = [
    ("score_tiers", jobs.SCORE_TIERS_SQL, ["hcp_id"]),
    ("score_summary", jobs.SCORE_SUMMARY_SQL, ["dimension", "value"]),
    ("territory_call_plan", jobs.TERRITORY_CALL_PLAN_SQL, ["territory_name", "priority"]),
    ("potential_bands", jobs.POTENTIAL_BANDS_SQL, None),
    ("facet_values", jobs.FACET_VALUES_SQL, ["facet", "value"]),
    ("top_providers", jobs.TOP_PROVIDERS_SQL, ["rank"]),
    ("top_scored_territories", jobs.TOP_SCORED_TERRITORIES_SQL, ["rank"]),
    ("search_scores", jobs.SEARCH_SCORES_SQL, ["hcp_id"]),
    ("browse_scores", jobs.BROWSE_SCORES_SQL, ["hcp_id"]),
    ("lookup_provider", jobs.LOOKUP_PROVIDER_SQL, ["requested_id"]),
    ("classification_metrics", jobs.CLASSIFICATION_METRICS_SQL, None),
    ("classification_report", jobs.CLASSIFICATION_REPORT_SQL, ["class"]),
    ("roc_curve", jobs.ROC_CURVE_SQL, ["threshold"]),
    ("ranking_metrics", jobs.RANKING_METRICS_SQL, None),
    ("run_summary", jobs.RUN_SUMMARY_SQL, ["run_id"]),
    ("tier_migration", jobs.TIER_MIGRATION_SQL, ["from_tier", "to_tier"]),
    ("territory_score_trend", jobs.TERRITORY_SCORE_TREND_SQL, ["territory_name", "run_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, same_rows, name, sql, key):
    same_rows(getattr(jobs, name)(spark, data_dir), sql, key)


def test_export_round_trip(spark, data_dir, same_rows, scratch):
    dest = f"{scratch}/export_check"
    table = jobs.export_scores(spark, data_dir, dest)
    same_rows(table, jobs.EXPORT_SCORES_SQL, ["hcp_id"])
    assert glob.glob(f"{dest}/*.csv")
    back = spark.read.option("header", True).csv(dest)
    assert back.columns == table.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


@pytest.mark.parametrize("parts", ["1", "3", "16"])
def test_probability_means_do_not_depend_on_partitioning(spark, data_dir, same_rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        same_rows(jobs.top_scored_territories(spark, data_dir), jobs.TOP_SCORED_TERRITORIES_SQL, ["rank"])
        same_rows(jobs.score_summary(spark, data_dir), jobs.SCORE_SUMMARY_SQL, ["dimension", "value"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
