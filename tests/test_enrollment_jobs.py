"""Enrollment analytics compared with their reference SQL."""

import pytest

from writerscope.plans import enrollment_jobs as jobs

CASES = [
    ("kpi_slice", jobs.KPI_SLICE_SQL, None),
    ("trailing_months", jobs.TRAILING_MONTHS_SQL, ["territory_name"]),
    ("enrollment_stats", jobs.ENROLLMENT_STATS_SQL, None),
    ("zero_inflation", jobs.ZERO_INFLATION_SQL, None),
    ("channel_summary", jobs.CHANNEL_SUMMARY_SQL, ["channel"]),
    ("channel_concentration", jobs.CHANNEL_CONCENTRATION_SQL, None),
    ("monthly_trend", jobs.MONTHLY_TREND_SQL, ["month"]),
    ("seasonality", jobs.SEASONALITY_SQL, ["month_of_year"]),
    ("quarterly_trend", jobs.QUARTERLY_TREND_SQL, ["quarter_label"]),
    ("year_month_matrix", jobs.YEAR_MONTH_MATRIX_SQL, ["year", "month_of_year"]),
    ("channel_mix_by_year", jobs.CHANNEL_MIX_BY_YEAR_SQL, ["year", "channel"]),
    ("value_histogram", jobs.VALUE_HISTOGRAM_SQL, ["bin"]),
    ("yoy_growth", jobs.YOY_GROWTH_SQL, ["year"]),
    ("territory_pareto", jobs.TERRITORY_PARETO_SQL, ["territory_name"]),
    ("top_bottom_territories", jobs.TOP_BOTTOM_TERRITORIES_SQL, ["side", "rank"]),
    ("territory_temporal_features", jobs.TERRITORY_TEMPORAL_FEATURES_SQL, ["territory_name", "month"]),
    ("activity_histograms", jobs.ACTIVITY_HISTOGRAMS_SQL, ["measure", "bin"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, same_rows, name, sql, key):
    same_rows(getattr(jobs, name)(spark, data_dir), sql, key)
