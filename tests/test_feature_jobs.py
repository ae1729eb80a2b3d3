"""Territory feature blocks and composite scores compared with reference SQL."""

import pytest

from writerscope.operators import feature_table
from writerscope.operators.providers import PROVIDER_MEASURES
from writerscope.plans import feature_jobs as jobs
from writerscope.sources.catalog import Catalog

CASES = [
    ("call_features", jobs.CALL_FEATURES_SQL, ["territory_name"]),
    ("meeting_features", jobs.MEETING_FEATURES_SQL, ["territory_name"]),
    ("enrollment_history", jobs.ENROLLMENT_HISTORY_SQL, ["territory_name"]),
    ("enrollment_recency", jobs.ENROLLMENT_RECENCY_SQL, ["territory_name"]),
    ("channel_mix", jobs.CHANNEL_MIX_SQL, ["territory_name", "feature"]),
    ("writer_features", jobs.WRITER_FEATURES_SQL, ["territory_name"]),
    ("email_features", jobs.EMAIL_FEATURES_SQL, ["territory_name"]),
    ("goal_features", jobs.GOAL_FEATURES_SQL, ["territory_name"]),
    ("refresh_goals", jobs.REFRESH_GOALS_SQL, ["territory_name"]),
    ("territory_size", jobs.TERRITORY_SIZE_SQL, ["territory_name"]),
    ("territory_channel_hhi", jobs.TERRITORY_CHANNEL_HHI_SQL, ["territory_name"]),
    ("hco_enrollment_profile", jobs.HCO_ENROLLMENT_PROFILE_SQL, ["hcp_id"]),
    ("territory_specialty_mix", jobs.TERRITORY_SPECIALTY_MIX_SQL, ["territory_name", "specialty"]),
    ("specialty_alignment", jobs.SPECIALTY_ALIGNMENT_SQL, ["hcp_id"]),
    ("hcp_power_score", jobs.HCP_POWER_SCORE_SQL, ["hcp_id"]),
    ("adherence_score", jobs.ADHERENCE_SCORE_SQL, ["hcp_id"]),
    ("influence_score", jobs.INFLUENCE_SCORE_SQL, ["hcp_id"]),
    ("derived_features", jobs.DERIVED_FEATURES_SQL, ["hcp_id"]),
    ("territory_performance_index", jobs.TERRITORY_PERFORMANCE_INDEX_SQL, ["territory_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, same_rows, name, sql, key):
    same_rows(getattr(jobs, name)(spark, data_dir), sql, key)


def test_refresh_goals_is_idempotent(spark, data_dir):
    first = sorted(jobs.refresh_goals(spark, data_dir).collect())
    second = sorted(jobs.refresh_goals(spark, data_dir).collect())
    assert first == second


def test_territory_performance_index_ranks(spark, data_dir):
    rows = jobs.territory_performance_index(spark, data_dir).collect()
    assert rows
    n = len(rows)
    for r in rows:
        expect = (r["territory_avg_power_score"] * 0.35 + r["territory_avg_adherence_score"] * 0.35
                  + r["territory_avg_influence_score"] * 0.30)
        assert r["territory_performance_index"] == pytest.approx(expect)
        assert 1 <= r["territory_performance_rank"] <= n
        assert 0 < r["territory_performance_percentile"] <= 1
    best = max(rows, key=lambda r: r["territory_performance_index"])
    assert best["territory_performance_rank"] == 1


def test_territory_columns_join_after_ranking(spark, monkeypatch):
    measures = [f"id AS {m}" if m.endswith("flag") else f"CAST(id AS DOUBLE) AS {m}" for m in PROVIDER_MEASURES]
    providers = spark.range(5).selectExpr(
        "concat('H', id) AS hcp_id", "'Writer' AS hcp_segment", "element_at(array('A', 'A', 'A', 'B', 'C'), CAST(id + 1 AS INT)) "
        "AS territory_name", "'East' AS region_name", "'Surgery' AS specialty", *measures)
    calls = spark.createDataFrame([("A", 10, 1, 1, 1), ("B", 20, 1, 1, 1)], (
        "territory_name__c string, calls_to_hcps__c bigint, calls_to_targets__c bigint, num_of_hcps_called_on__c bigint, "
        "num_of_targets_called_on__c bigint"))
    ranked, rank = [], feature_table.with_percentile_ranks

    def watched(df, *args):
        ranked.extend(df.columns)
        return rank(df, *args)

    monkeypatch.setattr(feature_table, "with_percentile_ranks", watched)
    table, _, fills = feature_table.build_feature_table(Catalog({"hcp_universe": providers, "monthly_calls_territory": calls}, {}))
    assert ranked and not [c for c in ranked if c.startswith("territory_calls")]
    # The median over providers, three of whom work in A, fills the territory without calls.
    assert fills["territory_calls_to_hcps_mean"] == 10.0
    means = dict(table.select("hcp_id", "territory_calls_to_hcps_mean").collect())
    assert means == {"H0": 10.0, "H1": 10.0, "H2": 10.0, "H3": 20.0, "H4": 10.0}
