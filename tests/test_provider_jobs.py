"""Provider and activity analytics compared with their reference SQL."""

import pytest

from writerscope.plans import provider_jobs as jobs

CASES = [
    ("segment_distribution", jobs.SEGMENT_DISTRIBUTION_SQL, ["dimension", "value"]),
    ("segment_profile", jobs.SEGMENT_PROFILE_SQL, ["hcp_segment", "measure"]),
    ("region_segment_crosstab", jobs.REGION_SEGMENT_CROSSTAB_SQL, ["region_name", "hcp_segment"]),
    ("box_summary", jobs.BOX_SUMMARY_SQL, ["hcp_segment"]),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL, ["measure_a", "measure_b"]),
    ("adherence_flag_stats", jobs.ADHERENCE_FLAG_STATS_SQL, ["flag"]),
    ("adherence_by_segment", jobs.ADHERENCE_BY_SEGMENT_SQL, ["hcp_segment", "flag"]),
    ("power_distribution", jobs.POWER_DISTRIBUTION_SQL, None),
    ("power_by_segment", jobs.POWER_BY_SEGMENT_SQL, ["hcp_segment"]),
    ("percentile_rank", jobs.PERCENTILE_RANK_SQL, ["hcp_id"]),
    ("rank_quartiles", jobs.RANK_QUARTILES_SQL, ["hcp_id"]),
    ("segment_target", jobs.SEGMENT_TARGET_SQL, ["hcp_id"]),
    ("potential_target", jobs.POTENTIAL_TARGET_SQL, ["hcp_id"]),
    ("class_weights", jobs.CLASS_WEIGHTS_SQL, ["label"]),
    ("class_balance", jobs.CLASS_BALANCE_SQL, ["label"]),
    ("impute_missing", jobs.IMPUTE_MISSING_SQL, ["hcp_id"]),
    ("call_volume", jobs.CALL_VOLUME_SQL, None),
    ("call_type_engagement", jobs.CALL_TYPE_ENGAGEMENT_SQL, ["call_type"]),
    ("writer_retention", jobs.WRITER_RETENTION_SQL, None),
    ("top_writer_territories", jobs.TOP_WRITER_TERRITORIES_SQL, ["list", "rank"]),
    ("key_findings", jobs.KEY_FINDINGS_SQL, None),
    ("domain_insights", jobs.DOMAIN_INSIGHTS_SQL, None),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, same_rows, name, sql, key):
    same_rows(getattr(jobs, name)(spark, data_dir), sql, key)


def test_next_period_target_matches_reference_sql(spark, data_dir, same_rows):
    same_rows(jobs.next_period_target(spark, data_dir), jobs.NEXT_PERIOD_TARGET_SQL, ["hcp_id"])
