"""Territory feature blocks and composite provider scores as jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from writerscope.operators import composites, territory
from writerscope.operators.providers import distinct_providers
from writerscope.session import output_root
from writerscope.sources.catalog import read_table
from writerscope.sources.tables import merge_latest


def _r(expr: str, places: int) -> str:
    scale = 10 ** places
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


_P = "p AS (SELECT DISTINCT * FROM hcp_universe)"


def call_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory call features."""
    return territory.call_features(read_table(spark, data_dir, "monthly_calls_territory"))


def _call_features_sql() -> str:
    cols = []
    for m in ("calls_to_hcps", "calls_to_targets", "num_of_hcps_called_on", "num_of_targets_called_on"):
        c = f"{m}__c"
        cols += [f"{_r(f'coalesce(sum({c}), 0)', 2)} AS territory_{m}_sum", f"{_r(f'avg({c})', 2)} AS territory_{m}_mean"]
        if m == "calls_to_hcps":
            cols.append(f"{_r(f'stddev_samp({c})', 2)} AS territory_{m}_std")
        cols.append(f"{_r(f'max({c})', 2)} AS territory_{m}_max")
    return ("SELECT territory_name__c AS territory_name, " + ", ".join(cols)
            + " FROM monthly_calls_territory WHERE territory_name__c IS NOT NULL GROUP BY 1")


CALL_FEATURES_SQL = _call_features_sql()


def meeting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory meeting features."""
    return territory.meeting_features(read_table(spark, data_dir, "monthly_meetings"))


MEETING_FEATURES_SQL = "SELECT territory_name__c AS territory_name, " + ", ".join(
    f"{_r(f'coalesce(sum({m}__c), 0)', 2)} AS territory_{m}_sum, {_r(f'avg({m}__c)', 2)} AS territory_{m}_mean, "
    f"{_r(f'max({m}__c)', 2)} AS territory_{m}_max" for m in ("number_of_meetings", "number_of_attendees")
) + " FROM monthly_meetings WHERE territory_name__c IS NOT NULL GROUP BY 1"


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory enrollment history features."""
    return territory.enrollment_history(read_table(spark, data_dir, "monthly_kpis"))


ENROLLMENT_HISTORY_SQL = f"""
SELECT territory_name__c AS territory_name, {_r('coalesce(sum(kpi_value__c), 0)', 2)} AS territory_enrollment_sum,
       {_r('avg(kpi_value__c)', 2)} AS territory_enrollment_mean, {_r('stddev_samp(kpi_value__c)', 2)} AS territory_enrollment_std,
       count(kpi_value__c) AS territory_enrollment_count, {_r('max(kpi_value__c)', 2)} AS territory_enrollment_max
FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL GROUP BY 1
"""


def enrollment_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory enrollment sums and means over trailing 6 and 12 months."""
    return territory.enrollment_recency(read_table(spark, data_dir, "monthly_kpis"))


ENROLLMENT_RECENCY_SQL = f"""
WITH e AS (SELECT * FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
m AS (SELECT max(month_begin_date__c) AS mx FROM e),
w AS (SELECT e.*, month_begin_date__c >= mx - INTERVAL 6 MONTH AS in6 FROM e, m
      WHERE month_begin_date__c >= mx - INTERVAL 12 MONTH AND territory_name__c IS NOT NULL)
SELECT territory_name__c AS territory_name,
       {_r('coalesce(sum(CASE WHEN in6 THEN kpi_value__c END), 0)', 2)} AS enrollment_6m_sum,
       {_r('avg(CASE WHEN in6 THEN kpi_value__c END)', 2)} AS enrollment_6m_mean,
       {_r('coalesce(sum(kpi_value__c), 0)', 2)} AS enrollment_12m_sum,
       {_r('avg(kpi_value__c)', 2)} AS enrollment_12m_mean
FROM w GROUP BY 1
"""


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory enrollment totals per channel feature (long form)."""
    return territory.channel_mix_long(read_table(spark, data_dir, "monthly_kpis"))


CHANNEL_MIX_SQL = """
WITH e AS (SELECT territory_name__c AS t, 'enrollment_channel_' || replace(lower(kpi_value_for__c), ' ', '_') AS f,
                  kpi_value__c AS v
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL
             AND kpi_value_for__c IS NOT NULL),
c AS (SELECT t, f, sum(v) AS v FROM e GROUP BY 1, 2)
SELECT tt.t AS territory_name, ff.f AS feature, coalesce(c.v, 0) AS value
FROM (SELECT DISTINCT t FROM e) tt CROSS JOIN (SELECT DISTINCT f FROM e) ff LEFT JOIN c ON c.t = tt.t AND c.f = ff.f
"""


def writer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory writer and prescriber features."""
    return territory.writer_features(read_table(spark, data_dir, "writers_prescribers"))


WRITER_FEATURES_SQL = "WITH s AS (SELECT territory_name__c AS territory_name, " + ", ".join(
    f"{_r(f'coalesce(sum(number_of_{m}__c), 0)', 2)} AS {m}_sum, {_r(f'avg(number_of_{m}__c)', 2)} AS {m}_mean"
    for m in ("new_writers", "repeat_writers", "new_prescribers", "repeat_prescribers")
) + """ FROM writers_prescribers WHERE territory_name__c IS NOT NULL GROUP BY 1)
SELECT *, """ + _r("repeat_writers_sum / (new_writers_sum + repeat_writers_sum + 0.1)", 4) + """ AS writer_retention_rate,
""" + _r("repeat_prescribers_sum / (new_prescribers_sum + repeat_prescribers_sum + 0.1)", 4) + """ AS prescriber_retention_rate
FROM s"""


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory email features."""
    return territory.email_features(read_table(spark, data_dir, "monthly_email"))


EMAIL_FEATURES_SQL = f"""
SELECT territory_name__c AS territory_name, {_r('coalesce(sum(num_of_emails_sent__c), 0)', 2)} AS email_sum,
       {_r('avg(num_of_emails_sent__c)', 2)} AS email_mean, {_r('stddev_samp(num_of_emails_sent__c)', 2)} AS email_std,
       {_r('max(num_of_emails_sent__c)', 2)} AS email_max
FROM monthly_email WHERE territory_name__c IS NOT NULL GROUP BY 1
"""

_GOAL_WINNERS = """
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY territory_name__c ORDER BY file_load_time__v DESC NULLS LAST,
          final_goals__c DESC NULLS LAST, initial_goals__c DESC NULLS LAST, total_units_baseline1__c DESC NULLS LAST,
          total_units_baseline2__c DESC NULLS LAST, rbd_adjustments__c DESC NULLS LAST) AS rn
      FROM tbm_goals WHERE territory_name__c IS NOT NULL) WHERE rn = 1)"""


def goal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory goal features from the latest goal version."""
    return territory.goal_features(read_table(spark, data_dir, "tbm_goals"))


GOAL_FEATURES_SQL = f"""
WITH {_GOAL_WINNERS}
SELECT territory_name__c AS territory_name, total_units_baseline1__c AS units_baseline1,
       total_units_baseline2__c AS units_baseline2, initial_goals__c AS initial_goal, rbd_adjustments__c AS rbd_adjustment,
       final_goals__c AS final_goal, {_r('rbd_adjustments__c / (initial_goals__c + 0.1) * 100', 2)} AS goal_adjustment_pct,
       {_r('final_goals__c / (total_units_baseline1__c + 0.1)', 4)} AS goal_vs_baseline1_ratio
FROM g
"""


def refresh_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current goal per territory into the current-goals table
    under the output folder and return the table."""
    versions = read_table(spark, data_dir, "tbm_goals")
    # Each data folder has a table of its own.
    target = f"{output_root(spark)}/current_goals/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    return merge_latest(spark, territory.latest_goals(versions), target, territory.KEY,
                        ["file_load_time", "final_goal", "initial_goal", "units_baseline1", "units_baseline2",
                         "rbd_adjustment"])


REFRESH_GOALS_SQL = f"""
WITH {_GOAL_WINNERS}
SELECT territory_name__c AS territory_name, file_load_time__v AS file_load_time,
       total_units_baseline1__c AS units_baseline1, total_units_baseline2__c AS units_baseline2,
       initial_goals__c AS initial_goal, rbd_adjustments__c AS rbd_adjustment, final_goals__c AS final_goal
FROM g
"""


def territory_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers per territory and a size tier; needs the hierarchy table."""
    read_table(spark, data_dir, "territory_hierarchy")
    return territory.territory_size(read_table(spark, data_dir, "hcp_universe"))


TERRITORY_SIZE_SQL = f"""
WITH {_P}, c AS (SELECT territory_name, count(*) AS n FROM p WHERE territory_name IS NOT NULL GROUP BY 1)
SELECT territory_name, n AS hcp_count_in_territory,
       CASE WHEN n > 500 THEN 'Very Large' WHEN n > 200 THEN 'Large' WHEN n > 100 THEN 'Medium'
            WHEN n > 50 THEN 'Small' WHEN n > 0 THEN 'Very Small' END AS size_tier FROM c
"""


def territory_channel_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory unit concentration across channels and hub share."""
    return territory.territory_channel_hhi(read_table(spark, data_dir, "monthly_units"))


TERRITORY_CHANNEL_HHI_SQL = """
WITH r AS (SELECT * FROM monthly_units WHERE territory_name__c IS NOT NULL AND kpi_value_for__c IS NOT NULL),
c AS (SELECT territory_name__c AS t, kpi_value_for__c AS ch, coalesce(sum(kpi_value__c), 0) AS vol FROM r GROUP BY 1, 2),
t AS (SELECT t, sum(vol) AS total FROM c GROUP BY 1),
h AS (SELECT c.t, max(total) AS total, sum(CASE WHEN total <> 0 THEN pow(vol / total, 2) END) AS hhi,
             sum(CASE WHEN ch = 'HUB' THEN vol ELSE 0 END) AS hub FROM c JOIN t ON c.t = t.t GROUP BY 1)
SELECT t AS territory_name, CASE WHEN total = 0 THEN 0.0 ELSE hhi END AS hco_channel_concentration,
       CASE WHEN (SELECT count(*) FROM r WHERE kpi_value_for__c = 'HUB') > 0 AND total <> 0 THEN hub / total END
         AS hco_hub_reliance_pct
FROM h
"""


def hco_enrollment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory enrollment profile per provider with median gap filling."""
    return territory.hco_enrollment_profile(read_table(spark, data_dir, "hcp_universe"),
                                            read_table(spark, data_dir, "monthly_kpis"))


HCO_ENROLLMENT_PROFILE_SQL = f"""
WITH {_P}, b AS (SELECT territory_name__c AS t, sum(kpi_value__c) AS tot, avg(kpi_value__c) AS av,
                        stddev_samp(kpi_value__c) AS vol
                 FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL GROUP BY 1),
j AS (SELECT p.hcp_id, b.tot, b.av, b.vol FROM p LEFT JOIN b ON p.territory_name = b.t),
r AS (SELECT *, CASE WHEN tot IS NOT NULL THEN
        ((rank() OVER (PARTITION BY tot IS NULL ORDER BY tot) - 1) + (count(*) OVER (PARTITION BY tot) + 1) / 2.0)
        / count(tot) OVER () END AS pr FROM j),
m AS (SELECT median(tot) AS mt, median(av) AS ma, median(vol) AS mv, median(pr) AS mp FROM r)
SELECT hcp_id, coalesce(tot, mt, 0) AS hco_total_enrollments, coalesce(av, ma, 0) AS hco_avg_monthly_enrollments,
       coalesce(vol, mv, 0) AS hco_enrollment_volatility, coalesce(pr, mp, 0) AS hco_rare_disease_score FROM r, m
"""


def territory_specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each specialty per territory and its dominant specialty."""
    return territory.specialty_mix(read_table(spark, data_dir, "hcp_universe"))


_SPEC_CELLS = """c AS (SELECT territory_name, specialty, count(*) AS providers FROM p
      WHERE territory_name IS NOT NULL AND specialty IS NOT NULL GROUP BY 1, 2),
d AS (SELECT territory_name, specialty AS dominant_specialty FROM (SELECT *, row_number() OVER
      (PARTITION BY territory_name ORDER BY providers DESC, specialty) AS rn FROM c) WHERE rn = 1)"""

TERRITORY_SPECIALTY_MIX_SQL = f"""
WITH {_P}, {_SPEC_CELLS}
SELECT c.territory_name, specialty, providers,
       providers::DOUBLE / sum(providers) OVER (PARTITION BY c.territory_name) AS share, dominant_specialty
FROM c JOIN d ON c.territory_name = d.territory_name
"""


def specialty_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialty tier and territory dominant specialty per provider."""
    hcp = read_table(spark, data_dir, "hcp_universe")
    return composites.specialty_alignment(distinct_providers(hcp), hcp)


SPECIALTY_ALIGNMENT_SQL = f"""
WITH {_P}, {_SPEC_CELLS}
SELECT hcp_id, upper(specialty) AS specialty_upper,
       CAST(CASE upper(specialty) WHEN 'GASTROENTEROLOGY' THEN 1 WHEN 'HEPATOLOGY' THEN 1 WHEN 'TRANSPLANT' THEN 1
            WHEN 'INTERNAL MEDICINE' THEN 2 WHEN 'ONCOLOGY' THEN 2 WHEN 'FAMILY MEDICINE' THEN 2
            WHEN 'PEDIATRICS' THEN 3 WHEN 'SURGERY' THEN 3 ELSE 4 END AS INT) AS specialty_tier,
       d.dominant_specialty AS territory_dominant_specialty
FROM p LEFT JOIN d ON p.territory_name = d.territory_name
"""


def _pct(x: str) -> str:
    return f"((rank() OVER (ORDER BY {x}) - 1) + (count(*) OVER (PARTITION BY {x}) + 1) / 2.0) / count(*) OVER ()"


def hcp_power_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite provider power score with components and tier."""
    return composites.power_score(distinct_providers(read_table(spark, data_dir, "hcp_universe")))


HCP_POWER_SCORE_SQL = f"""
WITH {_P}, b AS (SELECT hcp_id, upper(specialty) AS su, coalesce(target_trx, 0) AS trx, coalesce(total_calls, 0) AS calls,
                        coalesce(called_when_suggested_pct, 0) AS resp, coalesce(refill_flag, 0) AS refill,
                        coalesce(switch_flag, 0) AS sw FROM p),
c AS (SELECT hcp_id, 25 * {_pct('trx')} AS trx_volume_score, 10 * {_pct('calls')} AS calls_engagement_score,
             resp / 100 * 10 AS responsiveness_score,
             CAST(CASE su WHEN 'GASTROENTEROLOGY' THEN 15 WHEN 'HEPATOLOGY' THEN 15 WHEN 'TRANSPLANT' THEN 12
                  WHEN 'INTERNAL MEDICINE' THEN 10 WHEN 'ONCOLOGY' THEN 10 WHEN 'FAMILY MEDICINE' THEN 8 ELSE 5 END AS DOUBLE)
               AS specialty_alignment_score,
             8.0 * refill AS refill_score, 7.0 * (1 - sw) AS loyalty_score FROM b),
d AS (SELECT *, calls_engagement_score + responsiveness_score AS engagement_score,
             refill_score + loyalty_score AS behavioral_indicator_score FROM c),
e AS (SELECT *, 12.5 + trx_volume_score + engagement_score + specialty_alignment_score + behavioral_indicator_score
               AS hcp_power_score_calculated FROM d)
SELECT hcp_id, trx_volume_score, calls_engagement_score, responsiveness_score, engagement_score, specialty_alignment_score,
       refill_score, loyalty_score, behavioral_indicator_score, hcp_power_score_calculated,
       hcp_power_score_calculated / 100 AS hcp_power_score_normalized,
       CASE WHEN hcp_power_score_calculated / 100 > 0 AND hcp_power_score_calculated / 100 <= 0.25 THEN 'Low'
            WHEN hcp_power_score_calculated / 100 > 0.25 AND hcp_power_score_calculated / 100 <= 0.5 THEN 'Medium'
            WHEN hcp_power_score_calculated / 100 > 0.5 AND hcp_power_score_calculated / 100 <= 0.75 THEN 'High'
            WHEN hcp_power_score_calculated / 100 > 0.75 AND hcp_power_score_calculated / 100 <= 1 THEN 'Elite' END
         AS hcp_power_tier
FROM e
"""


def adherence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient adherence score per provider with risk tier."""
    return composites.adherence_score(distinct_providers(read_table(spark, data_dir, "hcp_universe")),
                                      read_table(spark, data_dir, "writers_prescribers"))


ADHERENCE_SCORE_SQL = f"""
WITH {_P}, w AS (SELECT territory_name__c AS t, sum(number_of_repeat_writers__c) / (sum(number_of_new_writers__c) + 1) AS ratio
                 FROM writers_prescribers WHERE territory_name__c IS NOT NULL GROUP BY 1),
b AS (SELECT hcp_id, 20.0 * coalesce(refill_flag, 0) AS adherence_refill_component,
             -25.0 * coalesce(early_stop_flag, 0) AS adherence_early_stop_penalty,
             -15.0 * coalesce(switch_flag, 0) AS adherence_switch_penalty,
             CASE WHEN coalesce(line2_flag, 0) + coalesce(line3_flag, 0) > 0 THEN 15.0 ELSE 0.0 END AS adherence_line_progression,
             coalesce(w.ratio, 0.5) AS territory_writer_retention_ratio,
             least(greatest(coalesce(w.ratio, 0.5), 0.0), 1.0) * 10 AS adherence_territory_bonus
      FROM p LEFT JOIN w ON p.territory_name = w.t),
s AS (SELECT *, least(greatest(50.0 + adherence_refill_component + adherence_early_stop_penalty + adherence_switch_penalty
                               + adherence_line_progression + adherence_territory_bonus, 0.0), 100.0) AS patient_adherence_score
      FROM b)
SELECT *, patient_adherence_score / 100 AS patient_adherence_score_normalized,
       CASE WHEN patient_adherence_score > 0 AND patient_adherence_score <= 30 THEN 'High Risk'
            WHEN patient_adherence_score > 30 AND patient_adherence_score <= 50 THEN 'Moderate Risk'
            WHEN patient_adherence_score > 50 AND patient_adherence_score <= 70 THEN 'Low Risk'
            WHEN patient_adherence_score > 70 AND patient_adherence_score <= 100 THEN 'Excellent' END AS adherence_tier
FROM s
"""


def influence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider influence score with tier."""
    return composites.influence_score(distinct_providers(read_table(spark, data_dir, "hcp_universe")),
                                      read_table(spark, data_dir, "monthly_meetings"),
                                      read_table(spark, data_dir, "writers_prescribers"))


INFLUENCE_SCORE_SQL = f"""
WITH {_P}, mt AS (SELECT territory_name__c AS t, coalesce(sum(number_of_meetings__c), 0) AS meet FROM monthly_meetings
                  WHERE territory_name__c IS NOT NULL GROUP BY 1),
wr AS (SELECT territory_name__c AS t, coalesce(sum(number_of_new_writers__c), 0) + coalesce(sum(number_of_repeat_writers__c), 0) AS wri
       FROM writers_prescribers WHERE territory_name__c IS NOT NULL GROUP BY 1),
b AS (SELECT hcp_id, upper(specialty) AS su, coalesce(target_trx, 0) AS trx, coalesce(shared_trx, 0) AS sh,
             coalesce(total_calls, 0) AS calls, CAST(coalesce(mt.meet, 0) AS DOUBLE) AS meet,
             CAST(coalesce(wr.wri, 0) AS DOUBLE) AS wri
      FROM p LEFT JOIN mt ON p.territory_name = mt.t LEFT JOIN wr ON p.territory_name = wr.t),
c AS (SELECT hcp_id, 30 * {_pct('trx')} AS influence_rx_component, 10 * {_pct('sh')} AS influence_shared_rx_component,
             15 * {_pct('calls')} AS influence_call_component, 10 * {_pct('meet')} AS influence_meeting_component,
             20 * {_pct('wri')} AS influence_network_component,
             CASE su WHEN 'GASTROENTEROLOGY' THEN 15 WHEN 'HEPATOLOGY' THEN 15 WHEN 'TRANSPLANT' THEN 12
                     WHEN 'INTERNAL MEDICINE' THEN 8 ELSE 5 END AS sp FROM b),
s AS (SELECT *, least(greatest(influence_rx_component + influence_shared_rx_component + influence_call_component
                               + influence_meeting_component + influence_network_component + sp, 0.0), 100.0)
               AS hcp_influence_score FROM c)
SELECT hcp_id, influence_rx_component, influence_shared_rx_component, influence_call_component,
       influence_meeting_component, influence_network_component, hcp_influence_score,
       hcp_influence_score / 100 AS hcp_influence_score_normalized,
       CASE WHEN hcp_influence_score > 0 AND hcp_influence_score <= 25 THEN 'Low Influence'
            WHEN hcp_influence_score > 25 AND hcp_influence_score <= 50 THEN 'Moderate Influence'
            WHEN hcp_influence_score > 50 AND hcp_influence_score <= 75 THEN 'High Influence'
            WHEN hcp_influence_score > 75 AND hcp_influence_score <= 100 THEN 'Key Opinion Leader' END AS influence_tier
FROM s
"""


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-provider ratios, indicators and territory trend features."""
    return composites.derived_features(distinct_providers(read_table(spark, data_dir, "hcp_universe")),
                                       read_table(spark, data_dir, "monthly_kpis"),
                                       read_table(spark, data_dir, "monthly_calls_territory"))


DERIVED_FEATURES_SQL = f"""
WITH {_P}, e AS (SELECT * FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL),
mx AS (SELECT max(month_begin_date__c) AS m FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
te AS (SELECT territory_name__c AS t, coalesce(sum(kpi_value__c), 0) AS e_all,
              CASE WHEN count(*) FILTER (WHERE month_begin_date__c >= m - INTERVAL 6 MONTH) > 0
                   THEN coalesce(sum(kpi_value__c) FILTER (WHERE month_begin_date__c >= m - INTERVAL 6 MONTH), 0) END AS e6,
              CASE WHEN count(*) FILTER (WHERE month_begin_date__c >= m - INTERVAL 12 MONTH) > 0
                   THEN coalesce(sum(kpi_value__c) FILTER (WHERE month_begin_date__c >= m - INTERVAL 12 MONTH), 0) END AS e12
       FROM e, mx GROUP BY 1),
tc AS (SELECT territory_name__c AS t, CAST(coalesce(sum(calls_to_hcps__c), 0) AS DOUBLE) AS c FROM monthly_calls_territory
       WHERE territory_name__c IS NOT NULL GROUP BY 1)
SELECT hcp_id, {_r('total_calls / (tenure_years + 0.1)', 2)} AS calls_per_year,
       {_r('shared_trx / (target_trx + shared_trx + 0.1) * 100', 2)} AS trx_share_pct,
       CAST(CASE WHEN power_score > 0 THEN 1 ELSE 0 END AS INT) AS power_score_positive,
       CAST(CASE WHEN called_when_suggested_pct >= 70 THEN 1 ELSE 0 END AS INT) AS high_responsiveness,
       coalesce(refill_flag, 0) + coalesce(early_stop_flag, 0) + coalesce(switch_flag, 0) + coalesce(line2_flag, 0)
         + coalesce(line3_flag, 0) AS behavioral_score,
       early_stop_flag + switch_flag AS discontinuation_risk,
       {_r('te.e_all / (tc.c + 0.1)', 4)} AS enrollment_per_call,
       {_r('te.e6 / (te.e12 + 0.1)', 4)} AS enrollment_trend_6m_vs_12m
FROM p LEFT JOIN te ON p.territory_name = te.t LEFT JOIN tc ON p.territory_name = tc.t
"""


def territory_performance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories ranked by their providers' weighted mean scores."""
    hcp = read_table(spark, data_dir, "hcp_universe")
    providers = distinct_providers(hcp)
    writers = read_table(spark, data_dir, "writers_prescribers")
    meetings = read_table(spark, data_dir, "monthly_meetings")
    scores = (providers.select("hcp_id", territory.KEY)
              .join(composites.power_score(providers).select("hcp_id", "hcp_power_score_normalized"), "hcp_id")
              .join(composites.adherence_score(providers, writers)
                    .select("hcp_id", "patient_adherence_score_normalized"), "hcp_id")
              .join(composites.influence_score(providers, meetings, writers)
                    .select("hcp_id", "hcp_influence_score_normalized"), "hcp_id"))
    return composites.territory_performance_index(scores)


TERRITORY_PERFORMANCE_INDEX_SQL = f"""
WITH {_P},
pw AS ({HCP_POWER_SCORE_SQL}), ad AS ({ADHERENCE_SCORE_SQL}), inf AS ({INFLUENCE_SCORE_SQL}),
t AS (SELECT p.territory_name, avg(pw.hcp_power_score_normalized) AS territory_avg_power_score,
             avg(ad.patient_adherence_score_normalized) AS territory_avg_adherence_score,
             avg(inf.hcp_influence_score_normalized) AS territory_avg_influence_score
      FROM p JOIN pw USING (hcp_id) JOIN ad USING (hcp_id) JOIN inf USING (hcp_id)
      WHERE p.territory_name IS NOT NULL GROUP BY 1),
i AS (SELECT *, territory_avg_power_score * 0.35 + territory_avg_adherence_score * 0.35
                + territory_avg_influence_score * 0.30 AS territory_performance_index FROM t),
r AS (SELECT *, round(territory_performance_index, 12) AS k FROM i)
SELECT territory_name, territory_avg_power_score, territory_avg_adherence_score, territory_avg_influence_score,
       territory_performance_index,
       (rank() OVER (ORDER BY k DESC) - 1) + (count(*) OVER (PARTITION BY k) + 1) / 2.0 AS territory_performance_rank,
       ((rank() OVER (ORDER BY k) - 1) + (count(*) OVER (PARTITION BY k) + 1) / 2.0) / count(*) OVER ()
         AS territory_performance_percentile
FROM r
"""
