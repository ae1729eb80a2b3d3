"""Provider and territory-activity analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.functions.numeric import r2
from writerscope.operators import activity, provider_stats, significance
from writerscope.operators.enrollments import kpi_rows
from writerscope.sources.catalog import read_table

_P = "p AS (SELECT DISTINCT * FROM hcp_universe)"


def _hcp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hcp_universe")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of providers per segment and per region."""
    return provider_stats.segment_distribution(_hcp(spark, data_dir)).select(
        "dimension", "value", "providers", "pct")


SEGMENT_DISTRIBUTION_SQL = f"""
WITH {_P}, n AS (SELECT count(*) AS n FROM p),
d AS (SELECT 'segment' AS dimension, hcp_segment AS value, count(*) AS providers FROM p
      WHERE hcp_segment IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'region', region_name, count(*) FROM p WHERE region_name IS NOT NULL GROUP BY 2)
SELECT dimension, value, providers, round_even(providers::DOUBLE / n * 100 * 100, 0) / 100 AS pct FROM d, n
"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of key provider measures per segment."""
    return provider_stats.segment_profile(_hcp(spark, data_dir))


def _segment_profile_sql() -> str:
    parts = [f"SELECT hcp_segment, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM p "
             "WHERE hcp_segment IS NOT NULL" for m in provider_stats.SEGMENT_PROFILE_MEASURES]
    return (f"WITH {_P}, l AS ({' UNION ALL '.join(parts)})\n"
            "SELECT hcp_segment, measure, round_even(avg(value) * 100, 0) / 100 AS mean, "
            "round_even(stddev_samp(value) * 100, 0) / 100 AS std, count(value) AS n FROM l GROUP BY 1, 2")


SEGMENT_PROFILE_SQL = _segment_profile_sql()


def region_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider counts for every region and segment pair, zero-filled."""
    return provider_stats.region_segment_crosstab(_hcp(spark, data_dir))


REGION_SEGMENT_CROSSTAB_SQL = f"""
WITH {_P}, q AS (SELECT * FROM p WHERE region_name IS NOT NULL AND hcp_segment IS NOT NULL),
c AS (SELECT region_name, hcp_segment, count(*) AS providers FROM q GROUP BY 1, 2)
SELECT r.region_name, s.hcp_segment, coalesce(c.providers, 0) AS providers
FROM (SELECT DISTINCT region_name FROM q) r CROSS JOIN (SELECT DISTINCT hcp_segment FROM q) s
LEFT JOIN c ON c.region_name = r.region_name AND c.hcp_segment = s.hcp_segment
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of power score per segment."""
    return provider_stats.box_summary(_hcp(spark, data_dir))


BOX_SUMMARY_SQL = f"""
WITH {_P}, v AS (SELECT hcp_segment, power_score AS x FROM p WHERE power_score IS NOT NULL AND hcp_segment IS NOT NULL),
q AS (SELECT hcp_segment, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.hcp_segment, n, q1, median, q3, min(x) FILTER (WHERE x >= lo) AS whisker_low,
       max(x) FILTER (WHERE x <= hi) AS whisker_high, count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM f JOIN v ON v.hcp_segment = f.hcp_segment GROUP BY f.hcp_segment, n, q1, median, q3
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among the thirteen provider measures."""
    return provider_stats.correlation_matrix(_hcp(spark, data_dir))


def _correlation_sql() -> str:
    ms = provider_stats.PROVIDER_MEASURES
    parts = []
    for i, a in enumerate(ms):
        for b in ms[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, regr_count({b}, {a}) AS pairs, "
                f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / "
                f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM p")
    return f"WITH {_P}\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def adherence_flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and total of each patient-behaviour count column."""
    return provider_stats.flag_stats(_hcp(spark, data_dir))


def _flag_long(where: str = "") -> str:
    from writerscope.operators.providers import FLAG_COLUMNS
    return " UNION ALL ".join(
        f"SELECT hcp_segment, '{f}' AS flag, CAST({f} AS DOUBLE) AS value FROM p {where}" for f in FLAG_COLUMNS)


ADHERENCE_FLAG_STATS_SQL = f"""
WITH {_P}, l AS ({_flag_long()})
SELECT flag, round_even(avg(value) * 10000, 0) / 10000 AS mean, CAST(sum(value) AS BIGINT) AS total,
       round_even(avg(value) * 100 * 100, 0) / 100 AS pct, count(value) AS n FROM l GROUP BY 1
"""


def adherence_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each patient-behaviour count per segment."""
    return provider_stats.flags_by_segment(_hcp(spark, data_dir))


ADHERENCE_BY_SEGMENT_SQL = f"""
WITH {_P}, l AS ({_flag_long("WHERE hcp_segment IS NOT NULL")})
SELECT hcp_segment, flag, round_even(avg(value) * 10000, 0) / 10000 AS mean,
       round_even(avg(value) * 100 * 100, 0) / 100 AS pct FROM l GROUP BY 1, 2
"""


def power_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the provider power score."""
    return provider_stats.power_distribution(_hcp(spark, data_dir))


POWER_DISTRIBUTION_SQL = f"""
WITH {_P}
SELECT count(power_score) AS n, round_even(avg(power_score) * 10000, 0) / 10000 AS mean,
       round_even(median(power_score) * 10000, 0) / 10000 AS median,
       round_even(stddev_samp(power_score) * 10000, 0) / 10000 AS std, min(power_score) AS min,
       max(power_score) AS max,
       CASE WHEN count(power_score) >= 3 AND stddev_samp(power_score) > 0
            THEN round_even(skewness(power_score) * 10000, 0) / 10000 END AS skew,
       round_even(count(*) FILTER (WHERE power_score > 0)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS pct_positive,
       round_even(count(*) FILTER (WHERE power_score > 0.5)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS pct_above_half
FROM p
"""


def power_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power score mean, median, spread and count per segment."""
    return provider_stats.power_by_segment(_hcp(spark, data_dir))


POWER_BY_SEGMENT_SQL = f"""
WITH {_P}
SELECT hcp_segment, round_even(avg(power_score) * 10000, 0) / 10000 AS mean,
       round_even(median(power_score) * 10000, 0) / 10000 AS median,
       round_even(stddev_samp(power_score) * 10000, 0) / 10000 AS std, count(power_score) AS n
FROM p WHERE hcp_segment IS NOT NULL GROUP BY 1
"""


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-tie percentile rank of every provider's power score."""
    return provider_stats.percentile_rank(_hcp(spark, data_dir))


PERCENTILE_RANK_SQL = f"""
WITH {_P}, n AS (SELECT count(power_score) AS n FROM p),
r AS (SELECT hcp_id, power_score,
             (SELECT count(*) FROM p q WHERE q.power_score < p.power_score) AS below,
             (SELECT count(*) FROM p q WHERE q.power_score = p.power_score) AS ties,
             (SELECT count(*) FROM p q WHERE q.power_score > p.power_score) AS above FROM p)
SELECT hcp_id, power_score, CASE WHEN power_score IS NOT NULL THEN below + (ties + 1) / 2.0 END AS avg_rank,
       CASE WHEN power_score IS NOT NULL THEN (below + (ties + 1) / 2.0) / n END AS pct_rank,
       CASE WHEN power_score IS NOT NULL THEN above + (ties + 1) / 2.0 END AS desc_rank
FROM r, n
"""


def rank_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-score quartile Q1..Q4 from each provider's sorted position."""
    return provider_stats.rank_quartiles(_hcp(spark, data_dir))


RANK_QUARTILES_SQL = f"""
WITH {_P}, r AS (SELECT hcp_id, power_score, row_number() OVER (ORDER BY power_score, hcp_id) AS position,
                        count(*) OVER () AS n FROM p WHERE power_score IS NOT NULL),
q AS (SELECT hcp_id, power_score, position,
             CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(4.0 * (position - 1) / (n - 1))) END AS INT) AS quartile_no
      FROM r)
SELECT hcp_id, power_score, position, quartile_no, 'Q' || CAST(quartile_no AS VARCHAR) AS quartile FROM q
UNION ALL
SELECT hcp_id, power_score, NULL, NULL, NULL FROM p WHERE power_score IS NULL
"""


def segment_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary, multiclass and regression targets per provider."""
    return provider_stats.segment_targets(_hcp(spark, data_dir))


SEGMENT_TARGET_SQL = f"""
WITH {_P}
SELECT hcp_id, CASE WHEN hcp_segment = 'Writer' THEN 1 ELSE 0 END AS target_binary,
       CASE hcp_segment WHEN 'Potential Writer' THEN 0 WHEN 'Lapsed Writer' THEN 1 WHEN 'Writer' THEN 2 ELSE 0 END
         AS target_multiclass,
       coalesce(power_score, 0) AS target_regression FROM p
"""


def potential_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider potential score and its at-or-above-median label."""
    return provider_stats.potential_target(_hcp(spark, data_dir))


POTENTIAL_TARGET_SQL = f"""
WITH {_P}, m AS (SELECT min(power_score) AS pmin, max(power_score) AS pmax, max(total_calls) AS cmax FROM p),
s AS (SELECT hcp_id, 0.4 * (CASE hcp_segment WHEN 'Writer' THEN 3 WHEN 'Potential Writer' THEN 2
                                            WHEN 'Lapsed Writer' THEN 1 ELSE 0 END)
             + 0.3 * (power_score - pmin) / (pmax - pmin + 0.001) + 0.15 * called_when_suggested_pct / 100
             + 0.15 * total_calls / (cmax + 1) AS potential_score FROM p, m),
md AS (SELECT median(potential_score) AS med FROM s)
SELECT hcp_id, potential_score, CASE WHEN potential_score >= med THEN 1 ELSE 0 END AS target FROM s, md
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights for the writer label."""
    return provider_stats.class_weights(_hcp(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
WITH {_P}, c AS (SELECT CASE WHEN hcp_segment = 'Writer' THEN 1 ELSE 0 END AS label, count(*) AS count FROM p GROUP BY 1)
SELECT label, count, (SELECT sum(count) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * count) AS weight FROM c
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the writer label and the minority class."""
    return provider_stats.class_balance(_hcp(spark, data_dir))


CLASS_BALANCE_SQL = f"""
WITH {_P}, c AS (SELECT CASE WHEN hcp_segment = 'Writer' THEN 1 ELSE 0 END AS label, count(*) AS count FROM p GROUP BY 1),
s AS (SELECT min(count) AS mn, max(count) AS mx, sum(count) AS tot FROM c),
m AS (SELECT min(label) AS ml FROM c, s WHERE count = mn)
SELECT label, count, round_even(count::DOUBLE / tot * 100 * 100, 0) / 100 AS pct, label = ml AS minority,
       mn::DOUBLE / mx < 0.3 AS imbalanced FROM c, s, m
"""


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing provider measures with zero (counts) or the median."""
    return provider_stats.impute_missing(_hcp(spark, data_dir))


def _impute_sql() -> str:
    from writerscope.operators.providers import FLAG_COLUMNS, PROVIDER_MEASURES
    medians = [m for m in PROVIDER_MEASURES if m not in FLAG_COLUMNS]
    med_cols = ", ".join(f"median({m}) AS {m}" for m in medians)
    sel = ", ".join([f"coalesce(CAST(p.{m} AS DOUBLE), md.{m}) AS {m}" for m in medians]
                    + [f"coalesce(p.{f}, 0) AS {f}" for f in FLAG_COLUMNS])
    return f"WITH {_P}, md AS (SELECT {med_cols} FROM p)\nSELECT hcp_id, {sel} FROM p, md"


IMPUTE_MISSING_SQL = _impute_sql()


def normality_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and D'Agostino-Pearson normality test of power scores."""
    return significance.normality_moments(_hcp(spark, data_dir))


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of power score across segments."""
    return significance.kruskal_wallis(_hcp(spark, data_dir))


def chi_square_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square association of segment and region with Cramer's V."""
    return significance.chi_square_association(_hcp(spark, data_dir))


def call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total calls, target coverage and mean calls per provider."""
    return activity.call_volume(read_table(spark, data_dir, "monthly_calls_territory"), _hcp(spark, data_dir))


CALL_VOLUME_SQL = f"""
WITH {_P}, c AS (SELECT CAST(coalesce(sum(calls_to_hcps__c), 0) AS BIGINT) AS calls_to_hcps,
                        CAST(coalesce(sum(calls_to_targets__c), 0) AS BIGINT) AS calls_to_targets
                 FROM monthly_calls_territory)
SELECT calls_to_hcps, calls_to_targets,
       CASE WHEN calls_to_hcps = 0 THEN 0.0
            ELSE round_even(calls_to_targets::DOUBLE / calls_to_hcps * 100 * 100, 0) / 100 END AS coverage_pct,
       (SELECT round_even(avg(total_calls) * 100, 0) / 100 FROM p) AS mean_provider_calls FROM c
"""


def call_type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per call type with writer and prescriber totals."""
    return activity.call_type_engagement(read_table(spark, data_dir, "monthly_calls_tgt_wrtr"))


CALL_TYPE_ENGAGEMENT_SQL = """
WITH t AS (SELECT call_type__c AS call_type, CAST(coalesce(sum(num_of_calls__c), 0) AS BIGINT) AS calls,
                  CAST(coalesce(sum(calls_to_writers__c), 0) AS BIGINT) AS to_writers,
                  CAST(coalesce(sum(calls_to_prescribers__c), 0) AS BIGINT) AS to_prescribers
           FROM monthly_calls_tgt_wrtr WHERE call_type__c IS NOT NULL GROUP BY 1
           UNION ALL
           SELECT NULL, CAST(coalesce(sum(num_of_calls__c), 0) AS BIGINT), CAST(coalesce(sum(calls_to_writers__c), 0) AS BIGINT),
                  CAST(coalesce(sum(calls_to_prescribers__c), 0) AS BIGINT) FROM monthly_calls_tgt_wrtr)
SELECT call_type, calls, to_writers, to_prescribers,
       CASE WHEN calls = 0 THEN 0.0 ELSE round_even(to_writers::DOUBLE / calls * 100 * 100, 0) / 100 END AS writer_share_pct
FROM t
"""


def writer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and repeat writer and prescriber totals with retention %."""
    return activity.writer_retention(read_table(spark, data_dir, "writers_prescribers"))


WRITER_RETENTION_SQL = """
WITH t AS (SELECT CAST(coalesce(sum(number_of_new_writers__c), 0) AS BIGINT) AS new_writers,
                  CAST(coalesce(sum(number_of_repeat_writers__c), 0) AS BIGINT) AS repeat_writers,
                  CAST(coalesce(sum(number_of_new_prescribers__c), 0) AS BIGINT) AS new_prescribers,
                  CAST(coalesce(sum(number_of_repeat_prescribers__c), 0) AS BIGINT) AS repeat_prescribers
           FROM writers_prescribers)
SELECT *, CASE WHEN new_writers + repeat_writers = 0 THEN 0.0
               ELSE round_even(repeat_writers::DOUBLE / (new_writers + repeat_writers) * 100 * 100, 0) / 100 END
            AS writer_retention_pct,
          CASE WHEN new_prescribers + repeat_prescribers = 0 THEN 0.0
               ELSE round_even(repeat_prescribers::DOUBLE / (new_prescribers + repeat_prescribers) * 100 * 100, 0) / 100 END
            AS prescriber_retention_pct
FROM t
"""


def top_writer_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten territories by new writers and by writer retention."""
    return activity.top_writer_territories(read_table(spark, data_dir, "writers_prescribers"))


TOP_WRITER_TERRITORIES_SQL = """
WITH t AS (SELECT territory_name__c AS territory_name, CAST(coalesce(sum(number_of_new_writers__c), 0) AS BIGINT) AS new_writers,
                  CAST(coalesce(sum(number_of_repeat_writers__c), 0) AS BIGINT) AS repeat_writers
           FROM writers_prescribers WHERE territory_name__c IS NOT NULL GROUP BY 1),
r AS (SELECT *, repeat_writers / (new_writers + repeat_writers + 0.1) AS ret FROM t)
SELECT * FROM (
  SELECT 'new_writers' AS list, CAST(row_number() OVER (ORDER BY new_writers DESC, territory_name) AS INT) AS rank,
         territory_name, new_writers, repeat_writers, round_even(ret * 10000, 0) / 10000 AS retention FROM r
  UNION ALL
  SELECT 'retention', CAST(row_number() OVER (ORDER BY ret DESC, territory_name) AS INT), territory_name, new_writers,
         repeat_writers, round_even(ret * 10000, 0) / 10000 FROM r) WHERE rank <= 10
"""


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline findings across enrollments and providers."""
    from writerscope.operators.enrollments import channel_totals
    kpis = read_table(spark, data_dir, "monthly_kpis")
    providers = provider_stats.distinct_providers(_hcp(spark, data_dir))
    e = kpi_rows(kpis)
    channels = channel_totals(kpis)
    top = channels.orderBy(F.col("total").desc(), F.col("channel").asc()).limit(1)
    channel_sum = channels.select(F.sum("total")).scalar()
    prov = providers.agg(
        F.count(F.lit(1)).alias("providers"),
        r2(F.avg("refill_flag") * 100).alias("refill_pct"),
        r2(F.count_if(F.col("power_score") > 0.5) / F.count(F.lit(1)) * 100).alias("high_power_pct"))
    enr = e.agg(F.sum("kpi_value__c").alias("total_enrollments"),
                (F.try_divide(F.count_if(F.col("kpi_value__c") == 0), F.count(F.lit(1))) > 0.3).alias("zero_inflated"))
    # Each one-row statistic is evaluated once and read field by field.
    one = enr.withColumns({"_p": prov.select(F.struct("*")).scalar(),
                           "_t": top.select(F.struct("channel", "total")).scalar(), "_cs": channel_sum})
    return one.select(
        "total_enrollments", F.coalesce("zero_inflated", F.lit(False)).alias("zero_inflated"),
        F.col("_p.providers").alias("providers"), F.col("_p.refill_pct").alias("refill_pct"),
        F.col("_p.high_power_pct").alias("high_power_pct"), F.col("_t.channel").alias("top_channel"),
        r2(F.try_divide(F.col("_t.total"), F.col("_cs")) * 100).alias("top_channel_pct"))


KEY_FINDINGS_SQL = f"""
WITH {_P}, e AS (SELECT * FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
ch AS (SELECT kpi_value_for__c AS channel, sum(kpi_value__c) AS total FROM e WHERE kpi_value_for__c IS NOT NULL GROUP BY 1),
top AS (SELECT channel, total FROM ch ORDER BY total DESC, channel LIMIT 1)
SELECT (SELECT sum(kpi_value__c) FROM e) AS total_enrollments,
       coalesce((SELECT count(*) FILTER (WHERE kpi_value__c = 0)::DOUBLE / count(*) > 0.3 FROM e), false) AS zero_inflated,
       (SELECT count(*) FROM p) AS providers,
       (SELECT round_even(avg(refill_flag) * 100 * 100, 0) / 100 FROM p) AS refill_pct,
       (SELECT round_even(count(*) FILTER (WHERE power_score > 0.5)::DOUBLE / count(*) * 100 * 100, 0) / 100 FROM p)
         AS high_power_pct,
       (SELECT channel FROM top) AS top_channel,
       round_even((SELECT total FROM top) / (SELECT sum(total) FROM ch) * 100 * 100, 0) / 100 AS top_channel_pct
"""


def domain_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts for providers, enrollments and the hierarchy."""
    hierarchy = read_table(spark, data_dir, "territory_hierarchy")
    e = kpi_rows(read_table(spark, data_dir, "monthly_kpis"))
    prov = provider_stats.provider_summary(_hcp(spark, data_dir))
    enr = e.agg(F.count(F.lit(1)).alias("enrollment_rows"),
                F.count_distinct("territory_name__c").alias("enrollment_territories"),
                F.count_distinct("kpi_value_for__c").alias("enrollment_channels"),
                F.sum("kpi_value__c").alias("enrollment_total"))
    hier = hierarchy.agg(F.count(F.lit(1)).alias("hierarchy_rows"),
                         F.count_distinct("parent_territory_name__v").alias("parents"),
                         F.count_distinct("territory_field_force__c").alias("field_forces"))
    cols = ["enrollment_rows", "enrollment_territories", "enrollment_channels", "enrollment_total"]
    one = prov.withColumns({"_e": enr.select(F.struct("*")).scalar(), "_h": hier.select(F.struct("*")).scalar()})
    return one.select(*prov.columns, *[F.col(f"_e.{c}").alias(c) for c in cols],
                      *[F.col(f"_h.{c}").alias(c) for c in ("hierarchy_rows", "parents", "field_forces")])


DOMAIN_INSIGHTS_SQL = f"""
WITH {_P}, e AS (SELECT * FROM monthly_kpis WHERE kpi_name__c = 'Enrollments')
SELECT count(*) AS providers, count(*) FILTER (WHERE hcp_segment = 'Writer') AS writers,
       count(*) FILTER (WHERE hcp_segment = 'Potential Writer') AS potential_writers,
       count(*) FILTER (WHERE hcp_segment = 'Lapsed Writer') AS lapsed_writers,
       count(DISTINCT region_name) AS regions, count(DISTINCT territory_name) AS territories,
       round_even(avg(power_score) * 100, 0) / 100 AS mean_power_score,
       round_even(avg(total_calls) * 100, 0) / 100 AS mean_total_calls,
       (SELECT count(*) FROM e) AS enrollment_rows, (SELECT count(DISTINCT territory_name__c) FROM e) AS enrollment_territories,
       (SELECT count(DISTINCT kpi_value_for__c) FROM e) AS enrollment_channels,
       (SELECT sum(kpi_value__c) FROM e) AS enrollment_total,
       (SELECT count(*) FROM territory_hierarchy) AS hierarchy_rows,
       (SELECT count(DISTINCT parent_territory_name__v) FROM territory_hierarchy) AS parents,
       (SELECT count(DISTINCT territory_field_force__c) FROM territory_hierarchy) AS field_forces
FROM p
"""


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality of each provider measure, overall and per
    segment, each on at most 5,000 values."""
    from writerscope.operators.providers import PROVIDER_MEASURES
    return significance.shapiro_wilk(_hcp(spark, data_dir), PROVIDER_MEASURES)


def next_period_target(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Label providers whose territory's enrollments over the last
    ``horizon`` months reach the median across providers."""
    from writerscope.operators.labels import next_period_target as build
    return build(_hcp(spark, data_dir), read_table(spark, data_dir, "monthly_kpis"), horizon)


NEXT_PERIOD_TARGET_SQL = f"""
WITH {_P}, e AS (SELECT * FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
m AS (SELECT max(month_begin_date__c) AS mx FROM e),
t AS (SELECT territory_name__c AS t, coalesce(sum(kpi_value__c), 0) AS recent FROM e, m
      WHERE territory_name__c IS NOT NULL AND month_begin_date__c >= mx - INTERVAL 3 MONTH GROUP BY 1),
r AS (SELECT hcp_id, coalesce(t.recent, 0) AS recent_enrollments FROM p LEFT JOIN t ON p.territory_name = t.t),
md AS (SELECT median(recent_enrollments) AS med FROM r)
SELECT hcp_id, recent_enrollments, CASE WHEN recent_enrollments >= med THEN 1 ELSE 0 END AS target FROM r, md
"""
