"""Enrollment analytics jobs over ``monthly_kpis``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from writerscope.operators import enrollments as ops
from writerscope.sources.catalog import read_table


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_kpis")


def kpi_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows with calendar parts of their month."""
    return ops.kpi_slice(_kpis(spark, data_dir))


KPI_SLICE_SQL = """
SELECT territory_name__c AS territory_name, kpi_value_for__c AS channel, month_begin_date__c AS month,
       CAST(year(month_begin_date__c) AS INT) AS year, CAST(month(month_begin_date__c) AS INT) AS month_of_year,
       CAST(quarter(month_begin_date__c) AS INT) AS quarter, CAST(isodow(month_begin_date__c) - 1 AS INT) AS weekday,
       kpi_value__c AS value
FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'
"""


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory enrollment sums over the trailing 6 and 12 months."""
    return ops.trailing_months(_kpis(spark, data_dir))


TRAILING_MONTHS_SQL = """
WITH e AS (SELECT * FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
m AS (SELECT max(month_begin_date__c) AS mx FROM e)
SELECT territory_name__c AS territory_name,
  coalesce(sum(CASE WHEN month_begin_date__c >= mx - INTERVAL 6 MONTH THEN kpi_value__c END), 0) AS sum_6m,
  coalesce(sum(CASE WHEN month_begin_date__c >= mx - INTERVAL 12 MONTH THEN kpi_value__c END), 0) AS sum_12m,
  count(CASE WHEN month_begin_date__c >= mx - INTERVAL 6 MONTH THEN kpi_value__c END) AS rows_6m,
  count(CASE WHEN month_begin_date__c >= mx - INTERVAL 12 MONTH THEN kpi_value__c END) AS rows_12m
FROM e, m WHERE territory_name__c IS NOT NULL GROUP BY territory_name__c
"""


def enrollment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline statistics of monthly enrollment values."""
    return ops.enrollment_stats(_kpis(spark, data_dir))


ENROLLMENT_STATS_SQL = """
SELECT count(*) AS rows, sum(kpi_value__c) AS total,
  round_even(avg(kpi_value__c) * 100, 0) / 100 AS mean,
  round_even(median(kpi_value__c) * 100, 0) / 100 AS median,
  round_even(stddev_samp(kpi_value__c) * 100, 0) / 100 AS std,
  max(kpi_value__c) AS max, min(month_begin_date__c) AS first_month, max(month_begin_date__c) AS last_month,
  count(DISTINCT territory_name__c) AS territories
FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'
"""


def zero_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many enrollment values are zero, and whether that exceeds 30%."""
    return ops.zero_inflation(_kpis(spark, data_dir))


ZERO_INFLATION_SQL = """
WITH c AS (SELECT count(*) AS rows, count(*) FILTER (WHERE kpi_value__c = 0) AS zero_rows
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments')
SELECT rows, zero_rows, round_even(zero_rows::DOUBLE / rows * 100 * 100, 0) / 100 AS zero_pct,
       coalesce(zero_rows::DOUBLE / nullif(rows, 0) > 0.3, false) AS inflated FROM c
"""


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel enrollment statistics and share of all enrollments."""
    return ops.channel_summary(_kpis(spark, data_dir)).drop("_raw_total")


CHANNEL_SUMMARY_SQL = """
WITH t AS (SELECT kpi_value_for__c AS channel, sum(kpi_value__c) AS total, avg(kpi_value__c) AS mean,
                  stddev_samp(kpi_value__c) AS std, count(kpi_value__c) AS rows, max(kpi_value__c) AS max
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND kpi_value_for__c IS NOT NULL GROUP BY 1),
g AS (SELECT sum(total) AS grand FROM t)
SELECT channel, round_even(total * 100, 0) / 100 AS total, round_even(mean * 100, 0) / 100 AS mean,
       round_even(std * 100, 0) / 100 AS std, rows, round_even(max * 100, 0) / 100 AS max,
       CASE WHEN grand <> 0 THEN round_even(total / grand * 100 * 100, 0) / 100 END AS pct_of_total
FROM t, g
"""


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl concentration of enrollments across channels."""
    return ops.channel_concentration(_kpis(spark, data_dir))


CHANNEL_CONCENTRATION_SQL = """
WITH t AS (SELECT kpi_value_for__c AS channel, sum(kpi_value__c) AS total
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND kpi_value_for__c IS NOT NULL GROUP BY 1),
g AS (SELECT sum(total) AS grand FROM t),
s AS (SELECT channel, total, CASE WHEN grand <> 0 THEN round_even(total / grand * 100 * 100, 0) / 100 END AS pct
      FROM t, g),
h AS (SELECT round_even(sum(pow(pct / 100, 2)) * 10000, 0) / 10000 AS hhi FROM s),
top AS (SELECT channel, pct FROM s ORDER BY total DESC, channel ASC LIMIT 1)
SELECT hhi, CASE WHEN hhi > 0.25 THEN 'Highly Concentrated' WHEN hhi > 0.15 THEN 'Moderate'
                 ELSE 'Diversified' END AS concentration,
       top.channel AS top_channel, top.pct AS top_share, top.pct > 50 AS dominant
FROM h, top
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total enrollments per calendar month."""
    return ops.monthly_trend(_kpis(spark, data_dir))


MONTHLY_TREND_SQL = """
SELECT month_begin_date__c AS month, coalesce(sum(kpi_value__c), 0) AS total, count(*) AS rows
FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' GROUP BY 1
"""


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean enrollment value per month of year."""
    return ops.seasonality(_kpis(spark, data_dir))


SEASONALITY_SQL = """
SELECT CAST(month(month_begin_date__c) AS INT) AS month_of_year, avg(kpi_value__c) AS mean_value,
       count(kpi_value__c) AS rows
FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' GROUP BY 1
"""


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the sixteen latest quarters."""
    return ops.quarterly_trend(_kpis(spark, data_dir))


QUARTERLY_TREND_SQL = """
WITH q AS (SELECT CAST(date_trunc('quarter', month_begin_date__c) AS DATE) AS quarter_start,
                  coalesce(sum(kpi_value__c), 0) AS total
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' GROUP BY 1 ORDER BY 1 DESC LIMIT 16)
SELECT CAST(year(quarter_start) AS VARCHAR) || '-Q' || CAST(quarter(quarter_start) AS VARCHAR) AS quarter_label,
       quarter_start, total FROM q
"""


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by month-of-year grid of enrollment totals."""
    return ops.year_month_matrix(_kpis(spark, data_dir))


YEAR_MONTH_MATRIX_SQL = """
WITH e AS (SELECT CAST(year(month_begin_date__c) AS INT) AS year, CAST(month(month_begin_date__c) AS INT) AS m,
                  kpi_value__c FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
c AS (SELECT year, m, coalesce(sum(kpi_value__c), 0) AS total FROM e GROUP BY 1, 2),
g AS (SELECT y.year, CAST(r.range AS INT) AS month_of_year FROM (SELECT DISTINCT year FROM e) y, range(1, 13) r)
SELECT g.year, g.month_of_year, c.total FROM g LEFT JOIN c ON g.year = c.year AND g.month_of_year = c.m
"""


def channel_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment totals per year and channel, zero-filled."""
    return ops.channel_mix_by_year(_kpis(spark, data_dir))


CHANNEL_MIX_BY_YEAR_SQL = """
WITH e AS (SELECT CAST(year(month_begin_date__c) AS INT) AS year, kpi_value_for__c AS channel, kpi_value__c
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND kpi_value_for__c IS NOT NULL),
c AS (SELECT year, channel, sum(kpi_value__c) AS total FROM e GROUP BY 1, 2)
SELECT y.year, ch.channel, coalesce(c.total, 0) AS total
FROM (SELECT DISTINCT year FROM e) y CROSS JOIN (SELECT DISTINCT channel FROM e) ch
LEFT JOIN c ON c.year = y.year AND c.channel = ch.channel
"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of enrollment values."""
    return ops.enrollment_histogram(_kpis(spark, data_dir), 30)


VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT kpi_value__c AS x FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND kpi_value__c IS NOT NULL),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 30 AS w FROM r),
p AS (SELECT x, lo, w, least(greatest(CAST(floor((x - lo) / w) AS INT) + 1, 1), 30) AS b0 FROM v, w),
b AS (SELECT CASE WHEN x < lo + (b0 - 1) * w AND b0 > 1 THEN b0 - 1
                  WHEN x >= lo + b0 * w AND b0 < 30 THEN b0 + 1 ELSE b0 END AS bin FROM p),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY 1)
SELECT CAST(g.range AS INT) AS bin, lo + (g.range - 1) * w AS bin_start, lo + g.range * w AS bin_end,
       coalesce(c.rows, 0) AS rows
FROM w, range(1, 31) g LEFT JOIN c ON c.bin = g.range
"""


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals with change from the previous year."""
    return ops.yoy_growth(_kpis(spark, data_dir))


YOY_GROWTH_SQL = """
WITH y AS (SELECT CAST(year(month_begin_date__c) AS INT) AS year, coalesce(sum(kpi_value__c), 0) AS total
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' GROUP BY 1)
SELECT year, total, (total - lag(total) OVER (ORDER BY year)) / nullif(lag(total) OVER (ORDER BY year), 0) AS growth
FROM y
"""


def territory_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories by total enrollments with cumulative share."""
    return ops.territory_pareto(_kpis(spark, data_dir))


TERRITORY_PARETO_SQL = """
WITH t AS (SELECT territory_name__c AS territory_name, coalesce(sum(kpi_value__c), 0) AS total
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL GROUP BY 1),
r AS (SELECT territory_name, total,
             CAST(row_number() OVER (ORDER BY total DESC, territory_name ASC) AS INT) AS rank,
             sum(total) OVER (ORDER BY total DESC, territory_name ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(total) OVER () AS grand FROM t)
SELECT territory_name, total, rank, CASE WHEN grand <> 0 THEN running / grand * 100 END AS cum_pct,
       (running - total) < grand * 0.8 AS in_first_80 FROM r
"""


def top_bottom_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five territories with the most and five with the fewest enrollments."""
    return ops.top_bottom_territories(_kpis(spark, data_dir), 5)


TOP_BOTTOM_TERRITORIES_SQL = """
WITH t AS (SELECT territory_name__c AS territory_name, coalesce(sum(kpi_value__c), 0) AS total
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY total DESC, territory_name) AS INT) AS rank, territory_name, total FROM t
  UNION ALL
  SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY total ASC, territory_name) AS INT) AS rank, territory_name, total FROM t
) WHERE rank <= 5
"""


def territory_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly enrollment series of every territory with lagged, rolling and cumulative totals."""
    return ops.territory_series(_kpis(spark, data_dir))


TERRITORY_TEMPORAL_FEATURES_SQL = """
WITH e AS (SELECT territory_name__c AS t, CAST(date_trunc('month', month_begin_date__c) AS DATE) AS m, kpi_value__c AS v
           FROM monthly_kpis WHERE kpi_name__c = 'Enrollments'),
g AS (SELECT t, unnest(generate_series(min(m), (SELECT max(m) FROM e), INTERVAL 1 MONTH)) AS m
      FROM e WHERE t IS NOT NULL GROUP BY t),
s AS (SELECT g.t AS territory_name, CAST(g.m AS DATE) AS month, coalesce(sum(v), 0) AS total
      FROM g LEFT JOIN e ON e.t = g.t AND e.m = g.m GROUP BY 1, 2)
SELECT *, lag(total, 1) OVER w AS lag_1, lag(total, 2) OVER w AS lag_2, lag(total, 3) OVER w AS lag_3, lag(total, 6) OVER w AS lag_6,
       CASE WHEN row_number() OVER w >= 3 THEN avg(total) OVER (w ROWS 2 PRECEDING) END AS mean_3m,
       CASE WHEN row_number() OVER w >= 6 THEN avg(total) OVER (w ROWS 5 PRECEDING) END AS mean_6m,
       CASE WHEN row_number() OVER w >= 12 THEN avg(total) OVER (w ROWS 11 PRECEDING) END AS mean_12m,
       sum(total) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative
FROM s WINDOW w AS (PARTITION BY territory_name ORDER BY month)
"""


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How enrollments spread over territories and calls over providers."""
    return ops.activity_histograms(_kpis(spark, data_dir), read_table(spark, data_dir, "hcp_universe"))


ACTIVITY_HISTOGRAMS_SQL = """
WITH v AS (SELECT 'territory_enrollments' AS measure, 30 AS n, coalesce(sum(kpi_value__c), 0) AS value FROM monthly_kpis
           WHERE kpi_name__c = 'Enrollments' AND territory_name__c IS NOT NULL GROUP BY territory_name__c
           UNION ALL SELECT 'total_calls', 50, total_calls FROM (SELECT DISTINCT hcp_id, total_calls FROM hcp_universe)
           WHERE total_calls IS NOT NULL),
r AS (SELECT measure, n, min(value) AS a, max(value) AS b, avg(value) AS mean, median(value) AS median FROM v GROUP BY 1, 2),
s AS (SELECT measure, n, mean, median, CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi
      FROM r),
c AS (SELECT measure, least(floor(s.n * (value - lo) / (hi - lo)) + 1, s.n) AS bin, count(*) AS k
      FROM v JOIN s USING (measure) GROUP BY 1, 2),
g AS (SELECT *, unnest(range(1, n + 1)) AS bin FROM s)
SELECT g.measure, CAST(g.bin AS INT) AS bin, lo + (g.bin - 1) * (hi - lo) / n AS bin_start, lo + g.bin * (hi - lo) / n AS bin_end,
       coalesce(k, 0) AS count, mean, median
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
"""
