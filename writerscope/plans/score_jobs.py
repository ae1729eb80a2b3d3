"""Jobs over the score history: latest snapshot views and evaluation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.operators import evaluation, snapshots
from writerscope.session import output_root
from writerscope.sources.catalog import read_table

_S = ("s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hcp_id ORDER BY scored_at) AS rn "
      "FROM score_history WHERE run_id = (SELECT max(run_id) FROM score_history)) WHERE rn = 1)")
_P = "p AS (SELECT DISTINCT * FROM hcp_universe)"
_TIER = ("CASE WHEN probability > 0.7 THEN 'Very High' WHEN probability > 0.5 THEN 'High' "
         "WHEN probability > 0.3 THEN 'Medium' ELSE 'Low' END")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(read_table(spark, data_dir, "score_history"))


def _hcp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hcp_universe")


def score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class, label, tier and confidence for the latest snapshot."""
    return snapshots.score_tiers(_snapshot(spark, data_dir))


SCORE_TIERS_SQL = f"""
WITH {_S}
SELECT hcp_id, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction,
       CASE WHEN probability > 0.5 THEN 'High Enrollment Potential' ELSE 'Low Enrollment Potential' END AS prediction_label,
       {_TIER} AS risk_tier, round_even(200 * abs(probability - 0.5) * 10, 0) / 10 AS confidence,
       CASE WHEN abs(probability - 0.5) > 0.3 THEN 'High' WHEN abs(probability - 0.5) > 0.15 THEN 'Medium' ELSE 'Low' END
         AS confidence_band
FROM s
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per predicted class and tier with probability statistics."""
    return snapshots.score_summary(_snapshot(spark, data_dir))


SCORE_SUMMARY_SQL = f"""
WITH {_S}, l AS (SELECT CASE WHEN probability > 0.5 THEN '1' ELSE '0' END AS pred, {_TIER} AS tier FROM s),
g(dimension, value) AS (VALUES ('prediction', '0'), ('prediction', '1'), ('risk_tier', 'Very High'),
                               ('risk_tier', 'High'), ('risk_tier', 'Medium'), ('risk_tier', 'Low')),
c AS (SELECT 'prediction' AS dimension, pred AS value, count(*) AS n FROM l GROUP BY 2
      UNION ALL SELECT 'risk_tier', tier, count(*) FROM l GROUP BY 2),
st AS (SELECT count(*) AS total, round_even(sum(round(probability * 10000))::DOUBLE / count(probability), 0) / 10000 AS mean_p,
              round_even(median(probability) * 10000, 0) / 10000 AS median_p,
              round_even(stddev_samp(probability) * 10000, 0) / 10000 AS std_p,
              round_even(min(probability) * 10000, 0) / 10000 AS min_p,
              round_even(max(probability) * 10000, 0) / 10000 AS max_p FROM s)
SELECT g.dimension, g.value, coalesce(c.n, 0) AS providers,
       round_even(coalesce(c.n, 0)::DOUBLE / total * 100 * 100, 0) / 100 AS pct, total, mean_p, median_p, std_p, min_p, max_p
FROM g LEFT JOIN c ON c.dimension = g.dimension AND c.value = g.value, st
"""


def potential_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers in high, medium and low potential bands."""
    return snapshots.potential_bands(_snapshot(spark, data_dir))


POTENTIAL_BANDS_SQL = f"""
WITH {_S}
SELECT count(*) FILTER (WHERE probability >= 0.7) AS high,
       count(*) FILTER (WHERE probability >= 0.4 AND probability < 0.7) AS medium,
       count(*) FILTER (WHERE probability < 0.4) AS low FROM s
"""


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct segments, regions and tiers of the latest snapshot."""
    return snapshots.facet_values(_snapshot(spark, data_dir), _hcp(spark, data_dir))


FACET_VALUES_SQL = f"""
WITH {_S}, {_P}, j AS (SELECT s.probability, p.hcp_segment, p.region_name FROM s LEFT JOIN p ON s.hcp_id = p.hcp_id)
SELECT DISTINCT * FROM (SELECT 'segment' AS facet, hcp_segment AS value FROM j
  UNION ALL SELECT 'region', region_name FROM j UNION ALL SELECT 'risk_tier', {_TIER} FROM j) WHERE value IS NOT NULL
"""


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty providers with the highest probability, with details."""
    return snapshots.top_providers(_snapshot(spark, data_dir), _hcp(spark, data_dir), 20)


TOP_PROVIDERS_SQL = f"""
WITH {_S}, {_P}, t AS (SELECT hcp_id, probability FROM s ORDER BY probability DESC, hcp_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.probability DESC, t.hcp_id) AS INT) AS rank, t.hcp_id, t.probability,
       p.hcp_segment, p.territory_name, p.region_name, p.power_score
FROM t LEFT JOIN p ON t.hcp_id = p.hcp_id
"""


def top_scored_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten territories with the highest mean probability."""
    return snapshots.top_scored_territories(_snapshot(spark, data_dir), _hcp(spark, data_dir), 10)


TOP_SCORED_TERRITORIES_SQL = f"""
WITH {_S}, {_P}, t AS (SELECT p.territory_name, count(*) AS providers, avg(s.probability) AS m,
                            round_even(sum(round(s.probability * 10000))::DOUBLE / count(s.probability), 0) / 10000 AS mp
                     FROM s JOIN p ON s.hcp_id = p.hcp_id WHERE p.territory_name IS NOT NULL GROUP BY 1
                     ORDER BY m DESC, territory_name LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY m DESC, territory_name) AS INT) AS rank, territory_name, providers,
       mp AS mean_probability FROM t
"""


def search_scores(spark: SparkSession, data_dir: str, text: str = "ridge") -> DataFrame:
    """Snapshot providers whose id, territory or region contains ``text``."""
    return snapshots.search_scores(_snapshot(spark, data_dir), _hcp(spark, data_dir), text)


SEARCH_SCORES_SQL = f"""
WITH {_S}, {_P}
SELECT s.hcp_id, s.probability, p.territory_name, p.region_name FROM s LEFT JOIN p ON s.hcp_id = p.hcp_id
WHERE contains(lower(s.hcp_id), 'ridge') OR coalesce(contains(lower(p.territory_name), 'ridge'), false)
   OR coalesce(contains(lower(p.region_name), 'ridge'), false)
"""


def browse_scores(spark: SparkSession, data_dir: str, segment: str | None = "writer", region: str | None = None,
                  tier: str | None = None, min_probability: float | None = 0.3, sort_by: str = "probability",
                  descending: bool = True, page: int = 2, per_page: int = 50) -> DataFrame:
    """One filtered, sorted page of the latest snapshot with details."""
    return snapshots.browse_scores(_snapshot(spark, data_dir), _hcp(spark, data_dir), segment, region, tier,
                                   min_probability, sort_by, descending, page, per_page)


BROWSE_SCORES_SQL = f"""
WITH {_S}, {_P}, j AS (SELECT s.hcp_id, s.probability, {_TIER} AS risk_tier, p.hcp_segment, p.territory_name,
                            p.region_name, p.power_score FROM s LEFT JOIN p ON s.hcp_id = p.hcp_id),
f AS (SELECT * FROM j WHERE coalesce(contains(lower(hcp_segment), 'writer'), false) AND probability >= 0.3)
SELECT *, (SELECT count(*) FROM f) AS total_rows FROM f
ORDER BY probability DESC NULLS LAST, hcp_id LIMIT 50 OFFSET 50
"""


def export_scores(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Export the latest snapshot as a headed CSV download table.

    Writes to ``destination`` (default: a new folder under the output root)
    and returns the exported rows.
    """
    table = snapshots.export_table(_snapshot(spark, data_dir), _hcp(spark, data_dir))
    if destination is None:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
        destination = f"{output_root(spark)}/exports/scores_{stamp}"
    table.write.mode("errorifexists").option("header", True).csv(destination)
    return table


EXPORT_SCORES_SQL = f"""
WITH {_S}, {_P}
SELECT s.hcp_id, p.hcp_segment, p.territory_name,
       CASE WHEN probability > 0.5 THEN 'Enroll' ELSE 'No Enroll' END AS predicted,
       printf('%.2f%%', greatest(probability, 1 - probability) * 100) AS confidence_pct,
       printf('%.2f%%', probability * 100) AS enroll_pct, printf('%.2f%%', (1 - probability) * 100) AS no_enroll_pct
FROM s LEFT JOIN p ON s.hcp_id = p.hcp_id
"""


def lookup_provider(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Resolve the ids scored in a run (default: the earliest run) against
    the provider table and the latest snapshot."""
    history = read_table(spark, data_dir, "score_history")
    if run_id is None:
        run = history.select(F.min("run_id")).scalar()
        requested = history.where(F.col("run_id") == run)
    else:
        requested = history.where(F.col("run_id") == F.lit(run_id))
    requested = requested.select(F.col("hcp_id").cast("string").alias("requested_id")).distinct()
    return snapshots.lookup_provider(requested, _hcp(spark, data_dir), snapshots.latest_snapshot(history))


LOOKUP_PROVIDER_SQL = f"""
WITH {_S}, {_P}, r AS (SELECT DISTINCT hcp_id AS requested_id FROM score_history WHERE run_id = '20250103_020000'),
m AS (SELECT r.requested_id, coalesce((SELECT min(hcp_id) FROM p WHERE p.professional_id__c = r.requested_id),
                                      (SELECT min(hcp_id) FROM p WHERE p.hcp_id = r.requested_id)) AS hcp_id FROM r)
SELECT m.requested_id, m.hcp_id IS NOT NULL AS found, m.hcp_id, s.probability,
       CASE WHEN s.probability >= 0.7 THEN 'High' WHEN s.probability >= 0.4 THEN 'Medium' ELSE 'Low' END AS tier
FROM m LEFT JOIN s ON s.hcp_id = m.hcp_id
"""

_L = (f"l AS (SELECT s.hcp_id, CASE WHEN p.hcp_segment = 'Writer' THEN 1 ELSE 0 END AS label, s.probability, "
      "CASE WHEN s.probability > 0.5 THEN 1 ELSE 0 END AS prediction FROM s JOIN p ON s.hcp_id = p.hcp_id)")
_C = ("c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, "
      "count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
      "count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM l)")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.labelled_scores(_snapshot(spark, data_dir), _hcp(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the latest snapshot against writers."""
    return evaluation.classification_metrics(_labelled(spark, data_dir))


CLASSIFICATION_METRICS_SQL = f"""
WITH {_S}, {_P}, {_L}, {_C},
m AS (SELECT *, coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS pr, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS rc FROM c)
SELECT tn, fp, fn, tp, round_even(coalesce((tp + tn)::DOUBLE / nullif(tn + fp + fn + tp, 0), 0) * 10000, 0) / 10000 AS accuracy,
       round_even(pr * 10000, 0) / 10000 AS precision, round_even(rc * 10000, 0) / 10000 AS recall,
       round_even(coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) * 10000, 0) / 10000 AS f1 FROM m
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return evaluation.classification_report(_labelled(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_S}, {_P}, {_L}, {_C},
k AS (SELECT coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS hp, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS hr,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS lp, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS lr,
             tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, coalesce(2 * hp * hr / nullif(hp + hr, 0), 0) AS hf, coalesce(2 * lp * lr / nullif(lp + lr, 0), 0) AS lf FROM k)
SELECT 'Low' AS class, lp AS precision, lr AS recall, lf AS f1, s0 AS support FROM f
UNION ALL SELECT 'High', hp, hr, hf, s1 FROM f
UNION ALL SELECT 'macro avg', (lp + hp) / 2, (lr + hr) / 2, (lf + hf) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (lp * s0 + hp * s1) / (s0 + s1), (lr * s0 + hr * s1) / (s0 + s1),
                 (lf * s0 + hf * s1) / (s0 + s1), s0 + s1 FROM f
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the latest snapshot at every distinct threshold."""
    return evaluation.roc_curve(_labelled(spark, data_dir))


ROC_CURVE_SQL = f"""
WITH {_S}, {_P}, {_L},
t AS (SELECT probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM l GROUP BY 1),
r AS (SELECT threshold, sum(neg) OVER (ORDER BY threshold DESC) AS fp, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM t)
SELECT NULL::DOUBLE AS threshold, 0::BIGINT AS fp, 0::BIGINT AS tp, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT threshold, CAST(fp AS BIGINT), CAST(tp AS BIGINT), fp / nullif(N, 0), tp / nullif(P, 0) FROM r
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and average precision of the latest snapshot."""
    return evaluation.ranking_metrics(_labelled(spark, data_dir))


RANKING_METRICS_SQL = f"""
WITH {_S}, {_P}, {_L},
t AS (SELECT probability AS th, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM l GROUP BY 1),
r AS (SELECT *, sum(pos) OVER (ORDER BY th DESC) AS tp, sum(neg) OVER (ORDER BY th DESC) AS fp,
             sum(neg) OVER (ORDER BY th ASC) - neg AS neg_below, sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM t)
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc,
       CASE WHEN max(P) > 0 THEN sum(pos * tp::DOUBLE / (tp + fp)) / max(P) END AS pr_auc FROM r
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score run: providers, mean probability, share predicted to
    enroll and change from the previous run."""
    return snapshots.run_summary(read_table(spark, data_dir, "score_history"))


RUN_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, hcp_id) run_id, hcp_id, probability FROM score_history),
r AS (SELECT run_id, count(*) AS providers, avg(probability) AS m,
             round_even(sum(round(probability * 10000))::DOUBLE / count(probability), 0) / 10000 AS mp,
             avg(CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END) AS s FROM d GROUP BY 1)
SELECT run_id, providers, mp AS mean_probability,
       round_even(s * 10000, 0) / 10000 AS share_enroll,
       round_even((m - lag(m) OVER (ORDER BY run_id)) * 10000, 0) / 10000 AS mean_change FROM r
"""


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-tier transitions from the previous score run to the latest."""
    return snapshots.tier_migration(read_table(spark, data_dir, "score_history"))


TIER_MIGRATION_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM score_history),
l AS (SELECT max(run_id) AS r FROM runs), pr AS (SELECT max(run_id) AS r FROM runs WHERE run_id < (SELECT r FROM l)),
o AS (SELECT DISTINCT ON (hcp_id) hcp_id, {_TIER} AS t FROM score_history WHERE run_id = (SELECT r FROM pr)),
n AS (SELECT DISTINCT ON (hcp_id) hcp_id, {_TIER} AS t FROM score_history WHERE run_id = (SELECT r FROM l))
SELECT coalesce(o.t, 'absent') AS from_tier, coalesce(n.t, 'absent') AS to_tier, count(*) AS providers
FROM o FULL OUTER JOIN n ON o.hcp_id = n.hcp_id GROUP BY 1, 2
"""


def territory_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability per territory in every score run, with the change
    from the previous run."""
    return snapshots.territory_score_trend(read_table(spark, data_dir, "score_history"), _hcp(spark, data_dir))


TERRITORY_SCORE_TREND_SQL = f"""
WITH {_P}, d AS (SELECT DISTINCT ON (run_id, hcp_id) run_id, hcp_id, probability FROM score_history),
t AS (SELECT p.territory_name, d.run_id, count(*) AS providers,
             round_even(sum(round(d.probability * 10000))::DOUBLE / count(d.probability), 0) / 10000 AS mean_probability
      FROM d JOIN p ON d.hcp_id = p.hcp_id WHERE p.territory_name IS NOT NULL GROUP BY 1, 2)
SELECT territory_name, run_id, providers, mean_probability,
       round_even((mean_probability - lag(mean_probability) OVER (PARTITION BY territory_name ORDER BY run_id)) * 10000, 0)
         / 10000 AS change
FROM t
"""


def territory_call_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every territory's potential writers in the latest snapshot, most promising first."""
    return snapshots.territory_call_plan(_snapshot(spark, data_dir), _hcp(spark, data_dir))


TERRITORY_CALL_PLAN_SQL = f"""
WITH {_S}, {_P}
SELECT territory_name, CAST(row_number() OVER (PARTITION BY territory_name ORDER BY probability DESC, hcp_id) AS INT) AS priority,
       hcp_id, probability, {_TIER} AS risk_tier, power_score, total_calls
FROM s JOIN (SELECT hcp_id, territory_name, hcp_segment, power_score, total_calls FROM p) USING (hcp_id)
WHERE hcp_segment = 'Potential Writer' AND territory_name IS NOT NULL
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the latest snapshot, matched to the observed share of writers."""
    return snapshots.calibrated(_snapshot(spark, data_dir), _hcp(spark, data_dir))
