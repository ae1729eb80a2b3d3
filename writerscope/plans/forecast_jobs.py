"""Jobs that forecast the next period's enrollments from what is known before it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writerscope.operators import evaluation, next_period
from writerscope.session import cut_lineage
from writerscope.sources import models
from writerscope.sources.catalog import read_table

#: Months between the latest month and the first month a forecast is tested on or trained for.
TEST_MONTHS, TRAIN_MONTHS = 3, 7
FEATURES = [*next_period.ENROLLMENT_FEATURES, *next_period.ACTIVITY_FEATURES]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("hcp_universe", "monthly_kpis", *next_period.ACTIVITY)}


def next_period_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from before the last three months, and whether those months were strong."""
    tables = _tables(spark, data_dir)
    return next_period.examples(tables, next_period.months_before_latest(tables["monthly_kpis"], TEST_MONTHS))


NEXT_PERIOD_TRAINING_SET_SQL = """
WITH e AS (SELECT territory_name__c AS t, month_begin_date__c AS m, kpi_value__c AS v FROM monthly_kpis
           WHERE kpi_name__c = 'Enrollments'),
c AS (SELECT CAST(max(m) - INTERVAL 3 MONTH AS DATE) AS cutoff FROM e),
l AS (SELECT max(m) AS last FROM e, c WHERE m < cutoff),
s AS (SELECT t, sum(v) FILTER (m < cutoff) AS e_all, sum(v) FILTER (m < cutoff AND m >= last - INTERVAL 6 MONTH) AS e_6,
             sum(v) FILTER (m < cutoff AND m >= last - INTERVAL 12 MONTH) AS e_12, sum(v) FILTER (m >= cutoff) AS recent
      FROM e, c, l GROUP BY t),
calls AS (SELECT territory_name__c AS t, sum(calls_to_hcps__c) AS n FROM monthly_calls_territory, c
          WHERE calendar_month_end_date__c < cutoff GROUP BY 1),
meetings AS (SELECT territory_name__c AS t, sum(number_of_meetings__c) AS n FROM monthly_meetings, c
             WHERE month_end_date__c < cutoff GROUP BY 1),
emails AS (SELECT territory_name__c AS t, sum(num_of_emails_sent__c) AS n FROM monthly_email, c
           WHERE calendar_month_end_date__c < cutoff GROUP BY 1),
writers AS (SELECT territory_name__c AS t, sum(number_of_new_writers__c) AS n, sum(number_of_repeat_writers__c) AS r
            FROM writers_prescribers, c WHERE trimester_end_date__c < cutoff GROUP BY 1),
p AS (SELECT DISTINCT hcp_id, territory_name AS t FROM hcp_universe),
x AS (SELECT hcp_id, cutoff, coalesce(e_all, 0) AS enrollment_sum, coalesce(e_6, 0) AS enrollment_6m_sum,
             coalesce(e_12, 0) AS enrollment_12m_sum, coalesce(calls.n, 0) AS calls_sum, coalesce(meetings.n, 0) AS meetings_sum,
             coalesce(emails.n, 0) AS emails_sum, coalesce(writers.n, 0) AS new_writers_sum,
             coalesce(writers.r, 0) AS repeat_writers_sum, coalesce(recent, 0) AS recent_enrollments
      FROM p CROSS JOIN c LEFT JOIN s USING (t) LEFT JOIN calls USING (t) LEFT JOIN meetings USING (t) LEFT JOIN emails USING (t)
           LEFT JOIN writers USING (t) WHERE cutoff IS NOT NULL)
SELECT *, CAST(recent_enrollments >= (SELECT median(recent_enrollments) FROM x) AS INT) AS target FROM x
"""


def train_next_period_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from an earlier period and report how well the latest one was forecast.

    The model is saved with its feature order and cut-off date.
    """
    tables = _tables(spark, data_dir)
    test_cutoff, train_cutoff = (next_period.months_before_latest(tables["monthly_kpis"], n) for n in (TEST_MONTHS, TRAIN_MONTHS))
    if test_cutoff is None:
        raise ValueError("monthly_kpis has no enrollments to learn from")
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="target", regParam=0.01)]
    model = Pipeline(stages=stages).fit(cut_lineage(next_period.examples(tables, train_cutoff, until=test_cutoff)))
    run_id = models.new_run_id()
    models.register(spark, model, f"next_period|{data_dir}|{train_cutoff}", "next_period", data_dir, run_id,
                    {"features": FEATURES, "cutoff": str(train_cutoff)})
    probability = vector_to_array("probability")[1]
    scored = cut_lineage(model.transform(next_period.examples(tables, test_cutoff)).select(
        F.col("target").alias("label"), probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction")))
    metrics = evaluation.metrics_from_confusion(evaluation.confusion(scored), rounded=False)
    return metrics.select(
        F.lit("logistic_regression").alias("model_name"), F.lit(train_cutoff).alias("train_cutoff"),
        F.lit(test_cutoff).alias("test_cutoff"), "*",
        evaluation.ranking_metrics(scored).select("roc_auc").scalar().alias("roc_auc"))
