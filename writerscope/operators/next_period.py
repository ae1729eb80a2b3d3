"""Examples for forecasting the next period, without a look ahead.

Features come from periods that ended before a cut-off date; the label comes
from enrollments in the months from that date on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.operators.enrollments import kpi_rows
from writerscope.operators.providers import distinct_providers
from writerscope.operators.ranking import exact_medians

#: Per table: the date a period ends, and the columns summed with their feature names.
ACTIVITY = {
    "monthly_calls_territory": ("calendar_month_end_date__c", {"calls_to_hcps__c": "calls_sum"}),
    "monthly_meetings": ("month_end_date__c", {"number_of_meetings__c": "meetings_sum"}),
    "monthly_email": ("calendar_month_end_date__c", {"num_of_emails_sent__c": "emails_sum"}),
    "writers_prescribers": ("trimester_end_date__c", {"number_of_new_writers__c": "new_writers_sum",
                                                      "number_of_repeat_writers__c": "repeat_writers_sum"}),
}
ENROLLMENT_FEATURES = ("enrollment_sum", "enrollment_6m_sum", "enrollment_12m_sum")
ACTIVITY_FEATURES = tuple(feature for _, columns in ACTIVITY.values() for feature in columns.values())


def months_before_latest(kpis: DataFrame, months: int) -> dt.date | None:
    """The latest enrollment month less ``months``; None without enrollments."""
    return kpi_rows(kpis).agg(F.add_months(F.max("month_begin_date__c"), -months)).first()[0]


def examples(tables: Mapping[str, DataFrame], cutoff: dt.date | None, until: dt.date | None = None) -> DataFrame:
    """One row per provider: sums of its territory before ``cutoff``, and the target.

    ``target`` is 1 where the territory's enrollments from ``cutoff`` on (and
    before ``until``, if given) reach their median over all providers.
    Providers without a territory, or whose territory has no rows, have sums
    of 0.  Without a cut-off there are no examples.
    """
    month, value, start = F.col("month_begin_date__c"), F.col("kpi_value__c"), F.lit(cutoff).cast("date")
    enrolled = kpi_rows(tables["monthly_kpis"])
    last = F.lit(enrolled.where(month < start).agg(F.max(month)).first()[0]).cast("date")
    recent = (month >= start) & (F.lit(True) if until is None else month < F.lit(until))
    windows = {"enrollment_sum": month < start,
               "enrollment_6m_sum": (month < start) & (month >= F.add_months(last, -6)),
               "enrollment_12m_sum": (month < start) & (month >= F.add_months(last, -12)),
               "recent_enrollments": recent}
    territory = F.col("territory_name__c").alias("territory_name")
    blocks = [enrolled.groupBy(territory).agg(*[F.sum(F.when(rows, value)).alias(c) for c, rows in windows.items()])]
    for name, (period_end, columns) in ACTIVITY.items():
        blocks.append(tables[name].where(F.col(period_end) < start).groupBy(territory)
                      .agg(*[F.sum(c).alias(feature) for c, feature in columns.items()]))
    sums = [*ENROLLMENT_FEATURES, *ACTIVITY_FEATURES, "recent_enrollments"]
    territories = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks).groupBy("territory_name").agg(
        *[F.sum(c).alias(c) for c in sums])
    providers = distinct_providers(tables["hcp_universe"]).where(start.isNotNull()).select("hcp_id", "territory_name")
    rows = providers.join(territories, "territory_name", "left").select(
        "hcp_id", start.alias("cutoff"), *[F.coalesce(c, F.lit(0)).alias(c) for c in sums])
    middle = exact_medians(rows, ["recent_enrollments"])["recent_enrollments"]
    return rows.withColumn("target", (F.col("recent_enrollments") >= F.lit(middle)).cast("int"))
