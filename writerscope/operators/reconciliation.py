"""Daily extracts held against the monthly facts they should add up to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.functions.numeric import round_half_even
from writerscope.operators.enrollments import kpi_rows

#: Per measure: the daily and the monthly table, the month's date column and the value column.
MEASURES = {
    "enrollments": ("daily_kpis", "monthly_kpis", "month_begin_date__c", "kpi_value__c"),
    "calls": ("daily_calls_territory", "monthly_calls_territory", "calendar_month_begin_date__c", "calls_to_hcps__c"),
    "typed_calls": ("daily_calls_tgt_wrtr", "monthly_calls_tgt_wrtr", "calendar_month_begin_date__c", "num_of_calls__c"),
    "meetings": ("daily_meetings", "monthly_meetings", "month_start_date__c", "number_of_meetings__c"),
}


def _by_month(facts: DataFrame, date_col: str, value_col: str, total: str) -> DataFrame:
    """Values per territory and month; rows that the extract repeats count once."""
    if "kpi_name__c" in facts.columns:
        facts = kpi_rows(facts)
    return (facts.where("territory_name__c IS NOT NULL").distinct()
            .groupBy(F.col("territory_name__c").alias("territory_name"), F.trunc(date_col, "month").alias("month"))
            .agg(F.coalesce(F.sum(F.col(value_col).cast("double")), F.lit(0.0)).alias(total)))


def reconcile_daily_facts(tables: Mapping[str, DataFrame], measures: Mapping[str, tuple] = MEASURES) -> DataFrame:
    """Daily and monthly totals per measure, territory and month, and whether they agree.

    Only months between a measure's first and last daily row are compared.  A
    territory and month found on one side only has 0 on the other.
    """
    parts = []
    for measure, (daily_name, monthly_name, month_col, value_col) in measures.items():
        daily = _by_month(tables[daily_name], "date__c", value_col, "daily_total")
        monthly = _by_month(tables[monthly_name], month_col, value_col, "monthly_total")
        covered = daily.select(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
        both = daily.join(monthly, ["territory_name", "month"], "full").withColumn("_covered", covered)
        parts.append(both.where("month BETWEEN _covered.first AND _covered.last").select(
            F.lit(measure).alias("measure"), "territory_name", "month",
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("daily_total", "monthly_total")]))
    difference = round_half_even(F.col("daily_total") - F.col("monthly_total"), 3)
    return reduce(DataFrame.union, parts).withColumn("difference", difference).withColumn(
        "status", F.when(F.col("difference") == 0, "match").otherwise("differs"))
