"""Provider labels derived from territory facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.operators.enrollments import kpi_rows, with_window_flags
from writerscope.operators.providers import distinct_providers


def next_period_target(hcp: DataFrame, kpis: DataFrame, horizon: int = 3) -> DataFrame:
    """Territory enrollments over the trailing ``horizon`` months (counted
    back from the latest enrollment month), on every provider (0 without a
    match), and target = 1 when at or above the provider median."""
    rows = with_window_flags(kpi_rows(kpis), (horizon,)).where(
        F.col(f"_in_{horizon}m") & F.col("territory_name__c").isNotNull())
    recent = rows.groupBy(F.col("territory_name__c").alias("territory_name")).agg(
        F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("_recent"))
    providers = distinct_providers(hcp).select("hcp_id", "territory_name")
    joined = providers.join(recent, "territory_name", "left").select(
        "hcp_id", F.coalesce("_recent", F.lit(0.0)).alias("recent_enrollments"))
    median = joined.select(F.median("recent_enrollments")).scalar()
    return joined.withColumn("target", F.when(F.col("recent_enrollments") >= median, 1).otherwise(0))
