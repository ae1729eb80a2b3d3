"""Run every descriptive analysis the loaded catalog supports.

Enrollment rows and distinct providers are read once and cached for the
whole run; each analysis result is written as its own Parquet table, and an
analysis whose input table is missing is recorded as skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from writerscope.operators import activity, enrollments, provider_stats, significance
from writerscope.session import output_root
from writerscope.sources.catalog import load_catalog

#: (name, input tables, function of the tables) for each analysis.
ANALYSES = (
    ("enrollment_stats", ("monthly_kpis",), lambda t: enrollments.enrollment_stats(t["monthly_kpis"])),
    ("zero_inflation", ("monthly_kpis",), lambda t: enrollments.zero_inflation(t["monthly_kpis"])),
    ("channel_summary", ("monthly_kpis",),
     lambda t: enrollments.channel_summary(t["monthly_kpis"]).drop("_raw_total")),
    ("channel_concentration", ("monthly_kpis",), lambda t: enrollments.channel_concentration(t["monthly_kpis"])),
    ("monthly_trend", ("monthly_kpis",), lambda t: enrollments.monthly_trend(t["monthly_kpis"])),
    ("seasonality", ("monthly_kpis",), lambda t: enrollments.seasonality(t["monthly_kpis"])),
    ("quarterly_trend", ("monthly_kpis",), lambda t: enrollments.quarterly_trend(t["monthly_kpis"])),
    ("year_month_matrix", ("monthly_kpis",), lambda t: enrollments.year_month_matrix(t["monthly_kpis"])),
    ("channel_mix_by_year", ("monthly_kpis",), lambda t: enrollments.channel_mix_by_year(t["monthly_kpis"])),
    ("value_histogram", ("monthly_kpis",), lambda t: enrollments.enrollment_histogram(t["monthly_kpis"])),
    ("yoy_growth", ("monthly_kpis",), lambda t: enrollments.yoy_growth(t["monthly_kpis"])),
    ("territory_pareto", ("monthly_kpis",), lambda t: enrollments.territory_pareto(t["monthly_kpis"])),
    ("top_bottom_territories", ("monthly_kpis",), lambda t: enrollments.top_bottom_territories(t["monthly_kpis"])),
    ("segment_distribution", ("hcp_universe",), lambda t: provider_stats.segment_distribution(t["hcp_universe"])),
    ("segment_profile", ("hcp_universe",), lambda t: provider_stats.segment_profile(t["hcp_universe"])),
    ("region_segment_crosstab", ("hcp_universe",),
     lambda t: provider_stats.region_segment_crosstab(t["hcp_universe"])),
    ("box_summary", ("hcp_universe",), lambda t: provider_stats.box_summary(t["hcp_universe"])),
    ("correlation_matrix", ("hcp_universe",), lambda t: provider_stats.correlation_matrix(t["hcp_universe"])),
    ("adherence_flag_stats", ("hcp_universe",), lambda t: provider_stats.flag_stats(t["hcp_universe"])),
    ("adherence_by_segment", ("hcp_universe",), lambda t: provider_stats.flags_by_segment(t["hcp_universe"])),
    ("power_distribution", ("hcp_universe",), lambda t: provider_stats.power_distribution(t["hcp_universe"])),
    ("power_by_segment", ("hcp_universe",), lambda t: provider_stats.power_by_segment(t["hcp_universe"])),
    ("rank_quartile_counts", ("hcp_universe",),
     lambda t: provider_stats.rank_quartiles(t["hcp_universe"]).groupBy("quartile").count()),
    ("normality_moments", ("hcp_universe",), lambda t: significance.normality_moments(t["hcp_universe"])),
    ("kruskal_wallis", ("hcp_universe",), lambda t: significance.kruskal_wallis(t["hcp_universe"])),
    ("chi_square_association", ("hcp_universe",),
     lambda t: significance.chi_square_association(t["hcp_universe"])),
    ("call_volume", ("monthly_calls_territory", "hcp_universe"),
     lambda t: activity.call_volume(t["monthly_calls_territory"], t["hcp_universe"])),
    ("call_type_engagement", ("monthly_calls_tgt_wrtr",),
     lambda t: activity.call_type_engagement(t["monthly_calls_tgt_wrtr"])),
    ("writer_retention", ("writers_prescribers",), lambda t: activity.writer_retention(t["writers_prescribers"])),
    ("top_writer_territories", ("writers_prescribers",),
     lambda t: activity.top_writer_territories(t["writers_prescribers"])),
)


def run_analysis(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Run and save every supported analysis; returns one status row each."""
    catalog = load_catalog(spark, data_dir)
    tables = dict(catalog.tables)
    cached = []
    if "monthly_kpis" in tables:
        tables["monthly_kpis"] = enrollments.kpi_rows(tables["monthly_kpis"]).persist()
        cached.append(tables["monthly_kpis"])
    if "hcp_universe" in tables:
        tables["hcp_universe"] = provider_stats.distinct_providers(tables["hcp_universe"]).persist()
        cached.append(tables["hcp_universe"])
    if destination is None:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
        destination = f"{output_root(spark)}/analysis/{stamp}"
    status = []
    for name, needs, build in ANALYSES:
        missing = [t for t in needs if t not in tables]
        if missing:
            status.append((name, "skipped", None, None, "missing " + ", ".join(missing)))
            continue
        path = f"{destination}/{name}"
        result = build(tables)
        result.write.mode("errorifexists").parquet(path)
        rows = spark.read.parquet(path).count()
        status.append((name, "saved", rows, path, None))
    for df in cached:
        df.unpersist()
    return spark.createDataFrame(status, "analysis string, status string, rows bigint, path string, note string")
