"""Territory feature blocks: one row per territory, attached to providers
by territory name.

Each block aggregates a fact table once (partial aggregation before the
shuffle, so a hot territory is combined map-side).  Fact tables name the key
``territory_name__c``; blocks output ``territory_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.functions.labels import bin_labels
from writerscope.functions.numeric import r2, r4, ratio
from writerscope.operators.enrollments import kpi_rows, with_window_flags
from writerscope.operators.providers import distinct_providers
from writerscope.operators.ranking import with_percentile_rank

KEY = "territory_name"
FACT_KEY = "territory_name__c"


def _keyed(facts: DataFrame) -> DataFrame:
    """Fact rows with a territory (pandas group-bys drop NULL keys)."""
    return facts.where(F.col(FACT_KEY).isNotNull())


def _by_territory(facts: DataFrame, *aggs) -> DataFrame:
    return _keyed(facts).groupBy(F.col(FACT_KEY).alias(KEY)).agg(*aggs)


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0))


def call_features(calls: DataFrame) -> DataFrame:
    """Sum, mean and max of each call measure; std of calls to providers."""
    aggs = []
    for m in ("calls_to_hcps", "calls_to_targets", "num_of_hcps_called_on", "num_of_targets_called_on"):
        c = F.col(f"{m}__c")
        aggs += [r2(_sum0(c)).alias(f"territory_{m}_sum"), r2(F.avg(c)).alias(f"territory_{m}_mean")]
        if m == "calls_to_hcps":
            aggs.append(r2(F.stddev_samp(c)).alias(f"territory_{m}_std"))
        aggs.append(r2(F.max(c)).alias(f"territory_{m}_max"))
    return _by_territory(calls, *aggs)


def meeting_features(meetings: DataFrame) -> DataFrame:
    aggs = []
    for m in ("number_of_meetings", "number_of_attendees"):
        c = F.col(f"{m}__c")
        aggs += [r2(_sum0(c)).alias(f"territory_{m}_sum"), r2(F.avg(c)).alias(f"territory_{m}_mean"),
                 r2(F.max(c)).alias(f"territory_{m}_max")]
    return _by_territory(meetings, *aggs)


def enrollment_history(kpis: DataFrame) -> DataFrame:
    v = F.col("kpi_value__c")
    return _by_territory(kpi_rows(kpis),
                         r2(_sum0(v)).alias("territory_enrollment_sum"),
                         r2(F.avg(v)).alias("territory_enrollment_mean"),
                         r2(F.stddev_samp(v)).alias("territory_enrollment_std"),
                         F.count(v).alias("territory_enrollment_count"),
                         r2(F.max(v)).alias("territory_enrollment_max"))


def enrollment_recency(kpis: DataFrame, months=(6, 12)) -> DataFrame:
    """Trailing-window sums and per-row means for territories active in the
    longest window."""
    longest = max(months)
    rows = with_window_flags(kpi_rows(kpis), months).where(F.col(f"_in_{longest}m"))
    v = F.col("kpi_value__c")
    aggs = []
    for n in months:
        inside = F.when(F.col(f"_in_{n}m"), v)
        aggs += [r2(F.coalesce(F.sum(inside), F.lit(0.0))).alias(f"enrollment_{n}m_sum"),
                 r2(F.avg(inside)).alias(f"enrollment_{n}m_mean")]
    return _by_territory(rows, *aggs)


def channel_feature_name(channel_col) -> F.Column:
    """``enrollment_channel_`` + lower-cased channel with spaces as ``_``."""
    return F.concat(F.lit("enrollment_channel_"), F.replace(F.lower(channel_col), F.lit(" "), F.lit("_")))


def channel_mix_long(kpis: DataFrame) -> DataFrame:
    """Territory x channel-feature enrollment totals, zero-filled (long form)."""
    rows = kpi_rows(kpis).where(F.col(FACT_KEY).isNotNull() & F.col("kpi_value_for__c").isNotNull())
    cells = (rows.groupBy(F.col(FACT_KEY).alias(KEY), channel_feature_name(F.col("kpi_value_for__c")).alias("feature"))
             .agg(F.sum("kpi_value__c").alias("value")))
    features = cells.select(F.collect_set("feature")).scalar()
    grid = cells.select(KEY).distinct().select(KEY, F.explode(features).alias("feature"))
    return (grid.join(cells, [KEY, "feature"], "left")
            .select(KEY, "feature", F.coalesce("value", F.lit(0.0)).alias("value")))


def channel_feature_names(kpis: DataFrame) -> list:
    """Channel feature names present among enrollment rows with a territory
    and a channel (a small categorical domain), sorted."""
    rows = kpi_rows(kpis).where(F.col(FACT_KEY).isNotNull() & F.col("kpi_value_for__c").isNotNull())
    names = rows.select(channel_feature_name(F.col("kpi_value_for__c")).alias("f")).distinct().collect()
    return sorted(r.f for r in names)


def channel_mix_wide(kpis: DataFrame, features: list[str]) -> DataFrame:
    """One column per channel feature (names fixed by the caller, e.g. the
    list stored with a model), one row per territory, 0 when absent."""
    rows = kpi_rows(kpis).where(F.col(FACT_KEY).isNotNull() & F.col("kpi_value_for__c").isNotNull())
    keyed = rows.select(F.col(FACT_KEY).alias(KEY), channel_feature_name(F.col("kpi_value_for__c")).alias("_f"),
                        "kpi_value__c")
    wide = keyed.groupBy(KEY).pivot("_f", features).agg(F.sum("kpi_value__c"))
    return wide.select(KEY, *[F.coalesce(F.col(f"`{f}`"), F.lit(0.0)).alias(f) for f in features])


def enrollment_history_and_recency(kpis: DataFrame, months=(6, 12)) -> DataFrame:
    """Enrollment history and trailing-window features in one pass over the
    enrollment rows.  Window columns are NULL for territories without rows
    in the longest window, as if that block were joined separately."""
    longest = max(months)
    rows = with_window_flags(kpi_rows(kpis), months)
    v = F.col("kpi_value__c")
    active = F.count_if(F.col(f"_in_{longest}m")) > 0
    aggs = [r2(_sum0(v)).alias("territory_enrollment_sum"), r2(F.avg(v)).alias("territory_enrollment_mean"),
            r2(F.stddev_samp(v)).alias("territory_enrollment_std"), F.count(v).alias("territory_enrollment_count"),
            r2(F.max(v)).alias("territory_enrollment_max")]
    for n in months:
        inside = F.when(F.col(f"_in_{n}m"), v)
        aggs += [F.when(active, r2(F.coalesce(F.sum(inside), F.lit(0.0)))).alias(f"enrollment_{n}m_sum"),
                 F.when(active, r2(F.avg(inside))).alias(f"enrollment_{n}m_mean")]
    return _by_territory(rows, *aggs)


_WRITER = {
    "new_writers": "number_of_new_writers__c",
    "repeat_writers": "number_of_repeat_writers__c",
    "new_prescribers": "number_of_new_prescribers__c",
    "repeat_prescribers": "number_of_repeat_prescribers__c",
}


def writer_features(writers: DataFrame) -> DataFrame:
    aggs = []
    for name, src in _WRITER.items():
        aggs += [r2(_sum0(src)).alias(f"{name}_sum"), r2(F.avg(src)).alias(f"{name}_mean")]
    per = _by_territory(writers, *aggs)
    return per.withColumns({
        "writer_retention_rate": r4(F.col("repeat_writers_sum")
                                    / (F.col("new_writers_sum") + F.col("repeat_writers_sum") + 0.1)),
        "prescriber_retention_rate": r4(F.col("repeat_prescribers_sum")
                                        / (F.col("new_prescribers_sum") + F.col("repeat_prescribers_sum") + 0.1)),
    })


def email_features(emails: DataFrame) -> DataFrame:
    c = F.col("num_of_emails_sent__c")
    return _by_territory(emails, r2(_sum0(c)).alias("email_sum"), r2(F.avg(c)).alias("email_mean"),
                         r2(F.stddev_samp(c)).alias("email_std"), r2(F.max(c)).alias("email_max"))


GOAL_COLUMNS = {
    "file_load_time": "file_load_time__v",
    "units_baseline1": "total_units_baseline1__c",
    "units_baseline2": "total_units_baseline2__c",
    "initial_goal": "initial_goals__c",
    "rbd_adjustment": "rbd_adjustments__c",
    "final_goal": "final_goals__c",
}


def latest_goals(goals: DataFrame) -> DataFrame:
    """The winning goal version per territory.

    Greatest load time wins (NULL last), then greatest final goal (NULL
    last), then greatest initial goal.  ``max`` of a struct orders NULL
    first, so NULL fields lose; it is an ordinary aggregate, combined
    map-side, so a territory with many versions never lands whole in one
    task.
    """
    renamed = _keyed(goals).select(F.col(FACT_KEY).alias(KEY),
                                   *[F.col(src).alias(name) for name, src in GOAL_COLUMNS.items()])
    order = ["file_load_time", "final_goal", "initial_goal", "units_baseline1", "units_baseline2", "rbd_adjustment"]
    best = renamed.groupBy(KEY).agg(F.max(F.struct(*order)).alias("_w"))
    return best.select(KEY, *[F.col("_w")[c].alias(c) for c in GOAL_COLUMNS])


def goal_features(goals: DataFrame) -> DataFrame:
    latest = latest_goals(goals)
    return latest.select(
        KEY, "units_baseline1", "units_baseline2", "initial_goal", "rbd_adjustment", "final_goal",
        r2(F.col("rbd_adjustment") / (F.col("initial_goal") + 0.1) * 100).alias("goal_adjustment_pct"),
        r4(F.col("final_goal") / (F.col("units_baseline1") + 0.1)).alias("goal_vs_baseline1_ratio"))


SIZE_EDGES = (0, 50, 100, 200, 500, float("inf"))
SIZE_LABELS = ("Very Small", "Small", "Medium", "Large", "Very Large")


def territory_size(hcp: DataFrame) -> DataFrame:
    """Providers per territory with a size tier (right-closed bins)."""
    counts = (distinct_providers(hcp).where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.count(F.lit(1)).alias("hcp_count_in_territory")))
    return counts.withColumn("size_tier", bin_labels(F.col("hcp_count_in_territory"), SIZE_EDGES, SIZE_LABELS))


def territory_channel_hhi(units: DataFrame, hub: str = "HUB") -> DataFrame:
    """Channel concentration of dispensed units and the hub's share."""
    rows = _keyed(units).where(F.col("kpi_value_for__c").isNotNull())
    per_channel = (rows.groupBy(F.col(FACT_KEY).alias(KEY), F.col("kpi_value_for__c").alias("_ch"))
                   .agg(F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("_vol")))
    totals = per_channel.groupBy(KEY).agg(F.sum("_vol").alias("_total"))
    shares = per_channel.join(totals, KEY)
    per = shares.groupBy(KEY).agg(
        F.first("_total").alias("_total"),
        F.sum(F.pow(ratio(F.col("_vol"), F.col("_total")), 2)).alias("_hhi"),
        F.sum(F.when(F.col("_ch") == hub, F.col("_vol")).otherwise(0.0)).alias("_hub"))
    any_hub = rows.select(F.max(F.col("kpi_value_for__c") == hub)).scalar()
    return per.select(
        KEY,
        F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.col("_hhi")).alias("hco_channel_concentration"),
        F.when(F.coalesce(any_hub, F.lit(False)), ratio(F.col("_hub"), F.col("_total")))
         .alias("hco_hub_reliance_pct"))


def hco_enrollment_profile(hcp: DataFrame, kpis: DataFrame) -> DataFrame:
    """Territory enrollment total, mean and volatility on each provider, a
    percentile of the total over provider rows, and median gap filling."""
    v = F.col("kpi_value__c")
    block = _by_territory(kpi_rows(kpis), F.sum(v).alias("hco_total_enrollments"),
                          F.avg(v).alias("hco_avg_monthly_enrollments"),
                          F.stddev_samp(v).alias("hco_enrollment_volatility"))
    providers = distinct_providers(hcp).select("hcp_id", KEY)
    joined = providers.join(block, KEY, "left")
    ranked = with_percentile_rank(joined, "hco_total_enrollments", "hco_rare_disease_score")
    cols = ["hco_total_enrollments", "hco_avg_monthly_enrollments", "hco_enrollment_volatility",
            "hco_rare_disease_score"]
    medians = ranked.select(F.struct(*[F.median(c).alias(c) for c in cols])).scalar()
    ranked = ranked.withColumn("_med", medians)
    return ranked.select("hcp_id", *[F.coalesce(F.col(c), F.col(f"_med.{c}"), F.lit(0.0)).alias(c) for c in cols])


def specialty_mix(hcp: DataFrame) -> DataFrame:
    """Share of each specialty (as given) among a territory's providers and
    the territory's dominant specialty (most providers, then smallest text)."""
    rows = distinct_providers(hcp).where(F.col(KEY).isNotNull() & F.col("specialty").isNotNull())
    cells = rows.groupBy(KEY, "specialty").agg(F.count(F.lit(1)).alias("providers"))
    per = cells.groupBy(KEY).agg(
        F.sum("providers").alias("_all"),
        F.min_by("specialty", F.struct(-F.col("providers"), F.col("specialty"))).alias("dominant_specialty"))
    return (cells.join(per, KEY)
            .select(KEY, "specialty", "providers", (F.col("providers") / F.col("_all")).alias("share"),
                    "dominant_specialty"))


def dominant_specialty(hcp: DataFrame) -> DataFrame:
    """One row per territory with its dominant specialty."""
    rows = distinct_providers(hcp).where(F.col(KEY).isNotNull() & F.col("specialty").isNotNull())
    cells = rows.groupBy(KEY, "specialty").agg(F.count(F.lit(1)).alias("providers"))
    return cells.groupBy(KEY).agg(
        F.min_by("specialty", F.struct(-F.col("providers"), F.col("specialty"))).alias("territory_dominant_specialty"))


def writer_totals(writers: DataFrame) -> DataFrame:
    """Per territory: retention ratio repeat / (new + 1) and total writers."""
    per = _by_territory(writers, F.sum("number_of_repeat_writers__c").alias("_rep"),
                        F.sum("number_of_new_writers__c").alias("_new"))
    return per.select(KEY, (F.col("_rep") / (F.col("_new") + 1)).alias("territory_writer_retention_ratio"),
                      (F.coalesce("_new", F.lit(0)) + F.coalesce("_rep", F.lit(0))).alias("territory_writers"))


def meeting_totals(meetings: DataFrame) -> DataFrame:
    return _by_territory(meetings, F.coalesce(F.sum("number_of_meetings__c"), F.lit(0)).alias("territory_meetings"))
