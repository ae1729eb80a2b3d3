"""The wide provider feature table: one row per provider.

Layout, in order: provider measures and one-hot region/specialty flags;
territory blocks (calls, meetings, enrollment history, recency, channel
mix, writers, emails, goals, size, unit concentration); the power score;
territory enrollment profile; adherence and influence scores; the
territory performance index; specialty alignment; derived features; and
finally missing-value imputation.

Territory blocks are aggregated once per fact table, joined to each other
at territory grain (small), and attached to providers with a single join at
the end, so ranking and scoring carry only provider columns.  Lineage is cut
with reliable checkpoints around the rank-heavy steps, so each step reads a
materialised table instead of recomputing every upstream aggregate.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from writerscope.functions.labels import lookup
from writerscope.functions.numeric import r2, r4
from writerscope.operators import composites, territory
from writerscope.operators.providers import FLAG_COLUMNS, PROVIDER_MEASURES, distinct_providers
from writerscope.operators.ranking import exact_medians, weighted_medians, with_percentile_ranks, with_positions
from writerscope.session import cut_lineage

KEY = territory.KEY
ID_COLUMNS = ("hcp_id", "hcp_segment", "territory_name", "region_name", "specialty")
#: Columns never used as model features even when numeric.
NON_FEATURES = ("hcp_id", "hcp_segment", "territory_name", "region_name", "power_score_quartile",
                "hcp_segment_encoded", "writer_status_score", "target", "label")


def safe_names(prefix: str, values) -> dict:
    """Column names for category values: lower case, non-alphanumerics as
    ``_``, made unique (column names are case-insensitive)."""
    out, used = {}, set()
    for v in sorted(values):
        base = prefix + re.sub(r"[^0-9a-z]+", "_", v.lower()).strip("_")
        name, i = base, 2
        while name in used:
            name, i = f"{base}_{i}", i + 1
        used.add(name)
        out[v] = name
    return out


def one_hot(df: DataFrame, col: str, prefix: str, values) -> DataFrame:
    """One boolean column per value; NULL is false everywhere."""
    names = safe_names(prefix, values)
    return df.withColumns({name: F.col(col).eqNullSafe(F.lit(v)) for v, name in names.items()})


def channel_features(kpis: DataFrame) -> list:
    """Channel feature names present in the enrollment rows (a small
    categorical domain), sorted."""
    return territory.channel_feature_names(kpis)


def territory_frame(catalog, channels: list | None) -> DataFrame | None:
    """All territory blocks the catalog supports, joined at territory grain."""
    blocks = []
    if "monthly_calls_territory" in catalog:
        blocks.append(territory.call_features(catalog["monthly_calls_territory"]))
    if "monthly_meetings" in catalog:
        blocks.append(territory.meeting_features(catalog["monthly_meetings"]))
    if "monthly_kpis" in catalog:
        kpis = catalog["monthly_kpis"]
        blocks.append(territory.enrollment_history_and_recency(kpis))
        if channels:
            blocks.append(territory.channel_mix_wide(kpis, channels))
    if "writers_prescribers" in catalog:
        blocks.append(territory.writer_features(catalog["writers_prescribers"]))
    if "monthly_email" in catalog:
        blocks.append(territory.email_features(catalog["monthly_email"]))
    if "tbm_goals" in catalog:
        blocks.append(territory.goal_features(catalog["tbm_goals"]))
    if "territory_hierarchy" in catalog:
        blocks.append(territory.territory_size(catalog["hcp_universe"]))
    if "monthly_units" in catalog:
        blocks.append(territory.territory_channel_hhi(catalog["monthly_units"]))
    if not blocks:
        return None
    # Each block has at most one row per territory: stacking them and taking
    # the non-null value per column merges them with a single shuffle of the
    # (small) territory rows instead of a chain of full outer joins.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks)
    columns = [c for c in stacked.columns if c != KEY]
    return stacked.groupBy(KEY).agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in columns])


def hco_block(kpis: DataFrame) -> DataFrame:
    """Unrounded territory enrollment total, mean and volatility."""
    v = F.col("kpi_value__c")
    from writerscope.operators.enrollments import kpi_rows
    return (kpi_rows(kpis).where(F.col("territory_name__c").isNotNull())
            .groupBy(F.col("territory_name__c").alias(KEY))
            .agg(F.sum(v).alias("hco_total_enrollments"), F.avg(v).alias("hco_avg_monthly_enrollments"),
                 F.stddev_samp(v).alias("hco_enrollment_volatility")))


def _with_provider_features(df: DataFrame) -> DataFrame:
    """Add the specialty tier and the ratios and indicators of a provider's own measures."""
    flags = [F.coalesce(F.col(f), F.lit(0)) for f in FLAG_COLUMNS]
    return df.withColumns({
        "specialty_tier": lookup(F.upper(F.col("specialty")), composites.SPECIALTY_TIERS,
                                 composites.DEFAULT_SPECIALTY_TIER).cast("int"),
        "calls_per_year": r2(F.col("total_calls") / (F.col("tenure_years") + 0.1)),
        "trx_share_pct": r2(F.col("shared_trx") / (F.col("target_trx") + F.col("shared_trx") + 0.1) * 100),
        "power_score_positive": F.when(F.col("power_score") > 0, 1).otherwise(0),
        "behavioral_score": reduce(lambda a, b: a + b, flags).cast("bigint"),
        "discontinuation_risk": (F.col("early_stop_flag") + F.col("switch_flag")).cast("bigint"),
        "high_responsiveness": F.when(F.col("called_when_suggested_pct") >= 70, 1).otherwise(0),
    })


def _with_territory_ratios(df: DataFrame) -> DataFrame:
    """Add the enrollment ratios whose territory totals are present."""
    cols, exprs = set(df.columns), {}
    if {"territory_enrollment_sum", "territory_calls_to_hcps_sum"} <= cols:
        exprs["enrollment_per_call"] = r4(F.col("territory_enrollment_sum") / (F.col("territory_calls_to_hcps_sum") + 0.1))
    if {"enrollment_6m_sum", "enrollment_12m_sum"} <= cols:
        exprs["enrollment_trend_6m_vs_12m"] = r4(F.col("enrollment_6m_sum") / (F.col("enrollment_12m_sum") + 0.1))
    return df.withColumns(exprs) if exprs else df


def _with_quartiles(df: DataFrame) -> DataFrame:
    present = df.where(F.col("power_score").isNotNull()).select("hcp_id", "power_score")
    placed = with_positions(present, ["power_score", "hcp_id"], "_qpos")
    q = F.when(F.col("n") == 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(4.0 * (F.col("_qpos") - 1) / (F.col("n") - 1)).cast("int")))
    quartiles = placed.select("hcp_id", F.concat(F.lit("Q"), q.cast("string")).alias("power_score_quartile"))
    return df.join(quartiles, "hcp_id", "left")


def fill_values(df: DataFrame, weight: str | None = None) -> dict:
    """Imputation values per numeric column: 0 for counts and flags (name
    contains sum, count, flag or enrollment_channel), the exact median
    otherwise.  The result has one entry per column.  A row counts as often
    as its ``weight`` column says, once without any."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in ("hcp_id", weight)]
    zero = [c for c in numeric if _is_count_name(c)]
    rest = [c for c in numeric if c not in zero]
    values = {c: 0.0 for c in zero}
    if rest:
        values.update(weighted_medians(df, rest, weight) if weight else exact_medians(df, rest))
    return values


def _is_count_name(name: str) -> bool:
    return any(t in name.lower() for t in ("sum", "count", "flag", "enrollment_channel"))


def impute(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs with the given per-column values.  Count columns keep
    their type; median-filled columns become doubles (also when the column
    has no value at all), so the schema never depends on the data."""
    exprs = {}
    for c, v in values.items():
        if c not in df.columns:
            continue
        if _is_count_name(c):
            exprs[c] = F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
        else:
            fill = F.lit(None).cast("double") if v is None else F.lit(float(v))
            exprs[c] = F.coalesce(F.col(c).cast("double"), fill)
    return df.withColumns(exprs) if exprs else df


def build_feature_table(catalog, channels: list | None = None,
                        fills: dict | None = None) -> tuple:
    """Build the provider feature table from a loaded catalog.

    ``channels`` fixes the channel-mix columns and ``fills`` the imputation
    values (pass those stored with a model when scoring); by default both
    come from the data.  Returns the table, the channel list and the fill
    values used.
    """
    hcp = catalog["hcp_universe"]
    providers = distinct_providers(hcp).select(*ID_COLUMNS, *PROVIDER_MEASURES)
    if channels is None and "monthly_kpis" in catalog:
        channels = channel_features(catalog["monthly_kpis"])
    # Category values for one-hot columns: small domains, one aggregate.
    domains = providers.agg(F.collect_set("region_name").alias("r"),
                            F.collect_set(F.upper("specialty")).alias("s")).collect()[0]
    regions, specialties = list(domains["r"]), list(domains["s"])
    base = one_hot(providers, "region_name", "region_", regions)
    base = base.withColumn("_spec_upper", F.upper("specialty"))
    base = one_hot(base, "_spec_upper", "specialty_", specialties).drop("_spec_upper")
    terr = territory_frame(catalog, channels)
    if terr is not None:
        if "monthly_kpis" in catalog:
            terr = terr.join(hco_block(catalog["monthly_kpis"]), KEY, "full")
        terr = cut_lineage(terr)
        if "hco_total_enrollments" in terr.columns:
            base = base.join(terr.select(KEY, "hco_total_enrollments"), KEY, "left")
    # Every percentile the scores need comes from one shared ranking pass.
    influence = "monthly_meetings" in catalog and "writers_prescribers" in catalog
    if influence:
        base = composites.influence_inputs(base, catalog["monthly_meetings"], catalog["writers_prescribers"])
    else:
        base = base.withColumns({"_trx": composites.z("target_trx"), "_calls": composites.z("total_calls")})
    ranks = {"_pct_trx": "_trx", "_pct_calls": "_calls"}
    if influence:
        ranks.update({k: v for k, v in composites.INFLUENCE_RANKS.items() if k not in ("_p_trx", "_p_calls")})
    if "hco_total_enrollments" in base.columns:
        ranks["hco_rare_disease_score"] = "hco_total_enrollments"
    table = with_percentile_ranks(cut_lineage(base), ranks).drop("hco_total_enrollments")
    table = composites.with_power_score(table, ranked=True)
    if "writers_prescribers" in catalog:
        table = composites.with_adherence_score(table, catalog["writers_prescribers"])
    if influence:
        table = table.withColumns({"_p_trx": F.col("_pct_trx"), "_p_calls": F.col("_pct_calls")})
        table = composites.with_influence_score(table, ranked=True)
    table = _with_quartiles(_with_provider_features(table.drop("_pct_trx", "_pct_calls", "_trx", "_calls")))
    table = cut_lineage(table)
    # What all providers of a territory share stays at one row per territory until the last join.
    shared = territory.dominant_specialty(hcp)
    if terr is not None:
        shared = _with_territory_ratios(terr).join(shared, KEY, "full")
    if {"patient_adherence_score_normalized", "hcp_influence_score_normalized"} <= set(table.columns):
        index = composites.territory_performance_index(table.select(
            KEY, "hcp_power_score_normalized", "patient_adherence_score_normalized",
            "hcp_influence_score_normalized"))
        shared = shared.join(index, KEY, "full")
    shared = cut_lineage(shared)
    joined = table.join(shared, KEY, "left").select(
        *block_order([*table.columns, *(c for c in shared.columns if c != KEY)]))
    if fills is None:
        sizes = table.groupBy(KEY).agg(F.count("*").alias("_providers"))
        found = fill_values(table) | fill_values(shared.join(sizes, KEY), "_providers")
        fills = {c: found[c] for c in joined.columns if c in found}
    return impute(joined, fills), channels, fills


#: Columns of the provider-level blocks, in table order after the
#: territory blocks (the correlation filter keeps the earlier of a pair).
LATE_BLOCKS = (
    ("trx_volume_score", "calls_engagement_score", "responsiveness_score", "specialty_alignment_score",
     "refill_score", "loyalty_score", "engagement_score", "behavioral_indicator_score",
     "hcp_power_score_calculated", "hcp_power_score_normalized", "hcp_power_tier"),
    ("hco_total_enrollments", "hco_avg_monthly_enrollments", "hco_enrollment_volatility", "hco_rare_disease_score"),
    composites.ADHERENCE_COLUMNS,
    composites.INFLUENCE_COLUMNS,
    ("territory_avg_power_score", "territory_avg_adherence_score", "territory_avg_influence_score",
     "territory_performance_index", "territory_performance_rank", "territory_performance_percentile"),
    ("territory_dominant_specialty", "specialty_tier"),
    ("calls_per_year", "trx_share_pct", "power_score_positive", "behavioral_score", "discontinuation_risk",
     "high_responsiveness", "enrollment_per_call", "enrollment_trend_6m_vs_12m", "power_score_quartile"),
)


def block_order(columns) -> list:
    """Provider and territory columns first (as built), then the
    provider-level blocks in their fixed order."""
    late = [c for block in LATE_BLOCKS for c in block]
    present = set(columns)
    return [c for c in columns if c not in set(late)] + [c for c in late if c in present]


def feature_columns(table: DataFrame) -> list:
    """Numeric model features in table order (booleans and keys excluded)."""
    return [f.name for f in table.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in NON_FEATURES]
