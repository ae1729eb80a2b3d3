"""Score snapshots: the latest run, tiers, summaries and browsing.

A snapshot is the set of score rows of one ``run_id``; rows repeated within
a run are copies.  The latest snapshot is the greatest ``run_id`` (run ids
are ``YYYYMMDD_HHMMSS`` and sort in time order).  When score history is
stored partitioned by ``run_id``, the filter on the latest run id prunes the
scan to that one partition.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.functions.labels import prediction_label, risk_tier, three_level_tier, writer_label
from writerscope.functions.numeric import fixed_point_mean, r2, r4, round_half_even
from writerscope.operators.providers import distinct_providers
from writerscope.operators.ranking import with_positions

DETAIL_COLUMNS = ("hcp_segment", "territory_name", "region_name", "power_score")
RISK_TIERS = ("Very High", "High", "Medium", "Low")


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the greatest run id, one per provider."""
    latest = history.select(F.max("run_id")).scalar()
    return history.where(F.col("run_id") == latest).dropDuplicates(["hcp_id"])


def run_snapshot(history: DataFrame, run_id: str) -> DataFrame:
    return history.where(F.col("run_id") == F.lit(run_id)).dropDuplicates(["hcp_id"])


def with_details(snapshot: DataFrame, hcp: DataFrame, columns=DETAIL_COLUMNS) -> DataFrame:
    """Attach provider details by id (NULL for providers not in the table)."""
    details = distinct_providers(hcp).select("hcp_id", *columns)
    return snapshot.join(details, "hcp_id", "left")


def score_tiers(snapshot: DataFrame) -> DataFrame:
    """Predicted class, label, risk tier, confidence and confidence band."""
    p = F.col("probability")
    d = F.abs(p - 0.5)
    pred = F.when(p > 0.5, 1).otherwise(0)
    return snapshot.select(
        "hcp_id", "probability", pred.alias("prediction"), prediction_label(pred).alias("prediction_label"),
        risk_tier(p).alias("risk_tier"), round_half_even(200 * d, 1).alias("confidence"),
        F.when(d > 0.3, "High").when(d > 0.15, "Medium").otherwise("Low").alias("confidence_band"))


def score_summary(snapshot: DataFrame) -> DataFrame:
    """Counts and shares per predicted class and risk tier, with
    probability statistics repeated on every row."""
    p = F.col("probability")
    stats = snapshot.select(F.struct(
        F.count(F.lit(1)).alias("total"), fixed_point_mean(p, 4).alias("mean_p"), r4(F.median(p)).alias("median_p"),
        r4(F.stddev_samp(p)).alias("std_p"), r4(F.min(p)).alias("min_p"), r4(F.max(p)).alias("max_p"))).scalar()
    labelled = snapshot.select(F.when(p > 0.5, "1").otherwise("0").alias("_pred"), risk_tier(p).alias("_tier"))
    counts = labelled.select(F.inline(F.array(
        F.struct(F.lit("prediction").alias("dimension"), F.col("_pred").alias("value")),
        F.struct(F.lit("risk_tier").alias("dimension"), F.col("_tier").alias("value"))))
    ).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("providers"))
    grid_items = ([("prediction", v) for v in ("0", "1")] + [("risk_tier", t) for t in RISK_TIERS])
    grid = snapshot.sparkSession.createDataFrame(grid_items, "dimension string, value string")
    out = grid.join(counts, ["dimension", "value"], "left").withColumns({
        "providers": F.coalesce("providers", F.lit(0)).cast("bigint"), "_stats": stats})
    stats = F.col("_stats")
    return out.select(
        "dimension", "value", "providers", r2(F.col("providers") / stats["total"] * 100).alias("pct"),
        stats["total"].alias("total"), stats["mean_p"].alias("mean_p"), stats["median_p"].alias("median_p"),
        stats["std_p"].alias("std_p"), stats["min_p"].alias("min_p"), stats["max_p"].alias("max_p"))


def potential_bands(snapshot: DataFrame) -> DataFrame:
    p = F.col("probability")
    return snapshot.agg(F.count_if(p >= 0.7).alias("high"), F.count_if((p >= 0.4) & (p < 0.7)).alias("medium"),
                        F.count_if(p < 0.4).alias("low"))


def facet_values(snapshot: DataFrame, hcp: DataFrame) -> DataFrame:
    """Distinct non-null segments, regions and risk tiers of the snapshot."""
    rows = with_details(snapshot, hcp, ("hcp_segment", "region_name")).select(
        "hcp_segment", "region_name", risk_tier(F.col("probability")).alias("_tier"))
    facets = rows.select(F.inline(F.array(
        F.struct(F.lit("segment").alias("facet"), F.col("hcp_segment").alias("value")),
        F.struct(F.lit("region").alias("facet"), F.col("region_name").alias("value")),
        F.struct(F.lit("risk_tier").alias("facet"), F.col("_tier").alias("value")))))
    return facets.where(F.col("value").isNotNull()).distinct()


def top_providers(snapshot: DataFrame, hcp: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("probability").desc(), F.col("hcp_id").asc()]
    top = snapshot.select("hcp_id", "probability").orderBy(*order).limit(k)
    from pyspark.sql import Window
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "hcp_id", "probability")
    return with_details(ranked, hcp).select("rank", "hcp_id", "probability", *DETAIL_COLUMNS)


def top_scored_territories(snapshot: DataFrame, hcp: DataFrame, k: int = 10) -> DataFrame:
    from pyspark.sql import Window
    rows = snapshot.join(distinct_providers(hcp).select("hcp_id", "territory_name"), "hcp_id")
    per = (rows.where(F.col("territory_name").isNotNull()).groupBy("territory_name")
           .agg(F.count(F.lit(1)).alias("providers"), F.avg("probability").alias("_mean"),
                fixed_point_mean("probability", 4).alias("mean_probability")))
    order = [F.col("_mean").desc(), F.col("territory_name").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "territory_name", "providers",
                      "mean_probability")


def contains_text(col: F.Column, text: str) -> F.Column:
    """Case-insensitive literal substring test (no pattern syntax); NULL
    fields never match."""
    return F.coalesce(F.contains(F.lower(col), F.lit(text.lower())), F.lit(False))


def search_scores(snapshot: DataFrame, hcp: DataFrame, text: str) -> DataFrame:
    rows = with_details(snapshot, hcp, ("territory_name", "region_name"))
    hit = (contains_text(F.col("hcp_id"), text) | contains_text(F.col("territory_name"), text)
           | contains_text(F.col("region_name"), text))
    return rows.where(hit).select("hcp_id", "probability", "territory_name", "region_name")


SORTABLE = ("probability", "hcp_id", "hcp_segment", "territory_name", "region_name", "power_score", "risk_tier")


def browse_scores(snapshot: DataFrame, hcp: DataFrame, segment: str | None = None, region: str | None = None,
                  tier: str | None = None, min_probability: float | None = None, sort_by: str = "probability",
                  descending: bool = True, page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of the snapshot joined to provider details, filtered,
    sorted (NULLs last, then by id) and paged.  ``total_rows`` repeats the
    filtered row count on every row.  An unknown sort column falls back to
    probability."""
    rows = with_details(snapshot, hcp).withColumn("risk_tier", risk_tier(F.col("probability")))
    cond = F.lit(True)
    if segment is not None:
        cond = cond & contains_text(F.col("hcp_segment"), segment)
    if region is not None:
        cond = cond & contains_text(F.col("region_name"), region)
    if tier is not None:
        cond = cond & F.coalesce(F.col("risk_tier") == F.lit(tier), F.lit(False))
    if min_probability is not None:
        cond = cond & (F.col("probability") >= F.lit(min_probability))
    kept = rows.where(cond)
    total = kept.select(F.count(F.lit(1))).scalar()
    col = sort_by if sort_by in SORTABLE else "probability"
    key = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    page_rows = kept.orderBy(key, F.col("hcp_id").asc()).offset(max(page - 1, 0) * per_page).limit(per_page)
    return page_rows.select("hcp_id", "probability", "risk_tier", *DETAIL_COLUMNS, total.alias("total_rows"))


def export_table(snapshot: DataFrame, hcp: DataFrame) -> DataFrame:
    """Download table: predicted class, confidence and class probabilities
    as percent text with two decimals."""
    p = F.col("probability")
    rows = with_details(snapshot, hcp, ("hcp_segment", "territory_name"))

    def pct(x):
        return F.format_string("%.2f%%", x * 100)

    return rows.select("hcp_id", "hcp_segment", "territory_name",
                       F.when(p > 0.5, "Enroll").otherwise("No Enroll").alias("predicted"),
                       pct(F.greatest(p, 1 - p)).alias("confidence_pct"), pct(p).alias("enroll_pct"),
                       pct(1 - p).alias("no_enroll_pct"))


def lookup_provider(requested: DataFrame, hcp: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Resolve requested ids: professional id first, provider id second.

    ``requested`` has one column ``requested_id``.  Both lookups are joins
    on the id tables, so any number of ids resolve in one job.
    """
    providers = distinct_providers(hcp)
    by_prof = (providers.where(F.col("professional_id__c").isNotNull())
               .select(F.col("professional_id__c").cast("string").alias("requested_id"),
                       F.col("hcp_id").alias("_by_prof")).dropDuplicates(["requested_id"]))
    by_id = providers.select(F.col("hcp_id").cast("string").alias("requested_id"), F.col("hcp_id").alias("_by_id"))
    resolved = (requested.join(by_prof, "requested_id", "left").join(by_id, "requested_id", "left")
                .withColumn("hcp_id", F.coalesce("_by_prof", "_by_id")))
    scored = resolved.join(snapshot.select("hcp_id", "probability"), "hcp_id", "left")
    return scored.select("requested_id", F.col("hcp_id").isNotNull().alias("found"), "hcp_id", "probability",
                         three_level_tier(F.col("probability")).alias("tier"))


def labelled_scores(snapshot: DataFrame, hcp: DataFrame) -> DataFrame:
    """Snapshot providers present in the provider table, with the writer
    label and the 0.5-threshold prediction."""
    labels = distinct_providers(hcp).select("hcp_id", writer_label().alias("label"))
    return snapshot.join(labels, "hcp_id").select(
        "hcp_id", "label", "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))


def run_summary(history: DataFrame) -> DataFrame:
    """Per score run: providers, mean probability, share predicted to
    enroll, and the change in mean probability from the previous run."""
    from pyspark.sql import Window
    per_provider = history.dropDuplicates(["run_id", "hcp_id"])
    runs = per_provider.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("providers"), F.avg("probability").alias("_mean"),
        fixed_point_mean("probability", 4).alias("mean_probability"),
        F.avg(F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)).alias("_share"))
    # One row per run: a small aggregate, ordered in a single window.
    prev = F.lag("_mean").over(Window.orderBy("run_id"))
    return runs.select("run_id", "providers", "mean_probability",
                       r4("_share").alias("share_enroll"), r4(F.col("_mean") - prev).alias("mean_change"))


def tier_migration(history: DataFrame) -> DataFrame:
    """Risk-tier transitions between the previous and the latest run;
    providers present in only one run move from or to 'absent'."""
    runs = history.select("run_id").distinct()
    latest = runs.select(F.max("run_id")).scalar()
    previous = runs.where(F.col("run_id") < latest).select(F.max("run_id")).scalar()
    old = (history.where(F.col("run_id") == previous).dropDuplicates(["hcp_id"])
           .select("hcp_id", risk_tier(F.col("probability")).alias("from_tier")))
    new = (history.where(F.col("run_id") == latest).dropDuplicates(["hcp_id"])
           .select("hcp_id", risk_tier(F.col("probability")).alias("to_tier")))
    moves = old.join(new, "hcp_id", "full").select(
        F.coalesce("from_tier", F.lit("absent")).alias("from_tier"),
        F.coalesce("to_tier", F.lit("absent")).alias("to_tier"))
    return moves.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("providers"))


def territory_score_trend(history: DataFrame, hcp: DataFrame) -> DataFrame:
    """Per territory and score run: providers scored and their mean
    probability (exact, 4 places), with the change from the territory's
    previous run."""
    from pyspark.sql import Window
    runs = history.dropDuplicates(["run_id", "hcp_id"]).join(
        distinct_providers(hcp).select("hcp_id", "territory_name"), "hcp_id")
    per = (runs.where(F.col("territory_name").isNotNull()).groupBy("territory_name", "run_id")
           .agg(F.count(F.lit(1)).alias("providers"), fixed_point_mean("probability", 4).alias("mean_probability")))
    # Rows per territory are its runs: a small window.
    prev = F.lag("mean_probability").over(Window.partitionBy("territory_name").orderBy("run_id"))
    return per.withColumn("change", r4(F.col("mean_probability") - prev))


def territory_call_plan(snapshot: DataFrame, hcp: DataFrame, segment: str = "Potential Writer") -> DataFrame:
    """Each territory's providers of one segment, numbered from the most promising down.

    Positions are taken over all territories at once and counted from each
    territory's first, so a very large territory is not sorted by one task.
    """
    chosen = distinct_providers(hcp).where((F.col("hcp_segment") == segment) & F.col("territory_name").isNotNull())
    scored = snapshot.select("hcp_id", "probability", (-F.col("probability")).alias("_order")).join(
        chosen.select("hcp_id", "territory_name", "power_score", "total_calls"), "hcp_id")
    placed = with_positions(scored, ["territory_name", "_order", "hcp_id"])
    first = placed.groupBy("territory_name").agg(F.min("position").alias("_first"))
    return placed.join(first, "territory_name").select(
        "territory_name", (F.col("position") - F.col("_first") + 1).cast("int").alias("priority"), "hcp_id", "probability",
        risk_tier(F.col("probability")).alias("risk_tier"), "power_score", "total_calls")


def calibrated(snapshot: DataFrame, hcp: DataFrame) -> DataFrame:
    """Probabilities replaced by the share of writers observed at that level.

    An isotonic fit, so the order of providers never reverses.  It is made
    from one weighted row per distinct probability.
    """
    providers = distinct_providers(hcp).select("hcp_id", writer_label().alias("label"))
    scored = snapshot.select("hcp_id", "probability").join(providers, "hcp_id")
    levels = scored.groupBy("probability").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    fit = IsotonicRegression(featuresCol="probability", weightCol="weight", predictionCol="calibrated_probability").fit(levels)
    return fit.transform(scored).select("hcp_id", "probability", "calibrated_probability")
