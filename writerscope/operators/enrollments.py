"""Enrollment analytics over the long monthly KPI table.

An enrollment row is a KPI row named ``Enrollments``; its value is a count
and ``kpi_value_for__c`` names the pharmacy channel.  Duplicated extract
rows are counted as they are: each extract row is one reported figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from writerscope.functions.numeric import r2, r4, ratio
from writerscope.operators.providers import distinct_providers
from writerscope.operators.ranking import exact_medians

ENROLLMENTS = "Enrollments"


def kpi_rows(kpis: DataFrame, kpi_name: str = ENROLLMENTS) -> DataFrame:
    """Rows of one KPI (exact, case-sensitive name); pushed down to the scan."""
    return kpis.where(F.col("kpi_name__c") == F.lit(kpi_name))


def kpi_slice(kpis: DataFrame, kpi_name: str = ENROLLMENTS) -> DataFrame:
    """One KPI's rows with calendar parts of the month (weekday: Monday = 0)."""
    month = F.col("month_begin_date__c")
    return kpi_rows(kpis, kpi_name).select(
        F.col("territory_name__c").alias("territory_name"),
        F.col("kpi_value_for__c").alias("channel"),
        month.alias("month"),
        F.year(month).alias("year"),
        F.month(month).alias("month_of_year"),
        F.quarter(month).alias("quarter"),
        F.weekday(month).alias("weekday"),
        F.col("kpi_value__c").alias("value"),
    )


def latest_month(rows: DataFrame, month_col: str = "month_begin_date__c"):
    """The greatest month of ``rows`` as a scalar-subquery column."""
    return rows.select(F.max(month_col)).scalar()


def with_window_flags(rows: DataFrame, months=(6, 12), month_col: str = "month_begin_date__c") -> DataFrame:
    """Flag rows inside each trailing window, counted back from the greatest
    month of all ``rows``: month >= latest - n months (n + 1 month starts)."""
    with_latest = rows.withColumn("_latest", latest_month(rows, month_col))
    return with_latest.withColumns({
        f"_in_{n}m": F.col(month_col) >= F.add_months(F.col("_latest"), -n) for n in months
    }).drop("_latest")


def trailing_months(kpis: DataFrame, months=(6, 12)) -> DataFrame:
    """Per territory, sums and non-null counts over trailing month windows."""
    rows = with_window_flags(kpi_rows(kpis), months)
    v = F.col("kpi_value__c")
    aggs = []
    for n in months:
        aggs.append(F.coalesce(F.sum(F.when(F.col(f"_in_{n}m"), v)), F.lit(0.0)).alias(f"sum_{n}m"))
    for n in months:
        aggs.append(F.count(F.when(F.col(f"_in_{n}m"), v)).alias(f"rows_{n}m"))
    return (rows.where(F.col("territory_name__c").isNotNull())
            .groupBy(F.col("territory_name__c").alias("territory_name")).agg(*aggs))


def enrollment_stats(kpis: DataFrame) -> DataFrame:
    """Headline statistics of enrollment values (one row)."""
    e = kpi_rows(kpis)
    v = F.col("kpi_value__c")
    return e.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(v).alias("total"),
        r2(F.avg(v)).alias("mean"),
        r2(F.lit(exact_medians(e, ["kpi_value__c"])["kpi_value__c"]).cast("double")).alias("median"),
        r2(F.stddev_samp(v)).alias("std"),
        F.max(v).alias("max"),
        F.min("month_begin_date__c").alias("first_month"),
        F.max("month_begin_date__c").alias("last_month"),
        F.count_distinct("territory_name__c").alias("territories"),
    )


def zero_inflation(kpis: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Share of enrollment rows whose value is exactly zero."""
    e = kpi_rows(kpis)
    agg = e.agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("kpi_value__c") == 0).alias("zero_rows"))
    share = ratio(F.col("zero_rows"), F.col("rows"))
    return agg.select("rows", "zero_rows", r2(share * 100).alias("zero_pct"),
                      F.coalesce(share > threshold, F.lit(False)).alias("inflated"))


def channel_totals(kpis: DataFrame) -> DataFrame:
    """Per non-null channel (as given): unrounded sum, mean, std, count, max."""
    v = F.col("kpi_value__c")
    return (kpi_rows(kpis).where(F.col("kpi_value_for__c").isNotNull())
            .groupBy(F.col("kpi_value_for__c").alias("channel"))
            .agg(F.sum(v).alias("total"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.count(v).alias("rows"), F.max(v).alias("max")))


def channel_summary(kpis: DataFrame) -> DataFrame:
    """Per channel statistics and share of all enrollments (rounded to 2)."""
    totals = channel_totals(kpis)
    # One row per channel: a small aggregate, so a global window is cheap.
    grand = F.sum("total").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total") / grand * 100)
    return totals.select("channel", r2("total").alias("total"), r2("mean").alias("mean"),
                         r2("std").alias("std"), "rows", r2("max").alias("max"),
                         r2(share).alias("pct_of_total"), F.col("total").alias("_raw_total"))


def channel_concentration(kpis: DataFrame) -> DataFrame:
    """Herfindahl index of the rounded channel shares, class and top channel."""
    summary = channel_summary(kpis)
    top = summary.orderBy(F.col("_raw_total").desc(), F.col("channel").asc()).limit(1)
    hhi = summary.agg(r4(F.sum(F.pow(F.col("pct_of_total") / 100, 2))).alias("hhi")).withColumn(
        "_top", top.select(F.struct("channel", "pct_of_total")).scalar()).select(
        "hhi", F.col("_top.channel").alias("top_channel"), F.col("_top.pct_of_total").alias("top_share"))
    return hhi.select(
        "hhi",
        F.when(F.col("hhi") > 0.25, "Highly Concentrated").when(F.col("hhi") > 0.15, "Moderate")
         .otherwise("Diversified").alias("concentration"),
        "top_channel", "top_share",
        (F.col("top_share") > 50).alias("dominant"))


def monthly_trend(kpis: DataFrame) -> DataFrame:
    """Enrollment total and row count per month start."""
    return (kpi_rows(kpis).groupBy(F.col("month_begin_date__c").alias("month"))
            .agg(F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("rows")))


def seasonality(kpis: DataFrame) -> DataFrame:
    """Row-level mean enrollment value per month of year."""
    return (kpi_rows(kpis).groupBy(F.month("month_begin_date__c").alias("month_of_year"))
            .agg(F.avg("kpi_value__c").alias("mean_value"), F.count("kpi_value__c").alias("rows")))


def quarterly_trend(kpis: DataFrame, quarters: int = 16) -> DataFrame:
    """Totals of the latest ``quarters`` calendar quarters, labelled ``YYYY-Qn``."""
    start = F.trunc("month_begin_date__c", "quarter")
    totals = (kpi_rows(kpis).groupBy(start.alias("quarter_start"))
              .agg(F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("total")))
    latest = totals.orderBy(F.col("quarter_start").desc()).limit(quarters)
    return latest.select(
        F.concat(F.year("quarter_start").cast("string"), F.lit("-Q"),
                 F.quarter("quarter_start").cast("string")).alias("quarter_label"),
        "quarter_start", "total")


def year_month_matrix(kpis: DataFrame) -> DataFrame:
    """Year x month-of-year grid of totals; cells without rows stay NULL."""
    e = kpi_rows(kpis)
    cells = (e.groupBy(F.year("month_begin_date__c").alias("year"),
                       F.month("month_begin_date__c").alias("month_of_year"))
             .agg(F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("total")))
    grid = (cells.select("year").distinct()
            .select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year")))
    return grid.join(cells, ["year", "month_of_year"], "left")


def channel_mix_by_year(kpis: DataFrame) -> DataFrame:
    """Year x channel totals, zero for channels absent in a year."""
    e = kpi_rows(kpis).where(F.col("kpi_value_for__c").isNotNull())
    cells = (e.groupBy(F.year("month_begin_date__c").alias("year"),
                       F.col("kpi_value_for__c").alias("channel"))
             .agg(F.sum("kpi_value__c").alias("total")))
    # The distinct channels (a small categorical domain) as one array,
    # spread onto every year.
    channels = cells.select(F.collect_set("channel")).scalar()
    grid = cells.select("year").distinct().select("year", F.explode(channels).alias("channel"))
    return (grid.join(cells, ["year", "channel"], "left")
            .select("year", "channel", F.coalesce("total", F.lit(0.0)).alias("total")))


def _bin_start(b):
    return F.col("_lo") + (b - 1) * F.col("_w")


def value_histogram(values: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max with every bin kept.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    A value is placed by the computed edges themselves, so floating-point
    rounding of (v - lo) / w cannot move it across an edge.
    """
    v = F.col(value_col)
    present = values.where(v.isNotNull()).select(v.cast("double").alias("_v"))
    span = present.select(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                                   F.count(F.lit(1)).alias("n"))).scalar()
    lo0, hi0 = F.col("_span.lo"), F.col("_span.hi")
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    placed = present.withColumn("_span", span).withColumns({"_lo": lo, "_w": (hi - lo) / bins})
    raw = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(1)),
                  F.lit(bins))
    placed = placed.withColumn("_b0", raw)
    placed = placed.withColumn(
        "bin",
        F.when((F.col("_v") < _bin_start(F.col("_b0"))) & (F.col("_b0") > 1), F.col("_b0") - 1)
         .when((F.col("_v") >= _bin_start(F.col("_b0") + 1)) & (F.col("_b0") < bins), F.col("_b0") + 1)
         .otherwise(F.col("_b0")))
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = (present.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).withColumn("_span", span)
            .select(lo.alias("_lo"), ((hi - lo) / bins).alias("_w"),
                    F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    return (grid.join(counts, "bin", "left")
            .select("bin", _bin_start(F.col("bin")).alias("bin_start"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def enrollment_histogram(kpis: DataFrame, bins: int = 30) -> DataFrame:
    return value_histogram(kpi_rows(kpis), "kpi_value__c", bins)


def yoy_growth(kpis: DataFrame) -> DataFrame:
    """Yearly totals and fractional change from the previous year present."""
    years = (kpi_rows(kpis).groupBy(F.year("month_begin_date__c").alias("year"))
             .agg(F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("total")))
    # One row per year: a tiny aggregate, ordered in a single window.
    prev = F.lag("total").over(Window.orderBy("year"))
    return years.select("year", "total", ratio(F.col("total") - prev, prev).alias("growth"))


def territory_totals(kpis: DataFrame) -> DataFrame:
    """Enrollment total per non-null territory (0 when all values are NULL)."""
    return (kpi_rows(kpis).where(F.col("territory_name__c").isNotNull())
            .groupBy(F.col("territory_name__c").alias("territory_name"))
            .agg(F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("total")))


def territory_pareto(kpis: DataFrame) -> DataFrame:
    """Territories by descending total with the cumulative share of all."""
    totals = territory_totals(kpis)
    # One row per territory: an aggregate bounded by the territory list, so
    # a single ordered window is cheap.
    order = Window.orderBy(F.col("total").desc(), F.col("territory_name").asc())
    running = F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, 0))
    grand = F.sum("total").over(Window.partitionBy())
    out = totals.select("territory_name", "total", F.row_number().over(order).alias("rank"),
                        running.alias("_running"), grand.alias("_grand"))
    return out.select(
        "territory_name", "total", "rank",
        F.when(F.col("_grand") != 0, F.col("_running") / F.col("_grand") * 100).alias("cum_pct"),
        ((F.col("_running") - F.col("total")) < F.col("_grand") * 0.8).alias("in_first_80"))


def top_bottom_territories(kpis: DataFrame, k: int = 5) -> DataFrame:
    """The k territories with the greatest and the k with the smallest totals."""
    totals = territory_totals(kpis)
    top = totals.orderBy(F.col("total").desc(), F.col("territory_name").asc()).limit(k)
    bottom = totals.orderBy(F.col("total").asc(), F.col("territory_name").asc()).limit(k)
    top = top.select(F.lit("top").alias("side"), F.row_number().over(
        Window.orderBy(F.col("total").desc(), F.col("territory_name").asc())).alias("rank"),
        "territory_name", "total")
    bottom = bottom.select(F.lit("bottom").alias("side"), F.row_number().over(
        Window.orderBy(F.col("total").asc(), F.col("territory_name").asc())).alias("rank"),
        "territory_name", "total")
    return top.unionByName(bottom)


def territory_series(kpis: DataFrame, lags=(1, 2, 3, 6), spans=(3, 6, 12)) -> DataFrame:
    """Monthly enrollment series per territory with lagged, rolling and cumulative totals.

    A series runs without gaps from the territory's first enrollment row to
    the latest month of the whole table.  Lags before the first month and
    means over more months than the series has are NULL.
    """
    rows = kpi_rows(kpis).select(F.col("territory_name__c").alias("territory_name"),
                                 F.trunc("month_begin_date__c", "month").alias("month"), "kpi_value__c")
    named = rows.where("territory_name IS NOT NULL")
    months = (named.groupBy("territory_name").agg(F.min("month").alias("first")).withColumn("last", latest_month(rows, "month"))
              .select("territory_name", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    totals = named.groupBy("territory_name", "month").agg(F.sum("kpi_value__c").alias("total"))
    series = months.join(totals, ["territory_name", "month"], "left").select(
        "territory_name", "month", F.coalesce("total", F.lit(0.0)).alias("total"))
    # A territory has one row per month, however many extract rows it has.
    ordered = Window.partitionBy("territory_name").orderBy("month")

    def mean(n):
        last_n = ordered.rowsBetween(1 - n, 0)
        return F.when(F.count(F.lit(1)).over(last_n) == n, F.avg("total").over(last_n))

    return series.select(
        "territory_name", "month", "total", *[F.lag("total", n).over(ordered).alias(f"lag_{n}") for n in lags],
        *[mean(n).alias(f"mean_{n}m") for n in spans],
        F.sum("total").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"))


def spread_histogram(values: DataFrame, measure: str, bins: int) -> DataFrame:
    """Equal-width histogram of the column ``value``, with its mean and median on every bin.

    The greatest value falls in the last bin; if all values are equal, the
    bins reach half a unit to both sides.  Without values there are no rows.
    """
    values = values.where("value IS NOT NULL").select(F.col("value").cast("double"))
    lo, hi, mean = values.agg(F.min("value"), F.max("value"), F.avg("value")).first()
    numbers = values.sparkSession.range(1, 1 if lo is None else bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None or lo == hi:
        lo, hi = (lo or 0.0) - 0.5, (hi or 0.0) + 0.5
    place = F.floor(bins * (F.col("value") - lo) / (hi - lo)).cast("int") + 1
    counts = values.groupBy(F.least(place, F.lit(bins)).alias("bin")).count()
    width = (hi - lo) / bins
    return numbers.join(counts, "bin", "left").select(
        F.lit(measure).alias("measure"), "bin", (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"), F.coalesce("count", F.lit(0)).alias("count"),
        F.lit(mean).cast("double").alias("mean"), F.lit(exact_medians(values, ["value"])["value"]).cast("double").alias("median"))


def activity_histograms(kpis: DataFrame, hcp: DataFrame) -> DataFrame:
    """How enrollments spread over territories and calls over providers."""
    territories = kpi_rows(kpis).where("territory_name__c IS NOT NULL").groupBy("territory_name__c").agg(
        F.coalesce(F.sum("kpi_value__c"), F.lit(0.0)).alias("value"))
    calls = distinct_providers(hcp).select(F.col("total_calls").alias("value"))
    return spread_histogram(territories, "territory_enrollments", 30).union(spread_histogram(calls, "total_calls", 50))
