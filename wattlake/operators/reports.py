"""Energy profiles, grids and summaries of the curated job table.

Medians and other quantiles use the skew-safe exact quantile helper, so a
dominant site or repository is never gathered into one task.  Zero-filled
grids are Spark pivots on the dimension values that occur (the value list
is bounded by the dimension's cardinality) and are returned as long rows.
Calendar spines are generated from the first and last day, one row per day
or week of the span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.ordering import grouped_quantiles
from wattlake.functions.joins import null_safe_join
from wattlake.operators.stored import COMPONENT_COLS

E = "total_energy_j"
COMPONENT_NAMES = ("cpu", "ram", "sd", "nic", "gpu")


def energy_profile(df: DataFrame, by: Sequence[str], places: int | None = 3,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """Sum, mean, median, sample deviation and count of energy per group."""
    by = list(by)
    stats = df.groupBy(*by).agg(F.sum(E).alias("total_j"), F.avg(E).alias("avg_j"),
                                F.stddev_samp(E).alias("std_j"),
                                F.count(F.lit(1)).alias("job_runs"), *extra)
    medians = grouped_quantiles(df, by, E, {"median_j": 0.5})
    out = null_safe_join(stats, medians, by, "left")
    if places is not None:
        for c in ("total_j", "avg_j", "median_j", "std_j"):
            out = out.withColumn(c, F.bround(c, places))
    return out


def site_stats(clean: DataFrame) -> DataFrame:
    return energy_profile(clean, ["site"]).select(
        "site", "total_j", "avg_j", "median_j", "std_j", "job_runs")


def arch_stats(clean: DataFrame) -> DataFrame:
    return energy_profile(clean.where(F.col("arch").isNotNull()), ["arch"]).select(
        "arch", "total_j", "avg_j", "median_j", "job_runs")


def _dominant(sums: Sequence[Column], names: Sequence[str]) -> Column:
    top = F.greatest(*sums)
    expr = None
    for s, n in zip(sums, names):
        expr = F.when(s == top, F.lit(n)) if expr is None else expr.when(s == top, F.lit(n))
    return expr


def _with_total(df: DataFrame, col: str, out: str) -> DataFrame:
    total = df.agg(F.sum(col).alias(out))
    return df.crossJoin(F.broadcast(total))


def project_summary(clean: DataFrame) -> DataFrame:
    """Per repository profile, share, joules per run, dominant component, CV band."""
    extra = [F.avg("duration_s").alias("avg_duration")] + [
        F.sum(c).alias(f"_sum_{c}") for c in COMPONENT_COLS]
    prof = energy_profile(clean, ["repo_name"], extra=extra)
    prof = prof.withColumn("avg_duration", F.bround("avg_duration", 3))
    prof = _with_total(prof, "total_j", "_all")
    cv = F.bround(F.col("std_j") / (F.col("avg_j") + 1e-9), 3)
    return (prof.withColumn("j_per_run", F.bround(F.col("total_j") / F.col("job_runs"), 3))
                .withColumn("energy_share_pct", F.bround(
                    F.try_divide(F.col("total_j") * 100.0, F.col("_all")), 2))
                .withColumn("cv", cv)
                .withColumn("cv_band", F.when(F.col("cv") > 1, "high")
                            .when(F.col("cv") > 0.5, "medium").otherwise("low"))
                .withColumn("dominant_component", _dominant(
                    [F.col(f"_sum_{c}") for c in COMPONENT_COLS], COMPONENT_NAMES))
                .select("repo_name", "total_j", "avg_j", "median_j", "std_j", "job_runs",
                        "avg_duration", "j_per_run", "energy_share_pct", "cv", "cv_band",
                        "dominant_component"))


def category_summary(clean: DataFrame) -> DataFrame:
    prof = energy_profile(clean, ["category"],
                          extra=[F.countDistinct("repo_name").alias("n_projects")])
    prof = _with_total(prof, "total_j", "_all")
    return (prof.withColumn("energy_share_pct", F.bround(
                    F.try_divide(F.col("total_j") * 100.0, F.col("_all")), 2))
                .withColumn("j_per_run", F.bround(F.col("total_j") / F.col("job_runs"), 3))
                .select("category", "total_j", "avg_j", "median_j", "std_j", "job_runs",
                        "n_projects", "energy_share_pct", "j_per_run"))


def component_breakdown(clean: DataFrame) -> DataFrame:
    """Energy and component sums per repo and per category, with shares."""
    levels = F.explode(F.array(
        F.struct(F.lit("repo").alias("level"), F.col("repo_name").alias("group")),
        F.struct(F.lit("category").alias("level"), F.col("category").alias("group"))))
    long = clean.select(levels.alias("_l"), E, *COMPONENT_COLS)
    sums = long.groupBy(F.col("_l.level").alias("level"), F.col("_l.group").alias("group")).agg(
        F.sum(E).alias("total_j"), *[F.sum(c).alias(c) for c in COMPONENT_COLS])
    comp_total = sum((F.col(c) for c in COMPONENT_COLS[1:]), F.col(COMPONENT_COLS[0]))
    out = sums
    for c, n in zip(COMPONENT_COLS, COMPONENT_NAMES):
        out = out.withColumn(f"{n}_share_pct", F.try_divide(
            F.col(c) * 100.0, F.when(comp_total != 0, comp_total)))
    return out


def component_share(components: DataFrame) -> DataFrame:
    sums = components.groupBy("component").agg(F.sum(E).alias("energy_j"))
    sums = _with_total(sums, "energy_j", "_all")
    return sums.select("component", "energy_j", F.try_divide(
        F.col("energy_j") * 100.0, F.when(F.col("_all") != 0, F.col("_all"))).alias("share_pct"))


def full_grid(df: DataFrame, row: str, col: str, value: Column, out: str,
              col_type: str | None = None) -> DataFrame:
    """``value`` for every pair of a row and a column value that occur, 0 where they never meet.

    Null is a value like any other, and labels that differ only in case stay apart.
    """
    cells = df.groupBy(row, col).agg(value.alias(out))
    # Both lists are short: labels, not rows.
    grid = cells.select(row).distinct().crossJoin(cells.select(col).distinct())
    long = null_safe_join(grid, cells, [row, col], "left").withColumn(out, F.coalesce(F.col(out).cast("double"), F.lit(0.0)))
    return long.withColumn(col, F.col(col).cast(col_type)) if col_type else long


def site_source_pivot(clean: DataFrame) -> DataFrame:
    known = clean.where(F.col("measurement_src").isin("ebpf", "process")).withColumnRenamed(
        "measurement_src", "source")
    return full_grid(known, "site", "source", F.avg(E), "avg_j").select("site", "source", "avg_j")


def job_component_pivot(components: DataFrame) -> DataFrame:
    w = F.col("avg_power_w")
    finite = F.when(w.isNull() | F.isnan(w) | (F.abs(w) == float("inf")), F.lit(0.0)).otherwise(w)
    return full_grid(components.withColumn("avg_power_w", finite), "job_name", "component",
                     F.avg("avg_power_w"), "avg_w")


def month_category_pivot(clean: DataFrame) -> DataFrame:
    return full_grid(clean, "month", "category", F.sum(E), "total_j")


def hour_site_pivot(clean: DataFrame, month_number: int = 6) -> DataFrame:
    rows = clean.where(F.month("date") == month_number)
    return full_grid(rows, "hour", "site", F.sum(E), "total_j")


def job_hour_pivot(clean: DataFrame) -> DataFrame:
    return full_grid(clean, "job_name", "hour", F.avg(E), "avg_j", col_type="int")


def category_site_pivot(clean: DataFrame) -> DataFrame:
    return full_grid(clean, "category", "site", F.sum(E), "total_j")


def compare_months(clean: DataFrame, a: int = 4, b: int = 5) -> DataFrame:
    """Mean energy of every job in two month numbers; empty if either has no rows."""
    m = F.month("date")
    per_job = clean.groupBy("job_name").agg(
        F.avg(F.when(m == a, F.col(E))).alias("mean_a"),
        F.avg(F.when(m == b, F.col(E))).alias("mean_b"))
    present = clean.agg(F.count_if(m == a).alias("_na"), F.count_if(m == b).alias("_nb"))
    return (per_job.crossJoin(F.broadcast(present))
                   .where((F.col("_na") > 0) & (F.col("_nb") > 0))
                   .select("job_name", "mean_a", "mean_b"))


def day_spine(bounds: DataFrame, start: str, end: str, step: str = "1 day",
              out: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end`` of a one-row frame."""
    return bounds.where(F.col(start).isNotNull()).select(F.explode(F.sequence(
        F.col(start), F.col(end), F.expr(f"INTERVAL {step}"))).alias(out))


def month_drilldown(clean: DataFrame, month_number: int = 6, top_repos: int = 8) -> DataFrame:
    rows = clean.where(F.month("date") == month_number)
    total = rows.agg(F.sum(E).alias("total_j")).where(F.col("total_j").isNotNull()).select(
        F.lit("total").alias("section"), F.lit("all").alias("label"), "total_j")
    daily = rows.groupBy(F.to_date("date").alias("day")).agg(F.sum(E).alias("total_j"))
    bounds = rows.agg(F.min(F.to_date("date")).alias("lo"), F.max(F.to_date("date")).alias("hi"))
    spine = day_spine(bounds, "lo", "hi")
    days = (spine.join(daily, "day", "left")
                 .select(F.lit("day").alias("section"), F.date_format("day", "yyyy-MM-dd").alias("label"),
                         F.coalesce(F.col("total_j"), F.lit(0.0)).alias("total_j")))
    repos = (rows.groupBy("repo_name").agg(F.sum(E).alias("total_j"))
                 .orderBy(F.desc("total_j"), F.asc("repo_name")).limit(top_repos)
                 .select(F.lit("repo").alias("section"), F.col("repo_name").alias("label"), "total_j"))
    triggers = (rows.where(F.col("trigger").isNotNull()).groupBy("trigger").agg(F.sum(E).alias("total_j"))
                    .select(F.lit("trigger").alias("section"), F.col("trigger").alias("label"), "total_j"))
    cats = (rows.groupBy("category").agg(F.sum(E).alias("total_j"))
                .select(F.lit("category").alias("section"), F.col("category").alias("label"), "total_j"))
    return total.unionByName(days).unionByName(repos).unionByName(triggers).unionByName(cats)


def resample_daily(clean: DataFrame) -> DataFrame:
    daily = clean.groupBy(F.to_date("date").alias("day")).agg(F.sum(E).alias("total_j"))
    bounds = clean.agg(F.min(F.to_date("date")).alias("lo"), F.max(F.to_date("date")).alias("hi"))
    return (day_spine(bounds, "lo", "hi").join(daily, "day", "left")
            .select("day", F.coalesce(F.col("total_j"), F.lit(0.0)).alias("total_j")))


def _week_end(ts: Column) -> Column:
    return F.date_add(F.to_date(F.date_trunc("week", ts)), 6)


def resample_weekly(clean: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks labelled by their Sunday, empty weeks kept."""
    weekly = clean.groupBy(_week_end(F.col("date")).alias("week_end")).agg(
        F.sum(E).alias("total_j"), F.avg(E).alias("avg_j"), F.count(F.lit(1)).alias("count"))
    bounds = clean.agg(F.min(_week_end(F.col("date"))).alias("lo"),
                       F.max(_week_end(F.col("date"))).alias("hi"))
    spine = day_spine(bounds, "lo", "hi", "7 days", "week_end")
    return (spine.join(weekly, "week_end", "left")
                 .select("week_end", F.coalesce(F.col("total_j"), F.lit(0.0)).alias("total_j"), "avg_j",
                         F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def weekly_by_repo(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("repo_name").isNotNull())
                 .groupBy(F.date_trunc("week", F.col("date")).alias("week_start"), "repo_name")
                 .agg(F.sum(E).alias("total_j")))


def monthly_energy_delta(clean: DataFrame) -> DataFrame:
    """Monthly totals and the percent change from the previous month with data.

    The window runs over the monthly aggregate, one row per month.
    """
    monthly = clean.groupBy("month").agg(F.sum(E).alias("total_j"))
    prev = F.lag("total_j").over(Window.orderBy("month"))
    return monthly.withColumn("delta_pct", F.bround(F.try_divide(
        (F.col("total_j") - prev) * 100.0, F.when(prev != 0, prev)), 1))


def top_jobs_by_mean(clean: DataFrame, k: int = 10) -> DataFrame:
    return (clean.groupBy("job_name").agg(F.avg(E).alias("mean_j"), F.stddev_samp(E).alias("std_j"),
                                          F.count(F.lit(1)).alias("runs"))
                 .orderBy(F.desc("mean_j"), F.asc("job_name")).limit(k))


def top_jobs_by_median(clean: DataFrame, k: int = 8) -> DataFrame:
    medians = grouped_quantiles(clean, ["job_name"], E, {"median_j": 0.5})
    return medians.orderBy(F.desc("median_j"), F.asc("job_name")).limit(k)


def site_efficiency(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("site").agg(F.sum(E).alias("total_j"), F.count(F.lit(1)).alias("jobs"))
                 .withColumn("j_per_job", F.bround(F.col("total_j") / F.col("jobs"), 3))
                 .orderBy(F.asc("j_per_job"), F.asc("site")))


def run_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("jobs"), (F.sum(E) / 1000.0).alias("total_kj"),
        F.countDistinct("site").alias("sites"),
        F.to_date(F.min("date")).alias("first_day"), F.to_date(F.max("date")).alias("last_day"),
        F.try_divide(F.count_if(F.col("measurement_src") == "ebpf") * 100.0,
                     F.count(F.lit(1))).alias("ebpf_pct"))


def energy_summary(clean: DataFrame) -> DataFrame:
    """Energy by site, category, source and month, as exported for sharing."""
    return (clean.groupBy("site", "category", "measurement_src",
                          F.date_format("date", "yyyy-MM").alias("month"))
                 .agg(F.sum(E).alias("total_j"), F.avg(E).alias("avg_j"),
                      F.count(F.lit(1)).alias("jobs")))


def optimization_report(clean: DataFrame) -> DataFrame:
    """Key findings as (finding, subject, value) rows."""
    by_job = clean.groupBy("job_name").agg(F.sum(E).alias("s"))
    by_repo = clean.groupBy("repo_name").agg(F.sum(E).alias("s"))
    totals = clean.agg(
        F.sum(E).alias("_all"), *[F.sum(c).alias(f"_{c}") for c in COMPONENT_COLS],
        F.count_if(F.col("zero_suspect")).alias("_suspects"),
        F.sort_array(F.collect_set(F.when(F.col("zero_suspect"), F.col("repo_name")))).alias("_srepos"),
        F.try_divide(F.count_if(F.col("measurement_src") == "ebpf") * 100.0,
                     F.count(F.lit(1))).alias("_ebpf"))
    top_job = by_job.orderBy(F.desc("s"), F.asc("job_name")).limit(1)
    top_repo = by_repo.orderBy(F.desc("s"), F.asc("repo_name")).limit(1)
    job_row = top_job.crossJoin(F.broadcast(totals)).select(
        F.lit("costliest_job").alias("finding"), F.col("job_name").alias("subject"),
        F.try_divide(F.col("s") * 100.0, F.col("_all")).alias("value"))
    repo_row = top_repo.select(F.lit("costliest_repo").alias("finding"),
                               F.col("repo_name").alias("subject"), F.col("s").alias("value"))
    sums = [F.col(f"_{c}") for c in COMPONENT_COLS]
    comp_total = sum(sums[1:], sums[0])
    comp_row = totals.select(F.lit("dominant_component").alias("finding"),
                             _dominant(sums, COMPONENT_NAMES).alias("subject"),
                             F.try_divide(F.greatest(*sums) * 100.0, comp_total).alias("value"))
    zero_row = totals.where(F.col("_suspects") > 0).select(
        F.lit("zero_suspects").alias("finding"), F.array_join("_srepos", ",").alias("subject"),
        F.col("_suspects").cast("double").alias("value"))
    ebpf_row = totals.where(F.col("_ebpf") < 50).select(
        F.lit("ebpf_coverage_low").alias("finding"), F.lit("ebpf").alias("subject"),
        F.col("_ebpf").alias("value"))
    return job_row.unionByName(repo_row).unionByName(comp_row).unionByName(zero_row).unionByName(ebpf_row)
