"""Reporting views and dashboard panel queries over stored rows.

Each function takes prepared rows (``valid_jobs``, ``valid_components``,
``valid_pipelines`` or the ingestion log) and returns a lazy aggregate.
Time-windowed panels take ``as_of`` instead of reading the wall clock; the
bound is strict (``date > as_of - window``) with no upper bound.  Every
aggregation is a hash aggregate with a map-side partial step, so hot keys
are combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.joins import null_safe_join
from wattlake.functions.validation import SUSPECT_MIN_DURATION_S

# Grams of CO2 per joule used for the CO2 equivalent (839 g/kWh).
CO2_G_PER_J = 0.000233
DEFAULT_REPO = "org_core-services"
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def ts_literal(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def since(col: str, as_of: dt.datetime | str, days: int = 0, hours: int = 0) -> Column:
    """``col > as_of - interval``: the dashboards' look-back filter."""
    return F.col(col) > (ts_literal(as_of) - F.make_dt_interval(F.lit(days), F.lit(hours)))


def day(col: str = "date") -> Column:
    return F.date_trunc("day", F.col(col))


def daily_energy_by_site(jobs: DataFrame) -> DataFrame:
    """Energy per UTC day, site and architecture (null arch taken as x86_64)."""
    return (jobs.groupBy(day().alias("day"), "site", F.col("arch_norm").alias("arch"))
                .agg(F.sum("total_energy_j").alias("total_j"),
                     F.avg("total_energy_j").alias("avg_j"),
                     F.count(F.lit(1)).alias("job_runs"),
                     F.sum("duration_s").alias("total_duration_s")))


def energy_by_measurement(jobs: DataFrame) -> DataFrame:
    return (jobs.groupBy(day().alias("day"), "site", "measurement_src")
                .agg(F.sum("total_energy_j").alias("total_j"),
                     F.count(F.lit(1)).alias("job_runs")))


JOB_GROUP = ("job_name", "repo_name", "site", "category", "measurement_src")


def job_energy_ranking(jobs: DataFrame) -> DataFrame:
    """Totals per job group, largest first."""
    return (jobs.groupBy(*JOB_GROUP)
                .agg(F.sum("total_energy_j").alias("total_j"),
                     F.avg("total_energy_j").alias("avg_j"),
                     F.avg("duration_s").alias("avg_duration_s"),
                     F.count(F.lit(1)).alias("runs"))
                .orderBy(F.desc("total_j"), *[F.asc(c) for c in JOB_GROUP]))


def top_jobs_by_total(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The head of the ranking, rounded for display."""
    ranked = job_energy_ranking(jobs).limit(k)
    return ranked.select(*JOB_GROUP,
                         F.round("total_j", 2).alias("total_j"),
                         F.round("avg_j", 3).alias("avg_j"),
                         F.round("avg_duration_s", 1).alias("avg_dur_s"),
                         "runs", F.col("total_j").alias("_order")).orderBy(
        F.desc("_order"), *[F.asc(c) for c in JOB_GROUP]).drop("_order")


def component_energy_daily(components: DataFrame) -> DataFrame:
    """Energy and mean power per day, site, job and component.

    ``samples`` is the number of rows, not a sum of sample counts.
    """
    return (components.groupBy(day().alias("day"), "site", "job_name", "component")
                      .agg(F.sum("total_energy_j").alias("total_j"),
                           F.avg("avg_power_w").alias("avg_power_w"),
                           F.count(F.lit(1)).alias("samples")))


def monthly_job_energy(jobs: DataFrame) -> DataFrame:
    keys = ("repo_name", "project_name", "category", "site", "job_name", "measurement_src")
    return (jobs.groupBy(F.date_trunc("month", F.col("date")).alias("month"), *keys)
                .agg(F.sum("total_energy_j").alias("total_j"),
                     F.avg("total_energy_j").alias("avg_j"),
                     F.avg("cpu_j").alias("avg_cpu_j"),
                     F.avg("ram_j").alias("avg_ram_j"),
                     F.avg("gpu_j").alias("avg_gpu_j"),
                     F.avg("sd_j").alias("avg_sd_j"),
                     F.avg("nic_j").alias("avg_nic_j"),
                     F.avg("duration_s").alias("avg_duration_s"),
                     F.count(F.lit(1)).alias("runs")))


def job_structure_evolution(jobs: DataFrame) -> DataFrame:
    return (jobs.groupBy(day().alias("day"), "repo_name")
                .agg(F.countDistinct("job_name").alias("distinct_jobs"),
                     F.count(F.lit(1)).alias("total_runs"),
                     F.sum("total_energy_j").alias("total_j"),
                     F.avg("total_energy_j").alias("avg_j"),
                     F.avg("duration_s").alias("avg_duration_s")))


def approx_daily_distinct_jobs(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct jobs per day and repo with a HyperLogLog++ sketch.

    The sketch merges map-side, so the count never needs the set of job
    names of a day in one place.
    """
    return (jobs.groupBy(day().alias("day"), "repo_name")
                .agg(F.approx_count_distinct("job_name", rsd).alias("approx_distinct_jobs"),
                     F.count(F.lit(1)).alias("total_runs")))


def energy_kpis(jobs: DataFrame, as_of=DEFAULT_AS_OF, factor: float = CO2_G_PER_J,
                days: int = 30) -> DataFrame:
    """Headline figures over the look-back window, with the CO2 equivalent."""
    recent = jobs.where(since("date", as_of, days))
    return recent.agg(F.sum("total_energy_j").alias("total_j"),
                      F.round(F.avg("total_energy_j"), 3).alias("avg_j"),
                      F.count(F.lit(1)).alias("jobs"),
                      F.round(F.sum("total_energy_j") * F.lit(factor), 4).alias("co2_g"))


def ebpf_coverage(jobs: DataFrame) -> DataFrame:
    ebpf = F.count_if(F.col("measurement_src") == "ebpf")
    return jobs.agg(F.round(F.try_divide(ebpf * 100.0, F.count(F.lit(1))), 1).alias("ebpf_pct"))


def site_totals(jobs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return (jobs.where(since("date", as_of, days)).groupBy("site")
                .agg(F.sum("total_energy_j").alias("total_j"))
                .orderBy(F.desc("total_j"), F.asc("site")))


def daily_site_trend(jobs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Rows of the daily site view whose day lies in the window.

    The filter on the truncated day is pushed below the aggregation by
    filtering rows whose day qualifies.
    """
    daily = daily_energy_by_site(jobs.where(day() > (ts_literal(as_of) - F.make_dt_interval(F.lit(days)))))
    return daily.select("day", "site", "arch", "total_j").orderBy("day", "site", "arch")


def energy_by_arch(jobs: DataFrame) -> DataFrame:
    """Energy per architecture as stored; rows without one are left out."""
    return (jobs.where(F.col("arch").isNotNull() & (F.col("arch") != ""))
                .groupBy("arch").agg(F.sum("total_energy_j").alias("energy_j"))
                .orderBy(F.desc("energy_j"), F.asc("arch")))


def measurement_comparison(jobs: DataFrame, known_only: bool = False) -> DataFrame:
    df = jobs.where(F.col("measurement_src") != "unknown") if known_only else jobs
    return (df.groupBy(F.col("measurement_src").alias("source"))
              .agg(F.round(F.avg("total_energy_j"), 3).alias("avg_energy_j"),
                   F.count(F.lit(1)).alias("job_count"))
              .orderBy(F.desc("avg_energy_j"), F.asc("source")))


def measurement_trend(jobs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return (jobs.where(since("date", as_of, days))
                .groupBy(day().alias("day"), F.col("measurement_src").alias("source"))
                .agg(F.avg("total_energy_j").alias("avg_j")))


def component_trend(components: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily energy per component over the window, summed over sites and jobs."""
    recent = components.where(day() > (ts_literal(as_of) - F.make_dt_interval(F.lit(days))))
    return (component_energy_daily(recent).groupBy("day", "component")
            .agg(F.sum("total_j").alias("energy_j")))


def component_power_by_job(components: DataFrame) -> DataFrame:
    return (components.groupBy("job_name", "component")
                      .agg(F.round(F.avg("avg_power_w"), 3).alias("avg_w"))
                      .orderBy("job_name", "component"))


def monthly_category_energy(jobs: DataFrame) -> DataFrame:
    """Energy per month and category, summed from the monthly job view."""
    monthly = monthly_job_energy(jobs)
    return (monthly.groupBy(F.date_format("month", "yyyy-MM").alias("month"), "category")
                   .agg(F.round(F.sum("total_j"), 2).alias("energy_j"))
                   .orderBy("month", "category"))


def job_daily_trend(jobs: DataFrame, repo: str = DEFAULT_REPO, as_of=DEFAULT_AS_OF,
                    days: int = 90) -> DataFrame:
    return (jobs.where((F.col("repo_name") == repo) & since("date", as_of, days))
                .groupBy(day().alias("day"), "job_name")
                .agg(F.avg("total_energy_j").alias("avg_j"),
                     F.avg("duration_s").alias("avg_dur_s")))


def component_power_trend(components: DataFrame, repo: str = DEFAULT_REPO,
                          as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    return (components.where((F.col("repo_name") == repo) & since("date", as_of, days))
                      .groupBy(day().alias("day"), "component")
                      .agg(F.avg("avg_power_w").alias("avg_w")))


def energy_by_trigger(jobs: DataFrame, repo: str = DEFAULT_REPO) -> DataFrame:
    """Energy per trigger as typed; a missing trigger is shown as auto."""
    return (jobs.where(F.col("repo_name") == repo)
                .groupBy(F.coalesce(F.col("trigger"), F.lit("auto")).alias("trigger_type"))
                .agg(F.sum("total_energy_j").alias("energy_j"))
                .orderBy(F.desc("energy_j"), F.asc("trigger_type")))


def dimension_values(stored: DataFrame, repo: str = DEFAULT_REPO) -> DataFrame:
    """Distinct picker values: sites, categories, repos and one repo's jobs."""
    parts = [
        stored.select(F.lit("site").alias("dimension"), F.col("site").alias("value")),
        stored.select(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        stored.select(F.lit("repo").alias("dimension"), F.col("repo_name").alias("value")),
        stored.where(F.col("repo_name") == repo)
              .select(F.lit("job").alias("dimension"), F.col("job_name").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def value_counts(stored: DataFrame) -> DataFrame:
    """Rows and share of rows per measurement source and per architecture."""
    pairs = stored.select(F.explode(F.array(
        F.struct(F.lit("measurement_src").alias("dimension"), F.col("measurement_src").alias("value")),
        F.struct(F.lit("arch").alias("dimension"), F.col("arch_norm").alias("value")),
    )).alias("p")).select("p.*")
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("dimension"))
    return counts.withColumn("share_pct", F.col("rows") * 100.0 / total)


def zero_suspects_daily(stored: DataFrame, repo: str = DEFAULT_REPO, as_of=DEFAULT_AS_OF,
                        days: int = 90) -> DataFrame:
    """Daily count of zero readings on jobs that ran over 10 s, valid or not."""
    suspect = ((F.col("repo_name") == repo) & since("date", as_of, days)
               & (F.col("total_energy_j") == 0) & (F.col("duration_s") > 10))
    return (stored.where(suspect).groupBy(day().alias("day"))
                  .agg(F.count(F.lit(1)).alias("suspect_count")))


def weekly_energy_delta(jobs: DataFrame) -> DataFrame:
    """Weekly totals with the change from the previous observed week.

    The window runs over the weekly aggregate (one row per week), which is
    tiny, so an unpartitioned window is safe here.
    """
    weekly = (jobs.groupBy(F.date_trunc("week", F.col("date")).alias("week_start"))
                  .agg(F.sum("total_energy_j").alias("total_j")))
    prev = F.lag("total_j").over(Window.orderBy("week_start"))
    return (weekly.withColumn("prev_j", prev)
                  .withColumn("delta_pct", F.round(F.try_divide(
                      (F.col("total_j") - F.col("prev_j")) * 100.0,
                      F.when(F.col("prev_j") != 0, F.col("prev_j"))), 2)))


def top_branches(jobs: DataFrame, repo: str = DEFAULT_REPO, k: int = 10) -> DataFrame:
    return (jobs.where(F.col("repo_name") == repo).groupBy("branch")
                .agg(F.round(F.sum("total_energy_j"), 2).alias("total_j"),
                     F.count(F.lit(1)).alias("runs"))
                .orderBy(F.desc("total_j"), F.asc_nulls_last("branch")).limit(k))


def co2_by_site(jobs: DataFrame, as_of=DEFAULT_AS_OF, factor: float = CO2_G_PER_J, days: int = 30) -> DataFrame:
    """Energy of each site over the look-back window, and its CO2 equivalent in grams."""
    totals = jobs.where(since("date", as_of, days)).groupBy("site").agg(F.sum("total_energy_j").alias("total_j"))
    return totals.withColumn("co2_g", F.round(F.col("total_j") * F.lit(factor), 4))


def filtered_overview(jobs: DataFrame, sites: Sequence[str] = (), categories: Sequence[str] = (), repos: Sequence[str] = (),
                      as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Energy in total and per day, site, category, repository and job, for what the pickers select.

    An empty list selects everything.
    """
    chosen = jobs.where(since("date", as_of, days))
    for column, values in (("site", sites), ("category", categories), ("repo_name", repos)):
        if values:
            chosen = chosen.where(F.col(column).isin(*values))
    label = {"total": F.lit("all"), "day": F.date_format("date", "yyyy-MM-dd"), "site": F.col("site"),
             "category": F.col("category"), "repo": F.col("repo_name"), "job": F.col("job_name")}
    sections = F.array(*[F.struct(F.lit(name).alias("section"), value.cast("string").alias("label"))
                         for name, value in label.items()])
    return (chosen.select("total_energy_j", F.explode(sections).alias("s")).groupBy("s.section", "s.label")
            .agg(F.sum("total_energy_j").alias("total_j"), F.avg("total_energy_j").alias("avg_j"), F.count("*").alias("runs")))


def copied_job_energy(jobs: DataFrame) -> DataFrame:
    """Per pipeline and site, jobs that another site loaded before with identical figures.

    Each group of equal figures is reduced to its first row per site, so the
    rows of a busy group are aggregated, never paired.
    """
    figures = ["pipeline_id", "job_name", "date", "duration_s", "total_energy_j", "cpu_j", "ram_j", "sd_j", "nic_j", "gpu_j"]
    jobs = jobs.where("pipeline_id <> ''").select("row_id", "site", *figures)
    per_site = jobs.groupBy(*figures, "site").agg(F.min("row_id").alias("first"))
    # A job is a copy if the group's first row, or the first one of any other site, came before it.
    first_two = per_site.groupBy(*figures).agg(F.min(F.struct("first", "site")).alias("lead"), F.count("*").alias("sites")).where("sites > 1")
    second = null_safe_join(per_site, first_two, figures).where(F.col("site") != F.col("lead.site")).groupBy(*figures).agg(
        F.first("lead").alias("lead"), F.min("first").alias("second"))
    marked = null_safe_join(jobs, second, figures, "left")
    before = F.when(F.col("site") == F.col("lead.site"), F.col("second")).otherwise(F.col("lead.first"))
    copy = F.coalesce(before < F.col("row_id"), F.lit(False))
    return (marked.groupBy("pipeline_id", "site")
            .agg(F.count("*").alias("jobs"), F.count_if(copy).alias("copied_jobs"),
                 F.sum(F.when(copy, F.col("total_energy_j"))).alias("copied_j")).where("copied_jobs > 0"))


def job_evolution_panels(stored: DataFrame, components: DataFrame) -> DataFrame:
    """Figures of every repository and job per day, trigger, branch and component, and its suspect readings per day.

    ``stored`` holds invalid rows too: a suspect reading may be one.
    """
    date, valid = F.to_date("date"), F.col("is_valid")
    suspect = F.col("date").isNotNull() & (F.col("total_energy_j") == 0) & (F.col("duration_s") > SUSPECT_MIN_DURATION_S)

    def place(section: str, day: Column | None = None, label: Column | None = None) -> Column:
        return F.struct(F.lit(section).alias("section"), (F.lit(None) if day is None else day).cast("date").alias("day"),
                        (F.lit(None) if label is None else label).cast("string").alias("label"))

    places = F.array_compact(F.array(
        F.when(valid, place("day", date)), F.when(valid, place("trigger", label=F.coalesce("trigger", F.lit("auto")))),
        F.when(valid, place("branch", label=F.col("branch"))), F.when(suspect, place("suspect", date))))
    figures = ["repo_name", "job_name", "total_energy_j", "duration_s"]
    rows = stored.select(*figures, F.lit(None).cast("double").alias("avg_power_w"), F.explode(places).alias("place"))
    parts = components.select(*figures, "avg_power_w", place("component", date, F.col("component")).alias("place"))
    return (rows.unionByName(parts).select("*", "place.*").groupBy("repo_name", "job_name", "section", "day", "label")
            .agg(F.count("*").alias("runs"), F.sum("total_energy_j").alias("total_j"), F.avg("total_energy_j").alias("avg_j"),
                 F.avg("duration_s").alias("avg_duration_s"), F.avg("avg_power_w").alias("avg_power_w")))
