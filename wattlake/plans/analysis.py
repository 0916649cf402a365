"""Analyses of the curated job table, bound to stored tables.

Every plan reads ``job_runs`` (and ``component_runs`` where it reports on
components), builds the curated table and reports on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import reports, stored
from wattlake.plans.curated import clean_table
from wattlake.plans.curation import CLEAN_JOBS_CTE
from wattlake.plans.reporting import VALID_COMPONENTS_CTE
from wattlake.session import work_root
from wattlake.sources import tables


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_table(spark, root)


def site_stats(spark: SparkSession, root: str) -> DataFrame:
    """Energy profile per site."""
    return reports.site_stats(_clean(spark, root))


SITE_STATS_SQL = CLEAN_JOBS_CTE + """
SELECT site, round_even(sum(total_energy_j), 3) AS total_j, round_even(avg(total_energy_j), 3) AS avg_j,
  round_even(median(total_energy_j), 3) AS median_j, round_even(stddev_samp(total_energy_j), 3) AS std_j,
  count(*) AS job_runs
FROM clean GROUP BY site
"""


def arch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Energy profile per CPU architecture."""
    return reports.arch_stats(_clean(spark, root))


ARCH_STATS_SQL = CLEAN_JOBS_CTE + """
SELECT arch, round_even(sum(total_energy_j), 3) AS total_j, round_even(avg(total_energy_j), 3) AS avg_j,
  round_even(median(total_energy_j), 3) AS median_j, count(*) AS job_runs
FROM clean WHERE arch IS NOT NULL GROUP BY arch
"""


def project_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository profile with share, dominant component and variability band."""
    return reports.project_summary(_clean(spark, root))


PROJECT_SUMMARY_SQL = CLEAN_JOBS_CTE + """
, p AS (
  SELECT repo_name, round_even(sum(total_energy_j), 3) AS total_j, round_even(avg(total_energy_j), 3) AS avg_j,
    round_even(median(total_energy_j), 3) AS median_j, round_even(stddev_samp(total_energy_j), 3) AS std_j,
    count(*) AS job_runs, round_even(avg(duration_s), 3) AS avg_duration,
    sum(cpu_j) AS c, sum(ram_j) AS r, sum(sd_j) AS s, sum(nic_j) AS n, sum(gpu_j) AS g
  FROM clean GROUP BY repo_name)
SELECT repo_name, total_j, avg_j, median_j, std_j, job_runs, avg_duration,
  round_even(total_j / job_runs, 3) AS j_per_run,
  round_even(100.0 * total_j / sum(total_j) OVER (), 2) AS energy_share_pct,
  round_even(std_j / (avg_j + 1e-9), 3) AS cv,
  CASE WHEN round_even(std_j / (avg_j + 1e-9), 3) > 1 THEN 'high'
       WHEN round_even(std_j / (avg_j + 1e-9), 3) > 0.5 THEN 'medium' ELSE 'low' END AS cv_band,
  CASE greatest(c, r, s, n, g) WHEN c THEN 'cpu' WHEN r THEN 'ram' WHEN s THEN 'sd' WHEN n THEN 'nic'
    ELSE 'gpu' END AS dominant_component
FROM p
"""


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category profile with distinct repositories and share."""
    return reports.category_summary(_clean(spark, root))


CATEGORY_SUMMARY_SQL = CLEAN_JOBS_CTE + """
, p AS (
  SELECT category, round_even(sum(total_energy_j), 3) AS total_j, round_even(avg(total_energy_j), 3) AS avg_j,
    round_even(median(total_energy_j), 3) AS median_j, round_even(stddev_samp(total_energy_j), 3) AS std_j,
    count(*) AS job_runs, count(DISTINCT repo_name) AS n_projects
  FROM clean GROUP BY category)
SELECT *, round_even(100.0 * total_j / sum(total_j) OVER (), 2) AS energy_share_pct,
  round_even(total_j / job_runs, 3) AS j_per_run
FROM p
"""


def component_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Component sums and shares per repository and per category."""
    return reports.component_breakdown(_clean(spark, root))


COMPONENT_BREAKDOWN_SQL = CLEAN_JOBS_CTE + """
, s AS (
  SELECT 'repo' AS level, repo_name AS "group", sum(total_energy_j) AS total_j, sum(cpu_j) AS cpu_j,
    sum(ram_j) AS ram_j, sum(sd_j) AS sd_j, sum(nic_j) AS nic_j, sum(gpu_j) AS gpu_j FROM clean GROUP BY repo_name
  UNION ALL
  SELECT 'category', category, sum(total_energy_j), sum(cpu_j), sum(ram_j), sum(sd_j), sum(nic_j), sum(gpu_j)
  FROM clean GROUP BY category)
SELECT *, 100.0 * cpu_j / nullif(cpu_j + ram_j + sd_j + nic_j + gpu_j, 0) AS cpu_share_pct,
  100.0 * ram_j / nullif(cpu_j + ram_j + sd_j + nic_j + gpu_j, 0) AS ram_share_pct,
  100.0 * sd_j / nullif(cpu_j + ram_j + sd_j + nic_j + gpu_j, 0) AS sd_share_pct,
  100.0 * nic_j / nullif(cpu_j + ram_j + sd_j + nic_j + gpu_j, 0) AS nic_share_pct,
  100.0 * gpu_j / nullif(cpu_j + ram_j + sd_j + nic_j + gpu_j, 0) AS gpu_share_pct
FROM s
"""


def component_share(spark: SparkSession, root: str) -> DataFrame:
    """Overall share of energy per hardware component."""
    return reports.component_share(stored.valid_components(tables.component_runs(spark, root)))


COMPONENT_SHARE_SQL = VALID_COMPONENTS_CTE + """
SELECT component, sum(total_energy_j) AS energy_j,
  100.0 * sum(total_energy_j) / nullif(sum(sum(total_energy_j)) OVER (), 0) AS share_pct
FROM valid GROUP BY component
"""


def _grid_sql(source: str, row: str, col: str, agg: str, out: str, where: str = "TRUE") -> str:
    return f"""
, g_in AS (SELECT * FROM {source} WHERE {where}),
g_rows AS (SELECT DISTINCT {row} FROM g_in), g_cols AS (SELECT DISTINCT {col} FROM g_in),
g_cells AS (SELECT {row}, {col}, {agg} AS v FROM g_in GROUP BY ALL)
SELECT r.{row}, c.{col}, coalesce(v, 0.0) AS {out}
FROM g_rows r CROSS JOIN g_cols c LEFT JOIN g_cells x
  ON r.{row} IS NOT DISTINCT FROM x.{row} AND c.{col} IS NOT DISTINCT FROM x.{col}
"""


def site_source_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean energy per site and known measurement source, empty cells zero."""
    return reports.site_source_pivot(_clean(spark, root))


SITE_SOURCE_PIVOT_SQL = CLEAN_JOBS_CTE + """
, known AS (SELECT *, measurement_src AS source FROM clean WHERE measurement_src IN ('ebpf', 'process'))
""" + _grid_sql("known", "site", "source", "avg(total_energy_j)", "avg_j")


def job_component_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean power per job and component, empty cells zero."""
    return reports.job_component_pivot(stored.valid_components(tables.component_runs(spark, root)))


JOB_COMPONENT_PIVOT_SQL = VALID_COMPONENTS_CTE + """
, vc AS (SELECT * REPLACE (CASE WHEN isfinite(avg_power_w) THEN avg_power_w ELSE 0 END AS avg_power_w) FROM valid)
""" + _grid_sql("vc", "job_name", "component", "avg(avg_power_w)", "avg_w")


def month_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Energy per month and category, empty cells zero."""
    return reports.month_category_pivot(_clean(spark, root))


MONTH_CATEGORY_PIVOT_SQL = CLEAN_JOBS_CTE + _grid_sql(
    "clean", "month", "category", "sum(total_energy_j)", "total_j")


def hour_site_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Energy per hour of day and site within June, empty cells zero."""
    return reports.hour_site_pivot(_clean(spark, root))


HOUR_SITE_PIVOT_SQL = CLEAN_JOBS_CTE + _grid_sql(
    "clean", "hour", "site", "sum(total_energy_j)", "total_j", "month(date) = 6")


def job_hour_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean energy per job and hour of day, empty cells zero."""
    return reports.job_hour_pivot(_clean(spark, root))


JOB_HOUR_PIVOT_SQL = CLEAN_JOBS_CTE + _grid_sql(
    "clean", "job_name", "hour", "avg(total_energy_j)", "avg_j")


def category_site_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Energy per category and site, empty cells zero."""
    return reports.category_site_pivot(_clean(spark, root))


CATEGORY_SITE_PIVOT_SQL = CLEAN_JOBS_CTE + _grid_sql(
    "clean", "category", "site", "sum(total_energy_j)", "total_j")


def compare_months(spark: SparkSession, root: str) -> DataFrame:
    """Mean energy of every job in April and in May."""
    return reports.compare_months(_clean(spark, root))


COMPARE_MONTHS_SQL = CLEAN_JOBS_CTE + """
SELECT job_name, avg(total_energy_j) FILTER (WHERE month(date) = 4) AS mean_a,
  avg(total_energy_j) FILTER (WHERE month(date) = 5) AS mean_b
FROM clean
WHERE (SELECT count(*) FROM clean WHERE month(date) = 4) > 0
  AND (SELECT count(*) FROM clean WHERE month(date) = 5) > 0
GROUP BY job_name
"""


def month_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """June's energy: total, each day, top repositories, triggers and categories."""
    return reports.month_drilldown(_clean(spark, root))


MONTH_DRILLDOWN_SQL = CLEAN_JOBS_CTE + """
, m AS (SELECT * FROM clean WHERE month(date) = 6),
days AS (SELECT CAST(unnest(generate_series(min(CAST(date AS DATE)), max(CAST(date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d FROM m),
daily AS (SELECT CAST(date AS DATE) AS d, sum(total_energy_j) AS t FROM m GROUP BY ALL)
SELECT 'total' AS section, 'all' AS label, sum(total_energy_j) AS total_j FROM m HAVING count(*) > 0
UNION ALL SELECT 'day', strftime(days.d, '%Y-%m-%d'), coalesce(t, 0.0) FROM days LEFT JOIN daily USING (d)
UNION ALL SELECT * FROM (SELECT 'repo', repo_name, sum(total_energy_j) AS s FROM m GROUP BY repo_name
  ORDER BY s DESC, repo_name LIMIT 8)
UNION ALL SELECT 'trigger', trigger, sum(total_energy_j) FROM m WHERE trigger IS NOT NULL GROUP BY trigger
UNION ALL SELECT 'category', category, sum(total_energy_j) FROM m GROUP BY category
"""


def resample_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy over the curated period, days without runs as zero."""
    return reports.resample_daily(_clean(spark, root))


RESAMPLE_DAILY_SQL = CLEAN_JOBS_CTE + """
, days AS (SELECT CAST(unnest(generate_series(min(CAST(date AS DATE)), max(CAST(date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM clean),
daily AS (SELECT CAST(date AS DATE) AS day, sum(total_energy_j) AS t FROM clean GROUP BY ALL)
SELECT day, coalesce(t, 0.0) AS total_j FROM days LEFT JOIN daily USING (day)
"""


def resample_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly energy labelled by Sunday, empty weeks kept."""
    return reports.resample_weekly(_clean(spark, root))


RESAMPLE_WEEKLY_SQL = CLEAN_JOBS_CTE + """
, w AS (SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week_end, total_energy_j FROM clean),
weeks AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM w),
agg AS (SELECT week_end, sum(total_energy_j) AS t, avg(total_energy_j) AS a, count(*) AS c FROM w GROUP BY ALL)
SELECT week_end, coalesce(t, 0.0) AS total_j, a AS avg_j, coalesce(c, 0) AS count
FROM weeks LEFT JOIN agg USING (week_end)
"""


def weekly_by_repo(spark: SparkSession, root: str) -> DataFrame:
    """Weekly energy per repository, weeks labelled by Monday."""
    return reports.weekly_by_repo(_clean(spark, root))


WEEKLY_BY_REPO_SQL = CLEAN_JOBS_CTE + """
SELECT date_trunc('week', date) AS week_start, repo_name, sum(total_energy_j) AS total_j
FROM clean WHERE repo_name IS NOT NULL GROUP BY ALL
"""


def monthly_energy_delta(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy and its change from the previous month with data."""
    return reports.monthly_energy_delta(_clean(spark, root))


MONTHLY_ENERGY_DELTA_SQL = CLEAN_JOBS_CTE + """
SELECT month, total_j,
  round_even(100.0 * (total_j - lag(total_j) OVER (ORDER BY month))
    / nullif(lag(total_j) OVER (ORDER BY month), 0), 1) AS delta_pct
FROM (SELECT month, sum(total_energy_j) AS total_j FROM clean GROUP BY month)
"""


def top_jobs_by_mean(spark: SparkSession, root: str) -> DataFrame:
    """The ten jobs with the highest mean energy per run."""
    return reports.top_jobs_by_mean(_clean(spark, root))


TOP_JOBS_BY_MEAN_SQL = CLEAN_JOBS_CTE + """
SELECT job_name, avg(total_energy_j) AS mean_j, stddev_samp(total_energy_j) AS std_j, count(*) AS runs
FROM clean GROUP BY job_name ORDER BY mean_j DESC, job_name LIMIT 10
"""


def top_jobs_by_median(spark: SparkSession, root: str) -> DataFrame:
    """The eight jobs with the highest median energy per run."""
    return reports.top_jobs_by_median(_clean(spark, root))


TOP_JOBS_BY_MEDIAN_SQL = CLEAN_JOBS_CTE + """
SELECT job_name, median(total_energy_j) AS median_j FROM clean GROUP BY job_name
ORDER BY median_j DESC, job_name LIMIT 8
"""


def site_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Sites ranked by energy per job, most efficient first."""
    return reports.site_efficiency(_clean(spark, root))


SITE_EFFICIENCY_SQL = CLEAN_JOBS_CTE + """
SELECT site, sum(total_energy_j) AS total_j, count(*) AS jobs,
  round_even(sum(total_energy_j) / count(*), 3) AS j_per_job
FROM clean GROUP BY site ORDER BY j_per_job, site
"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-line summary of the analysed jobs."""
    return reports.run_summary(_clean(spark, root))


RUN_SUMMARY_SQL = CLEAN_JOBS_CTE + """
SELECT count(*) AS jobs, sum(total_energy_j) / 1000.0 AS total_kj, count(DISTINCT site) AS sites,
  CAST(min(date) AS DATE) AS first_day, CAST(max(date) AS DATE) AS last_day,
  100.0 * count(*) FILTER (WHERE measurement_src = 'ebpf') / nullif(count(*), 0) AS ebpf_pct
FROM clean
"""


def optimization_report(spark: SparkSession, root: str) -> DataFrame:
    """Key findings for reducing energy."""
    return reports.optimization_report(_clean(spark, root))


OPTIMIZATION_REPORT_SQL = CLEAN_JOBS_CTE + """
, t AS (SELECT sum(total_energy_j) AS total, sum(cpu_j) AS c, sum(ram_j) AS r, sum(sd_j) AS s,
    sum(nic_j) AS n, sum(gpu_j) AS g, count(*) FILTER (WHERE zero_suspect) AS suspects,
    100.0 * count(*) FILTER (WHERE measurement_src = 'ebpf') / nullif(count(*), 0) AS ebpf FROM clean),
j AS (SELECT job_name, sum(total_energy_j) AS s FROM clean GROUP BY job_name ORDER BY s DESC, job_name LIMIT 1),
r AS (SELECT repo_name, sum(total_energy_j) AS s FROM clean GROUP BY repo_name ORDER BY s DESC, repo_name LIMIT 1)
SELECT 'costliest_job' AS finding, job_name AS subject, 100.0 * j.s / t.total AS value FROM j, t
UNION ALL SELECT 'costliest_repo', repo_name, s FROM r
UNION ALL SELECT 'dominant_component',
  CASE greatest(c, r, s, n, g) WHEN c THEN 'cpu' WHEN r THEN 'ram' WHEN s THEN 'sd' WHEN n THEN 'nic' ELSE 'gpu' END,
  100.0 * greatest(c, r, s, n, g) / (c + r + s + n + g) FROM t
UNION ALL SELECT 'zero_suspects',
  (SELECT string_agg(repo_name, ',' ORDER BY repo_name) FROM (SELECT DISTINCT repo_name FROM clean
     WHERE zero_suspect AND repo_name IS NOT NULL)), CAST(suspects AS DOUBLE) FROM t WHERE suspects > 0
UNION ALL SELECT 'ebpf_coverage_low', 'ebpf', ebpf FROM t WHERE ebpf < 50
"""


def export_energy_summary_csv(summary: DataFrame, path: str) -> None:
    """Write the energy summary as one CSV file with a header row.

    The summary is an aggregate bounded by sites x categories x sources x
    months, so a single output partition is small.
    """
    summary.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def export_energy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Export the curated summary by site, category, source and month as CSV, and return its rows."""
    summary = reports.energy_summary(_clean(spark, root))
    export_energy_summary_csv(summary, f"{work_root(spark)}/exports/{os.path.basename(root.rstrip('/'))}/energy_summary")
    return summary


EXPORT_ENERGY_SUMMARY_SQL = CLEAN_JOBS_CTE + """
SELECT site, category, measurement_src, month, sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j,
  count(*) AS jobs
FROM clean GROUP BY ALL
"""
