"""Reporting views and dashboard panels bound to a folder of stored tables.

Each public function takes a session and the folder holding the Parquet
tables and returns the lazy result.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered as views under their own
names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import commits, stored, views
from wattlake.sources import tables

AS_OF_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
REPO = views.DEFAULT_REPO


def _valid_jobs(spark: SparkSession, root: str) -> DataFrame:
    return stored.valid_jobs(tables.job_runs(spark, root))


def _stored_jobs(spark: SparkSession, root: str) -> DataFrame:
    return stored.stored_jobs(tables.job_runs(spark, root))


def _valid_components(spark: SparkSession, root: str) -> DataFrame:
    return stored.valid_components(tables.component_runs(spark, root))


def _valid_pipelines(spark: SparkSession, root: str) -> DataFrame:
    return stored.valid_pipelines(tables.pipeline_runs(spark, root))


# Stored job rows in SQL: first loaded row per key, null numbers as 0,
# ingestion labels and validation.
STORED_JOBS_CTE = """
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, job_name, date, site ORDER BY row_id) AS rn
    FROM job_runs) WHERE rn = 1
), stored AS (
  SELECT row_id, date, pipeline_id, commit_id, repo_name, branch, trigger, site, arch, job_name,
    coalesce(duration_s, 0) AS duration_s, coalesce(cpu_j, 0) AS cpu_j, coalesce(ram_j, 0) AS ram_j,
    coalesce(sd_j, 0) AS sd_j, coalesce(nic_j, 0) AS nic_j, coalesce(gpu_j, 0) AS gpu_j,
    coalesce(total_energy_j, 0) AS total_energy_j,
    CASE WHEN lower(trim(measurement)) IN ('ebpf', 'bpf') THEN 'ebpf'
         WHEN lower(trim(measurement)) IN ('process', 'proc') THEN 'process' ELSE 'unknown' END AS measurement_src,
    CASE WHEN project_name IS NULL OR trim(project_name) IN ('', 'null')
         THEN CASE WHEN starts_with(repo_name, 'org_') THEN substr(repo_name, 5) ELSE repo_name END
         ELSE project_name END AS project_name,
    CASE WHEN category IS NULL OR trim(category) IN ('', 'null') THEN
           CASE WHEN lower(repo_name) LIKE '%hpc%' THEN 'HPC'
                WHEN lower(repo_name) LIKE '%ml%' OR lower(repo_name) LIKE '%ai%' OR lower(repo_name) LIKE '%llm%' THEN 'ML'
                WHEN lower(repo_name) LIKE '%mlops%' OR lower(repo_name) LIKE '%devops%' THEN 'MLOPS'
                WHEN lower(repo_name) LIKE '%verl%' THEN 'RL' ELSE 'UNKNOWN' END
         ELSE replace(upper(trim(category)), 'ẞ', 'SS') END AS category,
    CASE WHEN arch IS NULL OR trim(arch) = '' THEN 'x86_64' ELSE arch END AS arch_norm
  FROM dedup
), valid AS (
  SELECT * FROM stored
  WHERE date IS NOT NULL AND total_energy_j >= 0 AND duration_s >= 0 AND total_energy_j <= 1000000
)
"""

VALID_COMPONENTS_CTE = """
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, job_name, component, site, date ORDER BY row_id) AS rn
    FROM component_runs) WHERE rn = 1
), comps AS (
  SELECT row_id, date, repo_name, site, job_name, component,
    coalesce(duration_s, 0) AS duration_s, coalesce(avg_power_w, 0) AS avg_power_w,
    coalesce(total_energy_j, 0) AS total_energy_j
  FROM dedup
), valid AS (
  SELECT * FROM comps
  WHERE date IS NOT NULL AND total_energy_j >= 0 AND duration_s >= 0 AND total_energy_j <= 1000000
)
"""

VALID_PIPELINES_CTE = """
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, site ORDER BY row_id) AS rn
    FROM pipeline_runs) WHERE rn = 1
), runs AS (
  SELECT * REPLACE (coalesce(total_pipeline_energy_j, 0) AS total_pipeline_energy_j) FROM dedup
), valid_runs AS (
  SELECT * FROM runs WHERE date IS NOT NULL AND total_pipeline_energy_j > 0
    AND total_pipeline_energy_j <= 1000000
)
"""


def daily_energy_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy per site and architecture over valid stored jobs."""
    return views.daily_energy_by_site(_valid_jobs(spark, root))


DAILY_ENERGY_BY_SITE_SQL = STORED_JOBS_CTE + """
SELECT date_trunc('day', date) AS day, site, arch_norm AS arch, sum(total_energy_j) AS total_j,
  avg(total_energy_j) AS avg_j, count(*) AS job_runs, sum(duration_s) AS total_duration_s
FROM valid GROUP BY ALL
"""


def energy_by_measurement(spark: SparkSession, root: str) -> DataFrame:
    return views.energy_by_measurement(_valid_jobs(spark, root))


ENERGY_BY_MEASUREMENT_SQL = STORED_JOBS_CTE + """
SELECT date_trunc('day', date) AS day, site, measurement_src, sum(total_energy_j) AS total_j,
  count(*) AS job_runs
FROM valid GROUP BY ALL
"""


def job_energy_ranking(spark: SparkSession, root: str) -> DataFrame:
    return views.job_energy_ranking(_valid_jobs(spark, root))


JOB_ENERGY_RANKING_SQL = STORED_JOBS_CTE + """
SELECT job_name, repo_name, site, category, measurement_src, sum(total_energy_j) AS total_j,
  avg(total_energy_j) AS avg_j, avg(duration_s) AS avg_duration_s, count(*) AS runs
FROM valid GROUP BY ALL
ORDER BY total_j DESC, job_name, repo_name, site, category, measurement_src
"""


def top_jobs_by_total(spark: SparkSession, root: str) -> DataFrame:
    return views.top_jobs_by_total(_valid_jobs(spark, root))


TOP_JOBS_BY_TOTAL_SQL = STORED_JOBS_CTE + """
SELECT job_name, repo_name, site, category, measurement_src, round(sum(total_energy_j), 2) AS total_j,
  round(avg(total_energy_j), 3) AS avg_j, round(avg(duration_s), 1) AS avg_dur_s, count(*) AS runs
FROM valid GROUP BY job_name, repo_name, site, category, measurement_src
ORDER BY sum(total_energy_j) DESC, job_name, repo_name, site, category, measurement_src
LIMIT 10
"""


def component_energy_daily(spark: SparkSession, root: str) -> DataFrame:
    return views.component_energy_daily(_valid_components(spark, root))


COMPONENT_ENERGY_DAILY_SQL = VALID_COMPONENTS_CTE + """
SELECT date_trunc('day', date) AS day, site, job_name, component, sum(total_energy_j) AS total_j,
  avg(avg_power_w) AS avg_power_w, count(*) AS samples
FROM valid GROUP BY ALL
"""


def monthly_job_energy(spark: SparkSession, root: str) -> DataFrame:
    return views.monthly_job_energy(_valid_jobs(spark, root))


MONTHLY_JOB_ENERGY_SQL = STORED_JOBS_CTE + """
SELECT date_trunc('month', date) AS month, repo_name, project_name, category, site, job_name,
  measurement_src, sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j,
  avg(cpu_j) AS avg_cpu_j, avg(ram_j) AS avg_ram_j, avg(gpu_j) AS avg_gpu_j, avg(sd_j) AS avg_sd_j,
  avg(nic_j) AS avg_nic_j, avg(duration_s) AS avg_duration_s, count(*) AS runs
FROM valid GROUP BY ALL
"""


def job_structure_evolution(spark: SparkSession, root: str) -> DataFrame:
    return views.job_structure_evolution(_valid_jobs(spark, root))


JOB_STRUCTURE_EVOLUTION_SQL = STORED_JOBS_CTE + """
SELECT date_trunc('day', date) AS day, repo_name, count(DISTINCT job_name) AS distinct_jobs,
  count(*) AS total_runs, sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j,
  avg(duration_s) AS avg_duration_s
FROM valid GROUP BY ALL
"""


def approx_daily_distinct_jobs(spark: SparkSession, root: str) -> DataFrame:
    return views.approx_daily_distinct_jobs(_valid_jobs(spark, root))


def energy_kpis(spark: SparkSession, root: str) -> DataFrame:
    return views.energy_kpis(_valid_jobs(spark, root))


ENERGY_KPIS_SQL = STORED_JOBS_CTE + f"""
SELECT sum(total_energy_j) AS total_j, round(avg(total_energy_j), 3) AS avg_j, count(*) AS jobs,
  round(sum(total_energy_j) * 0.000233, 4) AS co2_g
FROM valid WHERE date > {AS_OF_SQL} - INTERVAL 30 DAY
"""


def ebpf_coverage(spark: SparkSession, root: str) -> DataFrame:
    return views.ebpf_coverage(_valid_jobs(spark, root))


EBPF_COVERAGE_SQL = STORED_JOBS_CTE + """
SELECT round(100.0 * count(*) FILTER (WHERE measurement_src = 'ebpf') / nullif(count(*), 0), 1) AS ebpf_pct
FROM valid
"""


def site_totals(spark: SparkSession, root: str) -> DataFrame:
    return views.site_totals(_valid_jobs(spark, root))


SITE_TOTALS_SQL = STORED_JOBS_CTE + f"""
SELECT site, sum(total_energy_j) AS total_j FROM valid
WHERE date > {AS_OF_SQL} - INTERVAL 30 DAY GROUP BY site ORDER BY total_j DESC, site
"""


def daily_site_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.daily_site_trend(_valid_jobs(spark, root))


DAILY_SITE_TREND_SQL = STORED_JOBS_CTE + f"""
SELECT date_trunc('day', date) AS day, site, arch_norm AS arch, sum(total_energy_j) AS total_j
FROM valid WHERE date_trunc('day', date) > {AS_OF_SQL} - INTERVAL 30 DAY
GROUP BY ALL ORDER BY day, site, arch
"""


def energy_by_arch(spark: SparkSession, root: str) -> DataFrame:
    return views.energy_by_arch(_valid_jobs(spark, root))


ENERGY_BY_ARCH_SQL = STORED_JOBS_CTE + """
SELECT arch, sum(total_energy_j) AS energy_j FROM valid
WHERE arch IS NOT NULL AND arch <> '' GROUP BY arch ORDER BY energy_j DESC, arch
"""


def measurement_comparison(spark: SparkSession, root: str) -> DataFrame:
    return views.measurement_comparison(_valid_jobs(spark, root))


MEASUREMENT_COMPARISON_SQL = STORED_JOBS_CTE + """
SELECT measurement_src AS source, round(avg(total_energy_j), 3) AS avg_energy_j, count(*) AS job_count
FROM valid GROUP BY measurement_src ORDER BY avg_energy_j DESC, source
"""


def measurement_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.measurement_trend(_valid_jobs(spark, root))


MEASUREMENT_TREND_SQL = STORED_JOBS_CTE + f"""
SELECT date_trunc('day', date) AS day, measurement_src AS source, avg(total_energy_j) AS avg_j
FROM valid WHERE date > {AS_OF_SQL} - INTERVAL 30 DAY GROUP BY ALL
"""


def component_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.component_trend(_valid_components(spark, root))


COMPONENT_TREND_SQL = VALID_COMPONENTS_CTE + f"""
SELECT date_trunc('day', date) AS day, component, sum(total_energy_j) AS energy_j
FROM valid WHERE date_trunc('day', date) > {AS_OF_SQL} - INTERVAL 30 DAY GROUP BY ALL
"""


def component_power_by_job(spark: SparkSession, root: str) -> DataFrame:
    return views.component_power_by_job(_valid_components(spark, root))


COMPONENT_POWER_BY_JOB_SQL = VALID_COMPONENTS_CTE + """
SELECT job_name, component, round(avg(avg_power_w), 3) AS avg_w FROM valid
GROUP BY ALL ORDER BY job_name, component
"""


def monthly_category_energy(spark: SparkSession, root: str) -> DataFrame:
    return views.monthly_category_energy(_valid_jobs(spark, root))


MONTHLY_CATEGORY_ENERGY_SQL = STORED_JOBS_CTE + """
SELECT strftime(date_trunc('month', date), '%Y-%m') AS month, category,
  round(sum(total_energy_j), 2) AS energy_j
FROM valid GROUP BY ALL ORDER BY month, category
"""


def job_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.job_daily_trend(_valid_jobs(spark, root))


JOB_DAILY_TREND_SQL = STORED_JOBS_CTE + f"""
SELECT date_trunc('day', date) AS day, job_name, avg(total_energy_j) AS avg_j, avg(duration_s) AS avg_dur_s
FROM valid WHERE repo_name = '{REPO}' AND date > {AS_OF_SQL} - INTERVAL 90 DAY GROUP BY ALL
"""


def component_power_trend(spark: SparkSession, root: str) -> DataFrame:
    return views.component_power_trend(_valid_components(spark, root))


COMPONENT_POWER_TREND_SQL = VALID_COMPONENTS_CTE + f"""
SELECT date_trunc('day', date) AS day, component, avg(avg_power_w) AS avg_w
FROM valid WHERE repo_name = '{REPO}' AND date > {AS_OF_SQL} - INTERVAL 90 DAY GROUP BY ALL
"""


def energy_by_trigger(spark: SparkSession, root: str) -> DataFrame:
    return views.energy_by_trigger(_valid_jobs(spark, root))


ENERGY_BY_TRIGGER_SQL = STORED_JOBS_CTE + f"""
SELECT coalesce(trigger, 'auto') AS trigger_type, sum(total_energy_j) AS energy_j
FROM valid WHERE repo_name = '{REPO}' GROUP BY ALL ORDER BY energy_j DESC, trigger_type
"""


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    return views.dimension_values(_stored_jobs(spark, root))


DIMENSION_VALUES_SQL = STORED_JOBS_CTE + f"""
SELECT DISTINCT * FROM (
  SELECT 'site' AS dimension, site AS value FROM stored
  UNION ALL SELECT 'category', category FROM stored
  UNION ALL SELECT 'repo', repo_name FROM stored
  UNION ALL SELECT 'job', job_name FROM stored WHERE repo_name = '{REPO}'
) WHERE value IS NOT NULL
"""


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return views.value_counts(_stored_jobs(spark, root))


VALUE_COUNTS_SQL = STORED_JOBS_CTE + """
SELECT dimension, value, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY dimension) AS share_pct FROM (
  SELECT 'measurement_src' AS dimension, measurement_src AS value, count(*) AS rows FROM stored GROUP BY ALL
  UNION ALL SELECT 'arch', arch_norm, count(*) FROM stored GROUP BY ALL)
"""


def zero_suspects_daily(spark: SparkSession, root: str) -> DataFrame:
    return views.zero_suspects_daily(_stored_jobs(spark, root))


ZERO_SUSPECTS_DAILY_SQL = STORED_JOBS_CTE + f"""
SELECT date_trunc('day', date) AS day, count(*) AS suspect_count FROM stored
WHERE repo_name = '{REPO}' AND date > {AS_OF_SQL} - INTERVAL 90 DAY
  AND total_energy_j = 0 AND duration_s > 10
GROUP BY ALL
"""


def weekly_energy_delta(spark: SparkSession, root: str) -> DataFrame:
    return views.weekly_energy_delta(_valid_jobs(spark, root))


WEEKLY_ENERGY_DELTA_SQL = STORED_JOBS_CTE + """
SELECT week_start, total_j, prev_j,
  round(100.0 * (total_j - prev_j) / nullif(prev_j, 0), 2) AS delta_pct
FROM (
  SELECT week_start, total_j, lag(total_j) OVER (ORDER BY week_start) AS prev_j FROM (
    SELECT date_trunc('week', date) AS week_start, sum(total_energy_j) AS total_j FROM valid GROUP BY ALL))
"""


def top_branches(spark: SparkSession, root: str) -> DataFrame:
    return views.top_branches(_valid_jobs(spark, root))


TOP_BRANCHES_SQL = STORED_JOBS_CTE + f"""
SELECT branch, round(sum(total_energy_j), 2) AS total_j, count(*) AS runs
FROM valid WHERE repo_name = '{REPO}' GROUP BY branch
ORDER BY total_j DESC, branch ASC NULLS LAST LIMIT 10
"""


# --- pipeline runs ---------------------------------------------------------

def invalidate_zero_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored pipeline runs with zero-energy runs marked invalid."""
    return stored.invalidate_zero_runs(tables.pipeline_runs(spark, root))


INVALIDATE_ZERO_RUNS_SQL = VALID_PIPELINES_CTE + """
SELECT row_id, pipeline_id, site, total_pipeline_energy_j,
  (date IS NOT NULL AND total_pipeline_energy_j > 0 AND total_pipeline_energy_j <= 1000000) AS is_valid
FROM runs
"""


def commit_history(spark: SparkSession, root: str) -> DataFrame:
    return commits.commit_history(_valid_pipelines(spark, root), _valid_jobs(spark, root))


COMMIT_HISTORY_SQL = STORED_JOBS_CTE.replace("WITH dedup", "WITH jdedup").replace(
    "FROM dedup", "FROM jdedup") + VALID_PIPELINES_CTE.replace("WITH dedup", ", dedup") + """
, per AS (
  SELECT pipeline_id, count(*) AS job_count, avg(duration_s) AS avg_job_duration_s,
    sum(cpu_j) AS total_cpu_j, sum(ram_j) AS total_ram_j, sum(gpu_j) AS total_gpu_j
  FROM valid WHERE pipeline_id IS NOT NULL GROUP BY pipeline_id)
SELECT r.row_id, r.date, r.pipeline_id, r.commit_id, r.repo_name, r.branch, r.trigger,
  r.total_pipeline_energy_j, r.site,
  CASE WHEN lower(trim(r.measurement)) IN ('ebpf', 'bpf') THEN 'ebpf'
       WHEN lower(trim(r.measurement)) IN ('process', 'proc') THEN 'process' ELSE 'unknown' END AS measurement_src,
  coalesce(p.job_count, 0) AS job_count, p.avg_job_duration_s, p.total_cpu_j, p.total_ram_j, p.total_gpu_j
FROM valid_runs r LEFT JOIN per p ON r.pipeline_id = p.pipeline_id
"""


def top_commits(spark: SparkSession, root: str) -> DataFrame:
    return commits.top_commits(_valid_pipelines(spark, root), _valid_jobs(spark, root))


TOP_COMMITS_SQL = STORED_JOBS_CTE.replace("WITH dedup", "WITH jdedup").replace(
    "FROM dedup", "FROM jdedup") + VALID_PIPELINES_CTE.replace("WITH dedup", ", dedup") + f"""
, per AS (SELECT pipeline_id, count(*) AS job_count FROM valid WHERE pipeline_id IS NOT NULL GROUP BY pipeline_id)
SELECT commit_id, branch, CAST(date AS DATE) AS run_date, trigger,
  round(total_pipeline_energy_j, 2) AS pipeline_j, sum(coalesce(job_count, 0)) AS jobs
FROM valid_runs r LEFT JOIN per p ON r.pipeline_id = p.pipeline_id
WHERE repo_name = '{REPO}'
GROUP BY commit_id, branch, date, trigger, total_pipeline_energy_j
ORDER BY pipeline_j DESC, date ASC NULLS LAST, commit_id ASC NULLS LAST, branch ASC NULLS LAST,
  trigger ASC NULLS LAST
LIMIT 20
"""


def commit_energy_delta(spark: SparkSession, root: str) -> DataFrame:
    return commits.commit_energy_delta(_valid_pipelines(spark, root))


COMMIT_ENERGY_DELTA_SQL = VALID_PIPELINES_CTE + """
SELECT row_id, commit_id, repo_name, branch, date, current_j, prev_j,
  round(current_j - prev_j, 3) AS delta_j,
  round(100.0 * (current_j - prev_j) / nullif(prev_j, 0), 2) AS delta_pct
FROM (
  SELECT row_id, commit_id, repo_name, branch, date, total_pipeline_energy_j AS current_j,
    lag(total_pipeline_energy_j) OVER (PARTITION BY repo_name, branch ORDER BY date, row_id) AS prev_j,
    row_number() OVER (PARTITION BY repo_name, branch ORDER BY date, row_id) AS rn
  FROM valid_runs) WHERE rn > 1
"""


def recent_regressions(spark: SparkSession, root: str) -> DataFrame:
    return commits.recent_regressions(_valid_pipelines(spark, root))


RECENT_REGRESSIONS_SQL = VALID_PIPELINES_CTE + f"""
SELECT row_id, commit_id, branch, date, round(current_j - prev_j, 2) AS delta_j,
  round(100.0 * (current_j - prev_j) / nullif(prev_j, 0), 1) AS delta_pct
FROM (
  SELECT row_id, commit_id, repo_name, branch, date, total_pipeline_energy_j AS current_j,
    lag(total_pipeline_energy_j) OVER (PARTITION BY repo_name, branch ORDER BY date, row_id) AS prev_j,
    row_number() OVER (PARTITION BY repo_name, branch ORDER BY date, row_id) AS rn
  FROM valid_runs WHERE repo_name = '{REPO}') WHERE rn > 1
ORDER BY date DESC, row_id DESC LIMIT 10
"""


def commit_timeline(spark: SparkSession, root: str) -> DataFrame:
    return commits.commit_timeline(_valid_pipelines(spark, root))


COMMIT_TIMELINE_SQL = VALID_PIPELINES_CTE + f"""
SELECT row_id, date, commit_id, branch, total_pipeline_energy_j AS energy_j, trigger
FROM valid_runs WHERE repo_name = '{REPO}' ORDER BY date, row_id
"""


def top_repos_by_run_energy(spark: SparkSession, root: str) -> DataFrame:
    return commits.top_repos_by_run_energy(_valid_pipelines(spark, root))


TOP_REPOS_BY_RUN_ENERGY_SQL = VALID_PIPELINES_CTE + """
SELECT repo_name, round(avg(total_pipeline_energy_j), 2) AS avg_pipeline_j, count(*) AS runs
FROM valid_runs GROUP BY repo_name ORDER BY avg_pipeline_j DESC, repo_name LIMIT 10
"""


def run_energy_stats(spark: SparkSession, root: str) -> DataFrame:
    return commits.run_energy_stats(_valid_pipelines(spark, root))


RUN_ENERGY_STATS_SQL = VALID_PIPELINES_CTE + """
SELECT level, "group", avg(e) AS mean_j, min(e) AS min_j, max(e) AS max_j, max(e) - min(e) AS range_j,
  count(*) AS runs FROM (
  SELECT 'repo' AS level, repo_name AS "group", total_pipeline_energy_j AS e FROM valid_runs
  UNION ALL SELECT 'trigger', trigger, total_pipeline_energy_j FROM valid_runs WHERE trigger IS NOT NULL
  UNION ALL SELECT 'all', 'all', total_pipeline_energy_j FROM valid_runs)
GROUP BY level, "group"
"""


def validate_job_rows(spark: SparkSession, root: str) -> DataFrame:
    return stored.validate_job_rows(tables.job_runs(spark, root))


VALIDATE_JOB_ROWS_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) row_id, date, pipeline_id,
    coalesce(total_energy_j, 0) AS e, coalesce(duration_s, 0) AS s FROM job_runs)
SELECT row_id,
  concat_ws(',',
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN pipeline_id IS NULL OR pipeline_id = '' THEN 'missing_pipeline_id' END,
    CASE WHEN e < 0 THEN 'negative_energy' END,
    CASE WHEN s < 0 THEN 'negative_duration' END,
    CASE WHEN e = 0 AND s > 10 THEN 'zero_energy_suspect' END,
    CASE WHEN e > 1000000 THEN 'energy_outlier' END) AS validation_flags,
  NOT (date IS NULL OR e < 0 OR s < 0 OR e > 1000000) AS is_valid
FROM d
"""


def normalize_job_labels(spark: SparkSession, root: str) -> DataFrame:
    return stored.normalize_job_labels(tables.job_runs(spark, root))


NORMALIZE_JOB_LABELS_SQL = STORED_JOBS_CTE.replace(
    "FROM job_runs) WHERE rn = 1", "FROM job_runs) WHERE true").replace(
    "PARTITION BY pipeline_id, job_name, date, site", "PARTITION BY row_id") + """
SELECT DISTINCT row_id, measurement_src, project_name, category, arch_norm AS arch FROM stored
"""


def deduplicate_jobs(spark: SparkSession, root: str) -> DataFrame:
    return stored.deduplicate_jobs(tables.job_runs(spark, root))


DEDUPLICATE_JOBS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id, job_name, date, site ORDER BY row_id) AS rn
  FROM job_runs) WHERE rn = 1
"""


def co2_by_site(spark: SparkSession, root: str) -> DataFrame:
    """CO2 equivalent of each site's recent energy."""
    return views.co2_by_site(_valid_jobs(spark, root))


CO2_BY_SITE_SQL = STORED_JOBS_CTE + """
SELECT site, sum(total_energy_j) AS total_j, round(sum(total_energy_j) * 0.000233, 4) AS co2_g
FROM valid WHERE date > TIMESTAMP '2026-07-01' - INTERVAL 30 DAY GROUP BY site
"""


def filtered_energy_overview(spark: SparkSession, root: str) -> DataFrame:
    """Energy overview of the ML and HPC jobs at two sites."""
    return views.filtered_overview(_valid_jobs(spark, root), sites=("aurora", "cedar"), categories=("ML", "HPC"))


FILTERED_ENERGY_OVERVIEW_SQL = STORED_JOBS_CTE + """
, chosen AS (SELECT * FROM valid WHERE date > TIMESTAMP '2026-07-01' - INTERVAL 30 DAY
  AND site IN ('aurora', 'cedar') AND category IN ('ML', 'HPC')),
labelled AS (
  SELECT 'total' AS section, 'all' AS label, total_energy_j FROM chosen
  UNION ALL SELECT 'day', strftime(date, '%Y-%m-%d'), total_energy_j FROM chosen
  UNION ALL SELECT 'site', site, total_energy_j FROM chosen
  UNION ALL SELECT 'category', category, total_energy_j FROM chosen
  UNION ALL SELECT 'repo', repo_name, total_energy_j FROM chosen
  UNION ALL SELECT 'job', job_name, total_energy_j FROM chosen)
SELECT section, label, sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j, count(*) AS runs
FROM labelled GROUP BY section, label
"""


def copied_job_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy of jobs that were copied to another site."""
    return views.copied_job_energy(_valid_jobs(spark, root))


COPIED_JOB_ENERGY_SQL = STORED_JOBS_CTE + """
, keyed AS (SELECT * FROM valid WHERE pipeline_id <> ''),
marked AS (SELECT a.pipeline_id, a.site, a.total_energy_j, EXISTS (
  SELECT 1 FROM keyed b WHERE b.pipeline_id = a.pipeline_id AND b.row_id < a.row_id AND b.site <> a.site
    AND b.job_name IS NOT DISTINCT FROM a.job_name AND b.date = a.date AND b.duration_s = a.duration_s
    AND b.total_energy_j = a.total_energy_j AND b.cpu_j = a.cpu_j AND b.ram_j = a.ram_j AND b.sd_j = a.sd_j
    AND b.nic_j = a.nic_j AND b.gpu_j = a.gpu_j) AS copied FROM keyed a)
SELECT pipeline_id, site, count(*) AS jobs, count(*) FILTER (copied) AS copied_jobs,
  sum(total_energy_j) FILTER (copied) AS copied_j
FROM marked GROUP BY pipeline_id, site HAVING count(*) FILTER (copied) > 0
"""


def pipeline_energy_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Commit history with each run's jobs at its own site."""
    return commits.pipeline_energy_by_site(_valid_pipelines(spark, root), _valid_jobs(spark, root))


PIPELINE_ENERGY_BY_SITE_SQL = COMMIT_HISTORY_SQL.replace(
    "SELECT pipeline_id, count(*) AS job_count", "SELECT pipeline_id, site, count(*) AS job_count").replace(
    "GROUP BY pipeline_id)", "GROUP BY pipeline_id, site)").replace(
    "ON r.pipeline_id = p.pipeline_id", "ON r.pipeline_id = p.pipeline_id AND r.site = p.site")


def reconcile_run_energy(spark: SparkSession, root: str) -> DataFrame:
    """Measured energy of pipeline runs against the sum of their jobs."""
    return commits.reconcile_run_energy(_valid_pipelines(spark, root), _valid_jobs(spark, root))


RECONCILE_RUN_ENERGY_SQL = COMMIT_HISTORY_SQL.partition(", per AS (")[0] + """
, measured AS (SELECT pipeline_id, site, total_pipeline_energy_j AS run_j FROM valid_runs WHERE pipeline_id <> ''),
sums AS (SELECT pipeline_id, site, sum(total_energy_j) AS jobs_j, count(*) AS n FROM valid
  WHERE pipeline_id <> '' GROUP BY pipeline_id, site)
SELECT pipeline_id, site, run_j, jobs_j, coalesce(n, 0) AS job_count, 100 * jobs_j / run_j AS covered_pct,
  CASE WHEN n IS NULL THEN 'run_only' WHEN run_j IS NULL THEN 'jobs_only' ELSE 'both' END AS status
FROM measured FULL JOIN sums USING (pipeline_id, site)
"""
