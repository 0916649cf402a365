"""What changed and why: commits explained by job, lasting shifts, ignored corrections; with their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import changes, commits, stored, views
from wattlake.plans.curated import clean_table
from wattlake.plans.curation import CLEAN_JOBS_CTE
from wattlake.plans.reporting import STORED_JOBS_CTE, VALID_COMPONENTS_CTE, VALID_PIPELINES_CTE
from wattlake.sources import landing, tables


def explain_commit_delta(spark: SparkSession, root: str) -> DataFrame:
    """Each job's part in the energy change from one run to the next on its repository and branch."""
    return commits.explain_commit_delta(stored.valid_pipelines(tables.pipeline_runs(spark, root)),
                                        stored.valid_jobs(tables.job_runs(spark, root)))


_ENERGIES = ("total_energy_j", "cpu_j", "ram_j", "sd_j", "nic_j", "gpu_j")
_DELTAS = ", ".join(
    f"CASE WHEN abs(coalesce(c.{e}, 0) - coalesce(p.{e}, 0)) < 1e-6 THEN 0 ELSE coalesce(c.{e}, 0) - coalesce(p.{e}, 0) END AS "
    + ("delta_j" if e == "total_energy_j" else e.replace("_j", "_delta_j")) for e in _ENERGIES)

EXPLAIN_COMMIT_DELTA_SQL = STORED_JOBS_CTE.replace("WITH dedup", "WITH jdedup").replace("FROM dedup", "FROM jdedup") + (
    VALID_PIPELINES_CTE.replace("WITH dedup", ", dedup")) + f"""
, run_jobs AS (
  SELECT r.row_id, j.job_name, {", ".join(f"sum(j.{e}) AS {e}" for e in _ENERGIES)}
  FROM valid_runs r JOIN valid j ON r.pipeline_id = j.pipeline_id AND r.site = j.site GROUP BY ALL
), pairs AS (
  SELECT row_id, commit_id, repo_name, branch,
    lag(row_id) OVER (PARTITION BY repo_name, branch ORDER BY date, row_id) AS prev_row_id FROM valid_runs
), measured AS (
  SELECT * FROM pairs WHERE row_id IN (SELECT row_id FROM run_jobs) AND prev_row_id IN (SELECT row_id FROM run_jobs)
), names AS (
  SELECT m.*, j.job_name FROM measured m JOIN run_jobs j ON j.row_id IN (m.row_id, m.prev_row_id) GROUP BY ALL)
SELECT n.row_id, n.prev_row_id, n.commit_id, n.repo_name, n.branch, n.job_name,
  CASE WHEN p.row_id IS NULL THEN 'added' WHEN c.row_id IS NULL THEN 'removed' ELSE 'kept' END AS change,
  c.total_energy_j AS current_j, p.total_energy_j AS prev_j, {_DELTAS}
FROM names n LEFT JOIN run_jobs c ON c.row_id = n.row_id AND c.job_name IS NOT DISTINCT FROM n.job_name
LEFT JOIN run_jobs p ON p.row_id = n.prev_row_id AND p.job_name IS NOT DISTINCT FROM n.job_name
"""


def job_energy_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The run from which each job's energy lastingly changed."""
    return changes.job_energy_shifts(clean_table(spark, root))


JOB_ENERGY_SHIFTS_SQL = CLEAN_JOBS_CTE + """
, numbered AS (
  SELECT repo_name, job_name, site, row_id, commit_id, date, total_energy_j AS e,
    row_number() OVER series - 1 AS k, count(*) OVER same AS runs, avg(e) OVER same AS mean, e - mean AS d
  FROM clean WINDOW same AS (PARTITION BY repo_name, job_name, site), series AS (same ORDER BY date, row_id)
), splits AS (
  SELECT *, sum(d) OVER (PARTITION BY repo_name, job_name, site ORDER BY k) - d AS moved,
    sum(d * d) OVER (PARTITION BY repo_name, job_name, site) AS spread, max(e) OVER same > min(e) OVER same AS varies
  FROM numbered WINDOW same AS (PARTITION BY repo_name, job_name, site)
), costs AS (
  SELECT *, moved * moved * runs / (k * (runs - k)) / spread AS gain FROM splits WHERE varies AND k >= 7 AND runs - k >= 7
), good AS (
  SELECT *, row_number() OVER (PARTITION BY repo_name, job_name, site ORDER BY k) AS place FROM (
    SELECT *, max(gain) OVER (PARTITION BY repo_name, job_name, site) AS top FROM costs) WHERE gain > top - 1e-9)
SELECT repo_name, job_name, site, runs, row_id, commit_id, date, mean + moved / k AS before_j, mean - moved / (runs - k) AS after_j,
  least(1, gain) AS explained FROM good WHERE place = 1
"""


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Job runs that sites sent again with other figures."""
    landed = landing.parse_landed_files(tables.landing_files(spark, root)).where("kind = 'master'")
    return changes.ignored_corrections(tables.job_runs(spark, root), landed)


def job_evolution_panels(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the job evolution dashboard for every repository and job."""
    return views.job_evolution_panels(stored.stored_jobs(tables.job_runs(spark, root)),
                                      stored.valid_components(tables.component_runs(spark, root)))


_FIGURES = ("count(*) AS runs, sum(total_energy_j) AS total_j, avg(total_energy_j) AS avg_j, avg(duration_s) AS avg_duration_s")

JOB_EVOLUTION_PANELS_SQL = STORED_JOBS_CTE.replace("WITH dedup", "WITH jdedup").replace("FROM dedup", "FROM jdedup").replace(
    "valid AS", "vjobs AS") + VALID_COMPONENTS_CTE.replace("WITH dedup", ", dedup") + f"""
SELECT repo_name, job_name, 'day' AS section, CAST(date AS DATE) AS day, NULL AS label, {_FIGURES}, NULL::DOUBLE AS avg_power_w
FROM vjobs GROUP BY repo_name, job_name, CAST(date AS DATE)
UNION ALL SELECT repo_name, job_name, 'trigger', NULL, coalesce(trigger, 'auto'), {_FIGURES}, NULL
FROM vjobs GROUP BY repo_name, job_name, coalesce(trigger, 'auto')
UNION ALL SELECT repo_name, job_name, 'branch', NULL, branch, {_FIGURES}, NULL FROM vjobs GROUP BY repo_name, job_name, branch
UNION ALL SELECT repo_name, job_name, 'suspect', CAST(date AS DATE), NULL, {_FIGURES}, NULL
FROM stored WHERE date IS NOT NULL AND total_energy_j = 0 AND duration_s > 10 GROUP BY repo_name, job_name, CAST(date AS DATE)
UNION ALL SELECT repo_name, job_name, 'component', CAST(date AS DATE), component, {_FIGURES}, avg(avg_power_w)
FROM valid GROUP BY repo_name, job_name, CAST(date AS DATE), component
"""
