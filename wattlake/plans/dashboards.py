"""Dashboard refreshes, view health counts and the whole analysis batch.

A dashboard refresh computes every panel for one ``as_of`` time and stores
their figures in place of those of the refresh before.
"""

from __future__ import annotations

import time
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators import commits, health, stored, views
from wattlake.operators.panels import panel_figures
from wattlake.plans import analysis, curation, modelling, operations, prediction, reporting, statistics
from wattlake.plans.curated import clean_table, feature_table, state_folder, write_curated
from wattlake.session import materialize, work_root
from wattlake.session import stored as stored_table
from wattlake.sources import tables


def _counts(panels: dict[str, DataFrame], label: str) -> DataFrame:
    out = None
    for name, df in panels.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The stored job rows, written once for all panels of a refresh."""
    return materialize(stored.stored_jobs(tables.job_runs(spark, root)))


def _refreshed(spark: SparkSession, root: str, name: str, panels: dict[str, DataFrame]) -> DataFrame:
    """Store the figures of the panels and return them, from a copy that the next refresh leaves alone."""
    folder = f"{work_root(spark)}/dashboards/{sha1(root.encode()).hexdigest()[:16]}/{name}"
    figures = stored_table(panel_figures(panels))
    figures.write.mode("overwrite").parquet(folder)
    return figures


def overview_panels(spark: SparkSession, root: str, runs: DataFrame, as_of=views.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every panel of the energy overview dashboard, from the stored job rows ``runs`` and the other tables."""
    jobs = runs.where("is_valid")
    comps = stored.valid_components(tables.component_runs(spark, root))
    pipes = stored.valid_pipelines(tables.pipeline_runs(spark, root))
    log = tables.ingest_cycles(spark, root)
    return {
        "site_picker": views.dimension_values(runs),
        "energy_kpis": views.energy_kpis(jobs, as_of),
        "ebpf_coverage": views.ebpf_coverage(jobs),
        "ingestion_success": health.ingestion_success(log, as_of),
        "daily_site_trend": views.daily_site_trend(jobs, as_of),
        "site_totals": views.site_totals(jobs, as_of),
        "energy_by_arch": views.energy_by_arch(jobs),
        "measurement_comparison": views.measurement_comparison(jobs),
        "measurement_trend": views.measurement_trend(jobs, as_of),
        "top_jobs_by_total": views.top_jobs_by_total(jobs),
        "top_repos_by_run_energy": commits.top_repos_by_run_energy(pipes),
        "component_trend": views.component_trend(comps, as_of),
        "component_power_by_job": views.component_power_by_job(comps),
        "monthly_category_energy": views.monthly_category_energy(jobs),
        "weekly_energy_delta": views.weekly_energy_delta(jobs),
        "ingestion_volume": health.ingestion_volume(log, as_of),
        "lineage_quality": health.lineage_quality(tables.file_lineage(spark, root)),
    }


def overview_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every panel of the overview and return its figures."""
    return _refreshed(spark, root, "overview", overview_panels(spark, root, dashboard_jobs(spark, root)))


def commit_evolution_panels(spark: SparkSession, root: str, runs: DataFrame, repo: str = views.DEFAULT_REPO,
                            as_of=views.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every panel of the per-repository commit and job evolution dashboard."""
    jobs = runs.where("is_valid")
    pipes = stored.valid_pipelines(tables.pipeline_runs(spark, root))
    comps = stored.valid_components(tables.component_runs(spark, root))
    return {
        "repo_and_job_pickers": views.dimension_values(runs, repo),
        "commit_timeline": commits.commit_timeline(pipes, repo),
        "job_structure_evolution": views.job_structure_evolution(jobs.where(F.col("repo_name") == repo)),
        "job_daily_trend": views.job_daily_trend(jobs, repo, as_of),
        "top_commits": commits.top_commits(pipes, jobs, repo),
        "recent_regressions": commits.recent_regressions(pipes, repo),
        "component_power_trend": views.component_power_trend(comps, repo, as_of),
        "energy_by_trigger": views.energy_by_trigger(jobs, repo),
        "top_branches": views.top_branches(jobs, repo),
        "zero_suspects_daily": views.zero_suspects_daily(runs, repo, as_of),
    }


def commit_evolution_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every commit-evolution panel for one repository and return its figures."""
    return _refreshed(spark, root, "commit_evolution", commit_evolution_panels(spark, root, dashboard_jobs(spark, root)))


def dashboard_figures(spark: SparkSession, root: str) -> DataFrame:
    """Refresh both dashboards at once, without the pickers and the site totals that the daily trend adds up to."""
    runs = dashboard_jobs(spark, root)
    panels = overview_panels(spark, root, runs) | commit_evolution_panels(spark, root, runs)
    left_out = ("site_picker", "repo_and_job_pickers", "site_totals")
    return _refreshed(spark, root, "both", {name: panel for name, panel in panels.items() if name not in left_out})


VIEWS = {
    "daily_energy_by_site": reporting.daily_energy_by_site,
    "energy_by_measurement": reporting.energy_by_measurement,
    "job_energy_ranking": reporting.job_energy_ranking,
    "component_energy_daily": reporting.component_energy_daily,
    "monthly_job_energy": reporting.monthly_job_energy,
    "ingestion_health": operations.ingestion_health,
    "commit_history": reporting.commit_history,
    "commit_energy_delta": reporting.commit_energy_delta,
    "job_structure_evolution": reporting.job_structure_evolution,
    "weekly_energy_delta": reporting.weekly_energy_delta,
}


def view_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each reporting view, as a health check after a load."""
    panels = {name: fn(spark, root) for name, fn in VIEWS.items()}
    return _counts(panels, "view_name")


VIEW_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in (
        ("daily_energy_by_site", reporting.DAILY_ENERGY_BY_SITE_SQL),
        ("energy_by_measurement", reporting.ENERGY_BY_MEASUREMENT_SQL),
        ("job_energy_ranking", reporting.JOB_ENERGY_RANKING_SQL),
        ("component_energy_daily", reporting.COMPONENT_ENERGY_DAILY_SQL),
        ("monthly_job_energy", reporting.MONTHLY_JOB_ENERGY_SQL),
        ("ingestion_health", operations.INGESTION_HEALTH_SQL),
        ("commit_history", reporting.COMMIT_HISTORY_SQL),
        ("commit_energy_delta", reporting.COMMIT_ENERGY_DELTA_SQL),
        ("job_structure_evolution", reporting.JOB_STRUCTURE_EVOLUTION_SQL),
        ("weekly_energy_delta", reporting.WEEKLY_ENERGY_DELTA_SQL)))


def notebook_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole analysis batch, store what each stage finds, and report its rows, seconds and folder.

    Load and clean, audit, features, statistics, model, policies, drift
    check and exports; all of them go under the session's work folder.
    """
    out = f"{state_folder(spark, root)}/analysis"
    stages = [
        ("clean", lambda: clean_table(spark, root)),
        ("audit", lambda: curation.cleaning_audit(spark, root)),
        ("anomalies", lambda: statistics.anomaly_report(spark, root)),
        ("quality", lambda: statistics.quality_report(spark, root)),
        ("features", lambda: feature_table(spark, root)),
        ("site_stats", lambda: analysis.site_stats(spark, root)),
        ("project_summary", lambda: analysis.project_summary(spark, root)),
        ("category_summary", lambda: analysis.category_summary(spark, root)),
        ("distribution_shape", lambda: statistics.distribution_shape(spark, root)),
        ("mann_whitney", lambda: statistics.mann_whitney_sources(spark, root)),
        ("model", lambda: prediction.train_energy_model(spark, root)),
        ("feature_importance", lambda: prediction.feature_importance(spark, root)),
        ("policy", lambda: modelling.compare_policies(spark, root)),
        ("drift", lambda: statistics.detect_drift(spark, root)),
        ("optimization_report", lambda: analysis.optimization_report(spark, root)),
        ("run_summary", lambda: analysis.run_summary(spark, root)),
    ]
    report = []
    for name, make in stages:
        start = time.perf_counter()
        make().write.mode("overwrite").parquet(f"{out}/{name}")
        rows = spark.read.parquet(f"{out}/{name}").count()
        report.append((name, int(rows), round(time.perf_counter() - start, 3), f"{out}/{name}"))
    start = time.perf_counter()
    write_curated(clean_table(spark, root), f"{out}/curated")
    analysis.export_energy_summary(spark, root)
    report.append(("exports", 2, round(time.perf_counter() - start, 3), f"{out}/curated"))
    return spark.createDataFrame(report, "stage string, rows bigint, seconds double, folder string")
