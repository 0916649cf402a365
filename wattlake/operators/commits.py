"""Commit-level views over pipeline runs.

Pipeline energy is measured per run and site; it is not a sum of jobs.  Job
figures are aggregated per pipeline id first and joined to the runs as a
many-to-one join, so the join never multiplies job rows.  A run copied to
two sites sees the jobs of both, because runs match jobs on the pipeline id
alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions import labels
from wattlake.functions.ordering import with_chunks, with_position
from wattlake.operators.stored import COMPONENT_COLS, ENERGY_COLS
from wattlake.operators.views import DEFAULT_REPO


def jobs_per_pipeline(jobs: DataFrame) -> DataFrame:
    """Job count, mean duration and CPU, RAM and GPU sums per pipeline id."""
    return (jobs.where(F.col("pipeline_id").isNotNull())
                .groupBy(F.col("pipeline_id").alias("_jp"))
                .agg(F.count(F.lit(1)).alias("job_count"),
                     F.avg("duration_s").alias("avg_job_duration_s"),
                     F.sum("cpu_j").alias("total_cpu_j"),
                     F.sum("ram_j").alias("total_ram_j"),
                     F.sum("gpu_j").alias("total_gpu_j")))


def commit_history(pipelines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each valid run with the figures of its valid jobs (0 jobs: nulls)."""
    per = jobs_per_pipeline(jobs)
    joined = pipelines.join(per, pipelines["pipeline_id"] == per["_jp"], "left")
    return joined.select(
        "row_id", "date", "pipeline_id", "commit_id", "repo_name", "branch", "trigger",
        "total_pipeline_energy_j", "site",
        labels.measurement_src(F.col("measurement")).alias("measurement_src"),
        F.coalesce(F.col("job_count"), F.lit(0)).cast("bigint").alias("job_count"),
        "avg_job_duration_s", "total_cpu_j", "total_ram_j", "total_gpu_j")


def top_commits(pipelines: DataFrame, jobs: DataFrame, repo: str = DEFAULT_REPO,
                k: int = 20) -> DataFrame:
    """The costliest runs of a repository; copies at several sites merge."""
    runs = pipelines.where(F.col("repo_name") == repo)
    per = jobs_per_pipeline(jobs).select("_jp", "job_count")
    joined = runs.join(per, runs["pipeline_id"] == per["_jp"], "left")
    grouped = (joined.groupBy("commit_id", "branch", "date", "trigger", "total_pipeline_energy_j")
                     .agg(F.sum(F.coalesce(F.col("job_count"), F.lit(0))).cast("bigint").alias("jobs")))
    return (grouped.select("commit_id", "branch", F.to_date("date").alias("run_date"), "trigger",
                           F.round("total_pipeline_energy_j", 2).alias("pipeline_j"), "jobs",
                           F.col("date").alias("_date"))
                   .orderBy(F.desc("pipeline_j"), F.asc_nulls_last("_date"),
                            F.asc_nulls_last("commit_id"), F.asc_nulls_last("branch"),
                            F.asc_nulls_last("trigger"))
                   .limit(k).drop("_date"))


def with_previous_run(pipelines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every run after the first of its repository and branch: ``columns``, and those of the run before as struct ``prev``.

    Runs are positioned within (repo, branch) by the skew-safe ordering
    helper and the previous run is found in the same chunk, so a busy
    branch is never sorted in one task.
    """
    group = ["repo_name", "branch"]
    needed = dict.fromkeys(["row_id", *group, "date", *columns])
    pos = with_position(pipelines.select(*needed), group, ["date", "row_id"])
    chunked = with_chunks(pos, group, "_pos", before=1, after=0)
    w = Window.partitionBy(*group, "_chunk").orderBy("_pos")
    prev = F.lag(F.struct("_pos", *columns)).over(w)
    return (chunked.withColumn("prev", prev).where(F.col("_home") & (F.col("prev._pos") == F.col("_pos") - 1))
                   .select(*columns, "prev"))


def commit_energy_delta(pipelines: DataFrame, joule_places: int = 3,
                        pct_places: int = 2) -> DataFrame:
    """Change in pipeline energy from the previous run on the same repo and branch."""
    out = with_previous_run(pipelines, ["row_id", "commit_id", "repo_name", "branch", "date", "total_pipeline_energy_j"])
    cur, pj = F.col("total_pipeline_energy_j"), F.col("prev.total_pipeline_energy_j")
    return out.select(
        "row_id", "commit_id", "repo_name", "branch", "date",
        cur.alias("current_j"), pj.alias("prev_j"),
        F.round(cur - pj, joule_places).alias("delta_j"),
        F.round(F.try_divide((cur - pj) * 100.0, F.when(pj != 0, pj)), pct_places).alias("delta_pct"))


def explain_commit_delta(pipelines: DataFrame, jobs: DataFrame, noise: float = 1e-6) -> DataFrame:
    """What each job contributed to the energy change from one run to the next on a repository and branch.

    A run has the jobs of its own site.  Where either run has none, its figures are
    missing and the pair is left out.  Differences below ``noise`` count as 0.
    """
    sums = jobs.where("pipeline_id is not null").groupBy("pipeline_id", "site", "job_name").agg(
        *[F.sum(c).alias(c) for c in ENERGY_COLS])
    measured = sums.select("pipeline_id", "site", F.lit(True).alias("has_jobs")).distinct()
    runs = pipelines.join(measured, ["pipeline_id", "site"], "left")
    columns = ["row_id", "commit_id", "repo_name", "branch", "pipeline_id", "site", "has_jobs"]
    pairs = with_previous_run(runs, columns).where("has_jobs AND prev.has_jobs")
    # Each pair asks for the jobs of both runs; what they have in common meets again by pair and job.
    sides = pairs.select("row_id", F.col("prev.row_id").alias("prev_row_id"), "commit_id", "repo_name", "branch", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), "pipeline_id", "site"),
        F.struct(F.lit(-1).alias("sign"), F.col("prev.pipeline_id").alias("pipeline_id"), F.col("prev.site").alias("site")))).alias("side"))
    found = sides.select("*", "side.*").drop("side").join(sums, ["pipeline_id", "site"])
    energy = F.col("total_energy_j")

    def delta(column: str) -> Column:
        change = F.sum(F.col("sign") * F.col(column))
        return F.when(F.abs(change) < noise, 0.0).otherwise(change)

    ran = {1: F.count_if(F.col("sign") == 1) > 0, -1: F.count_if(F.col("sign") == -1) > 0}
    return found.groupBy("row_id", "prev_row_id", "commit_id", "repo_name", "branch", "job_name").agg(
        F.when(~ran[-1], "added").when(~ran[1], "removed").otherwise("kept").alias("change"),
        F.sum(F.when(F.col("sign") == 1, energy)).alias("current_j"), F.sum(F.when(F.col("sign") == -1, energy)).alias("prev_j"),
        delta("total_energy_j").alias("delta_j"), *[delta(c).alias(c.replace("_j", "_delta_j")) for c in COMPONENT_COLS])


def recent_regressions(pipelines: DataFrame, repo: str = DEFAULT_REPO, k: int = 10) -> DataFrame:
    """The latest commit-to-commit changes of one repository, either sign."""
    deltas = commit_energy_delta(pipelines.where(F.col("repo_name") == repo), 2, 1)
    return (deltas.orderBy(F.desc("date"), F.desc("row_id")).limit(k)
                  .select("row_id", "commit_id", "branch", "date", "delta_j", "delta_pct"))


def commit_timeline(pipelines: DataFrame, repo: str = DEFAULT_REPO) -> DataFrame:
    return (pipelines.where(F.col("repo_name") == repo)
                     .select("row_id", "date", "commit_id", "branch",
                             F.col("total_pipeline_energy_j").alias("energy_j"), "trigger")
                     .orderBy("date", "row_id"))


def top_repos_by_run_energy(pipelines: DataFrame, k: int = 10) -> DataFrame:
    return (pipelines.groupBy("repo_name")
                     .agg(F.round(F.avg("total_pipeline_energy_j"), 2).alias("avg_pipeline_j"),
                          F.count(F.lit(1)).alias("runs"))
                     .orderBy(F.desc("avg_pipeline_j"), F.asc("repo_name")).limit(k))


def run_energy_stats(pipelines: DataFrame) -> DataFrame:
    """Pipeline energy statistics per repository, per trigger and overall.

    One pass: each run is emitted once per level it belongs to.
    """
    levels = F.array_compact(F.array(
        F.struct(F.lit("repo").alias("level"), F.col("repo_name").alias("group")),
        F.when(F.col("trigger").isNotNull(),
               F.struct(F.lit("trigger").alias("level"), F.col("trigger").alias("group"))),
        F.struct(F.lit("all").alias("level"), F.lit("all").alias("group")),
    ))
    e = F.col("total_pipeline_energy_j")
    return (pipelines.select(F.explode(levels).alias("_l"), e)
                     .groupBy(F.col("_l.level").alias("level"), F.col("_l.group").alias("group"))
                     .agg(F.avg(e).alias("mean_j"), F.min(e).alias("min_j"), F.max(e).alias("max_j"),
                          F.count(F.lit(1)).alias("runs"))
                     .withColumn("range_j", F.col("max_j") - F.col("min_j"))
                     .select("level", "group", "mean_j", "min_j", "max_j", "range_j", "runs"))


def pipeline_energy_by_site(pipelines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Commit history in which a run has only the jobs of its own site."""
    per = jobs.where("pipeline_id is not null").groupBy("pipeline_id", "site").agg(
        F.count("*").alias("job_count"), F.avg("duration_s").alias("avg_job_duration_s"),
        F.sum("cpu_j").alias("total_cpu_j"), F.sum("ram_j").alias("total_ram_j"), F.sum("gpu_j").alias("total_gpu_j"))
    return pipelines.join(per, ["pipeline_id", "site"], "left").select(
        "row_id", "date", "pipeline_id", "commit_id", "repo_name", "branch", "trigger", "total_pipeline_energy_j", "site",
        labels.measurement_src(F.col("measurement")).alias("measurement_src"),
        F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        "avg_job_duration_s", "total_cpu_j", "total_ram_j", "total_gpu_j")


def reconcile_run_energy(pipelines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Measured energy of each run beside the sum of its jobs; runs and jobs without the other stay."""
    runs = pipelines.where("pipeline_id <> ''").select("pipeline_id", "site", F.col("total_pipeline_energy_j").alias("run_j"))
    sums = jobs.where("pipeline_id <> ''").groupBy("pipeline_id", "site").agg(
        F.sum("total_energy_j").alias("jobs_j"), F.count("*").alias("job_count"))
    return runs.join(sums, ["pipeline_id", "site"], "full").select(
        "pipeline_id", "site", "run_j", "jobs_j", F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        (100 * F.col("jobs_j") / F.col("run_j")).alias("covered_pct"),
        F.when(F.col("job_count").isNull(), "run_only").when(F.col("run_j").isNull(), "jobs_only").otherwise("both").alias("status"))
