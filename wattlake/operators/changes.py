"""Changes that the loaded tables do not show by themselves: lasting shifts and corrections that came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.joins import null_safe_join
from wattlake.functions.ordering import prefix_sums
from wattlake.operators.stored import ENERGY_COLS, JOB_NUMBERS, fill_numbers, with_validation
from wattlake.session import materialize


def job_energy_shifts(jobs: DataFrame, min_runs: int = 7) -> DataFrame:
    """For each job of a repository and site, the run that splits its energy best into two levels.

    The split leaves the least squared distance of all runs to their level's mean, with at least
    ``min_runs`` runs on each side; of equally good splits the earliest counts.  With the energies taken
    relative to the job's mean, the running sum before a run gives the gain of a split there, so one
    ordered pass measures all splits.
    """
    series = ["repo_name", "job_name", "site"]
    energy = F.col("total_energy_j")
    rows = jobs.select(*series, "date", "row_id", "commit_id", "total_energy_j")
    totals = (rows.groupBy(*series).agg(F.count("*").alias("runs"), F.avg(energy).alias("mean"), F.var_pop(energy).alias("spread"),
                                        F.min(energy).alias("least"), F.max(energy).alias("most"))
              .where((F.col("runs") >= 2 * min_runs) & (F.col("least") < F.col("most"))).drop("least", "most"))
    sums = prefix_sums(null_safe_join(rows, totals, series), series, ["date", "row_id"],
                       {"before": F.lit(1).cast("long"), "moved": energy - F.col("mean")})
    before, after, moved = F.col("before"), F.col("runs") - F.col("before"), F.col("moved")
    splits = materialize(sums.where((before >= min_runs) & (after >= min_runs)).select(
        *series, "runs", "row_id", "commit_id", "date", "before",
        (F.col("mean") + moved / before).alias("before_j"), (F.col("mean") - moved / after).alias("after_j"),
        F.least(F.lit(1.0), moved * moved / before / after / F.col("spread")).alias("explained")))
    best = splits.groupBy(*series).agg(F.max("explained").alias("top"))
    good = null_safe_join(splits, best, series).where("explained > top - 1e-9")
    columns = ["runs", "row_id", "commit_id", "date", "before_j", "after_j", "explained"]
    return good.groupBy(*series).agg(F.min_by(F.struct(*columns), "before").alias("split")).select(*series, "split.*")


def ignored_corrections(job_runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Job runs that came again with other figures, which loading ignores as the first row wins.

    ``landed`` holds parsed job rows of landed files; they came after those of ``job_runs``.
    Equal versions of a run are merged before its versions are compared.
    """
    run, figures = ["pipeline_id", "job_name", "site", "date"], ["duration_s", *ENERGY_COLS]

    def arrivals(rows: DataFrame, *order) -> DataFrame:
        known = rows.where("date IS NOT NULL AND pipeline_id <> ''")
        return fill_numbers(known.select(*run, *figures, F.struct(*order).alias("at")), JOB_NUMBERS)

    rows = arrivals(job_runs, F.lit(0).alias("source"), F.col("row_id").alias("number"), F.lit(0).alias("line")).unionByName(
        arrivals(landed, F.lit(1).alias("source"), F.col("file_id").alias("number"), F.col("line").alias("line")))
    versions = with_validation(rows.groupBy(*run, *figures).agg(F.min("at").alias("first"), F.max("at").alias("last")))
    verdict = F.struct("total_energy_j", "is_valid")
    compared = versions.groupBy(*run).agg(F.count("*").alias("versions"), F.min_by(verdict, "first").alias("kept"),
                                          F.max_by(verdict, "last").alias("latest")).where("versions > 1")
    return compared.select(*run, "versions", F.col("kept.total_energy_j").alias("kept_j"), F.col("latest.total_energy_j").alias("latest_j"),
                           F.col("kept.is_valid").alias("kept_valid"), F.col("latest.is_valid").alias("latest_valid"))
