"""The curated job table the analyses read.

Steps, in order: null durations become 0; per job, negative energy readings
are dropped and each energy column is capped at the job's 99th percentile;
gaps in each job's series are repaired (short gaps interpolated, medium gaps
carried forward, long gaps left empty); categories and labels are
normalised; one row per run key is kept (the first loaded); only rows with a
date and plausible energy remain; time tags are added.

Per-job work never sorts a whole job in one task: quantiles come from
value counts and range-partitioned prefix sums, and the series repair runs
per fixed-size chunk of each job with copied neighbour rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions import labels
from wattlake.functions.joins import null_safe_join
from wattlake.functions.ordering import DEFAULT_CHUNK_ROWS, grouped_quantiles, with_chunks, with_position
from wattlake.operators.stored import ENERGY_COLS, JOB_KEY, distinct_rows
from wattlake.session import stored

# Gap lengths (in rows) for series repair: up to this many rows are
# interpolated, up to the second are carried forward, longer stay empty.
MAX_INTERPOLATE = 5
MAX_CARRY = 20
CAP_QUANTILE = 0.99
# Curated rows keep energy in [0, this) joules.
CURATED_ENERGY_LIMIT_J = 1_000_000.0

CLEAN_COLUMNS = ("row_id", "date", "pipeline_id", "commit_id", "repo_name", "project_name",
                 "category", "branch", "trigger", "site", "arch", "measurement_src", "job_name",
                 "duration_s", "cpu_j", "ram_j", "sd_j", "nic_j", "gpu_j", "total_energy_j",
                 "zero_suspect", "month", "week", "hour")


def winsorize(df: DataFrame, cols: Sequence[str] = ENERGY_COLS, by: Sequence[str] = ("job_name",),
              q: float = CAP_QUANTILE, rows: DataFrame | None = None) -> DataFrame:
    """Per group, null the negatives and cap each column at its q-quantile.

    Nulls count as 0 first.  The caps of all columns are found in one pass
    over a long (group, column, value) form of ``df``.  They are applied to
    ``rows``, the same rows with further columns, if given.
    """
    by = list(by)

    def without_negatives(df: DataFrame) -> DataFrame:
        value = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols}
        return df.withColumns({c: F.when(v >= 0, v) for c, v in value.items()})

    base = without_negatives(df if rows is None else rows)
    long = without_negatives(df).select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).alias("_v")) for c in cols])).alias("_e")
    ).select(*by, "_e._col", "_e._v")
    caps = grouped_quantiles(long, by + ["_col"], "_v", {"_cap": q})
    wide = caps.groupBy(*by).pivot("_col", list(cols)).agg(F.first("_cap"))
    wide = wide.select(*by, *[F.col(c).alias(f"_cap_{c}") for c in cols])
    joined = null_safe_join(base, wide, by, "left")
    for c in cols:
        cap = F.col(f"_cap_{c}")
        joined = joined.withColumn(c, F.when(F.col(c) > cap, cap).otherwise(F.col(c)))
    return joined.drop(*[f"_cap_{c}" for c in cols])


def _repaired(c: str, up: Window, down: Window) -> Column:
    """Repaired value of column ``c``, from running windows in both directions.

    ``up`` runs from the chunk start to the previous row, ``down`` from the
    chunk end to the next row; both are incremental, so each row costs O(1).
    A known value further than 21 rows away means the gap is too long.
    """
    place = F.when(F.col(c).isNotNull(), F.col("_pos"))
    reach = MAX_CARRY + 1
    prev, nxt = ({"p": F.last(place, ignorenulls=True).over(w), "v": F.last(c, ignorenulls=True).over(w)} for w in (up, down))
    ahead = F.row_number().over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1
    pos = F.col("_pos")
    near_prev = prev["p"].isNotNull() & (pos - prev["p"] <= reach)
    inner_gap = nxt["p"] - prev["p"] - 1
    interpolated = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
    trailing_gap = pos + ahead - prev["p"]
    return (F.when(F.col(c).isNotNull(), F.col(c))
             .when(~near_prev, F.lit(None))
             .when(nxt["p"].isNotNull(),
                   F.when(inner_gap <= MAX_INTERPOLATE, interpolated)
                    .when(inner_gap <= MAX_CARRY, prev["v"]))
             .when((ahead < reach) & (trailing_gap <= MAX_CARRY), prev["v"])
             .cast("double"))


def repair_gaps(df: DataFrame, cols: Sequence[str] = ENERGY_COLS, by: Sequence[str] = ("job_name",),
                order: Sequence[str] = ("row_id",), chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Fill gaps in each group's series, column by column.

    A gap is a run of nulls.  Gaps of up to 5 rows after a value are
    linearly interpolated by row position (at the series end the last value
    repeats); gaps of 6 to 20 rows carry the last value; longer gaps and
    leading gaps stay null.  Rows are positioned within the group and cut
    into chunks with 21 neighbour rows copied on each side, which covers
    every distance the rule looks at; inside a chunk, running windows in
    both directions find the nearest known values.  Rows that have their place in the
    group already, as ``_pos``, keep it.
    """
    by = list(by)
    reach = MAX_CARRY + 1
    positioned = df if "_pos" in df.columns else with_position(df, by, list(order))
    chunked = with_chunks(positioned, by, "_pos", before=reach, after=reach, chunk_rows=chunk_rows)
    chunked = chunked.repartition(*by, "_chunk")  # before the windows' own columns are added
    part = Window.partitionBy(*by, "_chunk")
    up = part.orderBy(F.col("_pos").asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = part.orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = chunked.select(*[(_repaired(c, up, down).alias(c) if c in cols else F.col(c))
                           for c in chunked.columns])
    return out.where(F.col("_home")).drop("_pos", "_chunk", "_home")


def winsorize_job_energy(job_runs: DataFrame) -> DataFrame:
    rows = distinct_rows(job_runs).select("row_id", "job_name", *ENERGY_COLS)
    return winsorize(rows).select("row_id", *ENERGY_COLS)


def repair_energy_gaps(job_runs: DataFrame) -> DataFrame:
    # Labels stay out, so only ids, jobs and energies are ordered; the rows are read several times.
    rows = stored(job_runs.select("row_id", "job_name", *ENERGY_COLS).dropDuplicates(["row_id", "job_name"]))
    return repair_gaps(winsorize(rows, rows=with_position(rows, ["job_name"], ["row_id"]))).select("row_id", *ENERGY_COLS)


def time_tags(df: DataFrame) -> DataFrame:
    """zero_suspect, month (yyyy-MM), week (its Monday) and UTC hour."""
    return (df.withColumn("zero_suspect", (F.col("total_energy_j") == 0) & (F.col("duration_s") > 10))
              .withColumn("month", F.date_format("date", "yyyy-MM"))
              .withColumn("week", F.to_date(F.date_trunc("week", F.col("date"))))
              .withColumn("hour", F.hour("date")))


def clean_jobs(job_runs: DataFrame) -> DataFrame:
    """The curated job table: repaired, relabelled, de-duplicated, plausible."""
    e = F.col("total_energy_j")
    energies = repair_energy_gaps(job_runs).where((e >= 0) & (e < CURATED_ENERGY_LIMIT_J))
    # Which row of a run counts depends on the stored keys only.
    dated = job_runs.where(F.col("date").isNotNull())
    first = dated.groupBy(*JOB_KEY).agg(F.min("row_id").alias("row_id")).select("row_id")
    kept = dated.drop(*ENERGY_COLS).join(energies.join(first, "row_id", "left_semi"), "row_id")
    labelled = (distinct_rows(kept)
                .withColumn("duration_s", F.coalesce(F.col("duration_s"), F.lit(0.0)))
                .withColumn("category", labels.analysis_category(F.col("category"), F.col("repo_name")))
                .withColumn("measurement_src", labels.measurement_src(F.col("measurement")))
                .withColumn("project_name", labels.analysis_project(F.col("project_name"), F.col("repo_name"))))
    return time_tags(labelled).select(*CLEAN_COLUMNS)


def clean_lake_jobs(rows: DataFrame) -> DataFrame:
    """The curated job table of lake rows, which ``file_id`` and ``line`` tell apart and order."""
    # A decimal holds any 64-bit file number and a 32-bit line together.
    numbered = rows.withColumn("row_id", F.expr("cast(file_id AS decimal(20,0)) * 4294967296BD + line"))
    clean = clean_jobs(numbered)
    return clean.withColumns({"file_id": F.expr("row_id div 4294967296BD"), "line": F.expr("cast(row_id % 4294967296BD AS int)")})


def cleaning_audit(job_runs: DataFrame, clean: DataFrame) -> DataFrame:
    """Loaded, clean and rejected row counts, date range and sites."""
    loaded = job_runs.agg(F.count(F.lit(1)).alias("loaded"))
    kept = clean.agg(F.count(F.lit(1)).alias("clean"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.sort_array(F.collect_set("site")).alias("sites"))
    return (loaded.crossJoin(kept)
                  .select("loaded", "clean", (F.col("loaded") - F.col("clean")).alias("rejected"),
                          "first_date", "last_date", "sites"))
