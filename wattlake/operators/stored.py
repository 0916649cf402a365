"""Stored fact tables as the reporting views see them.

Loaded tables hold exact repeats and re-sent keys.  The first loaded row of
each natural key wins, as an idempotent insert would keep it; validation
then decides which rows the views count.

De-duplication is a grouped ``min_by`` on the key: it aggregates map-side,
so exact repeats and hot keys collapse before the shuffle, and null key
parts group together as the natural key requires.  Each column is an
aggregate of its own, so a view that needs few columns reads and shuffles
only those, and a filter on a key column reaches the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions import labels
from wattlake.functions.validation import ENERGY_LIMIT_J, validation_columns

ENERGY_COLS = ("total_energy_j", "cpu_j", "ram_j", "sd_j", "nic_j", "gpu_j")
COMPONENT_COLS = ("cpu_j", "ram_j", "sd_j", "nic_j", "gpu_j")
JOB_NUMBERS = ("duration_s", "cpu_j", "ram_j", "sd_j", "nic_j", "gpu_j", "total_energy_j")
COMPONENT_NUMBERS = ("duration_s", "avg_power_w", "total_energy_j")

JOB_KEY = ("pipeline_id", "job_name", "date", "site")
COMPONENT_KEY = ("pipeline_id", "job_name", "component", "site", "date")
PIPELINE_KEY = ("pipeline_id", "site")


def distinct_rows(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per load id; rows sharing an id are exact copies."""
    return df.dropDuplicates([id_col])


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key, nulls equal.

    Rows of one key with the same ``order_col`` must be exact copies.
    """
    kept = [F.min(c).alias(c) if c == order_col else F.min_by(c, order_col).alias(c)
            for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*kept).select(*df.columns)


def fill_numbers(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Null numbers count as ``value``."""
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def deduplicate_jobs(job_runs: DataFrame) -> DataFrame:
    """One stored job row per (pipeline_id, job_name, date, site): the first loaded."""
    return first_per_key(job_runs, JOB_KEY)


def with_validation(df: DataFrame, energy: str = "total_energy_j",
                    duration: str | None = "duration_s") -> DataFrame:
    """Add ``validation_flags`` and ``is_valid``; null numbers count as 0."""
    e = F.coalesce(F.col(energy), F.lit(0.0))
    d = F.coalesce(F.col(duration), F.lit(0.0)) if duration else F.lit(0.0)
    flags, valid = validation_columns(F.col("date"), F.col("pipeline_id"), e, d)
    return df.withColumn("validation_flags", flags).withColumn("is_valid", valid)


def validate_job_rows(job_runs: DataFrame) -> DataFrame:
    """Validation flags and verdict for every distinct stored job row."""
    return with_validation(distinct_rows(job_runs)).select("row_id", "validation_flags", "is_valid")


def with_job_labels(df: DataFrame) -> DataFrame:
    """Normalised measurement source, project, category and architecture.

    ``project_name`` and ``category`` are replaced; ``measurement_src`` and
    ``arch_norm`` are added, and ``arch`` keeps the stored value.
    """
    return (df.withColumn("measurement_src", labels.measurement_src(F.col("measurement")))
              .withColumn("project_name", labels.ingest_project(F.col("project_name"), F.col("repo_name")))
              .withColumn("category", labels.ingest_category(F.col("category"), F.col("repo_name")))
              .withColumn("arch_norm", labels.default_arch(F.col("arch"))))


def normalize_job_labels(job_runs: DataFrame) -> DataFrame:
    """Label normalisation of each distinct stored job row."""
    return (with_job_labels(distinct_rows(job_runs))
            .select("row_id", "measurement_src", "project_name", "category",
                    F.col("arch_norm").alias("arch")))


def stored_jobs(job_runs: DataFrame) -> DataFrame:
    """De-duplicated job rows, null numbers as 0, labelled and validated."""
    return with_job_labels(with_validation(fill_numbers(deduplicate_jobs(job_runs), JOB_NUMBERS)))


def valid_jobs(job_runs: DataFrame) -> DataFrame:
    """The stored job rows that validation keeps."""
    return stored_jobs(job_runs).where(F.col("is_valid"))


def stored_components(component_runs: DataFrame) -> DataFrame:
    """De-duplicated component rows, null numbers as 0, with ``is_valid``."""
    df = fill_numbers(first_per_key(component_runs, COMPONENT_KEY), COMPONENT_NUMBERS)
    e, d = F.col("total_energy_j"), F.col("duration_s")
    valid = F.col("date").isNotNull() & (e >= 0) & (d >= 0) & (e <= ENERGY_LIMIT_J)
    return df.withColumn("is_valid", valid)


def valid_components(component_runs: DataFrame) -> DataFrame:
    return stored_components(component_runs).where(F.col("is_valid"))


def stored_pipelines(pipeline_runs: DataFrame) -> DataFrame:
    """One row per (pipeline_id, site), the first loaded; zero totals invalid.

    A run whose measured energy is exactly zero is a failed measurement and
    is invalidated on top of the ingestion rules.
    """
    df = fill_numbers(first_per_key(pipeline_runs, PIPELINE_KEY), ("total_pipeline_energy_j",))
    p = F.col("total_pipeline_energy_j")
    valid = F.col("date").isNotNull() & (p >= 0) & (p <= ENERGY_LIMIT_J) & (p != 0)
    return df.withColumn("is_valid", valid)


def invalidate_zero_runs(pipeline_runs: DataFrame) -> DataFrame:
    return stored_pipelines(pipeline_runs).select(
        "row_id", "pipeline_id", "site", "total_pipeline_energy_j", "is_valid")


def valid_pipelines(pipeline_runs: DataFrame) -> DataFrame:
    return stored_pipelines(pipeline_runs).where(F.col("is_valid"))
