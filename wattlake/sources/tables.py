"""Readers for the stored tables of the energy lake.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.session import ensure_utc

JOB_RUNS = "job_runs"
COMPONENT_RUNS = "component_runs"
PIPELINE_RUNS = "pipeline_runs"
LANDING_FILES = "landing_files"
INGEST_CYCLES = "ingest_cycles"
FILE_LINEAGE = "file_lineage"
SITES = "sites"
SCHEDULE_REQUESTS = "schedule_requests"
AGENT_TRAINING_LOG = "agent_training_log"

ALL_TABLES = (JOB_RUNS, COMPONENT_RUNS, PIPELINE_RUNS, LANDING_FILES,
              INGEST_CYCLES, FILE_LINEAGE, SITES, SCHEDULE_REQUESTS,
              AGENT_TRAINING_LOG)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JOB_RUNS)


def component_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COMPONENT_RUNS)


def pipeline_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PIPELINE_RUNS)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_FILES)


def ingest_cycles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INGEST_CYCLES)


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILE_LINEAGE)


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SITES)


def schedule_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCHEDULE_REQUESTS)


def agent_training_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AGENT_TRAINING_LOG)
