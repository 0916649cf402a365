"""The curated job table and the feature table, built once for each state of the stored jobs.

Many queries read the same derived tables.  Each is computed once and written
as ZSTD Parquet under the session's work folder, with a table of row counts
beside the curated one, and read back by later queries and sessions.  A change
of the source files (names, sizes, times) builds new ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from wattlake.operators import cleaning, features
from wattlake.session import path_exists, work_root
from wattlake.sources import tables


def state_folder(spark: SparkSession, root: str) -> str:
    """Where the tables derived from the present job table lie."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(tables.table_path(root, tables.JOB_RUNS))
    files = path.getFileSystem(conf).listStatus(path)
    state = [root, *sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)]
    return f"{work_root(spark)}/curated/{hashlib.sha1(chr(10).join(state).encode()).hexdigest()[:16]}"


def write_curated(jobs: DataFrame, folder: str) -> None:
    """Store a curated job table as ZSTD Parquet, with the year and month of each run as numbers."""
    (jobs.withColumns({"year": F.year("date"), "month_number": F.month("date")})
         .write.mode("overwrite").option("compression", "zstd").parquet(folder))


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated job table of ``root``."""
    folder = state_folder(spark, root)
    if not path_exists(spark, f"{folder}/jobs/_SUCCESS"):
        runs = tables.job_runs(spark, root)
        write_curated(cleaning.clean_jobs(runs), f"{folder}/jobs")
        counts = runs.agg(F.count("*").alias("loaded"), F.count_distinct("row_id").alias("distinct_rows")).crossJoin(
            spark.read.parquet(f"{folder}/jobs").agg(F.count("*").alias("clean"))).withColumn("rejected", F.col("loaded") - F.col("clean"))
        counts.write.mode("overwrite").parquet(f"{folder}/row_counts")
    return spark.read.parquet(f"{folder}/jobs").select(*cleaning.CLEAN_COLUMNS)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The full feature table of ``root``, laid out for lookups by job and time."""
    folder = f"{state_folder(spark, root)}/features"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        features.write_features(features.build_features(clean_table(spark, root)), folder)
    return spark.read.parquet(folder)
