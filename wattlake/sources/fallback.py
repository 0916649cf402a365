"""Load a fact table from the first source that answers and is not empty.

Sources, in order: a database table over JDBC, the stored Parquet table, a
converted lake, and the landed raw files parsed on the fly.  Each reader is
lazy; ``isEmpty`` reads at most one row to decide.  All return the same columns.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import path_exists
from wattlake.sources import tables
from wattlake.sources.lake import read_lake
from wattlake.sources.landing import KIND_NUMBERS, TEXT_COLUMNS, parse_landed_files

KIND_OF_TABLE = {tables.JOB_RUNS: "master", tables.COMPONENT_RUNS: "granularity",
                 tables.PIPELINE_RUNS: "pipeline"}
NAMES = {"master": ("job_name",), "granularity": ("job_name", "component"), "pipeline": ()}


def _database(spark: SparkSession, name: str) -> DataFrame | None:
    """The database's table, or None when none is configured or it does not answer."""
    url = spark.conf.get("wattlake.database.url", None)
    if not url:
        return None
    try:
        return spark.read.format("jdbc").option("url", url).option("dbtable", name).option("fetchsize", "10000").load()
    except Py4JJavaError as error:
        if not spark.sparkContext._jvm.java.lang.Class.forName("java.sql.SQLException").isInstance(error.java_exception):
            raise
        return None


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return tables.read_table(spark, root, name) if path_exists(spark, tables.table_path(root, name)) else None


def _lake(spark: SparkSession, name: str) -> DataFrame | None:
    folder = spark.conf.get("wattlake.lake.dir", None)
    return read_lake(spark, folder, KIND_OF_TABLE[name]) if folder and path_exists(spark, folder) else None


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    files = _stored(spark, root, tables.LANDING_FILES)
    return None if files is None else parse_landed_files(files).where(F.col("kind") == KIND_OF_TABLE[name])


def load_fact_table(spark: SparkSession, root: str, name: str) -> tuple[str, DataFrame]:
    """(source name, rows) of the first source of ``name`` that is there and has rows.

    A source that is there but cannot be read raises its error.
    """
    kind = KIND_OF_TABLE[name]
    columns = ["date", "site", *TEXT_COLUMNS, "measurement", *NAMES[kind], *KIND_NUMBERS[kind]]
    attempts = (("database", lambda: _database(spark, name)), ("stored", lambda: _stored(spark, root, name)),
                ("lake", lambda: _lake(spark, name)), ("raw", lambda: _raw(spark, root, name)))
    for source, make in attempts:
        rows = make()
        if rows is not None and not rows.isEmpty():
            return source, rows.select(*columns)
    raise RuntimeError(f"no source has rows for {name}")
