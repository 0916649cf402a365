"""Ingestion health and lineage panels.

The ingestion log has one row per cycle with four counters; the lineage
table one row per processed source file.  Both are small compared with the
fact tables, but the operators are ordinary grouped aggregations and scale
with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.views import DEFAULT_AS_OF, since, ts_literal

SEED_SOURCE_FILE = "ingestion_log_seed"
SEED_SITE = "all_sites"
SEED_FILE_TYPE = "master"
SEED_NOTES = "seeded from ingestion_log"


def _pct(num, den, places: int):
    return F.round(F.try_divide(num * 100.0, F.when(den != 0, den)), places)


def ingestion_health(log: DataFrame) -> DataFrame:
    """Hourly counter sums and success rate over the whole log."""
    hourly = (log.groupBy(F.date_trunc("hour", F.col("run_at")).alias("hour"))
                 .agg(F.sum("files_collected").alias("files"),
                      F.sum("rows_ingested").alias("ingested"),
                      F.sum("rows_rejected").alias("rejected"),
                      F.sum("errors").alias("errors")))
    return hourly.withColumn("success_rate_pct", _pct(
        F.col("ingested"), F.col("ingested") + F.col("rejected"), 2))


def ingestion_success(log: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                      hours: int = 24) -> DataFrame:
    recent = log.where(since("run_at", as_of, hours=hours))
    sums = recent.agg(F.sum("rows_ingested").alias("ingested"),
                      F.sum("rows_rejected").alias("rejected"))
    return sums.withColumn("success_pct", _pct(
        F.col("ingested"), F.col("ingested") + F.col("rejected"), 1))


def ingestion_volume(log: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Hourly ingested and rejected rows whose hour lies in the window."""
    hour = F.date_trunc("hour", F.col("run_at"))
    recent = log.where(hour > (ts_literal(as_of) - F.make_dt_interval(F.lit(days))))
    return ingestion_health(recent).select("hour", "ingested", "rejected")


def lineage_quality(lineage: DataFrame) -> DataFrame:
    """Row totals and insert quality per site and file type."""
    sums = (lineage.groupBy("site", "file_type")
                   .agg(F.sum("rows_parsed").alias("parsed"),
                        F.sum("rows_inserted").alias("inserted"),
                        F.sum("rows_invalid").alias("invalid")))
    return sums.withColumn("quality_pct", _pct(F.col("inserted"), F.col("parsed"), 1))


def lineage_from_log(log: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Lineage rows seeded from the last week of ingestion cycles."""
    recent = log.where(since("run_at", as_of, days))
    return recent.select(
        "cycle_id", F.col("run_at").alias("recorded_at"),
        F.lit(SEED_SOURCE_FILE).alias("source_file"), F.lit(SEED_SITE).alias("site"),
        F.lit(SEED_FILE_TYPE).alias("file_type"),
        (F.col("rows_ingested") + F.col("rows_rejected")).alias("rows_parsed"),
        F.col("rows_ingested").alias("rows_inserted"),
        F.col("rows_rejected").alias("rows_invalid"),
        F.lit(SEED_NOTES).alias("notes"))
