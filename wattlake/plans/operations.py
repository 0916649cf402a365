"""Ingestion health and lineage panels bound to stored tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import health
from wattlake.session import work_root
from wattlake.sources import tables
from wattlake.sources.ingest import read_batches, write_batch

AS_OF_SQL = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"


def ingestion_health(spark: SparkSession, root: str) -> DataFrame:
    """Hourly ingestion counters and success rate over the whole log."""
    return health.ingestion_health(tables.ingest_cycles(spark, root))


INGESTION_HEALTH_SQL = """
SELECT date_trunc('hour', run_at) AS hour, sum(files_collected) AS files, sum(rows_ingested) AS ingested,
  sum(rows_rejected) AS rejected, sum(errors) AS errors,
  round(100.0 * sum(rows_ingested) / nullif(sum(rows_ingested) + sum(rows_rejected), 0), 2) AS success_rate_pct
FROM ingest_cycles GROUP BY ALL
"""


def ingestion_success(spark: SparkSession, root: str) -> DataFrame:
    """Rows ingested and rejected and the success rate over the last 24 hours."""
    return health.ingestion_success(tables.ingest_cycles(spark, root))


INGESTION_SUCCESS_SQL = f"""
SELECT sum(rows_ingested) AS ingested, sum(rows_rejected) AS rejected,
  round(100.0 * sum(rows_ingested) / nullif(sum(rows_ingested) + sum(rows_rejected), 0), 1) AS success_pct
FROM ingest_cycles WHERE run_at > {AS_OF_SQL} - INTERVAL 24 HOUR
"""


def ingestion_volume(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows ingested and rejected over the last seven days."""
    return health.ingestion_volume(tables.ingest_cycles(spark, root))


INGESTION_VOLUME_SQL = f"""
SELECT date_trunc('hour', run_at) AS hour, sum(rows_ingested) AS ingested, sum(rows_rejected) AS rejected
FROM ingest_cycles WHERE date_trunc('hour', run_at) > {AS_OF_SQL} - INTERVAL 7 DAY GROUP BY ALL
"""


def lineage_quality(spark: SparkSession, root: str) -> DataFrame:
    """Row totals and insert quality per site and file type."""
    return health.lineage_quality(tables.file_lineage(spark, root))


LINEAGE_QUALITY_SQL = """
SELECT site, file_type, sum(rows_parsed) AS parsed, sum(rows_inserted) AS inserted,
  sum(rows_invalid) AS invalid,
  round(100.0 * sum(rows_inserted) / nullif(sum(rows_parsed), 0), 1) AS quality_pct
FROM file_lineage GROUP BY ALL
"""


def lineage_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Seed the lineage table from the last week of ingestion cycles, each cycle once; all seeded rows."""
    path = f"{work_root(spark)}/lineage/{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    rows = health.lineage_from_log(tables.ingest_cycles(spark, root))
    seeded = read_batches(spark, path)
    fresh = rows if seeded is None else rows.join(seeded.select("cycle_id"), "cycle_id", "left_anti").select(rows.columns)
    if seeded is None or not fresh.isEmpty():
        write_batch(fresh, path, uuid.uuid4().hex)
    return read_batches(spark, path).select(rows.columns)


LINEAGE_FROM_LOG_SQL = f"""
SELECT cycle_id, run_at AS recorded_at, 'ingestion_log_seed' AS source_file, 'all_sites' AS site,
  'master' AS file_type, rows_ingested + rows_rejected AS rows_parsed, rows_ingested AS rows_inserted,
  rows_rejected AS rows_invalid, 'seeded from ingestion_log' AS notes
FROM ingest_cycles WHERE run_at > {AS_OF_SQL} - INTERVAL 7 DAY
"""
