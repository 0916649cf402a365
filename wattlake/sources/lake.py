"""Raw files to the partitioned Parquet lake, converting each file version once.

A landed file is converted when its (path, MD5 of content) pair has not been
converted before; an identical re-arrival is skipped and a changed file is
converted again in full.  Rows are not validated on this path.  Each row is
filed under its own date's year and month.  The manifest of converted pairs
is a durable table next to the lake, so a rerun converts nothing new.

A lake is what its newest snapshot lists: a small file that names the live batches.  A
conversion writes its rows and its part of the manifest first, and both become
visible together when the next snapshot is put in place.  One that stops before
that leaves folders that nobody reads.  Compaction writes a lake of its own in the same way.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import path_exists
from wattlake.sources.ingest import batch_folder, site_arch, write_batch
from wattlake.sources.landing import PARSED_COLUMNS, file_kind, parse_landed_files

PARTITIONS = ("kind", "site", "year", "month")
# What a conversion reports; the lake itself keeps every parsed column.
LAKE_COLUMNS = ("file_id", "line", "kind", "site", "arch", "source_file", "date", "pipeline_id",
                "job_name", "component", "total_energy_j", "total_pipeline_energy_j", "year", "month")
STORED_COLUMNS = (*LAKE_COLUMNS, *[c for c in PARSED_COLUMNS if c not in LAKE_COLUMNS])


def file_versions(landing: DataFrame) -> DataFrame:
    """Energy files with their checksum; the first arrival of each (path, checksum)."""
    files = (landing.where(file_kind(F.col("path")).isNotNull())
                    .select("file_id", "path", F.md5("content").alias("checksum")))
    return files.groupBy("path", "checksum").agg(F.min("file_id").alias("file_id"))


def files_to_convert(landing: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """First arrivals of file versions not yet in the manifest."""
    versions = file_versions(landing)
    if manifest is None:
        return versions
    done = manifest.select("path", "checksum").distinct()
    return versions.join(done, ["path", "checksum"], "left_anti")


def lake_rows(landing: DataFrame, sites: DataFrame, chosen: DataFrame) -> DataFrame:
    """Parsed rows of the chosen files, with arch, source file, year and month."""
    picked = landing.join(chosen.select("file_id"), "file_id", "left_semi")
    parsed = site_arch(parse_landed_files(picked), sites)
    paths = picked.select(F.col("file_id").alias("_fid"), F.col("path").alias("source_file"))
    rows = parsed.join(paths, parsed["file_id"] == paths["_fid"]).drop("_fid")
    return (rows.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
                .select(*STORED_COLUMNS))


def convert_files_to_lake(landing: DataFrame, sites: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Rows the lake receives for the files that are new or changed."""
    return lake_rows(landing, sites, files_to_convert(landing, manifest))


def write_lake(rows: DataFrame, lake_root: str, batch_id: str) -> None:
    """ZSTD Parquet partitioned by kind, site, year and month, one folder per batch.

    Rows are clustered by the partition columns first, so each task writes
    few partition folders and files stay large; a busy site's month is split.
    """
    (rows.hint("rebalance", *PARTITIONS).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(*PARTITIONS).parquet(batch_folder(f"{lake_root}/data", batch_id)))


def snapshot(spark: SparkSession, lake_root: str) -> dict:
    """The newest snapshot of a lake: its number, its live batches and what it was made from."""
    folder = f"{lake_root}/snapshots"
    if not path_exists(spark, folder):
        return {"number": 0, "batches": [], "source": None}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    newest = max((f.getPath().getName() for f in files if f.getPath().getName().endswith(".json")), default=None)
    return json.loads(spark.read.text(f"{folder}/{newest}").first()[0]) if newest else {"number": 0, "batches": [], "source": None}


def commit_snapshot(spark: SparkSession, lake_root: str, before: dict, batches: list[str], source: str | None = None) -> None:
    """Make ``batches`` the live ones, in one step: the list is written aside and then renamed.

    Fails if another job has put a snapshot in place since ``before``.
    """
    number = before["number"] + 1
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{lake_root}/snapshots/{number:012d}.json")
    aside = jvm.org.apache.hadoop.fs.Path(f"{lake_root}/snapshots/.{uuid.uuid4().hex}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(aside, False)
    out.write(bytearray(json.dumps({"number": number, "batches": batches, "source": source}).encode()))
    out.close()
    if files.exists(target) or not files.rename(aside, target):
        raise RuntimeError(f"{lake_root} was changed by another job; run this one again")


def _live(spark: SparkSession, table: str, batches: list[str]) -> DataFrame | None:
    """The rows of a table's live batches, or None without any."""
    if not batches:
        return None
    return spark.read.option("basePath", table).parquet(*[batch_folder(table, b) for b in batches])


def run_conversion(landing: DataFrame, sites: DataFrame, lake_root: str,
                   batch_id: str | None = None) -> DataFrame:
    """Convert new and changed files into the lake and record them in the manifest.

    Returns the rows of this batch.  A batch that is live already is not converted again.
    """
    spark = landing.sparkSession
    batch_id = batch_id or uuid.uuid4().hex
    current = snapshot(spark, lake_root)
    if batch_id not in current["batches"]:
        chosen = files_to_convert(landing, _live(spark, f"{lake_root}/manifest", current["batches"]))
        if current["batches"] and chosen.isEmpty():
            return lake_rows(landing, sites, chosen)
        write_batch(chosen.withColumn("converted_at", F.current_timestamp()), f"{lake_root}/manifest", batch_id)
        write_lake(lake_rows(landing, sites, chosen), lake_root, batch_id)
        commit_snapshot(spark, lake_root, current, [*current["batches"], batch_id])
    return _typed(spark, f"{lake_root}/data", [batch_id]).drop("batch")


def current_files(landing: DataFrame) -> DataFrame:
    """Of each energy file the first arrival (file_id) of the content that it has now."""
    files = (landing.where(file_kind(F.col("path")).isNotNull())
                    .select("path", "file_id", F.md5("content").alias("checksum")))
    latest = files.groupBy("path").agg(F.max_by("checksum", "file_id").alias("checksum"))
    return files.join(latest, ["path", "checksum"]).groupBy("path").agg(F.min("file_id").alias("file_id"))


def compact_lake(landing: DataFrame, lake_root: str, target_root: str) -> DataFrame:
    """Write a lake of few files in which each source file counts once, with its latest content.

    The converted lake at ``lake_root`` stays as it is.  The new rows replace the
    old ones of ``target_root`` in one step; if neither the lake nor the landed files have changed
    since, nothing is written.  Returns the compacted lake.
    """
    spark = landing.sparkSession
    files = current_files(landing)
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "file_id").cast("decimal(38,0)"))).first()
    source = f"{lake_root} {snapshot(spark, lake_root)['number']} {state[0]} {state[1]}"
    before = snapshot(spark, target_root)
    if before["source"] != source:
        rows = read_lake(spark, lake_root).join(files.select("file_id"), "file_id", "left_semi")
        batch_id = uuid.uuid4().hex
        write_lake(rows.select(*STORED_COLUMNS), target_root, batch_id)
        commit_snapshot(spark, target_root, before, [batch_id], source)
    return read_lake(spark, target_root)


def _typed(spark: SparkSession, table: str, batches: list[str]) -> DataFrame:
    """Lake rows with given types of the partition columns, so a site named ``007`` stays text."""
    found = _live(spark, table, batches)
    types = {"kind": "string", "site": "string", "year": "int", "month": "int", "batch": "string"}
    schema = ", ".join(f"`{f.name}` {types.get(f.name, f.dataType.simpleString())}" for f in found.schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*[batch_folder(table, b) for b in batches])


def read_lake(spark, lake_root: str, kind: str | None = None) -> DataFrame:
    """All live rows of a lake, or those of one kind."""
    df = _typed(spark, f"{lake_root}/data", snapshot(spark, lake_root)["batches"])
    return df.where(F.col("kind") == kind) if kind else df


def partition_counts(lake: DataFrame) -> DataFrame:
    """Rows, source files and stored files of each partition."""
    return lake.select("*", F.col("_metadata.file_path").alias("_file")).groupBy("kind", "site", "year", "month").agg(
        F.count("*").alias("rows"), F.count_distinct("source_file").alias("source_files"), F.count_distinct("_file").alias("lake_files"))
