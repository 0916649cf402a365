"""Landed-file parsing, idempotent ingestion, lake conversion and stream restarts.

The file contents below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F
from wattlake.sources import lake

LANDING_SCHEMA = "file_id long, path string, content string, modified_at timestamp"

# Made-up raw files: column order and spelling vary, a BOM, CRLF, quoted
# decimal commas, a repeated header, short rows and bad dates.
FILES = [
    (1, "raw/site_a/drop/master_energy_database.csv",
     "date,Pipeline ID,job_name,Total Energy-J,duration-s,CPU_J,measurement\r\n"
     "2026-04-01_10:00:00,100,build,\"12,5\",30,4,eBPF\r\n"
     "\r\n"
     "2026-02-30_10:00:00,101,lint,abc,NaN,-,proc\r\n"
     "2026-04-02,102,test\r\n"),
    (2, "raw/site_b/master_energy_database.csv",
     "﻿date,pipeline_id,job_name,total_energy_j,total_energy_j\n"
     "2026-04-01 11:00,200,build,1,2\n"),
    (3, "raw/site_a/granularity/history_docker_build_cpu.csv",
     "date,pipeline_id,duration_s,avg_power_w,total_energy_j,samples,measurement_source\n"
     "2026-04-01T09:00:00,100,10,1.5,15,12.9,process\n"),
    (4, "other/pipeline_summary.csv",
     "date,pipeline_id,total_pipeline_energy_j,trigger\n2026-04-01_08:00:00,100,99.5, Manual \n"),
    (5, "raw/site_a/notes.txt", "note,owner\nx,y\n"),
    (6, "raw/site_a/drop/master_energy_database.csv",
     "date,Pipeline ID,job_name,Total Energy-J,duration-s,CPU_J,measurement\r\n"
     "2026-04-01_10:00:00,100,build,\"12,5\",30,4,eBPF\r\n"
     "\r\n"
     "2026-02-30_10:00:00,101,lint,abc,NaN,-,proc\r\n"
     "2026-04-02,102,test\r\n"),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(fid, path, content, dt.datetime(2026, 4, 3)) for fid, path, content in FILES]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _by_line(df):
    return {(r.file_id, r.line): r for r in df.collect()}


def test_lake_converts_each_version_once(spark, landed):
    sites = spark.createDataFrame([("site_a", "aarch64")], "site string, arch string")
    root = tempfile.mkdtemp(prefix="wattlake-test-lake-")
    first = lake.run_conversion(landed, sites, root)
    assert sorted({r.file_id for r in first.collect()}) == [1, 2, 3, 4]
    again = lake.run_conversion(landed, sites, root)
    assert again.count() == 0
    rows = lake.read_lake(spark, root, "master")
    assert {(r.year, r.month) for r in rows.collect()} == {(2026, 4), (None, None)}


def test_interrupted_conversion_leaves_no_copies(spark, landed, monkeypatch):
    sites = spark.createDataFrame([("site_a", "aarch64")], "site string, arch string")
    root = tempfile.mkdtemp(prefix="wattlake-test-lake-")

    def stop(*_):
        raise RuntimeError("stopped before the snapshot")

    with monkeypatch.context() as patch:
        patch.setattr(lake, "commit_snapshot", stop)
        with pytest.raises(RuntimeError):
            lake.run_conversion(landed, sites, root)
    rows = lake.run_conversion(landed, sites, root).count()
    assert lake.read_lake(spark, root).count() == rows == lake.convert_files_to_lake(landed, sites).count() > 0
    stale = lake.snapshot(spark, root) | {"number": 0}
    with pytest.raises(RuntimeError):
        lake.commit_snapshot(spark, root, stale, [])


def test_compaction_keeps_the_latest_content_of_each_file(spark):
    head = "date,pipeline_id,job_name,total_energy_j\n"
    line = lambda k: f"2026-04-0{k}_10:00:00,{k},build,{k}.5\n"
    old, new = head + line(1) + line(2), head + line(3)
    path = lambda site: f"raw/{site}/master_energy_database.csv"
    files = [(1, path("007"), old), (2, path("A"), old), (3, path("a"), new), (4, path("007"), new), (5, path("A"), new),
             (6, path("A"), old), (7, path("b"), old), (8, path("b"), "")]
    landed = spark.createDataFrame(files, "file_id long, path string, content string")
    sites = spark.createDataFrame([("A", "aarch64")], "site string, arch string")
    root, target = (tempfile.mkdtemp(prefix="wattlake-test-lake-") for _ in range(2))
    for most in (3, 8):
        lake.run_conversion(landed.where(F.col("file_id") <= most), sites, root)
    before = lake.read_lake(spark, root).count()
    for _ in range(2):
        rows = lake.compact_lake(landed, root, target)
        assert sorted((r.site, r.file_id, r.line, r.pipeline_id, r.arch) for r in rows.collect()) == [
            ("007", 4, 1, "3", "x86_64"), ("A", 2, 1, "1", "aarch64"), ("A", 2, 2, "2", "aarch64"), ("a", 3, 1, "3", "x86_64")]
    assert lake.snapshot(spark, target)["number"] == 1 and lake.read_lake(spark, root).count() == before
    counts = {(r.site, r.month): (r.rows, r.source_files) for r in lake.partition_counts(lake.read_lake(spark, root)).collect()}
    assert counts == {("007", 4): (3, 1), ("A", 4): (3, 1), ("a", 4): (1, 1), ("b", 4): (2, 1)}
