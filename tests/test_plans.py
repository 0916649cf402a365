"""Physical plans: views read only the columns and days that they need."""

import re

from wattlake.functions.ordering import grouped_quantiles
from wattlake.operators import cleaning
from wattlake.plans import reporting
from wattlake.sources import tables
from pyspark.sql import functions as F


def scan_of(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"FileScan.*", text)[0]


def test_recent_figures_read_few_columns_and_filter_in_the_scan(spark, root):
    scan = scan_of(reporting.energy_kpis(spark, root))
    assert "GreaterThan(date" in scan
    assert "branch" not in scan.partition("ReadSchema")[2]
    assert "cpu_j" not in scan.partition("ReadSchema")[2]


def test_energy_series_are_ordered_without_labels(spark, root, capsys):
    cleaning.clean_jobs(tables.job_runs(spark, root)).explain("formatted")
    windows = re.findall(r"\) Window\nInput.*", capsys.readouterr().out)
    assert windows and not any("branch" in w or "commit_id" in w for w in windows)


def test_quantiles_of_many_groups_are_read_from_a_table_of_known_size(spark):
    values = spark.range(5000).selectExpr("id % 7 AS g", "CASE WHEN id % 500 = 3 THEN double('NaN') ELSE (id - 900) / 3 END AS v")
    got = grouped_quantiles(values, ["g"], "v", {"low": 0.01, "mid": 0.5, "high": 1.0})
    want = values.groupBy("g").agg(*[F.percentile("v", F.lit(q)).alias(n) for n, q in (("low", 0.01), ("mid", 0.5))], F.max("v").alias("high"))
    rows = [sorted((r.g, round(r.low, 6), round(r.mid, 6), str(r.high)) for r in df.collect()) for df in (got, want)]
    assert rows[0] == rows[1]
    assert "FileScan" in got._jdf.queryExecution().executedPlan().toString()
