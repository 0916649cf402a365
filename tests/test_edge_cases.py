"""Boundary cases of the operators on small tables built here.

Rows are made up for the tests; names such as ``build`` or ``site_a`` are
placeholders, not real runs.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import numpy as np
import pytest

from wattlake.functions.ordering import grouped_quantiles, value_ranks, with_position
from wattlake.operators import cleaning, reports, stored


def _series(spark, values, job="build"):
    rows = [(i + 1, job, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "row_id long, job_name string, total_energy_j double")


def _repaired(spark, values):
    df = _series(spark, values)
    out = cleaning.repair_gaps(df, cols=("total_energy_j",)).orderBy("row_id")
    return [r.total_energy_j for r in out.collect()]


def test_repair_short_gaps_and_tail(spark):
    assert _repaired(spark, [None, 1.0, None, None, 4.0, None]) == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


@pytest.mark.parametrize("gap,expected", [(5, "interpolated"), (6, "carried"), (20, "carried"), (21, "empty")])
def test_repair_inner_gap_lengths(spark, gap, expected):
    values = [10.0] + [None] * gap + [10.0 + gap + 1]
    out = _repaired(spark, values)
    inner = out[1:-1]
    if expected == "interpolated":
        assert inner == pytest.approx([10.0 + i + 1 for i in range(gap)])
    elif expected == "carried":
        assert inner == [10.0] * gap
    else:
        assert inner == [None] * gap
    assert out[0] == 10.0 and out[-1] == values[-1]


def test_repair_across_chunks_matches_single_chunk(spark):
    random.seed(3)
    values = [None if random.random() < 0.4 else float(i) for i in range(300)]
    df = _series(spark, values)
    one = cleaning.repair_gaps(df, cols=("total_energy_j",))
    many = cleaning.repair_gaps(df, cols=("total_energy_j",), chunk_rows=25)
    a = {r.row_id: r.total_energy_j for r in one.collect()}
    b = {r.row_id: r.total_energy_j for r in many.collect()}
    assert a == b


def test_validation_boundaries(spark):
    rows = [(1, dt.datetime(2026, 3, 1), "p1", 1_000_000.0, 5.0),
            (2, dt.datetime(2026, 3, 1), "p2", 0.0, 10.0),
            (3, dt.datetime(2026, 3, 1), "p3", 0.0, 11.0),
            (4, dt.datetime(2026, 3, 1), None, 5.0, 5.0),
            (5, None, "", -1.0, -2.0),
            (6, dt.datetime(2026, 3, 1), "p6", 1_000_000.5, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, date timestamp, pipeline_id string, "
                                     "total_energy_j double, duration_s double")
    got = {r.row_id: (r.validation_flags, r.is_valid)
           for r in stored.with_validation(df).collect()}
    assert got[1] == ("", True)
    assert got[2] == ("", True)
    assert got[3] == ("zero_energy_suspect", True)
    assert got[4] == ("missing_pipeline_id", True)
    assert got[5] == ("missing_date,missing_pipeline_id,negative_energy,negative_duration", False)
    assert got[6] == ("energy_outlier", False)


def test_average_rank_percentile(spark):
    df = _series(spark, [1.0, 2.0, 2.0, 4.0])
    ranks = value_ranks(df, ["job_name"], "total_energy_j").collect()
    by_value = {r.total_energy_j: r.avg_rank / 4 for r in ranks}
    assert [by_value[v] for v in (1.0, 2.0, 4.0)] == [0.25, 0.625, 1.0]


def test_resample_weekly_keeps_empty_weeks(spark):
    rows = [(1, dt.datetime(2026, 6, 1, 10), 5.0), (2, dt.datetime(2026, 6, 16, 10), 7.0)]
    df = spark.createDataFrame(rows, "row_id long, date timestamp, total_energy_j double")
    out = {r.week_end: (r.total_j, r.avg_j, r["count"]) for r in reports.resample_weekly(df).collect()}
    assert out == {dt.date(2026, 6, 7): (5.0, 5.0, 1), dt.date(2026, 6, 14): (0.0, None, 0),
                   dt.date(2026, 6, 21): (7.0, 7.0, 1)}


def _ranks(values):
    order = sorted(values)
    first = {}
    for i, v in enumerate(order):
        first.setdefault(v, []).append(i + 1)
    return {v: sum(r) / len(r) for v, r in first.items()}


def test_exact_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(5)
    hot = rng.exponential(10, 3000).round(2)
    cold = rng.normal(50, 5, 40).round(1)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in grouped_quantiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}, "n").collect()}
    for name, data in (("hot", hot), ("cold", cold)):
        assert got[name].n == len(data)
        assert got[name].p50 == pytest.approx(float(np.percentile(data, 50)))
        assert got[name].p99 == pytest.approx(float(np.percentile(data, 99)))
    assert "none" not in got


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 3, (i * 7919) % 1000, i) for i in range(900)]
    df = spark.createDataFrame(rows, "g int, k int, row_id long")
    a = {r.row_id: r._pos for r in with_position(df, ["g"], ["k", "row_id"], num_partitions=2).collect()}
    b = {r.row_id: r._pos for r in with_position(df, ["g"], ["k", "row_id"], num_partitions=9).collect()}
    assert a == b
    per_group = {}
    for g, k, rid in rows:
        per_group.setdefault(g, []).append((k, rid))
    for g, items in per_group.items():
        for pos, (_, rid) in enumerate(sorted(items)):
            assert a[rid] == pos


def test_winsorize_nulls_negatives_and_caps(spark):
    values = [float(v) for v in range(1, 101)] + [-5.0, None]
    df = _series(spark, values)
    out = cleaning.winsorize(df, cols=("total_energy_j",)).orderBy("row_id").collect()
    cap = float(np.percentile([v for v in values if v is not None and v >= 0] + [0.0], 99))
    got = [r.total_energy_j for r in out]
    assert got[100] is None
    assert got[101] == 0.0
    assert max(v for v in got if v is not None) == pytest.approx(cap)
