"""Corrections, dashboards, file outcomes and the policy grid, on rows made up for the tests and on stored tables."""

import datetime as dt

import pytest

from oracle import data_root
from wattlake.operators import changes
from wattlake.plans import dashboards, reporting
from wattlake.sources import tables


def test_corrections_compare_first_and_last_version(spark):
    day = dt.datetime(2026, 4, 1)
    zeros = (0.0,) * 5
    rows = [(1, "p", "build", "s", day, 1.0, 5.0, *zeros), (2, "p", "build", "s", day, 1.0, 7.0, *zeros),
            (3, "q", None, "s", day, None, None, *zeros), (4, "", "build", "s", day, 1.0, 1.0, *zeros),
            (5, "", "build", "s", day, 1.0, 2.0, *zeros), (6, "r", "x", "s", day, 1.0, 3.0, *zeros)]
    columns = ("pipeline_id string, job_name string, site string, date timestamp, duration_s double, total_energy_j double, "
               "cpu_j double, ram_j double, sd_j double, nic_j double, gpu_j double")
    stored = spark.createDataFrame(rows, f"row_id long, {columns}")
    late = [(1, 1, "p", "build", "s", day, 1.0, 5.0, *zeros), (1, 2, "q", None, "s", day, 0.0, 0.0, *zeros),
            (2, 1, "r", "x", "s", day, 1.0, -3.0, *zeros)]
    for landed in (late, late + [(3, *row[1:]) for row in late]):
        got = changes.ignored_corrections(stored, spark.createDataFrame(landed, f"file_id long, line int, {columns}")).collect()
        assert sorted(tuple(r)[4:] for r in got) == [(2, 3.0, -3.0, True, False), (2, 5.0, 5.0, True, True)]


def test_dashboard_figures_are_those_of_the_panels(spark):
    root = data_root("sf0.001")
    figures = dashboards.dashboard_figures(spark, root)
    got = {(r.panel, tuple(r.labels), r.measure): r.value for r in figures.collect()}
    assert len({panel for panel, _, _ in got}) >= 20
    kpis = reporting.energy_kpis(spark, root).first().asDict()
    assert {m: v for (p, _, m), v in got.items() if p == "energy_kpis"} == pytest.approx(kpis)
    for row in reporting.daily_site_trend(spark, root).collect():
        assert abs(got["daily_site_trend", (f"{row.day:%Y-%m-%d %H:%M:%S}", row.site, row.arch), "total_j"] - row.total_j) < 1e-6
    assert dashboards.dashboard_figures(spark, root).count() == figures.count()
