"""Every plan with a DuckDB statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import wattlake.plans
from oracle import assert_same

ORDERED = set()


def _cases():
    cases = []
    for info in pkgutil.iter_modules(wattlake.plans.__path__):
        module = importlib.import_module(f"wattlake.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.endswith("_CTE_SQL"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    cases.append(pytest.param(fn, getattr(module, attr), id=attr[:-4].lower()))
    return cases


@pytest.mark.parametrize("plan,sql", _cases())
def test_plan_matches_duckdb_sql(spark, root, plan, sql):
    assert_same(plan(spark, root), sql, root)


@pytest.mark.parametrize("plan,sql", _cases())
def test_plan_matches_duckdb_sql_on_odd_rows(spark, odd_root, plan, sql):
    assert_same(plan(spark, odd_root), sql, odd_root)
