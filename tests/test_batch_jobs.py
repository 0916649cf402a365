"""Batch jobs store what they return, once, and a later session finds it."""

import subprocess
import sys

import pytest

from oracle import data_root
from wattlake.session import work_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


@pytest.fixture
def work(spark, tmp_path):
    spark.conf.set("wattlake.work.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("wattlake.work.dir")


def files(folder):
    return sorted(str(p) for p in folder.rglob("part-*"))


def test_a_later_session_finds_the_same_work_folder(tmp_path):
    code = ("from wattlake.session import build_session, work_root; "
            f"s = build_session('local[1]', extra={{'spark.checkpoint.dir': '{tmp_path}'}}); print('FOLDER', work_root(s))")
    found = {subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120).stdout.split("FOLDER")[1]
             for _ in range(2)}
    assert found == {f" {tmp_path}/wattlake-work\n"}
