from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from wattlake.session import build_session
    session = build_session(master="local[4]", app_name="wattlake-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    from oracle import data_root
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
