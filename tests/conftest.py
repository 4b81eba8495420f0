"""Shared Spark session for the tests (local mode, small shuffle width)."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session, checkpoint_dir

    session = build_session("local[8]", app_name="strata-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session
    session.stop()
