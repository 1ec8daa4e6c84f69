"""One local Spark session for all tests."""

from __future__ import annotations

import pytest

from gridlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    yield session
    session.stop()
