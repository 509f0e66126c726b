"""Shared fixture: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from support import make_spark


@pytest.fixture(scope="session")
def spark():
    session = make_spark()
    yield session
    session.stop()
