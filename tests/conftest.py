"""Shared fixtures: one local Spark session and the test data folders (from TEST_DATA_DIR)."""

from __future__ import annotations

import os

import pytest

from tablelens.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")
