"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001 / sf0.01 / sf0.1 table sets (and the small
``odd`` set with nulls, repeated rows and repeated keys) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tickpanel.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="tickpanel-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="tickpanel-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    p = os.path.join(data_root(), "odd")
    if not os.path.isdir(p):
        pytest.skip("no odd table set")
    return p


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
