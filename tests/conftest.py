"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` is taken from the
``TEST_DATA_DIR`` environment variable; tests that need it are skipped when it
is not set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from defectlens.session import ensure_checkpoint_dir, local_session

    s = local_session(cores=8, shuffle_partitions=8, app="defectlens-tests")
    s.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="defectlens-tests-", dir="/tmp")
    ensure_checkpoint_dir(s, os.path.join(scratch, "checkpoints"))
    s.conf.set("defectlens.output.dir", os.path.join(scratch, "tables"))
    yield s
    s.stop()


def data_dir(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
