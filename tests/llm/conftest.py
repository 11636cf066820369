"""Fixture for the smallest sample corpus, used by tests with expensive brute-force checks."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
