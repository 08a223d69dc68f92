"""Fixture for the smallest sample dataset, used to check named queries against brute-force references."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> Path:
    return data_root / "sf0.001"
