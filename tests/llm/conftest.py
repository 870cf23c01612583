"""Fixture for the sample corpus."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")
