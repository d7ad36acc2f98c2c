"""The tables that tests read, and the folder that holds them (TEST_DATA_DIR)."""

from __future__ import annotations

import os

import pytest

TABLES = ("mortality", "causes", "health_plans", "education", "county_profiles", "topic_terms")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
