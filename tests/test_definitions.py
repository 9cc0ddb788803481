"""Each query's DataFrame plan equals its plain-SQL definition on the landed tables."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_dir

from leadlens.operators.sql import available, definition_sql
from leadlens.plans import jobs

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_definition(spark, name):
    folder = data_dir(os.environ.get("LEADLENS_TEST_SCALE", "sf0.001"))
    assert_same_rows(getattr(jobs, name)(spark, folder), definition_sql(name), folder)
