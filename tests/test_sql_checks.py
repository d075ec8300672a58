"""Every job that has a SQL statement beside it returns the same rows."""

from __future__ import annotations

import os

import pytest

from shelfcast.jobs import JOBS
from shelfcast.plans.oracle import sql_names

from compare import assert_same_rows, run_sql

CHECKED = [name for name in sql_names() if name in JOBS]
ONLY = [n for n in os.environ.get("SHELFCAST_ONLY", "").split(",") if n]
if ONLY:
    CHECKED = [n for n in CHECKED if n in ONLY]


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_small(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    cols, rows = run_sql(sf0001, name)
    assert_same_rows(df.columns, df.collect(), cols, rows)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    cols, rows = run_sql(odd_dir, name)
    assert_same_rows(df.columns, df.collect(), cols, rows)
