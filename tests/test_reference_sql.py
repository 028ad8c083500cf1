"""Each job equals its reference SQL run on DuckDB over the same tables."""

import pytest

from ledgerlens.plans.reports import reference_sql
from oracle import compare, duck_connection
from jobs import job, jobs_with_sql

NAMES = jobs_with_sql()


def _check(spark, data_dir, name):
    con = duck_connection(data_dir)
    got, want = compare(job(name)(spark, data_dir), con, reference_sql(name))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_small_scale_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    _check(spark, odd_dir, name)
