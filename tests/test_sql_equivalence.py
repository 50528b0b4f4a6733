"""Test that the reference SQL statements correspond to registered jobs."""

import pytest

from qxbook.crosscheck import load_equivalent_sql
from qxbook.jobs import discover_jobs

JOBS, SQL = discover_jobs(), load_equivalent_sql()


def test_every_sql_statement_has_matching_job():
    assert set(SQL) <= set(JOBS)
