"""Every job with a SQL statement of its result beside it returns exactly that
statement's rows (DuckDB over the same Parquet tables), on the regular tables and
on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from erpmeld.jobs import changes, materials, orders, production, products, quality, reports, streams
from tests.compare import assert_same_rows, duck_connection

MODULES = [materials, orders, production, products, quality, reports, changes, streams]


def _jobs_with_sql():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                found.append(pytest.param(fn, sql, id=name))
    return found


JOBS = _jobs_with_sql()


def test_enough_jobs_have_sql():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_its_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_connection(sf001), sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_its_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_connection(odd), sql)
