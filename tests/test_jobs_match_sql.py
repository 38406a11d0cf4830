"""Every job with a SQL statement returns the same rows as DuckDB running that statement."""

import os

import pytest

from order_advisor import jobs
from order_advisor.jobs_sql import ORACLE_SQL
from tests.compare import diff, duckdb_for, spark_rows, sql_rows

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    expected = sql_rows(duckdb_for(data_dir), ORACLE_SQL[name])
    actual = spark_rows(getattr(jobs, name)(spark, data_dir))
    problem = diff(actual, expected)
    assert problem is None, problem
