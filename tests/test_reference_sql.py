"""Every job that has reference SQL returns the rows DuckDB computes from that SQL."""

from __future__ import annotations

import os

import pytest

from compare import compare_rows, duckdb_over
from thermograph.plans.sql import jobs_with_sql, reference_sql
from thermograph.plans import registry

JSON_COLUMNS = {"json_export": (1,), "detail_json_export": (1,)}
DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duckdb_over(os.path.join(data_root, name)) for name in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_reference_sql(spark, data_root, connections, dataset, job):
    data_dir = os.path.join(data_root, dataset)
    expected = connections[dataset].sql(reference_sql(job)).fetchall()
    actual = registry.JOBS[job](spark, data_dir).collect()
    problems = compare_rows(actual, expected, JSON_COLUMNS.get(job, ()))
    assert not problems, "\n".join(problems)
