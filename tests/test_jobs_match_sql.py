"""Tests that jobs match their reference SQL queries on sample, edge-case and empty tables."""

import re

import pytest

from tests.support import assert_matches_sql, physical_plan, write_tables
from triloom.plans.hospital import duckdb_sql as hospital_sql
from triloom.plans.points import duckdb_sql as points_sql
from triloom.plans.sweeps import duckdb_sql as sweeps_sql
from triloom.registry import JOBS
from triloom.streaming import duckdb_sql as streams_sql

REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (hospital_sql, points_sql, sweeps_sql, streams_sql)
    for name in JOBS
    if hasattr(module, name.upper())
}
# These jobs round means to two decimal places, and halfway values may round in either direction.
ROUNDED_MEAN_JOBS = {"factor_stats", "pivot_mean", "pivot_multilevel"}


def assert_job_matches_sql(spark, name, data_dir):
    tolerance = 0.0101 if name in ROUNDED_MEAN_JOBS else 1e-9
    result_df = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        physical_plan(result_df),
    )
    assert_matches_sql(result_df, data_dir, REFERENCE_QUERIES[name], tolerance)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, hostile_dir, name):
    assert_job_matches_sql(spark, name, hostile_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_large_table_code_paths(as_if_large, hostile_dir, name):
    assert_job_matches_sql(as_if_large, name, hostile_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_job_matches_sql(spark, name, write_tables(tmp_path))
