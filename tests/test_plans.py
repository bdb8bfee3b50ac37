"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.support import physical_plan
from triloom.registry import JOBS
from triloom.session import session_settings


@pytest.fixture
def plan_of(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job: physical_plan(JOBS[job](spark, sample_dir))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("procedure_durations", 0),
        ("job_log_counters", 0),
        ("longest_procedures", 0),
        ("fastest_slowest_runs", 0),
        ("most_frequent_procedures", 1),
        ("factor_stats", 1),
        ("knn_classify", 1),
        ("knn_classify_by_rows", 1),
        ("care_episodes", 1),
        ("claim_reconciliation", 2),
        ("hospital_key_audit", 2),
        ("costliest_procedures_per_payer", 3),
    ],
)
def test_job_has_expected_shuffle_count(plan_of, job, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(job))) == shuffles


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("encounters_per_year", "id:string,start_time:string"),
        ("most_frequent_procedures", "code:string,description:string,base_cost:double"),
        ("approx_patients_per_quarter", "start_time:string,patient:string"),
        (
            "readmitted_patients",
            "id:string,start_time:string,stop_time:string,patient:string",
        ),
    ],
)
def test_scan_prunes_unused_columns(plan_of, job, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_of(job)) == [columns]


def test_nearest_organizations_shuffles_and_sorts_each_side_once(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of("nearest_organizations")
    assert (
        len(re.findall(r"\bExchange ", plan)) == len(re.findall(r"\bSort ", plan)) == 2
    )
    assert "Broadcast" not in plan


def test_success_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(success,true)" in plan_of("factor_stats")
