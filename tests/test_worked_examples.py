"""Test small cases against hand-calculated results. All patient data is synthetic."""

from datetime import date

import pytest

from tests.support import assert_same_rows, make_input_df, collect_sorted_rows
from triloom.operators import hot_keys
from triloom.plans.hospital import activity, bundles, patients, populations, quality
from triloom.plans.points.classify import labels_in_range
from triloom.plans.sweeps.launches import compare_with_history


def make_encounter(encounter_id, start, stop, **overrides):
    timestamps = {
        "start_time": f"2022-01-{start}:00Z",
        "stop_time": stop and f"2022-01-{stop}:00Z",
    }
    return {
        "id": encounter_id,
        "patient": "p",
        "organization": "o",
        **timestamps,
        **overrides,
    }


def test_midnight_census_includes_inactive_days_and_open_stays(spark):
    stays = [
        make_encounter("a", "01T08", "04T00"),
        make_encounter("open", "02T23", None),
        make_encounter("day", "02T08", "02T09"),
    ]
    stays += [
        stays[0],
        make_encounter("backward", "03T08", "01T08"),
        make_encounter("broken", "03T08", "99T99"),
    ]
    stays.append(make_encounter("elsewhere", "05T08", "06T08", organization=None))
    census_df = activity.midnight_census(make_input_df(spark, "encounters", stays))
    daily_counts = [
        ("o", 1, 1, 0, 1),
        ("o", 2, 2, 1, 2),
        ("o", 3, 0, 0, 2),
        ("o", 4, 0, 1, 1),
        ("o", 5, 0, 0, 1),
    ]
    daily_counts += [("o", 6, 0, 0, 1), (None, 5, 1, 0, 1), (None, 6, 0, 1, 0)]
    assert_same_rows(
        collect_sorted_rows(census_df),
        [
            (org_id, date(2022, 1, day), *counts)
            for org_id, day, *counts in daily_counts
        ],
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_visits_within_long_stay_overlap_for_their_full_duration(request, session):
    start_times = [(day, hour) for day in range(2, 10) for hour in range(0, 23, 2)]
    visits = [
        make_encounter(
            f"{day}-{hour}", f"{day:02}T{hour:02}", f"{day:02}T{hour + 1:02}"
        )
        for day, hour in start_times
    ]
    stays = [
        make_encounter("long", "01T00", "10T00"),
        make_encounter("tail", "09T23", "11T00", organization="x"),
    ]
    stays += [
        make_encounter("after", "11T00", "12T00"),
        make_encounter("other", "05T00", "06T00", patient="q"),
    ]
    overlaps_df = quality.overlapping_stays(
        make_input_df(
            request.getfixturevalue(session), "encounters", visits * 2 + stays
        )
    )
    expected = [(visit["id"], "p", "long", 3600, True) for visit in visits] + [
        ("tail", "p", "long", 3600, False)
    ]
    assert_same_rows(collect_sorted_rows(overlaps_df), expected)


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = ["1992-02-28", "2022-02-28", "2022-03-01", "2022-03-02"]
    visits = [
        make_encounter(
            day,
            "",
            None,
            start_time=f"{day}T00:00Z",
            reasoncode="r",
            total_claim_cost=2.0,
        )
        for day in days
    ]
    patients_df = make_input_df(
        spark, "patients", [{"id": "p", "birthdate": "1992-02-29", "gender": "F"}]
    )
    burden_df = populations.diagnosis_burden(
        make_input_df(spark, "encounters", visits), patients_df
    )
    age_band_counts = [(None, 1), (20, 1), (30, 2)]
    assert_same_rows(
        collect_sorted_rows(burden_df),
        [
            ("r", band, "F", count, 1, 2.0 * count, 0.0)
            for band, count in age_band_counts
        ],
    )


def test_cohort_retention_spans_year_boundary_and_inactive_quarter(spark):
    visit_dates = [
        ("a", "2021-12-31"),
        ("a", "2022-01-01"),
        ("a", "2022-03-31"),
        ("b", "2021-10-01"),
        ("b", "2022-07-01"),
    ]
    visits = [
        {"id": day, "patient": patient, "start_time": f"{day}T00:00Z"}
        for patient, day in visit_dates
    ]
    assert collect_sorted_rows(
        populations.cohort_retention(make_input_df(spark, "encounters", visits))
    ) == [
        ("2021-Q4", 0, 2, 2, 100.0),
        ("2021-Q4", 1, 2, 1, 50.0),
        ("2021-Q4", 3, 2, 1, 50.0),
    ]


def test_frequent_bundles_applies_min_support_and_computes_lift(spark):
    baskets = ["abca"] * 5 + ["ab"] * 5 + ["ad"] * 4 + ["d"] * 6
    rows = [
        {"encounter": str(encounter_id), "code": code}
        for encounter_id, basket in enumerate(baskets)
        for code in basket
    ]
    bundles_df = bundles.frequent_bundles(
        make_input_df(spark, "patient_procedures", rows)
    )
    expected = [
        ("ab", 10, 20 / 14),
        ("abc", 5, 40 / 14),
        ("ac", 5, 20 / 14),
        ("bc", 5, 2.0),
    ]
    assert_same_rows(
        collect_sorted_rows(bundles_df),
        [
            (rank, list(codes), *metrics)
            for rank, (codes, *metrics) in enumerate(expected, 1)
        ],
    )


def test_labels_in_range_distance_limit_is_inclusive(spark):
    points = [
        {"point_id": n, "features": [x], "label": "a"}
        for n, x in enumerate([0.0, 3.0, 3.0, -3.0000001])
    ]
    queries = [{"query_id": 1, "features": [0.0]}, {"query_id": 2, "features": [99.0]}]
    counts_df = labels_in_range(
        make_input_df(spark, "query_points", queries),
        make_input_df(spark, "training_points", points),
        limit=9,
    )
    assert collect_sorted_rows(counts_df) == [(1, "a", 3), (2, None, 0)]


def test_regression_detection_requires_nonzero_variance_and_two_runs_per_sample(spark):
    timings_by_size = {
        1: ([1, 3], [9, 9]),
        2: ([9, 9], [1, 3]),
        3: ([1, 3], [4, 4]),
        4: ([1, 1], [2, 2]),
        5: ([1, 3], [9]),
    }
    base_run = {
        "block_size_bytes": 1,
        "num_mappers": 1,
        "num_reducers": 1,
        "exit_code": 0,
    }
    baseline_runs, current_runs = (
        [
            {
                **base_run,
                "data_size": size,
                "success": True,
                "marker_found": True,
                column: float(seconds),
            }
            for size, samples in timings_by_size.items()
            for seconds in samples[sample_index]
        ]
        for sample_index, column in enumerate(["execution_time_sec", "elapsed_sec"])
    )
    comparison_df = compare_with_history(
        make_input_df(spark, "sweep_runs", baseline_runs),
        make_input_df(spark, "job_logs", current_runs),
    )
    expected = [
        (7.0, "slower"),
        (-7.0, "faster"),
        (2.0, "no_clear_change"),
        (None, "undecided"),
        (None, "undecided"),
    ]
    assert [
        (row.t_score, row.verdict)
        for row in comparison_df.orderBy("data_size").collect()
    ] == expected


def get_nearest_organization_visits(spark, patient_ids, visits):
    patient_rows = [
        {"id": patient_id, "lat": 0.0, "lon": 0.0} for patient_id in patient_ids
    ]
    org_rows = [
        {"id": org_id, "lat": 0.0, "lon": float(lon)}
        for lon, org_id in enumerate(["x", "", "z", "far"])
    ]
    encounter_rows = [
        {"id": encounter_id, "patient": patient_id, "organization": org_id}
        for encounter_id, patient_id, org_id in visits
    ]
    tables = {
        "patients": patient_rows,
        "organizations": org_rows,
        "encounters": encounter_rows,
    }
    nearest_df = patients.nearest_organizations(
        *(make_input_df(spark, name, rows) for name, rows in tables.items())
    )
    return nearest_df.select("patient_id", "organization_id", "encounter_count")


@pytest.mark.parametrize(
    "rows_per_task", [3, hot_keys.ROWS_PER_TASK], ids=["with a hot pair", "without"]
)
def test_nearest_organizations_deduplicates_visits_and_ignores_null_join_keys(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", rows_per_task)
    visits = (
        [("a", "p", "x")] * 3
        + [("b", "p", "x"), (None, "p", "x"), (None, "p", "x")]
        + [("c", "p", "")] * 2
    )
    visits += [
        ("a", "q", "z"),
        ("d", "p", None),
        ("e", None, "x"),
        ("f", "p", "far"),
        ("g", "P", "x"),
    ]
    visit_counts = [
        ("p", (3, 1, 0)),
        ("q", (0, 0, 1)),
        ("q", (0, 0, 1)),
        (None, (0, 0, 0)),
    ]
    expected = [
        (patient_id, *org_and_count)
        for patient_id, counts in visit_counts
        for org_and_count in zip(["x", "", "z"], counts, strict=True)
    ]
    assert_same_rows(
        collect_sorted_rows(
            get_nearest_organization_visits(spark, ["p", "q", "q", None], visits)
        ),
        expected,
    )


def test_hot_key_visits_are_not_grouped_into_one_task(as_if_large, monkeypatch):
    grouped_ids = []
    original_each_once = patients.each_once

    def spy_each_once(encounters, *columns, grouped=False):
        grouped_ids.extend(
            collect_sorted_rows(encounters.select("id")) if grouped else []
        )
        return original_each_once(encounters, *columns, grouped=grouped)

    monkeypatch.setattr(patients, "each_once", spy_each_once)
    visits = [(str(n % 70), "p", "x") for n in range(100)] + [("a", "p", "z")]
    assert collect_sorted_rows(
        get_nearest_organization_visits(as_if_large, ["p"], visits)
    ) == [("p", "", 0), ("p", "x", 70), ("p", "z", 1)]
    assert grouped_ids == [("a",)]
