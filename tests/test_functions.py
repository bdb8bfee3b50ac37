"""Tests for column functions against hand-computed values. The malformed strings are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from triloom.functions import (
    csv_fields,
    job_logs,
    labels,
    numbers,
    text,
    times,
    vectors,
)
from triloom.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_cases(column_fn, data_type, cases):
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        ).coalesce(1)
        assert [row[0] for row in df.select(column_fn(df.value)).collect()] == [
            expected for _, expected in cases
        ]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_decimals_are_parsed_strictly(check):
    valid_cases = [
        ("5", 5.0),
        ("5.", 5.0),
        (".5", 0.5),
        (" -1.25e+01 ", -12.5),
        ("+007", 7.0),
    ]
    invalid_values = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "$1",
        "1,250",
        "5\n",
        "９",
        "9" * 9999 + "x",
    ]
    check(
        numbers.parse_decimal,
        "string",
        valid_cases + [(value, None) for value in invalid_values],
    )


def test_floor_divide_is_exact(check):
    cases = [
        (999, 0),
        (-1, -1),
        (-1000, -1),
        (2**63 - 1, (2**63 - 1) // 1000),
        (-(2**63), -(2**63) // 1000),
    ]
    check(lambda value: numbers.floor_divide(value, 1000), "long", cases)


def test_duration_requires_valid_timestamps(check):
    cases = [
        ("2022-01-02T00:01Z", 90),
        ("2022-01-01 23:59:29", -1),
        ("2Z022-01-01T23:59:30ZZ", 0),
        # Falls in a daylight saving gap in the session time zone.
        ("2022-03-13T02:30:00Z", 70 * 86_400 + 9_030),
    ]
    invalid_values = [
        None,
        "",
        "2022-02-30T00:00Z",
        "2022-01-01T24:00Z",
        "2022-01-02",
        "2022-01-02t00:01z",
    ]
    invalid_values += [
        " 2022-01-02T00:01Z",
        "2022-01-02T00:01:00+01:00",
        "2022-01-02T00:01:00.5Z",
        "2022-01-02T00:01\n",
    ]
    start = F.lit("2022-01-01T23:59:30Z")
    check(
        lambda stop: times.duration_seconds(start, stop),
        "string",
        cases + [(value, None) for value in invalid_values],
    )


def test_full_name_propagates_null(check):
    check(
        lambda first_name: text.full_name(first_name, F.lit("Lee")),
        "string",
        [("Jo", "Jo Lee"), ("", " Lee"), (None, None)],
    )


def test_quoted_csv_lines_are_split_or_null_if_malformed(check):
    cases = [
        ('\ufeffa,"b,c","say ""hi""",,""', ["a", "b,c", 'say "hi"', "", ""]),
        ("a, b ,", ["a", " b ", ""]),
        ('"x",' * 50_000, ["x"] * 50_000 + [""]),
        *[(line, None) for line in ("", 'a"b', '"open', '"a" ,b', ' "a"')],
    ]
    check(
        lambda line: F.transform(
            csv_fields.split_quoted_fields(line), csv_fields.unquote
        ),
        "string",
        cases,
    )


def test_valid_vectors_are_finite_with_expected_dimensions(check):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    cases = [([1.0, -1e308], True), *((vector, False) for vector in invalid_vectors)]
    check(lambda vector: vectors.is_valid_vector(vector, 2), "array<double>", cases)


def test_formats_duration_and_size_labels(check):
    durations = [
        (1.5, "1.50s"),
        (0.125, "0.12s"),
        (123.0, "2m 3.00s"),
        (60.0, "1m 0.00s"),
        (math.nan, None),
    ]
    durations += [(2.675, "2.68s"), (62.675, "1m 2.68s"), (122.665, "2m 2.66s")]
    check(labels.duration_label, "double", durations)
    sizes = [
        (512, "512B"),
        (1152, "1.12KB"),
        (119_432, "116.63KB"),
        (11_796_480, "11.25MB"),
        (None, None),
    ]
    check(labels.byte_size_label, "long", sizes)
    check(
        labels.standard_block_label,
        "long",
        [(2**26, "64MB"), (2**26 + 1, None), (2**25, None)],
    )


def test_counter_reads_counts_from_first_block_and_times_from_last(check):
    def make_log_block(count):
        return f"\tLaunched map tasks={count}\r\n\tTotal time spent by all maps (ms)= {count}00\r\n"

    cases = [
        (
            make_log_block(1) + make_log_block(2) + "Total time spent by all maps: cut",
            [1, 200],
        ),
        ("Total time spent by all maps in occupied slots (ms)=4321", [0, 4321]),
        (make_log_block(10**19), [0, 0]),
        (None, [0, 0]),
    ]
    names = "map_tasks", "map_time_ms"
    check(
        lambda log: F.array(*[job_logs.counter(name, log) for name in names]),
        "string",
        cases,
    )


def test_first_exception_matches_whole_word(check):
    cases = [
        ("Errors, an Error. then a.b_c.DiskError: x.YException", "a.b_c.DiskError"),
        ("error", None),
    ]
    check(job_logs.first_exception, "string", cases)
