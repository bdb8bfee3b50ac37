"""Column functions for extracting counters and exceptions from unstructured cluster job logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counter labels as they appear in MapReduce logs.
COUNT_COUNTER_LABELS = {
    "map_tasks": "Launched map tasks",
    "reduce_tasks": "Launched reduce tasks",
    "bytes_read": "Bytes Read",
    "bytes_written": "Bytes Written",
}
TIME_COUNTER_LABELS = {
    "map_time_ms": "Total time spent by all maps",
    "reduce_time_ms": "Total time spent by all reduces",
}
COUNTERS = (*COUNT_COUNTER_LABELS, *TIME_COUNTER_LABELS)


def extract_counter(name: str, log: Column | str = "stderr") -> Column:
    """Extract one of `COUNTERS` from the log. Return null if it is missing or overflows a 64-bit integer.

    A retried job logs two blocks of counters. Counts are read from the first block and times from the last.
    """
    if name in COUNT_COUNTER_LABELS:
        digits = F.regexp_extract(log, f"{COUNT_COUNTER_LABELS[name]}=([0-9]+)", 1)
    else:
        label = TIME_COUNTER_LABELS[name]
        value_pattern = "= *+([0-9]+)"
        lines = F.filter(
            F.split(log, "\n"),
            lambda line: line.contains(label) & line.rlike(value_pattern),
        )
        digits = F.regexp_extract(F.try_element_at(lines, F.lit(-1)), value_pattern, 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def counter(name: str, log: Column | str = "stderr") -> Column:
    """Return `extract_counter` aliased to the counter name, defaulting to 0 if the value is missing."""
    return F.coalesce(extract_counter(name, log), F.lit(0)).alias(name)


def first_exception(log: Column | str = "stderr") -> Column:
    """Extract the first class name ending in ``Exception`` or ``Error``, with any package prefix; null if absent."""
    return F.regexp_substr(log, F.lit(r"(?<![\w.])[\w.]++(?<=Exception|Error)"))
