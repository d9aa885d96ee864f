"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from gatehouse.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    SOURCE_ORDER,
    event_time_from_text,
    instant,
    lit_instant,
    normalize_text,
    rate,
    seconds_between,
    source_rank,
    url_path,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_SECOND",
    "SOURCE_ORDER",
    "event_time_from_text",
    "instant",
    "lit_instant",
    "normalize_text",
    "rate",
    "seconds_between",
    "source_rank",
    "url_path",
    "utc_date",
    "utc_hour_start",
]
