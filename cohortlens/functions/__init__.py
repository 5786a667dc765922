"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from cohortlens.functions.columns import (
    array_dot,
    first_failing,
    hour_number,
    hour_start,
    hours,
    minutes,
    parse_decimal_text,
    parse_timestamp_text,
    split_bucket,
    strip_whitespace,
    three_digit_prefix,
    whole_minutes_between,
    whole_seconds_between,
)

__all__ = [
    "array_dot",
    "first_failing",
    "hour_number",
    "hour_start",
    "hours",
    "minutes",
    "parse_decimal_text",
    "parse_timestamp_text",
    "split_bucket",
    "strip_whitespace",
    "three_digit_prefix",
    "whole_minutes_between",
    "whole_seconds_between",
]
