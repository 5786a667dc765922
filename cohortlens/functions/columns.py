"""Scalar column expressions: text parsing, time arithmetic, hashing and small vector maths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lab draw time as exported: date, one space, time to the second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_timestamp_text(c) -> Column:
    """Zone-free time from ``yyyy-MM-dd HH:mm:ss`` text after trimming; null unless the
    text has exactly that shape and names a real calendar time (Feb 30 gives null)."""
    t = strip_whitespace(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_decimal_text(c) -> Column:
    """Double from decimal text after trimming; null for empty, NaN, infinite or any text
    that is not entirely a number (commas, symbols, full-width digits)."""
    t = strip_whitespace(c)
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def first_failing(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failing check, or null when all pass. Each check is a pair of a
    boolean column that is true when the row passes, and the reason to report otherwise."""
    out = None
    for ok, reason in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def three_digit_prefix(c) -> Column:
    """The first three characters read as an integer when they are all ASCII digits."""
    head = F.substring(_col(c), 1, 3)
    return F.when(head.rlike("^[0-9]{3}$"), head.cast("int"))


def hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated; zone-free on timestamp_ntz."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))


def whole_minutes_between(later, earlier) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated; zone-free on timestamp_ntz."""
    return F.timestamp_diff("MINUTE", _col(earlier), _col(later))


def split_bucket(seed: str, key) -> Column:
    """First 32 bits of MD5(seed ':' key) as an unsigned integer: a partition-independent
    pseudo-random number in [0, 2^32) used for repeatable splits."""
    digest = F.md5(F.concat(F.lit(seed), F.lit(":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def array_dot(a, b) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )


def hour_start(c) -> Column:
    """Start of the whole clock hour holding ``c``; stays zone-free on timestamp_ntz."""
    return F.window(_col(c), "1 hour").start


def hour_number(c) -> Column:
    """Whole hours since 1970-01-01 00:00 as a long, a monotone bucket key for a time."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
