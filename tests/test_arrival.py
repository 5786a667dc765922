from datetime import datetime, timedelta

from cohortlens.operators.arrival import flag_late

SCHEMA = "row_id long, charttime timestamp_ntz, storetime timestamp_ntz"


def test_lateness_edges(spark):
    t0 = datetime(2121, 5, 1, 12)
    h = timedelta(hours=1)
    rows = [
        (1, t0, t0),                                   # first arrival: never late
        (2, t0 - 6 * h, t0 + h),                       # exactly six hours behind: on time
        (3, t0 - 6 * h - timedelta(seconds=1), t0 + 2 * h),   # one second more: late
        (4, t0 + 10 * h, t0 + 3 * h),                  # raises the maximum
        (6, t0 + 3 * h, t0 + 4 * h),                   # 7 h behind row 4: late
        (5, t0 + 3 * h + timedelta(microseconds=1), t0 + 4 * h),  # same store time, smaller row_id, so earlier
        (7, t0, None),                                 # no store time: arrives last
        (8, t0 + 11 * h, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["row_id"]: (r["late"], r["lag_seconds"]) for r in flag_late(df).collect()}
    assert got[1] == (False, None)
    assert got[2] == (False, 6 * 3600)
    assert got[3] == (True, 6 * 3600 + 1)
    assert got[4][0] is False
    assert got[5] == (True, 7 * 3600 - 1)      # 6:59:59.999999 truncated to whole seconds
    assert got[6] == (True, 7 * 3600)
    assert got[7] == (True, 10 * 3600)
    assert got[8][0] is False


def test_prior_maximum_carries_over(spark):
    from pyspark.sql import functions as F
    t0 = datetime(2121, 5, 1, 12)
    df = spark.createDataFrame([(1, t0, t0)], SCHEMA)
    prior = F.lit(t0 + timedelta(hours=7)).cast("timestamp_ntz")
    row = flag_late(df, prior_max=prior).collect()[0]
    assert row["late"] and row["lag_seconds"] == 7 * 3600


def test_time_literals_ignore_session_time_zone(spark):
    from cohortlens.streaming.jobs import ntz_literal
    t = datetime(2121, 3, 13, 2, 30)   # inside a spring-forward gap in some zones
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(ntz_literal(t)).collect()[0][0] == t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
