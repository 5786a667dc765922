from datetime import datetime, timedelta

import pytest

from cohortlens.operators.features import trends
from cohortlens.operators.reports import implausible_values

DAY = datetime(2121, 5, 1)


def test_trends(spark):
    at = lambda h: DAY + timedelta(hours=h)
    rows = [(1, "sbp", at(0), 10.0), (1, "sbp", at(2), 14.0), (1, "sbp", at(4), 18.0), (1, "wbc", at(1), 5.0),
            (2, "sbp", at(1), 5.0), (2, "sbp", at(1), 7.0), (3, "sbp", at(1), float("inf")), (3, "sbp", at(2), 1.0)]
    df = spark.createDataFrame([(*r, at(6)) for r in rows],
                               "subject_id long, concept string, charttime timestamp_ntz, valuenum double, index_ts timestamp_ntz")
    found = {(r.subject_id, r.concept): (r.slope_per_hour, r.sd_value) for r in trends(df).collect()}
    assert found == {(1, "sbp"): (pytest.approx(2.0), pytest.approx(4.0)), (1, "wbc"): (None, None),
                     (2, "sbp"): (None, pytest.approx(2 ** 0.5)), (3, "sbp"): (None, None)}


def test_implausible_values_leave_bounds_alone(spark):
    rows = [(7, "sbp", DAY, v) for v in (19.9, 20.0, 300.0, 301.0, 9999.0)] + [(8, "wbc", DAY, 5.0)]
    df = spark.createDataFrame(rows, "itemid long, concept string, charttime timestamp_ntz, valuenum double")
    assert [tuple(r) for r in implausible_values(df).collect()] == [(7, "sbp", DAY.date(), 5, 1, 2)]
