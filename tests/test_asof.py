import random
from datetime import datetime, timedelta

import pytest

from cohortlens.operators.asof import values_at
from cohortlens.sources import ingest

START = datetime(2121, 3, 1)
READINGS = "subject_id long, concept string, charttime timestamp_ntz, valuenum double"
EVENTS = "row_id long, subject_id long, charttime timestamp_ntz, concept string, valuenum double"


def plain(events, readings, concepts, tolerance):
    rows = []
    for e in events:
        found = []
        for c in concepts:
            near = [(t, v) for s, k, t, v in readings if s == e[1] and k == c and e[2] - tolerance <= t <= e[2]]
            found.append(max(near)[1] if near else None)
        rows.append((*e, *found))
    return sorted(rows)


@pytest.mark.parametrize("tolerance, rows_per_task", [(1, 500_000), (30, 500_000), (30, 50)])
def test_equals_a_plain_search(spark, monkeypatch, tolerance, rows_per_task):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(tolerance)
    time = lambda: START + timedelta(minutes=30 * rng.randrange(400), microseconds=rng.choice([0, 0, 1]))
    readings = [(rng.choice([1, 1, 1, 2, 3]), rng.choice(["sbp", "wbc", "other"]), time(), rng.choice([1.0, 2.5, float("inf"), -3.0]))
                for _ in range(700)]
    events = [(i, rng.choice([1, 2, 4]), time(), "bun", float(i)) for i in range(200)]
    found = values_at(spark.createDataFrame(events, EVENTS), spark.createDataFrame(readings + readings[:50], READINGS),
                      ["sbp", "wbc"], tolerance)
    assert found.columns == ["row_id", "subject_id", "charttime", "concept", "valuenum", "sbp", "wbc"]
    assert sorted(tuple(r) for r in found.collect()) == plain(events, readings, ["sbp", "wbc"], timedelta(hours=tolerance))


def test_empty_tables(spark):
    events = spark.createDataFrame([(1, 1, START, None, None)], EVENTS)
    readings = spark.createDataFrame([], READINGS)
    assert [tuple(r) for r in values_at(events, readings, ["sbp"]).collect()] == [(1, 1, START, None, None, None)]
    assert values_at(events.limit(0), readings, ["sbp"]).collect() == []
