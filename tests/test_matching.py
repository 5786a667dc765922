"""Matched controls against a plain search of every control in turn."""

import os
import random
from datetime import datetime, timedelta

import pytest

from cohortlens.config import CORRECTED
from cohortlens.operators import matching
from cohortlens.plans.study import Study
from tests.test_model_queries import bucket

START = datetime(2121, 3, 1)
WINDOW = timedelta(hours=30)


def plain_sets(labels, index, readings, n=4):
    times = {}
    for p, t in readings:
        times.setdefault(p, []).append(t)
    circle, sets = sorted((bucket(p), p) for p in labels), set()
    for at, (_, case) in enumerate(circle):
        if not labels[case] or case not in times or not index.get(case) or index[case] < min(times[case]):
            continue
        sets.add((case, case, 1, index[case]))
        found = 0
        for _, p in circle[at + 1:] + circle[:at]:
            if found < n and labels[p] == 0 and p in times:
                t = min(times[p]) + (index[case] - min(times[case]))
                if t <= max(times[p]) and any(t - WINDOW <= c <= t for c in times[p]):
                    sets.add((case, p, 0, t))
                    found += 1
    return sets


def frames(spark, labels, index, readings):
    return (spark.createDataFrame(list(labels.items()), "subject_id long, label int"),
            spark.createDataFrame(list(index.items()), "subject_id long, index_ts timestamp_ntz"),
            spark.createDataFrame(readings, "subject_id long, charttime timestamp_ntz"))


@pytest.mark.parametrize("per_block, wider", [(1, 2), (32, 8)])
def test_sets_equal_a_plain_search(spark, monkeypatch, per_block, wider):
    monkeypatch.setattr(matching, "BLOCK_CONTROLS", per_block)
    monkeypatch.setattr(matching, "WIDER", wider)
    rng = random.Random(3)
    labels = {p: int(p % 4 == 0) for p in range(120)}
    # Records with gaps, times that are whole windows apart, and patients without any reading.
    readings = [(p, START + timedelta(hours=rng.choice([0, 30, 60, 90, rng.randrange(240)]), microseconds=rng.choice([0, 0, 1])))
                for p in range(110) for _ in range(rng.randrange(1, 7))]
    index = {p: rng.choice([None, *[START + timedelta(hours=h) for h in (0, 30, 60, 100, 150, 200, 400)]]) for p in range(120)}
    found = [tuple(r) for r in matching.matched_sets(*frames(spark, labels, index, readings)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_sets(labels, index, readings)


def test_no_cases_or_no_controls(spark):
    readings = [(1, START), (2, START)]
    index = {1: START, 2: START}
    assert matching.matched_sets(*frames(spark, {1: 0, 2: 0}, index, readings)).collect() == []
    assert {tuple(r) for r in matching.matched_sets(*frames(spark, {1: 1, 2: 1}, index, readings)).collect()} == {
        (1, 1, 1, START), (2, 2, 1, START)}


def test_sets_of_the_study(spark, data_dir):
    study = Study.read(spark, os.path.join(data_dir, "sf0.01"), CORRECTED)
    readings = [tuple(r) for r in study.chart_concepts().select("subject_id", "charttime").collect()]
    expected = plain_sets({r.subject_id: r.label for r in study.labels.collect()},
                          {r.subject_id: r.index_ts for r in study.index_times.collect()}, readings)
    assert {tuple(r) for r in study.matched_sets().collect()} == expected
