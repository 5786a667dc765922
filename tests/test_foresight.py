"""The alarm backtest against plain loops, and the horizon study against NumPy."""

import os
import random
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest

from cohortlens.config import CORRECTED
from cohortlens.plans.foresight import areas_by_lead, backtest_alarm
from cohortlens.plans.study import Study
from tests.test_model import brute_auc, recurrence
from tests.test_model_queries import bucket

START = datetime(2121, 3, 1)


def plain_backtest(scores, patients, percents):
    counting = {}
    for p, at, s in scores:
        label, event = patients.get(p, (None, None))
        if abs(s) < float("inf") and (label == 0 or label == 1 and event and at < event):
            counting.setdefault((p, label), []).append((at, s))
    tops = {k: max(s for _, s in v) for k, v in counting.items()}
    controls = [t for (_, label), t in tops.items() if label == 0]
    rows = []
    for percent in percents:
        threshold = min(t for t in controls if 100 * sum(c > t for c in controls) <= percent * len(controls))
        firsts = {k: min(at for at, s in v if s > threshold) for k, v in counting.items() if tops[k] > threshold}
        leads = [(patients[p][1] - at) / timedelta(hours=1) for (p, label), at in firsts.items() if label]
        rows.append((percent, threshold, len(controls), len(firsts) - len(leads), len(tops) - len(controls), len(leads),
                     median(leads) if leads else None))
    return rows


def test_alarms_equal_those_of_plain_loops(spark):
    rng = random.Random(1)
    patients = {i: (int(i % 3 == 0), START + timedelta(minutes=rng.randrange(3000)) if i % 3 == 0 and i % 5 else None) for i in range(90)}
    scores = [(rng.randrange(100), START + timedelta(hours=rng.randrange(60)), rng.choice([float("inf"), *np.round(np.arange(-2, 2, 0.25), 2)]))
              for _ in range(900)]
    df = spark.createDataFrame([(p, t, float(s)) for p, t, s in scores], "subject_id long, score_ts timestamp_ntz, score double")
    people = spark.createDataFrame([(p, *v) for p, v in patients.items()], "subject_id long, label int, event_ts timestamp_ntz")
    percents = (0, 5, 33, 50, 100)
    assert sorted(tuple(r) for r in backtest_alarm(df, people, percents).collect()) == plain_backtest(scores, patients, percents)
    assert backtest_alarm(df, people.where("label = 1")).collect() == []


def test_areas_by_lead_equal_numpy(spark, data_dir):
    study = Study.read(spark, os.path.join(data_dir, "sf0.01"), CORRECTED)
    labels = {r.subject_id: r.label for r in study.labels.collect()}
    readings = [tuple(r) for r in study.concept_readings().select("subject_id", "concept", "charttime", "valuenum").collect()]
    last, low = {}, {}
    for p, c, t, v in readings:
        last[p] = max(t, last.get(p, t))
        if c == "sbp" and v < 90:
            low[p] = min(t, low.get(p, t))
    names = study.concept_names()
    found = areas_by_lead(study, (0, 48)).collect()
    assert any(row.auc is not None for row in found)
    for row in found:
        cells = {}
        for p, c, t, v in readings:
            end = (low.get(p, last[p]) if labels[p] else last[p]) - timedelta(hours=row.lead_hours)
            if end - timedelta(hours=30) <= t <= end:
                cells.setdefault(p, {}).setdefault(c, []).append(v)
        ids = sorted(cells)
        x = np.array([[np.mean(cells[p].get(c, [0.0])) for c in names] for p in ids])
        y, train = np.array([labels[p] for p in ids]), np.array([bucket(p) < 0.6 * 2 ** 32 for p in ids])
        sd = x[train].std(0, ddof=1)
        x = np.where(sd > 0, (x - x[train].mean(0)) / np.where(sd > 0, sd, 1), 0)
        scores = np.round(x @ recurrence(x[train], y[train]), 12)
        assert (row.n_patients, row.n_cases) == (len(ids), y.sum())
        both = len(set(y[~train])) == 2
        assert row.auc == (pytest.approx(brute_auc(list(zip(scores[~train], y[~train])))) if both else None)
