"""Patient types: cost against k-means in NumPy, distances by value, and few different patients."""

import os
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.config import CORRECTED
from cohortlens.operators.reports import PLAUSIBLE
from cohortlens.plans.jobs import patient_phenotypes_job
from cohortlens.plans.study import Study

SCHEMA = "subject_id long, label int, feature string, value double"


def standardised(rows):
    ids, names = sorted({r[0] for r in rows}), sorted({r[2] for r in rows if r[2]})
    x = np.zeros((len(ids), len(names)))
    for p, _, f, v in rows:
        if f:
            x[ids.index(p), names.index(f)] = v
    sd = x.std(0, ddof=1)
    return ids, np.where(sd > 1e-12, (x - x.mean(0)) / np.where(sd > 1e-12, sd, 1), 0)


def lowest_cost(x, k, starts=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centres, last = x[rng.choice(len(x), k, replace=False)], None
        while True:
            own = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            if last is not None and (own == last).all():
                break
            centres, last = np.array([x[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)]), own
        costs.append(((x - centres[own]) ** 2).sum())
    return min(costs)


def test_types_of_the_study(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    study = Study.read(spark, folder, CORRECTED)
    values = defaultdict(list)
    for rows in (study.window_chart(), study.window_labs()):
        for r in rows.collect():
            if PLAUSIBLE[r.concept][0] <= r.valuenum <= PLAUSIBLE[r.concept][1]:
                values[r.subject_id, r.concept].append(r.valuenum)
    labels = {r.subject_id: r.label for r in study.labels.collect()}
    rows = [(p, labels[p], c, np.mean(v)) for (p, c), v in values.items() if p in labels]
    rows += [(r.subject_id, 0, r.feature, r.value) for r in study.diagnosis_counts().collect() if r.subject_id in labels]
    ids, x = standardised(rows + [(p, 0, None, None) for p in labels])

    path = f"{scratch}/types"
    found = {r.subject_id: (r.cluster, r.distance) for r in patient_phenotypes_job(spark, folder, path).collect()}
    assert sorted(found) == ids
    own, distance = np.array([found[p][0] for p in ids]), np.array([found[p][1] for p in ids])
    centres = np.array([x[own == i].mean(0) for i in range(5)])
    assert distance == pytest.approx(np.sqrt(((x - centres[own]) ** 2).sum(1)), abs=1e-9)
    assert (((x[:, None] - centres) ** 2).sum(2).argmin(1) != own).mean() <= 0.01
    assert (distance ** 2).sum() <= 1.05 * lowest_cost(x, 5)
    sizes = spark.read.parquet(f"{path}/sizes").orderBy("cluster").collect()
    assert [r.n_patients for r in sizes] == np.bincount(own).tolist() == sorted(np.bincount(own), reverse=True)
    assert [r.case_share for r in sizes] == pytest.approx([np.mean([labels[p] for p, c in zip(ids, own) if c == i]) for i in range(5)])
