"""Change points, patterns of wide vectors, patient counts by level and daily documents, each against
a plain version on small rows."""

import math
import random
import time
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.operators import change_points, wide_pca
from cohortlens.plans.daily_charts import read_daily_charts, read_field, write_daily_charts
from cohortlens.plans.patient_counts import LEVELS, DailyPatientCounts

START = datetime(2121, 3, 1, 22)


def cut_cost(values, starts):
    v = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0
    parts = np.split(values, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2 * v * math.log(len(values)) * len(parts)


def best_cost(values):
    """Every start tried for every end."""
    n, v = len(values), np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0
    best = [0.0] + [math.inf] * n
    for end in range(1, n + 1):
        best[end] = min(best[s] + ((values[s:end] - values[s:end].mean()) ** 2).sum() + 2 * v * math.log(n) for s in range(end))
    return best[n]


def test_cuts_cost_as_little_as_the_best_of_all():
    rng = np.random.default_rng(1)
    for case in range(150):
        levels = np.repeat(rng.integers(60, 140, 6), rng.integers(0, 12, 6))[:50]
        values = np.round(np.append(levels, 80) + rng.normal(size=len(levels) + 1) * rng.choice([0, 1, 8])).astype(float)
        starts = change_points.segment_starts(values)
        assert cut_cost(values, starts) == pytest.approx(best_cost(values), rel=1e-9, abs=1e-9)
        assert change_points.segment_starts(values * 4 + 1000) == starts
    assert change_points.segment_starts(np.full(9, 7.0)) == [0] == change_points.segment_starts(np.ones(1))


def test_a_long_series_that_hardly_changes_is_searched_quickly():
    values = np.round(np.random.default_rng(5).normal(120, 15, 300_000))
    values[200_000:] += 9
    began = time.process_time()
    starts = change_points.segment_starts(values)
    assert time.process_time() - began < 60
    assert len(starts) == 2 and abs(starts[1] - 200_000) < 50


def test_readings_without_a_patient_are_a_series_of_their_own(spark):
    rows = [(p, "sbp", START, 80.0) for p in (None, None, 1)]
    found = change_points.levels(spark.createDataFrame(rows, "subject_id long, concept string, charttime timestamp_ntz, valuenum double"))
    assert {(r.subject_id, r.n_readings) for r in found.collect()} == {(None, 2), (1, 1)}


def test_a_series_that_spans_several_batches_stays_one(spark):
    values = np.random.default_rng(6).normal(90, 5, 25_000) + np.repeat([0, 20, 5], [9_000, 13_000, 3_000])
    table = spark.createDataFrame(pa.table({"subject_id": np.repeat([3, 4], 25_000), "concept": ["sbp"] * 50_000, "valuenum": np.tile(values, 2),
                                            "second": np.tile(np.arange(25_000), 2)}))
    readings = table.selectExpr("*", "timestamp_ntz '2121-03-01' + make_dt_interval(0, 0, 0, second) charttime")
    found = change_points.levels(readings).orderBy("subject_id", "segment").collect()
    starts = change_points.segment_starts(values)
    assert [(r.subject_id, r.n_readings) for r in found] == [(p, n) for p in (3, 4) for n in np.diff([*starts, 25_000])]


def test_levels_of_several_series(spark):
    rows = [(p, c, START + timedelta(minutes=i), float(v + i % 2)) for p in (1, 2) for c in ("sbp", "wbc")
            for i, v in enumerate([100] * 20 + [60 * p] * 20)]
    found = change_points.levels(spark.createDataFrame(rows, "subject_id long, concept string, charttime timestamp_ntz, valuenum double"))
    assert sorted(tuple(r) for r in found.where("concept = 'sbp'").collect()) == [
        (p, "sbp", i, START + timedelta(minutes=20 * i), START + timedelta(minutes=20 * i + 19), 20, m)
        for p, means in ((1, (100.5, 60.5)), (2, (100.5, 120.5))) for i, m in enumerate(means)]
    assert change_points.levels(found.limit(0).selectExpr("subject_id", "concept", "start_ts charttime", "mean_value valuenum")).count() == 0


def test_wide_components_equal_exact_ones(spark):
    rng = np.random.default_rng(2)
    groups = rng.random((4, 300)) < 0.2
    x = (groups[rng.integers(0, 4, 200)] & (rng.random((200, 300)) < 0.8)) | (rng.random((200, 300)) < 0.02)
    x[:5] = False
    used = np.flatnonzero(x.any(0))
    df = spark.createDataFrame([([int(i) * 7 for i in rng.permutation(np.flatnonzero(r))],) for r in x if r.any()], "ones array<long>")
    positions, components, variances = wide_pca.principal_components(df, 200, 5)
    exact = np.linalg.eigvalsh(np.cov(x[:, used].astype(float), rowvar=False))[::-1][:5]
    assert positions.tolist() == (used * 7).tolist() and variances.sum() > 0.995 * exact.sum()
    assert np.allclose(components @ components.T, np.eye(5), atol=1e-8)
    assert variances == pytest.approx(np.var(x[:, used] @ components.T, axis=0, ddof=1))
    two = spark.createDataFrame([([1, 2],), ([2, 3],)], "ones array<long>")
    assert len(wide_pca.principal_components(two, 2)[2]) == 1
    assert len(wide_pca.principal_components(two.limit(0), 9)[2]) == 0


def test_counts_at_every_level_from_daily_summaries(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, 9]), START + timedelta(days=rng.randrange(3), hours=rng.randrange(9)), rng.randrange(40)) for _ in range(900)]
    category = {1: "vitals", 2: "vitals", 3: None}
    counts = DailyPatientCounts(spark, str(tmp_path / "counts"))
    for part in (rows[:500], rows[500:]):
        counts.add(spark.createDataFrame(part, "itemid long, charttime timestamp_ntz, subject_id long"))
    groups = defaultdict(list)
    for item, time, patient in rows:
        values = {"category": category.get(item), "itemid": item, "day": time.date()}
        for level, kept in LEVELS.items():
            groups[(level, *(values[c] if c in kept else None for c in values))].append(patient)
    found = counts.by_level(spark.createDataFrame(list(category.items()), "itemid long, category string")).collect()
    assert {tuple(r) for r in found} == {(*k, len(v), len(set(v))) for k, v in groups.items()} and len(found) == len(groups)


def test_documents_come_back_without_loss(spark, tmp_path):
    schema = "row_id long, subject_id long, itemid long, charttime timestamp_ntz, valuenum double"
    chart = [(i, i % 2, 5 + i % 2, START + timedelta(hours=i // 2, microseconds=i), v)
             for i, v in enumerate([0.1 + 0.2, float("inf"), -1e-300, 7.0, 1 / 3, 5e300])]
    lab = [(i, s, 77, t, v + 1) for i, s, _, t, v in chart]
    items = spark.createDataFrame([(5, 'Né "x" \\ ≈\n'), (6, "b")], "itemid long, label string")
    path = str(tmp_path / "charts")
    write_daily_charts(spark.createDataFrame(chart, schema), spark.createDataFrame(lab, schema), items, path)
    docs = read_daily_charts(spark, path).collect()
    labels = {5: 'Né "x" \\ ≈\n', 6: "b"}
    expected = defaultdict(list)
    for source, rows in (("chart", chart), ("lab", lab)):
        for i, s, item, t, v in rows:
            expected[s, t.date()].append((t, source, i, item, labels.get(item), v))
    assert {(d.subject_id, d.day): [tuple(e) for e in d.entries] for d in docs} == {k: sorted(v, key=lambda e: e[:3]) for k, v in expected.items()}
    first = read_field(spark, path, "$.entries[0].charttime", "timestamp_ntz").collect()
    assert {(r.subject_id, r.day): r.value for r in first} == {k: min(v)[0] for k, v in expected.items()}
    assert {r.value for r in read_field(spark, path, "$.missing", "int").collect()} == {None}
