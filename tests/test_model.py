import math
import random

import numpy as np
import pytest

from cohortlens.operators import model

VEC = "subject_id bigint, label int, features array<double>"


def test_standardize_matches_numpy(spark):
    rows = [(1, 0, [1.0, 5.0]), (2, 1, [2.0, 5.0]), (3, 0, [3.0, 5.0])]
    df = spark.createDataFrame(rows, VEC)
    mean, sd, n = model.column_stats(df)
    out = {r["subject_id"]: r["features"] for r in model.scale_columns(df, mean, sd).collect()}
    assert out == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0]}


def test_single_row_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 0, [4.0, 2.0])], VEC)
    mean, sd, _ = model.column_stats(df)
    assert model.scale_columns(df, mean, sd).collect()[0]["features"] == [0.0, 0.0]


def test_pca_matches_eigh(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([(i, 0, [float(v) for v in row]) for i, row in enumerate(x)], VEC)
    comps, variances = model.pca_fit(df, 3)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    assert np.allclose(variances, vals[order])
    for c, v in zip(comps, vecs[:, order].T):
        assert np.allclose(c, v) or np.allclose(c, -v)
        assert c[np.argmax(np.abs(c))] > 0
    projected = model.project(df, comps).orderBy("subject_id").collect()
    assert np.allclose([r["projected"] for r in projected], x @ comps.T)


def test_pca_rejects_bad_k(spark):
    cov = np.eye(3)
    for k in (0, 4):
        with pytest.raises(ValueError):
            model.principal_components(cov, k)


def recurrence(x, y01, iterations=100, step=2.0, reg=0.1):
    y = np.where(y01 == 1, 1.0, -1.0)
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        hit = (y * (x @ w)) < 1
        w = (1 - reg * eta) * w + eta * (hit[:, None] * y[:, None] * x).mean(axis=0)
    return w


def test_svm_follows_the_recurrence(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 4))
    y = (x[:, 0] + 0.5 * rng.normal(size=120) > 0).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), [float(v) for v in x[i]]) for i in range(120)],
                               "subject_id bigint, label int, projected array<double>")
    assert np.allclose(model.svm_sgd(df), recurrence(x, y), atol=1e-12)


def brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1]
    neg = [s for s, l in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_area(spark):
    fixed = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
    df = spark.createDataFrame(fixed, "score double, label int")
    assert model.roc_area(df)[0] == pytest.approx(0.875)
    rng = random.Random(2)
    pairs = [(float(rng.choice([-1.0, -0.0, 0.0, 0.5, 1.0, 2.0])), rng.randrange(2)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "score double, label int")
    auc, n_pos, n_neg = model.roc_area(df)
    assert auc == pytest.approx(brute_auc(pairs))
    assert (n_pos, n_neg) == (sum(l for _, l in pairs), sum(1 - l for _, l in pairs))
    approx, _, _ = model.roc_area(df, bins=1000)
    assert abs(approx - auc) <= 0.01


def test_roc_area_one_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.2, 1)], "score double, label int")
    assert model.roc_area(df) == (None, 2, 0)


def test_split_is_repeatable_and_partition_free(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "subject_id")
    a = {r[0]: r[1] for r in ids.select("subject_id", model.split_flag()).collect()}
    b = {r[0]: r[1] for r in ids.repartition(13).select("subject_id", model.split_flag()).collect()}
    assert a == b
    assert 0.55 < sum(a.values()) / len(a) < 0.65
    import hashlib
    for sid in (0, 1, 42, 1999):
        h = int(hashlib.md5(f"42:{sid}".encode()).hexdigest()[:8], 16)
        assert a[sid] == (h < 0.6 * 2 ** 32)


def test_svm_objective_matches_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(50, 3))
    y = (rng.random(50) > 0.5).astype(int)
    w = np.array([0.3, -0.2, 0.1])
    df = spark.createDataFrame([(int(y[i]), [float(v) for v in x[i]]) for i in range(50)],
                               "label int, projected array<double>")
    ys = np.where(y == 1, 1.0, -1.0)
    expected = np.maximum(0, 1 - ys * (x @ w)).mean() + 0.05 * w @ w
    assert model.svm_objective(df, w, 0.1) == pytest.approx(expected)
