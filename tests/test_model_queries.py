"""The vector and model queries by value: everything from the labelled features on is computed
again in NumPy."""

import hashlib
import os
from types import SimpleNamespace

import numpy as np
import pytest

from cohortlens.plans import queries as q
from tests.test_model import brute_auc, recurrence


def bucket(patient):
    return int(hashlib.md5(f"42:{patient}".encode()).hexdigest()[:8], 16)


def fitted(x, y, fit, train):
    """Scaling and components from the rows ``fit``, weights from the rows ``train``."""
    mean, sd = x[fit].mean(axis=0), x[fit].std(axis=0, ddof=1)
    varies = sd > 1e-12
    scaled = np.where(varies, (x - mean) / np.where(varies, sd, 1), 0.0)
    values, vectors = np.linalg.eigh(np.cov(scaled[fit], rowvar=False))
    top = np.argsort(values)[::-1][:10]
    comps = vectors[:, top].T
    comps = comps * np.sign(comps[np.arange(10), np.abs(comps).argmax(axis=1)])[:, None]
    projected = scaled @ comps.T
    weights = recurrence(projected[train], y[train])
    return SimpleNamespace(scaled=scaled, comps=comps, variances=values[top], projected=projected, weights=weights,
                           scores=projected @ weights)


def expected_study(features, keep_featureless, fit_on_train):
    names = sorted({f for _, _, f, _ in features if f is not None}, key=str.encode)
    labels = {p: l for p, l, f, _ in features if keep_featureless or f is not None}
    ids = sorted(labels)
    x = np.zeros((len(ids), len(names)))
    for p, _, f, v in features:
        if f is not None:
            x[ids.index(p), names.index(f)] = v
    y = np.array([labels[p] for p in ids])
    train = np.array([bucket(p) < 0.6 * 2 ** 32 for p in ids])
    model = fitted(x, y, train if fit_on_train else np.full(len(ids), True), train)
    area = brute_auc(list(zip(np.round(model.scores[~train], 12), y[~train])))
    return SimpleNamespace(names=names, ids=ids, x=x, y=y, train=train, area=area, **vars(model))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def literal(spark, folder):
    return expected_study([tuple(r) for r in q.labeled_features(spark, folder).collect()], False, False)


@pytest.fixture(scope="module")
def corrected(spark, folder):
    return expected_study([tuple(r) for r in q.labeled_features_corrected(spark, folder).collect()], True, True)


def check(df, ids, **columns):
    """``df`` has one row per id, with these columns."""
    rows = sorted(df.collect(), key=lambda r: r["subject_id"])
    assert [r["subject_id"] for r in rows] == list(ids)
    for name, values in columns.items():
        assert np.allclose(np.array([r[name] for r in rows], float), np.array(values, float), atol=1e-7), name


def test_vectors(spark, folder, literal):
    m = literal
    check(q.assemble_vectors(spark, folder), m.ids, features=m.x)
    check(q.preview_vectors(spark, folder), m.ids[:2], features=m.x[:2])
    check(q.attach_labels(spark, folder), m.ids, features=m.x, label=m.y)
    check(q.train_test_split(spark, folder), m.ids, label=m.y, is_train=m.train)
    check(q.standardize(spark, folder), m.ids, features=m.scaled, label=m.y)


def test_corrected_vectors(spark, folder, corrected):
    m = corrected
    check(q.patient_vectors_table(spark, folder).select("subject_id"), sorted(
        r[0] for r in q.cohort_labels(spark, folder).select("subject_id").collect()))
    check(q.standardize_on_train(spark, folder), m.ids, features=m.scaled, label=m.y, is_train=m.train)


def test_components_and_weights(spark, folder, literal):
    m = literal
    rows = q.pca_fit(spark, folder).collect()
    assert len(rows) == m.comps.size
    for r in rows:
        assert r["loading"] == pytest.approx(m.comps[r["component"], r["feature_id"]], abs=1e-7)
        assert r["variance"] == pytest.approx(m.variances[r["component"]])
    check(q.pca_project(spark, folder), m.ids, projected=m.projected)
    weights = [r["weight"] for r in q.svm_train(spark, folder).orderBy("j").collect()]
    assert np.allclose(weights, m.weights, atol=1e-7)


def test_scores_and_areas(spark, folder, literal, corrected):
    m = literal
    held_out = np.array(m.ids)[~m.train]
    check(q.score_all_patients(spark, folder), m.ids, score=m.scores, is_train=m.train)
    check(q.svm_score(spark, folder), held_out, score=m.scores[~m.train], label=m.y[~m.train])
    check(q.train_and_evaluate(spark, folder), held_out, score=m.scores[~m.train], auc=[m.area] * len(held_out))
    assert q.area_under_roc(spark, folder).first()["auc"] == pytest.approx(m.area)
    assert q.approx_area_under_roc(spark, folder).first()["auc"] == pytest.approx(m.area, abs=0.01)
    assert q.sepsis_risk_study(spark, folder).first()["auc"] == pytest.approx(m.area)
    assert q.sepsis_risk_study_corrected(spark, folder).first()["auc"] == pytest.approx(corrected.area)


def test_contributions_add_up_to_the_score(spark, folder, literal):
    m = literal
    effects = m.weights @ m.comps
    rows = q.score_contributions(spark, folder).collect()
    assert len(rows) == m.x.size
    at = {p: i for i, p in enumerate(m.ids)}
    sums = np.zeros(len(m.ids))
    for r in rows:
        i, j = at[r["subject_id"]], m.names.index(r["feature"])
        assert r["contribution"] == pytest.approx(m.scaled[i, j] * effects[j], abs=1e-7)
        sums[i] += r["contribution"]
    assert np.allclose(sums, m.scores, atol=1e-7)


def test_each_fold_is_scored_by_a_model_of_the_others(spark, folder, corrected):
    m = corrected
    fold = np.array([bucket(p) % 5 for p in m.ids])
    for r in q.cross_validated_study(spark, folder).collect():
        own = fold == r["fold"]
        assert (r["n_patients"], r["n_cases"]) == (own.sum(), m.y[own].sum())
        scores = fitted(m.x, m.y, ~own, ~own).scores[own]
        both = 0 < m.y[own].sum() < own.sum()
        assert r["auc"] == (pytest.approx(brute_auc(list(zip(np.round(scores, 12), m.y[own])))) if both else None)
