import os

import pytest

from cohortlens.config import CORRECTED, LITERAL
from cohortlens.plans.modeling import patient_vectors
from cohortlens.plans.study import Study
from tests import golden


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return golden.golden_tables(spark, os.path.join(data_dir, "sf0.001"))


def _features(df):
    out = {}
    for r in df.collect():
        label, feats = out.setdefault(r["subject_id"], (r["label"], {}))
        assert label == r["label"]
        if r["feature"] is not None:
            feats[r["feature"]] = r["value"]
    return out


def _close(a, b):
    assert a.keys() == b.keys()
    for p in a:
        assert a[p][0] == b[p][0], p
        assert a[p][1].keys() == b[p][1].keys(), p
        for f in a[p][1]:
            assert a[p][1][f] == pytest.approx(b[p][1][f]), (p, f)


@pytest.mark.parametrize("preset, expected", [(LITERAL, golden.LITERAL), (CORRECTED, golden.CORRECTED)])
def test_labeled_features(tables, preset, expected):
    _close(_features(Study(tables, preset).labeled_features()), expected)


@pytest.mark.parametrize("preset, expected", [(LITERAL, golden.LITERAL_INDEX),
                                              (CORRECTED, golden.CORRECTED_INDEX)])
def test_index_times(tables, preset, expected):
    got = {r["subject_id"]: r["index_ts"] for r in Study(tables, preset).index_times.collect()}
    assert got == {p: golden.ts(t) for p, t in expected.items()}


def test_episodes(tables):
    got = {(r[0], r[1], r[2]) for r in Study(tables, CORRECTED).episodes().collect()}
    assert got == {(p, golden.ts(a), golden.ts(b)) for p, a, b in golden.EPISODES}


def test_cases_and_controls_partition_the_cohort(tables):
    for preset in (LITERAL, CORRECTED):
        st = Study(tables, preset)
        patients = {r[0] for r in st.study_patients().collect()}
        cases = {r[0] for r in st.case_patients().collect()}
        controls = {r[0] for r in st.control_patients().collect()}
        assert cases | controls == patients and not cases & controls


def test_case_by_episode_flag(tables):
    got = {r["subject_id"]: r["by_episode"] for r in Study(tables, CORRECTED).case_patients().collect()}
    assert got == {1: False, 7: False, 2: True}


def test_corrected_vectors_keep_featureless_patients(tables):
    pv = patient_vectors(Study(tables, CORRECTED).labeled_features(), keep_featureless=True)
    rows = {r["subject_id"]: r["features"] for r in pv.vectors.collect()}
    assert set(rows) == set(golden.CORRECTED)
    assert rows[2] == [0.0] * pv.width and rows[7] == [0.0] * pv.width
    names = [r["feature"] for r in pv.dictionary.orderBy("feature_id").collect()]
    assert names == sorted(names)


def test_redelivered_copies_change_nothing(spark, data_dir):
    once = golden.golden_tables(spark, os.path.join(data_dir, "sf0.001"), copies=False)
    twice = golden.golden_tables(spark, os.path.join(data_dir, "sf0.001"), copies=True)
    for preset in (LITERAL, CORRECTED):
        _close(_features(Study(once, preset).labeled_features()),
               _features(Study(twice, preset).labeled_features()))


def test_flagship_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            rows = Study.read(spark, folder, CORRECTED).labeled_features().collect()
            # means are summed in partition order, so compare them to 12 significant digits
            results.append(sorted((r[0], r[1], r[2], None if r[3] is None else float(f"{r[3]:.12g}"))
                                  for r in rows))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
