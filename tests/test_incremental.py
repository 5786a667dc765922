"""Incremental stores against recomputation over everything received so far."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED
from cohortlens.plans.feature_store import FeatureStore
from cohortlens.plans.incremental import ReadingsStore
from cohortlens.plans.study import Study
from cohortlens.sources import ingest
from cohortlens.sources.tables import ClinicalTables


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _by_row_id_thirds(df):
    return [df.where(F.pmod("row_id", F.lit(3)) == i) for i in range(3)]


def test_readings_store_merges_and_ignores_replays(spark, data_dir, tmp_path):
    chart = ClinicalTables.read(spark, os.path.join(data_dir, "sf0.001")).chartevents
    store = ReadingsStore(spark, str(tmp_path / "store"))
    parts = _by_row_id_thirds(chart)
    for p in parts + [parts[0], chart]:
        store.merge(p)
    assert _rows(store.readings()) == _rows(ingest.chart_readings(chart))
    assert _rows(store.quarantine()) == _rows(ingest.chart_quarantine(chart))


def test_feature_store_tracks_recomputation(spark, data_dir, tmp_path):
    tables = ClinicalTables.read(spark, os.path.join(data_dir, "sf0.001"))
    store = FeatureStore(spark, str(tmp_path / "features"), tables, buckets=4)
    names = ("chartevents", "labevents", "diagnoses_icd")
    cut = {n: _by_row_id_thirds(getattr(tables, n)) for n in names}
    for i in range(3):
        store.apply(**{n: cut[n][i] for n in names})
        so_far = {n: getattr(tables, n).where(F.pmod("row_id", F.lit(3)) <= i) for n in names}
        expected = Study(tables.replace(**so_far), CORRECTED).labeled_features()
        assert _rows(store.features()) == _rows(expected)
    # A store that is opened again keeps its number of buckets, whatever is asked for.
    store = FeatureStore(spark, store.root, tables, buckets=7)
    store.apply(**{n: cut[n][1] for n in names})
    assert store._current().select(F.max("bucket")).first()[0] < 4
    assert _rows(store.features()) == _rows(Study(tables, CORRECTED).labeled_features())


def test_a_repeated_delivery_is_only_computed_again_after_an_interruption(spark, data_dir, tmp_path, monkeypatch):
    tables = ClinicalTables.read(spark, os.path.join(data_dir, "sf0.001"))
    store = FeatureStore(spark, str(tmp_path / "features"), tables, buckets=2)
    delivery = {n: getattr(tables, n) for n in ("chartevents", "labevents", "diagnoses_icd")}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(store, "_refresh", stop)
        store.apply(**delivery)
    store.apply(**delivery)
    assert _rows(store.features()) == _rows(Study(tables, CORRECTED).labeled_features())
    whole = FeatureStore(spark, str(tmp_path / "whole"), tables, buckets=2)
    whole.apply(**delivery)
    versions = whole._stored("manifest").count()
    whole.apply(**delivery)
    assert whole._stored("manifest").count() == versions


def test_withdrawn_readings_leave_no_trace(spark, data_dir, tmp_path):
    tables = ClinicalTables.read(spark, os.path.join(data_dir, "sf0.001"))
    store = FeatureStore(spark, str(tmp_path / "features"), tables, buckets=3)
    ids = tables.chartevents.select("row_id").distinct()
    parts = [ids.where(F.pmod("row_id", F.lit(5)) == i) for i in range(2)]
    store.withdraw(parts[0])                                  # before they are delivered
    store.apply(chartevents=tables.chartevents, labevents=tables.labevents, diagnoses_icd=tables.diagnoses_icd)
    for i in (1, 2):
        left = tables.chartevents.where(F.pmod("row_id", F.lit(5)) >= i)
        assert _rows(store.features()) == _rows(Study(tables.replace(chartevents=left), CORRECTED).labeled_features())
        store.withdraw(parts[1].unionByName(spark.createDataFrame([(None,), (-5,)], "row_id long")))
    store.apply(chartevents=tables.chartevents)               # delivered again
    assert _rows(store.features()) == _rows(Study(tables.replace(chartevents=left), CORRECTED).labeled_features())
    only = FeatureStore(spark, str(tmp_path / "only"), tables, buckets=2)
    some = tables.chartevents.limit(50)
    only.apply(chartevents=some)
    only.withdraw(some)
    assert only.features().collect() == []
