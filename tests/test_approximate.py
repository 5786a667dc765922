"""Approximate summaries within their allowed error of the exact answers."""

import os

import duckdb
import pytest

from cohortlens.plans import queries as q
from cohortlens.plans import study_sql as sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ["chartevents", "labevents", "diagnoses_icd", "d_items", "allow_lists", "dx_rules"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def _share_within(approx: dict, exact: dict, rel: float) -> float:
    assert approx.keys() == exact.keys()
    good = sum(1 for k in exact if abs(approx[k] - exact[k]) <= rel * exact[k])
    return good / len(exact)


def test_patients_per_item(spark, folder, con):
    got = {r["itemid"]: r for r in q.approx_patients_per_item(spark, folder).collect()}
    exact = {r[0]: r for r in con.execute(
        f"SELECT itemid, count(*), count(DISTINCT subject_id) FROM ({sql.INGEST_CHART_READINGS_SQL}) "
        "GROUP BY itemid").fetchall()}
    assert {k: got[k]["n_rows"] for k in got} == {k: v[1] for k, v in exact.items()}
    assert _share_within({k: got[k]["n_patients_approx"] for k in got}, {k: v[2] for k, v in exact.items()},
                         0.05) >= 0.95


def test_daily_active_patients(spark, folder, con):
    got = {r["day"]: r for r in q.approx_daily_active_patients(spark, folder).collect()}
    exact = {r[0]: r for r in con.execute(
        f"SELECT CAST(charttime AS DATE), count(*), count(DISTINCT subject_id) "
        f"FROM ({sql.INGEST_CHART_READINGS_SQL}) GROUP BY 1").fetchall()}
    assert {k: got[k]["n_readings"] for k in got} == {k: v[1] for k, v in exact.items()}
    assert _share_within({k: got[k]["n_patients_approx"] for k in got}, {k: v[2] for k, v in exact.items()},
                         0.05) >= 0.95


def test_concept_quantiles(spark, folder, con):
    got = {r["concept"]: r for r in q.approx_concept_quantiles(spark, folder).collect()}
    values = {}
    for concept, v in con.execute(
            f"SELECT concept, valuenum FROM ({sql.CHART_CONCEPTS_CORRECTED_SQL}) "
            f"UNION ALL SELECT concept, valuenum FROM ({sql.LAB_CONCEPTS_SQL})").fetchall():
        values.setdefault(concept, []).append(v)
    assert got.keys() == values.keys()
    for concept, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[concept]["n"] == n
        for col, target in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            v = got[concept][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (concept, col)
            assert min(abs(r - target * n) for r in ranks) <= 0.01 * n, (concept, col)
