"""Hourly scores against a plain loop over the readings."""

import datetime as dt
import random

import pytest

from cohortlens.config import CORRECTED
from cohortlens.plans.timeline import fit_value_model, hourly_scores
from cohortlens.sources import ingest

MODEL = [("sbp", 100.0, 0.1, 0.5), ("bun", 20.0, 0.2, -1.0), ("flat", 3.0, 0.0, 9.0)]
MODEL_COLUMNS = "concept string, mean double, scale double, weight double"
READING_COLUMNS = "subject_id bigint, concept string, charttime timestamp_ntz, valuenum double"
HOUR = dt.timedelta(hours=1)


def brute(readings, window):
    scores = {}
    for patient, _, at, _ in readings:
        ends = at.replace(minute=0, second=0, microsecond=0)
        ends += HOUR if at > ends else 0 * HOUR
        score = 0.0
        for concept, mean, scale, weight in MODEL:
            values = [v for p, c, t, v in readings if (p, c) == (patient, concept) and ends - window * HOUR <= t <= ends]
            score += ((sum(values) / len(values) if values else 0.0) - mean) * scale * weight
        scores[patient, ends] = score
    return scores


def test_hourly_scores_match_a_plain_loop(spark):
    rng = random.Random(4)
    start = dt.datetime(2121, 3, 1)
    readings = [(rng.randrange(3), rng.choice(["sbp", "bun", "flat", "unknown"]),
                 start + dt.timedelta(minutes=rng.choice([1, 15, 60]) * rng.randrange(120)), float(rng.randrange(200)))
                for _ in range(150)]
    fitted = spark.createDataFrame(MODEL, MODEL_COLUMNS)
    got = hourly_scores(spark.createDataFrame(readings, READING_COLUMNS), fitted, 30).collect()
    expected = brute(readings, 30)
    assert len(got) == len(expected)
    for row in got:
        assert row["score"] == pytest.approx(expected[row["subject_id"], row["score_ts"]], abs=1e-9)


def test_readings_are_not_multiplied_by_the_hours_they_count_for(spark, capsys):
    fitted = spark.createDataFrame(MODEL, MODEL_COLUMNS)
    readings = spark.range(9).selectExpr("id subject_id", "'sbp' concept", "timestamp_ntz '2121-03-01 10:30:00' charttime", "100D valuenum")
    hourly_scores(readings, fitted, 30).explain()
    assert "Generate" not in capsys.readouterr().out


def test_many_readings_are_shared_by_more_tasks(spark, monkeypatch):
    fitted = spark.createDataFrame(MODEL, MODEL_COLUMNS)
    readings = spark.range(2000).selectExpr(
        "id % 200 subject_id", "'sbp' concept", "timestamp_ntz '2121-03-01 10:30:00' + make_dt_interval(0, id div 200) charttime",
        "cast(id as double) valuenum")
    few = hourly_scores(readings, fitted, 30)
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    many = hourly_scores(readings, fitted, 30, n_readings=2000)
    assert many.rdd.getNumPartitions() == 20
    assert sorted(many.collect()) == sorted(few.collect())


def test_nothing_to_fit_or_score(spark):
    labeled = spark.createDataFrame([], "subject_id bigint, label int, feature string, value double")
    fitted = fit_value_model(labeled, ["bun", "sbp"], CORRECTED)
    assert fitted.count() == 0
    assert hourly_scores(spark.createDataFrame([], READING_COLUMNS), fitted, 30).count() == 0
