"""Summaries by period against the walk over whole records."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED
from cohortlens.operators import periods
from cohortlens.operators.episodes import first_low, sustained_low_episodes

SCHEMA = "subject_id long, concept string, charttime timestamp_ntz, valuenum double"


@pytest.mark.parametrize("minutes", [11, 60 * 24 * 20])
def test_episodes_across_periods_equal_those_of_the_whole_record(spark, minutes):
    rng = random.Random(minutes)
    start = datetime(1970, 1, 1) + timedelta(days=periods.PERIOD_DAYS * 2000, hours=-3)  # a period ends 3 hours later
    rows = []
    for patient in range(300):
        share = rng.choice([0.1, 0.5, 0.9])
        time = start
        for _ in range(rng.randint(1, 9)):
            value = rng.choice([60.0, 89.0, 90.0]) if rng.random() < share else rng.choice([91.0, 120.0])
            rows += [(patient, rng.choice(["sbp", "sbp", "sbp", "wbc"]), time, value)] * rng.choice([1, 1, 2])
            time += timedelta(minutes=rng.choice([0, 10, 20, 31, minutes]))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("period", periods.period_of("charttime")).persist()
    summaries = periods.summarise(df, CORRECTED).persist()
    sbp = df.where("concept = 'sbp'")
    found = {r[0] for r in periods.patients_with_episode(summaries, CORRECTED).collect()}
    assert found == {r[0] for r in sustained_low_episodes(sbp).select("subject_id").collect()} and 30 < len(found) < 270
    lows = summaries.groupBy("subject_id").agg(F.min("first_low_ts").alias("t")).where("t is not null").collect()
    assert {tuple(r) for r in lows} == {tuple(r) for r in first_low(sbp).collect()}
