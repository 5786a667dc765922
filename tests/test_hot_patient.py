"""A patient with most of the readings: results don't depend on how tables are joined, and no
task has to take all of the patient's readings."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import features, lookup

BASE = datetime(2121, 3, 1)


@pytest.fixture
def rows(spark):
    readings = [(1, "sbp", BASE + timedelta(minutes=7 * i), float(i % 90)) for i in range(20_000)]
    readings += [(s, c, BASE + timedelta(hours=i), float(i)) for s in (2, 3) for c in ("sbp", "wbc") for i in range(60)]
    index = [(1, BASE + timedelta(days=60, hours=5)), (2, BASE + timedelta(hours=40)), (3, None)]
    return (spark.createDataFrame(readings, "subject_id long, concept string, charttime timestamp_ntz, valuenum double"),
            spark.createDataFrame(index, "subject_id long, index_ts timestamp_ntz"))


def test_window_and_last_values_do_not_depend_on_the_join(spark, rows, monkeypatch):
    found = []
    for limit in (lookup.MAX_BROADCAST_ROWS, 0):
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", limit)
        found.append([sorted(map(tuple, df.collect())) for df in
                      (features.window_rows(*rows, 30), features.last_values(*rows))])
    assert found[0] == found[1]
    assert len(found[0][0]) > 250 and len(found[0][1]) == 3


def test_a_long_record_spreads_over_tasks(spark, rows, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    own = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        readings, index = rows
        every_day = index.where("subject_id = 1")
        window = features.window_rows(readings, every_day, 24 * 59)
        sizes = window.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in sizes) < 0.6 * sum(r["count"] for r in sizes)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
