"""The latest known values at a moment: an as-of join of events to readings.

A patient's readings and events are walked in time order within clock hours, so a long record
spreads over many tasks. What an hour starts with is carried over from earlier hours by a second
walk, over one row per patient and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import hour_number, hours
from cohortlens.sources.ingest import spread


def _latest(value: str) -> Column:
    """``value`` with its time, null where there is no value."""
    return F.when(F.col(value).isNotNull(), F.struct("charttime", F.col(value).alias("value")))


def values_at(events: DataFrame, readings: DataFrame, concepts: list[str], tolerance_hours: int = 30) -> DataFrame:
    """``events`` with a column for each of ``concepts``: the patient's latest value with
    ``event time - tolerance_hours <= charttime <= event time``, or null.

    Both tables have subject_id and charttime; ``readings`` also have concept and valuenum. Of
    several readings at the latest time the largest counts. Each concept is looked up by itself.
    Every event gives one row, whatever its other columns hold."""
    slots = {c: f"latest_{i}" for i, c in enumerate(concepts)}
    bucket = hour_number("charttime").alias("bucket")
    n_readings = readings.count()
    by_hour = spread(readings.where(F.col("concept").isin(concepts)).select(
        "subject_id", bucket, "charttime", "concept", "valuenum"), n_readings, "subject_id", "bucket")
    known = by_hour.groupBy("subject_id", "bucket", "charttime").agg(
        *[F.max(F.when(F.col("concept") == c, F.col("valuenum"))).alias(s) for c, s in slots.items()])
    asked = events.select("subject_id", "charttime", bucket, F.struct(*events.columns).alias("event"))

    # Times are unique in ``known``, so the value at the largest one is the latest.
    time_of = lambda s: F.when(F.col(s).isNotNull(), F.col("charttime"))
    hourly = known.groupBy("subject_id", "bucket").agg(
        *[F.struct(F.max(time_of(s)).alias("charttime"), F.max_by(s, time_of(s)).alias("value")).alias(s)
          for s in slots.values()])
    hourly = hourly.select("subject_id", "bucket", *[F.when(F.col(s)["charttime"].isNotNull(), F.col(s)).alias(s)
                                                     for s in slots.values()])
    hourly = hourly.unionByName(asked.select("subject_id", "bucket").distinct(), allowMissingColumns=True) \
        .groupBy("subject_id", "bucket").agg(*[F.first(s, ignorenulls=True).alias(s) for s in slots.values()])
    earlier = Window.partitionBy("subject_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("subject_id", "bucket", *[F.last(s, ignorenulls=True).over(earlier).alias(f"carried_{s}")
                                                      for s in slots.values()])

    so_far = Window.partitionBy("subject_id", "bucket").orderBy("charttime", F.col("event").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.unionByName(asked, allowMissingColumns=True)
    walked = spread(both, n_readings + events.count(), "subject_id", "bucket").select(
        "subject_id", "charttime", "bucket", "event",
        *[F.last(_latest(s), ignorenulls=True).over(so_far).alias(s) for s in slots.values()])
    found = walked.where(F.col("event").isNotNull()).join(carried, ["subject_id", "bucket"])
    within = lambda latest: F.when(latest["charttime"] >= F.col("event.charttime") - hours(tolerance_hours), latest["value"])
    return found.select("event.*", *[within(F.coalesce(s, f"carried_{s}")).alias(c) for c, s in slots.items()])
