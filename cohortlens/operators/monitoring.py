"""When patients were monitored: sessions between long gaps, and missing pressure readings.

Readings are first reduced to a row per patient and clock hour, so what walks a patient's record in
order is as long as the record lasts, however dense it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import hour_number, hours

SPAN_SCHEMA = ("subject_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, n_readings long, stays array<long>")


def hourly_spans(readings: DataFrame) -> DataFrame:
    """The readings (subject_id, charttime, icustay_id) of each patient and hour as one span."""
    return readings.groupBy("subject_id", hour_number("charttime").alias("hour")).agg(
        F.min("charttime").alias("start_ts"), F.max("charttime").alias("end_ts"), F.count("*").alias("n_readings"),
        F.collect_set("icustay_id").alias("stays")).drop("hour")


def join_spans(spans: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Spans (SPAN_SCHEMA) that lie at most ``gap_hours`` apart, joined into sessions."""
    order = Window.partitionBy("subject_id").orderBy("start_ts", "end_ts")
    ended = F.max("end_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_ts") > ended + hours(gap_hours), F.lit(True)).cast("int")
    numbered = spans.withColumn("begins", begins).withColumn(
        "session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("subject_id", "session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_readings").alias("n_readings"),
        F.array_distinct(F.flatten(F.collect_set("stays"))).alias("stays")).drop("session")


def missing_pressure(readings: DataFrame, limit_hours: int = 6, gap_hours: int = 24) -> DataFrame:
    """Pressure readings that were followed by other readings of the session, but by no pressure for
    more than ``limit_hours``: subject_id, last_sbp_ts, and noticed_ts, the first reading after
    that time. ``readings`` has subject_id, charttime and is_sbp; repeated times count once."""
    if limit_hours >= gap_hours:
        raise ValueError("a session has to outlast the time without pressure")
    limit = hours(limit_hours)
    pressure = F.when(F.col("is_sbp"), F.col("charttime"))
    hourly = readings.groupBy("subject_id", hour_number("charttime").alias("hour")).agg(
        F.min("charttime").alias("first"), F.max("charttime").alias("last"), F.min(pressure).alias("first_sbp"),
        F.max(pressure).alias("last_sbp_ts"))
    by_hour = Window.partitionBy("subject_id").orderBy("hour")
    later = by_hour.rangeBetween(1, Window.unboundedFollowing)
    unanswered = hourly.withColumn("next_sbp", F.min("first_sbp").over(later)).where(
        F.col("last_sbp_ts").isNotNull() & (F.col("next_sbp").isNull() | (F.col("next_sbp") > F.col("last_sbp_ts") + limit))) \
        .select("subject_id", hour_number(F.col("last_sbp_ts") + limit).alias("hour"), "last_sbp_ts", "next_sbp")

    # The limit falls inside an hour. Its own readings are looked up one by one; failing those, the
    # first reading of a later hour counts if the session goes on until then.
    same_hour = readings.withColumn("hour", hour_number("charttime")).join(unanswered, ["subject_id", "hour"]) \
        .where(F.col("charttime") > F.col("last_sbp_ts") + limit) \
        .groupBy("subject_id", "last_sbp_ts").agg(F.min("charttime").alias("same_hour"))
    asked = hourly.select("subject_id", "hour", "first", "last").unionByName(unanswered, allowMissingColumns=True)
    after = F.min("first").over(later)
    before = F.max("last").over(by_hour.rangeBetween(Window.unboundedPreceding, 0))
    found = asked.withColumn("later", F.when(after <= before + hours(gap_hours), after)).where("last_sbp_ts is not null") \
        .join(same_hour, ["subject_id", "last_sbp_ts"], "left") \
        .withColumn("noticed_ts", F.coalesce("same_hour", "later"))
    return found.where("noticed_ts < coalesce(next_sbp, noticed_ts + interval 1 day)") \
        .select("subject_id", "last_sbp_ts", "noticed_ts")
