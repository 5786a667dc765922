"""Sustained low systolic pressure: runs, episodes and first low readings.

A patient's readings are walked in (time, value) order. A run begins at a reading below
the threshold when no run is open and ends at the next reading above it; exactly the
threshold cannot begin a run but can continue or confirm one. A run is an episode when it
holds a reading at or below the threshold more than ``sustain`` minutes after its onset.

The walk is sequential per patient, but one patient can hold a large share of all
readings, so it is never done in one task. Readings above the threshold cut a patient's
series into segments; a segment's number is the count of such readings up to and
including its first one. That count is a prefix sum, computed in two levels: a running
count inside each (patient, clock hour) bucket, plus the total of all earlier buckets of
the patient (one row per bucket, so bounded by the length of the record, not its
density). Every later step is a grouped aggregate or an equi-join on (patient, segment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import hour_number, minutes
from cohortlens.storage import materialize


def segment_readings(readings: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Each reading with ``seg``, the number of readings above ``threshold`` at or before
    it in (time, value) order, per patient. Readings with seg = k after the k-th high
    reading form segment k; a high reading is always the first of its segment."""
    r = readings.select(
        "subject_id", "charttime", "valuenum",
        (F.col("valuenum") > threshold).cast("long").alias("high"),
        hour_number("charttime").alias("bucket"),
    )
    bucket_totals = r.groupBy("subject_id", "bucket").agg(F.sum("high").alias("n_high"))
    earlier = Window.partitionBy("subject_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        "subject_id", "bucket",
        F.coalesce(F.sum("n_high").over(earlier), F.lit(0)).alias("offset"))
    running = Window.partitionBy("subject_id", "bucket").orderBy("charttime", "valuenum") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (r.join(offsets, ["subject_id", "bucket"])
            .withColumn("seg", F.col("offset") + F.sum("high").over(running))
            .drop("offset", "bucket"))


def _runs(readings: DataFrame, threshold: float, sustain_minutes: int):
    # Onsets, confirmations and spans all read the numbered readings; numbering them once
    # and writing the result keeps the scan, sort and window from running once per use.
    seg = materialize(segment_readings(readings, threshold), "segments")
    members = seg.where(F.col("high") == 0)
    onsets = (members.where(F.col("valuenum") < threshold)
              .groupBy("subject_id", "seg").agg(F.min("charttime").alias("onset_ts")))
    confirmed = (members.join(onsets, ["subject_id", "seg"])
                 .where(F.col("charttime") > F.col("onset_ts") + minutes(sustain_minutes))
                 .groupBy("subject_id", "seg").agg(F.min("charttime").alias("confirmed_ts")))
    return seg, members, onsets, confirmed


def sustained_low_episodes(sbp: DataFrame, threshold: float = 90.0,
                           sustain_minutes: int = 30) -> DataFrame:
    """One row per episode: subject_id, onset_ts, confirmed_ts.

    ``sbp`` holds one patient's systolic readings as (subject_id, charttime, valuenum);
    stays are pooled. Re-delivered copies do not change the result."""
    _, _, onsets, confirmed = _runs(sbp, threshold, sustain_minutes)
    return onsets.join(confirmed, ["subject_id", "seg"]).select(
        "subject_id", "onset_ts", "confirmed_ts")


def episode_spans(sbp: DataFrame, threshold: float = 90.0, sustain_minutes: int = 30) -> DataFrame:
    """Episodes with end_ts (the reading above the threshold that ended the run, null if
    the readings end first), n_readings from onset up to that reading, and min_value."""
    seg, members, onsets, confirmed = _runs(sbp, threshold, sustain_minutes)
    episodes = onsets.join(confirmed, ["subject_id", "seg"])
    stats = (members.join(episodes.select("subject_id", "seg", "onset_ts"), ["subject_id", "seg"])
             .where(F.col("charttime") >= F.col("onset_ts"))
             .groupBy("subject_id", "seg")
             .agg(F.count(F.lit(1)).alias("n_readings"), F.min("valuenum").alias("min_value")))
    ends = (seg.where(F.col("high") == 1)
            .select("subject_id", (F.col("seg") - 1).alias("seg"), F.col("charttime").alias("end_ts")))
    return (episodes.join(stats, ["subject_id", "seg"])
            .join(ends, ["subject_id", "seg"], "left")
            .select("subject_id", "onset_ts", "confirmed_ts", "end_ts", "n_readings", "min_value"))


def first_low(sbp: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Each patient's earliest reading strictly below ``threshold``: subject_id, first_low_ts."""
    return (sbp.where(F.col("valuenum") < threshold)
            .groupBy("subject_id").agg(F.min("charttime").alias("first_low_ts")))
