"""Summaries of a patient's record by period, from which cohort facts follow without rereading it.

A period is a fixed number of days. Its summary holds the latest time, the first low pressure, and
what a run of low pressure needs to continue across periods: the run that is open when the period
starts and the one that is open when it ends. Changing a row means summarising its period again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import StudyPreset
from cohortlens.functions import minutes
from cohortlens.operators.episodes import segment_readings

PERIOD_DAYS = 28

SUMMARY_SCHEMA = ("subject_id long, period int, last_ts timestamp_ntz, first_low_ts timestamp_ntz, has_high boolean, "
                  "head_onset timestamp_ntz, head_last timestamp_ntz, tail_onset timestamp_ntz, tail_last timestamp_ntz, "
                  "has_episode boolean")


def period_of(time: Column | str) -> Column:
    """The number of the period that holds a time."""
    return F.floor(F.unix_date(F.col(time).cast("date") if isinstance(time, str) else time.cast("date"))
                   / PERIOD_DAYS).cast("int")


def summarise(rows: DataFrame, preset: StudyPreset) -> DataFrame:
    """One row per subject_id and period of ``rows`` (subject_id, period, concept, charttime,
    valuenum), as in SUMMARY_SCHEMA. Copies of rows don't change it.

    Readings above the threshold part runs. ``head`` is the run before the first of them, ``tail``
    the one after the last; without any, both are the whole period. ``onset`` is a run's first
    reading below the threshold and ``last`` its latest reading."""
    is_low = (F.col("concept") == preset.sbp_concept) & (F.col("valuenum") < preset.low_sbp)
    times = rows.groupBy("subject_id", "period").agg(
        F.max("charttime").alias("last_ts"), F.min(F.when(is_low, F.col("charttime"))).alias("first_low_ts"))
    series = rows.where(F.col("concept") == preset.sbp_concept).select(
        F.struct("subject_id", "period").alias("subject_id"), "charttime", "valuenum")
    runs = segment_readings(series, preset.low_sbp).groupBy("subject_id", "seg").agg(
        F.min(F.when(F.col("valuenum") < preset.low_sbp, F.col("charttime"))).alias("onset"),
        F.max(F.when(F.col("high") == 0, F.col("charttime"))).alias("last"))
    first = F.col("seg") == 0
    pressure = runs.groupBy("subject_id").agg(
        (F.max("seg") > 0).alias("has_high"), F.max(F.when(first, F.col("onset"))).alias("head_onset"),
        F.max(F.when(first, F.col("last"))).alias("head_last"), F.max_by("onset", "seg").alias("tail_onset"),
        F.max_by("last", "seg").alias("tail_last"),
        F.coalesce(F.bool_or(_sustained(preset)), F.lit(False)).alias("has_episode"))
    pressure = pressure.select("subject_id.*", *pressure.columns[1:])
    return times.join(pressure, ["subject_id", "period"], "left")


def _sustained(preset: StudyPreset) -> Column:
    return F.col("last") > F.col("onset") + minutes(preset.sustain_minutes)


def patients_with_episode(summaries: DataFrame, preset: StudyPreset) -> DataFrame:
    """Patients whose pressure stayed low, inside a period or across several. ``summaries`` has
    every period of its patients; a patient has one row per period, so the walk is short."""
    before = Window.partitionBy("subject_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    run = F.coalesce(F.sum(F.col("has_high").cast("int")).over(before), F.lit(0))
    numbered = summaries.withColumn("run", run)
    pieces = numbered.select("subject_id", "run", F.col("head_onset").alias("onset"), F.col("head_last").alias("last")) \
        .unionByName(numbered.where("has_high").select(
            "subject_id", (F.col("run") + 1).alias("run"), F.col("tail_onset").alias("onset"), F.col("tail_last").alias("last")))
    across = pieces.groupBy("subject_id", "run").agg(F.min("onset").alias("onset"), F.max("last").alias("last"))
    return across.where(_sustained(preset)).select("subject_id") \
        .unionByName(summaries.where("has_episode").select("subject_id")).distinct()
