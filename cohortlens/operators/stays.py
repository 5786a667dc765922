"""Features of single intensive-care stays. Readings and results are joined to stays by
patient and day, so a very long stay spreads over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import StudyPreset
from cohortlens.functions import hours
from cohortlens.operators.features import by_day
from cohortlens.operators.lookup import in_window

STAY = ["subject_id", "icustay_id"]


def stay_index_times(chart: DataFrame, labels: DataFrame, preset: StudyPreset) -> DataFrame:
    """(subject_id, icustay_id, label, index_ts) per stay, from its own readings: a case's first
    low systolic pressure, else its latest time, shifted back; a control's latest time."""
    low = (F.col("concept") == preset.sbp_concept) & (F.col("valuenum") < preset.low_sbp)
    times = chart.groupBy(*STAY).agg(F.max("charttime").alias("last_ts"),
                                     F.min(F.when(low, F.col("charttime"))).alias("low_ts"))
    case = F.coalesce("low_ts", "last_ts") - hours(preset.case_shift_hours)
    return times.join(labels, "subject_id").select(
        *STAY, "label", F.when(F.col("label") == 1, case)
        .otherwise(F.col("last_ts") - hours(preset.control_shift_hours)).alias("index_ts"))


def stay_features(stays: DataFrame, chart: DataFrame, labs: DataFrame, window_hours: int) -> DataFrame:
    """Mean value per stay and concept in the hours before the stay's index time, from the
    stay's own chart readings and all lab results of its patient. A stay without any keeps
    one row with null feature and value."""
    days = by_day(stays.select(*STAY, "index_ts"), window_hours)
    with_day = lambda rows: rows.withColumn("day", F.col("charttime").cast("date"))
    columns = [*STAY, "concept", "charttime", "valuenum", "index_ts"]
    rows = (with_day(chart).join(days, [*STAY, "day"]).select(*columns)
            .unionByName(with_day(labs).join(days, ["subject_id", "day"]).select(*columns)))
    means = (rows.where(in_window(F.col("charttime"), F.col("index_ts"), hours(window_hours)))
             .groupBy(*STAY, F.col("concept").alias("feature")).agg(F.avg("valuenum").alias("value")))
    return stays.join(means, STAY, "left").select(*STAY, "label", "index_ts", "feature", "value")
