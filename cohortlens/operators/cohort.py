"""Study patients, cases and controls, labels, and index times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import hours


def study_patients(*patient_sources: DataFrame) -> DataFrame:
    """Distinct subject_id over the given tables (recognised diagnoses, labs, readings)."""
    ids = [df.select("subject_id") for df in patient_sources]
    return reduce(DataFrame.unionByName, ids).distinct()


def patients_with_codes(grouped_diagnoses: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """(subject_id, code) for patients with a grouped diagnosis whose code is exactly one of
    ``codes``; repeated diagnoses give one row."""
    return (grouped_diagnoses.where(F.col("icd9_code").isin(list(codes)))
            .select("subject_id", F.col("icd9_code").alias("code")).distinct())


def case_patients(sepsis_codes: DataFrame, septic_shock: str, severe_sepsis: str | None = None,
                  episode_patients: DataFrame | None = None) -> DataFrame:
    """Cases: patients with the septic shock code; when ``episode_patients`` is given, also
    severe-sepsis patients with a sustained low-pressure episode (by_episode = true when
    only that second rule applies)."""
    shock = sepsis_codes.where(F.col("code") == septic_shock).select("subject_id").distinct()
    if episode_patients is None:
        return shock.withColumn("by_episode", F.lit(False))
    severe = (sepsis_codes.where(F.col("code") == severe_sepsis).select("subject_id")
              .join(episode_patients.select("subject_id").distinct(), "subject_id", "left_semi"))
    return (shock.withColumn("shock", F.lit(True))
            .join(severe.withColumn("episode", F.lit(True)), "subject_id", "full")
            .select("subject_id", F.col("shock").isNull().alias("by_episode")))


def cohort_labels(patients: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per patient: label 1 for cases, 0 for controls."""
    return (patients.join(cases.select("subject_id", F.lit(1).alias("case")), "subject_id", "left")
            .select("subject_id", F.coalesce("case", F.lit(0)).cast("int").alias("label")))


def patient_times(chart_rows: DataFrame, lab_rows: DataFrame, sbp_concept: str = "sbp",
                  low: float = 90.0) -> DataFrame:
    """Per patient with a recognised chart or lab row: last_ts, its latest time, and
    first_low_ts, its earliest systolic reading strictly below ``low`` (or null). One pass,
    partially aggregated before the shuffle; re-delivered copies do not change it."""
    chart = chart_rows.select(
        "subject_id", "charttime",
        F.when((F.col("concept") == sbp_concept) & (F.col("valuenum") < low), F.col("charttime"))
        .alias("low_ts"))
    lab = lab_rows.select("subject_id", "charttime",
                          F.lit(None).cast("timestamp_ntz").alias("low_ts"))
    return (chart.unionByName(lab).groupBy("subject_id")
            .agg(F.max("charttime").alias("last_ts"), F.min("low_ts").alias("first_low_ts")))


def index_times(labels: DataFrame, times: DataFrame, case_shift_hours: int,
                control_shift_hours: int) -> DataFrame:
    """Index time per labelled patient with a time: cases at their first low reading, else
    their latest time, shifted back ``case_shift_hours``; controls at their latest time
    shifted back ``control_shift_hours``."""
    return labels.join(times, "subject_id").select(
        "subject_id", "label",
        F.when(F.col("label") == 1,
               F.coalesce("first_low_ts", "last_ts") - hours(case_shift_hours))
        .otherwise(F.col("last_ts") - hours(control_shift_hours)).alias("index_ts"))
