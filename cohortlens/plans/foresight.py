"""How early septic shock can be foreseen: the study with windows that end earlier, and the hourly risk
scores tried out as an alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import hours
from cohortlens.operators import cohort, features, model
from cohortlens.plans.modeling import with_split
from cohortlens.plans.study import Study
from cohortlens.plans.timeline import fit_value_model
from cohortlens.storage import materialize

LEAD_HOURS = (0, 6, 12, 22, 48)
ALARM_PERCENTS = (5, 10, 20, 50)


def value_scores(labeled: DataFrame, fitted: DataFrame) -> DataFrame:
    """subject_id, label and score of each patient in ``labeled`` (subject_id, label, feature, value) by
    a model of ``fit_value_model``; an absent value is 0."""
    score = F.lit(0.0)
    for c in fitted.orderBy("concept").collect():  # one row per concept
        value = F.coalesce(F.max(F.when(F.col("feature") == c["concept"], F.col("value"))), F.lit(0.0))
        score = score + (value - c["mean"]) * (c["scale"] * c["weight"])
    return labeled.groupBy("subject_id", "label").agg(score.alias("score"))


def areas_by_lead(study: Study, lead_hours: tuple[int, ...] = LEAD_HOURS) -> DataFrame:
    """For each lead time: lead_hours, n_patients, n_cases and auc, the held-out area under the ROC
    curve of a model that sees the bedside and lab values of a window ending so much earlier.

    Cases and controls are moved alike. Patients without any value in the window are left out, as
    an empty window would give their label away."""
    p = study.preset
    times = materialize(cohort.patient_times(study.chart_concepts(collapse=False), study.lab_concepts(collapse=False),
                                             p.sbp_concept, p.low_sbp), "patient-times")
    readings, names = materialize(study.concept_readings(), "concept-readings"), study.concept_names()
    found = []
    for lead in lead_hours:
        index = cohort.index_times(study.labels, times, lead, lead)
        means = features.as_features(features.concept_means(features.window_rows(readings, index, p.window_hours)))
        labeled = materialize(study.labels.join(means, "subject_id"), "labeled-values")
        scored = materialize(with_split(value_scores(labeled, fit_value_model(labeled, names, p)), p), "scored")
        n_patients, n_cases = scored.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        found.append((lead, n_patients, n_cases, model.roc_area(scored.where(~F.col("is_train")))[0]))
    return study.tables.spark.createDataFrame(found, "lead_hours int, n_patients long, n_cases long, auc double")


def backtest_alarm(scores: DataFrame, patients: DataFrame, percents: tuple[int, ...] = ALARM_PERCENTS) -> DataFrame:
    """What an alarm would have done that at most each of ``percents`` of the controls ever set off.

    ``scores`` has subject_id, score_ts and score, ``patients`` subject_id, label and event_ts. A case's
    scores count before its event only; patients without a counting score are left out. One row per
    percentage: percent, threshold (an alarm goes off above it), n_controls, n_false, n_cases,
    n_caught and median_lead_hours, from a caught case's first alarm to its event. No rows without
    controls."""
    spark = scores.sparkSession
    schema = ("percent int, threshold double, n_controls long, n_false long, n_cases long, n_caught long, "
              "median_lead_hours double")
    counting = materialize(scores.where(F.abs("score") < float("inf")).join(patients, "subject_id").where(
        (F.col("label") == 0) | (F.col("score_ts") < F.col("event_ts"))), "counting-scores")
    highest = materialize(counting.groupBy("subject_id", "label").agg(F.max("score").alias("highest")), "highest-scores")
    n_controls, n_cases = highest.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not n_controls:
        return spark.createDataFrame([], schema)
    # Of the controls' highest scores in order, the threshold is the last that enough others don't exceed.
    place = lambda percent: max(1, n_controls - n_controls * percent // 100)
    thresholds = highest.where("label = 0").agg(*[
        F.expr(f"percentile_disc({(place(p) - 0.5) / n_controls!r}) WITHIN GROUP (ORDER BY highest)") for p in percents]).first()
    levels = spark.createDataFrame(list(zip(percents, thresholds)), "percent int, threshold double")
    level = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.lit(t).alias("threshold")) for p, t in zip(percents, thresholds)]))
    alarms = counting.where(F.col("score") > min(thresholds)).withColumn("level", level) \
        .where("score > level.threshold").groupBy("level.percent", "subject_id", "label", "event_ts").agg(F.min("score_ts").alias("first"))
    lead = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("event_ts")) / 3_600_000_000
    caught = alarms.groupBy("percent").agg(
        F.count_if(F.col("label") == 0).alias("n_false"), F.count_if(F.col("label") == 1).alias("n_caught"),
        F.median(F.when(F.col("label") == 1, lead)).alias("median_lead_hours"))
    return levels.join(caught, "percent", "left").select(
        "percent", "threshold", F.lit(n_controls).cast("long").alias("n_controls"), F.coalesce("n_false", F.lit(0)).alias("n_false"),
        F.lit(n_cases).cast("long").alias("n_cases"), F.coalesce("n_caught", F.lit(0)).alias("n_caught"), "median_lead_hours")


def held_out_events(study: Study) -> DataFrame:
    """Held-out patients with their label and, for cases, the time of the event that their index time
    looks ahead to."""
    event = F.when(F.col("label") == 1, F.col("index_ts") + hours(study.preset.case_shift_hours))
    return with_split(study.labels, study.preset).where(~F.col("is_train")).select("subject_id", "label") \
        .join(study.index_times.select("subject_id", "index_ts"), "subject_id", "left") \
        .select("subject_id", "label", event.alias("event_ts"))
