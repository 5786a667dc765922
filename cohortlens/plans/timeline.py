"""Risk hour by hour: a model of bedside and lab values, and every patient's score at each hour
from the readings of the hours before it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import StudyPreset
from cohortlens.functions import hour_number, hour_start, hours
from cohortlens.operators import model
from cohortlens.plans.modeling import with_split
from cohortlens.sources.ingest import spread
from cohortlens.storage import materialize


def fit_value_model(labeled: DataFrame, concepts: list[str], preset: StudyPreset) -> DataFrame:
    """(concept, mean, scale, weight) of a linear model of the concepts' values, fitted on the
    training patients of ``labeled``. Diagnoses are left out, since codes carry no time. A
    concept that doesn't vary has scale 0. Without training patients there are no rows."""
    values = [F.coalesce(F.max(F.when(F.col("feature") == c, F.col("value"))), F.lit(0.0)) for c in concepts]
    vectors = labeled.groupBy("subject_id", "label").agg(F.array(*values).alias("features"))
    train = materialize(with_split(vectors, preset).where("is_train"), "value-vectors")
    mean, sd, _ = model.column_stats(train)
    weights = model.svm_sgd(model.scale_columns(train, mean, sd), preset.svm_iterations, preset.svm_step,
                            preset.svm_reg, column="features")
    rows = [(c, float(m), 0.0 if math.isnan(s) or s == 0 else float(1 / s), float(w))
            for c, m, s, w in zip(concepts, mean, sd, weights)]
    return labeled.sparkSession.createDataFrame(rows, "concept string, mean double, scale double, weight double")


def hourly_scores(readings: DataFrame, fitted: DataFrame, window_hours: int, n_readings: int = 0) -> DataFrame:
    """(subject_id, score_ts, score) for each whole hour that ends an hour with readings. The score
    takes each concept's mean over the ``window_hours`` up to score_ts, both ends included.

    Readings are summed by patient and hour first, so the walk over a patient's hours is as long as the
    record, however many readings it holds. ``n_readings``, about how many there are in all, decides how many
    tasks share the work."""
    # A reading on the hour counts for the score at that hour, any other from the next hour on. So the score
    # at an hour takes all that was read in the hours before it, and what was read right when they began.
    started = hour_start("charttime")
    on_hour = F.col("charttime") == started
    rows = readings.select("subject_id", "concept", "valuenum", on_hour.alias("on_hour"),
                           F.when(on_hour, started).otherwise(started + hours(1)).alias("score_ts"))
    models = [c for c in fitted.orderBy("concept").collect() if c["scale"] != 0]  # one row per concept
    sums = {}
    for i, c in enumerate(models):
        for name, counted in (("all", F.lit(True)), ("on", F.col("on_hour"))):
            value = F.when((F.col("concept") == c["concept"]) & counted, F.col("valuenum"))
            sums |= {f"{name}_total_{i}": F.sum(value), f"{name}_n_{i}": F.count(value)}
    hourly = spread(rows, n_readings, "subject_id", "score_ts").groupBy("subject_id", "score_ts").agg(
        F.count("*").alias("n"), *[v.alias(k) for k, v in sums.items()])
    by_hour = Window.partitionBy("subject_id").orderBy("hour")
    recent, edge = by_hour.rangeBetween(1 - window_hours, 0), by_hour.rangeBetween(-window_hours, -window_hours)
    taken = lambda what: (F.coalesce(F.sum(f"all_{what}").over(recent), F.lit(0))
                          + F.coalesce(F.sum(f"on_{what}").over(edge), F.lit(0)))
    walked = spread(hourly, n_readings, "subject_id").withColumn("hour", hour_number("score_ts")).select(
        "subject_id", "score_ts", *[taken(f"{what}_{i}").alias(f"{what}_{i}") for i in range(len(models)) for what in ("total", "n")])
    score = F.lit(0.0)
    for i, c in enumerate(models):
        value = F.coalesce(F.try_divide(f"total_{i}", f"n_{i}"), F.lit(0.0))
        score = score + (value - c["mean"]) * (c["scale"] * c["weight"])
    return walked.select("subject_id", "score_ts", score.alias("score"))
