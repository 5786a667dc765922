"""Features: observation windows, per-patient aggregates, the labelled feature table,
the feature dictionary and fixed-width vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import hours, whole_minutes_between
from cohortlens.operators import lookup
from cohortlens.operators.lookup import in_window

FEATURE_COLUMNS = ["subject_id", "feature", "value"]


def by_day(index_times: DataFrame, window_hours: int) -> DataFrame:
    """Each row of ``index_times`` once for every calendar ``day`` that its window touches."""
    first = (F.col("index_ts") - hours(window_hours)).cast("date")
    return index_times.where(F.col("index_ts").isNotNull()).withColumn(
        "day", F.explode(F.sequence(first, F.col("index_ts").cast("date"))))


def window_rows(rows: DataFrame, index_times: DataFrame, window_hours: int,
                index_rows: int | None = None, keep_index: bool = False) -> DataFrame:
    """Rows with index_ts - window_hours <= charttime <= index_ts, both ends inclusive;
    patients without an index contribute nothing.

    An index table that is too large to send to every task is joined by patient and day, so
    the readings of a patient with a very long record spread over many tasks."""
    idx = index_times.select("subject_id", "index_ts")
    n = idx.count() if index_rows is None else index_rows
    if n <= lookup.MAX_BROADCAST_ROWS:
        joined = rows.join(F.broadcast(idx), "subject_id")
    else:
        joined = rows.withColumn("day", F.col("charttime").cast("date")) \
            .join(by_day(idx, window_hours), ["subject_id", "day"]).drop("day")
    joined = joined.where(in_window(F.col("charttime"), F.col("index_ts"), hours(window_hours)))
    return joined if keep_index else joined.drop("index_ts")


def concept_means(rows: DataFrame) -> DataFrame:
    """Mean valuenum per (subject_id, concept): items of a concept pool, unweighted."""
    return (rows.groupBy("subject_id", "concept")
            .agg(F.avg("valuenum").alias("value")))


def trends(rows: DataFrame) -> DataFrame:
    """Per (subject_id, concept): the slope per hour of the least-squares line through the
    values, null if all share one time, and their sample standard deviation, null for a
    single value. Both are null if a value is infinite. ``rows`` carry their ``index_ts``."""
    hour = F.timestamp_diff("MICROSECOND", F.col("index_ts"), F.col("charttime")) / 3_600_000_000
    finite = ~F.bool_or(F.abs("valuenum") == float("inf"))
    return rows.withColumn("hour", hour).groupBy("subject_id", "concept").agg(
        F.when(finite & (F.min("hour") < F.max("hour")), F.regr_slope("valuenum", "hour")).alias("slope_per_hour"),
        F.when(finite, F.stddev_samp("valuenum")).alias("sd_value"))


def diagnosis_counts(grouped_diagnoses: DataFrame, excluded: tuple[str, ...] = ()) -> DataFrame:
    """Grouped diagnosis rows per (subject_id, group), repeats counted, as a double."""
    rows = grouped_diagnoses
    if excluded:
        rows = rows.where(~F.col("group_name").isin(list(excluded)))
    return (rows.groupBy("subject_id", F.col("group_name").alias("feature"))
            .agg(F.count(F.lit(1)).cast("double").alias("value")))


def as_features(means: DataFrame) -> DataFrame:
    return means.select("subject_id", F.col("concept").alias("feature"), "value")


def labeled_features(labels: DataFrame, *feature_tables: DataFrame) -> DataFrame:
    """Every labelled patient with each of its features; a patient without features keeps
    one row with null feature and value."""
    features = reduce(DataFrame.unionByName, [f.select(*FEATURE_COLUMNS) for f in feature_tables])
    return labels.join(features, "subject_id", "left").select(
        "subject_id", "label", "feature", "value")


def last_values(rows: DataFrame, index_times: DataFrame, index_rows: int | None = None) -> DataFrame:
    """Latest value of each concept at or before the index (largest value on a tied time),
    with its age in whole minutes."""
    idx = index_times.select("subject_id", "index_ts")
    n = idx.count() if index_rows is None else index_rows
    # Largest value per (patient, concept, time) first; the times are then unique per
    # (patient, concept), so max_by picks the latest exactly. All steps are hash
    # aggregates with fixed-width buffers.
    latest_of = [F.max("charttime").alias("charttime"), F.max_by("value", "charttime").alias("value")]
    if n <= lookup.MAX_BROADCAST_ROWS:
        per_time = (rows.join(F.broadcast(idx), "subject_id")
                    .where(F.col("charttime") <= F.col("index_ts"))
                    .groupBy("subject_id", "concept", "charttime")
                    .agg(F.max("valuenum").alias("value"), F.max("index_ts").alias("index_ts")))
    else:
        # Of the days before the index only the latest value counts, so a patient's long
        # record shrinks to a row per concept and day before it meets the index.
        per_time = (rows.groupBy("subject_id", "concept", "charttime").agg(F.max("valuenum").alias("value"))
                    .withColumn("day", F.col("charttime").cast("date")))
        last_day = idx.withColumn("day", F.col("index_ts").cast("date"))
        same_day = per_time.join(last_day, ["subject_id", "day"]).where(F.col("charttime") <= F.col("index_ts"))
        per_day = per_time.groupBy("subject_id", "concept", "day").agg(*latest_of)
        earlier = per_day.join(idx, "subject_id").where(F.col("day") < F.col("index_ts").cast("date"))
        per_time = same_day.drop("day").unionByName(earlier.drop("day"))
    latest = per_time.groupBy("subject_id", "concept").agg(*latest_of, F.max("index_ts").alias("index_ts"))
    return latest.select(
        "subject_id", "concept", "charttime", "value",
        whole_minutes_between(F.col("index_ts"), F.col("charttime")).alias("age_minutes"))


# Dictionary and vectors -------------------------------------------------------------------

def feature_dictionary(features: DataFrame) -> DataFrame:
    """Distinct non-null feature names numbered from 0 in byte order. The global ordering
    runs on the distinct names only, a set bounded by the study's rules."""
    names = features.where(F.col("feature").isNotNull()).select("feature").distinct()
    order = Window.orderBy(F.col("feature").cast("binary"))
    return names.select("feature", (F.row_number().over(order) - 1).cast("int").alias("feature_id"))


def encode_features(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(subject_id, feature_id, value) for rows with a feature; the dictionary is small."""
    return (features.where(F.col("feature").isNotNull())
            .join(F.broadcast(dictionary), "feature")
            .select("subject_id", "feature_id", "value"))


def assemble_vectors(encoded: DataFrame, width: int) -> DataFrame:
    """One array of length ``width`` per patient with features: position i holds the value
    of feature i, 0 where absent. Each patient holds at most ``width`` rows, so grouping by
    patient is bounded."""
    by_patient = encoded.groupBy("subject_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature_id", "value"))).alias("m"))
    return by_patient.select(
        "subject_id",
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                    lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("features")
        if width > 0 else F.array().cast("array<double>").alias("features"))


def zero_filled(labels: DataFrame, vectors: DataFrame, width: int, keep_featureless: bool) -> DataFrame:
    """Vectors with their labels: inner join, or a left join from labels that gives
    featureless patients a zero vector."""
    if not keep_featureless:
        return labels.join(vectors, "subject_id").select("subject_id", "label", "features")
    zeros = F.array_repeat(F.lit(0.0), width)
    return (labels.join(vectors, "subject_id", "left")
            .select("subject_id", "label", F.coalesce("features", zeros).alias("features")))
