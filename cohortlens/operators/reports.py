"""Summaries for data quality, plausibility and cohort size, exact and approximate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import hour_start, hours, whole_seconds_between


def rejection_counts(rows_with_reason: DataFrame, source: str, reasons: tuple[str, ...]) -> DataFrame:
    """(source, reason, n_rows) for one delivered table: duplicate_copy = rows beyond the
    first of each row_id, then, after collapsing copies, rows per first failing check.
    Every reason appears, with 0 when nothing failed it. One grouped pass by row_id."""
    # copies of a row_id are identical, so they share their reason: grouping by both keeps
    # one row per row_id and stays a hash aggregate
    per_id = rows_with_reason.groupBy("row_id", "reason").agg(F.count(F.lit(1)).alias("copies"))
    totals = per_id.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_copy"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in reasons])
    names = ("duplicate_copy",) + tuple(reasons)
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {stacked}) AS (reason, n_rows)")) \
        .select(F.lit(source).alias("source"), "reason", F.col("n_rows").cast("long"))


def late_arrival_summary(readings_with_store: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per calendar day of charttime: readings, those with a store time, those stored more
    than ``late_after_hours`` after charting, and the largest delay in whole seconds."""
    delay = whole_seconds_between("storetime", "charttime")
    return (readings_with_store.groupBy(F.to_date("charttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count("storetime").alias("n_with_store"),
                 F.count(F.when(F.col("storetime") > F.col("charttime") + hours(late_after_hours), 1))
                 .alias("n_late"),
                 F.max(delay).alias("max_delay_seconds")))


def hourly_means(readings: DataFrame) -> DataFrame:
    """Per (subject_id, concept, clock hour): count, mean, min and max of valuenum."""
    return (readings.groupBy("subject_id", "concept", hour_start("charttime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("valuenum").alias("mean_value"),
                 F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value")))


def episodes_per_day(episodes: DataFrame) -> DataFrame:
    return (episodes.groupBy(F.to_date("onset_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_episodes"),
                 F.count_distinct("subject_id").alias("n_patients")))


def concept_value_stats(rows: DataFrame) -> DataFrame:
    """Per concept: count, distinct patients, min, max, mean and sample deviation (null
    for a single value). Absurd values are kept: the point is to see them."""
    return (rows.groupBy("concept")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("subject_id").alias("n_patients"),
                 F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"),
                 F.avg("valuenum").alias("mean_value"), F.stddev_samp("valuenum").alias("sd_value")))


def feature_coverage(labeled: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (feature, label): patients with the feature, their mean value, and their share
    of all patients with that label."""
    per_label = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_label"))
    cov = (labeled.where(F.col("feature").isNotNull())
           .groupBy("feature", "label")
           .agg(F.count_distinct("subject_id").alias("n_patients"), F.avg("value").alias("mean_value")))
    return (cov.join(F.broadcast(per_label), "label")
            .select("feature", "label", "n_patients", "mean_value",
                    (F.col("n_patients") / F.col("n_label")).alias("share")))


def cohort_counts(preset: str, labels: DataFrame, index_times: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row of headline counts for a preset, built from three global aggregates."""
    parts = [
        labels.agg(F.count(F.lit(1)).alias("n_patients"),
                   F.count(F.when(F.col("label") == 1, 1)).alias("n_cases"),
                   F.count(F.when(F.col("label") == 0, 1)).alias("n_controls")),
        index_times.agg(F.count(F.lit(1)).alias("n_with_index")),
        episodes.agg(F.count(F.lit(1)).alias("n_episodes")),
    ]
    long = reduce(DataFrame.unionByName, [
        p.select(F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in p.columns]),
                                             F.array(*[F.col(c).cast("long") for c in p.columns])))
                 .alias("metric", "n"))
        for p in parts])
    names = ["n_patients", "n_cases", "n_controls", "n_with_index", "n_episodes"]
    return long.agg(*[F.max(F.when(F.col("metric") == m, F.col("n"))).alias(m) for m in names]) \
        .select(F.lit(preset).alias("preset"), *names)


# Approximate summaries ------------------------------------------------------------------

def approx_patients_per_item(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per item: exact rows and a HyperLogLog estimate of distinct patients (relative
    standard error ``rsd``), mergeable across tasks so no patient list is ever gathered."""
    return (readings.groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("subject_id", rsd).alias("n_patients_approx")))


def approx_daily_active_patients(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (readings.groupBy(F.to_date("charttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.approx_count_distinct("subject_id", rsd).alias("n_patients_approx")))


def approx_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per concept: exact count and approximate 5th, 50th and 95th percentiles; each is a
    value of the concept whose rank is within n / accuracy of the target."""
    q = F.percentile_approx("valuenum", [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy("concept").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("concept", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


#: Lowest and highest plausible value of each concept; both are plausible themselves.
PLAUSIBLE = {
    "sbp": (20, 300), "heart_rate": (10, 300), "resp_rate": (1, 100), "urine_output": (0, 3000),
    "wbc": (0.1, 500), "potassium": (1, 12), "bicarbonate": (1, 60), "bun": (1, 300), "creatinine": (0.1, 40),
}


def plausible_only(rows: DataFrame, plausible: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Rows whose value is inside its concept's range; a concept without a range has no limits."""
    inside = F.lit(True)
    for concept, (least, most) in (plausible or PLAUSIBLE).items():
        inside = inside & ((F.col("concept") != concept) | F.col("valuenum").between(least, most))
    return rows.where(inside)


def implausible_values(rows: DataFrame, plausible: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per item and day with a value outside its concept's range: all readings of the item on
    that day, and those below and above the range."""
    low, high = F.lit(False), F.lit(False)
    for concept, (least, most) in (plausible or PLAUSIBLE).items():
        low = low | ((F.col("concept") == concept) & (F.col("valuenum") < least))
        high = high | ((F.col("concept") == concept) & (F.col("valuenum") > most))
    return rows.groupBy("itemid", "concept", F.col("charttime").cast("date").alias("day")).agg(
        F.count("*").alias("n_readings"), F.count_if(low).alias("n_low"),
        F.count_if(high).alias("n_high")).where("n_low + n_high > 0")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column of tables of text: table_name, column_name, position (from 0), n_rows, n_empty
    (null or empty) and n_distinct (different texts among the others)."""
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, c, i) for t, df in tables.items() for i, c in enumerate(df.columns)]
    cells = [df.select(F.lit(t).alias("table_name"), F.posexplode(F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in df.columns]))
                       .alias("position", "cell")) for t, df in tables.items() if df.columns]
    texts = reduce(DataFrame.unionByName, cells).groupBy("table_name", "position", "cell").count()
    counts = texts.groupBy("table_name", "position").agg(
        F.sum("count").alias("n_rows"), F.sum(F.when(F.col("cell") == "", F.col("count")).otherwise(0)).alias("n_empty"),
        F.count_if(F.col("cell") != "").alias("n_distinct"))
    named = spark.createDataFrame(columns, "table_name string, column_name string, position int")
    return named.join(counts, ["table_name", "position"], "left").na.fill(0).select(
        "table_name", "column_name", "position", "n_rows", "n_empty", "n_distinct")
