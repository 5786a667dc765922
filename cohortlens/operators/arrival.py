"""Arrival order and lateness of bedside readings.

Readings arrive by storetime, then row_id; readings without a storetime come last, by
row_id. A reading is late when its charttime is more than the allowed lag before the
largest charttime of every reading that arrived before it.

The largest earlier charttime is a running maximum along arrival order. It is computed in
two levels so that no task holds more than one slice of arrival time: a running maximum
inside each slice (a clock hour of storetime, or a block of row ids for readings without
one), and the maximum of all earlier slices (one row per slice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import hour_number, hours, whole_seconds_between

NO_STORE_BLOCK = 1_000_000


def arrival_slices(rows: DataFrame) -> DataFrame:
    """Adds (slice_kind, slice_id): readings with a storetime by its clock hour, the rest
    after them in blocks of row ids."""
    has_store = F.col("storetime").isNotNull()
    return rows.withColumn("slice_kind", F.when(has_store, 0).otherwise(1)) \
        .withColumn("slice_id", F.when(has_store, hour_number("storetime"))
                    .otherwise(F.floor(F.col("row_id") / NO_STORE_BLOCK)).cast("long"))


def arrival_order() -> list[Column]:
    return [F.col("storetime").asc_nulls_last(), F.col("row_id").asc()]


def max_before(rows: DataFrame, prior_max: Column | None = None) -> DataFrame:
    """Adds ``max_before``: the largest charttime of the readings that arrived before each
    one (and ``prior_max``, the largest of earlier deliveries, when given)."""
    sliced = arrival_slices(rows)
    slice_max = sliced.groupBy("slice_kind", "slice_id").agg(F.max("charttime").alias("slice_max"))
    earlier_slices = Window.orderBy("slice_kind", "slice_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_max.select("slice_kind", "slice_id",
                               F.max("slice_max").over(earlier_slices).alias("from_slices"))
    within = Window.partitionBy("slice_kind", "slice_id").orderBy(*arrival_order()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    parts = [F.col("from_slices"), F.max("charttime").over(within)]
    if prior_max is not None:
        parts.append(prior_max)
    return (sliced.join(offsets, ["slice_kind", "slice_id"])
            .withColumn("max_before", F.greatest(*parts))
            .drop("slice_kind", "slice_id", "from_slices"))


def flag_late(rows: DataFrame, lag_hours: int = 6, prior_max: Column | None = None) -> DataFrame:
    """Adds ``late`` and ``lag_seconds`` (max_before - charttime in whole seconds)."""
    out = max_before(rows, prior_max)
    return (out.withColumn("late", F.coalesce(F.col("charttime") < F.col("max_before") - hours(lag_hours),
                                              F.lit(False)))
            .withColumn("lag_seconds", whole_seconds_between("max_before", "charttime")))
