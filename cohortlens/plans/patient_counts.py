"""How many patients were measured, at any level of detail, from stored daily summaries.

A summary holds the number of readings of an item on a day and a sketch of the patients they belong
to. Sketches of days, items or categories merge into one of their union, in which a patient counts
once, so no level needs the readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each level with the columns that it groups by; items keep their category.
LEVELS = {"item_day": ("category", "itemid", "day"), "item": ("category", "itemid"), "category_day": ("category", "day"),
          "category": ("category",), "day": ("day",), "all": ()}

#: 2 ** 12 registers give a standard error of 1.6%.
SKETCH_BITS = 12


class DailyPatientCounts:
    """Summaries by item and day in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, readings: DataFrame) -> None:
        """Store the summaries of new readings (itemid, charttime, subject_id), each of which may be
        added once. Those stored before stay as they are."""
        readings.groupBy("itemid", F.col("charttime").cast("date").alias("day")).agg(
            F.count("*").alias("n_readings"), F.hll_sketch_agg("subject_id", SKETCH_BITS).alias("patients")) \
            .write.mode("append").parquet(self.path)

    def by_level(self, d_items: DataFrame) -> DataFrame:
        """level, category, itemid, day, n_readings (exact) and n_patients_approx of every group at
        all LEVELS. An item without a category belongs to the category null."""
        summaries = self.spark.read.schema("itemid long, day date, n_readings long, patients binary").parquet(self.path)
        named = summaries.join(d_items.select("itemid", "category"), "itemid", "left")
        columns = ("category", "itemid", "day")
        absent = {name: sum(1 << (2 - i) for i, c in enumerate(columns) if c not in kept) for name, kept in LEVELS.items()}
        level = F.element_at(F.create_map(*[F.lit(x) for name, bits in absent.items() for x in (bits, name)]),
                             F.grouping_id().cast("int"))
        return named.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *columns).agg(
            level.alias("level"), F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("n_patients_approx")) \
            .select("level", *columns, "n_readings", "n_patients_approx").where("n_readings > 0")
