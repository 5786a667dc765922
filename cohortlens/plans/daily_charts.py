"""One nested document per patient and day with everything measured, for other systems.

Documents are stored as variants: they carry their own structure and types, so a reader can take
single fields out by their path, and times and numbers come back exactly as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRIES = "array<struct<charttime:timestamp_ntz,source:string,row_id:bigint,itemid:bigint,label:string,valuenum:double>>"


def write_daily_charts(readings: DataFrame, results: DataFrame, d_items: DataFrame, path: str) -> None:
    """Write the documents of chart ``readings`` and lab ``results`` (row_id, subject_id, itemid,
    charttime, valuenum) to ``path``: subject_id, day and ``chart``, whose ``entries`` are in order
    of time, source and row_id."""
    columns = ["row_id", "subject_id", "itemid", "charttime", "valuenum"]
    rows = readings.select(*columns, F.lit("chart").alias("source")).unionByName(
        results.select(*columns, F.lit("lab").alias("source"))).join(d_items.select("itemid", "label"), "itemid", "left")
    entry = F.struct("charttime", "source", "row_id", "itemid", "label", "valuenum")
    rows.groupBy("subject_id", F.col("charttime").cast("date").alias("day")) \
        .agg(F.sort_array(F.collect_list(entry)).alias("entries")) \
        .select("subject_id", "day", F.to_variant_object(F.struct(
            F.col("subject_id"), F.col("day"), F.size("entries").alias("n_entries"), F.col("entries"))).alias("chart")) \
        .write.parquet(path)


def read_field(spark: SparkSession, path: str, field: str, kind: str) -> DataFrame:
    """subject_id, day and one field of every stored document, such as ``$.n_entries`` as ``int`` or
    ``$.entries[0].charttime`` as ``timestamp_ntz``; null where a document lacks it."""
    return spark.read.parquet(path).select("subject_id", "day", F.try_variant_get("chart", field, kind).alias("value"))


def read_daily_charts(spark: SparkSession, path: str) -> DataFrame:
    """All stored documents as subject_id, day and entries."""
    return read_field(spark, path, "$.entries", ENTRIES).withColumnRenamed("value", "entries")
