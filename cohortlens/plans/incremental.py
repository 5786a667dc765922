"""Tables that grow as deliveries arrive in batches, without rewriting what a batch does not touch.

``ReadingsStore`` merges deliveries into curated readings keyed by row_id. Nothing is overwritten
or deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortlens.sources import ingest
from cohortlens.storage import materialize


def patient_bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there or only tables without rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_by(rows: DataFrame, path: str, *columns: str) -> None:
    """Append rows to a table partitioned by ``columns``. They are first brought together by
    partition, so that not every task writes a file to each; adaptive execution splits large
    partitions over several tasks."""
    rows.hint("rebalance", *columns).write.mode("append").partitionBy(*columns).parquet(path)


# Stored rows are partitioned by row_id range. Delivery ids grow over time, so a new batch
# touches only the latest few ranges and the duplicate check reads only those partitions.
ROW_RANGE = 50_000_000
MAX_PRUNED_RANGES = 10_000


def _row_range() -> Column:
    return F.floor(F.col("row_id") / F.lit(ROW_RANGE)).cast("long")


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str,
                    partition_by: tuple[str, ...] = (), extra: dict | None = None) -> bool:
    """Append the rows whose row_id the table at ``path`` does not hold yet. Copies of a
    row_id are identical, so keeping the stored one equals replacing it; replaying a batch
    appends nothing. The check reads only the row_id ranges the batch touches (listed on
    the driver when there are at most MAX_PRUNED_RANGES of them, else all). Returns whether any
    row was new."""
    rows = ingest.collapse_copies(rows).withColumn("row_range", _row_range())
    for name, col in (extra or {}).items():
        rows = rows.withColumn(name, col)
    rows = materialize(rows, "delivery")
    existing = read_or_none(spark, path)
    if existing is not None:
        ranges = [r[0] for r in rows.select("row_range").distinct()
                  .limit(MAX_PRUNED_RANGES + 1).collect()]
        stored = existing.select("row_range", "row_id")
        if len(ranges) <= MAX_PRUNED_RANGES:
            stored = stored.where(F.col("row_range").isin(ranges))
        rows = materialize(rows.join(stored, ["row_range", "row_id"], "left_anti"), "new-rows")
    if rows.isEmpty():
        return False
    write_by(rows, path, *partition_by, "row_range")
    return True


class ReadingsStore:
    """Curated bedside readings keyed by row_id, with invalid rows quarantined beside them
    (one table partitioned by status, as the batch ingest writes it)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, batch: DataFrame) -> None:
        rows = batch.select(*ingest.CHART_COLUMNS, F.coalesce(ingest.chart_reason(), F.lit("valid"))
                            .alias("status"))
        append_new_rows(self.spark, rows, self.path, ("status",))

    def readings(self) -> DataFrame:
        return (self.spark.read.parquet(self.path).where(F.col("status") == "valid")
                .select(*ingest.CHART_COLUMNS))

    def quarantine(self) -> DataFrame:
        return (self.spark.read.parquet(self.path).where(F.col("status") != "valid")
                .select("row_id", "subject_id", F.col("status").alias("reason")))
