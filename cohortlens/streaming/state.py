"""Batch-versioned tables for stateful stream processing inside ``foreachBatch``.

Every attempt at a micro-batch writes its outputs and its new state into new partitions
named by the batch id and an attempt id; nothing is ever overwritten or deleted. A batch
counts as done once its row is in the ``commits`` table, which names the attempt that
finished and carries the running maximum of event time. Readers follow the commits: state
comes from the latest committed batch before the current one, outputs from the committed
attempt of each batch. A micro-batch that is re-run after a failure or restart therefore
leaves its earlier, uncommitted attempt unread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "commits"
KEYS = ["batch_id", "attempt"]


class BatchTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def begin(self) -> str:
        """Start an attempt: later writes go to a new attempt folder."""
        self.attempt = uuid.uuid4().hex
        return self.attempt

    def _read(self, name: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema + ", batch_id long, attempt string") \
                .parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _commits(self, before: int | None = None) -> DataFrame | None:
        commits = self._read(COMMITS, "max_event_ts timestamp_ntz, committed_at timestamp")
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        # a batch committed twice (re-run after its commit) keeps its first commit
        return commits.groupBy("batch_id").agg(
            F.min_by("attempt", "committed_at").alias("attempt"),
            F.min_by("max_event_ts", "committed_at").alias("max_event_ts"))

    def last_commit(self, before: int | None = None):
        """(batch_id, max_event_ts, attempt) of the latest committed batch."""
        commits = self._commits(before)
        if commits is None:
            return None
        row = commits.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return (row[0]["batch_id"], row[0]["max_event_ts"], row[0]["attempt"]) if row else None

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        if self.attempt is None:
            self.begin()
        (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .withColumn("attempt", F.lit(self.attempt))
         .write.mode("append").partitionBy(*KEYS).parquet(self.path(name)))

    def commit(self, batch_id: int, max_event_ts) -> None:
        df = self.spark.createDataFrame([(max_event_ts,)], "max_event_ts timestamp_ntz") \
            .withColumn("committed_at", F.current_timestamp())
        self.write(COMMITS, batch_id, df)
        self.attempt = None

    def state(self, name: str, schema: str, before: int | None) -> DataFrame | None:
        """The state table written by the latest committed batch before ``before``."""
        last = self.last_commit(before)
        if last is None:
            return None
        df = self._read(name, schema)
        if df is None:
            return None
        return df.where((F.col("batch_id") == last[0]) & (F.col("attempt") == last[2])).drop(*KEYS)

    def output(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Output rows of every committed batch (before ``before``), plus those the current
        attempt has written so far."""
        df = self._read(name, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        done = self._commits(before)
        keep = None if done is None else df.join(done.select(*KEYS), KEYS, "left_semi")
        if self.attempt is not None:
            mine = df.where(F.col("attempt") == self.attempt)
            keep = mine if keep is None else keep.unionByName(mine)
        if keep is None:
            return self.spark.createDataFrame([], schema)
        return keep.drop(*KEYS)
