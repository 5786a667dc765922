"""Streaming jobs over the bedside reading stream.

Sources are Parquet files of delivered readings (the chartevents layout) in a folder or a
single file; new files are new deliveries. Every job keeps its progress in a checkpoint
under its output folder, so it can be stopped at any point and restarted.

``ingest`` is a plain Structured Streaming query. The detection jobs judge lateness per
reading against all readings that arrived before it, which Spark's per-batch watermark
cannot express, so they run their logic in ``foreachBatch`` over batch-versioned state
(see ``state``): the running maximum event time, plus only the readings that can still
change a result. A row_id counts at its first delivery. Readings without a storetime arrive
last of all, so they are held until ``finish``, which marks the end of the stream, judges
them and releases what is still open. A finished stream takes no further deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED, StudyPreset
from cohortlens.functions import hour_start, hours
from cohortlens.operators import arrival, concepts, episodes, monitoring, reports
from cohortlens.operators.concepts import CHART_TABLE
from cohortlens.sources import ingest
from cohortlens.storage import materialize
from cohortlens.streaming.state import BatchTables

READING_SCHEMA = "row_id long, subject_id long, itemid long, charttime timestamp_ntz, valuenum double"
LATE_SCHEMA = ("row_id long, subject_id long, itemid long, charttime timestamp_ntz, "
               "storetime timestamp_ntz, lag_seconds long")
EPISODE_SCHEMA = "subject_id long, onset_ts timestamp_ntz, confirmed_ts timestamp_ntz"
SBP_SCHEMA = "row_id long, subject_id long, charttime timestamp_ntz, valuenum double"
OPEN_SCHEMA = ("row_id long, subject_id long, concept string, charttime timestamp_ntz, "
               "valuenum double")
HELD_SCHEMA = ("row_id long, subject_id long, hadm_id long, icustay_id long, itemid long, "
               "charttime timestamp_ntz, valuenum double, storetime timestamp_ntz")
HOURLY_SCHEMA = ("subject_id long, concept string, hour_start timestamp_ntz, n long, "
                 "mean_value double")

#: Batch ids of the two steps of ``finish``, beyond those of any micro-batch.
HELD_BATCH = 1 << 62
LAST_BATCH = HELD_BATCH + 1


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal. Going through text keeps it independent of both the
    Python process's and the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def source_schema(spark: SparkSession, source: str):
    return spark.read.parquet(source).schema


def _run(spark: SparkSession, source: str, checkpoint: str, process,
         files_per_batch: int | None, every: str | None = None, once: bool = True):
    """Process the valid readings in ``source``, each row_id ``once`` or with its copies, and stop (``every`` unset), or keep running with a
    micro-batch every ``every`` (for example "1 minute") and return the running query."""
    reader = spark.readStream.schema(source_schema(spark, source))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = ingest.valid_chart_rows(reader.parquet(source), ("storetime",))
    if once:
        rows = rows.dropDuplicates(["row_id"])
    writer = (rows.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Ingest ---------------------------------------------------------------------------------

def ingest_stream(spark: SparkSession, source: str, out_dir: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Validate readings as they arrive into ``out_dir/rows`` (partitioned by status:
    'valid' or the rejection reason). A row_id already written is never written again: the
    de-duplication state and the file sink's commit log both live in the checkpoint, so a
    restart resumes without loss or repeats. Rows are never dropped for arriving late.
    Returns the valid rows written so far."""
    reader = spark.readStream.schema(source_schema(spark, source))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source).select(*ingest.CHART_COLUMNS, ingest.chart_reason().alias("reason"))
    query = (rows.dropDuplicates(["row_id"])
             .withColumn("status", F.coalesce("reason", F.lit("valid"))).drop("reason")
             .writeStream.format("parquet").partitionBy("status")
             .option("path", f"{out_dir}/rows")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/rows").where(F.col("status") == "valid") \
        .select(*ingest.CHART_COLUMNS)


# Lateness -------------------------------------------------------------------------------

class ReadingStream:
    """Shared steps of the detection jobs: readings without a storetime held back, lateness judged
    against the running maximum event time kept in the commits table."""

    #: Whether copies of a reading must be kept out by remembering every row_id. A copy that isn't late
    #: belongs to what is still open, so jobs that keep the open readings themselves recognise it there.
    once = True

    def __init__(self, spark: SparkSession, out_dir: str, lag_hours: int = 6):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.tables = BatchTables(spark, f"{self.out_dir}/tables")
        self.lag_hours = lag_hours

    def judge(self, batch: DataFrame, batch_id: int):
        """Readings of the batch with late, lag_seconds and the new running max."""
        last = self.tables.last_commit(batch_id)
        prior = None if last is None or last[1] is None else last[1]
        prior_col = None if prior is None else ntz_literal(prior)
        flagged = arrival.flag_late(batch, self.lag_hours, prior_col)
        batch_max = batch.agg(F.max("charttime")).collect()[0][0]
        candidates = [t for t in (prior, batch_max) if t is not None]
        return flagged, (max(candidates) if candidates else None)

    def horizon(self, max_ts):
        """Readings that are not late can no longer be earlier than this time."""
        return None if max_ts is None else ntz_literal(max_ts) - hours(self.lag_hours)

    def run(self, source: str, files_per_batch: int | None = None, every: str | None = None):
        """Consume ``source``: everything available, then stop; or, with ``every``, keep
        running and return the streaming query (stop it, then call ``finish`` only at the
        true end of the stream)."""
        last = self.tables.last_commit()
        if last is not None and last[0] >= HELD_BATCH:
            raise ValueError(f"the stream in {self.out_dir} is finished and takes no further deliveries")

        def process(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                self.tables.begin()
                self.tables.write("held", batch_id, batch.where("storetime is null"))
                self.process(batch.where("storetime is not null"), batch_id)
            finally:
                batch.unpersist()
        return _run(self.spark, source, f"{self.out_dir}/_checkpoint", process, files_per_batch, every, self.once)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def finish(self) -> None:
        """End of stream: the held readings arrive, and everything still open is final. If it is
        interrupted, a second call completes it."""
        last = self.tables.last_commit()
        if last is None or last[0] == LAST_BATCH:
            return
        if last[0] < HELD_BATCH:
            held = self.tables.output("held", HELD_SCHEMA)
            self.tables.begin()
            self.process(held, HELD_BATCH)
        self.tables.begin()
        self.release(LAST_BATCH)
        self.tables.commit(LAST_BATCH, self.tables.last_commit()[1])

    def release(self, batch_id: int) -> None:
        """Write the results that were still open; jobs that keep none have nothing to do."""


class LateReadings(ReadingStream):
    """Readings that reach the stream more than ``lag_hours`` behind the event time already
    seen, kept in a side table with their lag rather than dropped silently."""

    def process(self, batch, batch_id):
        flagged, new_max = self.judge(batch, batch_id)
        late = flagged.where("late").select("row_id", "subject_id", "itemid", "charttime",
                                            "storetime", "lag_seconds")
        self.tables.write("late", batch_id, late)
        self.tables.commit(batch_id, new_max)

    def result(self) -> DataFrame:
        return self.tables.output("late", LATE_SCHEMA).dropDuplicates(["row_id"])


class LowPressureAlerts(ReadingStream):
    """Sustained low systolic pressure episodes, each emitted once, as soon as no reading
    that is not late can still change it (its confirmation time is before the horizon).

    State holds the accepted systolic readings that can still matter: everything after
    each patient's last reading above the threshold that is already before the horizon.
    Readings up to that one belong to closed runs and are dropped."""

    once = False

    def __init__(self, spark, out_dir, d_items: DataFrame, preset: StudyPreset = CORRECTED,
                 lag_hours: int = 6):
        super().__init__(spark, out_dir, lag_hours)
        self.preset = preset
        self.items = concepts.concept_items(d_items, CHART_TABLE)

    def _sbp(self, rows: DataFrame) -> DataFrame:
        mapped = concepts.map_concepts(rows, self.items)
        return mapped.where(F.col("concept") == self.preset.sbp_concept).select(
            "row_id", "subject_id", "charttime", "valuenum")

    def _emit(self, open_rows: DataFrame, batch_id: int, horizon, final: bool = False) -> None:
        p = self.preset
        found = episodes.sustained_low_episodes(open_rows, p.low_sbp, p.sustain_minutes)
        if not final:
            found = found.where(F.col("confirmed_ts") < horizon) if horizon is not None \
                else found.where(F.lit(False))
        emitted = self.tables.output("episodes", EPISODE_SCHEMA, before=batch_id)
        new = found.join(emitted, ["subject_id", "onset_ts"], "left_anti")
        self.tables.write("episodes", batch_id, new)

    def process(self, batch, batch_id):
        self._process_alerts(batch, batch_id)
        self.tables.commit(batch_id, self._pending_max)

    def _process_alerts(self, batch, batch_id):
        flagged, new_max = self.judge(batch, batch_id)
        self._pending_max = new_max
        accepted = self._sbp(flagged.where(~F.col("late")))
        prior = self.tables.state("open", SBP_SCHEMA, batch_id)
        open_rows = accepted if prior is None else prior.unionByName(accepted)
        open_rows = ingest.collapse_copies(open_rows).persist()
        horizon = self.horizon(new_max)
        self._emit(open_rows, batch_id, horizon)
        before_horizon = (F.col("charttime") < horizon) if horizon is not None else F.lit(False)
        settled = (open_rows.where((F.col("valuenum") > self.preset.low_sbp) & before_horizon)
                   .groupBy("subject_id").agg(F.max(F.struct("charttime", "valuenum")).alias("settled")))
        kept = (open_rows.join(settled, "subject_id", "left")
                .where(F.col("settled").isNull() | (F.struct("charttime", "valuenum") > F.col("settled")))
                .drop("settled"))
        self.tables.write("open", batch_id, kept)
        open_rows.unpersist()

    def release(self, batch_id):
        self._emit(self.tables.state("open", SBP_SCHEMA, batch_id), batch_id, None, final=True)

    def result(self) -> DataFrame:
        return self.tables.output("episodes", EPISODE_SCHEMA)


class HourlyVitals(ReadingStream):
    """Hourly count and mean per patient and chart concept. An hour is emitted once its
    window can no longer change (its end is at or before the horizon); state holds the
    accepted readings of hours still open, so re-delivered row_ids count once."""

    once = False

    def __init__(self, spark, out_dir, d_items: DataFrame, lag_hours: int = 6):
        super().__init__(spark, out_dir, lag_hours)
        self.items = concepts.concept_items(d_items, CHART_TABLE)

    def _aggregate(self, rows: DataFrame) -> DataFrame:
        hourly = reports.hourly_means(rows)
        return hourly.select("subject_id", "concept", "hour_start", "n", "mean_value")

    def process(self, batch, batch_id):
        flagged, new_max = self.judge(batch, batch_id)
        accepted = concepts.map_concepts(flagged.where(~F.col("late")), self.items) \
            .select("row_id", "subject_id", "concept", "charttime", "valuenum")
        prior = self.tables.state("open", OPEN_SCHEMA, batch_id)
        open_rows = accepted if prior is None else prior.unionByName(accepted)
        open_rows = ingest.collapse_copies(open_rows).persist()
        horizon = self.horizon(new_max)
        closed = (hour_start("charttime") + hours(1) <= horizon) if horizon is not None else F.lit(False)
        self.tables.write("hourly", batch_id, self._aggregate(open_rows.where(closed)))
        self.tables.write("open", batch_id, open_rows.where(~closed))
        self.tables.commit(batch_id, new_max)
        open_rows.unpersist()

    def release(self, batch_id):
        self.tables.write("hourly", batch_id, self._aggregate(self.tables.state("open", OPEN_SCHEMA, batch_id)))

    def result(self) -> DataFrame:
        return self.tables.output("hourly", HOURLY_SCHEMA)


class CaseDetection(LowPressureAlerts):
    """Cases as episodes confirm: septic shock patients from the start, severe-sepsis
    patients when their first episode is emitted. Each new case is logged once; the case
    table carries each case's earliest confirmed episode."""

    CASE_SCHEMA = "subject_id long, by_episode boolean, first_confirmed_ts timestamp_ntz"

    def __init__(self, spark, out_dir, d_items, sepsis_codes: DataFrame,
                 preset: StudyPreset = CORRECTED, lag_hours: int = 6):
        super().__init__(spark, out_dir, d_items, preset, lag_hours)
        # read every micro-batch, so computed once from the diagnoses
        self.sepsis_codes = materialize(sepsis_codes, "sepsis-codes")

    def cases(self, before: int | None = None) -> DataFrame:
        p = self.preset
        found = self.tables.output("episodes", EPISODE_SCHEMA, before=before)
        shock = self.sepsis_codes.where(F.col("code") == p.septic_shock_code).select("subject_id").distinct()
        severe = self.sepsis_codes.where(F.col("code") == p.severe_sepsis_code).select("subject_id").distinct()
        first = found.groupBy("subject_id").agg(F.min("confirmed_ts").alias("first_confirmed_ts"))
        by_episode = severe.join(first.select("subject_id"), "subject_id", "left_semi")
        return (shock.withColumn("shock", F.lit(True))
                .join(by_episode.withColumn("ep", F.lit(True)), "subject_id", "full")
                .join(first, "subject_id", "left")
                .select("subject_id", F.col("shock").isNull().alias("by_episode"), "first_confirmed_ts"))

    def _log_new_cases(self, batch_id: int) -> None:
        now = self.cases(before=batch_id + 1).select("subject_id", "by_episode")
        logged = self.tables.output("new_cases", "subject_id long, by_episode boolean", before=batch_id)
        self.tables.write("new_cases", batch_id, now.join(logged, "subject_id", "left_anti"))

    def process(self, batch, batch_id):
        self._process_alerts(batch, batch_id)
        self._log_new_cases(batch_id)
        self.tables.commit(batch_id, self._pending_max)

    def release(self, batch_id):
        super().release(batch_id)
        self._log_new_cases(batch_id)

    def result(self) -> DataFrame:
        return self.cases()


class MonitoringSessions(ReadingStream):
    """Sessions of monitoring between gaps of more than ``gap_hours``, each emitted once, when no
    reading that is not late can reach it. State holds one row per open session."""

    SCHEMA = "subject_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, n_readings long, n_stays long"

    def __init__(self, spark, out_dir, gap_hours: int = 24, lag_hours: int = 6):
        super().__init__(spark, out_dir, lag_hours)
        self.gap_hours = gap_hours

    def _emit(self, sessions: DataFrame, batch_id: int) -> None:
        self.tables.write("sessions", batch_id, sessions.withColumn("n_stays", F.size("stays").cast("long")).drop("stays"))

    def process(self, batch, batch_id):
        flagged, new_max = self.judge(batch, batch_id)
        spans = monitoring.hourly_spans(flagged.where(~F.col("late")))
        prior = self.tables.state("open", monitoring.SPAN_SCHEMA, batch_id)
        sessions = monitoring.join_spans(spans if prior is None else prior.unionByName(spans), self.gap_hours).persist()
        horizon = self.horizon(new_max)
        over = F.lit(False) if horizon is None else F.col("end_ts") + hours(self.gap_hours) < horizon
        self._emit(sessions.where(over), batch_id)
        self.tables.write("open", batch_id, sessions.where(~over))
        self.tables.commit(batch_id, new_max)
        sessions.unpersist()

    def release(self, batch_id):
        self._emit(self.tables.state("open", monitoring.SPAN_SCHEMA, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.tables.output("sessions", self.SCHEMA)


class MissingPressure(ReadingStream):
    """A warning for each pressure reading after which a patient was monitored for more than
    ``limit_hours`` without another one, emitted once no reading that is not late can change it.

    State holds what arrived since each patient's last settled pressure reading, for as long as that
    one is unanswered and its session may go on; nothing is kept of other patients."""

    once = False

    SCHEMA = "subject_id long, last_sbp_ts timestamp_ntz, noticed_ts timestamp_ntz"
    STATE = "subject_id long, charttime timestamp_ntz, is_sbp boolean"

    def __init__(self, spark, out_dir, d_items: DataFrame, limit_hours: int = 6, gap_hours: int = 24, lag_hours: int = 6,
                 sbp_concept: str = CORRECTED.sbp_concept):
        super().__init__(spark, out_dir, lag_hours)
        self.limit_hours, self.gap_hours, self.sbp_concept = limit_hours, gap_hours, sbp_concept
        self.items = concepts.concept_items(d_items, CHART_TABLE)

    def _found(self, readings: DataFrame) -> DataFrame:
        return monitoring.missing_pressure(readings, self.limit_hours, self.gap_hours)

    def process(self, batch, batch_id):
        flagged, new_max = self.judge(batch, batch_id)
        accepted = flagged.where(~F.col("late"))
        pressure = concepts.map_concepts(accepted, self.items).where(F.col("concept") == self.sbp_concept)
        readings = accepted.select("subject_id", "charttime", F.lit(False).alias("is_sbp")).unionByName(
            pressure.select("subject_id", "charttime", F.lit(True).alias("is_sbp")))
        prior = self.tables.state("readings", self.STATE, batch_id)
        readings = (readings if prior is None else prior.unionByName(readings)).distinct().persist()
        horizon = self.horizon(new_max)
        if horizon is not None:
            self.tables.write("warnings", batch_id, self._found(readings).where(F.col("noticed_ts") < horizon))
            settled = readings.where(F.col("charttime") < horizon).groupBy("subject_id").agg(
                F.max("charttime").alias("last"), F.max(F.when(F.col("is_sbp"), F.col("charttime"))).alias("last_sbp"))
            unanswered = settled.where((F.col("last") <= F.col("last_sbp") + hours(self.limit_hours))
                                       & (F.col("last") + hours(self.gap_hours) >= horizon))
            readings_kept = readings.join(unanswered.select("subject_id", "last_sbp"), "subject_id", "left").where(
                (F.col("charttime") >= horizon) | (F.col("charttime") >= F.col("last_sbp"))).drop("last_sbp")
        else:
            readings_kept = readings
        self.tables.write("readings", batch_id, readings_kept)
        self.tables.commit(batch_id, new_max)
        readings.unpersist()

    def release(self, batch_id):
        self.tables.write("warnings", batch_id, self._found(self.tables.state("readings", self.STATE, batch_id))
                          .join(self.result(), ["subject_id", "last_sbp_ts"], "left_anti"))

    def result(self) -> DataFrame:
        return self.tables.output("warnings", self.SCHEMA)
