"""A stored table of labelled features that follows deliveries and withdrawals of rows.

The store keeps the recognised rows that it received and a summary of every patient and period
(see ``operators.periods``). A batch makes it read the periods that the batch touches and those
that hold the observation windows of the patients concerned, never their whole history: labels and
index times follow from the summaries. Only the buckets of those patients get a new version, and a
manifest names the current one of each, so an interrupted batch leaves the table as it was and
can be run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED, StudyPreset
from cohortlens.functions import hours
from cohortlens.operators import cohort, features, periods
from cohortlens.plans.incremental import append_new_rows, patient_bucket, read_or_none, write_by
from cohortlens.plans.study import Study, StudyCodes
from cohortlens.sources.tables import ClinicalTables
from cohortlens.storage import materialize

DELIVERED = ("chartevents", "labevents", "diagnoses_icd")
FEATURE_SCHEMA = "subject_id long, label int, feature string, value double"
FEATURE_COLUMNS = ["subject_id", "label", "feature", "value"]
ROW_COLUMNS = ["row_id", "subject_id", "concept", "charttime", "valuenum"]
ROW_SCHEMA = "row_id long, subject_id long, concept string, charttime timestamp_ntz, valuenum double, period int"
DIAGNOSIS_SCHEMA = "row_id long, subject_id long, icd9_code string, group_name string, bucket int"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 20_000_000


class FeatureStore:
    """Labelled features equal to a full computation over all rows received and not withdrawn.

    Patients are spread over ``buckets``; without a number, a new store takes one for every
    ROWS_PER_BUCKET rows of its first delivery, and at least MIN_BUCKETS. A store keeps the
    number that it began with. The preset has to average labs inside the observation window and
    to use all items that have a concept, as CORRECTED does."""

    def __init__(self, spark: SparkSession, root: str, code_tables: ClinicalTables,
                 preset: StudyPreset = CORRECTED, buckets: int | None = None):
        if preset.use_chart_allow_list or preset.dropped_chart_concepts or not preset.window_labs:
            raise ValueError("a feature store needs windowed labs and all charted concepts")
        self.spark = spark
        self.root = root.rstrip("/")
        self.codes = code_tables
        self.study_codes = StudyCodes(code_tables)
        self.preset = preset
        self.buckets = buckets

    # Changes ------------------------------------------------------------------------------

    def apply(self, **batch: DataFrame) -> None:
        """Merge one delivery: any of chartevents, labevents and diagnoses_icd. Rows that the store
        has, or that were withdrawn, change nothing."""
        unknown = set(batch) - set(DELIVERED)
        if unknown:
            raise ValueError(f"not a delivered table: {sorted(unknown)}")
        if not batch:
            return
        self._settle_buckets(batch)
        tables = {name: batch[name] if name in batch else getattr(self.codes, name).limit(0) for name in DELIVERED}
        study = Study(self.codes.replace(**tables), self.preset, self.study_codes, reuse_inputs=False)
        bucket = {"bucket": patient_bucket("subject_id", self.buckets)}
        interrupted, change = self._interrupted(), uuid.uuid4().hex
        self._log(change, done=False)
        touched, new = [], []
        for source, rows in (("chart", study.chart_concepts(collapse=False)), ("lab", study.lab_concepts(collapse=False))):
            rows = materialize(rows.select(*ROW_COLUMNS, periods.period_of("charttime").alias("period")), "recognised")
            new.append(append_new_rows(self.spark, rows, f"{self.root}/{source}", ("bucket",), bucket))
            touched.append(rows.select("subject_id", "period"))
        diagnoses = study.grouped_diagnoses().select("row_id", "subject_id", "icd9_code", "group_name")
        new.append(append_new_rows(self.spark, diagnoses, f"{self.root}/diagnoses", ("bucket",), bucket))
        # After an interruption the features may lack rows that are stored already.
        if any(new) or interrupted:
            self._refresh(touched[0].unionByName(touched[1]), diagnoses.select("subject_id"))
        self._log(change, done=True)

    def withdraw(self, row_ids: DataFrame) -> None:
        """Take chart readings out again (column ``row_id``). They stay out if they are delivered
        once more, or for the first time. Repeated and unknown ids change nothing."""
        if self._stored("buckets") is None:
            self._settle_buckets({})
        ids = materialize(row_ids.select("row_id").where("row_id is not null").distinct(), "withdrawn")
        append_new_rows(self.spark, ids, f"{self.root}/withdrawn")
        received = self._stored("chart")
        if received is not None:
            touched = received.join(ids, "row_id", "left_semi").select("subject_id", "period")
            self._refresh(touched, touched.select("subject_id").limit(0))

    def features(self) -> DataFrame:
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], FEATURE_SCHEMA)
        return current.select(*FEATURE_COLUMNS)

    # Stored tables ------------------------------------------------------------------------

    def _stored(self, name: str) -> DataFrame | None:
        return read_or_none(self.spark, f"{self.root}/{name}")

    def _log(self, change: str, done: bool) -> None:
        self.spark.createDataFrame([(change, done)], "change string, done boolean").coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/changes")

    def _interrupted(self) -> bool:
        """Whether a delivery was begun and never finished."""
        changes = self._stored("changes")
        return changes is not None and not changes.groupBy("change").agg(F.bool_or("done").alias("done")).where("not done").isEmpty()

    def _settle_buckets(self, batch: dict[str, DataFrame]) -> None:
        """The store's number of buckets, chosen and written down at its first change."""
        stored = self._stored("buckets")
        if stored is not None:
            self.buckets = stored.first()["buckets"]
            return
        self.buckets = self.buckets or max(MIN_BUCKETS, sum(rows.count() for rows in batch.values()) // ROWS_PER_BUCKET)
        self.spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(f"{self.root}/buckets")

    def _rows(self, buckets: list[int], wanted_periods: list[int]) -> DataFrame:
        """The chart and lab rows of some buckets and periods that weren't withdrawn. Rows are stored
        in order of arrival, which is nearly that of time, so other periods are mostly skipped."""
        found = [self.spark.createDataFrame([], ROW_SCHEMA)]
        for source in ("chart", "lab"):
            rows = self._stored(source)
            if rows is None:
                continue
            rows = rows.where(F.col("bucket").isin(buckets) & F.col("period").isin(wanted_periods))
            withdrawn = self._stored("withdrawn") if source == "chart" else None
            if withdrawn is not None:
                rows = rows.join(withdrawn, ["row_range", "row_id"], "left_anti")
            found.append(rows.select(*ROW_COLUMNS, "period"))
        return reduce(DataFrame.unionByName, found)

    def _summaries(self, patients: DataFrame, buckets: list[int]) -> DataFrame:
        """The latest summary of every period of some patients; emptied periods have no times."""
        stored = self._stored("summaries")
        if stored is None:
            return self.spark.createDataFrame([], periods.SUMMARY_SCHEMA)
        stored = stored.where(F.col("bucket").isin(buckets)).join(patients, "subject_id", "left_semi")
        latest = stored.groupBy("subject_id", "period").agg(F.max("written_at").alias("written_at"))
        return stored.join(latest, ["subject_id", "period", "written_at"]) \
            .dropDuplicates(["subject_id", "period"]).where("last_ts is not null").drop("bucket", "written_at")

    # Recomputation ------------------------------------------------------------------------

    def _refresh(self, touched: DataFrame, others: DataFrame) -> None:
        """Bring the features of all patients in ``touched`` (subject_id, period) and ``others`` up to
        date, after summarising the touched periods again."""
        bucket = patient_bucket("subject_id", self.buckets)
        touched = materialize(touched.distinct(), "touched-periods")
        patients = materialize(touched.select("subject_id").unionByName(others).distinct().withColumn("bucket", bucket),
                               "affected-patients")
        buckets = [r[0] for r in patients.select("bucket").distinct().collect()]
        if not buckets:
            return
        rows = self._rows(buckets, [r[0] for r in touched.select("period").distinct().collect()]) \
            .join(touched, ["subject_id", "period"], "left_semi")
        summaries = touched.join(periods.summarise(materialize(rows, "touched-rows"), self.preset), ["subject_id", "period"], "left")
        write_by(summaries.withColumn("written_at", F.current_timestamp()).withColumn("bucket", bucket),
                 f"{self.root}/summaries", "bucket")

        # Write new versions of these buckets: their other patients as they were, and these anew.
        version = uuid.uuid4().hex
        content = self._features_of(patients.select("subject_id"), buckets).withColumn("bucket", bucket)
        current = self._current()
        if current is not None:
            kept = current.where(F.col("bucket").isin(buckets)).join(patients.select("subject_id"), "subject_id", "left_anti")
            content = kept.select(*FEATURE_COLUMNS, "bucket").unionByName(content)
        write_by(content.withColumn("version", F.lit(version)), f"{self.root}/features", "bucket", "version")
        manifest = self.spark.createDataFrame([(b, version) for b in buckets], "bucket int, version string")
        manifest.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/manifest")

    def _features_of(self, patients: DataFrame, buckets: list[int]) -> DataFrame:
        p = self.preset
        diagnoses = self._stored("diagnoses")
        if diagnoses is None:
            diagnoses = self.spark.createDataFrame([], DIAGNOSIS_SCHEMA)
        diagnoses = diagnoses.where(F.col("bucket").isin(buckets)).join(patients, "subject_id", "left_semi")
        summaries = materialize(self._summaries(patients, buckets), "summaries")
        codes = cohort.patients_with_codes(diagnoses, (p.septic_shock_code, p.severe_sepsis_code))
        cases = cohort.case_patients(codes, p.septic_shock_code, p.severe_sepsis_code,
                                     periods.patients_with_episode(summaries, p) if p.episode_cases else None)
        labels = materialize(cohort.cohort_labels(cohort.study_patients(diagnoses, summaries), cases), "labels")
        times = summaries.groupBy("subject_id").agg(F.max("last_ts").alias("last_ts"), F.min("first_low_ts").alias("first_low_ts"))
        index = materialize(cohort.index_times(labels, times, p.case_shift_hours, p.control_shift_hours), "index-times")
        ends = F.array(periods.period_of(F.col("index_ts") - hours(p.window_hours)), periods.period_of("index_ts"))
        wanted = [r[0] for r in index.select(F.explode(ends)).distinct().collect()]
        window = features.window_rows(self._rows(buckets, wanted), index, p.window_hours)
        return features.labeled_features(labels, features.diagnosis_counts(diagnoses, p.label_groups_excluded),
                                         features.as_features(features.concept_means(window)))

    def _current(self) -> DataFrame | None:
        """Rows of the current version of every bucket (with their bucket column)."""
        manifest = self._stored("manifest")
        if manifest is None:
            return None
        latest = manifest.groupBy("bucket").agg(F.max_by("version", "committed_at").alias("version"))
        stored = self._stored("features")
        if stored is None:
            return None
        return stored.join(F.broadcast(latest), ["bucket", "version"], "left_semi").drop("version")
