"""The sepsis risk study as one lazily built DataFrame plan.

``Study`` ties the source tables to a preset and exposes every intermediate result as a
DataFrame. Results used by several later steps are built once per study object; the
per-patient index table is checkpointed, because its size decides how the large reading
tables are joined to it.
"""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED, StudyPreset
from cohortlens.operators import cohort, concepts, episodes, features, lookup, matching, stays
from cohortlens.operators.concepts import CHART_TABLE, LAB_TABLE
from cohortlens.operators.lookup import CodeTable
from cohortlens.operators.reports import plausible_only
from cohortlens.sources import ingest
from cohortlens.sources.ingest import collapse_copies, spread
from cohortlens.sources.tables import ClinicalTables
from cohortlens.storage import materialize

CONCEPT_COLUMNS = ["row_id", "subject_id", "itemid", "charttime", "valuenum", "concept"]
WINDOW_COLUMNS = ["row_id", "subject_id", "concept", "charttime", "valuenum"]
MEAN_COLUMNS = ["row_id", "subject_id", "concept", "valuenum"]


def _memo(method):
    """Build a step's DataFrame once per study object and argument list, so later steps
    share one plan object instead of re-analysing a copy."""
    @functools.wraps(method)
    def wrapper(self, *args, **kwargs):
        key = (method.__name__, args, tuple(sorted(kwargs.items())))
        cache = self.__dict__.setdefault("_memo", {})
        if key not in cache:
            cache[key] = method(self, *args, **kwargs)
        return cache[key]
    return wrapper


class StudyCodes:
    """The code tables of one set of source tables, each collected once (size checked)."""

    def __init__(self, tables: ClinicalTables):
        self.tables = tables
        self._items: dict = {}
        self.concept_rows: dict = {}

    @cached_property
    def chart_list(self) -> CodeTable:
        return concepts.listed_item_ids(self.tables.allow_lists, "chart")

    @cached_property
    def lab_list(self) -> CodeTable:
        return concepts.listed_item_ids(self.tables.allow_lists, "lab")

    def items(self, table: str, dropped: tuple[str, ...] = ()) -> CodeTable:
        key = (table, dropped)
        if key not in self._items:
            self._items[key] = concepts.concept_items(self.tables.d_items, table, dropped)
        return self._items[key]

    @cached_property
    def rules(self) -> list:
        return concepts.diagnosis_rules(self.tables.dx_rules)


class Study:
    """Every step of the study for one set of tables under one preset."""

    def __init__(self, tables: ClinicalTables, preset: StudyPreset = CORRECTED,
                 codes: StudyCodes | None = None, reuse_inputs: bool = True):
        """``reuse_inputs`` writes the recognised chart and lab rows once (a narrow table:
        only concept items, six columns) when a step first needs them, so the several passes
        of the study read that instead of rescanning the delivered tables. Turn it off for
        one-pass queries."""
        self.tables = tables
        self.preset = preset
        self.codes = codes or StudyCodes(tables)
        self.reuse_inputs = reuse_inputs

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, preset: StudyPreset = CORRECTED,
             reuse_inputs: bool = True) -> "Study":
        return cls(ClinicalTables.read(spark, tables_dir), preset, reuse_inputs=reuse_inputs)

    def under(self, preset: StudyPreset) -> "Study":
        """The same tables under another preset."""
        return Study(self.tables, preset, self.codes, self.reuse_inputs)

    # Validated inputs -------------------------------------------------------------------

    @_memo
    def chart_readings(self) -> DataFrame:
        return ingest.chart_readings(self.tables.chartevents)

    @_memo
    def lab_results(self) -> DataFrame:
        return ingest.lab_results(self.tables.labevents)

    @_memo
    def diagnoses(self) -> DataFrame:
        return ingest.diagnoses(self.tables.diagnoses_icd)

    # Codes and concepts ------------------------------------------------------------------

    @_memo
    def chart_allowed(self, collapse: bool = True) -> DataFrame:
        rows = concepts.keep_allowed(ingest.valid_chart_rows(self.tables.chartevents),
                                     self.codes.chart_list)
        return collapse_copies(rows) if collapse else rows

    @_memo
    def lab_allowed(self, collapse: bool = True) -> DataFrame:
        rows = concepts.keep_allowed(ingest.valid_lab_rows(self.tables.labevents),
                                     self.codes.lab_list)
        return collapse_copies(rows) if collapse else rows

    @_memo
    def chart_concepts(self, collapse: bool = True) -> DataFrame:
        """Chart readings with a concept. Literal: allow-listed items only and urine output
        lost. Corrected: every item with a chart concept."""
        p = self.preset
        key = ("chart", p.use_chart_allow_list, p.dropped_chart_concepts)
        rows = self.codes.concept_rows.get(key)
        if rows is None:
            valid = ingest.valid_chart_rows(self.tables.chartevents)
            if p.use_chart_allow_list:
                valid = concepts.keep_allowed(valid, self.codes.chart_list)
            items = self.codes.items(CHART_TABLE, p.dropped_chart_concepts)
            rows = concepts.map_concepts(valid, items).select(*CONCEPT_COLUMNS)
            if self.reuse_inputs:
                rows = materialize(rows, "chart-concept-rows")
                self.codes.concept_rows[key] = rows
        return collapse_copies(rows) if collapse else rows

    @_memo
    def lab_concepts(self, collapse: bool = True) -> DataFrame:
        rows = self.codes.concept_rows.get("lab")
        if rows is None:
            valid = concepts.keep_allowed(ingest.valid_lab_rows(self.tables.labevents),
                                          self.codes.lab_list)
            rows = concepts.map_concepts(valid, self.codes.items(LAB_TABLE)).select(*CONCEPT_COLUMNS)
            if self.reuse_inputs:
                rows = materialize(rows, "lab-concept-rows")
                self.codes.concept_rows["lab"] = rows
        return collapse_copies(rows) if collapse else rows

    @_memo
    def grouped_diagnoses(self) -> DataFrame:
        return concepts.group_diagnoses(self.diagnoses(), self.codes.rules)

    # Episodes ----------------------------------------------------------------------------

    @_memo
    def sbp_readings(self, collapse: bool = False) -> DataFrame:
        """Systolic readings of every item with the sbp concept (allow-list not applied)."""
        rows = self.under(self.preset.with_(use_chart_allow_list=False, dropped_chart_concepts=())) \
            .chart_concepts(collapse=False)
        rows = rows.where(F.col("concept") == self.preset.sbp_concept)
        if collapse:
            rows = collapse_copies(rows.select("row_id", "subject_id", "charttime", "valuenum"))
        return rows

    @_memo
    def sepsis_codes(self) -> DataFrame:
        p = self.preset
        return cohort.patients_with_codes(self.grouped_diagnoses(),
                                          (p.septic_shock_code, p.severe_sepsis_code))

    @_memo
    def severe_sepsis_readings(self, collapse: bool = False) -> DataFrame:
        """Systolic readings of severe-sepsis patients: the input of case finding."""
        severe = self.sepsis_codes().where(F.col("code") == self.preset.severe_sepsis_code)
        severe = severe.select("subject_id")
        if severe.count() <= lookup.MAX_BROADCAST_ROWS:
            severe = F.broadcast(severe)
        return self.sbp_readings(collapse).join(severe, "subject_id", "left_semi")

    @_memo
    def episodes(self, readings: DataFrame | None = None) -> DataFrame:
        p = self.preset
        src = self.sbp_readings() if readings is None else readings
        return episodes.sustained_low_episodes(src, p.low_sbp, p.sustain_minutes)

    @_memo
    def episode_spans(self) -> DataFrame:
        p = self.preset
        return episodes.episode_spans(self.sbp_readings(collapse=True), p.low_sbp, p.sustain_minutes)

    @_memo
    def first_low_pressure(self) -> DataFrame:
        sbp = self.chart_concepts(collapse=False).where(F.col("concept") == self.preset.sbp_concept)
        return episodes.first_low(sbp, self.preset.low_sbp)

    # Cohort ------------------------------------------------------------------------------

    @_memo
    def study_patients(self) -> DataFrame:
        return cohort.study_patients(self.grouped_diagnoses(), self.lab_concepts(collapse=False),
                                     self.chart_concepts(collapse=False))

    @_memo
    def case_patients(self) -> DataFrame:
        p = self.preset
        if not p.episode_cases:
            return cohort.case_patients(self.sepsis_codes(), p.septic_shock_code)
        # Keeping only the readings of severe sepsis saves work while the list of patients can
        # go to every task. A longer list would gather each patient's readings in one task, so
        # the episodes of all patients are found first, hour by hour.
        severe = self.sepsis_codes().where(F.col("code") == p.severe_sepsis_code)
        few = severe.count() <= lookup.MAX_BROADCAST_ROWS
        return cohort.case_patients(self.sepsis_codes(), p.septic_shock_code, p.severe_sepsis_code,
                                    self.episodes(self.severe_sepsis_readings()) if few else self.episodes())

    @_memo
    def control_patients(self) -> DataFrame:
        return self.study_patients().join(self.case_patients(), "subject_id", "left_anti")

    @cached_property
    @_memo
    def labels(self) -> DataFrame:
        """One label per study patient, checkpointed: it is small and used several times."""
        return materialize(cohort.cohort_labels(self.study_patients(), self.case_patients()),
                           "labels")

    @cached_property
    @_memo
    def index_times(self) -> DataFrame:
        p = self.preset
        times = cohort.patient_times(self.chart_concepts(collapse=False),
                                     self.lab_concepts(collapse=False), p.sbp_concept, p.low_sbp)
        return materialize(cohort.index_times(self.labels, times, p.case_shift_hours,
                                              p.control_shift_hours), "index-times")

    @cached_property
    def index_count(self) -> int:
        return self.index_times.count()

    def matched_sets(self, n_controls: int = 4) -> DataFrame:
        """Each case with controls that were still monitored as long after their first reading."""
        p = self.preset
        return matching.matched_sets(self.labels, self.index_times, self.chart_concepts(collapse=False), n_controls,
                                     p.window_hours, p.split_seed)

    # Features ----------------------------------------------------------------------------

    # Copies are collapsed after projecting to the columns a step needs (any projection that
    # keeps row_id leaves one row per row_id), so the collapsing shuffle carries narrow rows.

    @_memo
    def window_chart(self) -> DataFrame:
        rows = features.window_rows(self.chart_concepts(collapse=False), self.index_times,
                                    self.preset.window_hours, self.index_count)
        return collapse_copies(rows.select(*WINDOW_COLUMNS))

    @_memo
    def window_labs(self) -> DataFrame:
        rows = features.window_rows(self.lab_concepts(collapse=False), self.index_times,
                                    self.preset.window_hours, self.index_count)
        return collapse_copies(rows.select(*WINDOW_COLUMNS))

    @_memo
    def chart_means(self) -> DataFrame:
        return features.concept_means(self.window_chart())

    @_memo
    def lab_means(self) -> DataFrame:
        if self.preset.window_labs:
            rows = self.window_labs()
        else:
            rows = collapse_copies(self.lab_concepts(collapse=False).select(*MEAN_COLUMNS))
        return features.concept_means(rows)

    @_memo
    def diagnosis_counts(self) -> DataFrame:
        return features.diagnosis_counts(self.grouped_diagnoses(), self.preset.label_groups_excluded)

    @_memo
    def labeled_features(self) -> DataFrame:
        return features.labeled_features(
            self.labels, self.diagnosis_counts(), features.as_features(self.lab_means()),
            features.as_features(self.chart_means()))

    @_memo
    def plausible_features(self) -> DataFrame:
        """Labelled features whose means leave out values outside their concept's plausible range."""
        means = [features.as_features(features.concept_means(plausible_only(rows)))
                 for rows in (self.window_labs(), self.window_chart())]
        return features.labeled_features(self.labels, self.diagnosis_counts(), *means)

    @_memo
    def last_values(self) -> DataFrame:
        rows = self.chart_concepts(collapse=False).unionByName(self.lab_concepts(collapse=False))
        return features.last_values(rows, self.index_times, self.index_count)

    @_memo
    def vital_trends(self) -> DataFrame:
        rows = features.window_rows(self.chart_concepts(collapse=False), self.index_times,
                                    self.preset.window_hours, self.index_count, keep_index=True)
        return features.trends(collapse_copies(rows.select(*WINDOW_COLUMNS, "index_ts")))

    @_memo
    def stay_features(self) -> DataFrame:
        """Window means of each intensive-care stay."""
        p = self.preset
        valid = ingest.valid_chart_rows(self.tables.chartevents).where(F.col("icustay_id").isNotNull())
        chart = concepts.map_concepts(valid, self.codes.items(CHART_TABLE, p.dropped_chart_concepts))
        chart = materialize(collapse_copies(chart.select(*WINDOW_COLUMNS, "icustay_id")), "stay-readings")
        times = materialize(stays.stay_index_times(chart, self.labels, p), "stay-index-times")
        return stays.stay_features(times, chart, self.window_input_labs(), p.window_hours)

    def concept_names(self) -> list[str]:
        """The chart and lab concepts of the item dictionary, in name order."""
        items = [self.codes.items(CHART_TABLE, self.preset.dropped_chart_concepts), self.codes.items(LAB_TABLE)]
        return sorted({r[0] for t in items for r in t.frame.select("value").distinct().collect()})

    def concept_readings(self) -> DataFrame:
        """All chart readings and lab results with a concept, copies collapsed."""
        return self.window_input_chart().unionByName(self.window_input_labs())

    def measured_hours(self, window_hours: int = 720) -> DataFrame:
        """What was measured in which hour before the index, for each patient with any such row:
        subject_id and ``ones``, an array of itemid * window_hours + whole hours before the index."""
        columns = ["subject_id", "itemid", "charttime"]
        rows = ingest.valid_chart_rows(self.tables.chartevents).select(*columns).unionByName(
            ingest.valid_lab_rows(self.tables.labevents).select(*columns))
        hour = F.timestamp_diff("HOUR", F.col("charttime"), F.col("index_ts"))
        return features.window_rows(rows, self.index_times, window_hours, self.index_count, keep_index=True) \
            .withColumn("hour", hour).where(F.col("hour") < window_hours) \
            .groupBy("subject_id").agg(F.collect_set(F.col("itemid") * window_hours + F.col("hour")).alias("ones"))

    def _one_per_row_id(self, rows: DataFrame, delivered: DataFrame) -> DataFrame:
        """Each row once. Where they aren't written yet, the delivered table tells how many there may be."""
        n_rows = (rows if self.reuse_inputs else delivered).count()
        return collapse_copies(spread(rows.select(*WINDOW_COLUMNS), n_rows, "row_id"))

    def window_input_chart(self) -> DataFrame:
        return self._one_per_row_id(self.chart_concepts(collapse=False), self.tables.chartevents)

    def window_input_labs(self) -> DataFrame:
        return self._one_per_row_id(self.lab_concepts(collapse=False), self.tables.labevents)

    @_memo
    def onset_to_index_gap(self) -> DataFrame:
        """How long before or after its index time each case's pressure first stayed low."""
        onsets = self.episodes().groupBy("subject_id").agg(F.min("onset_ts").alias("onset_ts"))
        gap = F.timestamp_diff("MICROSECOND", F.col("onset_ts"), F.col("index_ts")) / 3_600_000_000
        return (self.case_patients().select("subject_id").join(onsets, "subject_id", "left")
                .join(self.index_times.select("subject_id", "index_ts"), "subject_id", "left")
                .select("subject_id", "onset_ts", "index_ts", gap.alias("gap_hours")))
