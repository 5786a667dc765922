"""Jobs that write tables: validated inputs with quarantines, patient vectors with their
dictionary, a CSV export, and the whole study from raw tables to a held-out ROC area."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED, LITERAL, StudyPreset
from cohortlens.operators.wide_pca import principal_components
from cohortlens.plans.daily_charts import read_daily_charts, write_daily_charts
from cohortlens.plans.modeling import ModelRun, patient_vectors
from cohortlens.plans.patient_counts import DailyPatientCounts
from cohortlens.plans.phenotypes import assign_types, fit_types
from cohortlens.plans.study import Study
from cohortlens.plans.timeline import fit_value_model, hourly_scores
from cohortlens.sources import ingest
from cohortlens.sources.sinks import read_csv, read_valid, write_csv, write_validated
from cohortlens.sources.tables import ClinicalTables
from cohortlens.storage import materialize, scratch_path

LABELED_SCHEMA = "subject_id bigint, label int, feature string, value double"


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, label)


# Validated inputs -------------------------------------------------------------------------

def ingest_chart_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate bedside readings into ``out_dir``: the clean table and the quarantine in one
    table partitioned by status, copies collapsed. Returns the clean rows as written."""
    path = _out(spark, out_dir, "chart-readings")
    chart = ClinicalTables.read(spark, tables_dir).chartevents
    rows = chart.select(*ingest.CHART_COLUMNS, ingest.chart_reason().alias("reason"))
    write_validated(ingest.collapse_copies(rows), path)
    return read_valid(spark, path, ingest.CHART_COLUMNS)


def ingest_lab_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse and validate lab results into ``out_dir`` (clean table and quarantine)."""
    path = _out(spark, out_dir, "lab-results")
    labs = ClinicalTables.read(spark, tables_dir).labevents
    write_validated(ingest.collapse_copies(ingest.typed_lab_rows(labs)), path)
    return read_valid(spark, path, ingest.LAB_COLUMNS)


def ingest_diagnoses_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate diagnoses into ``out_dir`` (clean table and quarantine); codes kept as text."""
    path = _out(spark, out_dir, "diagnoses")
    dx = ClinicalTables.read(spark, tables_dir).diagnoses_icd
    rows = dx.select(*ingest.DIAGNOSIS_COLUMNS,
                     F.when(~F.coalesce(ingest.diagnosis_valid(), F.lit(False)),
                            F.lit("missing_code")).alias("reason"))
    write_validated(rows, path)
    return read_valid(spark, path, ingest.DIAGNOSIS_COLUMNS)


# Vectors and export -----------------------------------------------------------------------

def patient_vectors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        preset: StudyPreset = LITERAL) -> DataFrame:
    """Write one vector per labelled patient (``vectors``) and the feature dictionary
    beside it (``dictionary``); returns the vectors as written."""
    path = _out(spark, out_dir, "patient-vectors")
    pv = patient_vectors(Study.read(spark, tables_dir, preset).labeled_features(),
                         keep_featureless=True)
    pv.dictionary.write.parquet(f"{path}/dictionary")
    pv.vectors.select("subject_id", "label", "features").write.parquet(f"{path}/vectors")
    return spark.read.parquet(f"{path}/vectors")


def export_feature_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           single_file: bool = False, preset: StudyPreset = CORRECTED) -> DataFrame:
    """Write the labelled feature table as CSV with a header (optionally one data file) and
    return it read back with its types."""
    path = _out(spark, out_dir, "labeled-features-csv")
    write_csv(Study.read(spark, tables_dir, preset).labeled_features(), path, single_file)
    return read_csv(spark, path, LABELED_SCHEMA)


def risk_timeline_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                      preset: StudyPreset = CORRECTED, study: Study | None = None) -> DataFrame:
    """Fit a model of bedside and lab values, store it in ``model_dir``, and score every patient
    hour by hour with the stored model. A ``study`` of the tables that was begun before is gone on with."""
    path = _out(spark, model_dir, "value-model")
    study = study or Study.read(spark, tables_dir, preset)
    fit_value_model(study.labeled_features(), study.concept_names(), study.preset).coalesce(1).write.parquet(path)
    n_readings = sum(rows.count() for rows in (study.chart_concepts(collapse=False), study.lab_concepts(collapse=False)))
    return hourly_scores(study.concept_readings(), spark.read.parquet(path), study.preset.window_hours, n_readings)


# Views of the records ----------------------------------------------------------------------

def daily_charts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a document per patient and day with all valid rows, and return what is read back."""
    path = _out(spark, out_dir, "daily-charts")
    study = Study.read(spark, tables_dir)
    write_daily_charts(study.chart_readings(), study.lab_results(), study.tables.d_items, path)
    return read_daily_charts(spark, path)


def patients_by_level_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary per item and day, and return the number of patients at every level."""
    study = Study.read(spark, tables_dir)
    counts = DailyPatientCounts(spark, _out(spark, out_dir, "daily-patient-counts"))
    counts.add(study.chart_readings())
    return counts.by_level(study.tables.d_items)


def measurement_patterns_job(spark: SparkSession, tables_dir: str, k: int = 10, window_hours: int = 720) -> DataFrame:
    """The main patterns in which items were measured how long before the index: one row per
    component and position. There are at most ``window_hours`` positions per item, so a pattern's
    loadings fit the driver."""
    study = Study.read(spark, tables_dir, CORRECTED)
    rows = materialize(study.measured_hours(window_hours), "measured-hours")
    n_rows = study.index_times.where("index_ts is not null").count()
    positions, components, variances = principal_components(rows, n_rows, k)
    n, width = components.shape
    return spark.createDataFrame(pa.table({
        "component": pa.array(np.repeat(np.arange(n, dtype=np.int32), width)),
        "itemid": pa.array(np.tile(positions // window_hours, n).astype(np.int64)),
        "hours_before": pa.array(np.tile(positions % window_hours, n).astype(np.int32)),
        "loading": pa.array(components.ravel()), "variance": pa.array(np.repeat(variances, width))}))


def patient_phenotypes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Store ``k`` types of patients in ``out_dir``, with their sizes, shares of cases and feature means,
    and return every patient's type."""
    path = _out(spark, out_dir, "patient-types")
    labeled = materialize(Study.read(spark, tables_dir, CORRECTED).plausible_features(), "plausible-features")
    fit_types(labeled, path, k)
    return assign_types(labeled, path)


# Whole study ------------------------------------------------------------------------------

@dataclass
class Holdout:
    """Held-out patients with their scores, and the exact ROC area over them."""

    rows: DataFrame
    auc: float | None
    n_pos: int
    n_neg: int


def evaluate(spark: SparkSession, tables_dir: str, preset: StudyPreset = LITERAL,
             solver: str = "sgd") -> Holdout:
    """Raw tables to held-out scores: validated inputs, labelled features, vectors,
    standardisation, PCA, split, SVM. Under the literal preset patients without features
    drop out and the scaler and PCA see all rows; under the corrected one they keep zero
    vectors and the scaler and PCA see training rows only."""
    return evaluate_features(Study.read(spark, tables_dir, preset).labeled_features(), preset, solver)


def evaluate_features(labeled: DataFrame, preset: StudyPreset, solver: str = "sgd") -> Holdout:
    """Labelled features to held-out scores (see ``evaluate``)."""
    pv = patient_vectors(labeled, keep_featureless=preset.keep_featureless)
    run = ModelRun(pv.vectors, preset, solver, width=pv.width)
    auc, n_pos, n_neg = run.auc()
    return Holdout(run.test_scores(), auc, n_pos, n_neg)


def _print_area(preset: StudyPreset, result: Holdout) -> None:
    print(f"{preset.name} study: held-out area under ROC = {result.auc} "
          f"({result.n_pos} cases, {result.n_neg} controls)")


def study_features(tables: ClinicalTables, preset: StudyPreset = CORRECTED) -> DataFrame:
    """The whole study on tables from any source: prints the held-out ROC area and returns the
    labelled features."""
    labeled = materialize(Study(tables, preset).labeled_features(), "labeled-features")
    _print_area(preset, evaluate_features(labeled, preset))
    return labeled


def risk_study(spark: SparkSession, tables_dir: str, preset: StudyPreset = LITERAL,
               solver: str = "sgd") -> DataFrame:
    """The whole study; prints the held-out ROC area and returns it as one row (null when
    the test rows hold one class)."""
    result = evaluate(spark, tables_dir, preset, solver)
    _print_area(preset, result)
    return spark.createDataFrame([(result.auc,)], "auc double")
