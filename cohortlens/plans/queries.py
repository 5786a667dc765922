"""One function per published query: each takes a SparkSession and the folder holding the
source tables, and returns the query's DataFrame with its documented columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import CORRECTED, LITERAL
from cohortlens.operators import asof, change_points, concepts, features, reports
from cohortlens.operators import model
from cohortlens.plans import foresight, jobs
from cohortlens.plans.modeling import ModelRun, PatientVectors, cross_validate, patient_vectors, with_split
from cohortlens.plans.study import Study
from cohortlens.sources.ingest import collapse_copies
from cohortlens.sources.tables import ClinicalTables


def _literal(spark: SparkSession, tables_dir: str, reuse_inputs: bool = True) -> Study:
    return Study.read(spark, tables_dir, LITERAL, reuse_inputs)


def _corrected(spark: SparkSession, tables_dir: str, reuse_inputs: bool = True) -> Study:
    return Study.read(spark, tables_dir, CORRECTED, reuse_inputs)


CONCEPT_OUTPUT = ["row_id", "subject_id", "itemid", "charttime", "valuenum", "concept"]
#: The concepts measured at the bedside, in the order of their columns.
CHART_CONCEPTS = ("sbp", "resp_rate", "heart_rate", "urine_output", "wbc", "potassium")
WINDOW_OUTPUT = ["row_id", "subject_id", "concept", "charttime", "valuenum"]


# Codes and concepts -----------------------------------------------------------------------

def load_allow_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart and lab allow-lists as clean (list_name, code) sets."""
    return concepts.allow_list_codes(ClinicalTables.read(spark, tables_dir).allow_lists)


def chart_allowed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bedside readings whose item is on the chart allow-list."""
    return _literal(spark, tables_dir).chart_allowed()


def lab_allowed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lab results whose item is on the lab allow-list."""
    return _literal(spark, tables_dir).lab_allowed()


def select_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnoses whose code matches a grouping rule, unchanged."""
    st = _literal(spark, tables_dir)
    return concepts.select_diagnoses(st.diagnoses(), st.codes.rules)


def group_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each diagnosis with the group of its first matching rule."""
    return _literal(spark, tables_dir).grouped_diagnoses()


def unmatched_diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes no rule matches, with how often they occur."""
    st = _literal(spark, tables_dir)
    return concepts.unmatched_diagnosis_codes(st.diagnoses(), st.codes.rules)


def chart_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed chart readings with study concepts; urine output lost (literal)."""
    return _literal(spark, tables_dir, reuse_inputs=False).chart_concepts().select(*CONCEPT_OUTPUT)


def chart_concepts_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid chart readings with study concepts, urine output kept (corrected)."""
    return _corrected(spark, tables_dir, reuse_inputs=False).chart_concepts().select(*CONCEPT_OUTPUT)


def lab_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed lab results with the three lab concepts."""
    return _literal(spark, tables_dir, reuse_inputs=False).lab_concepts().select(*CONCEPT_OUTPUT)


def allow_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-lists checked against the item dictionary."""
    t = ClinicalTables.read(spark, tables_dir)
    return concepts.allow_list_audit(t.allow_lists, t.d_items)


# Cohort -----------------------------------------------------------------------------------

def study_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with any recognised diagnosis, lab result or chart reading (literal)."""
    return _literal(spark, tables_dir).study_patients()


def patients_with_sepsis_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(subject_id, code) for septic shock and severe sepsis diagnoses."""
    return _literal(spark, tables_dir).sepsis_codes()


def case_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Septic shock patients (literal)."""
    return _literal(spark, tables_dir).case_patients().select("subject_id")


def case_patients_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Septic shock, or severe sepsis with a sustained low-pressure episode."""
    return _corrected(spark, tables_dir).case_patients()


def control_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study patients who are not cases (literal)."""
    return _literal(spark, tables_dir).control_patients()


def cohort_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case or control label per study patient (literal)."""
    return _literal(spark, tables_dir).labels


def cohort_labels_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case or control label per study patient (corrected)."""
    return _corrected(spark, tables_dir).labels


def first_low_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's first systolic reading strictly below 90."""
    return _literal(spark, tables_dir, reuse_inputs=False).first_low_pressure()


def index_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index time of every study patient that has one (literal)."""
    return _literal(spark, tables_dir).index_times


def index_times_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index time of every study patient that has one (corrected)."""
    return _corrected(spark, tables_dir).index_times


def case_index_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases' index times: first low pressure or latest time, less 22 hours (literal)."""
    return _literal(spark, tables_dir).index_times.where(F.col("label") == 1).select(
        "subject_id", "index_ts")


def control_index_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Controls' index times: latest recognised time, unshifted (literal)."""
    return _literal(spark, tables_dir).index_times.where(F.col("label") == 0).select(
        "subject_id", "index_ts")


# Episodes ---------------------------------------------------------------------------------

def sepsis_patient_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Systolic readings of severe-sepsis patients."""
    return _corrected(spark, tables_dir).severe_sepsis_readings(collapse=True).select(
        "row_id", "subject_id", "charttime", "valuenum")


def sustained_low_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of systolic pressure at or below 90 for more than 30 minutes."""
    return _corrected(spark, tables_dir).episodes()


def episode_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's onset, confirmation, end, reading count and lowest value."""
    return _corrected(spark, tables_dir).episode_spans()


# Features ---------------------------------------------------------------------------------

def observation_window_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart readings in each patient's 30-hour window before its index (literal)."""
    return _literal(spark, tables_dir).window_chart().select(*WINDOW_OUTPUT)


def window_lab_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results in each patient's 30-hour window before its index (corrected)."""
    return _corrected(spark, tables_dir).window_labs().select(*WINDOW_OUTPUT)


def chart_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each chart concept per patient over its window (literal)."""
    return _literal(spark, tables_dir).chart_means()


def lab_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each lab concept per patient over all time (literal)."""
    return _literal(spark, tables_dir).lab_means()


def lab_means_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each lab concept per patient inside its window (corrected)."""
    return _corrected(spark, tables_dir).lab_means()


def diagnosis_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped diagnosis rows per patient and group."""
    return _literal(spark, tables_dir).diagnosis_counts()


def last_value_before_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of each concept at or before the index (corrected)."""
    return _corrected(spark, tables_dir).last_values()


def labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and named features per study patient (literal)."""
    return _literal(spark, tables_dir).labeled_features()


def labeled_features_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and named features per study patient (corrected)."""
    return _corrected(spark, tables_dir).labeled_features()


def feature_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for the feature names of the literal labelled features."""
    return features.feature_dictionary(_literal(spark, tables_dir).labeled_features())


def feature_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct features, the vector width (literal)."""
    lf = _literal(spark, tables_dir).labeled_features()
    return lf.agg(F.count_distinct("feature").alias("n_features"))


def encoded_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled features with names replaced by dictionary ids (literal)."""
    lf = _literal(spark, tables_dir).labeled_features()
    return features.encode_features(lf, features.feature_dictionary(lf))


# Vectors and model ------------------------------------------------------------------------

def _literal_vectors(st: Study) -> PatientVectors:
    """Literal vectors: only patients with a feature get one (inner join to labels)."""
    return patient_vectors(st.labeled_features(), keep_featureless=False)


def _literal_run(spark: SparkSession, tables_dir: str, solver: str = "sgd",
                 preset=LITERAL) -> ModelRun:
    pv = _literal_vectors(_literal(spark, tables_dir))
    return ModelRun(pv.vectors, preset, solver, width=pv.width)


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fixed-width vector per patient with features (literal)."""
    return _literal_vectors(_literal(spark, tables_dir)).vectors.select("subject_id", "features")


def preview_vectors(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` patient vectors with the smallest subject_id, for inspection."""
    return assemble_vectors(spark, tables_dir).orderBy("subject_id").limit(n)


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient vectors with their labels; patients without a vector drop out (literal)."""
    return _literal_vectors(_literal(spark, tables_dir)).vectors


def train_test_split(spark: SparkSession, tables_dir: str, seed: str = "42",
                     fraction: float = 0.6) -> DataFrame:
    """Labelled patients split about 60/40 by a seeded hash of the patient id."""
    preset = LITERAL.with_(split_seed=seed, train_fraction=fraction)
    return with_split(attach_labels(spark, tables_dir), preset).select(
        "subject_id", "label", "is_train")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector position scaled to mean 0 and deviation 1 over all patients (literal)."""
    return _literal_run(spark, tables_dir).scaled.select("subject_id", "label", "features")


def standardize_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected vectors scaled with training-patient statistics; featureless patients
    keep zero vectors."""
    pv = patient_vectors(_corrected(spark, tables_dir).labeled_features(), keep_featureless=True)
    return ModelRun(pv.vectors, CORRECTED, width=pv.width).scaled.select(
        "subject_id", "label", "is_train", "features")


def pca_fit(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` principal components of the standardised literal vectors."""
    comps, variances = _literal_run(spark, tables_dir, preset=LITERAL.with_(n_components=k)).pca
    return model.components_frame(spark, comps, variances)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised literal vectors projected on the components, not centred."""
    return _literal_run(spark, tables_dir).projected.select("subject_id", "label", "projected")


def svm_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the linear SVM after 100 full-batch subgradient steps."""
    w = _literal_run(spark, tables_dir).weights
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "j int, weight double")


def svm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out patients scored by their raw margin."""
    return _literal_run(spark, tables_dir).test_scores()


def score_all_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled patient scored by the trained model."""
    return _literal_run(spark, tables_dir).scored


def score_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature adds to, or takes from, each patient's risk score (literal)."""
    pv = _literal_vectors(_literal(spark, tables_dir))
    run = ModelRun(pv.vectors, LITERAL, width=pv.width)
    return model.contributions(run.scaled, pv.dictionary, run.weights @ run.pca[0])


def cross_validated_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrected study's ROC area in each of five patient folds, to see how far it depends on
    one split."""
    pv = patient_vectors(_corrected(spark, tables_dir).labeled_features(), keep_featureless=True)
    return spark.createDataFrame(cross_validate(pv, CORRECTED), "fold int, n_patients bigint, n_cases bigint, auc double")


def risk_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's risk hour by hour, from the bedside and lab values of the 30 hours before."""
    return jobs.risk_timeline_job(spark, tables_dir)


def _auc_frame(spark: SparkSession, auc, n_pos: int, n_neg: int) -> DataFrame:
    return spark.createDataFrame([(auc, n_pos, n_neg)], "auc double, n_pos bigint, n_neg bigint")


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the held-out scores, with class counts."""
    return _auc_frame(spark, *_literal_run(spark, tables_dir).auc())


def approx_area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area from at most 1,000 score thresholds, for very large test sets."""
    auc, _, _ = _literal_run(spark, tables_dir).auc(bins=1000)
    return spark.createDataFrame([(auc,)], "auc double")


# Written tables and whole-study runs ------------------------------------------------------

def ingest_chart_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated bedside readings, written with their quarantine."""
    return jobs.ingest_chart_job(spark, tables_dir)


def ingest_lab_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, validated lab results, written with their quarantine."""
    return jobs.ingest_lab_job(spark, tables_dir)


def ingest_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnoses with a code, written with their quarantine."""
    return jobs.ingest_diagnoses_job(spark, tables_dir)


def patient_vectors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal patient vectors with labels, written beside their feature dictionary."""
    return jobs.patient_vectors_job(spark, tables_dir)


def export_feature_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected labelled features written as CSV and read back."""
    return jobs.export_feature_csv_job(spark, tables_dir)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out patients' margins under the literal study, each with the area under the ROC
    curve of all of them, which is also printed. It is null if they are of one class."""
    result = jobs.evaluate(spark, tables_dir, LITERAL)
    print(f"held-out area under ROC = {result.auc}")
    return result.rows.select("subject_id", "label", "score", F.lit(result.auc).cast("double").alias("auc"))


def sepsis_risk_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole literal study from raw tables to one held-out ROC area."""
    return jobs.risk_study(spark, tables_dir, LITERAL)


def sepsis_risk_study_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole corrected study from raw tables to one held-out ROC area."""
    return jobs.risk_study(spark, tables_dir, CORRECTED)


# Reports ----------------------------------------------------------------------------------

def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-delivered and rejected rows per source table and reason, zeros included."""
    from cohortlens.sources import ingest
    t = ClinicalTables.read(spark, tables_dir)
    chart = t.chartevents.select("row_id", ingest.chart_reason().alias("reason"))
    labs = ingest.typed_lab_rows(t.labevents).select("row_id", "reason")
    dx = t.diagnoses_icd.select("row_id", F.when(~F.coalesce(ingest.diagnosis_valid(), F.lit(False)),
                                                 F.lit("missing_code")).alias("reason"))
    return (reports.rejection_counts(chart, "chartevents", ingest.CHART_REASONS)
            .unionByName(reports.rejection_counts(labs, "labevents", ingest.LAB_REASONS))
            .unionByName(reports.rejection_counts(dx, "diagnoses_icd", ingest.DIAGNOSIS_REASONS)))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how late bedside readings are stored after they are taken."""
    from cohortlens.sources import ingest
    chart = ClinicalTables.read(spark, tables_dir).chartevents
    rows = ingest.collapse_copies(ingest.valid_chart_rows(chart, ("storetime",)))
    return reports.late_arrival_summary(rows)


def hourly_vital_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, mean, min and max of each patient's chart concepts."""
    return reports.hourly_means(_corrected(spark, tables_dir, reuse_inputs=False).window_input_chart())


def episodes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily number of sustained low-pressure episodes and of patients having them."""
    return reports.episodes_per_day(_corrected(spark, tables_dir).episodes())


def _concept_rows(st: Study) -> DataFrame:
    cols = ["row_id", "subject_id", "concept", "valuenum"]
    return collapse_copies(st.chart_concepts(collapse=False).select(*cols)).unionByName(
        collapse_copies(st.lab_concepts(collapse=False).select(*cols)))


def concept_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution summary of each study concept's values."""
    return reports.concept_value_stats(_concept_rows(_corrected(spark, tables_dir, reuse_inputs=False)))


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature and label: patients with it, their mean, and their share (corrected)."""
    st = _corrected(spark, tables_dir)
    return reports.feature_coverage(st.labeled_features(), st.labels)


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cohort counts under both presets."""
    lit, cor = _literal(spark, tables_dir), _corrected(spark, tables_dir)
    episodes = cor.episodes()
    return (reports.cohort_counts("literal", lit.labels, lit.index_times, episodes)
            .unionByName(reports.cohort_counts("corrected", cor.labels, cor.index_times, episodes)))


def approx_patients_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart item: exact rows and approximate distinct patients."""
    return reports.approx_patients_per_item(_literal(spark, tables_dir).chart_readings())


def approx_daily_active_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: exact readings and approximate distinct patients."""
    return reports.approx_daily_active_patients(_literal(spark, tables_dir).chart_readings())


def approx_concept_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each study concept."""
    return reports.approx_quantiles(_concept_rows(_corrected(spark, tables_dir, reuse_inputs=False)))


# Stays, trends and plausibility -------------------------------------------------------------

def stay_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window means per intensive-care stay instead of per patient (corrected)."""
    return _corrected(spark, tables_dir).stay_features()


def vital_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and variability of each vital sign inside the observation window (corrected)."""
    return _corrected(spark, tables_dir).vital_trends()


def onset_to_index_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each case's first sustained low-pressure episode to its index time."""
    return _corrected(spark, tables_dir).onset_to_index_gap()


def implausible_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the plausible range of their concept, counted per item and day."""
    study = _corrected(spark, tables_dir, reuse_inputs=False)
    columns = ["row_id", "itemid", "concept", "charttime", "valuenum"]
    return reports.implausible_values(
        collapse_copies(study.chart_concepts(collapse=False).select(*columns))
        .unionByName(collapse_copies(study.lab_concepts(collapse=False).select(*columns))))


def vitals_at_lab_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab result with the patient's latest bedside values of the 30 hours up to the draw, so
    that both can be read and modelled together."""
    study = _corrected(spark, tables_dir)
    return asof.values_at(study.window_input_labs().select("row_id", "subject_id", "charttime", "concept", "valuenum"),
                          study.chart_concepts(collapse=False), list(CHART_CONCEPTS), CORRECTED.window_hours)


def vital_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The levels that each patient's vital signs went through, and when they changed."""
    readings = _corrected(spark, tables_dir, reuse_inputs=False).window_input_chart()
    return change_points.levels(reports.plausible_only(readings))


def measurement_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main patterns in what was measured when during the 30 days before the index."""
    return jobs.measurement_patterns_job(spark, tables_dir)


def patients_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of patients measured per item, category and day, at every level."""
    return jobs.patients_by_level_job(spark, tables_dir)


def daily_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything measured, as one nested document per patient and day, written and read back."""
    return jobs.daily_charts_job(spark, tables_dir)


def prediction_horizon_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well septic shock is predicted from windows that end 0 to 48 hours before onset."""
    return foresight.areas_by_lead(_corrected(spark, tables_dir))


def alarm_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly risk scores as a bedside alarm: cases caught, how early, and false alarms."""
    study = _corrected(spark, tables_dir)
    scores = jobs.risk_timeline_job(spark, tables_dir, study=study).withColumn("score", F.round("score", 6))
    return foresight.backtest_alarm(scores, foresight.held_out_events(study))


def matched_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case with up to four controls who were still monitored equally long after their first
    reading, for a fair comparison."""
    return _corrected(spark, tables_dir).matched_sets()


def patient_phenotypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients grouped into five clinical types by their features, to describe who the study contains."""
    return jobs.patient_phenotypes_job(spark, tables_dir)


# Streams over the delivered readings ------------------------------------------------------

def _chart_source(tables_dir: str) -> str:
    """The delivered readings as a stream source. A file source watches a folder or a glob;
    this pattern matches only the table, whether it is one file or a folder of parts."""
    return f"{tables_dir.rstrip('/')}/chartevents.parque[t]"


def stream_chart_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings ingested as a stream into the curated table, never writing a row_id twice."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import ingest_stream
    return ingest_stream(spark, _chart_source(tables_dir), scratch_path(spark, "stream-ingest"))


def stream_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reaching the stream more than six hours behind the event time seen."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import LateReadings
    job = LateReadings(spark, scratch_path(spark, "stream-late"))
    job.run(_chart_source(tables_dir))
    job.finish()
    return job.result()


def stream_low_pressure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained low-pressure episodes detected from the stream, each emitted once."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import LowPressureAlerts
    tables = ClinicalTables.read(spark, tables_dir)
    job = LowPressureAlerts(spark, scratch_path(spark, "stream-alerts"), tables.d_items)
    job.run(_chart_source(tables_dir))
    job.finish()
    return job.result()


def stream_hourly_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly vital means maintained from the stream, each hour emitted once closed."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import HourlyVitals
    tables = ClinicalTables.read(spark, tables_dir)
    job = HourlyVitals(spark, scratch_path(spark, "stream-hourly"), tables.d_items)
    job.run(_chart_source(tables_dir))
    job.finish()
    return job.result()


def stream_case_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases labelled as their episodes confirm in the stream (corrected rules)."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import CaseDetection
    st = _corrected(spark, tables_dir)
    job = CaseDetection(spark, scratch_path(spark, "stream-cases"), st.tables.d_items,
                        st.sepsis_codes())
    job.run(_chart_source(tables_dir))
    job.finish()
    return job.result()


def stream_monitoring_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring sessions between gaps of over a day, to recover stays whose id is missing."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import MonitoringSessions
    job = MonitoringSessions(spark, scratch_path(spark, "stream-sessions"))
    job.run(_chart_source(tables_dir))
    job.finish()
    return job.result()


def stream_missing_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings about patients who are monitored but had no pressure reading for over six hours."""
    from cohortlens.storage import scratch_path
    from cohortlens.streaming.jobs import MissingPressure
    job = MissingPressure(spark, scratch_path(spark, "stream-pressure"), ClinicalTables.read(spark, tables_dir).d_items)
    job.run(_chart_source(tables_dir))
    job.finish()
    return job.result()


def window_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient and concept, how many chart readings and lab results fall inside the
    observation window, with their first and last time (corrected). Shows how many values
    each window mean rests on, so thinly observed features can be judged before modelling."""
    st = _corrected(spark, tables_dir)
    rows = st.window_chart().unionByName(st.window_labs())
    return (rows.groupBy("subject_id", "concept")
            .agg(F.count(F.lit(1)).alias("n_values"), F.min("charttime").alias("first_ts"),
                 F.max("charttime").alias("last_ts")))
