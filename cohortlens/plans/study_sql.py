"""Reference SQL (DuckDB dialect) for the study's queries, over the source tables registered
as views under their own names. Tests run these beside the Spark plans and compare rows.

Each constant is one SELECT statement named for what it computes. Shared steps are written
once as CTE bodies and spliced in, so a statement reads top to bottom like the plan it
checks. The SQL is deliberately written differently from the Spark code where it can be
(diagnosis rules are matched by a join against the rule table, not a CASE chain).
"""

# Validated readings: one row per row_id, copies collapsed.
_CHART_READINGS = """
SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, valuenum
FROM chartevents
WHERE charttime IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
"""

_LAB_TYPED = r"""
SELECT row_id, subject_id, hadm_id, itemid,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS charttime,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(v AS DOUBLE))
            THEN TRY_CAST(v AS DOUBLE) END AS valuenum
FROM (SELECT *, regexp_replace(charttime, '^\s+|\s+$', '', 'g') AS t,
             regexp_replace(valuenum, '^\s+|\s+$', '', 'g') AS v FROM labevents)
"""

_LAB_RESULTS = f"""
SELECT DISTINCT row_id, subject_id, hadm_id, itemid, charttime, valuenum
FROM ({_LAB_TYPED})
WHERE itemid IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL
"""

_DIAGNOSES = """
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd
WHERE icd9_code IS NOT NULL AND icd9_code <> ''
"""

_ALLOW_LIST_CODES = r"""
SELECT DISTINCT list_name, code
FROM (SELECT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS code FROM allow_lists)
WHERE code <> ''
"""

_GROUPED_DIAGNOSES = f"""
SELECT d.row_id, d.subject_id, d.icd9_code,
       arg_min(r.group_name, r.priority::BIGINT * 1000000 + r.rule_id) AS group_name
FROM ({_DIAGNOSES}) d
JOIN dx_rules r ON
     (r.kind = 'exact' AND d.icd9_code = r.code_from)
  OR (r.kind = 'prefix' AND starts_with(d.icd9_code, r.code_from))
  OR (r.kind = 'range' AND regexp_full_match(substr(d.icd9_code, 1, 3), '[0-9]{{3}}')
      AND TRY_CAST(substr(d.icd9_code, 1, 3) AS INTEGER)
          BETWEEN TRY_CAST(r.code_from AS INTEGER) AND TRY_CAST(r.code_to AS INTEGER))
GROUP BY d.row_id, d.subject_id, d.icd9_code
"""

_CHART_ALLOWED = f"""
SELECT c.* FROM ({_CHART_READINGS}) c
WHERE CAST(c.itemid AS VARCHAR) IN (SELECT code FROM ({_ALLOW_LIST_CODES}) WHERE list_name = 'chart')
"""

_LAB_ALLOWED = f"""
SELECT l.* FROM ({_LAB_RESULTS}) l
WHERE CAST(l.itemid AS VARCHAR) IN (SELECT code FROM ({_ALLOW_LIST_CODES}) WHERE list_name = 'lab')
"""

_CHART_CONCEPTS = f"""
SELECT c.row_id, c.subject_id, c.itemid, c.charttime, c.valuenum, i.concept
FROM ({_CHART_ALLOWED}) c JOIN d_items i ON i.itemid = c.itemid
WHERE i.linksto = 'chartevents' AND i.concept IS NOT NULL AND i.concept <> 'urine_output'
"""

_CHART_CONCEPTS_CORRECTED = f"""
SELECT c.row_id, c.subject_id, c.itemid, c.charttime, c.valuenum, i.concept
FROM ({_CHART_READINGS}) c JOIN d_items i ON i.itemid = c.itemid
WHERE i.linksto = 'chartevents' AND i.concept IS NOT NULL
"""

_LAB_CONCEPTS = f"""
SELECT l.row_id, l.subject_id, l.itemid, l.charttime, l.valuenum, i.concept
FROM ({_LAB_ALLOWED}) l JOIN d_items i ON i.itemid = l.itemid
WHERE i.linksto = 'labevents' AND i.concept IS NOT NULL
"""

_SEPSIS_CODES = f"""
SELECT DISTINCT subject_id, icd9_code AS code FROM ({_GROUPED_DIAGNOSES})
WHERE icd9_code IN ('78552', '99592')
"""

_STUDY_PATIENTS = f"""
SELECT subject_id FROM ({_GROUPED_DIAGNOSES})
UNION SELECT subject_id FROM ({_LAB_CONCEPTS})
UNION SELECT subject_id FROM ({_CHART_CONCEPTS})
"""

_STUDY_PATIENTS_CORRECTED = f"""
SELECT subject_id FROM ({_GROUPED_DIAGNOSES})
UNION SELECT subject_id FROM ({_LAB_CONCEPTS})
UNION SELECT subject_id FROM ({_CHART_CONCEPTS_CORRECTED})
"""

_CASES = f"SELECT DISTINCT subject_id FROM ({_SEPSIS_CODES}) WHERE code = '78552'"

# Sustained low pressure, walked as a sequence: number segments by a running count of
# readings above 90 in (time, value) order per patient.
_SBP = f"SELECT subject_id, charttime, valuenum FROM ({_CHART_CONCEPTS_CORRECTED}) WHERE concept = 'sbp'"

_SEGMENTS = f"""
SELECT *, sum(CASE WHEN valuenum > 90 THEN 1 ELSE 0 END) OVER (
           PARTITION BY subject_id ORDER BY charttime, valuenum
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
FROM ({_SBP})
"""

_EPISODES = f"""
WITH s AS ({_SEGMENTS}),
onset AS (SELECT subject_id, seg, min(charttime) AS onset_ts FROM s
          WHERE valuenum < 90 GROUP BY ALL)
SELECT o.subject_id, o.onset_ts, min(s.charttime) AS confirmed_ts
FROM onset o JOIN s ON s.subject_id = o.subject_id AND s.seg = o.seg
WHERE s.valuenum <= 90 AND s.charttime > o.onset_ts + INTERVAL 30 MINUTE
GROUP BY o.subject_id, o.onset_ts
"""

_CASES_CORRECTED = f"""
SELECT subject_id, bool_and(by_episode) AS by_episode FROM (
  SELECT subject_id, false AS by_episode FROM ({_SEPSIS_CODES}) WHERE code = '78552'
  UNION ALL
  SELECT subject_id, true FROM ({_SEPSIS_CODES})
  WHERE code = '99592' AND subject_id IN (SELECT subject_id FROM ({_EPISODES}))
) GROUP BY subject_id
"""

_LABELS = f"""
SELECT p.subject_id, CAST(CASE WHEN c.subject_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM ({_STUDY_PATIENTS}) p LEFT JOIN ({_CASES}) c USING (subject_id)
"""

_LABELS_CORRECTED = f"""
SELECT p.subject_id, CAST(CASE WHEN c.subject_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM ({_STUDY_PATIENTS_CORRECTED}) p LEFT JOIN ({_CASES_CORRECTED}) c USING (subject_id)
"""


def _index_times(labels: str, chart: str) -> str:
    return f"""
WITH t AS (
  SELECT subject_id, max(charttime) AS last_ts,
         min(CASE WHEN concept = 'sbp' AND valuenum < 90 THEN charttime END) AS first_low_ts
  FROM (SELECT subject_id, charttime, valuenum, concept FROM ({chart})
        UNION ALL SELECT subject_id, charttime, NULL, NULL FROM ({_LAB_CONCEPTS}))
  GROUP BY subject_id)
SELECT l.subject_id, l.label,
       CASE WHEN l.label = 1 THEN coalesce(t.first_low_ts, t.last_ts) - INTERVAL 22 HOUR
            ELSE t.last_ts END AS index_ts
FROM ({labels}) l JOIN t USING (subject_id)
"""


_INDEX_TIMES = _index_times(_LABELS, _CHART_CONCEPTS)
_INDEX_TIMES_CORRECTED = _index_times(_LABELS_CORRECTED, _CHART_CONCEPTS_CORRECTED)


def _window(rows: str, index: str) -> str:
    return f"""
SELECT r.row_id, r.subject_id, r.concept, r.charttime, r.valuenum
FROM ({rows}) r JOIN ({index}) i USING (subject_id)
WHERE r.charttime BETWEEN i.index_ts - INTERVAL 30 HOUR AND i.index_ts
"""


_WINDOW_CHART = _window(_CHART_CONCEPTS, _INDEX_TIMES)
_WINDOW_CHART_CORRECTED = _window(_CHART_CONCEPTS_CORRECTED, _INDEX_TIMES_CORRECTED)
_WINDOW_LABS_CORRECTED = _window(_LAB_CONCEPTS, _INDEX_TIMES_CORRECTED)


def _means(rows: str) -> str:
    return f"SELECT subject_id, concept, avg(valuenum) AS value FROM ({rows}) GROUP BY ALL"


def _diagnosis_counts(excluded: str = "") -> str:
    where = f"WHERE group_name NOT IN ({excluded})" if excluded else ""
    return f"""
SELECT subject_id, group_name AS feature, CAST(count(*) AS DOUBLE) AS value
FROM ({_GROUPED_DIAGNOSES}) {where} GROUP BY ALL
"""


def _labeled(labels: str, *feature_queries: str) -> str:
    feats = " UNION ALL ".join(f"SELECT subject_id, feature, value FROM ({q})" for q in feature_queries)
    return f"""
SELECT l.subject_id, l.label, f.feature, f.value
FROM ({labels}) l LEFT JOIN ({feats}) f USING (subject_id)
"""


def _as_features(q: str) -> str:
    return f"SELECT subject_id, concept AS feature, value FROM ({q})"


# Public statements ------------------------------------------------------------------------

INGEST_CHART_READINGS_SQL = _CHART_READINGS
INGEST_LAB_RESULTS_SQL = _LAB_RESULTS
INGEST_DIAGNOSES_SQL = _DIAGNOSES
LOAD_ALLOW_LISTS_SQL = _ALLOW_LIST_CODES
CHART_ALLOWED_READINGS_SQL = _CHART_ALLOWED
LAB_ALLOWED_RESULTS_SQL = _LAB_ALLOWED
GROUP_DIAGNOSES_SQL = _GROUPED_DIAGNOSES
SELECT_DIAGNOSES_SQL = f"SELECT row_id, subject_id, icd9_code FROM ({_GROUPED_DIAGNOSES})"
CHART_CONCEPTS_SQL = _CHART_CONCEPTS
CHART_CONCEPTS_CORRECTED_SQL = _CHART_CONCEPTS_CORRECTED
LAB_CONCEPTS_SQL = _LAB_CONCEPTS
UNMATCHED_DIAGNOSIS_CODES_SQL = f"""
SELECT icd9_code, count(*) AS n_rows, count(DISTINCT subject_id) AS n_patients
FROM ({_DIAGNOSES}) WHERE row_id NOT IN (SELECT row_id FROM ({_GROUPED_DIAGNOSES}))
GROUP BY icd9_code
"""
STUDY_PATIENTS_SQL = _STUDY_PATIENTS
PATIENTS_WITH_SEPSIS_CODE_SQL = _SEPSIS_CODES
CASE_PATIENTS_SQL = _CASES
CASE_PATIENTS_CORRECTED_SQL = _CASES_CORRECTED
CONTROL_PATIENTS_SQL = f"SELECT subject_id FROM ({_STUDY_PATIENTS}) EXCEPT SELECT subject_id FROM ({_CASES})"
COHORT_LABELS_SQL = _LABELS
COHORT_LABELS_CORRECTED_SQL = _LABELS_CORRECTED
FIRST_LOW_PRESSURE_SQL = f"""
SELECT subject_id, min(charttime) AS first_low_ts FROM ({_CHART_CONCEPTS})
WHERE concept = 'sbp' AND valuenum < 90 GROUP BY subject_id
"""
INDEX_TIMES_SQL = _INDEX_TIMES
INDEX_TIMES_CORRECTED_SQL = _INDEX_TIMES_CORRECTED
CASE_INDEX_TIMES_SQL = f"SELECT subject_id, index_ts FROM ({_INDEX_TIMES}) WHERE label = 1"
CONTROL_INDEX_TIMES_SQL = f"SELECT subject_id, index_ts FROM ({_INDEX_TIMES}) WHERE label = 0"
SEPSIS_PATIENT_READINGS_SQL = f"""
SELECT row_id, subject_id, charttime, valuenum FROM ({_CHART_CONCEPTS_CORRECTED})
WHERE concept = 'sbp' AND subject_id IN (SELECT subject_id FROM ({_SEPSIS_CODES}) WHERE code = '99592')
"""
SUSTAINED_LOW_EPISODES_SQL = _EPISODES
EPISODE_SPANS_SQL = f"""
WITH s AS ({_SEGMENTS}),
e AS ({_EPISODES}),
es AS (SELECT e.*, s.seg FROM e JOIN s ON s.subject_id = e.subject_id AND s.charttime = e.onset_ts
       AND s.valuenum < 90 GROUP BY ALL)
SELECT es.subject_id, es.onset_ts, es.confirmed_ts,
       (SELECT min(h.charttime) FROM s h WHERE h.subject_id = es.subject_id AND h.seg = es.seg + 1) AS end_ts,
       count(*) AS n_readings, min(m.valuenum) AS min_value
FROM es JOIN s m ON m.subject_id = es.subject_id AND m.seg = es.seg
WHERE m.valuenum <= 90 AND m.charttime >= es.onset_ts
GROUP BY es.subject_id, es.onset_ts, es.confirmed_ts, es.seg
"""
OBSERVATION_WINDOW_READINGS_SQL = _WINDOW_CHART
WINDOW_LAB_RESULTS_SQL = _WINDOW_LABS_CORRECTED
CHART_MEANS_SQL = _means(_WINDOW_CHART)
LAB_MEANS_SQL = _means(_LAB_CONCEPTS)
LAB_MEANS_CORRECTED_SQL = _means(_WINDOW_LABS_CORRECTED)
DIAGNOSIS_COUNTS_SQL = _diagnosis_counts()
LABELED_FEATURES_SQL = _labeled(_LABELS, _diagnosis_counts(), _as_features(LAB_MEANS_SQL),
                                _as_features(CHART_MEANS_SQL))
LABELED_FEATURES_CORRECTED_SQL = _labeled(
    _LABELS_CORRECTED, _diagnosis_counts("'78552', '99592'"),
    _as_features(LAB_MEANS_CORRECTED_SQL), _as_features(_means(_WINDOW_CHART_CORRECTED)))
LAST_VALUE_BEFORE_INDEX_SQL = f"""
WITH r AS (SELECT subject_id, concept, charttime, valuenum FROM ({_CHART_CONCEPTS_CORRECTED})
           UNION ALL SELECT subject_id, concept, charttime, valuenum FROM ({_LAB_CONCEPTS})),
k AS (SELECT r.*, i.index_ts FROM r JOIN ({_INDEX_TIMES_CORRECTED}) i USING (subject_id)
      WHERE r.charttime <= i.index_ts),
best AS (SELECT subject_id, concept, max(charttime) AS charttime FROM k GROUP BY ALL)
SELECT b.subject_id, b.concept, b.charttime, max(k.valuenum) AS value,
       CAST(datesub('minute', b.charttime, any_value(k.index_ts)) AS BIGINT) AS age_minutes
FROM best b JOIN k USING (subject_id, concept, charttime)
GROUP BY b.subject_id, b.concept, b.charttime
"""
FEATURE_DICTIONARY_SQL = f"""
SELECT feature, CAST(row_number() OVER (ORDER BY feature COLLATE "C") - 1 AS INTEGER) AS feature_id
FROM (SELECT DISTINCT feature FROM ({LABELED_FEATURES_SQL}) WHERE feature IS NOT NULL)
"""
FEATURE_COUNT_SQL = f"""
SELECT count(DISTINCT feature) AS n_features FROM ({LABELED_FEATURES_SQL})
"""
ENCODED_FEATURES_SQL = f"""
SELECT f.subject_id, d.feature_id, f.value
FROM ({LABELED_FEATURES_SQL}) f JOIN ({FEATURE_DICTIONARY_SQL}) d USING (feature)
"""

ALLOW_LIST_AUDIT_SQL = f"""
WITH listed AS (
  SELECT a.list_name, a.code,
         CASE a.list_name WHEN 'chart' THEN 'chartevents' ELSE 'labevents' END AS linksto
  FROM ({_ALLOW_LIST_CODES}) a)
SELECT l.list_name, l.code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM d_items i WHERE CAST(i.itemid AS VARCHAR) = l.code)
              THEN 'listed_unknown'
            WHEN NOT EXISTS (SELECT 1 FROM d_items i WHERE CAST(i.itemid AS VARCHAR) = l.code
                             AND i.linksto = l.linksto AND i.concept IS NOT NULL)
              THEN 'listed_unmapped'
            ELSE 'listed_mapped' END AS status,
       (SELECT max(i.concept) FROM d_items i WHERE CAST(i.itemid AS VARCHAR) = l.code
        AND i.linksto = l.linksto) AS concept
FROM listed l
UNION ALL
SELECT p.list_name, CAST(i.itemid AS VARCHAR), 'mapped_unlisted', i.concept
FROM d_items i
JOIN (VALUES ('chart', 'chartevents'), ('lab', 'labevents')) p(list_name, linksto)
  ON p.linksto = i.linksto
WHERE i.concept IS NOT NULL
  AND CAST(i.itemid AS VARCHAR) NOT IN (SELECT code FROM ({_ALLOW_LIST_CODES}) a
                                        WHERE a.list_name = p.list_name)
"""

READING_QUALITY_REPORT_SQL = f"""
WITH reasons(source, reason) AS (VALUES
  ('chartevents', 'duplicate_copy'), ('chartevents', 'missing_time'),
  ('chartevents', 'missing_value'), ('chartevents', 'nan_value'),
  ('labevents', 'duplicate_copy'), ('labevents', 'missing_item'),
  ('labevents', 'bad_time'), ('labevents', 'bad_value'),
  ('diagnoses_icd', 'duplicate_copy'), ('diagnoses_icd', 'missing_code')),
chart AS (SELECT DISTINCT row_id,
            CASE WHEN charttime IS NULL THEN 'missing_time'
                 WHEN valuenum IS NULL THEN 'missing_value'
                 WHEN isnan(valuenum) THEN 'nan_value' END AS reason FROM chartevents),
lab AS (SELECT DISTINCT row_id,
          CASE WHEN itemid IS NULL THEN 'missing_item'
               WHEN charttime IS NULL THEN 'bad_time'
               WHEN valuenum IS NULL THEN 'bad_value' END AS reason FROM ({_LAB_TYPED})),
dx AS (SELECT DISTINCT row_id,
         CASE WHEN icd9_code IS NULL OR icd9_code = '' THEN 'missing_code' END AS reason
       FROM diagnoses_icd),
counts AS (
  SELECT 'chartevents' AS source, 'duplicate_copy' AS reason,
         (SELECT count(*) FROM chartevents) - (SELECT count(DISTINCT row_id) FROM chartevents) AS n
  UNION ALL SELECT 'labevents', 'duplicate_copy',
         (SELECT count(*) FROM labevents) - (SELECT count(DISTINCT row_id) FROM labevents)
  UNION ALL SELECT 'diagnoses_icd', 'duplicate_copy',
         (SELECT count(*) FROM diagnoses_icd) - (SELECT count(DISTINCT row_id) FROM diagnoses_icd)
  UNION ALL SELECT 'chartevents', reason, count(*) FROM chart WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'labevents', reason, count(*) FROM lab WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'diagnoses_icd', reason, count(*) FROM dx WHERE reason IS NOT NULL GROUP BY reason)
SELECT r.source, r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM reasons r LEFT JOIN counts c USING (source, reason)
"""

LATE_ARRIVAL_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT row_id, charttime, storetime FROM chartevents
           WHERE charttime IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum))
SELECT CAST(charttime AS DATE) AS day, count(*) AS n_readings, count(storetime) AS n_with_store,
       count(*) FILTER (WHERE storetime > charttime + INTERVAL 1 HOUR) AS n_late,
       max(CAST(datesub('second', charttime, storetime) AS BIGINT)) AS max_delay_seconds
FROM r GROUP BY ALL
"""

HOURLY_VITAL_MEANS_SQL = f"""
SELECT subject_id, concept, date_trunc('hour', charttime) AS hour_start, count(*) AS n,
       avg(valuenum) AS mean_value, min(valuenum) AS min_value, max(valuenum) AS max_value
FROM ({_CHART_CONCEPTS_CORRECTED}) GROUP BY ALL
"""

EPISODES_PER_DAY_SQL = f"""
SELECT CAST(onset_ts AS DATE) AS day, count(*) AS n_episodes, count(DISTINCT subject_id) AS n_patients
FROM ({_EPISODES}) GROUP BY ALL
"""

CONCEPT_VALUE_STATS_SQL = f"""
SELECT concept, count(*) AS n, count(DISTINCT subject_id) AS n_patients, min(valuenum) AS min_value,
       max(valuenum) AS max_value, avg(valuenum) AS mean_value, stddev_samp(valuenum) AS sd_value
FROM (SELECT subject_id, concept, valuenum FROM ({_CHART_CONCEPTS_CORRECTED})
      UNION ALL SELECT subject_id, concept, valuenum FROM ({_LAB_CONCEPTS}))
GROUP BY concept
"""

FEATURE_COVERAGE_SQL = f"""
WITH f AS ({LABELED_FEATURES_CORRECTED_SQL}),
n AS (SELECT label, count(*) AS n_label FROM ({_LABELS_CORRECTED}) GROUP BY label)
SELECT f.feature, f.label, count(DISTINCT f.subject_id) AS n_patients, avg(f.value) AS mean_value,
       count(DISTINCT f.subject_id) / any_value(n.n_label) AS share
FROM f JOIN n USING (label) WHERE f.feature IS NOT NULL GROUP BY f.feature, f.label
"""

COHORT_SUMMARY_SQL = f"""
SELECT 'literal' AS preset, (SELECT count(*) FROM ({_LABELS})) AS n_patients,
       (SELECT count(*) FROM ({_LABELS}) WHERE label = 1) AS n_cases,
       (SELECT count(*) FROM ({_LABELS}) WHERE label = 0) AS n_controls,
       (SELECT count(*) FROM ({_INDEX_TIMES})) AS n_with_index,
       (SELECT count(*) FROM ({_EPISODES})) AS n_episodes
UNION ALL
SELECT 'corrected', (SELECT count(*) FROM ({_LABELS_CORRECTED})),
       (SELECT count(*) FROM ({_LABELS_CORRECTED}) WHERE label = 1),
       (SELECT count(*) FROM ({_LABELS_CORRECTED}) WHERE label = 0),
       (SELECT count(*) FROM ({_INDEX_TIMES_CORRECTED})),
       (SELECT count(*) FROM ({_EPISODES}))
"""

WINDOW_READING_COUNTS_SQL = f"""
SELECT subject_id, concept, count(*) AS n_values, min(charttime) AS first_ts, max(charttime) AS last_ts
FROM ({_WINDOW_CHART_CORRECTED} UNION ALL {_WINDOW_LABS_CORRECTED})
GROUP BY subject_id, concept
"""

# The latest value of a concept up to each lab result: one as-of join per concept.
_VITAL_TIMES = f"""
SELECT subject_id, concept, charttime, max(valuenum) AS valuenum FROM ({_CHART_CONCEPTS_CORRECTED}) GROUP BY ALL
"""

_CHART_CONCEPT_NAMES = ("sbp", "resp_rate", "heart_rate", "urine_output", "wbc", "potassium")

VITALS_AT_LAB_TIME_SQL = f"""
WITH labs AS ({_LAB_CONCEPTS}), vitals AS MATERIALIZED ({_VITAL_TIMES})
SELECT l.row_id, l.subject_id, l.charttime, l.concept, l.valuenum,
       {", ".join(f"CASE WHEN {c}.charttime >= l.charttime - INTERVAL 30 HOUR THEN {c}.valuenum END AS {c}"
                  for c in _CHART_CONCEPT_NAMES)}
FROM labs l
""" + "\n".join(f"""ASOF LEFT JOIN (SELECT * FROM vitals WHERE concept = '{c}') {c}
  ON {c}.subject_id = l.subject_id AND l.charttime >= {c}.charttime""" for c in _CHART_CONCEPT_NAMES)
