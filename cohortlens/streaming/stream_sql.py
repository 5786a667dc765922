"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs, computed over
the whole table at once: arrival order as a window, lateness as a running maximum."""

from cohortlens.plans import study_sql as base

# Valid readings, copies collapsed, with the largest charttime that arrived before each.
_ARRIVED = """
WITH r AS (SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, storetime, valuenum
           FROM chartevents
           WHERE charttime IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum))
SELECT *, max(charttime) OVER (ORDER BY storetime ASC NULLS LAST, row_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
FROM r
"""

_ON_TIME = f"""
SELECT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, valuenum FROM ({_ARRIVED})
WHERE max_before IS NULL OR charttime >= max_before - INTERVAL 6 HOUR
"""

STREAM_LATE_READINGS_SQL = f"""
SELECT row_id, subject_id, itemid, charttime, storetime,
       CAST(datesub('second', charttime, max_before) AS BIGINT) AS lag_seconds
FROM ({_ARRIVED}) WHERE charttime < max_before - INTERVAL 6 HOUR
"""

_ON_TIME_CONCEPTS = f"""
SELECT c.row_id, c.subject_id, c.itemid, c.charttime, c.valuenum, i.concept
FROM ({_ON_TIME}) c JOIN d_items i ON i.itemid = c.itemid
WHERE i.linksto = 'chartevents' AND i.concept IS NOT NULL
"""

STREAM_LOW_PRESSURE_ALERTS_SQL = base.SUSTAINED_LOW_EPISODES_SQL.replace(
    base._CHART_CONCEPTS_CORRECTED, _ON_TIME_CONCEPTS)

STREAM_HOURLY_VITALS_SQL = f"""
SELECT subject_id, concept, date_trunc('hour', charttime) AS hour_start, count(*) AS n,
       avg(valuenum) AS mean_value
FROM ({_ON_TIME_CONCEPTS}) GROUP BY ALL
"""

STREAM_CASE_DETECTION_SQL = f"""
WITH e AS ({STREAM_LOW_PRESSURE_ALERTS_SQL}),
codes AS ({base.PATIENTS_WITH_SEPSIS_CODE_SQL}),
first AS (SELECT subject_id, min(confirmed_ts) AS first_confirmed_ts FROM e GROUP BY subject_id),
cases AS (
  SELECT subject_id, bool_and(by_episode) AS by_episode FROM (
    SELECT subject_id, false AS by_episode FROM codes WHERE code = '78552'
    UNION ALL
    SELECT subject_id, true FROM codes WHERE code = '99592' AND subject_id IN (SELECT subject_id FROM e))
  GROUP BY subject_id)
SELECT c.subject_id, c.by_episode, f.first_confirmed_ts FROM cases c LEFT JOIN first f USING (subject_id)
"""

STREAM_CHART_INGEST_SQL = base.INGEST_CHART_READINGS_SQL

# Sessions: readings on time, numbered by the gaps of more than 24 hours before them.
_SESSIONS = f"""
SELECT *, sum(CASE WHEN before IS NULL OR charttime > before + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY subject_id ORDER BY charttime, row_id) AS session
FROM (SELECT *, lag(charttime) OVER (PARTITION BY subject_id ORDER BY charttime, row_id) AS before FROM ({_ON_TIME}))
"""

STREAM_MONITORING_SESSIONS_SQL = f"""
SELECT subject_id, min(charttime) AS start_ts, max(charttime) AS end_ts, count(*) AS n_readings,
       count(DISTINCT icustay_id) AS n_stays
FROM ({_SESSIONS}) GROUP BY subject_id, session
"""

STREAM_MISSING_PRESSURE_SQL = f"""
WITH s AS MATERIALIZED ({_SESSIONS}),
p AS (SELECT *, lead(charttime) OVER (PARTITION BY subject_id ORDER BY charttime) AS next_sbp
      FROM (SELECT DISTINCT subject_id, session, charttime FROM s
            WHERE itemid IN (SELECT itemid FROM d_items WHERE linksto = 'chartevents' AND concept = 'sbp')))
SELECT p.subject_id, p.charttime AS last_sbp_ts, min(s.charttime) AS noticed_ts
FROM p JOIN s ON s.subject_id = p.subject_id AND s.session = p.session
 AND s.charttime > p.charttime + INTERVAL 6 HOUR AND (p.next_sbp IS NULL OR s.charttime < p.next_sbp)
GROUP BY ALL
"""
