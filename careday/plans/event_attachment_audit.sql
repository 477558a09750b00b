WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id)
SELECT 'chartevents' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE b.admit_date IS NULL) AS BIGINT) AS orphan,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND e.charttime IS NULL) AS BIGINT) AS untimed,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND CAST(e.charttime AS DATE) < b.admit_date) AS BIGINT) AS early,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) > b.last_day) AS BIGINT) AS late,
  CAST(count(*) - count(*) FILTER (WHERE b.admit_date IS NULL)
       - count(*) FILTER (WHERE b.admit_date IS NOT NULL AND greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) > b.last_day) AS BIGINT) AS attached
FROM chartevents e LEFT JOIN bounds b USING (subject_id, hadm_id)
UNION ALL
SELECT 'labevents' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE b.admit_date IS NULL) AS BIGINT) AS orphan,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND e.charttime IS NULL) AS BIGINT) AS untimed,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND CAST(e.charttime AS DATE) < b.admit_date) AS BIGINT) AS early,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) > b.last_day) AS BIGINT) AS late,
  CAST(count(*) - count(*) FILTER (WHERE b.admit_date IS NULL)
       - count(*) FILTER (WHERE b.admit_date IS NOT NULL AND greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) > b.last_day) AS BIGINT) AS attached
FROM labevents e LEFT JOIN bounds b USING (subject_id, hadm_id)
UNION ALL
SELECT 'prescriptions' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE b.admit_date IS NULL) AS BIGINT) AS orphan,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND coalesce(e.starttime, e.stoptime) IS NULL) AS BIGINT) AS untimed,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND CAST(coalesce(e.starttime, e.stoptime) AS DATE) < b.admit_date) AS BIGINT) AS early,
  CAST(count(*) FILTER (WHERE b.admit_date IS NOT NULL AND greatest(coalesce(date_diff('day', b.admit_date, CAST(coalesce(e.starttime, e.stoptime) AS DATE)), 0), 0) > b.last_day) AS BIGINT) AS late,
  CAST(count(*) - count(*) FILTER (WHERE b.admit_date IS NULL)
       - count(*) FILTER (WHERE b.admit_date IS NOT NULL AND greatest(coalesce(date_diff('day', b.admit_date, CAST(coalesce(e.starttime, e.stoptime) AS DATE)), 0), 0) > b.last_day) AS BIGINT) AS attached
FROM prescriptions e LEFT JOIN bounds b USING (subject_id, hadm_id)
