WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
lab AS (SELECT *, row_number() OVER () AS rn FROM labevents),
v AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END, valuenum) AS resolved FROM lab WHERE itemid = 610050),
vp AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) AS day_index
  FROM v e JOIN bounds b USING (subject_id, hadm_id)
  WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) <= b.last_day AND e.resolved IS NOT NULL),
vr AS (SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, day_index ORDER BY resolved DESC, rn) AS k FROM vp),
vanco AS (
  SELECT subject_id, hadm_id, day_index, charttime AS all_vanco_charttime, value AS all_vanco_value,
         valuenum AS all_vanco_valuenum, valueuom AS all_vanco_valueuom, flag AS all_vanco_flag
  FROM vr WHERE k = 1)
SELECT * FROM vanco
