WITH miss AS (
  SELECT itemid, CAST(count(*) AS BIGINT) AS total_count, CAST(count(*) FILTER (WHERE (valuenum IS NOT NULL OR coalesce(trim(value, ' ' || chr(9)) NOT IN ('', '___', 'NaN', 'nan', 'None', 'none'), false))) AS BIGINT) AS present_count
  FROM chartevents GROUP BY itemid),
missing AS (
  SELECT itemid, total_count, present_count, total_count - present_count AS missing_count,
         present_count / total_count AS present_fraction FROM miss),
items AS (SELECT DISTINCT itemid FROM d_items WHERE lower(trim(linksto, ' ' || chr(9))) = 'chartevents' AND itemid IS NOT NULL EXCEPT SELECT itemid FROM missing WHERE present_fraction < 0.5),
ce AS (SELECT *, row_number() OVER () AS rn FROM chartevents),
bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
p AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) AS day_index
  FROM ce e JOIN bounds b USING (subject_id, hadm_id)
  WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) <= b.last_day AND e.itemid IN (SELECT itemid FROM items)),
g AS (
  SELECT subject_id, hadm_id, day_index, itemid, max(coalesce(valuenum, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END)) AS value_num,
    last(CASE WHEN value IN ('nan', 'None', 'NoneType', 'NA', '<NA>') THEN NULL ELSE value END ORDER BY charttime NULLS LAST, rn) AS last_text
  FROM p GROUP BY ALL)
SELECT subject_id, hadm_id, day_index, itemid, value_num, CASE WHEN value_num IS NULL THEN last_text END AS value_text
FROM g
