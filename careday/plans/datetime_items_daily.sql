WITH items AS (SELECT DISTINCT itemid FROM d_items WHERE lower(trim(linksto, ' ' || chr(9))) = 'datetimeevents' AND itemid IS NOT NULL),
bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
p AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) AS day_index
  FROM (SELECT *, row_number() OVER () AS rn FROM datetimeevents) e JOIN bounds b USING (subject_id, hadm_id)
  WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) <= b.last_day AND e.itemid IN (SELECT itemid FROM items)),
t AS (SELECT *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS v FROM p),
q AS (SELECT *, CASE
  WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}([t ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(replace(v, 't', ' ') AS TIMESTAMP)
  WHEN regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(v, '%m/%d/%Y %H:%M')
  WHEN regexp_full_match(v, '\d{2}/\d{2}/\d{4}') THEN try_strptime(v, '%m/%d/%Y')
  WHEN regexp_full_match(v, '\d{2}-[a-z]{3}-\d{4}') THEN try_strptime(v, '%d-%b-%Y') END AS ts FROM t),
g AS (
  SELECT subject_id, hadm_id, day_index, itemid,
    last(ts ORDER BY charttime NULLS LAST, rn) FILTER (WHERE ts IS NOT NULL) AS last_ts,
    last(CASE WHEN value IN ('nan', 'None', 'NoneType', 'NA', '<NA>') THEN NULL ELSE value END ORDER BY charttime NULLS LAST, rn) AS last_text
  FROM q GROUP BY ALL)
SELECT subject_id, hadm_id, day_index, itemid,
  CASE WHEN last_ts IS NOT NULL THEN CASE WHEN microsecond(last_ts) % 1000000 = 0 THEN strftime(last_ts, '%Y-%m-%dT%H:%M:%S') ELSE strftime(last_ts, '%Y-%m-%dT%H:%M:%S.%f') END ELSE last_text END AS value_text
FROM g
