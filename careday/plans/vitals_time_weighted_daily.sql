WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
times AS (
  SELECT subject_id, hadm_id, itemid, charttime, max(coalesce(valuenum, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END)) AS x FROM chartevents
  WHERE charttime IS NOT NULL AND coalesce(valuenum, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END) IS NOT NULL GROUP BY ALL),
held AS (SELECT *, lead(charttime) OVER (PARTITION BY subject_id, hadm_id, itemid ORDER BY charttime) AS until FROM times),
days AS (SELECT *, unnest(range(last_day + 1)) AS day_index FROM bounds),
parts AS (
  SELECT subject_id, hadm_id, day_index, itemid, x, date_diff('microsecond',
    greatest(charttime, CAST(admit_date AS TIMESTAMP) + to_days(CAST(day_index AS INTEGER))),
    least(until, CAST(admit_date AS TIMESTAMP) + to_days(CAST(day_index AS INTEGER) + 1))) AS micros
  FROM held JOIN days USING (subject_id, hadm_id) WHERE until IS NOT NULL)
SELECT subject_id, hadm_id, day_index, itemid, sum(micros) / 60000000 AS observed_minutes,
  CAST(sum(CAST(x AS DECIMAL(20, 8)) * CAST(micros AS DECIMAL(12, 0))) AS DOUBLE) / sum(micros) AS weighted_mean
FROM parts WHERE micros > 0 GROUP BY ALL
