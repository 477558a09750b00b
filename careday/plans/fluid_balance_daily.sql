WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
amounts AS (
  SELECT subject_id, hadm_id, coalesce(starttime, storetime, endtime) AS t,
    CAST(CAST(amount AS VARCHAR) AS DECIMAL(30, 10)) * CASE lower(trim(amountuom, ' ' || chr(9))) WHEN 'ml' THEN 1 WHEN 'l' THEN 1000 END AS given,
    0 AS lost FROM inputevents
  UNION ALL
  SELECT subject_id, hadm_id, charttime, 0,
    CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DECIMAL(30, 10)) END FROM outputevents),
counted AS (
  SELECT subject_id, hadm_id, greatest(coalesce(date_diff('day', admit_date, CAST(t AS DATE)), 0), 0) AS day_index, last_day, given, lost
  FROM amounts JOIN bounds USING (subject_id, hadm_id) WHERE given IS NOT NULL AND lost IS NOT NULL),
sums AS (SELECT subject_id, hadm_id, day_index, sum(given) AS given, sum(lost) AS lost FROM counted WHERE day_index <= last_day GROUP BY ALL),
days AS (
  SELECT subject_id, hadm_id, unnest(range(last_day + 1)) AS day_index FROM bounds
  WHERE (subject_id, hadm_id) IN (SELECT (subject_id, hadm_id) FROM sums)),
filled AS (
  SELECT subject_id, hadm_id, day_index, coalesce(given, 0) AS given, coalesce(lost, 0) AS lost
  FROM days LEFT JOIN sums USING (subject_id, hadm_id, day_index))
SELECT subject_id, hadm_id, day_index, CAST(round(given, 2) AS DOUBLE) AS in_ml, CAST(round(lost, 2) AS DOUBLE) AS out_ml,
  CAST(round(given - lost, 2) AS DOUBLE) AS net_ml,
  CAST(round(sum(given - lost) OVER (PARTITION BY subject_id, hadm_id ORDER BY day_index), 2) AS DOUBLE) AS balance_ml
FROM filled
