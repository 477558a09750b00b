WITH stays AS (
  SELECT subject_id, hadm_id, min(admittime) AS admittime, arg_min_null(dischtime, admittime) AS dischtime, arg_min(hospital_expire_flag, admittime) AS flag
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL GROUP BY subject_id, hadm_id),
ended AS (SELECT *, greatest(coalesce(dischtime, admittime), admittime) AS ended FROM stays),
following AS (
  SELECT *, lead(hadm_id) OVER patient AS next_hadm_id, date_diff('microsecond', ended, lead(admittime) OVER patient) / 86400000000 AS days_to_next
  FROM ended WINDOW patient AS (PARTITION BY subject_id ORDER BY admittime, hadm_id))
SELECT subject_id, hadm_id, date_diff('microsecond', admittime, ended) / 86400000000 AS los_days, coalesce(flag = 1, false) AS died,
  (SELECT count(DISTINCT stay_id) FROM icustays i WHERE i.subject_id = f.subject_id AND i.hadm_id = f.hadm_id) AS icu_stays,
  next_hadm_id, days_to_next, coalesce(days_to_next <= 30, false) AS readmitted_30d
FROM following f
